"""Deduplicate, validate, compare and ensemble prediction files from earlier models.

A prediction row has a ``file_name``, an ``id_code``, a ``score`` and a ``written_at`` timestamp. A
later row for the same file and id supersedes earlier ones, even if its score is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from foldspar.functions.scores import round_for_comparison, predicted_label


def is_probability(score: Column) -> Column:
    return coalesce(score.between(0, 1), lit(False))


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest row per file and id, with the time that key was first written."""
    return predictions.groupBy("file_name", "id_code").agg(
        max_by("score", "written_at").alias("score"),
        F.max("written_at").alias("written_at"),
        F.min("written_at").alias("first_written_at"),
    )


def get_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest predictions, excluding those whose score is not a valid probability."""
    return get_latest_predictions(predictions).filter(is_probability(col("score")))


def join_labels(
    predictions: DataFrame, labels_df: DataFrame, label_col: str = "target"
) -> DataFrame:
    """Inner-join predictions to ``labels_df`` on ``id_code`` to add the true ``label``."""
    return predictions.join(
        labels_df.select("id_code", col(label_col).alias("label")), "id_code"
    )


def check_completeness(predictions: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Check that each file has a valid prediction for every expected id and no unexpected ids."""
    expected_ids = expected_df.select("id_code", lit(True).alias("expected"))
    is_expected = col("expected").isNotNull()
    expected_count = expected_df.count()
    error_count = col("unknown_count") + col("bad_score_count") + col("missing_count")
    return (
        get_latest_predictions(predictions)
        .join(expected_ids, "id_code", "left")
        .groupBy("file_name")
        .agg(
            count("*").alias("id_count"),
            count_if(~is_expected).alias("unknown_count"),
            count_if(is_expected & ~is_probability(col("score"))).alias(
                "bad_score_count"
            ),
            (expected_count - count_if(is_expected)).alias("missing_count"),
        )
        .withColumn("is_valid", error_count == 0)
    )


def agreement(predictions: DataFrame) -> DataFrame:
    """Compute the label agreement rate for each pair of files over their shared ids.

    An id has at most one vote per file. Ids with the same vote pattern are aggregated first, so
    file pairs are generated per distinct pattern rather than per id.
    """
    vote = struct("file_name", predicted_label(col("score")).alias("label"))
    vote_patterns = (
        get_valid_predictions(predictions)
        .groupBy("id_code")
        .agg(sort_array(collect_list(vote)).alias("ballot"))
        .groupBy("ballot")
        .agg(count("*").alias("ids"))
    )
    remaining_votes = F.slice("ballot", col("place") + 2, size("ballot"))
    pairs = vote_patterns.select("*", posexplode("ballot").alias("place", "a")).select(
        "ids", "a", explode(remaining_votes).alias("b")
    )

    def count_ids_where(condition: Column) -> Column:
        return F.sum(when(condition, col("ids")).otherwise(0))

    label_a = col("a.label")
    label_b = col("b.label")
    file_cols = col("a.file_name").alias("file_a"), col("b.file_name").alias("file_b")
    return pairs.groupBy(*file_cols).agg(
        F.sum("ids").alias("shared_count"),
        count_ids_where(label_a == label_b).alias("agree_count"),
        (count_ids_where(label_a == label_b) / F.sum("ids")).alias("agreement"),
        count_ids_where(label_a > label_b).alias("only_a_positive"),
        count_ids_where(label_a < label_b).alias("only_b_positive"),
    )


def soft_vote(predictions: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Add each sample's mean valid score across all files and the resulting predicted label."""
    mean_scores = (
        get_valid_predictions(predictions)
        .groupBy("id_code")
        .agg(count("*").cast("int").alias("voter_count"), avg("score").alias("score"))
    )
    return (
        samples_df.join(mean_scores, "id_code", "left")
        .select(*samples_df.columns, "voter_count", "score")
        .fillna(0, ["voter_count"])
        .withColumn("prediction", predicted_label(round_for_comparison(col("score"))))
    )
