"""Streaming metrics for predictions, training data and training logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from foldspar.functions.clock import format_utc_date
from foldspar.functions.scores import label_metric
from foldspar.operators import predictions, training_logs
from foldspar.operators.evaluation import confusion_counts
from foldspar.operators.profile import melt, moments
from foldspar.streaming.runtime import upsert_stream, deduplicate_within_partitions


def current_predictions(
    rows: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Track the latest prediction per file and id; a late older row never replaces a newer one."""
    return upsert_stream(
        predictions.get_latest_predictions(rows),
        ["file_name", "id_code"],
        folder,
        every,
    )


def daily_metrics(
    rows: DataFrame, labels_df: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Compute accuracy and F1 per prediction file and UTC day.

    A rewritten prediction counts towards the day on which it was rewritten.
    """
    valid_df = deduplicate_within_partitions(
        rows.filter(predictions.is_probability(col("score")))
    )
    counts = confusion_counts(
        predictions.join_labels(valid_df, labels_df)
        .dropDuplicates(["file_name", "id_code", "written_at"])
        .withColumn("day", format_utc_date(col("written_at"), "yyyy-MM-dd")),
        by=["file_name", "day"],
    )
    metrics = counts.withColumns(
        {name: label_metric(name) for name in ("accuracy", "f1")}
    )
    return upsert_stream(metrics, ["file_name", "day"], folder, every)


def class_moments(
    rows: DataFrame,
    label_col: str,
    features: Sequence[str],
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Compute count, min, max, mean and population standard deviation per class and feature."""
    stats = (
        melt(rows, features, keep=[label_col])
        .groupBy(label_col, "slot")
        .agg(count("*").alias("row_count"), *moments("value", sample=False))
        .withColumn("feature", lit(list(features))[col("slot")])
        .select(
            label_col,
            "feature",
            "row_count",
            "value_count",
            "min_value",
            "max_value",
            "mean",
            "std",
        )
    )
    return upsert_stream(stats, [label_col, "feature"], folder, every)


def run_progress(lines: DataFrame, folder: str, every: str | None = None) -> DataFrame:
    """Track the latest losses, times and status of each boosting run."""
    return upsert_stream(training_logs.progress(lines), ["run_id"], folder, every)
