"""Reports built from raw hyperparameter search records.

Each record describes one fit: ``search_id``, ``family``, ``candidate``, ``fold``, ``params``,
``metric``, ``score`` (null if the fit failed) and ``fit_seconds``. Input may contain duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    lit,
    max_by,
    min_by,
    stddev_pop,
    struct,
    when,
)

from foldspar.functions.clock import split_duration
from foldspar.functions.scores import round_for_comparison
from foldspar.operators.joins import join_lookup
from foldspar.operators.ordering import add_running_aggregates

_FAMILY_KEY = ("search_id", "family")
_CANDIDATE_KEY = (*_FAMILY_KEY, "candidate")


def candidate_results(records_df: DataFrame) -> DataFrame:
    """Aggregate fits per candidate; mean, standard deviation and Gini are null if a fold failed."""
    failed_count = count_if(col("score").isNull())
    mean = when(failed_count == 0, avg("score"))
    return (
        _distinct_fits(records_df, "params", "metric", "score")
        .groupBy(*_CANDIDATE_KEY)
        .agg(
            min_by("params", "fold").alias("params"),
            count("*").cast("int").alias("fold_count"),
            failed_count.cast("int").alias("failed_count"),
            mean.alias("mean_score"),
            when(failed_count == 0, stddev_pop("score")).alias("std_score"),
            when(every(col("metric").eqNullSafe("roc_auc")), 2 * mean - 1).alias(
                "gini"
            ),
        )
    )


def rank_candidates(records_df: DataFrame) -> DataFrame:
    """Return candidate results with ``score_rank`` per search and family; ties share a rank."""
    results_df = candidate_results(records_df).withColumn(
        "level", round_for_comparison(col("mean_score"))
    )
    score_counts_df = (
        results_df.dropna(subset=["level"]).groupBy(*_FAMILY_KEY, "level").count()
    )
    ranks_df = add_running_aggregates(
        score_counts_df, [desc("level")], _FAMILY_KEY, sums=["count"]
    ).select(
        *_FAMILY_KEY, "level", (col("count_before") + 1).cast("int").alias("score_rank")
    )
    metric_cols = (
        "fold_count",
        "failed_count",
        "mean_score",
        "std_score",
        "score_rank",
        "gini",
    )
    return join_lookup(results_df, ranks_df, [*_FAMILY_KEY, "level"], "left").select(
        *_CANDIDATE_KEY, "params", *metric_cols
    )


def select_best_candidates(
    records_df: DataFrame, family_order: Sequence[str]
) -> DataFrame:
    """Return the best candidate per search, or a row of nulls if all its candidates failed.

    Ties are broken by position in ``family_order``, then by family name, then by candidate.
    """
    position = array_position(lit(list(family_order)), col("family"))
    priority = (
        when(position > 0, position).otherwise(len(family_order) + 1).alias("priority")
    )
    output_cols = ("family", "candidate", "params", "mean_score")
    candidate_struct = when(
        col("mean_score").isNotNull(), struct(priority, *output_cols)
    )
    return (
        candidate_results(records_df)
        .groupBy("search_id", round_for_comparison(col("mean_score")).alias("level"))
        .agg(
            F.min(candidate_struct).alias("first"),
            count("*").cast("int").alias("tied_count"),
        )
        .groupBy("search_id")
        .agg(*(max_by(name, "level").alias(name) for name in ("first", "tied_count")))
        .select("search_id", *(f"first.{name}" for name in output_cols), "tied_count")
        .fillna(0, ["tied_count"])
    )


def sum_fit_durations(records_df: DataFrame) -> DataFrame:
    """Sum fit durations per search and family, using decimals for order-independent totals."""
    duration = when(col("fit_seconds") >= 0, col("fit_seconds").cast("decimal(28,12)"))
    totals_df = (
        _distinct_fits(records_df, "fit_seconds")
        .groupBy(*_FAMILY_KEY)
        .agg(
            count("*").alias("fit_count"),
            count(duration).alias("timed_count"),
            bround(coalesce(F.sum(duration), lit(0)), 2).alias("total"),
        )
    )
    total = col("total")
    return totals_df.select(
        *_FAMILY_KEY,
        "fit_count",
        "timed_count",
        total.cast("double").alias("total_seconds"),
        *split_duration(total),
    )


def _distinct_fits(records_df: DataFrame, *columns: str) -> DataFrame:
    return records_df.select(*_CANDIDATE_KEY, "fold", *columns).distinct()
