"""Evaluation metrics for binary classifiers.

Metrics are computed from rows with a ``label`` (0 or 1) and a ``score`` (the probability of
class 1). Each group defined by the ``by`` columns is evaluated separately.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from foldspar.functions.scores import (
    SELECTABLE_METRICS,
    round_for_comparison,
    label_metric,
    predicted_label,
)
from foldspar.operators.ordering import add_running_aggregates

MIN_PROBABILITY = 1e-15


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, with class 1 as the positive class."""
    actual = col("label") == 1
    predicted = predicted_label(col("score")) == 1
    return scored.groupBy(*by).agg(
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(~actual & ~predicted).alias("tn"),
    )


def confusion_table(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a confusion matrix with actual classes as rows and predicted classes as columns."""
    rows = stack(lit(2), lit(0), "tn", "fp", lit(1), "fn", "tp")
    return counts.select(*by, rows.alias("actual", "predicted_0", "predicted_1"))


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all label-based classification metrics from confusion counts."""
    return counts.select(
        *by,
        expr("tp + fp + fn + tn").alias("row_count"),
        *(
            label_metric(name).alias(name)
            for name in ("accuracy", "precision", "recall", "f1")
        ),
        label_metric("roc_auc").alias("label_auc"),
    )


def best_by_metric(counts: DataFrame, candidate_col: str) -> DataFrame:
    """Return the best candidate for each selectable metric, breaking ties by ascending name."""
    metrics = counts.select(
        candidate_col, *(label_metric(m).alias(m) for m in SELECTABLE_METRICS)
    )
    best = F.min(struct(-round_for_comparison(col("value")), candidate_col, "value"))
    return (
        metrics.unpivot(candidate_col, None, "metric", "value")
        .dropna()
        .groupBy("metric")
        .agg(
            best[candidate_col].alias(candidate_col),
            best["value"].alias("best_value"),
            count("*").alias("contestant_count"),
        )
    )


def compute_losses(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean log loss and the squared error summed over both classes and all rows."""
    true_class_prob = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
    return scored.groupBy(*by).agg(
        count("*").alias("row_count"),
        avg(-log(greatest(true_class_prob, lit(MIN_PROBABILITY)))).alias("log_loss"),
        count_if(true_class_prob < MIN_PROBABILITY).alias("clipped_count"),
        F.sum(2 * (1 - true_class_prob) * (1 - true_class_prob)).alias("squared_error"),
    )


def exact_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC-AUC (ties count as 0.5) and normalised Gini; both are null if a class is absent.

    Rows are aggregated by score before ranking, so tied scores cannot skew a partition.
    """
    score_counts = scored.groupBy(*by, "score").agg(
        *_class_counts("positives", "negatives")
    )
    ranked = add_running_aggregates(score_counts, ["score"], by, sums=["negatives"])
    return (
        ranked.groupBy(*by)
        .agg(
            F.sum("positives").alias("positive_count"),
            F.sum("negatives").alias("negative_count"),
            _area_under_roc().alias("auc"),
        )
        .withColumn("gini", 2 * col("auc") - 1)
    )


def approximate_auc(
    scored: DataFrame, by: Sequence[str] = (), error: float = 0.005
) -> DataFrame:
    """Estimate ROC-AUC to within ``error`` using one aggregation, without sorting the raw scores.

    Each class is summarised by evenly spaced quantiles of its scores. Regardless of how the scores
    are distributed, this changes the class's CDF by at most ``error / 4``, and the quantile sketch
    adds at most ``error / 8``.
    """
    num_quantiles = math.ceil(2 / error)
    levels = expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )

    def compute_quantiles(label: int) -> Column:
        scores = when(col("label") == label, col("score"))
        quantiles = coalesce(
            percentile_approx(scores, levels, 4 * num_quantiles), array()
        )
        return transform(
            quantiles,
            lambda score: struct(score.alias("score"), lit(label).alias("label")),
        )

    group_cols = [*by, "positive_count", "negative_count"]
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy("score")
    )
    return (
        scored.groupBy(*by)
        .agg(
            *_class_counts("positive_count", "negative_count"),
            concat(compute_quantiles(1), compute_quantiles(0)).alias("stand_ins"),
        )
        .select(*group_cols, inline("stand_ins"))
        .groupBy(*group_cols, "score")
        .agg(*_class_counts("positives", "negatives"))
        .withColumn("negatives_before", cumulative_negatives - col("negatives"))
        .groupBy(*group_cols)
        .agg(_area_under_roc().alias("auc"))
    )


def _class_counts(positive_alias: str, negative_alias: str) -> list[Column]:
    return [
        count_if(col("label") == 1).alias(positive_alias),
        count_if(col("label") == 0).alias(negative_alias),
    ]


def _area_under_roc() -> Column:
    negatives_below = col("negatives_before") + col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("positives") * negatives_below), pair_count)
