"""Gaussian naive Bayes. All folds are fitted from a single aggregation over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode

from foldspar.functions.matrices import sigmoid
from foldspar.learners.examples import NO_FOLD, Examples, FitSpec, Model
from foldspar.operators.profile import moments

# Fraction of the largest feature variance that is added to every variance.
VAR_SMOOTHING = 1e-9


@dataclass(frozen=True)
class BayesParams:
    """Naive Bayes exposes no tunable hyperparameters."""


@dataclass(frozen=True)
class NaiveBayes(Model):
    """``mean`` and ``variance`` have one row per class; ``log_odds`` is the class 1 prior."""

    log_odds: float
    mean: np.ndarray
    variance: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Return P(class 1), subtracting per feature so that large equal terms cancel exactly."""
        variance = np.where(self.variance > 0, self.variance, 1)
        sq_dist_0, sq_dist_1 = (
            (x - mean) ** 2 / var for mean, var in zip(self.mean, variance)
        )
        deviance_diff = (sq_dist_0 - sq_dist_1).sum(axis=1) + np.log(
            variance[0] / variance[1]
        ).sum()
        return sigmoid(self.log_odds + np.nan_to_num(deviance_diff) / 2)


def class_statistics(
    examples: Examples, held_folds: Sequence[int] = (NO_FOLD,)
) -> DataFrame:
    """Compute ``class_count``, ``prior``, ``mean`` and smoothed ``variance`` per training split.

    Returns one row per ``held_fold`` (the excluded fold), ``label`` and feature ``slot``. The window
    functions run only on moments pre-aggregated by fold, class and feature.
    """
    moments_df = (
        examples.frame.select(
            "fold", "label", posexplode("features").alias("slot", "value")
        )
        .groupBy("fold", "label", "slot")
        .agg(*moments("value", sample=False))
        .withColumn("held_fold", explode(lit(list(held_folds))))
        .filter(col("fold") != col("held_fold"))
    )
    count, mean, variance = _pooled_moments(
        Window.partitionBy("held_fold", "slot", "label")
    )
    n_rows, _, overall_variance = _pooled_moments(
        Window.partitionBy("held_fold", "slot")
    )
    stat_cols = {
        "class_count": count,
        "prior": count / n_rows,
        "mean": mean,
        "variance": variance,
    }
    smoothing = VAR_SMOOTHING * F.max("overall").over(Window.partitionBy("held_fold"))
    return (
        moments_df.repartition("held_fold")
        .withColumns(stat_cols | {"overall": overall_variance})
        .dropDuplicates(["held_fold", "label", "slot"])
        .withColumn("variance", col("variance") + smoothing)
        .select("held_fold", "label", "slot", *stat_cols)
    )


def fit_bayes(examples: Examples, fits: Sequence[FitSpec]) -> list[NaiveBayes]:
    held_folds = sorted({fit.held_fold for fit in fits})
    stats_df = class_statistics(examples, held_folds).drop("prior")
    stats = np.array(sorted(stats_df.collect())).reshape(
        len(held_folds), 2, examples.width, -1
    )
    models = {}
    for held_fold, fold_stats in zip(held_folds, stats):
        count, mean, variance = np.moveaxis(fold_stats[..., -3:], -1, 0)
        models[held_fold] = NaiveBayes(
            float(np.log(count[1, 0] / count[0, 0])), mean, variance
        )
    return [models[fit.held_fold] for fit in fits]


def _pooled_moments(window: WindowSpec) -> tuple[Column, Column, Column]:
    """Pool count, mean and population variance over a window; equal means are preserved exactly."""
    n = col("value_count")
    min_mean = F.min("mean").over(window)
    count = F.sum(n).over(window)
    delta = col("mean") - min_mean
    mean_delta = F.sum(n * delta).over(window) / count
    second_moment = F.sum(n * (col("std") ** 2 + delta**2)).over(window) / count
    return count, min_mean + mean_delta, second_moment - mean_delta**2
