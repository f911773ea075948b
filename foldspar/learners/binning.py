"""Quantile binning, which encodes each feature value as one byte before tree training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, lit, percentile_approx

DEFAULT_BINS = 32
MAX_BINS = 255

# Spark falls back to sort-based aggregation once a task holds sketches for more than 128 groups.
_GROUPS = 100


@dataclass(frozen=True)
class Bins:
    """``borders[f, b]`` is the inclusive upper edge of bin ``b`` for feature ``f``."""

    borders: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, width: int, n_bins: int = DEFAULT_BINS) -> Bins:
        """Approximate the quantiles of all ``features`` in one scan, several features per group."""
        probs = [i / (n_bins - 1) for i in range(n_bins - 1)]
        offsets = range(0, width, _GROUPS)
        group_col = explode(lit(list(range(min(width, _GROUPS))))).alias("group")
        value_cols = (
            get("features", col("group") + i).alias(f"value_{i}") for i in offsets
        )
        quantiles_df = (
            df.select("features", group_col)
            .select("group", *value_cols)
            .groupBy("group")
            .agg(
                *(percentile_approx(f"value_{i}", probs, 16 * n_bins) for i in offsets)
            )
        )
        borders = np.full((width, n_bins), np.inf)
        for group, *quantiles in quantiles_df.collect():
            for feature, feature_quantiles in zip(
                range(group, width, _GROUPS), quantiles
            ):
                unique_borders = np.unique(feature_quantiles)
                borders[feature, : len(unique_borders)] = unique_borders
        return cls(borders)

    @property
    def row_bits(self) -> float:
        """Upper bound on the number of bits needed to encode a binned row."""
        return float(np.log2(np.isfinite(self.borders).sum(axis=1) + 1).sum())

    def encode(self, x: np.ndarray) -> np.ndarray:
        bins = np.empty(x.shape, np.uint8)
        for feature, borders in enumerate(self.borders):
            bins[:, feature] = borders.searchsorted(x[:, feature])
        return bins
