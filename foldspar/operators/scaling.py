"""Min-max and z-score scaling.

Fitting is a single aggregation that yields one row per feature. The statistics are then inlined
as literals in a projection, so applying the scaler requires no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, size, sqrt

from foldspar.functions.columns import double_literal, quoted
from foldspar.operators.joins import union_train_test
from foldspar.operators.profile import column_moments, melt, moments
from foldspar.session import create_local_dataframe

# Column name prefixes for min-max and z-score scaled features.
MINMAX_PREFIX, ZSCORE_PREFIX = "tc1_", "tc2_"

_SCOPES = ("train", "test", "all")


@dataclass(frozen=True)
class FeatureScale:
    """A feature's min, max, mean and population standard deviation.

    All statistics are None if the feature had no non-null values. Methods return SQL expressions.
    """

    name: str
    low: float | None
    high: float | None
    mean: float | None
    std: float | None

    def minmax(self) -> str:
        return self._scaled(
            self.low, None if self.low is None else self.high - self.low
        )

    def zscore(self) -> str:
        return self._scaled(self.mean, self.std)

    def is_outside(self) -> str:
        bounds = f"{double_literal(self.low)} AND {double_literal(self.high)}"
        return f"{quoted(self.name)} NOT BETWEEN {bounds}"

    def _scaled(self, offset: float | None, scale: float | None) -> str:
        if scale == 0:
            return f"IF({quoted(self.name)} IS NULL, NULL, 0D)"
        return f"({quoted(self.name)} - {double_literal(offset)}) / {double_literal(scale)}"


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler for multiple features. Nulls are preserved and constant features become 0."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> Scaler:
        stats = {
            row.column_name: row
            for row in column_moments(df, feature_cols, False).collect()
        }
        return cls(
            tuple(
                FeatureScale(
                    row.column_name, row.min_value, row.max_value, row.mean, row.std
                )
                for row in map(stats.get, feature_cols)
            )
        )

    def minmax(self) -> Column:
        """Return an array of min-max scaled features; out-of-range values fall outside [0, 1]."""
        return expr(f"array({', '.join(scale.minmax() for scale in self.scales)})")

    def zscore(self) -> Column:
        return expr(f"array({', '.join(scale.zscore() for scale in self.scales)})")

    def outside_count(self) -> Column:
        """Count the values in each row that fall outside their feature's fitted range."""
        flags = expr(f"array({', '.join(scale.is_outside() for scale in self.scales)})")
        return size(F.filter(flags, lambda is_out_of_range: is_out_of_range))

    def copies(self) -> dict[str, str]:
        """Map scaled column names to SQL expressions, with min-max columns first, then z-score."""
        minmax_exprs = {
            MINMAX_PREFIX + scale.name: scale.minmax() for scale in self.scales
        }
        return minmax_exprs | {
            ZSCORE_PREFIX + scale.name: scale.zscore() for scale in self.scales
        }


def statistics_by_scope(
    train_df: DataFrame, test_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's scaling statistics for the ``train``, ``test`` and ``all`` scopes.

    The ``all`` statistics are pooled from the other two, so each value is aggregated only once.
    """
    partial_stats_df = (
        melt(union_train_test(train_df, test_df), feature_cols, keep=["source"])
        .groupBy("source", "slot")
        .agg(*moments("value", sample=False))
        .filter(col("value_count") > 0)
        .withColumn("scope", explode(array("source", lit("all"))))
    )
    n = col("value_count")
    total = F.sum("value_count")
    between_group_var = (
        (F.min(n) / total) * (F.max(n) / total) * (F.max("mean") - F.min("mean")) ** 2
    )
    pooled_df = partial_stats_df.groupBy("slot", "scope").agg(
        total.alias("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum(n * col("mean")) / total).alias("mean"),
        sqrt(F.sum(n * col("std") ** 2) / total + between_group_var).alias("std"),
    )
    feature_scopes_df = create_local_dataframe(
        train_df.sparkSession,
        [(*feature, scope) for feature in enumerate(feature_cols) for scope in _SCOPES],
        "slot int, feature string, scope string",
    )
    return (
        feature_scopes_df.join(pooled_df, ["slot", "scope"], "left")
        .fillna(0, ["value_count"])
        .select(
            "feature", "scope", "value_count", "min_value", "max_value", "mean", "std"
        )
    )
