"""Row-wise statistics across feature columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from foldspar.functions.columns import quoted, value_array


def summarize_rows(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns with summary statistics of each row's non-null features.

    Standard deviation, skewness and excess kurtosis use the bias-corrected sample estimators.
    They are null for fewer than two, three and four values respectively, and otherwise 0 if all
    values are equal.
    """
    passthrough_cols = [quoted(name) for name in keep]
    values = col("_values")
    count = col("value_count")
    mean = col("row_mean")

    def sum_array(array: Column, transform: Callable[[Column], Column]) -> Column:
        return aggregate(array, lit(0.0), lambda acc, x: acc + transform(x))

    def value_at_rank(rank: Column) -> Column:
        return get(values, rank.cast("int"))

    deviations = col("_gaps")
    sums_df = (
        df.select(
            *passthrough_cols,
            sort_array(array_compact(value_array(feature_cols))).alias("_values"),
        )
        .withColumns(
            {"value_count": size(values), "row_sum": sum_array(values, lambda x: x)}
        )
        .withColumn("row_mean", try_divide("row_sum", count))
        .withColumn("_gaps", F.transform(values, lambda x: x - mean))
        .withColumns(
            {
                "_s2": sum_array(deviations, lambda x: x * x),
                "_s3": sum_array(deviations, lambda x: x * x * x),
                "_s4": sum_array(deviations, lambda x: x * x * x * x),
            }
        )
    )
    row_min = value_at_rank(lit(0))
    row_max = value_at_rank(count - 1)

    def guard_statistic(min_count: int, statistic: Column) -> Column:
        return when(
            count >= min_count, when(row_min == row_max, 0.0).otherwise(statistic)
        )

    n = count.cast("double")
    m2, m3, m4 = (col(f"_s{power}") / n for power in (2, 3, 4))
    skewness = sqrt(n * (n - 1)) / (n - 2) * try_divide(m3, m2**1.5)
    kurtosis = (
        (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (try_divide(m4, m2 * m2) - 3) + 6)
    )
    return sums_df.select(
        *passthrough_cols,
        "value_count",
        "row_sum",
        row_min.alias("row_min"),
        row_max.alias("row_max"),
        "row_mean",
        guard_statistic(2, sqrt(col("_s2") / (n - 1))).alias("row_std"),
        guard_statistic(3, skewness).alias("row_skew"),
        guard_statistic(4, kurtosis).alias("row_kurt"),
        ((value_at_rank((count - 1) / 2) + value_at_rank(count / 2)) / 2).alias(
            "row_median"
        ),
    )
