"""Pearson correlations for all column pairs, using pairwise-complete observations.

MLlib's correlation does not support missing values, and one SQL aggregate per pair does not scale
to 20,000 pairs. Instead, each task computes partial moments for all pairs with four matrix
products, and Spark pools them by pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from foldspar.functions.columns import value_array
from foldspar.functions.matrices import as_matrix
from foldspar.functions.scores import round_for_comparison
from foldspar.session import ship_package

_PAIR_MOMENTS_SCHEMA = "a bigint, b bigint, n double, mean_a double, mean_b double, aa double, bb double, ab double"
# Variation this small relative to the input magnitude is treated as floating-point error.
_RELATIVE_TOLERANCE = 1e-13


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_count`` and ``correlation`` for each ordered pair.

    The correlation is null if the pair has fewer than two complete rows, or if either column is
    constant over those rows.
    """
    ship_package(df.sparkSession)
    values = df.select(value_array(columns).alias("values"))
    moments = values.mapInArrow(
        lambda batches: _pair_moments(batches, len(columns)), _PAIR_MOMENTS_SCHEMA
    )

    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    mean_deltas = {
        f"gap_{side}": col(f"mean_{side}")
        - try_divide(
            F.sum(n * col(f"mean_{side}")).over(pair_window), F.sum(n).over(pair_window)
        )
        for side in "ab"
    }
    pearson_r = (
        _pooled_comoment("a", "b")
        / sqrt(_pooled_comoment("a", "a"))
        / sqrt(_pooled_comoment("b", "b"))
    )
    clamped = greatest(lit(-1.0), least(lit(1.0), pearson_r))
    coefficient = when(col("a") == col("b"), 1.0).otherwise(clamped)
    upper_triangle = (
        moments.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("bigint").alias("pair_count"),
            when(_has_variance("a") & _has_variance("b"), coefficient).alias(
                "correlation"
            ),
        )
    )
    names = lit(list(columns))
    ordered_pairs = [
        struct(
            names[col(first)].alias("column_a"), names[col(second)].alias("column_b")
        )
        for first, second in ("ab", "ba")
    ]
    return upper_triangle.select(
        inline(array_distinct(array(*ordered_pairs))), "pair_count", "correlation"
    )


def select_top_correlations(correlations: DataFrame, top_n: int = 30) -> DataFrame:
    """Return the largest absolute off-diagonal correlations; (a, b) and (b, a) count separately."""
    order_by = [
        round_for_comparison(col("abs_correlation")).desc(),
        "column_a",
        "column_b",
    ]
    return (
        correlations.filter(
            (col("column_a") != col("column_b")) & col("correlation").isNotNull()
        )
        .select("column_a", "column_b", F.abs("correlation").alias("abs_correlation"))
        .orderBy(*order_by)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("pair_rank"), "*")
    )


def _pooled_comoment(first: str, second: str) -> Column:
    """Sum the products of deviations, combining within-partition and between-partition terms."""
    between_term = col("n") * col(f"gap_{first}") * col(f"gap_{second}")
    return F.sum(col(first + second) + between_term)


def _has_variance(side: str) -> Column:
    return _pooled_comoment(side, side) > F.sum(
        col("n") * (_RELATIVE_TOLERANCE * col(f"mean_{side}")) ** 2
    )


def _pair_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments; matrix entry [a, b] uses rows with both columns present."""
    count, sums, sum_squares, sum_products = np.zeros((4, width, width))
    shift = np.full(width, np.nan)
    for batch in batches:
        values = as_matrix(batch.column(0))
        is_present = ~np.isnan(values)
        for col_idx in np.flatnonzero(np.isnan(shift) & is_present.any(axis=0)):
            shift[col_idx] = np.median(values[is_present[:, col_idx], col_idx])
        centred = np.where(is_present, values - shift, 0.0)
        mask = is_present.astype(float)
        count += mask.T @ mask
        sums += centred.T @ mask
        sum_squares += (centred * centred).T @ mask
        sum_products += centred.T @ centred

    centred_mean = sums / np.maximum(count, 1)
    m2 = sum_squares - sums * centred_mean
    m2[m2 <= _RELATIVE_TOLERANCE * sum_squares] = 0.0
    mean = np.nan_to_num(shift)[:, None] + centred_mean
    mean[np.abs(mean) <= _RELATIVE_TOLERANCE * np.abs(centred_mean)] = 0.0
    comoment = sum_products - sums * centred_mean.T
    a, b = np.triu_indices(width)
    yield pa.record_batch(
        [a, b, count[a, b], mean[a, b], mean[b, a], m2[a, b], m2[b, a], comoment[a, b]],
        names=["a", "b", "n", "mean_a", "mean_b", "aa", "bb", "ab"],
    )
