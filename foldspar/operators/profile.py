"""Column profiling for wide tables.

Columns are unpivoted into (slot, value) rows and aggregated by slot, the column index. This keeps
the query plan the same size for 5 columns as for 500, and each task shuffles one row per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    stddev_samp,
    when,
)

from foldspar.functions.columns import quoted, value_array, to_warehouse_type
from foldspar.operators.joins import union_all
from foldspar.operators.ordering import add_running_aggregates
from foldspar.session import create_local_dataframe
from foldspar.storage import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Spark falls back to sort-based aggregation once a task holds sketches for more than 128 groups.
_SKETCHES_PER_TASK = 64
_BRACKET_ERROR = 0.001


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per cell, with ``slot`` (the index in ``columns``) and ``value``."""
    return df.select(*keep, posexplode(value_array(columns)).alias("slot", "value"))


def moments(value_col: str, sample: bool = True) -> list[Column]:
    """Build summary aggregates over non-null values; ``std`` is exactly 0 for constant values."""
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    stddev = stddev_samp(value_col) if sample else stddev_pop(value_col)
    return [
        count(value_col).alias("value_count"),
        when(min_value == max_value, min_value).otherwise(avg(value_col)).alias("mean"),
        (stddev * (min_value != max_value).cast("int")).alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    ]


def column_moments(
    df: DataFrame,
    columns: Sequence[str],
    sample: bool = True,
    name_col: str = "column_name",
) -> DataFrame:
    """Compute each column's count, mean, standard deviation, min and max in a single pass."""
    stats_df = melt(df, columns).groupBy("slot").agg(*moments("value", sample))
    return _with_column_names(stats_df, columns, name_col)


def describe_approx(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``describe`` in one pass, with quartiles within the relative ``rank_error``."""
    sketches_df = _sketch_quantiles(
        df, columns, list(QUARTILES.values()), rank_error / 2
    )
    quartiles = {name: col("quantiles")[i] for i, name in enumerate(QUARTILES)}
    return _select_summary_columns(sketches_df.withColumns(quartiles))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics for each column, with exact, linearly interpolated quartiles.

    The first pass finds an interval around each quartile using a sketch with bounded rank error.
    The second clamps values outside these intervals to an interval boundary. This preserves the
    sort order, and hence the quartiles, but leaves only about 2% of the values distinct to be
    shuffled and ranked.
    """
    margin = 3 * _BRACKET_ERROR
    probabilities = [
        p + offset for p in QUARTILES.values() for offset in (-margin, margin)
    ]
    sketches_df = materialize(
        _sketch_quantiles(df, columns, probabilities, _BRACKET_ERROR)
    )

    has_enough_values = col("value_count") >= 2 / _BRACKET_ERROR
    bounds = [
        when(has_enough_values, col("quantiles")[i])
        .otherwise(math.inf if i % 2 else -math.inf)
        .alias(f"edge_{i}")
        for i in range(len(probabilities))
    ]
    value = col("value")
    clamped = col(f"edge_{len(probabilities) - 1}")
    for i in reversed(range(0, len(probabilities), 2)):
        lower = col(f"edge_{i}")
        upper = col(f"edge_{i + 1}")
        clamped = when(value <= upper, greatest(value, lower)).otherwise(clamped)

    bounds_df = broadcast(sketches_df.select("slot", *bounds))
    counts_df = (
        melt(df, columns)
        .filter(value.isNotNull())
        .join(bounds_df, "slot")
        .groupBy("slot", clamped.alias("value"))
        .agg(count("*").alias("n"))
    )
    ranked_df = add_running_aggregates(counts_df, ["value"], ["slot"], sums=["n"])
    quartiles_df = ranked_df.groupBy("slot").agg(
        *(_quartile(name) for name in QUARTILES)
    )
    return _select_summary_columns(sketches_df.join(quartiles_df, "slot", "left"))


def _quartile(name: str) -> Column:
    position = QUARTILES[name] * (col("n_total") - 1)
    lower = F.max(when(col("n_before") <= floor(position), col("value")))
    upper = F.max(when(col("n_before") <= ceil(position), col("value")))
    return (lower + (upper - lower) * F.max(position - floor(position))).alias(name)


def _sketch_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: list[float], rank_error: float
) -> DataFrame:
    aggregates = [
        count("*").alias("row_count"),
        *moments("value"),
        percentile_approx("value", probabilities, math.ceil(1 / rank_error)).alias(
            "quantiles"
        ),
    ]
    stats_df = union_all(
        melt(df, columns[offset : offset + _SKETCHES_PER_TASK])
        .groupBy("slot")
        .agg(*aggregates)
        .withColumn("slot", col("slot") + offset)
        for offset in range(0, len(columns), _SKETCHES_PER_TASK)
    )
    return _with_column_names(stats_df, columns, "column_name").fillna(0, ["row_count"])


def _select_summary_columns(df: DataFrame) -> DataFrame:
    count_cols = ("row_count", "value_count")
    return df.select(
        "column_name", *count_cols, "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def _with_column_names(
    stats_df: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Join column names on ``slot``, returning one row per column even for empty input."""
    names_df = create_local_dataframe(
        stats_df.sparkSession, enumerate(columns), f"slot int, {name_col} string"
    )
    return names_df.join(broadcast(stats_df), "slot", "left").fillna(0, ["value_count"])


def overview(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, warehouse type and null count, plus the table's shape."""
    fields = df.schema.fields
    counts_sql = ", ".join(f"count({quoted(field.name)})" for field in fields)
    counts_df = df.agg(
        count("*").alias("row_count"), expr(f"array({counts_sql})").alias("filled")
    )
    schema_df = create_local_dataframe(
        df.sparkSession,
        [
            (i, field.name, to_warehouse_type(field.dataType))
            for i, field in enumerate(fields)
        ],
        "slot int, column_name string, column_type string",
    )
    return (
        counts_df.select("row_count", posexplode("filled").alias("slot", "filled"))
        .join(schema_df, "slot")
        .select(
            (col("slot") + 1).alias("ordinal"),
            "column_name",
            "column_type",
            "row_count",
            lit(len(fields)).alias("column_count"),
            (col("row_count") - col("filled")).alias("null_count"),
        )
    )


def first_rows(df: DataFrame, key_col: str, num_rows: int = 5) -> DataFrame:
    """Return the lowest-key rows. The cutoff is computed first so the wide scan can skip blocks."""
    key = col(quoted(key_col))
    cutoff = df.select(key).orderBy(key).limit(num_rows).agg(F.max(key)).first()[0]
    return df.filter(key.isNull() | (key <= lit(cutoff))).orderBy(key).limit(num_rows)


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, share and rank (most frequent first) of each column's non-null values."""
    strings_df = df.select(
        *(col(quoted(name)).cast("string").alias(name) for name in columns)
    )
    counts_df = (
        strings_df.unpivot([], None, "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"), lit(1).alias("values"))
    )
    order_by = [desc("row_count"), "value"]
    return add_running_aggregates(
        counts_df, order_by, ["column_name"], sums=["row_count", "values"]
    ).select(
        "column_name",
        "value",
        "row_count",
        (col("row_count") / col("row_count_total")).alias("share"),
        (col("values_before") + 1).cast("int").alias("share_rank"),
    )


def histogram(counts_df: DataFrame, group_col: str, num_bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram over each group's range from (group, ``value``, ``n``) rows.

    Each group is processed by a single task, so the cardinality of its values must be bounded.
    Bins include their lower edge, and the last bin also includes its upper edge. A group with
    only one distinct value gets a range of width 1.
    """
    window = Window.partitionBy(group_col)
    value = col("value").cast("double")
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    with_bounds_df = counts_df.withColumns(
        {"low": min_value - padding, "high": max_value + padding}
    )

    def bin_edge(index: Column | int) -> Column:
        return col("low") + index * (col("high") - col("low")) / num_bins

    bin_index = sum(
        ((value >= bin_edge(i)).cast("int") for i in range(1, num_bins)), lit(0)
    )
    bin_counts = [
        F.sum(when(col("place") == i, col("n")).otherwise(0)) for i in range(num_bins)
    ]
    return (
        with_bounds_df.withColumn("place", bin_index)
        .groupBy(group_col, "low", "high")
        .agg(array(*bin_counts).alias("filled"))
        .select("*", posexplode("filled").alias("bin", "value_count"))
        .select(
            group_col,
            "bin",
            bin_edge(col("bin")).alias("lower_edge"),
            bin_edge(col("bin") + 1).alias("upper_edge"),
            "value_count",
        )
    )


def moment_histograms(stats_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute histograms of ``mean`` and ``std`` from a DataFrame with one row per feature."""
    values_df = stats_df.unpivot([], ["mean", "std"], "statistic", "value").dropna()
    histogram_df = histogram(values_df.withColumn("n", lit(1)), "statistic", num_bins)
    return histogram_df.withColumnRenamed("value_count", "feature_count")
