"""Operators for a long sensor recording split across multiple files.

A signal has the columns ``file_id``, ``line_no``, ``acoustic_data`` (a 16-bit reading) and
``time_to_failure``. Samples are ordered by file, then line, and may contain duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    percentile,
    sqrt,
    try_divide,
    when,
)

from foldspar.operators.ordering import line_positions
from foldspar.operators.profile import QUARTILES, histogram, moments

SEGMENT_ROWS = 150_000


def numbered(signal_df: DataFrame) -> DataFrame:
    """Deduplicate samples and add ``row_no``, their global position in the signal."""
    return line_positions(signal_df, "file_id")


def summarize_segments(
    signal_df: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Summarize consecutive segments of ``segment_rows`` samples, spanning files and gaps."""
    labeled_row_no = when(col("time_to_failure").isNotNull(), col("row_no"))
    return (
        numbered(signal_df)
        .groupBy(expr(f"row_no DIV {segment_rows}").alias("segment_no"))
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") == segment_rows).alias("is_full"),
            *moments("acoustic_data"),
            max_by("time_to_failure", labeled_row_no).alias("last_time_to_failure"),
        )
    )


def file_profile(signal_df: DataFrame) -> DataFrame:
    """Compute exact reading statistics and counts of duplicate and missing lines for each file.

    Each file is pre-aggregated to one row per distinct reading, which gives at most 65,537 rows
    regardless of file size.
    """
    reading_counts_df = (
        signal_df.groupBy("file_id", "line_no", "acoustic_data")
        .count()
        .groupBy("file_id", "acoustic_data")
        .agg(
            F.count("*").alias("n"),
            F.sum("count").alias("stored"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    value = col("acoustic_data")
    row_count = F.sum("n")
    weight = when(value.isNotNull(), col("n")).cast("decimal(19,0)")
    count = F.sum(weight)
    total = F.sum(weight * value)
    sum_squares = F.sum(weight * value * value)
    variance_numerator = (count * sum_squares - total * total).cast("double")
    quartiles = percentile(value, list(QUARTILES.values()), col("n"))
    return reading_counts_df.groupBy("file_id").agg(
        row_count.alias("row_count"),
        (F.sum("stored") - row_count).alias("copy_count"),
        (F.max("last_line") - F.min("first_line") + 1 - row_count).alias("lost_count"),
        coalesce(count.cast("bigint"), lit(0)).alias("value_count"),
        (total.cast("double") / count).alias("mean"),
        sqrt(try_divide(variance_numerator, count * (count - 1))).alias("std"),
        F.min(value).alias("min_value"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max(value).alias("max_value"),
    )


def reading_histogram(signal_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Bin each file's readings, including duplicates, from at most 65,536 value counts per file."""
    counts_df = (
        signal_df.filter(col("acoustic_data").isNotNull())
        .groupBy("file_id", col("acoustic_data").alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return histogram(counts_df, "file_id", num_bins)
