"""Row numbers and running aggregates over groups of any size.

A standard window processes each group in a single task. These operators range-partition the rows
instead, so a large group spans many partitions. Each partition is processed independently and
combined with the aggregates of the preceding partitions; the only window over a whole group runs
on one summary row per partition.

Group columns must not be null, and the sort keys must define a total order within each group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    size,
    spark_partition_id,
    when,
)

from foldspar.operators.joins import join_lookup
from foldspar.storage import materialize

_WORD_BITS = 6
_BLOCK_BITS = 16
# Number of rows a task can sort without spilling.
_TASK_ROWS = 2**19


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    output_col: str = "row_no",
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, beginning at ``start``."""
    partitioned = _range_partition(df, order_by, within)
    keys = [*within, "_slice"]
    sizes = partitioned.groupBy(*keys).agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    rows_before = coalesce(
        F.sum("_size").over(_preceding_slices_window(within)), lit(0)
    )
    offsets = sizes.select(*keys, (rows_before - col("_first") + start).alias("_shift"))
    return (
        partitioned.join(_broadcast_if_ungrouped(offsets, within), keys)
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop("_slice", "_place", "_shift")
    )


def add_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within each group, ordered by ``order_by``.

    For each column ``x`` in ``sums``, add ``x_before`` (sum of the preceding rows) and ``x_total``
    (group total). For each in ``minima``, add ``x_so_far`` (minimum through the current row).
    """
    partitioned = _range_partition(df, order_by, within)
    keys = [*within, "_slice"]
    preceding_window = _preceding_slices_window(within)
    group_window = Window.partitionBy(*within)
    partition_aggs = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(x).alias(x) for x in sums), *(F.min(x).alias(x) for x in minima))
        .select(
            *keys,
            *(
                coalesce(F.sum(x).over(preceding_window), lit(0)).alias(f"{x}_before")
                for x in sums
            ),
            *(F.sum(x).over(group_window).alias(f"{x}_total") for x in sums),
            *(F.min(x).over(preceding_window).alias(f"{x}_so_far") for x in minima),
        )
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{x}_before": col(f"{x}_before") + F.sum(x).over(local_window) - col(x)
        for x in sums
    }
    running_mins = {
        f"{x}_so_far": least(f"{x}_so_far", F.min(x).over(local_window)) for x in minima
    }
    joined = partitioned.join(_broadcast_if_ungrouped(partition_aggs, within), keys)
    return joined.withColumns(running_sums | running_mins).drop("_slice", "_place")


def line_positions(
    lines: DataFrame, file_col: str, line_col: str = "line_no"
) -> DataFrame:
    """Deduplicate on (file, line) and add a consecutive, 0-based ``row_no``.

    Files are bucketed by line number into blocks of bounded size, so the rows need neither a global
    sort nor a checkpoint. Block sizes come from 64-line bitmasks, which keeps the shuffle small and
    counts duplicate lines once.
    """
    block_sizes = (
        _line_masks(lines, file_col, line_col)
        .groupBy(
            file_col, shiftright("_word", _BLOCK_BITS - _WORD_BITS).alias("_block")
        )
        .agg(F.sum("_lines").alias("_lines"))
    )
    block_offsets = add_running_aggregates(
        block_sizes, [file_col, "_block"], sums=["_lines"]
    )
    index_in_block = (
        row_number().over(Window.partitionBy(file_col, "_block").orderBy(line_col)) - 1
    )
    return (
        lines.dropDuplicates([file_col, line_col])
        .withColumn("_block", shiftright(line_col, _BLOCK_BITS))
        .withColumn("_place", index_in_block)
        .join(
            block_offsets.select(file_col, "_block", "_lines_before"),
            [file_col, "_block"],
        )
        .select((col("_lines_before") + col("_place")).alias("row_no"), *lines.columns)
    )


def line_chunks(
    lines: DataFrame, file_col: str, chunk_size: int, line_col: str = "line_no"
) -> DataFrame:
    """Deduplicate on (file, line) and add a 1-based ``chunk_no`` for every ``chunk_size`` rows.

    Chunk boundaries are computed from the bitmasks alone. The rows are then shuffled just once,
    which puts each chunk in a single partition.
    """
    block_bits = min(max(chunk_size.bit_length() - 1, _WORD_BITS), _BLOCK_BITS)
    set_bits_sql = (
        f"filter(sequence(0, {2**_WORD_BITS - 1}), _bit -> getbit(_mask, _bit) = 1)"
    )
    start_bits_sql = f"filter({set_bits_sql}, (_bit, _at) -> (_lines_before + _at) % {chunk_size} = 0)"
    chunk_starts = when(
        pmod(-col("_lines_before"), lit(chunk_size)) < col("_lines"),
        expr(
            f"transform({start_bits_sql}, _bit -> shiftleft(_word, {_WORD_BITS}) + _bit)"
        ),
    )
    blocks = materialize(
        add_running_aggregates(
            _line_masks(lines, file_col, line_col), [file_col, "_word"], sums=["_lines"]
        )
        .groupBy(file_col, shiftright("_word", block_bits - _WORD_BITS).alias("_block"))
        .agg(
            expr(f"(min(_lines_before) + {chunk_size - 1}) DIV {chunk_size}").alias(
                "_begun"
            ),
            flatten(collect_list(chunk_starts)).alias("_firsts"),
            F.sum("_rows").alias("_rows"),
        )
    )
    total_rows, max_block_rows = (
        blocks.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
    )
    if max_block_rows > _TASK_ROWS:
        # Deduplicate map-side first, as this many duplicates would skew their chunk's partition.
        lines = lines.dropDuplicates([file_col, line_col])
    chunk_offset = size(
        F.filter("_firsts", lambda start_line: start_line <= col(line_col))
    )
    return (
        join_lookup(
            lines.withColumn("_block", shiftright(line_col, block_bits)),
            blocks,
            [file_col, "_block"],
        )
        .select(*lines.columns, (col("_begun") + chunk_offset).alias("chunk_no"))
        .repartition(max(math.ceil(total_rows / _TASK_ROWS), 2), "chunk_no")
        .dropDuplicates(["chunk_no", file_col, line_col])
    )


def bind_columns(left: DataFrame, right: DataFrame, how: str = "full") -> DataFrame:
    """Join two DataFrames on ``row_no``; ``in_both`` flags the matched rows."""
    return (
        left.withColumn("_left", lit(True))
        .join(right.withColumn("_right", lit(True)), "row_no", how)
        .withColumn("in_both", col("_left").isNotNull() & col("_right").isNotNull())
        .drop("_left", "_right")
    )


def _line_masks(lines: DataFrame, file_col: str, line_col: str) -> DataFrame:
    """Build a bitmask (``_mask``) of the lines present in each 64-line bucket (``_word``).

    ``_lines`` counts distinct lines, while ``_rows`` includes duplicates.
    """
    mask = bit_or(expr(f"shiftleft(1L, CAST({line_col} & {2**_WORD_BITS - 1} AS INT))"))
    return lines.groupBy(file_col, shiftright(line_col, _WORD_BITS).alias("_word")).agg(
        mask.alias("_mask"), bit_count(mask).alias("_lines"), count("*").alias("_rows")
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[str | Column], within: Sequence[str]
) -> DataFrame:
    """Range-partition and checkpoint, so the sampled boundaries are fixed before aggregation."""
    id_cols = {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    return materialize(df.orderBy(*within, *order_by).withColumns(id_cols))


def _preceding_slices_window(within: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _broadcast_if_ungrouped(summary: DataFrame, within: Sequence[str]) -> DataFrame:
    """Broadcast an ungrouped summary, which is safe as it has one row per shuffle partition."""
    return summary if within else broadcast(summary)
