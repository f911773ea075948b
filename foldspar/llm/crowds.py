"""Count exact similarity links within dense clusters without materialising the pairs.

Each set is encoded as its symmetric difference from the cluster root, which is compact and
preserves all distances. Large clusters are partitioned into blocks. Each pair of blocks, a *tile*,
is compared with one matrix product in one task and returns at most one row per set. The cost is
still quadratic in a cluster's distinct texts, which is unavoidable for an exact link count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from foldspar.llm import arrays
from foldspar.llm.corpus import Materialiser

BLOCK_SETS = 1024

# When sizing blocks, this many shingles in a set's difference count as one additional set.
_SHINGLES_PER_SLOT = 512
_MIN_BLOCK_SIZE = 128
_COLUMN_BATCH_SIZE = 1024
_TOLERANCE = 1e-9


def is_similar(overlap, size_sum, threshold: float):
    """Return whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap >= size_sum * (threshold / (1 + threshold)) - _TOLERANCE


def find_cluster_links(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    block_size: int,
    materialise: Materialiser,
) -> DataFrame:
    """Return rows of ``node``, a partial ``linked_copies`` count and a connected node, ``other``.

    ``members`` has ``node`` and ``root``; ``sets`` has ``node``, ``copies`` and ``shingles``. Each
    link is counted in exactly one row per endpoint.
    """
    roots = sets.select(col("node").alias("root"), col("shingles").alias("usual"))
    symmetric_diff = concat(
        array_except("shingles", "usual"), array_except("usual", "shingles")
    )
    diffs = materialise(
        members.join(sets, "node")
        .join(roots, "root")
        .withColumns({"size": F.size("shingles"), "difference": symmetric_diff})
        .drop("shingles", "usual")
    )
    num_slots = F.sum(1 + F.size("difference") / _SHINGLES_PER_SLOT)
    # Use smaller blocks than required when that gives every partition a tile.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_blocks = least(
        ceil(num_slots / _MIN_BLOCK_SIZE), lit(math.isqrt(2 * num_partitions))
    )
    num_blocks = greatest(ceil(num_slots / block_size), min_blocks).alias("blocks")
    block_counts = materialise(diffs.groupBy("root").agg(num_blocks))

    # Assign each cluster's tiles to tasks round-robin.
    tile_idx = expr("high * (high + 1) DIV 2 + low")
    task_id = pmod(F.hash("root") + tile_idx, lit(num_partitions))

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold)

    return (
        diffs.join(block_counts, "root")
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("facing", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .withColumn("task", task_id.cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "root", "low", "high")
        .applyInArrow(compare_tile, "node long, linked_copies long, other long")
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    columns = "node", "copies", "size", "block"
    node, copies, size, block = (tile[name].to_numpy() for name in columns)
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingles, offsets = arrays.flatten_list_array(tile["difference"].combine_chunks())
    # Overlap of two sets = overlap of their differences + (size - difference size) / 2 for each.
    correction = (size - np.diff(offsets)) / 2
    overlap = (
        _count_overlaps(shingles, offsets, left, right)
        + correction[left, None]
        + correction[right]
    )
    is_link = is_similar(overlap, size[left, None] + size[right], threshold)
    is_link &= left[:, None] != right

    linked_copies = np.zeros(len(node), np.int64)
    linked_copies[left], linked_copies[right] = (
        is_link @ copies[right],
        copies[left] @ is_link,
    )
    roots = _find_component_roots(is_link, left, right, len(node))
    links = {"node": node, "linked_copies": linked_copies, "other": node[roots]}
    return pa.table(links).filter(linked_copies > 0)


def _count_overlaps(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each (left, right) pair of sets. Not valid for self-pairs."""
    order = shingles.argsort()
    row = arrays.spread(np.diff(offsets))[0][order]
    is_first = arrays.changes(shingles[order])
    is_repeated = ~(is_first & np.roll(is_first, -1))
    row = row[is_repeated]
    column = is_first[is_repeated].cumsum() - 1
    num_columns = column[-1] + 1 if len(column) else 0
    overlaps = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*column.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(offsets) - 1, min(num_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[row[batch], column[batch] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _find_component_roots(
    is_link: np.ndarray, left: np.ndarray, right: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return the lowest row index in each set's connected component within the tile."""
    roots, (a, b) = np.arange(num_sets, dtype=np.int32), is_link.nonzero()
    a, b = roots[left][a], roots[right][b]
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots
