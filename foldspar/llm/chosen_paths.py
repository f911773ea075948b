"""Candidate generation for a similarity join, based on Christiani, Pagh and Sivertsen, "Scalable and
Robust Set Similarity Join".

A set's tokens are the (position, value) pairs of its MinHash sketch. Each *run* starts with all
sets in one bucket. A bucket is split on the tokens at ``1 / threshold`` sampled positions on
average, so a similar pair is expected to share one child. Splitting continues until a bucket is

- *small*: its sketches are compared pairwise, and pairs with enough matches become candidates, or
- *dense*: its sets are too similar for a split to separate, so it is emitted as a *dense cluster*.

Spark splits buckets that are too large for one task; the rest are searched within tasks. Enough
runs execute in parallel to find a pair at the threshold with the target recall. Few buckets need
many splits, so the first round is shallow and only its unresolved sets go on to a deeper round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
    zip_with,
)

from foldspar.llm import arrays
from foldspar.llm.corpus import Materialiser, group_count
from foldspar.llm.shingles import SKETCH_SIZE
from foldspar.operators.joins import union_all

ROUND_DEPTHS = (4, 12)

_PAIR, _CROWD, _OPEN = range(3)
_RESULT_SCHEMA = "kind int, node long, other long"
_MIN_DENSE_CLUSTER_SIZE = 6


@dataclass(frozen=True)
class PathSearchParams:
    """Search parameters. ``recall`` is the minimum probability of finding a pair at ``threshold``.

    Buckets of up to ``small_bucket`` sets are compared pairwise, and buckets of up to ``task_sets``
    sets are searched within a single task.
    """

    threshold: float = 0.8
    recall: float = 0.99
    small_bucket: int = 32
    task_sets: int = 16_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold and recall must lie above 0, up to 1 and below 1"
            )

    @cached_property
    def _agreements(self) -> np.ndarray:
        """Binomial PMF of the number of matching sketch positions for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching sketch positions, set to use at most 1% of the false-negative budget."""
        return int(self._agreements.cumsum().searchsorted((1 - self.recall) / 100))

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed to meet the per-round recall target at ``depth``."""
        match_rates = np.arange(self.least_agreement, SKETCH_SIZE + 1) / SKETCH_SIZE
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        survival_prob = np.ones(len(match_rates))
        for _ in range(depth):
            miss_prob = 1 - match_rates * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        max_miss_rate = 0.99 * (1 - self.recall) / len(ROUND_DEPTHS)
        runs = 1
        while (
            self._agreements[self.least_agreement :] @ (1 - survival_prob) ** runs
            > max_miss_rate
        ):
            runs += 1
        return runs


def candidates(
    sets: DataFrame, params: PathSearchParams, materialise: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and dense-cluster edges for sets with ``node`` and ``sketch`` columns.

    Buckets still unresolved at the maximum depth are treated as dense clusters, so none is dropped.
    """
    sets = sets.select("node", "sketch")
    round_results = []
    for depth in ROUND_DEPTHS:
        results = union_all(_run_search_round(sets, depth, params, materialise))
        round_results.append(results)
        unresolved = results.filter(col("kind") == _OPEN)
        if unresolved.isEmpty():
            break
        sets = materialise(sets.join(unresolved, "node", "left_semi"))
    results = union_all(round_results)
    return tuple(
        results.filter(col("kind") == kind).drop("kind") for kind in (_PAIR, _CROWD)
    )


def _run_search_round(
    sets: DataFrame, depth: int, params: PathSearchParams, materialise: Materialiser
) -> Iterator[DataFrame]:
    unresolved_kind = _CROWD if depth == ROUND_DEPTHS[-1] else _OPEN
    runs = sets.withColumn(
        "run", explode(sequence(lit(1), lit(params.runs_for(depth))))
    )
    parents = runs.withColumn("path", xxhash64("run", lit(depth), lit(params.seed)))
    is_large = col("size") > params.task_sets
    for splits_left in reversed(range(depth)):
        members = _split(parents, params.threshold)
        pivot = min_by("node", xxhash64("path", "node")).alias("pivot")
        sizes = members.groupBy("path").agg(count("*").alias("size"), pivot)
        buckets = materialise(sizes.filter(col("size") > 1))
        agg_exprs = F.sum(when(~is_large, col("size"))), F.max(is_large)
        num_rows, has_large = buckets.agg(*agg_exprs).first()

        task_members = members.join(
            buckets.filter(~is_large), "path", "left_semi"
        ).join(sets, "node")
        yield materialise(
            _search_in_tasks(
                task_members, num_rows, splits_left, unresolved_kind, params
            )
        )
        if not has_large:
            return
        large_members = materialise(
            _with_density(members, buckets.filter(is_large), sets, materialise)
        )
        is_dense = col("agreement") >= params.least_agreement
        leaf_members = large_members.filter(is_dense) if splits_left else large_members
        kind = when(is_dense, _CROWD).otherwise(unresolved_kind)
        yield leaf_members.select(
            kind.alias("kind"), "node", col("pivot").alias("other")
        )
        parents = large_members.filter(~is_dense).join(sets, "node")


def _split(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to its child buckets, dropping the sketch as most buckets are singletons."""
    uniform_sample = shiftrightunsigned(xxhash64("path"), 11) / 2**53
    branches = explode(sequence(lit(1), floor(uniform_sample + 1 / threshold)))
    position = pmod(xxhash64("path", "branch"), lit(SKETCH_SIZE)).cast("int")
    child_path = xxhash64("path", "branch", get("sketch", position))
    return members.withColumn("branch", branches).select(
        child_path.alias("path"), "node"
    )


def _with_density(
    members: DataFrame, buckets: DataFrame, sets: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Return members of ``buckets`` with ``agreement``, the bucket's mean matches to its pivot."""
    pivots = materialise(buckets.join(sets.toDF("pivot", "pivot_sketch"), "pivot"))
    matches = zip_with("sketch", "pivot_sketch", lambda x, y: x == y)
    density = (
        members.join(pivots, "path")
        .join(sets, "node")
        .groupBy("path", "pivot")
        .agg(avg(size(array_remove(matches, False))).alias("agreement"))
    )
    return members.join(materialise(density), "path")


def _search_in_tasks(
    members: DataFrame,
    num_rows: int | None,
    splits_left: int,
    unresolved_kind: int,
    params: PathSearchParams,
) -> DataFrame:
    def search_partition(buckets: pa.Table) -> pa.Table:
        nodes, first_idx, row = np.unique(
            buckets["node"], return_index=True, return_inverse=True
        )
        sketch = buckets["sketch"].take(first_idx).combine_chunks().flatten().to_numpy()
        sketch = sketch.reshape(-1, SKETCH_SIZE)
        results = _search_buckets(
            buckets["path"].to_numpy(),
            row,
            sketch,
            splits_left,
            unresolved_kind,
            params,
        )
        tables = (
            pa.table(
                {
                    "kind": np.full(len(a), kind, np.int32),
                    "node": nodes[a],
                    "other": nodes[b],
                }
            )
            for kind, a, b in results
        )
        return (
            pa.concat_tables(tables)
            .group_by(["kind", "node", "other"], False)
            .aggregate([])
        )

    num_tasks = group_count(members.sparkSession, num_rows, params.task_sets)
    assigned = members.withColumn("task", pmod("path", lit(num_tasks)).cast("int"))
    return (
        assigned.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(search_partition, _RESULT_SCHEMA)
    )


def _search_buckets(
    path: np.ndarray,
    row: np.ndarray,
    sketch: np.ndarray,
    splits_left: int,
    unresolved_kind: int,
    params: PathSearchParams,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Recursively search a batch of buckets, where rows with the same path form one bucket."""
    order = np.lexsort((arrays.mix64(path + row), path))
    path, row = path[order], row[order]
    bucket_starts = arrays.run_starts(path)
    sizes = np.diff(bucket_starts, append=len(path))
    bucket, position = arrays.spread(sizes)
    pivot = row[bucket_starts][bucket]

    def count_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (sketch[left] == sketch[right]).sum(axis=1)

    pivot_matches = (
        np.bincount(bucket, count_matches(row, pivot), len(sizes)) - SKETCH_SIZE
    )
    is_dense = (sizes >= _MIN_DENSE_CLUSTER_SIZE) & (
        pivot_matches >= params.least_agreement * (sizes - 1)
    )
    is_dense = is_dense[bucket]
    is_small = (sizes <= params.small_bucket)[bucket]
    yield _CROWD, row[is_dense], pivot[is_dense]

    to_compare = np.flatnonzero(is_small & ~is_dense)
    for lag in range(1, params.small_bucket):
        to_compare = to_compare[position[to_compare] >= lag]
        left, right = row[to_compare], row[to_compare - lag]
        is_candidate = count_matches(left, right) >= params.least_agreement
        yield _PAIR, np.maximum(left, right)[is_candidate], np.minimum(left, right)[
            is_candidate
        ]

    unresolved = np.flatnonzero(~is_small & ~is_dense)
    if not splits_left or not len(unresolved):
        yield unresolved_kind, row[unresolved], pivot[unresolved]
        return
    path_hash = arrays.mix64(path[unresolved])
    parent, branch = arrays.spread(
        ((path_hash >> 11) / 2**53 + 1 / params.threshold).astype(int)
    )
    branch_hash = arrays.mix64(path_hash[parent] + branch.view(np.uint64))
    row = row[unresolved][parent]
    child_paths = branch_hash.view(np.int64) + sketch[row, branch_hash % SKETCH_SIZE]
    yield from _search_buckets(
        child_paths, row, sketch, splits_left - 1, unresolved_kind, params
    )
