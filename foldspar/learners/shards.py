"""Cached training shards, and the aggregation passes that iterative learners run over them.

A pass is one Spark query. The current model state is broadcast, each task sums gradients or
histograms over the blocks of its shard, and the partial sums are merged by key. There are always
multiple shards. Rows are hash-partitioned by key, so no class or fold can skew a task, and a lost
shard is reloaded from its checkpoint. Binned rows that are likely to contain duplicates are
range-partitioned instead, which co-locates identical rows so that they can be deduplicated.

Each pass has a byte budget: an aggregator that would exceed the broadcast limit, or make a task
emit more than ``spark.foldspar.sumsBytes``, is deferred to a later pass. When sums are large, each
task runs a subset of the aggregators over several shards, so fewer partial sums are shuffled.
"""

from __future__ import annotations

import gc
import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cache, cached_property, partial
from itertools import groupby, islice, pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from foldspar.functions.draws import ticket
from foldspar.functions.matrices import (
    as_matrix,
    pack_rows,
    take_unchecked,
    unpack_rows,
)
from foldspar.learners.examples import Examples
from foldspar.learners.near_copies import NearDuplicateColumns
from foldspar.operators.joins import union_all
from foldspar.session import (
    BROADCAST_BYTES,
    checked_broadcast,
    shuffle_cleanup,
    ship_package,
    small_arrow_batches,
)
from foldspar.storage import materialize

Arrays = TypeVar("Arrays", bound=tuple[np.ndarray, ...])

SHARD_BYTES_SETTING = "spark.foldspar.shardBytes"
SUMS_BYTES_SETTING = "spark.foldspar.sumsBytes"
_DEFAULTS = {SHARD_BYTES_SETTING: 2**30, SUMS_BYTES_SETTING: 64 * 2**20}

_BLOCK_BYTES = 32 * 2**20
_DERIVED_BYTES = 192 * 2**20
# Spark copies a value many times when sending it to Python; chunks this size fit in the CPU cache.
_PIECE_BYTES, _PIECES_PER_BATCH = 2**18, 8
# A chunk of sums is stored densely if at least this fraction of it is nonzero.
_FULL_SHARE = 0.85
_WORKING_BYTES_PER_ROW = 64
# Random values are generated in chunks of this size, which fit in the CPU cache during hashing.
_DRAWS_AT_ONCE = 2**15
_FEWEST_SHARDS, _AMPLE_ROWS = 2, 20_000
# Binned rows of at most this many bits are likely to have duplicates in a large table.
_COARSE_ROW_BITS = 128
_MOST_LANES = 16
_FAN_IN = 16
# Number of shards to coalesce per task, and the aggregator output size that triggers coalescing.
_POOLED_SHARDS, _POOLING_BYTES = 4, 8 * 2**20
# Transferring one byte of sums takes about as long as aggregating this many input cells.
_CELLS_PER_SUMS_BYTE = 3
# Partial sums up to this size are merged on the driver without another shuffle. The larger limit
# applies only at the minimum shard count, so the driver does not collect more as a table grows.
_GATHERED_BYTES = 2**17
_SMALL_TABLE_GATHERED_BYTES = 12 * 2**20
# Approximate bytes of sums, or of scanned rows, that justify an additional task.
_TASK_SUMS_BYTES = 6 * 2**20
_TASK_ROWS_BYTES = 4 * 2**20

_KEYS = ("work", "part", "task")
_SUMS = StructType([StructField(key, IntegerType()) for key in _KEYS]).add(
    "sums", "binary"
)
_BIN_TYPE = np.uint8
_ROW_FACTS = {"label": np.int32, "fold": np.int32, "ticket": np.int64}
_ARRAYS = ("x", *_ROW_FACTS, "memo", "first_ticket", "copies")
_BLOCKS = ", ".join([*(f"{name} binary" for name in _ARRAYS), "ends_block boolean"])


@dataclass(frozen=True)
class Shard:
    """A block of a shard's rows. ``memo`` holds the values accumulated by ``Shards.remembering``.

    Bin indices are stored in column-major order, with rows grouped by fold. If many rows have the
    same bins, label and fold, as with one-hot features, they are deduplicated. ``first_ticket`` is
    then each row's offset into ``ticket``, the per-example hashes, so every example keeps its own
    random draws. For near-duplicate columns (``copies``), only the differing cells are cached.
    """

    x: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    ticket: np.ndarray
    memo: np.ndarray | None
    first_ticket: np.ndarray | None = None
    copies: NearDuplicateColumns | None = None
    _derived: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def derived(self, func: Callable[..., Arrays], *args: Hashable) -> Arrays:
        """Return ``func(self, *args)``, cached for the task's other aggregators if it fits."""
        if (key := (func, *args)) in self._derived:
            return self._derived[key][0]
        arrays = func(self, *args)
        size = sum(array.nbytes for array in arrays if array is not self.x)
        if size + sum(nbytes for _, nbytes in self._derived.values()) <= _DERIVED_BYTES:
            self._derived[key] = arrays, size
        return arrays

    def per_row(self, values: np.ndarray | float) -> np.ndarray:
        """Sum per-example values for each stored row; a scalar applies to every example."""
        if self.first_ticket is None:
            return np.broadcast_to(values, self.label.shape)
        if np.ndim(values) and values.dtype == bool:
            return np.diff(
                _count_flags_before(values, self.first_ticket),
                append=np.count_nonzero(values),
            )
        if np.ndim(values):
            return np.add.reduceat(values.astype(float, copy=False), self.first_ticket)
        return values * np.diff(self.first_ticket, append=len(self.ticket))

    def uniform(self, seed: int) -> np.ndarray:
        """Draw a uniform value in (0, 1) per example, determined only by its key and the seed."""
        mask, mult_a, mult_b = (
            np.random.SeedSequence(seed).generate_state(3, np.uint64) | 1
        )
        hashes = self.ticket.view(np.uint64)
        draws = np.empty(len(self.ticket))
        for chunk in (
            slice(i, i + _DRAWS_AT_ONCE) for i in range(0, len(draws), _DRAWS_AT_ONCE)
        ):
            mixed = np.bitwise_xor(
                hashes[chunk], mask, out=draws[chunk].view(np.uint64)
            )
            mixed *= mult_a
            mixed ^= mixed >> 32
            mixed *= mult_b
            # Use the top 52 bits as the mantissa of a float in [1, 2).
            mixed >>= 12
            mixed |= np.float64(1).view(np.uint64)
            draws[chunk] -= 1 - 2**-53
        return draws


class Aggregator(ABC):
    """An aggregation computed over all rows in a pass."""

    @property
    @abstractmethod
    def sums_bytes(self) -> int:
        """Total size in bytes of the arrays returned by ``measure``."""

    @property
    def cells(self) -> float:
        """Estimated cells aggregated over all rows, if that varies widely between aggregators."""
        return 0

    @abstractmethod
    def measure(self, shard: Shard) -> Iterable[np.ndarray]:
        """Compute a block's partial sums; the array count and shapes must match across blocks."""

    def conclude(self, part: int, sums: np.ndarray) -> Any:
        """Compute the final result for one array from ``measure``, summed over all rows."""
        return sums


@dataclass
class _PassPlan:
    """Pickled aggregators by ID, and their assignment to lanes."""

    pools: int
    lanes: list[list[int]]
    loads: list[int]
    efforts: list[float]
    works: dict[int, bytes] = field(default_factory=dict)
    state_bytes: int = 0

    def lanes_within(self, load: int) -> list[int]:
        """Return the lanes that are empty or hold at most ``load`` bytes of sums."""
        return [
            lane
            for lane, lane_load in enumerate(self.loads)
            if lane_load <= max(load, 0)
        ]


class Shards:
    """Rows cached in ``count`` shards. Each task reads a pool of one or more coalesced shards.

    With more cores than pools, up to ``lanes`` tasks read each pool and split the aggregators.
    """

    def __init__(
        self, blocks_df: DataFrame, dtype: np.dtype, num_shards: int, size: int
    ):
        self._blocks = blocks_df.persist()
        self._dtype = dtype
        self._spark = blocks_df.sparkSession
        self._cores = self._spark.sparkContext.defaultParallelism
        self._size, self.count = size, num_shards
        self.budget = _get_int_conf(blocks_df, SUMS_BYTES_SETTING)

    def lanes(self, sizes: Sequence[int]) -> int:
        """Return how many tasks can share aggregators with these output sizes, once split."""
        return self._lanes(self._pools(sizes, _MOST_LANES))

    def conclusions(self, aggs: Sequence[Aggregator]) -> list[list]:
        """Return each aggregator's final results, using as many passes as the budget requires."""
        results = [[] for _ in aggs]
        for plan in self._passes(aggs):
            for agg_id, _, result in sorted(self._run(plan), key=lambda item: item[:2]):
                results[agg_id].append(result)
        return results

    def totals(self, aggs: Sequence[Aggregator]) -> list[np.ndarray]:
        """Return the sums of aggregators that each emit one model-sized array, e.g. a gradient."""
        return [sums for (sums,) in self.conclusions(aggs)]

    def remembering(self, addend: Broadcast, checkpoint: bool) -> Shards:
        """Return new shards with the result of a broadcast function of ``x`` added to ``memo``."""
        blocks_df = self._blocks.mapInArrow(
            partial(_add_to_memo, addend, self._dtype), _BLOCKS
        )
        blocks_df = materialize(blocks_df) if checkpoint else blocks_df
        return Shards(blocks_df, self._dtype, self.count, self._size)

    def broadcast(self, value: object) -> Broadcast:
        return checked_broadcast(self._spark, value)

    def release(self) -> None:
        self._blocks.unpersist()

    def _pools(self, sizes: Sequence[int], num_aggs: int) -> int:
        """Return the pool count, coalescing only as far as the aggregators can keep cores busy."""
        if max(sizes, default=0) <= _POOLING_BYTES and sum(sizes) <= self.budget:
            return self.count
        min_pools = max(
            self.count / _POOLED_SHARDS, self._cores / min(num_aggs, _MOST_LANES)
        )
        return min(max(math.ceil(min_pools), _FEWEST_SHARDS), self.count)

    def _lanes(self, num_pools: int) -> int:
        return min(max(self._cores // num_pools, 1), _MOST_LANES)

    def _passes(self, aggs: Sequence[Aggregator]) -> Iterator[_PassPlan]:
        """Plan passes, assigning the costliest aggregators first to the least busy lane with room.

        An aggregator that exceeds the budget gets a lane of its own.
        """
        plan = None
        sizes = [agg.sums_bytes for agg in aggs]
        pools = self._pools(sizes, len(aggs))
        tasks = (
            sum(sizes) / _TASK_SUMS_BYTES
            + len(aggs) * self._size / pools / _TASK_ROWS_BYTES
        )
        lanes = min(math.ceil(tasks), self._lanes(pools))
        costs = [
            _CELLS_PER_SUMS_BYTE * n + agg.cells / pools for n, agg in zip(sizes, aggs)
        ]
        for cost, size, agg_id in sorted(
            zip(costs, sizes, range(len(aggs))), reverse=True
        ):
            state = pickle.dumps(aggs[agg_id], pickle.HIGHEST_PROTOCOL)
            if plan and (
                not plan.lanes_within(self.budget - size)
                or plan.state_bytes + len(state) > BROADCAST_BYTES // 4
            ):
                yield plan
                plan = None
            plan = plan or _PassPlan(
                pools, [[] for _ in range(lanes)], [0] * lanes, [0.0] * lanes
            )
            lane = min(
                plan.lanes_within(self.budget - size), key=plan.efforts.__getitem__
            )
            plan.lanes[lane].append(agg_id)
            plan.loads[lane] += size
            plan.efforts[lane] += cost
            plan.works[agg_id] = state
            plan.state_bytes += len(state)
        if plan:
            yield plan

    def _run(self, plan: _PassPlan) -> list[tuple[int, int, Any]]:
        plan_bc = self.broadcast(plan)
        num_lanes = sum(map(bool, plan.lanes))
        try:
            lanes_df = self._in_lanes(plan.pools, num_lanes)
            sums_df = lanes_df.mapInArrow(
                partial(_measure, plan_bc, self._dtype), _SUMS
            )
            num_tasks = plan.pools * num_lanes
            while num_tasks > _FAN_IN * num_lanes:
                num_tasks = math.ceil(num_tasks / _FAN_IN)
                grouped_df = sums_df.repartitionById(
                    num_tasks, expr(f"int(task DIV {_FAN_IN})")
                )
                sums_df = grouped_df.mapInArrow(
                    lambda parts: _serialize_totals(
                        _merge_packed_sums(_iter_packed_sums(parts))
                    ),
                    _SUMS,
                )
            remaining_bytes = math.ceil(num_tasks / num_lanes) * sum(plan.loads)
            limit = (
                _GATHERED_BYTES
                if self.count > _FEWEST_SHARDS
                else _SMALL_TABLE_GATHERED_BYTES
            )
            if remaining_bytes <= min(limit, self.budget):
                parts = ((row.work, row.part, row.sums) for row in sums_df.collect())
                return list(_finalize_totals(plan, _merge_packed_sums(parts)))
            num_reducers = min(
                math.ceil(remaining_bytes / 2 / _TASK_SUMS_BYTES), self._cores
            )
            keyed_df = sums_df.repartitionById(num_reducers, self._key)
            results = keyed_df.mapInArrow(
                partial(_finalize_partition, plan_bc), _SUMS
            ).collect()
            return [(row.work, row.part, pickle.loads(row.sums)) for row in results]
        finally:
            plan_bc.destroy()

    @cached_property
    def _key(self):
        return F.col("work") + F.col("part")

    @cached_property
    def _in_lanes(self) -> Callable[[int, int], DataFrame]:
        blocks_df, num_shards = self._blocks, self.count

        @cache
        def replicate_per_lane(num_pools: int, num_lanes: int) -> DataFrame:
            pooled_df = (
                blocks_df.coalesce(num_pools) if num_pools < num_shards else blocks_df
            )
            return union_all(
                pooled_df.withColumn("lane", lit(i)) for i in range(num_lanes)
            )

        return replicate_per_lane


@contextmanager
def sharded(
    examples: Examples,
    encode: Callable[[np.ndarray], np.ndarray],
    block_rows: int | None = None,
) -> Iterator[Shards]:
    """Encode the features and cache the examples as shards until the context exits."""
    spark = examples.frame.sparkSession
    ship_package(spark)
    encoded = encode(np.zeros((1, examples.width)))
    row_bytes = encoded.nbytes + _WORKING_BYTES_PER_ROW
    num_shards = max(
        math.ceil(
            examples.size
            * row_bytes
            / _get_int_conf(examples.frame, SHARD_BYTES_SETTING)
        ),
        min(examples.size // _AMPLE_ROWS, spark.sparkContext.defaultParallelism),
        _FEWEST_SHARDS,
    )
    pack_udf = arrow_udf(
        lambda features: pack_rows(encode(as_matrix(features))), "binary"
    )
    rows_df = examples.frame.select(
        pack_udf("features").alias("x"),
        "label",
        "fold",
        ticket(F.col("key"), 0, "learning").alias("ticket"),
        pmod(ticket(F.col("key"), 0, "shard"), lit(num_shards))
        .cast("int")
        .alias("shard"),
    )
    block_rows = block_rows or math.ceil(_BLOCK_BYTES / row_bytes)
    build_blocks = partial(_in_blocks, block_rows, encoded.dtype)
    expect_duplicates = (
        encoded.dtype == _BIN_TYPE and examples.bins.row_bits <= _COARSE_ROW_BITS
    )
    if expect_duplicates and num_shards > _FEWEST_SHARDS:
        # The trailing ticket acts as a salt, spreading a very frequent row over several shards.
        keys = xxhash64("x", "label", "fold"), "ticket"
        partitioned_df = rows_df.repartitionByRange(
            num_shards, *keys
        ).sortWithinPartitions(*keys)
    else:
        partitioned_df = rows_df.repartitionById(num_shards, "shard")
    blocks_df = materialize(partitioned_df.mapInArrow(build_blocks, _BLOCKS))
    shards = Shards(blocks_df, encoded.dtype, num_shards, examples.size * row_bytes)
    try:
        with shuffle_cleanup(spark), small_arrow_batches(spark):
            yield shards
    finally:
        shards.release()


@contextmanager
def binned(examples: Examples) -> Iterator[Shards]:
    """Yield the shards of bin indices shared by all tree learners on the same examples."""
    with examples.sharing() as shared:
        yield shared.get(lambda: sharded(examples, examples.bins.encode))


def _get_int_conf(frame: DataFrame, name: str) -> int:
    return int(frame.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _count_flags_before(flags: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the flags set before each position, using a popcount on 64-bit words."""
    packed = np.packbits(flags, bitorder="little")
    words = np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view("<u8")
    word = positions >> 6
    bit = (positions & 63).astype(np.uint64)
    cum_counts = np.bitwise_count(words).cumsum(dtype=float)
    return take_unchecked(cum_counts, word) - np.bitwise_count(
        take_unchecked(words, word) >> bit
    )


def _in_blocks(
    block_rows: int, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch(block_rows, batches):
        metadata = (
            batch[name].to_numpy().astype(np_type)
            for name, np_type in _ROW_FACTS.items()
        )
        block = Shard(unpack_rows(batch["x"], dtype), *metadata, None)
        yield from _serialize_block(
            _sort_and_deduplicate(block) if dtype == _BIN_TYPE else block
        )


def _sort_and_deduplicate(block: Shard) -> Shard:
    """Group binned rows by fold, and deduplicate them if that removes at least a quarter."""
    metadata = np.column_stack([block.fold, block.label]).view(_BIN_TYPE)
    cells = np.hstack([metadata, block.x])
    rows = np.frombuffer(cells.tobytes(), f"V{cells.shape[1]}")
    order = rows.argsort(kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])).astype(np.int64)
    indices, starts = (
        (order[starts], starts) if len(starts) <= 0.75 * len(rows) else (order, None)
    )
    metadata = block.label[indices], block.fold[indices], block.ticket[order]
    x = np.asfortranarray(block.x[indices])
    return Shard(x, *metadata, None, starts, NearDuplicateColumns.of(x))


def _memory_order(array: np.ndarray) -> str:
    return "F" if array.dtype == _BIN_TYPE else "C"


def _rebatch(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size``; only the last may be shorter."""
    buffer, remaining = [], size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffer, batch[:remaining]])
            buffer, remaining, batch = [], size, batch[remaining:]
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < size:
        yield pa.concat_batches(buffer)


def _serialize_block(block: Shard) -> Iterator[pa.RecordBatch]:
    """Serialize a block as consecutive rows, each holding an equal chunk of every array's bytes."""
    if block.copies:
        pickled = np.frombuffer(pickle.dumps(block.copies), np.uint8)
        block = replace(block, x=block.copies.originals_in(block.x), copies=pickled)
    arrays = (getattr(block, name) for name in _ARRAYS)
    buffers = [
        b"" if array is None else array.tobytes(_memory_order(array))
        for array in arrays
    ]
    count = math.ceil(sum(map(len, buffers)) / _PIECE_BYTES)
    for i in range(count):
        chunk = (
            [buf[len(buf) * i // count : len(buf) * (i + 1) // count]]
            for buf in buffers
        )
        yield pa.record_batch(dict(zip(_ARRAYS, chunk), ends_block=[i + 1 == count]))


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[pa.RecordBatch, Shard]]:
    """Invert ``_serialize_block``, yielding ``(last serialized row, block)`` pairs."""
    dtypes = {
        "x": dtype,
        **_ROW_FACTS,
        "memo": float,
        "first_ticket": np.int64,
        "copies": np.uint8,
    }
    chunks = []
    for batch in batches:
        columns = [batch[name] for name in dtypes]
        for i, ends_block in enumerate(batch["ends_block"].to_pylist()):
            chunks.append([column[i].as_buffer() for column in columns])
            if ends_block:
                arrays = list(
                    map(np.frombuffer, map(b"".join, zip(*chunks)), dtypes.values())
                )
                chunks.clear()
                yield batch.slice(i, 1), _reshape_block(Shard(*arrays))


def _reshape_block(flat: Shard) -> Shard:
    shape = len(flat.label), -1
    memo = flat.memo.reshape(shape) if len(flat.memo) else None
    starts = flat.first_ticket if len(flat.first_ticket) else None
    x = flat.x.reshape(shape, order=_memory_order(flat.x))
    near_duplicates = pickle.loads(flat.copies) if len(flat.copies) else None
    x = near_duplicates.restored(x) if near_duplicates else x
    return replace(flat, x=x, memo=memo, first_ticket=starts, copies=near_duplicates)


def _coalesce_blocks(blocks: Iterable[Shard]) -> Iterator[Shard]:
    """Merge a task's small binned blocks, since each needs full histograms regardless of size."""
    buffer, remaining_bytes = [], _BLOCK_BYTES
    for block in blocks:
        size = (
            block.x.nbytes + block.ticket.nbytes + _WORKING_BYTES_PER_ROW * len(block.x)
        )
        if buffer and size > remaining_bytes:
            yield _concat_blocks(buffer)
            buffer, remaining_bytes = [], _BLOCK_BYTES
        if size >= _BLOCK_BYTES or block.x.dtype != _BIN_TYPE:
            yield block
        else:
            buffer.append(block)
            remaining_bytes -= size
    if buffer:
        yield _concat_blocks(buffer)


def _concat_blocks(blocks: Sequence[Shard]) -> Shard:
    """Concatenate binned blocks, keeping rows grouped by fold."""
    if len(blocks) == 1:
        return blocks[0]
    parts = sorted(
        (part for block in blocks for part in _split_by_fold(block)),
        key=lambda part: part.fold[0],
    )
    x = np.concatenate([part.x.T for part in parts], axis=1).T
    metadata = [
        np.concatenate([getattr(part, name) for part in parts]) for name in _ROW_FACTS
    ]
    memo = (
        None if parts[0].memo is None else np.concatenate([part.memo for part in parts])
    )
    near_duplicates = NearDuplicateColumns.of(x) if blocks[0].copies else None
    if all(block.first_ticket is None for block in blocks):
        return Shard(x, *metadata, memo, None, near_duplicates)
    counts = np.concatenate([part.per_row(1) for part in parts])
    return Shard(x, *metadata, memo, counts.cumsum() - counts, near_duplicates)


def _split_by_fold(block: Shard) -> Iterator[Shard]:
    offsets = np.append(0, block.per_row(1).cumsum())
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(block.fold)) + 1, len(block.fold)]
    ):
        x, label, fold = (
            array[start:end] for array in (block.x, block.label, block.fold)
        )
        memo = None if block.memo is None else block.memo[start:end]
        hashes = block.ticket[offsets[start] : offsets[end]]
        yield Shard(x, label, fold, hashes, memo, offsets[start:end] - offsets[start])


def _add_to_memo(
    addend: Broadcast, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block in _deserialize_blocks(batches, dtype):
        memo = addend.value(block.x) + (0.0 if block.memo is None else block.memo)
        yield from _serialize_block(replace(block, memo=memo))


def _measure(
    plan: Broadcast, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute partial sums, combining all of the task's blocks before emitting any output."""
    _freeze_gc()
    load_agg = cache(lambda agg_id: pickle.loads(plan.value.works[agg_id]))
    lanes = groupby(
        _deserialize_blocks(batches, dtype), lambda item: item[0]["lane"][0].as_py()
    )
    partials = (
        (agg_id, part, sums)
        for lane, items in lanes
        for block in _coalesce_blocks(raw_block for _, raw_block in items)
        for agg_id in plan.value.lanes[lane]
        for part, sums in enumerate(load_agg(agg_id).measure(block))
    )
    return _serialize_totals(_sum_partials(partials))


def _finalize_partition(
    plan: Broadcast, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _freeze_gc()
    return _to_record_batches(
        _finalize_totals(plan.value, _merge_packed_sums(_iter_packed_sums(parts)))
    )


@cache
def _freeze_gc() -> None:
    """Exclude the worker's existing objects from garbage collection.

    Workers run GC after every task, and scanning their modules can take longer than a short pass.
    """
    gc.freeze()


def _sum_partials(
    parts: Iterable[tuple[int, int, np.ndarray]],
) -> dict[tuple[int, int], np.ndarray]:
    totals = {}
    for agg_id, part, sums in parts:
        if (agg_id, part) in totals:
            totals[agg_id, part] += sums
        else:
            totals[agg_id, part] = sums
    return totals


def _finalize_totals(
    plan: _PassPlan, totals: dict[tuple[int, int], np.ndarray]
) -> Iterator[tuple[int, int, Any]]:
    load_agg = cache(lambda agg_id: pickle.loads(plan.works[agg_id]))
    return (
        (i, part, load_agg(i).conclude(part, sums))
        for (i, part), sums in totals.items()
    )


def _serialize_totals(
    totals: dict[tuple[int, int], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (*key, chunk) for key, sums in totals.items() for chunk in _pack_sums(sums)
    )


def _iter_packed_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        chunks = (value.as_buffer() for value in batch["sums"])
        yield from zip(batch["work"].to_pylist(), batch["part"].to_pylist(), chunks)


def _merge_packed_sums(
    pieces: Iterable[tuple[int, int, bytes]],
) -> dict[tuple[int, int], np.ndarray]:
    totals = {}
    for agg_id, part, piece in pieces:
        totals[agg_id, part] = _unpack_and_add(piece, totals.get((agg_id, part)))
    return totals


def _to_record_batches(
    rows: Iterable[tuple[int, int, Any]],
) -> Iterator[pa.RecordBatch]:
    task_id = TaskContext.get().partitionId()
    rows = (
        (*key, task_id, pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
        for *key, value in rows
    )
    while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
        *keys, payloads = zip(*batch_rows)
        columns = [
            *(pa.array(col, pa.int32()) for col in keys),
            pa.array(payloads, pa.binary()),
        ]
        yield pa.record_batch(columns, names=_SUMS.names)


def _pack_sums(sums: np.ndarray) -> Iterator[tuple]:
    """Split sums into chunks, stored sparsely if many are zero and as uint16 if lossless."""
    cells = sums.ravel()
    chunk_size = _PIECE_BYTES // sums.itemsize
    for start in range(0, max(len(cells), 1), chunk_size):
        chunk = cells[start : start + chunk_size]
        is_nonzero = chunk != 0
        is_dense = np.count_nonzero(is_nonzero) >= _FULL_SHARE * chunk_size
        values = chunk if is_dense else chunk.take(np.flatnonzero(is_nonzero))
        if 0 <= values.min(initial=0) and values.max(initial=0) < 2**16:
            counts = values.astype(np.uint16)
            values = counts if np.array_equal(counts, values) else values
        yield sums.shape, start, None if is_dense else np.packbits(is_nonzero), values


def _unpack_and_add(piece: bytes, sums: np.ndarray | None = None) -> np.ndarray:
    """Add a packed chunk to ``sums`` in place, starting from zeros if ``sums`` is None."""
    shape, start, nonzero_bitmap, values = pickle.loads(piece)
    sums = np.zeros(shape) if sums is None else sums
    if nonzero_bitmap is None:
        sums.ravel()[start : start + len(values)] += values
    else:
        indices = np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool))
        sums.ravel()[start:][indices] += values
    return sums
