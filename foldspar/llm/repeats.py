"""Exact substring deduplication: use suffix arrays to remove passages seen in earlier documents.

A *window* is a substring of ``min_bytes`` bytes in one document. A single suffix array cannot cover
a corpus, so the text is first partitioned such that equal windows land in the same shard:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings. Anchors are
   counted across the corpus. A window whose anchor occurs in no other document cannot be a
   duplicate and is filtered out before sorting.
2. Each shared anchor gets a *route*, a partition key derived from one of its occurrences. Adjacent
   windows usually have the same route and are shuffled as one contiguous *piece* of text.
3. Identical pieces are deduplicated, so only the earliest is sent to a shard. Windows with very
   frequent anchors are partitioned individually by their own hash to avoid skew.
4. Each shard's suffixes are sorted in external memory. In a run of suffixes that start with the
   same window, all but those from the earliest document are duplicates.

Anchor or route collisions only add work; they never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from foldspar import storage
from foldspar.llm import arrays
from foldspar.llm.corpus import (
    BitmapFilter,
    Materialiser,
    group_count,
    doc_id_col,
    spare_name,
    text_col,
    working_tables,
)
from foldspar.llm.external_memory import SpillConfig
from foldspar.llm.induced_sorting import suffix_array

_ANCHOR_LENGTH_RATIO = 0.64
_HASH_BATCH_SIZE = 2**15
_ROUTE_BYTES = 1024
_PIECE_WINDOWS = 2048
_SKEWED_ROUTE = 0
_SKEWED_ANCHORS_PER_PIECE = 4
_NO_DOCUMENT = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = "block int, bucket int, tags binary, routes binary"
_LOCATION_SCHEMA = "doc_id long, version long, start long"
_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. None of them affects the result.

    A task hashes ``block_bytes`` of text at a time and sorts about ``shard_bytes`` within a budget
    of ``memory_bytes``. Excess data spills to ``spill_folder``, which defaults to the shared folder
    if that is mounted. An anchor with more than ``crowd`` occurrences is treated as skewed.
    """

    block_bytes: int = 8 * 2**20
    shard_bytes: int = 4 * 2**20
    memory_bytes: int = 16 * 2**20
    crowd: int = 2**16
    spill_folder: str | None = None


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the maximal spans removed from the UTF-8 text as ``start`` and ``stop``
    offsets, and ``kept_bytes``, the remainder. A span boundary may fall inside a character. Windows
    are matched against the original input, and repeats within one document are kept. Rows with the
    same id are not deduplicated against each other. Rows with a null id or a text shorter than
    ``min_bytes`` are left intact and cause no removals.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    spark = docs.sparkSession
    content = text_col().cast("binary")
    scratch = SpillConfig(
        sharding.spill_folder or _get_shared_folder(spark), sharding.memory_bytes
    )
    texts_df = docs.filter(
        doc_id_col().isNotNull() & (octet_length(content) >= min_bytes)
    ).select(
        doc_id_col().alias("doc_id"),
        xxhash64(content).alias("version"),
        content.alias("content"),
    )
    with working_tables(spark) as materialize:
        pieces_df = materialize(_find_shared_pieces(texts_df, min_bytes, sharding))
        spans_df = storage.materialize(
            _find_repeated_spans(
                pieces_df, min_bytes, sharding.shard_bytes, scratch, materialize
            )
            .groupBy("doc_id", "version")
            .agg(_merge_spans(collect_list(struct("start", "stop"))).alias("spans"))
        )

    temp_cols = doc_id, version, spans = [spare_name(name) for name in spans_df.columns]
    candidates_df, unaffected_df = BitmapFilter(spans_df, col("doc_id")).split(
        docs, doc_id_col()
    )
    join_condition = (doc_id_col() == col(doc_id)) & (xxhash64(content) == col(version))
    candidates_df = candidates_df.join(
        spans_df.toDF(*temp_cols), join_condition, "left"
    ).drop(doc_id, version)
    removed = coalesce(spans, array().cast(_SPANS_SCHEMA))
    return (
        candidates_df.union(
            unaffected_df.withColumn(spans, lit(None).cast(_SPANS_SCHEMA))
        )
        .withColumns(
            {"removed_spans": removed, "kept_bytes": _remove_spans(content, removed)}
        )
        .drop(spans)
    )


def _get_shared_folder(spark: SparkSession) -> str:
    folder = storage.shared_folder(spark)
    if not storage.uri(spark, folder).startswith("file:"):
        raise ValueError(
            f"tasks cannot map files in {folder}; name a mounted spill_folder"
        )
    return storage.absolute_path(spark, folder)


def _find_shared_pieces(
    texts_df: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the pieces whose anchors occur in more than one document.

    Each block of documents emits its distinct anchors, packed into one row per anchor bucket. The
    routes of the shared anchors are then cogrouped with the blocks that contain them.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("content"))).first()[0]
    num_partitions = group_count(
        texts_df.sparkSession, total_bytes, sharding.block_bytes
    )

    def extract_anchors(block: pa.Table) -> pa.Table:
        return _distinct_anchors(block, window, num_partitions)

    def find_shared_anchors(bucket: pa.Table) -> pa.Table:
        return _find_shared_anchors(bucket, sharding.crowd)

    def extract_pieces(block: pa.Table, shared: pa.Table) -> pa.Table:
        return _extract_pieces(block, shared, window, num_partitions)

    def partition_and_group(df: DataFrame, key: str):
        return df.repartitionById(num_partitions, key).groupBy(key)

    def group_by_block():
        block_id = pmod(xxhash64("doc_id", "version"), lit(num_partitions)).cast("int")
        return partition_and_group(
            texts_df.toDF(*texts_df.columns).withColumn("block", block_id), "block"
        )

    anchors_df = group_by_block().applyInArrow(
        extract_anchors, f"{_ANCHORS_SCHEMA}, counts binary"
    )
    shared_df = partition_and_group(anchors_df, "bucket").applyInArrow(
        find_shared_anchors, _ANCHORS_SCHEMA
    )
    cogrouped = group_by_block().cogroup(partition_and_group(shared_df, "block"))
    return cogrouped.applyInArrow(
        extract_pieces, f"{_LOCATION_SCHEMA}, route long, content binary"
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, encoded as ``bucket << 32 | tag``."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, window: int, num_buckets: int
    ) -> _AnchorRuns:
        width = max(round(window * _ANCHOR_LENGTH_RATIO), 1)
        ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets], is_boundary[ends] = True, True
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for batch_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
            hashes = arrays.rolling_hashes(
                data[batch_start : batch_start + _HASH_BATCH_SIZE + window - 1], width
            )
            min_hashes = _sliding_minima(hashes, window - width + 1)
            run_starts = np.flatnonzero(
                arrays.changes(min_hashes)
                | is_boundary[batch_start : batch_start + len(min_hashes)]
            )
            starts.append(batch_start + run_starts)
            anchors.append(
                arrays.mix64(min_hashes[run_starts]) % np.uint64(num_buckets << 32)
            )
        start = np.concatenate(starts)
        anchor = np.concatenate(anchors).view(np.int64)
        stop = np.append(start, len(data) - window + 1)[1:]
        row = np.arange(len(ends)).repeat(np.diff(start.searchsorted(offsets)))
        in_bounds = start < ends[row]
        return cls(anchor[in_bounds], row[in_bounds], start[in_bounds], stop[in_bounds])


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _distinct_anchors(block: pa.Table, window: int, num_buckets: int) -> pa.Table:
    """Return each anchor's minimum route and count in a block (1 if in only one document)."""
    data, offsets = arrays.flat(block["content"])
    runs = _AnchorRuns.of(data, offsets, window, num_buckets)
    base_routes = (arrays.mix64(block["doc_id"].to_numpy()) >> 33).astype(np.int64) + 1
    routes = base_routes[runs.row] + (runs.start - offsets[runs.row]) // _ROUTE_BYTES

    order = runs.anchor.argsort()
    anchor, row = runs.anchor[order], runs.row[order]
    is_first = arrays.changes(anchor)
    group_ids = is_first.cumsum() - 1
    anchor = anchor[is_first]
    min_routes = np.full(len(anchor), 2**32 - 1)
    np.minimum.at(min_routes, group_ids, routes[order])
    counts = np.ones(len(anchor), np.int64)
    multi_doc_groups = group_ids[arrays.changes(row) & ~is_first]
    counts[multi_doc_groups] = np.bincount(group_ids)[multi_doc_groups]

    bucket_starts = arrays.run_starts(anchor >> 32)
    keys = {
        "block": np.full(len(bucket_starts), block["block"][0].as_py(), np.int32),
        "bucket": (anchor[bucket_starts] >> 32).astype(np.int32),
    }
    bucket_offsets = np.append(bucket_starts, len(anchor))
    return pa.table(
        keys
        | _pack_columns(bucket_offsets, tags=anchor, routes=min_routes, counts=counts)
    )


def _find_shared_anchors(bucket: pa.Table, skew_threshold: int) -> pa.Table:
    (tags, offsets), (routes, _), (counts, _) = (
        arrays.flat(bucket[name], np.uint32) for name in ("tags", "routes", "counts")
    )
    order = arrays.stable_argsort(tags)
    group_ids = np.empty(len(tags), np.int64)
    group_ids[order] = arrays.changes(tags[order]).cumsum() - 1
    totals = np.bincount(group_ids, counts)
    min_routes = np.full(len(totals), 2**32 - 1, np.uint32)
    np.minimum.at(min_routes, group_ids, routes)
    min_routes[totals > skew_threshold] = _SKEWED_ROUTE

    shared_idx = np.flatnonzero(totals[group_ids] > 1)
    shared_offsets = shared_idx.searchsorted(offsets)
    keys = {"block": bucket["block"], "bucket": bucket["bucket"]}
    shared_anchors = pa.table(
        keys
        | _pack_columns(
            shared_offsets,
            tags=tags[shared_idx],
            routes=min_routes[group_ids[shared_idx]],
        )
    )
    return shared_anchors.filter(np.diff(shared_offsets) > 0)


def _pack_columns(offsets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: arrays.to_binary_array(values.astype(np.uint32), offsets)
        for name, values in columns.items()
    }


def _extract_pieces(
    block: pa.Table, shared: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    data, offsets = arrays.flat(block["content"])
    runs = _AnchorRuns.of(data, offsets, window, num_buckets)
    tags, tag_offsets = arrays.flat(shared["tags"], np.uint32)
    shared_anchors = (
        shared["bucket"].to_numpy().astype(np.int64).repeat(np.diff(tag_offsets)) << 32
        | tags
    )
    match_idx = (
        pc.index_in(runs.anchor, pa.array(shared_anchors)).fill_null(-1).to_numpy()
    )
    runs = _AnchorRuns(*(field[match_idx >= 0] for field in runs))
    route = arrays.flat(shared["routes"], np.uint32)[0][match_idx[match_idx >= 0]]

    # Use content-defined chunking for skewed text so that most of its pieces are exact duplicates.
    is_boundary = (route == _SKEWED_ROUTE) & (
        runs.anchor % _SKEWED_ANCHORS_PER_PIECE == 0
    )
    is_start = (
        arrays.changes(route)
        | arrays.changes(runs.row)
        | is_boundary & arrays.changes(runs.anchor)
    )
    is_start[1:] |= runs.start[1:] != runs.stop[:-1]
    start, stop = runs.start[is_start], runs.stop[np.roll(is_start, -1)]
    segment_idx, piece_idx = arrays.spread(-((start - stop) // _PIECE_WINDOWS))
    start = start[segment_idx] + piece_idx * _PIECE_WINDOWS
    stop = np.minimum(stop[segment_idx], start + _PIECE_WINDOWS) + window - 1

    row = runs.row[is_start][segment_idx]
    content = data.tobytes()
    return pa.table(
        {
            "doc_id": block["doc_id"].take(row),
            "version": block["version"].take(row),
            "start": start - offsets[row],
            "route": route[is_start][segment_idx].astype(np.int64),
            "content": pa.array(
                [content[a:b] for a, b in zip(start, stop)], pa.binary()
            ),
        }
    )


def _find_repeated_spans(
    pieces_df: DataFrame,
    window: int,
    shard_bytes: int,
    scratch: SpillConfig,
    materialize: Materialiser,
) -> DataFrame:
    has_content = col("content").isNotNull()
    is_skewed = col("route") == _SKEWED_ROUTE
    pieces_df = materialize(_mark_duplicate_pieces(pieces_df))
    if not (skewed_df := pieces_df.filter(has_content & is_skewed)).isEmpty():
        windows_df = materialize(
            _mark_duplicate_pieces(_explode_windows(skewed_df, window))
        )
        pieces_df = pieces_df.filter(~(has_content & is_skewed)).unionByName(windows_df)

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_repeats_in_shard(batches, window, scratch)

    total_bytes = pieces_df.agg(F.sum(octet_length("content"))).first()[0]
    num_shards = group_count(pieces_df.sparkSession, total_bytes, shard_bytes)
    spans_df = (
        pieces_df.filter(has_content)
        .withColumn("shard", pmod(xxhash64("route"), lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(find_repeats, f"{_LOCATION_SCHEMA}, stop long")
    )
    return materialize(spans_df).unionByName(
        pieces_df.filter(~has_content).select(*spans_df.columns)
    )


def _mark_duplicate_pieces(pieces_df: DataFrame) -> DataFrame:
    """Mark exact duplicates of an earlier document's pieces by setting their content to null."""
    hashed_df = pieces_df.withColumn("digest", unhex(sha2("content", 256)))
    earliest_df = hashed_df.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    # Checkpoint the aggregate before the join so that Spark can split skewed digest partitions.
    return hashed_df.join(storage.materialize(earliest_df), "digest").select(
        "doc_id",
        "version",
        "start",
        (col("start") + octet_length("content")).alias("stop"),
        "route",
        when(col("doc_id") == col("earliest"), col("content")).alias("content"),
    )


def _explode_windows(pieces_df: DataFrame, window: int) -> DataFrame:
    shifts = explode(sequence(lit(0), octet_length("content") - window))
    content = substring("content", col("shift") + 1, window)
    return pieces_df.withColumn("shift", shifts).withColumns(
        {
            "start": col("start") + col("shift"),
            "route": xxhash64(content),
            "content": content,
        }
    )


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], window: int, scratch: SpillConfig
) -> Iterator[pa.RecordBatch]:
    data, (doc_id, version, start, stop) = _spill_shard(batches, scratch)
    # Map each position to its 1-based piece index, or 0 if no complete window starts there.
    piece_at = scratch.zeros(len(data), np.uint32)
    piece_offsets = scratch.zeros(len(start), np.int64)
    offset = 0
    for piece, (piece_start, piece_stop) in enumerate(zip(start, stop)):
        piece_at[offset : offset + piece_stop - piece_start - window + 1] = piece + 1
        piece_offsets[piece], offset = offset, offset + piece_stop - piece_start + 1

    order, lcp = suffix_array(data, window, scratch)
    iter_matches = partial(
        _find_matching_windows, order, lcp, piece_at, doc_id, window, scratch
    )
    min_doc_ids = scratch.zeros(len(data) // 2 + 1, np.int64)
    runs_seen = 0
    for _, run_ids, match_doc_ids in iter_matches():
        min_doc_ids[runs_seen : run_ids[-1] + 1], runs_seen = (
            _NO_DOCUMENT,
            run_ids[-1] + 1,
        )
        np.minimum.at(min_doc_ids, run_ids, match_doc_ids)
    is_repeat = scratch.zeros(len(data), bool)
    for positions, run_ids, match_doc_ids in iter_matches():
        is_repeat[positions] = match_doc_ids > min_doc_ids[run_ids]

    for chunk in scratch.parts(len(data)):
        edges = chunk.start + np.flatnonzero(
            np.diff(is_repeat[chunk], prepend=False, append=False)
        )
        piece = piece_at[edges[::2]] - 1
        shift = start[piece] - piece_offsets[piece]
        spans = edges[::2] + shift, edges[1::2] + shift + window - 1
        names = ["doc_id", "version", "start", "stop"]
        yield pa.record_batch([doc_id[piece], version[piece], *spans], names=names)


def _spill_shard(
    batches: Iterator[pa.RecordBatch], scratch: SpillConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Spill a shard to disk and return its pieces and their locations as memory-mapped arrays.

    Each piece is terminated by 0xFF, which never occurs in valid UTF-8.
    """
    with scratch.file() as content_file, scratch.file() as location_file:
        for batch in batches:
            content_file.writelines(
                piece + b"\xff" for piece in batch["content"].to_pylist()
            )
            columns = [
                batch[name].to_numpy()
                for name in ("doc_id", "version", "start", "stop")
            ]
            location_file.write(np.column_stack(columns).tobytes())
        content_file.flush()
        location_file.flush()
        data = np.memmap(content_file, np.uint8, "r")
        locations = np.memmap(location_file, np.int64, "r")
    return np.asarray(data), np.asarray(locations).reshape(-1, 4).T


def _find_matching_windows(
    order: np.ndarray,
    shared: np.ndarray,
    piece_at: np.ndarray,
    doc_id: np.ndarray,
    window: int,
    scratch: SpillConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield positions, run ids and document ids of windows equal to a suffix array neighbour."""
    num_runs = 0
    for chunk in scratch.parts(len(order)):
        is_match = np.append(shared[chunk.start : chunk.stop + 1] >= window, False)
        matches_prev = is_match[: chunk.stop - chunk.start]
        matches_next = is_match[1 : chunk.stop - chunk.start + 1]
        match_idx = np.flatnonzero(matches_prev | matches_next)
        run_ids = num_runs + (~matches_prev[match_idx]).cumsum() - 1
        positions = order[chunk][match_idx]
        num_runs += int(np.count_nonzero(matches_next & ~matches_prev))
        piece = piece_at[positions]
        if (is_complete := piece > 0).any():
            yield positions[is_complete], run_ids[is_complete], doc_id[
                piece[is_complete] - 1
            ]


def _merge_spans(spans: Column) -> Column:
    """Sort each document's spans and merge those that are adjacent or overlapping."""

    def merge(span_lists):
        rows = pc.list_parent_indices(span_lists).to_numpy().astype(np.int64)
        start, stop = (
            np.sort(rows << 32 | field.to_numpy())
            for field in span_lists.flatten().flatten()
        )
        is_start = start > np.concatenate([[-1], stop[:-1]])
        start = start[is_start]
        stop = stop[np.roll(is_start, -1)]
        merged = pa.StructArray.from_arrays(
            [start % 2**32, stop % 2**32], ["start", "stop"]
        )
        return arrays.to_list_array(
            merged, (start >> 32).searchsorted(np.arange(len(span_lists) + 1))
        )

    return arrow_udf(merge, _SPANS_SCHEMA)(spans)


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the content with the given spans removed.

    ``array_join`` does not support binary, so cast to string and back, which preserves every byte.
    """
    starts = concat(array(lit(0).cast("long")), spans["stop"])
    stops = concat(spans["start"], array(octet_length(content).cast("long")))

    def extract_kept_segments(text_bytes: Column) -> Column:
        segments = zip_with(
            starts, stops, lambda a, b: substring(text_bytes, a + 1, b - a)
        )
        return segments.cast("array<string>")

    return array_join(transform(array(content), extract_kept_segments)[0], "").cast(
        "binary"
    )
