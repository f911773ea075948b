"""Word vectors from random indexing (Kanerva et al.), with per-document pooling.

Each word has a sparse *index vector* with a few +1 or -1 entries, derived from its hash. Its
*context vector* sums the index vectors of its neighbours across the corpus, so words used in
similar contexts get similar vectors. Context vectors are hashed into a fixed number of slots, so
the table does not grow with the corpus. Runs of punctuation count as words and case is preserved,
because both are strong signals of text quality.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from foldspar.llm import arrays
from foldspar.llm.corpus import BATCH_BYTES, prepare_tasks, text_col
from foldspar.llm.words import NOT_BLANK, WordSpans

SLOTS = 2**15
DIMENSIONS = 64
POOLED_WIDTH = DIMENSIONS + 4
# The four summary features together carry as much weight as all dimensions of the mean vector.
FEATURE_WEIGHTS = np.repeat([1.0, 4.0], [DIMENSIONS, 4])

_INDEX_VECTOR_NONZEROS = 4
_STRIPES, _TASKS_PER_SUM = 32, 512
_STRIPE_SLOTS = SLOTS // _STRIPES
_POOLING_BATCH_SIZE = 4096
_SUMS_SCHEMA = "stripe int, tasks int, sums binary"
_BYTE_CLASSES = NOT_BLANK * np.array(
    [1 + (b > 127 or chr(b).isalnum()) for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per hash slot."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, window_radius: int = 1) -> WordVectors:
        """Learn vectors in one scan by summing contexts of ``window_radius`` words on each side.

        The sums are integers, so they do not depend on how the rows are partitioned. Most are
        small, so they are compressed for the shuffle.
        """
        prepare_tasks(docs.sparkSession)
        sums = (
            docs.select(text_col().cast("binary").alias("text"))
            .mapInArrow(
                lambda batches: _context_sums(batches, window_radius), _SUMS_SCHEMA
            )
            .groupBy("stripe", "tasks")
            .applyInArrow(_merge_partial_sums, _SUMS_SCHEMA)
            .groupBy("stripe")
            .applyInArrow(_merge_partial_sums, _SUMS_SCHEMA)
            .toArrow()
        )
        return cls.of(dict(zip(sums["stripe"].to_pylist(), sums["sums"].to_pylist())))

    @classmethod
    def of(cls, stripes: Mapping[int, bytes]) -> WordVectors:
        """Build vectors from compressed context sums, decompressing one stripe at a time.

        Removes the component common to all contexts and adds each slot's own index vector to keep
        the vectors distinct.
        """
        totals = (_unpack_sums(sums).sum(axis=0) for sums in stripes.values())
        common_direction = _l2_normalize(sum(totals, np.zeros(DIMENSIONS)))
        table = np.empty((SLOTS, DIMENSIONS), np.float32)
        for stripe, slots in enumerate(np.arange(SLOTS).reshape(_STRIPES, -1)):
            contexts, index_vectors = np.zeros((2, _STRIPE_SLOTS, DIMENSIONS))
            if stripe in stripes:
                contexts = _l2_normalize(_unpack_sums(stripes[stripe]).astype(float))
            for dimension, sign in _index_vectors(arrays.mix64(slots)):
                index_vectors[np.arange(_STRIPE_SLOTS), dimension] += sign
            residuals = contexts - np.outer(
                contexts @ common_direction, common_direction
            )
            table[slots] = _l2_normalize(residuals + _l2_normalize(index_vectors) / 2)
        return cls(table)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return one pooled feature row per text, all zeros if the text has no words.

        Each row holds the mean word vector and four summary features: the norm of that mean, the
        mean cosine similarity of vectors one and two words apart, and the log word count.
        """
        words, hashes = _words(texts)
        slots = _hashes_to_slots(hashes)
        pooled = np.zeros((len(texts), POOLED_WIDTH), np.float32)
        means, summaries = np.split(pooled, [DIMENSIONS], axis=1)
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            for batch_start in range(start, end, _POOLING_BATCH_SIZE):
                vectors = self.table.take(
                    slots[
                        batch_start : min(batch_start + _POOLING_BATCH_SIZE + 2, end)
                    ],
                    axis=0,
                )
                batch_vectors = vectors[:_POOLING_BATCH_SIZE]
                means[row] += np.einsum("ij->j", batch_vectors)
                for gap in (1, 2):
                    shifted = vectors[gap : _POOLING_BATCH_SIZE + gap]
                    summaries[row, gap] += np.einsum(
                        "ij,ij->", batch_vectors[: len(shifted)], shifted
                    )
        pooled /= np.maximum(words.counts, 1)[:, None]
        summaries[:, 0], summaries[:, 3] = np.linalg.norm(means, axis=1), np.log1p(
            words.counts
        )
        return pooled


def _words(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    data, offsets = arrays.flat(texts)
    words = WordSpans.find(_BYTE_CLASSES.take(data), offsets)
    return words, arrays.mix64(words.hashes(data))


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 40).view(np.int64) & SLOTS - 1


def _index_vectors(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimension and sign of each nonzero entry, one per low-order byte of the hash."""
    for byte in (
        hashes.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
        .T[:_INDEX_VECTOR_NONZEROS]
    ):
        yield byte & DIMENSIONS - 1, 2 * (byte >> 7).astype(np.int64) - 1


def _context_sums(
    batches: Iterator[pa.RecordBatch], window_radius: int
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    for batch in batches:
        for rows in arrays.iter_batch_slices(
            arrays.flat(batch["text"])[1], BATCH_BYTES
        ):
            words, hashes = _words(batch["text"][rows])
            slot_offsets = _hashes_to_slots(hashes) * DIMENSIONS
            row_idx = words.rows
            for gap in range(1, window_radius + 1):
                is_same_doc = row_idx[gap:] == row_idx[:-gap]
                for dimension, sign in _index_vectors(hashes):
                    np.add.at(
                        sums,
                        slot_offsets[gap:] + dimension[:-gap],
                        sign[:-gap] * is_same_doc,
                    )
                    np.add.at(
                        sums,
                        slot_offsets[:-gap] + dimension[gap:],
                        sign[gap:] * is_same_doc,
                    )
    for stripe, stripe_sums in enumerate(sums.reshape(_STRIPES, -1)):
        if stripe_sums.any():
            yield _pack_sums(
                stripe, TaskContext.get().partitionId() // _TASKS_PER_SUM, stripe_sums
            )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += sum(
            _unpack_sums(partial_sums.as_buffer()) for partial_sums in batch["sums"]
        )
    yield _pack_sums(batch["stripe"][0].as_py(), batch["tasks"][0].as_py(), total)


def _pack_sums(stripe: int, task_group: int, sums: np.ndarray) -> pa.RecordBatch:
    keys = {
        "stripe": np.array([stripe], np.int32),
        "tasks": np.array([task_group], np.int32),
    }
    return pa.record_batch(
        keys | {"sums": [pa.compress(sums.tobytes(), "zstd", asbytes=True)]}
    )


def _unpack_sums(sums: bytes | pa.Buffer) -> np.ndarray:
    decompressed = pa.decompress(
        sums, 8 * _STRIPE_SLOTS * DIMENSIONS, "zstd", asbytes=True
    )
    return np.frombuffer(decompressed, np.int64).reshape(_STRIPE_SLOTS, DIMENSIONS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
