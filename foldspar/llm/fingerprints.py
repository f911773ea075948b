"""Context-triggered piecewise hashing (CTPH), after Kornblum, "Identifying almost identical files".

A rolling hash of the last seven bytes triggers a chunk boundary about once per *block size*, so an
edit moves only nearby boundaries. Each chunk contributes one character to a signature. A
fingerprint has the format ``size:signature:signature``, where the second signature uses twice the
block size. Fingerprints are compared by the edit distance of signatures with the same block size.

The hash functions are specific to this module, so fingerprints from other tools are not comparable.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from foldspar.llm import arrays
from foldspar.llm.corpus import apply_text_udf, prepare_tasks

WINDOW = 7
MIN_BLOCK_SIZE = 3
SIGNATURE_LENGTH = 64

# Unrelated signatures share characters by chance, but rarely a substring this long.
_MIN_COMMON_SUBSTRING = 5
_SIGNATURE_ALPHABET = np.frombuffer(
    f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8
)


def with_fingerprints(
    docs: DataFrame, input_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint column computed from every byte of the input text.

    The fingerprint depends only on the text, not on ids or duplicate rows. An empty or null text
    has the fingerprint ``3::``.
    """
    return docs.withColumn(
        output_col,
        apply_text_udf(docs.sparkSession, _fingerprint_batch, "string", input_col),
    )


def fingerprint_similarity(
    spark: SparkSession, left: Column | str, right: Column | str
) -> Column:
    """Apply ``compare`` to two fingerprint columns, returning null if either value is null."""

    def compare_batch(left_batch, right_batch):
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [None if None in pair else compare(*pair) for pair in pairs], pa.float64()
        )

    prepare_tasks(spark)
    return arrow_udf(compare_batch, "double")(left, right)


def fingerprint(data: np.ndarray) -> str:
    """Compute the fingerprint of a byte array. The block size starts at the smallest one expected
    to fit the text in a signature, and is halved while it produces too few chunks."""
    hashes = arrays.rolling_hashes(
        np.concatenate([np.ones(WINDOW - 1, np.uint8), data]), WINDOW
    )
    block_size = MIN_BLOCK_SIZE
    while block_size * SIGNATURE_LENGTH < len(data):
        block_size *= 2
    while (
        block_size > MIN_BLOCK_SIZE
        and len(_borders(hashes, block_size)) < SIGNATURE_LENGTH // 4
    ):
        block_size //= 2
    mixed_hashes = hashes ^ hashes >> 29
    signatures = (
        _compute_signature(mixed_hashes, _borders(hashes, size))
        for size in (block_size, 2 * block_size)
    )
    return ":".join([str(block_size), *signatures])


def compare(left: str, right: str) -> float:
    """Score two fingerprints from 0 (unrelated or very different in size) to 1 (identical)."""
    if left == right:
        return 1.0
    left_sigs = _signatures_by_block_size(left)
    right_sigs = _signatures_by_block_size(right)
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs.keys() & right_sigs
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion distance, using the bit-parallel longest common subsequence."""
    char_masks: dict[str, int] = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matched = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return 2 * unmatched.bit_count() + len(right) - len(left)


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.flat(texts)
    return pa.array(
        [fingerprint(text_bytes) for text_bytes in np.split(data, offsets[1:-1])],
        pa.string(),
    )


def _borders(hashes: np.ndarray, block_size: int) -> np.ndarray:
    return np.flatnonzero(hashes[:-1] < np.uint64(2**64 // block_size)) + 1


def _compute_signature(mixed_hashes: np.ndarray, boundaries: np.ndarray) -> str:
    """Encode each chunk's summed window hashes as a character, merging excess chunks into the last."""
    if not len(mixed_hashes):
        return ""
    chunk_hashes = np.add.reduceat(
        mixed_hashes, np.concatenate([[0], boundaries[: 4 * SIGNATURE_LENGTH - 1]])
    )
    return (
        _SIGNATURE_ALPHABET[(chunk_hashes >> 20) % len(_SIGNATURE_ALPHABET)]
        .tobytes()
        .decode()
    )


def _signatures_by_block_size(fingerprint_str: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint_str.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    substrings = (
        left[i : i + _MIN_COMMON_SUBSTRING]
        for i in range(len(left) - _MIN_COMMON_SUBSTRING + 1)
    )
    if not any(substring in right for substring in substrings):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
