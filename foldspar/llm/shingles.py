"""Word n-gram shingling and MinHash sketches of the resulting sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldspar.llm import arrays
from foldspar.llm.words import NOT_BLANK, WordSpans

SKETCH_SIZE = 128

_SKETCH_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct 64-bit hashes of each text's n-grams."""
    sorted_hashes = map(np.sort, _shingles(texts, width))
    hash_sets = [
        hashes[arrays.changes(hashes)].view(np.int64) for hashes in sorted_hashes
    ]
    return arrays.to_list_array(
        np.concatenate(hash_sets),
        arrays.lengths_to_offsets([len(hashes) for hashes in hash_sets]),
    )


def sketches(texts: pa.Array, width: int, seed: int) -> pa.ListArray:
    """Compute a MinHash sketch for each text.

    The probability that two sketches match at a position is their shingle sets' Jaccard similarity.
    """
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=SKETCH_SIZE, dtype=np.uint32)
        | 1
    )
    min_hashes = np.full((len(texts), SKETCH_SIZE), 2**32 - 1, np.uint32)
    for sketch, shingles in zip(min_hashes, _shingles(texts, width)):
        hashes32 = (shingles >> 32).astype(np.uint32)
        for batch_start in range(0, len(hashes32), _SKETCH_BATCH_SIZE):
            permuted = (
                multipliers[:, None]
                * hashes32[batch_start : batch_start + _SKETCH_BATCH_SIZE]
            )
            np.minimum(sketch, permuted.min(axis=1), out=sketch)
    return arrays.to_list_array(
        min_hashes.view(np.int32).ravel(), np.arange(len(texts) + 1) * SKETCH_SIZE
    )


def _shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's n-gram hashes, padding short or empty texts to a single n-gram."""
    data, offsets = arrays.flat(pc.utf8_lower(texts))
    words = WordSpans.find(NOT_BLANK.take(data), offsets)
    word_hashes = words.hashes(data)
    ngram_hashes = arrays.mix64(arrays.rolling_hashes(word_hashes, width))
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            yield ngram_hashes[start : end - width + 1]
        else:
            padded = np.append(
                word_hashes[start:end], np.zeros(width - end + start, np.uint64)
            )
            yield arrays.mix64(arrays.rolling_hashes(padded, width))
