"""Word spans, word hashing and a per-word result cache for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldspar.llm import arrays

# Byte-to-character-class lookup table for splitting words on ASCII whitespace.
NOT_BLANK = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)

_CELL_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_REMEMBERED_WORDS, _BYTES_PER_WORD = 800_000, 24


class WordSpans(NamedTuple):
    """Word start and stop positions; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    start: np.ndarray
    stop: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(cls, char_classes: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
        """Find words, defined as runs of the same nonzero character class within one text."""
        is_boundary = np.append(arrays.changes(char_classes), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(char_classes[boundaries[:-1]])
        start = boundaries[word_runs]
        return cls(start, boundaries[word_runs + 1], start.searchsorted(text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        return np.arange(len(self.offsets) - 1).repeat(self.counts)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word, reading it in 8-byte blocks."""
        padded = np.append(data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
        lengths = self.stop - self.start

        def hash_block(
            word_idx: np.ndarray | slice, byte_offset: np.ndarray | int
        ) -> np.ndarray:
            remaining = lengths[word_idx] - byte_offset
            block = (
                blocks[self.start[word_idx] + byte_offset]
                & _CELL_MASKS[np.minimum(remaining, 8)]
            )
            return arrays.mix64(block) * (2 * remaining + 1).view(np.uint64)

        hashes = hash_block(slice(None), 0)
        long_words = np.flatnonzero(lengths > 8)
        idx, block_idx = arrays.spread((lengths[long_words] - 1) // 8)
        np.add.at(
            hashes,
            long_words[idx],
            arrays.mix64(hash_block(long_words[idx], 8 * block_idx + 8)),
        )
        return hashes


class WordCache:
    """Fixed-size cache for an expensive function that maps words to byte strings.

    When full, it evicts the newer half of its entries, since the older half has the frequent words.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = _ByteStringBuffer()
        self._results = _ByteStringBuffer()
        self._places = np.full(4 * _REMEMBERED_WORDS, -1, np.int32)
        self._count = 0

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct, (data, offsets) = encoded.dictionary, arrays.flat(encoded.dictionary)
        slots = WordSpans(offsets[:-1], offsets[1:], offsets).hashes(data) % np.uint64(
            len(self._places)
        )
        entry_idx = self._places[slots]
        is_hit = entry_idx >= 0
        is_hit[is_hit] = pc.equal(
            self._words.take(entry_idx[is_hit]), distinct.filter(is_hit)
        )

        misses = distinct.filter(~is_hit)
        cached = self._results.take(entry_idx[is_hit])
        computed = self._compute(misses) if len(misses) else cached[:0]
        is_slot_free = entry_idx[~is_hit] < 0
        self._remember(
            misses.filter(is_slot_free),
            computed.filter(is_slot_free),
            slots[entry_idx < 0],
        )
        result_idx = (
            np.where(is_hit, is_hit.cumsum(), len(cached) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays([cached, computed]).take(
            result_idx[encoded.indices.to_numpy()]
        )

    def _remember(self, words: pa.Array, results: pa.Array, slots: np.ndarray) -> None:
        if self._words.put(self._count, words) and self._results.put(
            self._count, results
        ):
            self._places[slots] = self._count + np.arange(len(slots))
            self._count += len(slots)
        else:
            self._count //= 2
            self._places[self._places >= self._count] = -1


class _ByteStringBuffer:
    """Fixed-capacity buffer of byte strings; only the used portion consumes memory."""

    def __init__(self) -> None:
        self._offsets = np.zeros(_REMEMBERED_WORDS + 1, np.int32)
        self._data = np.zeros(_REMEMBERED_WORDS * _BYTES_PER_WORD, np.uint8)

    def put(self, index: int, values: pa.Array) -> bool:
        """Write ``values`` starting at ``index``, or return False if they do not fit."""
        (data, offsets), start = arrays.flat(values), int(self._offsets[index])
        if index + len(offsets) > len(self._offsets) or start + len(data) > len(
            self._data
        ):
            return False
        self._offsets[index : index + len(offsets)] = start + offsets
        self._data[start : start + len(data)] = data
        return True

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.binary(), indices.max(initial=-1) + 1, buffers
        ).take(indices)
