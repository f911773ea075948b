"""Builds one shard's suffix and longest common prefix (LCP) arrays by induced sorting on disk.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory". A
suffix is *L-type* if the next one is smaller, otherwise *S-type*; an *LMS* (leftmost S-type) suffix
is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, an ascending scan
induces the order of the L-type suffixes, and a descending scan that of the S-type ones. LMS
suffixes are sorted by ranking the LMS substrings and recursing on the string of ranks.

A scan keeps pending suffixes in a disk-backed priority queue, as tuples of first symbol, position
and LCP with the previous tuple. Tuples are processed in batches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foldspar.llm.arrays import changes, stable_argsort
from foldspar.llm.external_memory import SpillConfig, SpillingQueue

# Symbols are compared eight at a time, so every text is followed by that much padding.
_STRIDE = 8
_BANDS, _SMALLEST_BAND = 24, 4096

# For suffixes with the same first symbol, a scan visits the three origins in this order.
_QUEUED, _CHAINED, _SEED = range(3)


def suffix_array(
    data: np.ndarray, cap: int, scratch: SpillConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the previous one, limited to ``cap``."""
    symbols = scratch.zeros(len(data) + _STRIDE, np.uint8)
    symbols[: len(data)] = data
    return _sort_suffixes(_Text.of(symbols, 256, scratch), cap)


@dataclass(frozen=True)
class _Text:
    """A padded symbol array whose alphabet is partitioned into bands at ``borders``.

    Each band either covers a single symbol or has few enough occurrences to process as one batch.
    """

    symbols: np.ndarray
    borders: np.ndarray
    scratch: SpillConfig

    @classmethod
    def of(cls, symbols: np.ndarray, alphabet_size: int, scratch: SpillConfig) -> _Text:
        length = len(symbols) - _STRIDE
        counts = scratch.zeros(alphabet_size, np.int64)
        for batch in scratch.parts(length):
            np.add.at(counts, symbols[batch], 1)
        band_size = min(max(length // _BANDS, _SMALLEST_BAND), scratch.batch)
        boundaries, total = [[0, alphabet_size]], 0
        for batch in scratch.parts(alphabet_size):
            ends = total + counts[batch].cumsum()
            fills_band = ends // band_size > (ends - counts[batch]) // band_size
            boundaries.append(batch.start + np.flatnonzero(fills_band) + 1)
            boundaries.append(batch.start + np.flatnonzero(counts[batch] >= band_size))
            total = ends[-1]
        return cls(symbols, np.unique(np.concatenate(boundaries)), scratch)

    def __len__(self) -> int:
        return len(self.symbols) - _STRIDE

    @property
    def index_type(self) -> type:
        return np.int32 if len(self.symbols) < 2**31 else np.int64

    def indices(self, length: int) -> np.ndarray:
        return self.scratch.zeros(length, self.index_type)

    def lengths(self, length: int, cap: int) -> np.ndarray:
        return self.scratch.zeros(length, np.min_scalar_type(cap + 1))

    def queue(self, fields: int) -> SpillingQueue:
        return SpillingQueue(self.borders, fields, self.index_type, self.scratch)

    def mirrored(self) -> _Text:
        """Return the text with its alphabet reversed, making a descending scan an ascending one."""
        alphabet_size = int(self.borders[-1])
        symbols = self.scratch.zeros(len(self.symbols), self.symbols.dtype)
        np.subtract(alphabet_size - 1, self.symbols, out=symbols)
        return replace(
            self, symbols=symbols, borders=alphabet_size - self.borders[::-1]
        )

    def compare(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, up to ``limit``."""
        limit = np.minimum(limit, len(self) - np.maximum(left, right))
        windows = sliding_window_view(self.symbols, _STRIDE)
        lcp = np.zeros(len(left), np.int64)
        pending = np.flatnonzero(limit > 0)
        offset = 0
        while len(pending):
            mismatches = (
                windows[left[pending] + offset] != windows[right[pending] + offset]
            )
            flags = mismatches.view("<u8").ravel()
            lcp[pending] += np.bitwise_count(~flags & flags - 1) >> 3
            offset += _STRIDE
            pending = pending[(flags == 0) & (limit[pending] > offset)]
        return np.minimum(lcp, limit)


def _sort_suffixes(text: _Text, cap: int) -> tuple[np.ndarray, np.ndarray]:
    return _induced_sort(text, *_sort_lms_suffixes(text, cap), cap)


def _sort_lms_suffixes(text: _Text, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the LMS suffixes, converting the reduced string's LCP lengths from ranks to symbols."""
    lms_positions = _find_lms_positions(text)
    scratch = text.scratch
    count = len(lms_positions) - 1
    ranks, num_distinct, order = _rank_lms_substrings(text, lms_positions)
    if num_distinct < count:
        order, lcp = _sort_suffixes(_Text.of(ranks, num_distinct, scratch), cap)
    else:
        lcp = text.lengths(count, cap)
    prev_position = len(text)
    for batch in scratch.parts(count):
        positions = lms_positions[order[batch]]
        known_lcp = np.minimum(
            lms_positions[order[batch] + lcp[batch]] - positions, cap
        )
        predecessors = np.concatenate([[prev_position], positions[:-1]])
        lcp[batch] = known_lcp + text.compare(
            predecessors + known_lcp, positions + known_lcp, cap - known_lcp
        )
        order[batch], prev_position = positions, positions[-1]
    return order, lcp


def _find_lms_positions(text: _Text) -> np.ndarray:
    """Return the LMS positions in text order, followed by the text length as a sentinel."""
    lms_positions = text.indices(len(text) // 2 + 1)
    count = 0
    run_starts = np.zeros(1, np.int64)
    is_s_type = np.ones(1, bool)
    for batch in text.scratch.parts(len(text) - 1):
        symbols = text.symbols[batch]
        next_symbols = text.symbols[batch.start + 1 : batch.stop + 1]
        run_ends = np.flatnonzero(symbols != next_symbols)
        run_starts = np.concatenate([run_starts[-1:], batch.start + run_ends + 1])
        is_s_type = np.concatenate([is_s_type[-1:], (symbols < next_symbols)[run_ends]])
        batch_lms = run_starts[:-1][is_s_type[1:] & ~is_s_type[:-1]]
        lms_positions[count : count + len(batch_lms)] = batch_lms
        count += len(batch_lms)
    lms_positions[count] = len(text)
    return lms_positions[: count + 1]


def _rank_lms_substrings(
    text: _Text, lms_positions: np.ndarray
) -> tuple[np.ndarray, int, np.ndarray]:
    """Return the ranks, distinct count and sort order of the LMS substrings."""
    count = len(lms_positions) - 1
    lms_lookup = text.indices(len(text) // 2 + 1)
    for batch in text.scratch.parts(count):
        lms_lookup[lms_positions[batch] >> 1] = np.arange(batch.start, batch.stop)

    ranks = text.indices(count + _STRIDE)
    order = text.indices(count)
    remaining = count
    num_distinct = 0
    prev_position = 0
    prev_length = 0
    seeds = _sort_by_first_symbol(text, lms_positions[:-1])
    for positions, _, is_l_type in _iter_suffixes_descending(
        text, seeds, text.lengths(count, 0), cap=0
    ):
        s_positions = positions[~is_l_type & (positions > 0)]
        batch_lms = s_positions[
            text.symbols[s_positions - 1] > text.symbols[s_positions]
        ]
        if not len(batch_lms):
            continue
        lms_indices = lms_lookup[batch_lms >> 1]
        lengths = lms_positions[lms_indices + 1] - batch_lms + 1
        limits = np.where(
            lengths == np.concatenate([[prev_length], lengths[:-1]]), lengths, 0
        )
        is_new = (
            text.compare(
                np.concatenate([[prev_position], batch_lms[:-1]]), batch_lms, limits
            )
            < lengths
        )
        ranks[lms_indices] = num_distinct + is_new.cumsum()
        order[remaining - len(batch_lms) : remaining] = lms_indices[::-1]
        remaining = remaining - len(batch_lms)
        num_distinct = num_distinct + int(is_new.sum())
        prev_position = batch_lms[-1]
        prev_length = lengths[-1]
    np.subtract(num_distinct, ranks[:count], out=ranks[:count])
    return ranks, num_distinct, order


def _sort_by_first_symbol(text: _Text, positions: np.ndarray) -> np.ndarray:
    sorted_positions = text.indices(len(positions))
    count = 0
    with closing(text.queue(fields=2)) as queue:
        for batch in text.scratch.parts(len(positions)):
            tuples = np.stack([text.symbols[positions[batch]], positions[batch]])
            queue.push(tuples.take(stable_argsort(tuples[0]), axis=1))
        for band, (band_start, band_end) in enumerate(pairwise(text.borders)):
            while queue.holds(band):
                symbols, batch_positions = queue.pop(
                    band, text.scratch.batch if band_end - band_start == 1 else np.inf
                )
                sorted_positions[count : count + len(batch_positions)] = (
                    batch_positions[stable_argsort(symbols)]
                )
                count += len(batch_positions)
    return sorted_positions


def _induced_sort(
    text: _Text, sorted_lms: np.ndarray, lms_lcp: np.ndarray, cap: int
) -> tuple[np.ndarray, np.ndarray]:
    order = text.indices(len(text))
    lcp = text.lengths(len(text) + 1, cap)
    remaining = len(text)
    for positions, lcp_with_larger, _ in _iter_suffixes_descending(
        text, sorted_lms, lms_lcp, cap
    ):
        order[remaining - len(positions) : remaining] = positions[::-1]
        lcp[remaining - len(positions) + 1 : remaining + 1] = lcp_with_larger[::-1]
        remaining -= len(positions)
    return order, lcp[:-1]


def _iter_suffixes_descending(
    text: _Text, sorted_lms: np.ndarray, lms_lcp: np.ndarray, cap: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Induce the L-type suffixes, then use them to seed a descending scan over all suffixes."""
    l_positions = text.indices(len(text))
    lcp = text.lengths(len(text) + 1, cap)
    count = 0
    for positions, lcp_with_smaller, is_seed in _InductionScan(text, cap).run(
        sorted_lms, lms_lcp, from_end=True
    ):
        l_indices = np.flatnonzero(~is_seed)
        l_positions[count : count + len(l_indices)] = positions[l_indices]
        lcp[count : count + len(l_indices)] = lcp_with_smaller[l_indices]
        count += len(l_indices)
    return _InductionScan(text.mirrored(), cap).run(
        l_positions[:count][::-1], lcp[1 : count + 1][::-1]
    )


class _InductionScan:
    """An ascending scan over sorted seed suffixes and the L-type suffixes induced from them."""

    def __init__(self, text: _Text, cap: int):
        self._text = text
        self._cap = cap
        self._queue = text.queue(fields=3)
        # For each symbol, the minimum LCP seen since a suffix starting with it was last queued.
        self._least = text.lengths(int(text.borders[-1]), cap)
        self._previous = len(text)

    def run(
        self, seeds: np.ndarray, seed_lcp: np.ndarray, from_end: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (positions, LCP with the previous suffix, seed mask)."""
        text = self._text
        queue = self._queue
        seed_offset = 0

        def build_seed_tuples(start: int, stop: int) -> np.ndarray:
            positions = seeds[start:stop].astype(np.int64)
            return np.stack([text.symbols[positions], positions, seed_lcp[start:stop]])

        with closing(queue):
            if from_end and len(text):
                queue.push(
                    np.array([[text.symbols[len(text) - 1]], [len(text) - 1], [0]])
                )
            for band, (band_start, band_end) in enumerate(
                pairwise(text.borders.tolist())
            ):
                start, seed_offset = seed_offset, bisect_left(
                    seeds, band_end, seed_offset, key=text.symbols.item
                )
                if band_end - band_start > 1:
                    tuples, origin = self._merge(
                        queue.pop(band), build_seed_tuples(start, seed_offset), band_end
                    )
                    if len(origin):
                        yield self._visit(tuples, origin, band_end)
                    continue
                while queue.holds(band):
                    tuples = queue.pop(band, text.scratch.batch)
                    yield self._visit(
                        tuples, np.full(tuples.shape[1], _QUEUED, np.int8), band_start
                    )
                for batch in text.scratch.parts(seed_offset - start):
                    tuples = build_seed_tuples(start + batch.start, start + batch.stop)
                    yield self._visit(
                        tuples, np.full(tuples.shape[1], _SEED, np.int8), band_start
                    )

    def _visit(
        self, tuples: np.ndarray, origin: np.ndarray, min_symbol: int
    ) -> tuple[np.ndarray, ...]:
        """Process sorted tuples, queuing induced suffixes that start with ``min_symbol`` or higher."""
        (symbols, positions, _), is_seed = tuples, origin == _SEED
        prev_symbols = self._text.symbols.take(positions - 1)
        sources = np.flatnonzero(
            (prev_symbols >= np.maximum(symbols + is_seed, min_symbol))
            & (positions > 0)
        )
        sources = sources[stable_argsort(prev_symbols[sources])]
        induced = np.zeros((3, len(sources)), np.int64)
        induced[0], induced[1] = prev_symbols[sources], positions[sources] - 1
        lcp = tuples[2]
        if self._cap:
            lcp = self._shared(tuples, origin)
            induced[2] = self._carried(lcp, sources, induced[0])
        self._queue.push(induced)
        return positions, lcp, is_seed

    def _shared(self, tuples: np.ndarray, origin: np.ndarray) -> np.ndarray:
        """Return each tuple's LCP with the previous suffix.

        A stored LCP is valid only within a group with the same symbol and origin, so suffixes at
        group boundaries and chained suffixes are compared directly.
        """
        symbols, positions, stored_lcp = tuples
        same_symbol = ~changes(symbols)
        lcp = stored_lcp.astype(self._least.dtype) * same_symbol
        same_symbol[0] = True
        boundaries = np.flatnonzero(
            same_symbol & (changes(origin) | (origin == _CHAINED))
        )
        predecessors = positions[boundaries - 1]
        predecessors[0], self._previous = self._previous, positions[-1]
        lcp[boundaries] = self._text.compare(
            predecessors, positions[boundaries], self._cap
        )
        return lcp

    def _carried(
        self, lcp: np.ndarray, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP values of induced suffixes.

        For neighbours with the same first symbol, this is 1 + the minimum LCP between their sources.
        """
        is_first = changes(symbols)
        range_min = _RangeMinTable(np.append(lcp, lcp.dtype.type(self._cap)))
        min_lcp = range_min.between(
            np.where(is_first, 0, np.roll(sources, 1) + 1), sources
        )
        queued_symbols = symbols[is_first]
        last_sources = sources[np.roll(is_first, -1)]
        min_lcp[is_first] = np.minimum(min_lcp[is_first], self._least[queued_symbols])
        np.minimum(self._least, lcp.min(), out=self._least)
        self._least[queued_symbols] = range_min.between(last_sources + 1, len(lcp))
        return np.minimum(min_lcp + 1, self._cap)

    def _merge(
        self, queued: np.ndarray, seeds: np.ndarray, band_end: int
    ) -> tuple[np.ndarray, ...]:
        """Sort a multi-symbol band, including the chains of suffixes induced within that band."""
        tuples = np.concatenate([queued, seeds], axis=1)
        initial_count = total = tuples.shape[1]
        chains = [tuples]
        sources = [np.arange(initial_count)]
        min_symbols = tuples[0] + (sources[0] >= queued.shape[1])
        positions = tuples[1]
        while len(positions):
            prev_symbols = self._text.symbols.take(positions - 1)
            in_band = np.flatnonzero(
                (prev_symbols >= min_symbols)
                & (prev_symbols < band_end)
                & (positions > 0)
            )
            sources.append(total - len(positions) + in_band)
            min_symbols = prev_symbols[in_band]
            positions = positions[in_band] - 1
            total = total + len(in_band)
            chains.append(np.array([min_symbols, positions, np.zeros_like(positions)]))
        tuples = np.concatenate(chains, axis=1)
        sizes = queued.shape[1], seeds.shape[1], total - initial_count
        origin = np.array([_QUEUED, _SEED, _CHAINED], np.int8).repeat(sizes)
        order = stable_argsort(tuples[0] * 3 + origin)
        origin = origin[order]
        _break_ties_by_doubling(
            order,
            np.flatnonzero(origin == _CHAINED),
            tuples[0],
            np.concatenate(sources),
        )
        return tuples.take(order, axis=1), origin


def _break_ties_by_doubling(
    order: np.ndarray, slots: np.ndarray, symbols: np.ndarray, sources: np.ndarray
) -> None:
    """Break ties in ``order[slots]`` in place by source suffix rank, using prefix doubling."""
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    members = order[slots]
    keys = symbols[members]
    while len(members):
        is_first = changes(keys)
        rank[members], order[slots] = np.maximum.accumulate(slots * is_first), members
        is_tied = ~is_first
        is_tied[:-1] |= is_tied[1:]
        members, slots = members[is_tied], slots[is_tied]
        keys = rank[members] * len(order) + rank[sources[members]]
        key_order = keys.argsort()
        members = members[key_order]
        keys = keys[key_order]
        sources[members] = sources[sources[members]]


class _RangeMinTable:
    """A sparse table, whose row ``k`` holds the minima of ``2**k`` consecutive values."""

    def __init__(self, values: np.ndarray):
        self._table = np.zeros((len(values).bit_length(), len(values)), values.dtype)
        self._table[0] = values
        for level, (prev_row, row) in enumerate(pairwise(self._table)):
            span = 1 << level
            np.minimum(prev_row[:-span], prev_row[span:], out=row[:-span])

    def between(self, first: np.ndarray, last: np.ndarray | int) -> np.ndarray:
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        row_offset = level * self._table.shape[1]
        window_minima = self._table.take(row_offset + first), self._table.take(
            row_offset + last + 1 - (1 << level)
        )
        return np.minimum(*window_minima)
