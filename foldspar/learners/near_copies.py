"""Detect near-duplicate binned columns, such as scaled copies of the same feature."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foldspar.functions.matrices import take_unchecked

# Number of eight-row probes. Columns are compared in full only if they match on at least one.
_PROBE_COUNT = 8
# With fewer rows or a higher mismatch rate, aggregating a column directly is faster than
# correcting the original column's sums.
_FEWEST_ROWS, _DIFFERING_SHARE = 4096, 0.08


class NearDuplicateColumns(NamedTuple):
    """Sparse differences between each column and its ``original``, which may be the column itself.

    For column ``i``, the slice ``starts[i]:starts[i + 1]`` selects the mismatched ``rows`` and
    their values in ``own_bins`` and ``original_bins``.
    """

    original: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    own_bins: np.ndarray
    original_bins: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray) -> NearDuplicateColumns | None:
        """Find the near-duplicate columns in ``bins``, or return None if there are none."""
        original = np.arange(bins.shape[1])
        diff_counts = np.zeros(bins.shape[1] + 1, np.intp)
        diffs = []
        for column, candidate in _find_duplicate_candidates(bins):
            column_bins = bins[:, column]
            original_bins = bins[:, original[candidate]]
            is_mismatch = column_bins != original_bins
            if np.count_nonzero(is_mismatch) <= _DIFFERING_SHARE * len(bins):
                rows = np.flatnonzero(is_mismatch)
                original[column], diff_counts[column + 1] = original[candidate], len(
                    rows
                )
                diffs.append(
                    (
                        rows,
                        take_unchecked(column_bins, rows),
                        take_unchecked(original_bins, rows),
                    )
                )
        return (
            cls(original, diff_counts.cumsum(), *map(np.concatenate, zip(*diffs)))
            if diffs
            else None
        )

    def originals_in(self, bins: np.ndarray) -> np.ndarray:
        return bins.T[np.unique(self.original)].T

    def restored(self, originals: np.ndarray) -> np.ndarray:
        """Reconstruct the full binned matrix from the output of ``originals_in``."""
        columns = originals.T[np.unique(self.original, return_inverse=True)[1]]
        columns[np.arange(len(columns)).repeat(np.diff(self.starts)), self.rows] = (
            self.own_bins
        )
        return columns.T

    def sources(self, columns: np.ndarray) -> np.ndarray:
        """Map each column to its original if another in ``columns`` shares it, else to itself."""
        originals = self.original[columns]
        return np.where(np.bincount(originals)[originals] > 1, originals, columns)

    def differences(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``columns`` and ``rows`` for each mismatched cell."""
        diff_counts = np.diff(self.starts)[columns]
        offsets = (self.starts[columns + 1] - diff_counts.cumsum()).repeat(diff_counts)
        return np.arange(len(columns)).repeat(diff_counts), offsets + np.arange(
            len(offsets)
        )


def _find_duplicate_candidates(bins: np.ndarray) -> list[tuple[int, int]]:
    """Pair each column with the first earlier column that matches it on a probe, if any."""
    if len(bins) < _FEWEST_ROWS:
        return []
    sample_rows = np.random.default_rng(0).integers(len(bins), size=8 * _PROBE_COUNT)
    first_match = np.arange(bins.shape[1])
    for probe in np.ascontiguousarray(bins[sample_rows].T).view(np.uint64).T:
        _, first_indices, inverse = np.unique(
            probe, return_index=True, return_inverse=True
        )
        first_match = np.minimum(first_match, first_indices[inverse])
    return [
        (column, candidate)
        for column, candidate in enumerate(first_match.tolist())
        if candidate < column
    ]
