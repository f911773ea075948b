"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous, so they are cleaned up even if the task is killed. They are never shared
between tasks, and a retry creates its own.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Approximate working memory per tuple in a batch.
_WORKING_BYTES = 256


@dataclass(frozen=True)
class SpillConfig:
    """Per-task budget: use a small multiple of ``memory_bytes``, spill the rest to ``folder``."""

    folder: str
    memory_bytes: int

    @property
    def batch(self) -> int:
        """Number of items processed per batch."""
        return max(self.memory_bytes // _WORKING_BYTES, 2)

    def parts(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        )

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype) -> np.ndarray:
        if length * np.dtype(dtype).itemsize <= self.memory_bytes // 2:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillingQueue:
    """A monotone priority queue of integer tuples, stored as the columns of a matrix.

    The first row is the priority. Priorities are grouped into buckets delimited by ``borders``.
    Buckets are drained in ascending order, each FIFO. Runs over the memory budget spill to disk.
    """

    def __init__(
        self, borders: np.ndarray, fields: int, dtype, spill_config: SpillConfig
    ):
        self._borders = borders
        self._empty = np.empty((fields, 0), dtype)
        self._scratch = spill_config
        self._bands: list[deque] = [deque() for _ in borders[1:]]
        self._room = spill_config.memory_bytes // 2
        self._file: BinaryIO | None = None

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must already be sorted by priority."""
        offsets = tuples[0].searchsorted(self._borders)
        for bucket in np.flatnonzero(offsets[1:] > offsets[:-1]).tolist():
            run = tuples[:, offsets[bucket] : offsets[bucket + 1]].astype(
                self._empty.dtype, order="C"
            )
            if run.nbytes <= self._room:
                self._room -= run.nbytes
                self._bands[bucket].append(run)
            else:
                self._file = self._file or self._scratch.file()
                self._bands[bucket].append(
                    (self._file.seek(0, os.SEEK_END), run.nbytes)
                )
                self._file.write(run)

    def holds(self, bucket: int) -> bool:
        return bool(self._bands[bucket])

    def pop(self, bucket: int, enough: float = np.inf) -> np.ndarray:
        """Dequeue a bucket's oldest runs until at least ``enough`` tuples are read or it is empty."""
        runs, count = [self._empty], 0
        while self._bands[bucket] and count < enough:
            runs.append(self._load(self._bands[bucket].popleft()))
            count += runs[-1].shape[1]
        return np.concatenate(runs, axis=1, dtype=np.int64)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _load(self, run: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(run, np.ndarray):
            self._room += run.nbytes
            return run
        offset, size = run
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), self._empty.dtype).reshape(
            len(self._empty), -1
        )
