"""Track a boosted model's margin (the running sum of its tree outputs) for each training row.

Persisting margins after every tree would rewrite the cached table hundreds of times, so they are
checkpointed periodically. Between checkpoints, a cached copy adds the trees built since the last
checkpoint, and tasks add the few that are not yet cached. Checkpointed trees are never rescored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast

from foldspar.functions.matrices import take_unchecked
from foldspar.learners.shards import Shard, Shards
from foldspar.learners.trees import ALL_ROWS, Tree
from foldspar.session import BROADCAST_BYTES

_TREES_PER_COPY, _TREES_PER_CHECKPOINT = 16, 64


@dataclass(frozen=True)
class Margin:
    """One model's margin, computed in a task from the cached value plus the ``recent`` trees."""

    model: int
    recent: Sequence[Tree]

    def on(self, shard: Shard, row_slice: slice = ALL_ROWS) -> np.ndarray:
        cached_margin = 0 if shard.memo is None else shard.memo[row_slice, self.model]
        return cached_margin + _total(self.recent, shard.x, row_slice)


class MarginTracker:
    """Track margins for several models as the learner appends to their lists of finished trees.

    ``shards`` holds the rows and cached sums that the most recently returned margins refer to.
    """

    def __init__(self, base_shards: Shards, finished_trees: Sequence[list[Tree]]):
        self.shards = self._durable = self._plain = base_shards
        self._finished = finished_trees
        self._in_copy = self._in_checkpoint = [0] * len(finished_trees)
        self._addend: Broadcast | None = None

    def of(self, models: Sequence[int]) -> list[Margin]:
        """Return the current margins of the models that are still being fitted."""
        pending_trees = self._since(self._in_checkpoint)
        pending_bytes = sum(
            tree.nodes.nbytes for trees in pending_trees for tree in trees
        )
        checkpoint = (
            max(map(len, pending_trees)) >= _TREES_PER_CHECKPOINT
            or pending_bytes > BROADCAST_BYTES // 4
        )
        if checkpoint or max(map(len, self._since(self._in_copy))) >= _TREES_PER_COPY:
            self._remember(pending_trees, checkpoint)
        uncached_trees = self._since(self._in_copy)
        return [Margin(model, uncached_trees[model]) for model in models]

    def close(self) -> None:
        self._release(keep=self._plain)

    def _since(self, offsets: Sequence[int]) -> list[list[Tree]]:
        return [trees[offset:] for trees, offset in zip(self._finished, offsets)]

    def _remember(self, pending_trees: list[list[Tree]], checkpoint: bool) -> None:
        broadcast_fn = self._plain.broadcast(partial(_compute_margins, pending_trees))
        shards = self._durable.remembering(broadcast_fn, checkpoint)
        self._release(keep=self._plain if checkpoint else self._durable)
        self.shards, self._addend, self._in_copy = (
            shards,
            broadcast_fn,
            list(map(len, self._finished)),
        )
        if checkpoint:
            self._durable, self._in_checkpoint = shards, self._in_copy

    def _release(self, keep: Shards) -> None:
        for shards in {self.shards, self._durable} - {self._plain, keep}:
            shards.release()
        if self._addend:
            self._addend.destroy()


def _compute_margins(models: Sequence[Sequence[Tree]], bins: np.ndarray) -> np.ndarray:
    return np.column_stack([_total(trees, bins) for trees in models])


def _total(
    trees: Sequence[Tree], bins: np.ndarray, row_slice: slice = ALL_ROWS
) -> np.ndarray:
    total = np.zeros(len(bins[row_slice]))
    for tree in trees:
        total += take_unchecked(tree.nodes["value"], tree.leaf_of(bins, row_slice))
    return total
