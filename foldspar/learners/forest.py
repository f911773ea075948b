"""Random forests with balanced class weights.

The trees of all forests are trained together, one level at a time. Tasks receive only the branches
that are still growing and return only the new nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from foldspar.functions.matrices import take_unchecked
from foldspar.learners.examples import Examples, FitSpec, Model, require_positive
from foldspar.learners.shards import Shard, Aggregator, binned
from foldspar.learners.trees import Ensemble, GrowthParams, Targets, Tree, tree_seed

# Small trees are aggregated in groups, sized so that a group cannot exceed the node limit.
_TREES_PER_GROUP, _NODES_PER_GROUP = 16, 2**19
_TRAVERSAL_BATCH_SIZE = 2**15
_TOLERANCE = 1e-14

# The number of times a row appears in a bootstrap sample follows a Poisson(1) distribution.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_COMMON_DRAW_LIMIT = 5


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters.

    ``features_per_split`` defaults to the square root of the number of features. Splitting stops
    only at the maximum ``depth``, at small or pure nodes, or at the ``leaves`` limit if set.
    """

    trees: int = 100
    features_per_split: int | None = None
    min_split_rows: int = 2
    depth: int = 30
    leaves: int | None = None

    def __post_init__(self) -> None:
        require_positive(
            self, "trees", "depth", *["leaves"] * (self.leaves is not None)
        )


@dataclass(frozen=True)
class Forest(Model):
    trees: Ensemble

    def probability(self, x: np.ndarray) -> np.ndarray:
        return (self.trees.total(x) / len(self.trees)).clip(0, 1)


def fit_forests(examples: Examples, fits: Sequence[FitSpec]) -> list[Forest]:
    batches = [
        batch
        for i, fit in enumerate(fits)
        for batch in _init_tree_batches(examples, i, fit)
    ]
    with binned(examples) as shards:
        while active_indices := [
            i for i, batch in enumerate(batches) if batch.trees.is_open
        ]:
            active_batches = [
                replace(batches[i], trees=batches[i].trees.stem())
                for i in active_indices
            ]
            for i, (new_nodes,) in zip(
                active_indices, shards.conclusions(active_batches)
            ):
                batches[i] = replace(
                    batches[i], trees=batches[i].trees.grafted(new_nodes)
                )
    forests = []
    for i in range(len(fits)):
        trees = [batch.trees for batch in batches if batch.forest == i]
        batches = batches[len(trees) :]
        forests.append(Forest(Ensemble.of(trees, examples.bins)))
    return forests


@dataclass(frozen=True)
class _BaggedTrees(Aggregator):
    """Aggregator of split statistics for a batch of bagged trees.

    Tasks sum bootstrap counts, which are exact and compact. Class weights are applied after
    aggregation.
    """

    trees: Tree
    count: int
    forest: int
    held_fold: int
    class_weights: np.ndarray
    width: int

    @property
    def sums_bytes(self) -> int:
        return self.trees.sums_bytes

    def measure(self, shard: Shard) -> Iterator[np.ndarray]:
        target_batches = (
            self._targets(shard, roots) for roots in self._walked_together(len(shard.x))
        )
        yield self.trees.measure(
            shard.x, Targets(*map(np.concatenate, zip(*target_batches)))
        )

    def _walked_together(self, num_rows: int) -> Iterator[range]:
        step = max(_TRAVERSAL_BATCH_SIZE // num_rows, 1)
        return (
            range(self.count)[start : start + step]
            for start in range(0, self.count, step)
        )

    def _targets(self, shard: Shard, roots: range) -> Targets:
        """Return targets for the in-bag rows that reach a frontier node of the given trees."""
        samples = [
            shard.derived(_bootstrap_counts, self.trees.seed + root) for root in roots
        ]
        draws, counts = map(np.stack, zip(*samples))
        in_bag_rows = list(
            map(np.flatnonzero, (counts > 0) & (shard.fold != self.held_fold))
        )
        tree_ids = np.repeat(roots, list(map(len, in_bag_rows)))
        rows = np.concatenate(in_bag_rows)
        active_indices, leaf = self.trees.at_frontier(shard.x, rows, tree_ids)
        rows = take_unchecked(rows, active_indices)
        flat_indices = (take_unchecked(tree_ids, active_indices) - roots.start) * len(
            shard.x
        ) + rows
        draws = take_unchecked(draws.ravel(), flat_indices).astype(float)
        positive_draws = draws * take_unchecked(shard.label, rows)
        return Targets(
            rows,
            leaf,
            positive_draws,
            draws,
            draws,
            take_unchecked(counts.ravel(), flat_indices),
        )

    def conclude(self, part: int, sums: np.ndarray) -> np.ndarray:
        (neg_weight, pos_weight), (gradient, hessian, weight, _, histogram) = (
            self.class_weights,
            self.trees.unpack(sums),
        )
        for positives, totals in ((gradient, weight), (histogram.real, histogram.imag)):
            totals[:] = neg_weight * (totals - positives) + pos_weight * positives
            positives *= pos_weight
        hessian[:] = weight
        grown_trees = self.trees.grown(sums, self.width)
        grown_trees.nodes["open"] &= (
            np.abs(grown_trees.nodes["value"] - 0.5) < 0.5 - _TOLERANCE
        )
        return self.trees.shoots(grown_trees)


def _bootstrap_counts(shard: Shard, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's total draw count and how many of the examples it represents are in-bag."""
    draws = _poisson_counts(shard.uniform(seed))
    return shard.per_row(draws), shard.per_row(draws > 0)


def _poisson_counts(uniform_samples: np.ndarray) -> np.ndarray:
    exceeds_cdf = uniform_samples > _POISSON_CDF[:_COMMON_DRAW_LIMIT, None]
    draws = exceeds_cdf.view(np.uint8).sum(axis=0, dtype=np.uint8)
    tail_indices = np.flatnonzero(exceeds_cdf[-1])
    draws[tail_indices] = _POISSON_CDF.searchsorted(uniform_samples[tail_indices])
    return draws


def _init_tree_batches(
    examples: Examples, forest_index: int, fit: FitSpec
) -> Iterator[_BaggedTrees]:
    params = ForestParams(**fit.params)
    growth_params = GrowthParams(
        depth=params.depth,
        columns=min(
            params.features_per_split or math.isqrt(examples.width), examples.width
        ),
        columns_per="node",
        leaves=params.leaves,
        split_rows=params.min_split_rows,
        bins=examples.bin_count,
    )
    max_nodes = 2 * min(2**params.depth, params.leaves or examples.size)
    batch_size = min(max(_NODES_PER_GROUP // max_nodes, 1), _TREES_PER_GROUP)
    class_weights = examples.balanced_weights(fit.held_fold)
    for start in range(0, params.trees, batch_size):
        num_trees = min(batch_size, params.trees - start)
        trees = Tree.planted(growth_params, tree_seed(fit.seed, start), num_trees)
        yield _BaggedTrees(
            trees, num_trees, forest_index, fit.held_fold, class_weights, examples.width
        )
