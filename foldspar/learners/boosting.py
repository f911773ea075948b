"""Four variants of gradient-boosted trees on log-loss, with early stopping.

Growing trees sequentially takes one pass per tree and level. Training is pipelined instead: each
pass starts a new tree while earlier trees are still growing, and fits it to their current
residuals. A tree's leaf values are finalized on all training rows once every earlier tree is
finished, so they are exact Newton steps, clipped to ``largest_step``. Training therefore takes
about one pass per tree.
"""

from __future__ import annotations

import logging
import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import ClassVar, NamedTuple

import numpy as np

from foldspar.functions.matrices import take_unchecked, sigmoid
from foldspar.learners.binning import Bins
from foldspar.learners.examples import Examples, FitSpec, Model, require_positive
from foldspar.learners.margins import Margin, MarginTracker
from foldspar.learners.shards import Shard, Aggregator, binned
from foldspar.learners.trees import (
    ALL_ROWS,
    Ensemble,
    GrowthParams,
    Targets,
    Tree,
    tree_seed,
)

log = logging.getLogger(__name__)

STOP_RULES = ("threshold", "wait")

# Relative increase over the best validation loss required for the ``threshold`` rule to stop.
_STOP_THRESHOLD = 0.01
_MIN_HESSIAN = 1e-12
# Up to this temperature, ``(exponential sample / 8) ** temperature`` still fits in a double.
_HIGHEST_TEMPERATURE, _DRAW_UNIT = 400, 8


class Sampling(NamedTuple):
    """Subsamples a fraction of rows, or weights all by exponential samples ** ``temperature``."""

    share: float = 1.0
    temperature: float = 0.0

    def weights(self, shard: Shard, seed: int) -> np.ndarray | float:
        if self.temperature:
            return (-np.log(shard.uniform(seed)) / _DRAW_UNIT) ** self.temperature
        return 1.0 if self.share >= 1 else shard.uniform(seed) < self.share


@dataclass(frozen=True)
class BoostingParams(ABC):
    """Hyperparameters common to all boosting variants.

    A ``stop_rule`` monitors the loss on the held-out fold and truncates the model to its best
    iteration. ``wait`` stops ``stop_wait`` iterations after the best; ``threshold`` also requires
    the loss to have increased by 1%.

    ``largest_step`` caps each leaf's update to the log-odds. With imbalanced classes, an unclipped
    Newton step can overshoot so far that the loss never recovers.
    """

    trees: int = 100
    learning_rate: float = 0.1
    depth: int = 3
    stop_rule: str | None = None
    stop_wait: int = 20
    largest_step: float = 2.0

    second_order: ClassVar[bool] = True
    # Whether the ``sampling`` weights are normalized to a mean of 1 over the sampled rows.
    rescales: ClassVar[bool] = False

    def __post_init__(self) -> None:
        require_positive(
            self, "trees", "learning_rate", "depth", "stop_wait", "largest_step"
        )
        if self.stop_rule not in (None, *STOP_RULES):
            raise ValueError(
                f"stop_rule must be one of {STOP_RULES}, not {self.stop_rule!r}"
            )

    @abstractmethod
    def growth(self, width: int, tree_idx: int) -> GrowthParams:
        """Return the growth parameters for the tree at ``tree_idx`` in the ensemble."""

    def sampling(self) -> Sampling:
        """Return the row sampling strategy used to select a tree's splits."""
        return Sampling()

    def idle(self) -> dict[str, str]:
        """Map each parameter that has no effect in this configuration to the reason."""
        if self.stop_rule is None:
            return {"stop_wait": "there is no stop rule"}
        if self.stop_wait >= self.trees:
            return {"stop_wait": "it is not below the number of trees"}
        return {}


@dataclass(frozen=True)
class ResidualParams(BoostingParams):
    """Friedman's gradient boosting: splits minimize the squared error of the residuals."""

    min_leaf_rows: int = 1

    second_order: ClassVar[bool] = False

    def growth(self, width: int, tree_idx: int) -> GrowthParams:
        return GrowthParams(
            self.depth, width, child_mass=self.min_leaf_rows, rate=self.learning_rate
        )


@dataclass(frozen=True)
class LevelwiseParams(BoostingParams):
    """Second-order trees grown level-wise, with row and column subsampling."""

    min_child_weight: float = 1.0
    min_split_gain: float = 0.0
    row_share: float = 1.0
    column_share: float = 1.0
    l2: float = 1.0

    def growth(self, width: int, tree_idx: int) -> GrowthParams:
        return GrowthParams(
            self.depth,
            _column_count(self.column_share, width),
            child_mass=self.min_child_weight,
            least_gain=self.min_split_gain,
            l2=self.l2,
            rate=self.learning_rate,
        )

    def sampling(self) -> Sampling:
        return Sampling(share=self.row_share)


@dataclass(frozen=True)
class SymmetricParams(BoostingParams):
    """Symmetric trees (one split per level), with a Bayesian bootstrap and decaying split noise.

    ``split_noise`` is the standard deviation of the noise added to split gains. For scale, a random
    split has a gain of about 1.
    """

    depth: int = 6
    bagging_temperature: float = 1.0
    split_noise: float = 1.0
    column_share: float = 1.0
    l2: float = 3.0

    rescales: ClassVar[bool] = True

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 <= self.bagging_temperature <= _HIGHEST_TEMPERATURE:
            raise ValueError(
                f"bagging_temperature must be from 0 to {_HIGHEST_TEMPERATURE}"
            )

    def growth(self, width: int, tree_idx: int) -> GrowthParams:
        return GrowthParams(
            self.depth,
            _column_count(self.column_share, width),
            columns_per="level",
            order="symmetric",
            l2=self.l2,
            rate=self.learning_rate,
            noise=self.split_noise * math.exp(-tree_idx * self.learning_rate),
        )

    def sampling(self) -> Sampling:
        return Sampling(temperature=self.bagging_temperature)


@dataclass(frozen=True)
class LeafwiseParams(BoostingParams):
    """Second-order trees that always split the leaf with the highest gain."""

    depth: int = 30
    leaves: int = 31
    min_child_weight: float = 1.0
    column_share: float = 1.0

    def growth(self, width: int, tree_idx: int) -> GrowthParams:
        return GrowthParams(
            self.depth,
            _column_count(self.column_share, width),
            order="best",
            leaves=self.leaves,
            child_mass=self.min_child_weight,
            rate=self.learning_rate,
        )

    def idle(self) -> dict[str, str]:
        unused_params = super().idle()
        if self.depth >= self.leaves - 1:
            unused_params["depth"] = f"{self.leaves} leaves never reach deeper"
        elif self.leaves >= 2**self.depth:
            unused_params["leaves"] = f"a depth of {self.depth} never holds more"
        return unused_params


@dataclass(frozen=True)
class BoostedTrees(Model):
    """With early stopping, ``history`` holds training loss, validation loss and elapsed seconds."""

    start: float
    trees: Ensemble
    history: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.start + self.trees.total(x))


def fit_boosted_trees(
    style: type[BoostingParams], examples: Examples, fits: Sequence[FitSpec]
) -> list[BoostedTrees]:
    states = [
        _TrainingState(_Objective.of(style(**fit.params), examples, fit))
        for fit in fits
    ]
    _run_boosting(
        examples,
        states,
        lambda: [i for i, state in enumerate(states) if not state.is_done],
    )
    return [state.model(examples.bins, state.kept) for state in states]


def fit_with_early_stopping(
    style: type[BoostingParams], examples: Examples, fit: FitSpec
) -> BoostedTrees:
    """Train a model on all examples, with the number of trees chosen by early stopping.

    A second model, which holds out the validation fold of ``fit``, is used only to find that number.
    Both models are trained in the same passes.
    """
    params = style(**fit.params)
    holdout_state = _TrainingState(_Objective.of(params, examples, fit))
    full_state = _TrainingState(
        _Objective.of(replace(params, stop_rule=None), examples, FitSpec(seed=fit.seed))
    )

    def get_active() -> list[int]:
        is_full_done = full_state.is_done or (
            holdout_state.is_done and len(full_state.finished) >= holdout_state.kept
        )
        return [
            i
            for i, is_done in enumerate((holdout_state.is_done, is_full_done))
            if not is_done
        ]

    _run_boosting(examples, [holdout_state, full_state], get_active)
    return full_state.model(examples.bins, holdout_state.kept)


def _run_boosting(
    examples: Examples,
    states: Sequence[_TrainingState],
    get_active: Callable[[], list[int]],
) -> None:
    finished = [state.finished for state in states]
    with binned(examples) as shards, closing(
        MarginTracker(shards, finished)
    ) as margins:
        while active := get_active():
            buffer_sizes = [
                sum(tree.sums_bytes for tree in states[i].growing) for i in active
            ]
            # Batch each model's work to balance the parallel lanes; with many models, one batch each is enough.
            n_lanes = shards.lanes(buffer_sizes)
            n_batches = min(
                n_lanes // math.gcd(n_lanes, len(active)),
                math.ceil(2 * n_lanes / len(active)),
            )
            aggs_by_model = [
                states[i].steps(margin, n_batches, shards.budget)
                for i, margin in zip(active, margins.of(active))
            ]
            results = iter(
                margins.shards.conclusions(
                    [agg for aggs in aggs_by_model for agg in aggs]
                )
            )
            for i, aggs in zip(active, aggs_by_model):
                states[i].advance([result for _ in aggs for result in next(results)])


@dataclass(frozen=True)
class _Objective:
    """Fixed configuration of one fit; ``start`` is the base margin, the log-odds of class 1."""

    params: BoostingParams
    held_fold: int
    seed: int
    width: int
    bins: int
    rows: float
    start: float

    @classmethod
    def of(cls, params: BoostingParams, examples: Examples, fit: FitSpec) -> _Objective:
        n_negative, n_positive = examples.class_counts(fit.held_fold)
        if params.stop_rule and n_negative + n_positive == examples.size:
            log.warning(
                "stop_rule and stop_wait have no effect: no rows are held out to watch"
            )
            params = replace(params, stop_rule=None)
        shape = examples.width, examples.bin_count, n_negative + n_positive
        return cls(
            params, fit.held_fold, fit.seed, *shape, math.log(n_positive / n_negative)
        )

    def planted(self, tree_idx: int) -> Tree:
        growth = self.params.growth(self.width, tree_idx)
        growth = replace(growth, largest_value=self.params.largest_step, bins=self.bins)
        return Tree.planted(growth, tree_seed(self.seed, tree_idx))


class _RowSample(NamedTuple):
    """The ``rows`` of a shard sampled for one tree, regardless of fold.

    Folds and candidates with the same sampling and seed share a sample, computed once per task.
    """

    rows: np.ndarray
    x: np.ndarray
    fold: np.ndarray
    weight: np.ndarray
    count: np.ndarray

    @classmethod
    def of(
        cls, shard: Shard, sampling: Sampling = Sampling(), seed: int = 0
    ) -> _RowSample:
        weights = sampling.weights(shard, seed)
        count = shard.per_row(np.asarray(weights, bool))
        if sampling.share >= 1:
            weight, count = map(np.ascontiguousarray, (shard.per_row(weights), count))
            return cls(np.arange(len(count)), shard.x, shard.fold, weight, count)
        rows = np.flatnonzero(count)
        count = take_unchecked(count, rows).astype(float)
        return cls(
            rows,
            take_unchecked(shard.x.T, rows).T,
            take_unchecked(shard.fold, rows),
            count,
            count,
        )


@dataclass(frozen=True)
class _BoostingAggregator(Aggregator):
    """Grows the trees in ``growing[first:]``; if requested, the losses are the last output.

    The total sample weight is appended to each tree's sums.
    """

    objective: _Objective
    margin: Margin
    growing: Sequence[Tree]
    first: int
    wants_losses: bool

    @property
    def sums_bytes(self) -> int:
        return sum(tree.sums_bytes + 8 for tree in self.growing[self.first :]) + 32

    @property
    def cells(self) -> float:
        batch_trees = self.growing[self.first :]
        return self.objective.rows * sum(
            tree.growth.columns for tree in batch_trees if tree.is_open
        )

    def measure(self, shard: Shard) -> Iterator[np.ndarray]:
        span = self._span(shard)
        margin = finished_margin = self.objective.start + self.margin.on(shard, span)
        for i, tree in enumerate(self.growing):
            leaf_idx = tree.leaf_of(shard.x, span)
            if i >= self.first:
                yield self._sums(shard, span, tree, leaf_idx, margin)
            margin = margin + take_unchecked(tree.nodes["value"], leaf_idx)
        if self.wants_losses:
            is_held_out = shard.fold == self.objective.held_fold
            losses = np.logaddexp(
                0, np.where(shard.label, -finished_margin, finished_margin)
            )
            count = shard.per_row(1.0)
            yield np.concatenate(
                [
                    np.bincount(is_held_out, values, 2)
                    for values in (count * losses, count)
                ]
            )

    def conclude(self, output_idx: int, sums: np.ndarray) -> Tree | np.ndarray:
        if self.first + output_idx == len(self.growing):
            return sums[:2] / sums[2:]
        tree, sums, total_weight = (
            self.growing[self.first + output_idx],
            sums[:-1],
            sums[-1],
        )
        if self.objective.params.rescales and total_weight:
            neg_gradient, hessian, split_weight, _, histogram = tree.unpack(sums)
            for stat in (neg_gradient, hessian, split_weight, histogram.view(float)):
                stat /= total_weight / self.objective.rows
        return tree.grown(sums, self.objective.width)

    def _span(self, shard: Shard) -> slice:
        """Return the rows to score; skip a held-out fold at either end unless its loss is needed."""
        train_idx = np.flatnonzero(shard.fold != self.objective.held_fold)
        return (
            ALL_ROWS
            if self.wants_losses or not len(train_idx)
            else slice(train_idx[0], train_idx[-1] + 1)
        )

    def _sums(
        self,
        shard: Shard,
        span: slice,
        tree: Tree,
        leaf_idx: np.ndarray,
        margin: np.ndarray,
    ) -> np.ndarray:
        params = self.objective.params
        is_sampled = tree.is_open and params.sampling() != Sampling()
        sample = shard.derived(
            _RowSample.of, *((params.sampling(), tree.seed) if is_sampled else ())
        )
        train_idx = np.flatnonzero(sample.fold != self.objective.held_fold)
        rows, weight, count = (
            take_unchecked(values, train_idx)
            for values in (sample.rows, sample.weight, sample.count)
        )
        span_idx = rows - span.start
        p = sigmoid(take_unchecked(margin, span_idx))
        neg_gradient = weight * (take_unchecked(shard.label, rows) - p)
        hessian = weight * np.maximum(p * (1 - p), _MIN_HESSIAN)
        split_weight = hessian if params.second_order else weight
        targets = Targets(
            train_idx,
            take_unchecked(leaf_idx, span_idx),
            neg_gradient,
            hessian,
            split_weight,
            count,
        )
        copies = shard.copies if sample.x is shard.x else None
        return np.append(tree.measure(sample.x, targets, copies), weight.sum())


@dataclass
class _TrainingState:
    """Training state of one model."""

    objective: _Objective
    finished: list[Tree] = field(default_factory=list)
    growing: list[Tree] = field(default_factory=list)
    history: list[tuple[float, float, float]] = field(default_factory=list)
    best: int = 0
    has_stopped: bool = False
    began: float = field(default_factory=time.perf_counter)

    @property
    def is_done(self) -> bool:
        is_complete = len(self.finished) == self.objective.params.trees
        return self.has_stopped or (is_complete and not self._wants_losses)

    @property
    def _wants_losses(self) -> bool:
        return bool(self.objective.params.stop_rule) and len(self.history) < len(
            self.finished
        )

    @property
    def kept(self) -> int:
        return self.best + 1 if self.history else len(self.finished)

    def steps(
        self, margin: Margin, shares: int, budget: int
    ) -> list[_BoostingAggregator]:
        """Start the next tree and split the work into ``shares`` batches, or more to fit ``budget``."""
        tree_idx = len(self.finished) + len(self.growing)
        if tree_idx < self.objective.params.trees:
            self.growing.append(self.objective.planted(tree_idx))
        n_growing = len(self.growing)
        batch_starts = [0]
        batch_bytes = 0
        for i, tree_bytes in enumerate(tree.sums_bytes + 64 for tree in self.growing):
            if i and (
                i - batch_starts[-1] >= n_growing / shares
                or batch_bytes + tree_bytes > budget
            ):
                batch_starts.append(i)
                batch_bytes = 0
            batch_bytes += tree_bytes
        needs_losses = self._wants_losses
        return [
            _BoostingAggregator(
                self.objective,
                margin,
                self.growing[:end],
                start,
                needs_losses and end == n_growing,
            )
            for start, end in pairwise([*batch_starts, n_growing])
        ]

    def advance(self, results: list) -> None:
        if self._wants_losses:
            self._record(*results.pop())
        is_oldest_finalized = bool(self.growing) and not self.growing[0].is_open
        self.growing = results
        if is_oldest_finalized:
            self.finished.append(self.growing.pop(0))

    def model(self, bins: Bins, n_trees: int) -> BoostedTrees:
        history = np.array(self.history).reshape(-1, 3)
        return BoostedTrees(
            self.objective.start, Ensemble.of(self.finished[:n_trees], bins), history
        )

    def _record(self, train_loss: float, val_loss: float) -> None:
        params = self.objective.params
        iteration = len(self.history)
        self.history.append((train_loss, val_loss, time.perf_counter() - self.began))
        if val_loss < self.history[self.best][1]:
            self.best = iteration
        threshold_reached = (
            val_loss >= (1 + _STOP_THRESHOLD) * self.history[self.best][1]
        )
        patience_exhausted = iteration - self.best >= params.stop_wait
        self.has_stopped = patience_exhausted and (
            threshold_reached or params.stop_rule == "wait"
        )


def _column_count(fraction: float, width: int) -> int:
    return min(max(round(fraction * width), 1), width)
