"""AdaBoost with decision stumps: discrete (SAMME) and real (SAMME.R), one pass per round.

The sample weight is ``exp(-margin / 2)`` for class 1 and ``exp(margin / 2)`` for class 0, where the
margin is the sum of all previous rounds' votes. This equals the standard reweighting up to a
constant factor, so weights do not need to be stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from foldspar.functions.matrices import sigmoid
from foldspar.learners.examples import Examples, FitSpec, Model, require_positive
from foldspar.learners.margins import Margin, MarginTracker
from foldspar.learners.shards import Shard, Aggregator, binned
from foldspar.learners.trees import Ensemble, GrowthParams, Targets, Tree

VARIANTS = ("discrete", "real")
_TOLERANCE = 1e-13


@dataclass(frozen=True)
class AdaBoostParams:
    variant: str = "discrete"
    rounds: int = 50

    def __post_init__(self) -> None:
        require_positive(self, "rounds")
        if self.variant not in VARIANTS:
            raise ValueError(f"variant must be one of {VARIANTS}, not {self.variant!r}")


class Round(NamedTuple):
    """A discrete AdaBoost round; predicts ``left_label`` if the feature value is <= threshold."""

    feature: int
    threshold: float
    left_label: int
    right_label: int
    error: float
    alpha: float
    train_accuracy: float


@dataclass(frozen=True)
class BoostedStumps(Model):
    stumps: Ensemble

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Return the sigmoid of the mean vote per round; 0.5 is a tie."""
        return sigmoid(self.stumps.total(x) / max(len(self.stumps), 1))


def fit_adaboost(examples: Examples, fits: Sequence[FitSpec]) -> list[BoostedStumps]:
    return [
        BoostedStumps(Ensemble.of(state.stumps, examples.bins))
        for state in _run_boosting(examples, fits)
    ]


def fit_discrete_rounds(examples: Examples, rounds: int) -> list[Round]:
    """Fit discrete AdaBoost on all rows and return a summary of each round.

    Training stops early after a round with zero error, or when no stump is better than chance.
    """
    (state,) = _run_boosting(
        examples, [FitSpec({"variant": "discrete", "rounds": rounds})]
    )
    summaries = []
    for stump, error, accuracy in zip(
        state.stumps, state.errors, state.accuracies[1:], strict=True
    ):
        root, leaves = stump.nodes[0], _get_leaf_values(stump)
        threshold = examples.bins.borders[
            root["feature"], root["border"] if len(leaves) == 2 else 0
        ]
        left, right = (int(vote > 0) for vote in leaves["value"][[0, -1]])
        summaries.append(
            Round(
                int(root["feature"]),
                float(threshold),
                left,
                right,
                error,
                _alpha(error),
                accuracy,
            )
        )
    return summaries


@dataclass(frozen=True)
class _StumpAggregator(Aggregator):
    """Computes the best stump for the current weights, then the current ensemble's accuracy."""

    vote: Margin
    held_fold: int
    root: Tree

    @property
    def sums_bytes(self) -> int:
        return self.root.sums_bytes + 16

    def measure(self, shard: Shard) -> Iterator[np.ndarray]:
        train_rows = np.flatnonzero(shard.fold != self.held_fold)
        margin = self.vote.on(shard)[train_rows]
        label = shard.label[train_rows]
        count = shard.per_row(1.0)[train_rows]
        weight = count * np.exp(margin * (0.5 - label))
        targets = Targets(
            train_rows, np.zeros_like(train_rows), weight * label, weight, weight, count
        )
        yield self.root.measure(shard.x, targets)
        yield np.array([np.sum(count * ((margin > 0) == label)), count.sum()])

    def conclude(self, output_idx: int, sums: np.ndarray) -> Tree | float:
        return (
            float(sums[0] / sums[1])
            if output_idx
            else self.root.grown(sums, self.root.growth.columns)
        )


@dataclass
class _TrainingState:
    """Training state of one model; ``accuracies[n]`` is the accuracy after ``n`` rounds."""

    params: AdaBoostParams
    stumps: list[Tree] = field(default_factory=list)
    errors: list[float] = field(default_factory=list)
    accuracies: list[float] = field(default_factory=list)
    is_done: bool = False

    def advance(self, stump: Tree, accuracy: float) -> None:
        self.accuracies.append(accuracy)
        stump = replace(stump, nodes=stump.nodes.copy())
        leaves = _get_leaf_values(stump)
        probs = leaves["value"].clip(0, 1)
        total_weight = leaves["mass"].sum()
        error_weight = leaves["mass"] @ np.minimum(probs, 1 - probs)
        is_complete = len(self.stumps) == self.params.rounds or self.errors[-1:] == [0]
        self.is_done = is_complete or error_weight >= (0.5 - _TOLERANCE) * total_weight
        if self.is_done:
            return

        error = (
            float(error_weight / total_weight)
            if error_weight > _TOLERANCE * total_weight
            else 0.0
        )
        if self.params.variant == "discrete":
            leaves["value"] = np.where(probs > 0.5, _alpha(error), -_alpha(error))
        else:
            probs = probs.clip(_TOLERANCE, 1 - _TOLERANCE)
            leaves["value"] = np.log(probs / (1 - probs))
        self.stumps.append(stump)
        self.errors.append(error)


def _run_boosting(examples: Examples, fits: Sequence[FitSpec]) -> list[_TrainingState]:
    states = [_TrainingState(AdaBoostParams(**fit.params)) for fit in fits]
    root = Tree.planted(
        GrowthParams(depth=1, columns=examples.width, bins=examples.bin_count), seed=0
    )
    stumps = [state.stumps for state in states]
    with binned(examples) as shards, closing(MarginTracker(shards, stumps)) as margins:
        while active := [i for i, state in enumerate(states) if not state.is_done]:
            aggregators = [
                _StumpAggregator(margin, fits[i].held_fold, root)
                for i, margin in zip(active, margins.of(active))
            ]
            for i, (stump, accuracy) in zip(
                active, margins.shards.conclusions(aggregators)
            ):
                states[i].advance(stump, accuracy)
    return states


def _get_leaf_values(stump: Tree) -> np.ndarray:
    """Return a view of the stump's two leaves, or of its root if no useful split was found."""
    return stump.nodes[-2:]


def _alpha(error: float) -> float:
    return math.log((1 - error) / error) if error else 1.0
