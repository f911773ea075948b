"""Multi-layer perceptrons with two class outputs, trained on log-loss.

MLlib's perceptron has one activation, no weight penalty and no Adam. Here tasks sum the gradients
of their rows and a solver takes the step. Networks of one shape and solver form a bank. The first
layers of many banks are a single matrix product, so hundreds of networks share a pass at little
cost each. A network skips the rows of its held fold, and all rows once it has settled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import posexplode

from foldspar.functions.matrices import sigmoid
from foldspar.learners.examples import (
    NO_FOLD,
    Examples,
    FitSpec,
    Model,
    require_positive,
)
from foldspar.learners.shards import Shard, Shards, Aggregator, sharded
from foldspar.learners.solvers import SOLVERS
from foldspar.operators.profile import moments


def _logistic(z: np.ndarray) -> np.ndarray:
    z *= 0.5
    np.tanh(z, out=z)
    z *= 0.5
    z += 0.5
    return z


# Each activation, and its slope in terms of its own output. Both overwrite what they are given.
ACTIVATIONS = {
    "identity": (lambda z: z, lambda a: 1),
    "logistic": (_logistic, lambda a: np.multiply(a, 1 - a, out=a)),
    "tanh": (
        lambda z: np.tanh(z, out=z),
        lambda a: np.subtract(1, np.square(a, out=a), out=a),
    ),
    "relu": (
        lambda z: np.maximum(z, np.zeros(z.shape[-1], z.dtype), out=z),
        lambda a: a > 0,
    ),
}
_CHUNK_ROWS = 1024
# Banks share a matrix product up to about so many units in their first layers.
_JOINT_UNITS = 1200


@dataclass(frozen=True)
class PerceptronParams:
    """``alpha`` is the L2 penalty. Stochastic solvers cycle through ``batches`` mini-batches.

    A network has settled once ``patience`` epochs in a row have together not lowered its loss by
    ``tolerance``. It stops then, or after ``epochs``, or after ``steps`` updates if that is set.
    """

    activation: str = "relu"
    hidden_layers: str = "100"
    alpha: float = 0.0001
    solver: str = "adam"
    learning_rate: float | None = None
    batches: int = 2
    tolerance: float = 0.001
    patience: int = 10
    epochs: int = 100
    steps: int | None = None

    def __post_init__(self) -> None:
        require_positive(self, "batches", "patience", "epochs")
        if self.activation not in ACTIVATIONS or self.solver not in SOLVERS:
            raise ValueError(
                f"unknown activation or solver: {self.activation}, {self.solver}"
            )


@dataclass(frozen=True)
class Standardizer:
    """Centres and scales the inputs; a constant feature becomes 0."""

    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def per_fold(
        cls, examples: Examples, held_folds: Iterable[int]
    ) -> dict[int, Standardizer]:
        """For each held fold, the scaling of the rows outside it, pooled from one scan."""
        found = (
            examples.frame.select("fold", posexplode("features").alias("slot", "value"))
            .groupBy("fold", "slot")
            .agg(*moments("value", sample=False))
        )
        parts = np.array(sorted(found.collect())).reshape(
            -1, examples.width, len(found.columns)
        )

        def pooled(own: np.ndarray) -> Standardizer:
            _, _, count, means, stds, low, high = np.moveaxis(own, -1, 0)
            mean = np.average(means, 0, count)
            std = np.sqrt(np.average(stds**2 + (means - mean) ** 2, 0, count))
            varies = (low.min(axis=0) < high.max(axis=0)) & (std > 0)
            return cls(mean, np.divide(1, std, out=np.zeros_like(std), where=varies))

        return {
            fold: pooled(parts[parts[:, 0, 0] != fold])
            for fold in {NO_FOLD, *held_folds}
        }

    def after(self, other: Standardizer) -> tuple[np.ndarray, np.ndarray]:
        """The factor and shift from inputs scaled over more rows to inputs scaled by this."""
        ratio = np.divide(
            self.factor, other.factor, out=0 * self.factor, where=other.factor > 0
        )
        return ratio, (other.mean - self.mean) * self.factor

    def encode(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) * self.factor).astype(np.float32)


@dataclass(frozen=True)
class Bank:
    """Networks with the same layer ``sizes``; each row of ``weights`` is one network."""

    sizes: tuple[int, ...]
    activation: str
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, params: PerceptronParams, width: int, seeds: Sequence[int]
    ) -> Bank:
        """Glorot and Bengio's uniform starting weights, with biases of 0."""
        sizes = (width, *map(int, str(params.hidden_layers).split(",")), 2)
        length = sum((inputs + 1) * units for inputs, units in pairwise(sizes))
        bank = cls(sizes, params.activation, np.zeros((len(seeds), length), np.float32))
        gain = 4 if params.activation == "logistic" else 1
        for network, seed in enumerate(seeds):
            random = np.random.default_rng(seed)
            for matrices, _ in bank.layers():
                bound = gain * math.sqrt(6 / sum(matrices.shape[1:]))
                matrices[network] = random.uniform(-bound, bound, matrices.shape[1:])
        return bank

    def layers(
        self, flat: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Views of each layer's matrices and biases in the weights, or in an array like them."""
        flat = self.weights if flat is None else flat
        layers = []
        start = 0
        for inputs, units in pairwise(self.sizes):
            middle = start + units * inputs
            end = start + units * (inputs + 1)
            layers.append(
                (flat[:, start:middle].reshape(-1, units, inputs), flat[:, middle:end])
            )
            start = end
        return layers

    def only(self, networks: np.ndarray) -> Bank:
        return replace(self, weights=self.weights[networks])

    @property
    def first_layers(self) -> np.ndarray:
        """The first matrices of all networks, one below the other."""
        return self.layers()[0][0].reshape(-1, self.sizes[0])

    def forward(self, x: np.ndarray) -> list[np.ndarray]:
        """The output of every layer, by network, unit and row."""
        return self.onward(self.first_layers @ x.T)

    def onward(self, products: np.ndarray) -> list[np.ndarray]:
        """The same from the products of ``first_layers`` and the rows, which it overwrites."""
        (_, biases), *later = self.layers()
        outputs = [products.reshape(*biases.shape, products.shape[1])]
        outputs[-1] += biases[..., None]
        for matrices, biases in later:
            outputs[-1] = ACTIVATIONS[self.activation][0](outputs[-1])
            outputs.append(matrices @ outputs[-1])
            outputs[-1] += biases[..., None]
        return outputs


@dataclass(frozen=True)
class Perceptron(Model):
    inputs: Standardizer
    bank: Bank

    def probability(self, x: np.ndarray) -> np.ndarray:
        return self.probability_beside(x, {})

    def probability_beside(self, x: np.ndarray, prepared: dict) -> np.ndarray:
        if (
            scaling := (self.inputs.mean.tobytes(), self.inputs.factor.tobytes())
        ) not in prepared:
            prepared[scaling] = self.inputs.encode(x).astype(float)
        zero, one = self.bank.forward(prepared[scaling])[-1][0]
        return sigmoid(one - zero)


def fit_perceptrons(examples: Examples, fits: Sequence[FitSpec]) -> list[Perceptron]:
    scalings = Standardizer.per_fold(examples, (fit.held_fold for fit in fits))
    members = defaultdict(list)
    for at, fit in enumerate(fits):
        members[replace(PerceptronParams(**fit.params), alpha=0)].append(at)
    trainers = [
        _Trainer(examples, [fits[at] for at in own], scalings)
        for own in members.values()
    ]
    with sharded(examples, scalings[NO_FOLD].encode) as shards:
        while active := [trainer for trainer in trainers if not trainer.is_done]:
            teams = _group_trainers(active, shards.lanes([]))
            works = [_GradientAggregator.of(team) for team in teams]
            for trainer, sums in zip(chain(*teams), chain(*shards.conclusions(works))):
                trainer.watch(trainer.advance(sums))
    models = {
        at: trainer.model(row)
        for trainer, own in zip(trainers, members.values())
        for row, at in enumerate(own)
    }
    return [models[at] for at in range(len(fits))]


class EpochPhase(NamedTuple):
    """The ``train`` or ``val`` phase of an epoch; training figures accrue as the weights move."""

    epoch: int
    phase: str
    row_count: int
    loss: float
    correct_count: int


def train_by_epochs(
    examples: Examples, fit: FitSpec, epochs: int, decay: float
) -> tuple[Perceptron, list[EpochPhase], EpochPhase]:
    """Alternate between training and validating on the held fold.

    The learning rate is multiplied by ``decay`` after each epoch. Returns the network as it was in
    the first epoch with the best validation accuracy, all phases, and that epoch's validation.
    """
    history = []
    with epoch_run(examples, fit, decay) as run:
        for _ in range(epochs):
            history += [run.train(), run.validate()]
    return run.kept, history, run.best


class EpochRun:
    """One network in training. ``best`` is the first validation with the most right answers."""

    def __init__(self, trainer: _Trainer, shards: Shards, held_fold: int, decay: float):
        self._trainer = trainer
        self._shards = shards
        self._held_fold = held_fold
        self._decay, self._epoch = decay, -1
        self._best_model: Perceptron | None = None
        self.best: EpochPhase | None = None

    @property
    def kept(self) -> Perceptron:
        """The network as it was at its best validation, or as it is now if there was none."""
        return self._best_model or self._trainer.model(0)

    def train(self) -> EpochPhase:
        """Go once through all rows outside the held fold, then let the learning rate decay."""
        trainer = self._trainer
        totals = self._shards.totals
        works = (_GradientAggregator.of([trainer]) for _ in range(trainer.batches))
        figures = sum(trainer.advance(*totals([work])) for work in works)
        trainer.solver.rate *= self._decay
        self._epoch += 1
        return self._phase("train", figures)

    def validate(self) -> EpochPhase:
        bank = self._trainer.for_shards(self._trainer.solver.weights)
        phase = self._phase(
            "val", *self._shards.totals([_ValidationAggregator(bank, self._held_fold)])
        )
        if self.best is None or phase.correct_count > self.best.correct_count:
            self.best, self._best_model = phase, self._trainer.model(0)
        return phase

    def _phase(self, name: str, figures: np.ndarray) -> EpochPhase:
        rows, loss, correct = figures.ravel().tolist()
        return EpochPhase(
            self._epoch, name, int(rows), loss / max(rows, 1), int(correct)
        )


@contextmanager
def epoch_run(examples: Examples, fit: FitSpec, decay: float) -> Iterator[EpochRun]:
    """An untrained network and its cached rows, which are scaled without the held fold."""
    scaling = Standardizer.per_fold(examples, [fit.held_fold])[fit.held_fold]
    trainer = _Trainer(examples, [fit], {NO_FOLD: scaling, fit.held_fold: scaling})
    with sharded(examples, scaling.encode) as shards:
        yield EpochRun(trainer, shards, fit.held_fold, decay)


@dataclass(frozen=True)
class _GradientAggregator(Aggregator):
    """Per network, over its rows of a mini-batch: rows, loss, right answers, then the gradient.

    Each of the ``banks`` has an array of ``held_folds``, and gets an array of sums.
    """

    banks: Sequence[Bank]
    held_folds: Sequence[np.ndarray]
    batch: int
    batches: int

    @classmethod
    def of(cls, team: Sequence[_Trainer]) -> _GradientAggregator:
        """The next step of trainers that are at the same mini-batch."""
        return cls(
            *zip(*(trainer.unsettled() for trainer in team)), *team[0].next_batch
        )

    @property
    def sums_bytes(self) -> int:
        return 8 * sum(bank.weights.size + 3 * len(bank.weights) for bank in self.banks)

    def measure(self, shard: Shard) -> list[np.ndarray]:
        totals = self._zeros()
        for folds, wanted in _group_rows_by_fold(
            shard.fold, shard.ticket % self.batches == self.batch
        ):
            learns = [(held[:, None] != folds).any(axis=1) for held in self.held_folds]
            if used := [at for at, own in enumerate(learns) if own.any()]:
                banks = [self.banks[at].only(learns[at]) for at in used]
                held_folds = [self.held_folds[at][learns[at]] for at in used]
                found = replace(self, banks=banks, held_folds=held_folds)._sums(
                    shard, wanted
                )
                for at, sums in zip(used, found):
                    totals[at][learns[at]] += sums
        return totals

    def _zeros(self) -> list[np.ndarray]:
        return [
            np.zeros((len(bank.weights), 3 + bank.weights.shape[1]))
            for bank in self.banks
        ]

    def _sums(self, shard: Shard, wanted: np.ndarray) -> list[np.ndarray]:
        totals = self._zeros()
        firsts = [bank.first_layers for bank in self.banks]
        joint = np.vstack(firsts)
        starts = np.cumsum(list(map(len, firsts)))[:-1]
        joint_gradient = np.zeros(joint.shape)
        for rows in _iter_row_chunks(wanted):
            x = shard.x[rows]
            label = shard.label[rows].astype(np.float32)
            fold = shard.fold[rows]
            signals = joint @ x.T
            for at, own in enumerate(np.split(signals, starts)):
                used = fold != self.held_folds[at][:, None]
                _propagate(self.banks[at], own, label, used, totals[at])
            joint_gradient += signals @ x
        for bank, sums, gradient in zip(
            self.banks, totals, np.split(joint_gradient, starts)
        ):
            matrices, _ = bank.layers(sums[:, 3:])[0]
            matrices += gradient.reshape(matrices.shape)
        return totals


@dataclass(frozen=True)
class _ValidationAggregator(Aggregator):
    bank: Bank
    fold: int

    @property
    def sums_bytes(self) -> int:
        return 8 * 3 * len(self.bank.weights)

    def measure(self, shard: Shard) -> Iterator[np.ndarray]:
        sums = np.zeros((len(self.bank.weights), 3))
        for rows in _iter_row_chunks(shard.fold == self.fold):
            outputs = self.bank.forward(shard.x[rows].astype(float))[-1]
            margin = outputs[:, 1] - outputs[:, 0]
            sums += _compute_metrics(
                margin, shard.label[rows], np.ones(margin.shape, bool)
            )
        yield sums


class _Trainer:
    """A bank while it is being fitted. Its fits differ only in penalty, held fold and seed.

    Each network's inputs are scaled without its held fold. The shards are scaled once, over all
    rows, and the difference is folded into the first layer on the way to the tasks and back.
    """

    def __init__(
        self,
        examples: Examples,
        fits: Sequence[FitSpec],
        scalings: dict[int, Standardizer],
    ):
        self.params = PerceptronParams(**fits[0].params)
        self._bank = Bank.untrained(
            self.params, examples.width, [fit.seed for fit in fits]
        )
        self._held_folds = np.array([fit.held_fold for fit in fits])
        self._inputs = [scalings[fit.held_fold] for fit in fits]
        changes = np.array(
            [own.after(scalings[NO_FOLD]) for own in self._inputs], np.float32
        )
        self._ratio = changes[:, :1]
        self._shift = changes[:, 1:]
        self.solver = SOLVERS[self.params.solver](
            self._bank.weights, self.params.learning_rate
        )
        self.batches = self.params.batches if self.solver.is_stochastic else 1
        self._penalty = np.zeros_like(self._bank.weights)
        for network, fit in enumerate(fits):
            rows = max(examples.class_counts(fit.held_fold).sum(), 1)
            for matrices, _ in self._bank.layers(self._penalty):
                matrices[network] = PerceptronParams(**fit.params).alpha / rows

        self._steps = 0
        self._epoch = np.zeros((len(fits), 3))
        self._lowest = np.full(len(fits), np.inf)
        self._idle = np.zeros(len(fits), int)
        self._settled: dict[int, Perceptron] = {}

    @property
    def is_done(self) -> bool:
        is_spent = self._steps in (self.params.steps, self.params.epochs * self.batches)
        return is_spent or len(self._settled) == len(self._inputs)

    @property
    def next_batch(self) -> tuple[int, int]:
        """The number of the next mini-batch, and how many there are."""
        return self._steps % self.batches, self.batches

    @property
    def first_units(self) -> int:
        """The units in the first layers of the unsettled networks."""
        return self._bank.sizes[1] * int(self._is_moving.sum())

    @property
    def _is_moving(self) -> np.ndarray:
        return np.array([row not in self._settled for row in range(len(self._inputs))])

    def for_shards(self, weights: np.ndarray) -> Bank:
        bank = replace(self._bank, weights=weights.copy())
        matrices, biases = bank.layers()[0]
        biases += (matrices * self._shift).sum(axis=2)
        matrices *= self._ratio
        return bank

    def unsettled(self) -> tuple[Bank, np.ndarray]:
        """The networks that the next step measures, and their held folds."""
        is_moving = self._is_moving
        return (
            self.for_shards(self.solver.trial).only(is_moving),
            self._held_folds[is_moving],
        )

    def advance(self, measured: np.ndarray) -> np.ndarray:
        """Take one step; returns each network's rows, summed loss and right answers before it."""
        is_moving = self._is_moving
        sums = np.zeros((len(self._inputs), measured.shape[1]))
        sums[is_moving] = measured
        rows = np.maximum(sums[:, :1], 1)
        weights = self.solver.trial
        gradient = (sums[:, 3:] / rows).astype(np.float32)
        shrinkage = self._penalty * weights
        matrices, biases = self._bank.layers(gradient)[0]
        matrices[:] = matrices * self._ratio + biases[..., None] * self._shift
        loss = sums[:, 1] / rows[:, 0] + (shrinkage * weights).sum(axis=1) / 2
        gradient = (gradient + shrinkage) * is_moving[:, None]
        self.solver.step(np.where(is_moving, loss, np.inf), gradient)
        self._steps += 1
        return sums[:, :3]

    def watch(self, figures: np.ndarray) -> None:
        """Apply the stop rule to a step's figures. A settled network keeps its weights of then."""
        self._epoch += figures
        if self._steps % self.batches:
            return
        loss = self._epoch[:, 1] / np.maximum(self._epoch[:, 0], 1)
        has_fallen = loss < self._lowest - self.params.tolerance
        self._idle = np.where(has_fallen, 0, self._idle + 1)
        self._lowest = np.where(has_fallen, loss, self._lowest)
        self._epoch = np.zeros_like(self._epoch)
        for row in np.flatnonzero(self._idle == self.params.patience).tolist():
            self._settled[row] = self.model(row)

    def model(self, row: int) -> Perceptron:
        bank = replace(self._bank, weights=self.solver.weights[row : row + 1].copy())
        return self._settled.get(row) or Perceptron(self._inputs[row], bank)


def _group_trainers(trainers: Sequence[_Trainer], lanes: int) -> list[list[_Trainer]]:
    """Trainers at the same mini-batch, dealt into at least one team per lane."""
    by_batch, teams = defaultdict(list), []
    for trainer in sorted(trainers, key=lambda own: own.first_units):
        by_batch[trainer.next_batch].append(trainer)
    for own in by_batch.values():
        count = max(
            math.ceil(sum(trainer.first_units for trainer in own) / _JOINT_UNITS), lanes
        )
        teams += [own[at::count] for at in range(min(count, len(own)))]
    return teams


def _propagate(
    bank: Bank,
    signals: np.ndarray,
    label: np.ndarray,
    used: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Turn the first layers' products into their blame, and add all else to the bank's sums."""
    layers = bank.layers()
    gradients = bank.layers(sums[:, 3:])
    outputs = bank.onward(signals)
    margin = outputs[-1][:, 1] - outputs[-1][:, 0]
    slope = ACTIVATIONS[bank.activation][1]
    sums[:, :3] += _compute_metrics(margin, label, used)
    miss = (sigmoid(margin) - label) * used
    blame = np.stack([-miss, miss], axis=1)
    for at in range(len(layers) - 1, -1, -1):
        matrices, biases = gradients[at]
        biases += blame.sum(axis=2)
        if at:
            matrices += blame @ outputs[at - 1].swapaxes(1, 2)
            blame = layers[at][0].swapaxes(1, 2) @ blame
            blame *= slope(outputs[at - 1])
    signals[:] = blame.reshape(signals.shape)


def _group_rows_by_fold(
    fold: np.ndarray, wanted: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of folds and their wanted rows. A fold that fills a chunk is a group of its own."""
    folds, counts = np.unique(fold[wanted], return_counts=True)
    for group in (folds[counts < _CHUNK_ROWS], *folds[counts >= _CHUNK_ROWS, None]):
        if len(group):
            yield group, wanted & np.isin(fold, group)


def _iter_row_chunks(wanted: np.ndarray) -> Iterator[np.ndarray]:
    rows = np.flatnonzero(wanted)
    return (
        rows[start : start + _CHUNK_ROWS] for start in range(0, len(rows), _CHUNK_ROWS)
    )


def _compute_metrics(
    margin: np.ndarray, label: np.ndarray, used: np.ndarray
) -> np.ndarray:
    loss = np.maximum(margin, 0) - margin * label + np.log1p(np.exp(-np.abs(margin)))
    flags = np.stack([used, ((margin > 0) == (label > 0)) & used])
    rows, correct = np.bitwise_count(np.packbits(flags, axis=2)).sum(axis=2)
    return np.array([rows, (loss * used).sum(axis=1, dtype=float), correct]).T
