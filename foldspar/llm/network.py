"""A small two-layer network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from foldspar.functions.matrices import sigmoid

HIDDEN_UNITS = 32

_FOLDS = 4
_BATCH_ROWS, _EPOCHS, _LEAST_STEPS = 128, 12, 1200
_LEARNING_RATE = 0.01
# L2 penalty strength. It is divided by the row count, so it weakens as the training set grows.
_PENALTY_ROWS = 2.0
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass(frozen=True)
class Network:
    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        labels: np.ndarray,
        target_std: np.ndarray | float = 1.0,
        seed: int = 0,
    ) -> Network:
        """Train on all rows and fit the temperature on out-of-fold logits.

        Each feature is scaled to its standard deviation in ``target_std``. If either class is
        missing, the model always predicts the smoothed positive rate, which is 0.5 for empty input.
        """
        if len(np.unique(labels)) < 2:
            odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
            num_features = x.shape[1]
            layers = (
                np.zeros((num_features, 1)),
                np.zeros(1),
                np.zeros(1),
                np.log([odds]),
            )
            return cls(np.zeros(num_features), np.ones(num_features), layers)
        fold_ids = np.empty(len(x), int)
        oof_logits = np.empty(len(x))
        fold_ids[labels.argsort(kind="stable")] = np.arange(len(x)) % _FOLDS
        for val_mask in (fold_ids == fold for fold in range(_FOLDS)):
            oof_logits[val_mask] = _train(
                x[~val_mask], labels[~val_mask], target_std, seed
            ).logits(x[val_mask])
        temperature = fit_temperature(oof_logits, labels)
        return replace(_train(x, labels, target_std, seed), temperature=temperature)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (x.astype(float) - self.center) / self.scale)[1]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss.

    Platt's label smoothing prevents the temperature from collapsing to zero.
    """
    num_positive = labels.sum()
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    scaled_logits = (logits / temperature for temperature in _TEMPERATURES)
    losses = [np.mean(np.logaddexp(0, z) - targets * z) for z in scaled_logits]
    return float(_TEMPERATURES[np.argmin(losses)])


def _forward(
    layers: tuple[np.ndarray, ...], x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(x @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    x: np.ndarray, labels: np.ndarray, target_std: np.ndarray | float, seed: int
) -> Network:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng, (num_rows, num_features) = np.random.default_rng(seed), x.shape
    center = x.mean(axis=0)
    scale = (x.std(axis=0) + 1e-4) / target_std
    layers = (
        rng.normal(0, 1 / math.sqrt(num_features), (num_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, 1 / math.sqrt(HIDDEN_UNITS), HIDDEN_UNITS),
        np.zeros(1),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in layers]
    num_steps = max(_EPOCHS * num_rows // _BATCH_ROWS, _LEAST_STEPS)
    l2_penalty = _PENALTY_ROWS / num_rows
    for step in range(1, num_steps + 1):
        batch = rng.integers(num_rows, size=_BATCH_ROWS)
        inputs = ((x[batch] - center) / scale).astype(float)
        hidden, logits = _forward(layers, inputs)
        grad_logits = (sigmoid(logits) - labels[batch]) / _BATCH_ROWS
        grad_hidden = np.outer(grad_logits, layers[2]) * (hidden > 0)
        gradients = (
            inputs.T @ grad_hidden + l2_penalty * layers[0],
            grad_hidden.sum(axis=0),
            grad_logits @ hidden + l2_penalty * layers[2],
            grad_logits.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / num_steps)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(center, scale, layers)
