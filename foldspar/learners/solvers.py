"""Optimizers that need one loss and gradient evaluation, and so one pass over the data, per step.

A solver updates several models at once, with one model per matrix row. ``trial`` holds the weights
to evaluate next, and ``weights`` holds the accepted weights.
"""

from __future__ import annotations

from collections import deque

import numpy as np

_MAX_GRADIENT_NORM = 3.0


class Momentum:
    """Stochastic gradient descent with momentum; gradients are clipped to keep updates bounded."""

    is_stochastic = True
    default_rate = 0.1

    def __init__(self, weights: np.ndarray, rate: float | None = None):
        self.weights = self.trial = weights
        self.rate = rate or self.default_rate
        self._velocity = np.zeros_like(weights)

    def step(self, loss: np.ndarray, gradient: np.ndarray) -> None:
        clip_ratio = np.maximum(
            np.sqrt(_dot(gradient, gradient)) / _MAX_GRADIENT_NORM, 1
        )
        self._velocity = 0.9 * self._velocity + gradient / clip_ratio
        self.weights = self.trial = self.weights - self.rate * self._velocity


class Adam:
    """Adam optimizer (adaptive moment estimation, Kingma and Ba)."""

    is_stochastic = True
    default_rate = 0.02

    def __init__(self, weights: np.ndarray, rate: float | None = None):
        self.weights = self.trial = weights
        self.rate = rate or self.default_rate
        self._mean, self._square = np.zeros((2, *weights.shape), weights.dtype)
        self._steps = 0

    def step(self, loss: np.ndarray, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        mean = self._mean / (1 - 0.9**self._steps)
        rms = np.sqrt(self._square / (1 - 0.999**self._steps))
        self.weights = self.trial = self.weights - self.rate * mean / (rms + 1e-8)


class Lbfgs:
    """Limited-memory BFGS; backtracks to a shorter step if a model's loss does not decrease."""

    is_stochastic = False
    default_rate = 1.0

    def __init__(self, weights: np.ndarray, rate: float | None = None):
        self.weights = self.trial = weights
        self.rate = rate or self.default_rate
        self._loss = np.full((len(weights), 1), np.inf)
        self._gradient = np.zeros_like(weights)
        self._length, self._scale = np.ones((2, len(weights), 1), weights.dtype)
        self._memory = deque(maxlen=6)

    def step(self, loss: np.ndarray, gradient: np.ndarray) -> None:
        weight_delta = self.trial - self.weights
        accepted = loss[:, None] <= self._loss + 1e-4 * _dot(
            weight_delta, self._gradient
        )
        grad_delta = np.where(accepted, gradient - self._gradient, 0)
        curvature = _dot(weight_delta, grad_delta)
        usable = accepted & (curvature > 1e-10)
        self._memory.append(
            (weight_delta, grad_delta, usable / np.where(usable, curvature, 1))
        )
        np.divide(
            curvature, _dot(grad_delta, grad_delta), out=self._scale, where=usable
        )

        self.weights = np.where(accepted, self.trial, self.weights)
        self._loss = np.where(accepted, loss[:, None], self._loss)
        self._gradient = np.where(accepted, gradient, self._gradient)
        self._length = np.where(accepted, self.rate, self._length / 4)
        self.trial = self.weights - self._length * self._direction()

    def _direction(self) -> np.ndarray:
        direction, alphas = self._gradient.copy(), []
        for weight_delta, grad_delta, rho in reversed(self._memory):
            alphas.append(rho * _dot(weight_delta, direction))
            direction -= alphas[-1] * grad_delta
        direction *= self._scale
        for weight_delta, grad_delta, rho in self._memory:
            direction += (
                alphas.pop() - rho * _dot(grad_delta, direction)
            ) * weight_delta
        return direction


SOLVERS = {"lbfgs": Lbfgs, "sgd": Momentum, "adam": Adam}


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("mp,mp->m", a, b)[:, None]
