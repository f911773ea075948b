"""Hyperparameter search spaces and candidate sampling.

A space maps each parameter to its possible values: a list, a ``range`` or a ``LogRange``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np


@dataclass(frozen=True)
class LogRange:
    """A range of values sampled log-uniformly."""

    low: float
    high: float


SearchSpace = Mapping[str, Sequence | LogRange]


def parse_space(config: Mapping[str, Any]) -> SearchSpace:
    """Parse a search space from its settings file entries.

    Each entry is a single value, a list, ``{low, high}`` for an inclusive integer range, or
    ``{low, high, log: true}`` for a log-uniform range.
    """
    space = {}
    for name, entry in config.items():
        if not isinstance(entry, Mapping):
            space[name] = (
                list(dict.fromkeys(entry)) if isinstance(entry, list) else [entry]
            )
        elif set(entry) - {"log"} != {"low", "high"}:
            raise ValueError(
                f"the range of {name} must have low and high, not {list(entry)}"
            )
        elif not entry.get("log"):
            space[name] = range(entry["low"], entry["high"] + 1)
        elif 0 < entry["low"] < entry["high"]:
            space[name] = LogRange(entry["low"], entry["high"])
        if not space.get(name):
            raise ValueError(f"there is no value to draw for {name} from {entry}")
    return space


def build_param_grid(space: SearchSpace) -> list[dict[str, Any]]:
    """Return every parameter combination in a finite search space."""
    if any(isinstance(values, LogRange) for values in space.values()):
        raise ValueError("a grid search cannot take a log range")
    return [dict(zip(space, values)) for values in itertools.product(*space.values())]


def draw(space: SearchSpace, num_samples: int, seed: int) -> list[dict[str, Any]]:
    """Sample distinct candidates, or return the full grid if it has at most ``num_samples``.

    Values are drawn uniformly using Latin hypercube sampling, so even a few candidates spread
    over the whole range of every parameter.
    """
    sizes = (
        math.inf if isinstance(dim, LogRange) else len(dim) for dim in space.values()
    )
    if math.prod(sizes) <= num_samples:
        return build_param_grid(space)
    rng, candidates = np.random.default_rng(seed), {}
    while len(candidates) < num_samples:
        columns = []
        for values in space.values():
            quantiles = (
                rng.permutation(num_samples) + rng.random(num_samples)
            ) / num_samples
            columns.append(
                [_value_at_quantile(values, quantile) for quantile in quantiles]
            )
        candidates.update(dict.fromkeys(zip(*columns)))
    return [
        dict(zip(space, values)) for values in itertools.islice(candidates, num_samples)
    ]


def _value_at_quantile(values: Sequence | LogRange, quantile: float) -> Any:
    if isinstance(values, LogRange):
        return float(values.low * (values.high / values.low) ** quantile)
    return values[int(quantile * len(values))]
