"""Learner inputs and outputs: labelled training data, fit specifications and models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from foldspar.functions.columns import feature_array, quoted
from foldspar.learners.binning import DEFAULT_BINS, MAX_BINS, Bins
from foldspar.storage import materialize

NO_FOLD = -1


class SharedResource:
    """A reference-counted resource that is opened lazily and closed when the count reaches zero."""

    def __init__(self) -> None:
        self._lock, self._exit = Lock(), ExitStack()
        self._users, self._value = 0, None

    @contextmanager
    def used(self) -> Iterator[SharedResource]:
        with self._lock:
            self._users += 1
        try:
            yield self
        finally:
            with self._lock:
                self._users -= 1
                if not self._users:
                    self._value = None
                    self._exit.close()

    def get(self, factory: Callable[[], AbstractContextManager]) -> Any:
        with self._lock:
            self._value = self._value or self._exit.enter_context(factory())
            return self._value


@dataclass(frozen=True)
class Examples:
    """Training data with ``key``, ``label`` (0 or 1), ``fold`` and ``features`` columns.

    ``features`` is an array of ``width`` values, and ``counts`` maps each (fold, label) pair to its
    row count. Tree learners discretize each feature into ``bin_count`` quantile bins.
    """

    frame: DataFrame
    width: int
    counts: Mapping[tuple[int, int], int]
    bin_count: int = DEFAULT_BINS
    _binning: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)
    _shards: SharedResource = field(
        default_factory=SharedResource, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_col: str,
        label_col: str,
        feature_cols: Sequence[str],
        bin_count: int = DEFAULT_BINS,
    ) -> Examples:
        """Build examples from a DataFrame, with all rows in fold 0 and null features set to 0."""
        if not 2 <= bin_count <= MAX_BINS:
            raise ValueError(f"there must be 2 to {MAX_BINS} bins, not {bin_count}")
        target = col(quoted(label_col)).try_cast("double")
        examples_df = df.select(
            col(quoted(key_col)).alias("key"),
            when(target.isin(0, 1), target.cast("int")).alias("label"),
            lit(0).alias("fold"),
            feature_array(feature_cols).alias("features"),
        )
        counts = _count(examples_df)
        if not counts:
            raise ValueError("there are no rows to learn from")
        if any(label is None for _, label in counts):
            raise ValueError(f"{label_col} must be 0 or 1 in every row")
        return cls(examples_df, len(feature_cols), counts, bin_count)

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    @property
    def folds(self) -> list[int]:
        """The sorted IDs of the non-empty folds."""
        return sorted({fold for fold, _ in self.counts})

    @property
    def bins(self) -> Bins:
        """The quantile bins, computed on first access and shared by all searches and refits."""
        with self._binning:
            return self._bins

    @cached_property
    def _bins(self) -> Bins:
        return Bins.fit(self.frame, self.width, self.bin_count)

    def sharing(self) -> AbstractContextManager[SharedResource]:
        """Return a context in which rows are binned and cached at most once across tree learners."""
        return self._shards.used()

    def class_counts(self, held_fold: int = NO_FOLD) -> np.ndarray:
        """Return the row counts for classes 0 and 1, excluding the held-out fold."""
        totals = np.zeros(2)
        for (fold, label), count in self.counts.items():
            totals[label] += count * (fold != held_fold)
        return totals

    def balanced_weights(self, held_fold: int = NO_FOLD) -> np.ndarray:
        """Return per-class sample weights that give both classes the same total weight."""
        counts = self.class_counts(held_fold)
        return counts.sum() / (2 * counts)

    def stored(self) -> Examples:
        """Return a materialized copy for jobs that read the rows repeatedly."""
        return replace(self, frame=materialize(self.frame))

    def holding_out(self, condition: Column) -> Examples:
        """Return a copy with rows matching ``condition`` in fold 1 and the rest in fold 0."""
        split_df = self.frame.withColumn("fold", condition.cast("int"))
        return replace(self, frame=split_df, counts=_count(split_df))

    def refolded(self, assign_folds: Callable[[DataFrame], DataFrame]) -> Examples:
        """Return a materialized copy with a new ``fold`` column added by ``assign_folds``."""
        split_df = materialize(assign_folds(self.frame.drop("fold")))
        return replace(self, frame=split_df, counts=_count(split_df))

    def only(self, fold: int) -> Examples:
        counts = {
            group: count for group, count in self.counts.items() if group[0] == fold
        }
        return replace(
            self, frame=self.frame.filter(col("fold") == fold), counts=counts
        )


@dataclass(frozen=True)
class FitSpec:
    """Specification for fitting one model with ``params`` on all rows outside ``held_fold``."""

    params: Mapping[str, Any] = field(default_factory=dict)
    held_fold: int = NO_FOLD
    seed: int = 0


def require_positive(params: object, *names: str) -> None:
    for name in names:
        if not getattr(params, name) > 0:
            raise ValueError(f"{name} must be above 0, not {getattr(params, name)}")


class Model(ABC):
    """A fitted classifier."""

    @abstractmethod
    def probability(self, x: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""

    def probability_beside(self, x: np.ndarray, cache: dict) -> np.ndarray:
        """Like ``probability``, with a ``cache`` shared by all models that score the same ``x``."""
        return self.probability(x)


@dataclass(frozen=True)
class ConstantClassifier(Model):
    """A classifier that always predicts ``label``, used for single-class training data."""

    label: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), float(self.label))

    def margin(self, x: np.ndarray) -> np.ndarray:
        return 2 * self.probability(x) - 1


Learner = Callable[[Examples, Sequence[FitSpec]], list[Model]]


def fit_models(
    learner: Learner, examples: Examples, fits: Sequence[FitSpec]
) -> list[Model]:
    """Fit one model per spec, using a constant classifier for single-class training data."""
    class_counts = [examples.class_counts(fit.held_fold) for fit in fits]
    trainable_fits = [fit for fit, counts in zip(fits, class_counts) if counts.all()]
    models = iter(learner(examples, trainable_fits) if trainable_fits else ())
    return [
        next(models) if counts.all() else ConstantClassifier(int(counts.argmax()))
        for counts in class_counts
    ]


def _count(df: DataFrame) -> dict[tuple[int, int], int]:
    return {
        (fold, label): n
        for fold, label, n in df.groupBy("fold", "label").count().collect()
    }
