"""Apply fitted models as column expressions. Scoring is a projection, with no join or shuffle.

Model sizes are checked before broadcasting. Large ensembles are broadcast and scored in groups of
trees.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from types import MethodType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode

from foldspar.functions.matrices import as_list_array, as_matrix
from foldspar.learners.examples import Examples, Model
from foldspar.learners.trees import Ensemble
from foldspar.operators.joins import union_all
from foldspar.session import (
    BROADCAST_BYTES,
    checked_broadcast,
    pickled_size,
    ship_package,
)


def apply_model(
    spark: SparkSession,
    method: Callable[[np.ndarray], np.ndarray],
    features: Column | str = "features",
) -> Column:
    """Apply a model method, such as ``probability``, to a feature array column."""
    broadcast = _shared(spark, method)
    return arrow_udf(lambda x: pa.array(broadcast.value(as_matrix(x))), "double")(
        features
    )


def predict_out_of_fold(
    spark: SparkSession, models: Mapping[int, Sequence[Model]]
) -> Column:
    """Return an array column of probabilities from the models for each example's ``fold``."""
    broadcast = _shared(spark, dict(models))
    num_models = max(map(len, models.values()))

    def predict_probabilities(features, folds):
        x, fold = as_matrix(features), folds.to_numpy()
        scores = np.empty((len(x), num_models))
        for held_fold in np.unique(fold):
            fold_mask = fold == held_fold
            fold_x, cache = x[fold_mask], {}
            probs = [
                model.probability_beside(fold_x, cache)
                for model in broadcast.value[held_fold]
            ]
            scores[fold_mask] = np.column_stack(probs)
        return as_list_array(scores)

    return arrow_udf(predict_probabilities, "array<double>")("features", "fold")


def score_candidates(
    examples: Examples, models: Mapping[int, Sequence[Model]]
) -> DataFrame:
    """Return ``fold``, ``label``, ``candidate`` and out-of-fold ``score`` using each fold's models.

    All candidates are scored in one scan if their models fit in one broadcast; otherwise they are
    scored in batches, with one scan per batch.
    """
    sizes = [pickled_size(candidate) for candidate in zip(*models.values())]
    batch_size = max(BROADCAST_BYTES // max(sizes), 1)

    def score_batch(start: int) -> DataFrame:
        batch = {
            fold: fold_models[start : start + batch_size]
            for fold, fold_models in models.items()
        }
        scores = posexplode(predict_out_of_fold(examples.frame.sparkSession, batch))
        scores_df = examples.frame.select(
            "fold", "label", scores.alias("candidate", "score")
        )
        return scores_df.withColumn("candidate", col("candidate") + start)

    return union_all(map(score_batch, range(0, len(sizes), batch_size)))


@dataclass(frozen=True)
class _BroadcastEnsemble:
    """Proxy for an ensemble whose tree groups are broadcast separately."""

    groups: list[Broadcast]
    trees: int

    def __len__(self) -> int:
        return self.trees

    def total(self, x: np.ndarray) -> np.ndarray:
        return sum((group.value.total(x) for group in self.groups), np.zeros(len(x)))


@dataclass(frozen=True)
class _BroadcastBundle:
    """A model broadcast together with its nested tree-group broadcasts.

    A closure that captures the bundle references every broadcast, so Spark sends them all to tasks.
    """

    outline: Broadcast
    groups: list[Broadcast]

    @property
    def value(self) -> Any:
        return self.outline.value


def _shared(spark: SparkSession, models: Any) -> _BroadcastBundle:
    """Broadcast a model, one of its methods, or a collection of them."""
    ship_package(spark)
    tree_broadcasts = []

    def broadcast_trees(obj: Any) -> Any:
        match obj:
            case Ensemble():
                tree_groups = obj.groups(BROADCAST_BYTES // 4)
                broadcasts = [checked_broadcast(spark, group) for group in tree_groups]
                tree_broadcasts.extend(broadcasts)
                return _BroadcastEnsemble(broadcasts, len(obj))
            case Model():
                names = (field.name for field in fields(obj))
                return replace(
                    obj, **{name: broadcast_trees(getattr(obj, name)) for name in names}
                )
            case MethodType():
                return MethodType(obj.__func__, broadcast_trees(obj.__self__))
            case dict():
                return {key: broadcast_trees(value) for key, value in obj.items()}
            case list() | tuple():
                return type(obj)(map(broadcast_trees, obj))
        return obj

    if pickled_size(models) > BROADCAST_BYTES // 4:
        models = broadcast_trees(models)
    return _BroadcastBundle(checked_broadcast(spark, models), tree_broadcasts)
