"""Bundle a model with its feature preprocessing for prediction, saving and loading.

A saved model directory contains ``model.npz`` and a human-readable ``description.txt``. Nothing is
pickled, so loading a model does not execute code from the file.
"""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldspar import storage
from foldspar.functions.columns import feature_array, quoted
from foldspar.functions.scores import predicted_label
from foldspar.learners import scoring
from foldspar.learners.examples import Model
from foldspar.learners.perceptron import Bank, Standardizer
from foldspar.learners.search import Candidate
from foldspar.learners.trees import Ensemble
from foldspar.operators.encoding import Indicator, OneHotEncoder
from foldspar.operators.preparation import Preparation
from foldspar.operators.scaling import FeatureScale, Scaler

_SERIALIZABLE_CLASSES = (
    *(Candidate, Ensemble, Bank, Standardizer),
    *(Preparation, Scaler, FeatureScale, OneHotEncoder, Indicator),
)


class SavedModelError(OSError):
    """There is no saved model at a location, or it cannot be read."""


@dataclass(frozen=True)
class Predictor:
    candidate: Candidate
    preparation: Preparation
    model: Model

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``key``, ``score`` and ``prediction`` for a raw batch or streaming DataFrame."""
        features = feature_array(self.preparation.features)
        score = scoring.apply_model(df.sparkSession, self.model.probability, features)
        return (
            self.preparation.apply(df, keep=[key])
            .select(col(quoted(key)).alias("key"), score.alias("score"))
            .withColumn("prediction", predicted_label(col("score")))
        )

    def describe(self) -> str:
        params = (
            f"{name}: {value}" for name, value in sorted(self.candidate.params.items())
        )
        features = f"features: {', '.join(self.preparation.features)}"
        return "\n".join([f"family: {self.candidate.family}", *params, features, ""])

    def save(self, spark: SparkSession, path: str) -> None:
        arrays, archive = {}, io.BytesIO()
        metadata = json.dumps(
            _serialize([self.candidate, self.preparation, self.model], arrays)
        )
        np.savez_compressed(archive, outline=metadata, **arrays)
        storage.write_bytes(spark, f"{path}/model.npz", archive.getvalue())
        storage.write_bytes(spark, f"{path}/description.txt", self.describe().encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Predictor:
        if not storage.exists(spark, f"{path}/model.npz"):
            raise SavedModelError(f"there is no saved model in {path}")
        try:
            with np.load(
                io.BytesIO(storage.read_bytes(spark, f"{path}/model.npz"))
            ) as arrays:
                return cls(*_deserialize(json.loads(arrays["outline"].item()), arrays))
        except (
            OSError,
            EOFError,
            KeyError,
            TypeError,
            ValueError,
            zipfile.BadZipFile,
        ) as exc:
            raise SavedModelError(
                f"the model in {path} is unreadable: {exc!r}"
            ) from exc


def _serialize(obj: Any, arrays: dict[str, np.ndarray]) -> Any:
    """Convert ``obj`` to JSON-serializable values, storing its NumPy arrays in ``arrays``."""
    if isinstance(obj, np.ndarray):
        name = f"array_{len(arrays)}"
        arrays[name] = obj
        return {"array": name}
    if is_dataclass(obj):
        values = {
            field.name: _serialize(getattr(obj, field.name), arrays)
            for field in fields(obj)
        }
        return {"class": type(obj).__name__, "values": values}
    if isinstance(obj, Mapping):
        return {
            "class": "dict",
            "values": {name: _serialize(obj[name], arrays) for name in obj},
        }
    return (
        [_serialize(item, arrays) for item in obj]
        if isinstance(obj, list | tuple)
        else obj
    )


def _deserialize(data: Any, arrays: Mapping[str, np.ndarray]) -> Any:
    if isinstance(data, list):
        return tuple(_deserialize(item, arrays) for item in data)
    if not isinstance(data, dict):
        return data
    if "array" in data:
        return arrays[data["array"]]
    allowlist = {
        cls.__name__: cls
        for cls in (dict, *_SERIALIZABLE_CLASSES, *Model.__subclasses__())
    }
    values = {
        name: _deserialize(value, arrays) for name, value in data["values"].items()
    }
    return allowlist[data["class"]](**values)
