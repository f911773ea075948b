"""Feature importance for tree ensembles, based on split counts and gain."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldspar.learners.trees import Ensemble
from foldspar.session import create_local_dataframe


def feature_importance(
    spark: SparkSession, trees: Ensemble, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each feature's ``split_count``, mean gain (normalized across features) and rank."""
    is_split = ~np.isnan(trees.gain)
    split_counts = np.bincount(trees.feature[is_split], minlength=len(feature_cols))
    total_gains = np.bincount(
        trees.feature[is_split], trees.gain[is_split].clip(0), len(feature_cols)
    )
    mean_gains = total_gains / np.maximum(split_counts, 1)
    rows = zip(
        feature_cols,
        split_counts.tolist(),
        (mean_gains / (mean_gains.sum() or 1)).tolist(),
    )
    ranked = enumerate(sorted(rows, key=lambda row: (-row[2], row[0])), 1)
    schema = (
        "feature string, split_count bigint, importance double, importance_rank int"
    )
    return create_local_dataframe(spark, ((*row, rank) for rank, row in ranked), schema)
