"""Brute-force checks of randomized and approximate queries on the edge-case tables."""

import math

import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from foldspar.queries import features, predictions, profiling, signal
from tests.support import run_sql


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (profiling.wide_describe_approx, ["wide_train", "wide_test"]),
        (signal.signal_quartiles_approx, ["acoustic_signal"]),
    ],
)
def test_approximate_quartiles(spark, odd_dir, query, tables):
    pdf = pd.concat(pd.read_parquet(f"{odd_dir}/{name}.parquet") for name in tables)
    for name, count, min_value, *quartiles, max_value in query(
        spark, odd_dir
    ).collect():
        values = pdf[name].dropna()
        assert count == len(values)
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for probability, actual in zip((0.25, 0.5, 0.75), quartiles):
            assert (actual is None) == values.empty
            assert (
                sum(value < actual for value in values)
                <= (probability + 0.001) * count + 1
            )
            assert (
                sum(value <= actual for value in values)
                >= (probability - 0.001) * count - 1
            )


def test_approximate_auc(spark, odd_dir):
    exact = (
        run_sql(predictions.ROC_AUC_EXACT_SQL, odd_dir)
        .sort_by("file_name")
        .drop("gini")
    )
    actual = predictions.roc_auc_approx(spark, odd_dir).toArrow().sort_by("file_name")
    assert actual.to_pylist() == [approx(row, abs=0.005) for row in exact.to_pylist()]


def test_holdout_split(spark, odd_dir):
    pdf = features.holdout_split(spark, odd_dir).toPandas()
    assert (
        pdf.held_out.sum()
        == pdf.held_out_other.sum()
        == math.ceil(4 * len(pdf) / 5)
        == 24
    )
    assert not pdf.held_out.equals(pdf.held_out_other)


def test_stratified_folds(spark, odd_dir):
    pdf = features.stratified_folds(spark, odd_dir).toPandas()
    sizes = pd.crosstab(pdf.target, pdf.fold)
    assert sizes.to_numpy().tolist() == [[5, 5, 4, 4, 4], [2, 2, 2, 1, 1]]
