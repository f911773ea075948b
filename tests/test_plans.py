"""Tests for physical plan structure, which determines query cost on large tables."""

import re

import pytest
from pyspark.sql.functions import array_repeat, col

from foldspar.operators import splits
from foldspar.queries import features, predictions, records


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain(query):
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        features.stack_train_test,
        features.train_fitted_scaling,
        features.row_statistics,
        features.network_input_matrix,
        features.holdout_split,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan, query):
    assert not re.search("Exchange|Python|Arrow", plan(query))


def test_prediction_report_prunes_feature_columns(plan):
    plan_text = plan(predictions.prediction_report)
    assert "ReadSchema: struct<id_code:string,target:int>" in plan_text
    assert "var_0" not in plan_text


@pytest.mark.parametrize(
    "query",
    [
        features.stratified_folds,
        predictions.roc_auc_exact,
        predictions.prediction_agreement,
        records.early_stop_points,
        records.search_winners,
    ],
)
def test_queries_avoid_single_partition_exchanges_and_cross_joins(plan, query):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan(query))


@pytest.fixture
def feature_rows(spark):
    features_col = array_repeat(col("id") / 7, 200).alias("features")
    return spark.range(60).select("id", (col("id") % 2).alias("label"), features_col)


def test_consecutive_folds_do_not_broadcast_feature_rows(feature_rows, capsys):
    folds_df = splits.assign_consecutive_folds(feature_rows, "id", "label", folds=3)
    assert [row.fold for row in sorted(folds_df.collect())] == [
        i // 20 for i in range(60)
    ]
    folds_df.explain()
    assert not re.search(r"BroadcastHashJoin \[id#", capsys.readouterr().out)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_shuffled_folds_broadcast_counts_regardless_of_auto_broadcast_threshold(
    feature_rows, configure, capsys, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    folds_df = splits.assign_shuffled_folds(
        feature_rows, "id", "label", folds=3, seed=0
    )
    assert sorted(row.fold for row in folds_df.collect()) == [
        i // 20 for i in range(60)
    ]
    folds_df.explain()
    assert set(re.findall("Build(Left|Right)", capsys.readouterr().out)) == {"Right"}
