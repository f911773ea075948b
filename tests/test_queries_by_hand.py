"""Check queries against pandas or against hand-computed results for the edge-case tables."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foldspar.queries import features, loading, predictions, profiling, records
from foldspar.queries.schema import WIDE_FEATURES
from tests.support import auc, f1, collect_sorted_rows

FEATURES = list(WIDE_FEATURES)


def assert_close(actual, expected):
    actual, expected = (np.array(values, float) for values in (actual, expected))
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-8)


@pytest.fixture(scope="module")
def wide(sf_dir):
    """Return the concatenated wide train and test tables, indexed by source and ID."""
    tables = {
        name: pd.read_parquet(f"{sf_dir}/wide_{name}.parquet")
        for name in ("train", "test")
    }
    return pd.concat(
        {name: table.set_index("id_code") for name, table in tables.items()}
    )


@pytest.fixture(scope="module")
def usable(sf_dir):
    """Return the latest prediction for each file and ID, if its score is in [0, 1]."""
    pdf = pd.read_parquet(f"{sf_dir}/prediction_rows.parquet").sort_values("written_at")
    pdf = pdf.drop_duplicates(["file_name", "id_code"], keep="last")
    return pdf[pdf.score.between(0, 1)].assign(
        label=lambda df: (df.score > 0.5).astype(int)
    )


@pytest.fixture(scope="module")
def judged(usable, wide):
    return usable.join(wide.target["train"], on="id_code", how="inner").groupby(
        "file_name"
    )


@pytest.fixture
def result(spark, sf_dir):
    return (
        lambda query, *keys: query(spark, sf_dir)
        .toPandas()
        .set_index(list(keys))
        .sort_index()
    )


def scale_features(values, fit_data):
    low, high = fit_data.min(), fit_data.max()
    scalers = ((low, high - low), (fit_data.mean(), fit_data.std(ddof=0)))
    return [
        (values - offset) / scale.mask(low == high, np.inf) for offset, scale in scalers
    ]


def test_correlations(result, wide):
    train = wide.loc["train"]
    matrix = train.corr()
    not_null = train.notna().astype(int)
    actual = result(profiling.correlation_matrix, "column_a", "column_b")
    assert_close(actual.correlation.unstack().reindex_like(matrix), matrix)
    assert_close(
        actual.pair_count.unstack().reindex_like(matrix), not_null.T @ not_null
    )
    pairs = matrix.abs().mask(np.eye(len(matrix), dtype=bool)).unstack().nlargest(30)
    top = result(profiling.top_correlations, "pair_rank")
    assert_close(top.abs_correlation, pairs)
    assert set(zip(top.column_a, top.column_b)) == set(pairs.index)


def test_row_statistics(result, wide):
    actual = result(features.row_statistics, "source", "id_code").loc[wide.index]
    for name in ("sum", "min", "max", "mean", "std", "skew", "kurt", "median"):
        assert_close(actual[f"row_{name}"], getattr(wide[FEATURES], name)(axis=1))


def test_scaler_statistics(result, wide):
    actual = result(features.scaler_statistics, "scope", "feature")
    for scope, pdf in {
        "all": wide,
        "train": wide.loc["train"],
        "test": wide.loc["test"],
    }.items():
        values = pdf[FEATURES]
        expected = [
            values.count(),
            values.min(),
            values.max(),
            values.mean(),
            values.std(ddof=0),
        ]
        assert_close(actual.loc[scope].loc[FEATURES].T, expected)


def test_scaling_fitted_on_both_tables_or_on_training_rows(result, wide):
    values = wide[FEATURES]
    combined_fit = result(features.scaled_feature_tables, "source", "id_code").loc[
        wide.index
    ]
    for name, expected in zip(
        ("raw", "tc1", "tc2"), [values, *scale_features(values, values)]
    ):
        assert_close(combined_fit[name].tolist(), expected.fillna(0))
    train_fit = result(features.train_fitted_scaling, "id_code").loc[
        values.loc["test"].index
    ]
    for name, expected in zip(
        ("minmax", "zscore"), scale_features(values.loc["test"], values.loc["train"])
    ):
        assert_close(train_fit[name].tolist(), expected)


def test_prediction_file_metrics(result, judged):
    report, roc_auc, losses = (
        result(query, "file_name")
        for query in (
            predictions.prediction_report,
            predictions.roc_auc_exact,
            predictions.prediction_losses,
        )
    )
    confusion = result(predictions.confusion_matrix, "file_name", "actual")
    assert list(report.index) == list(judged.groups)
    for name, pdf in judged:
        tp, p = pdf.label @ pdf.target, pdf.score.where(pdf.target == 1, 1 - pdf.score)
        precision_recall = [
            tp / max(pdf[column].sum(), 1) for column in ("label", "target")
        ]
        accuracy = (pdf.label == pdf.target).mean()
        expected = [len(pdf), accuracy, *precision_recall, f1(pdf.target, pdf.label)]
        assert_close(report.loc[name][:5], expected)
        expected_losses = [
            -np.log(p.clip(1e-15)).mean(),
            (p < 1e-15).sum(),
            2 * ((1 - p) ** 2).sum(),
        ]
        assert_close(losses.loc[name][1:], expected_losses)
        assert_close(
            confusion.loc[name], np.histogram2d(pdf.target, pdf.label, [0, 0.5, 1])[0]
        )
        if pdf.target.nunique() == 2:
            expected_aucs = [
                auc(pdf.target, pdf[column]) for column in ("score", "label")
            ]
            assert_close([roc_auc.auc[name], report.label_auc[name]], expected_aucs)
    best = result(predictions.best_file_by_metric, "metric")
    file_metrics = report.rename(columns={"label_auc": "roc_auc"})[best.index].round(9)
    assert best.file_name.to_dict() == file_metrics.idxmax().to_dict()


def test_agreement_and_soft_vote(result, usable, wide):
    labels = usable.pivot(index="id_code", columns="file_name", values="label")
    expected = {}
    for pair in combinations(labels.columns, 2):
        a, b = labels[list(pair)].dropna().T.to_numpy()
        if len(a):
            expected[pair] = [
                len(a),
                sum(a == b),
                np.mean(a == b),
                sum(a > b),
                sum(a < b),
            ]
    assert_close(
        result(predictions.prediction_agreement, "file_a", "file_b"),
        [*expected.values()],
    )
    votes = result(predictions.prediction_soft_vote, "source", "id_code").loc[
        wide.index
    ]
    means = usable.groupby("id_code").score.mean()
    assert_close(votes.score, means.reindex(wide.index.get_level_values(1)))


def test_schema_inference_and_type_promotion(spark, odd_dir):
    def get_column_types(query, count_col):
        df = query(spark, odd_dir).where("file_path = 'drop/names_train-01.csv'")
        return [
            row[1:]
            for row in collect_sorted_rows(
                df.select("ordinal", "column_type", count_col)
            )
        ]

    assert get_column_types(loading.schema_from_first_rows, "misfit_count") == [
        *(("STRING", 0), ("FLOAT", 1), ("INTEGER", 1)),
        *(("INTEGER", 1), ("INTEGER", 0), ("BOOLEAN", 1)),
    ]
    assert get_column_types(loading.digit_column_promotion, "coerced_count") == [
        *(("FLOAT", 1), ("FLOAT", 1), ("FLOAT", 0)),
        *(("FLOAT", 0), ("FLOAT", 0), ("STRING", 0)),
    ]


def test_positional_inner_join_truncates_to_shorter_side(spark, odd_dir):
    expected = [(0, -5, 0), (1, 4, None), (2, 30, 1)]
    assert collect_sorted_rows(loading.match_by_position(spark, odd_dir)) == expected


def test_early_stop_points(spark, odd_dir):
    expected = [(1, 49, 1, 0.4, 2, 2), (2, None, 100, 0.4, 101, 0)]
    assert collect_sorted_rows(records.early_stop_points(spark, odd_dir)) == expected


def test_search_records(spark, odd_dir):
    ranked_df = records.search_results_ranked(spark, odd_dir).where("search_id = 1")
    stddev = np.std([0.1, 0.2, 0.3])
    assert collect_sorted_rows(ranked_df.drop("search_id", "params")) == [
        ("forest", 0, 2, 1, None, None, None, None),
        ("forest", 5, 1, 0, 0.2, 0, 1, None),
        approx(("svm", 0, 3, 0, 0.2, stddev, 1, -0.6)),
        approx(("svm", 1, 3, 0, 0.2, stddev, 1, -0.6)),
        ("svm", 2, 1, 0, 0.1, 0, 3, None),
    ]
    assert collect_sorted_rows(
        records.search_winners(spark, odd_dir).drop("params")
    ) == [
        (1, "forest", 5, 0.2, 3),
        (2, None, None, None, 0),
        (3, "Other", 1, 0.5, 3),
    ]
    assert collect_sorted_rows(
        records.search_durations(spark, odd_dir).where("search_id = 1")
    ) == [
        (1, "forest", 3, 2, 7199.99, 1, 59, 59.99),
        (1, "svm", 7, 5, 190800.98, 53, 0, 0.98),
    ]
