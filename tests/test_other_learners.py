"""Tests for MLPs, kernel approximation, hyperparameter sampling and cross-validation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col
from pytest import approx

from foldspar.learners import linear, scoring, spaces
from foldspar.learners.examples import FitSpec
from foldspar.learners.families import FAMILIES
from foldspar.learners.perceptron import ACTIVATIONS, fit_perceptrons
from foldspar.learners.predictor import Predictor
from foldspar.learners.search import (
    Candidate,
    fold_accuracies,
    search,
    assign_stratified_folds,
)
from foldspar.learners.shards import SHARD_BYTES_SETTING, Shard, sharded
from foldspar.learners.solvers import SOLVERS
from foldspar.operators.preparation import Preparation
from tests.support import auc, make_examples

RANDOM = np.random.default_rng(5)
X = RANDOM.normal(size=(240, 3)) * [1, 10, 0]
Y = (X[:, 0] * X[:, 1] > 0).astype(int)


def test_sgd_step_matches_numerical_gradient_of_regularized_loss(spark, configure):
    configure(SHARD_BYTES_SETTING, 1_000)
    examples = make_examples(spark, X, Y, fold=col("key") >= 200)
    params = {
        "hidden_layers": "8,3",
        "solver": "sgd",
        "learning_rate": 1,
        "batches": 1,
        "alpha": 9,
    }
    specs = [
        FitSpec({**params, "activation": name, "steps": steps}, held_fold=1)
        for name in ACTIVATIONS
        for steps in (0, 1)
    ]
    models = fit_perceptrons(examples, specs)

    def loss(model, weights):
        networks = replace(model.bank, weights=weights)
        p = replace(model, bank=networks).probability(X[:200])
        penalty = sum((matrices**2).sum() for matrices, _ in networks.layers())
        return (9 * penalty / 2 - np.log(np.where(Y[:200], p, 1 - p)).sum()) / 200

    for before, after in zip(models[::2], models[1::2]):
        initial = before.bank.weights
        deltas = 1e-7 * np.eye(initial.size)
        gradient = [
            (loss(before, initial + d) - loss(before, initial - d)) / 2e-7
            for d in deltas
        ]
        assert (initial - after.bank.weights)[0] == approx(gradient, abs=1e-5)


def test_every_solver_learns_nonlinear_boundary(spark):
    examples = make_examples(spark, X, Y, fold=col("key") >= 160)
    specs = [
        FitSpec({"hidden_layers": "20", "solver": name}, held_fold=1)
        for name in SOLVERS
    ]
    for model in fit_perceptrons(examples, specs):
        assert auc(Y[160:], model.probability(X[160:])) > 0.9


def test_mlp_trains_until_loss_converges(spark):
    params = {"hidden_layers": "8", "solver": "adam", "batches": 1, "patience": 3}
    low_tolerance = {"tolerance": 0.005}
    criteria = [
        {"tolerance": 10},
        {"steps": 4},
        low_tolerance,
        low_tolerance | {"epochs": 9999},
    ]
    models = fit_perceptrons(
        make_examples(spark, X, Y), [FitSpec(params | c) for c in criteria]
    )
    early_stopped, four_steps, converged, uncapped = (
        model.probability(X) for model in models
    )
    assert early_stopped == approx(four_steps) and converged == approx(uncapped)
    assert np.abs(converged - Y).mean() < np.abs(early_stopped - Y).mean() / 2


def test_input_scaling_excludes_held_out_fold(spark):
    x = np.vstack([X[:200], 50 + 9 * X[200:]])
    examples = make_examples(spark, x, Y, fold=col("key") >= 200)
    spec = FitSpec({"hidden_layers": "4", "solver": "sgd", "steps": 5}, held_fold=1)
    (model,), (baseline,) = (
        fit_perceptrons(data, [spec]) for data in (examples, examples.only(0))
    )
    assert model.inputs.mean == approx(X[:200].mean(axis=0))
    assert model.probability(X) == approx(baseline.probability(X), abs=1e-4)


def test_lbfgs_finds_each_models_minimum():
    curvature = np.array([[1.0, 30.0, 100.0], [5.0, 0.1, 1.0]])
    solver = SOLVERS["lbfgs"](np.zeros((2, 3)))
    for _ in range(60):
        residual = solver.trial - 2
        solver.step((curvature * residual**2).sum(axis=1) / 2, curvature * residual)
    assert solver.weights == approx(np.full((2, 3), 2.0), abs=1e-4)


def test_fourier_features_approximate_rbf_kernel():
    x = RANDOM.normal(size=(30, 20)) * 3
    features = linear.fourier_features(
        x, linear.random_frequencies(20, 2000, gamma=0.002, seed=0)
    )
    kernel = np.exp(-0.002 * ((x[:, None] - x) ** 2).sum(axis=2))
    assert features @ features.T == approx(kernel, abs=0.03)


def test_per_row_random_values_are_uniform_and_independent_across_seeds():
    hashes = RANDOM.integers(-(2**63), 2**63 - 1, 50_000)
    samples = np.array(
        [Shard(None, None, None, hashes, None).uniform(seed) for seed in range(8)]
    )
    assert np.quantile(samples, [0.1, 0.5, 0.9], axis=1).T - [0.1, 0.5, 0.9] == approx(
        0, abs=0.01
    )
    assert np.corrcoef(samples) == approx(np.eye(8), abs=0.02)


@pytest.mark.parametrize(
    ("family", "params"),
    [
        ("voting", {"trees": 3, "depth": 2, "C": 5}),
        ("svm", {"frequencies": 4}),
        ("mlp", {"steps": 2}),
        ("adaboost", {"rounds": 2}),
        ("leafwise", {"trees": 2, "leaves": 3}),
    ],
)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, family, params):
    candidate = Candidate(family, params)
    model = candidate.fit(make_examples(spark, X, Y))
    Predictor(candidate, Preparation(("a", "b", "c")), model).save(spark, str(tmp_path))
    loaded = Predictor.load(spark, str(tmp_path))
    assert loaded.candidate == candidate and loaded.preparation.features == [
        "a",
        "b",
        "c",
    ]
    assert (loaded.model.probability(X) == model.probability(X)).all()


@pytest.mark.parametrize("broadcast_bytes", [scoring.BROADCAST_BYTES, 0])
def test_search_selects_first_candidate_on_tie(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", broadcast_bytes)
    examples = assign_stratified_folds(make_examples(spark, X, X[:, 0] > 0), folds=2)
    grid = [
        {"min_child_weight": 1000},
        {"min_child_weight": 2},
        {"min_child_weight": 1},
    ]
    candidates = [
        Candidate("levelwise", {"trees": 1, "depth": 1, **params}) for params in grid
    ]
    search_result = search(examples, candidates, "roc_auc")
    rows = search_result.results.filter("fold = 0").orderBy("candidate").collect()
    assert search_result.best == candidates[1]
    assert [row.score_rank for row in rows] == [3, 1, 1]
    assert rows[0].mean_score == 0.5 and rows[0].gini == 0


def test_any_mllib_estimator_can_be_cross_validated(spark):
    examples = assign_stratified_folds(
        make_examples(spark, np.sign(X), X[:, 0] > 0), folds=3
    )
    rows = fold_accuracies(DecisionTreeClassifier(maxDepth=1), examples).collect()
    assert sum(row.correct_count for row in rows) == len(X)
    assert {(row.mean_accuracy, row.spread) for row in rows} == {(1.0, 0.0)}


def test_labels_must_be_0_or_1(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        make_examples(spark, X, 2 * Y)


@pytest.mark.parametrize("seed", range(20))
def test_sampled_candidates_are_distinct_and_cover_both_adaboost_variants(seed):
    samples = FAMILIES["adaboost"].candidates(3, seed)
    assert samples == FAMILIES["adaboost"].candidates(3, seed)
    assert len({tuple(params.values()) for params in samples}) == 3
    assert {params["variant"] for params in samples} == {"discrete", "real"}


def test_small_search_space_is_sampled_without_replacement():
    assert spaces.draw({"a": [1], "b": [3, 10]}, 3, seed=0) == [
        {"a": 1, "b": 3},
        {"a": 1, "b": 10},
    ]
    samples = spaces.draw(dict.fromkeys("abc", [0, 1]), 7, seed=0)
    assert len({tuple(params.values()) for params in samples}) == 7


def test_configured_ranges_have_inclusive_bounds():
    config = {
        "n": {"low": 2, "high": 4},
        "r": {"low": 0.01, "high": 100, "log": True},
        "s": "x",
    }
    samples = spaces.draw(spaces.parse_space(config), 100, seed=1)
    assert {p["n"] for p in samples} == {2, 3, 4} and {p["s"] for p in samples} == {"x"}
    assert sum(0.01 <= p["r"] < 1 for p in samples) == 50
