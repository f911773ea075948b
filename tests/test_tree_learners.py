"""Test forests, boosted trees and AdaBoost against reference results and across shard layouts."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from foldspar.functions.matrices import sigmoid
from foldspar.learners import scoring, shards
from foldspar.learners.adaboost import fit_discrete_rounds
from foldspar.learners.binning import DEFAULT_BINS
from foldspar.learners.examples import FitSpec
from foldspar.learners.families import FAMILIES
from foldspar.learners.search import Candidate
from foldspar.learners.shards import SHARD_BYTES_SETTING, SUMS_BYTES_SETTING
from tests.support import auc, make_examples, f1

RANDOM = np.random.default_rng(3)
X = RANDOM.integers(0, 12, (400, 6)).astype(float)
Y = (X[:, 0] + X[:, 1] * (X[:, 2] > 5) + RANDOM.normal(0, 2, len(X)) > 10).astype(int)


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples(spark, X, Y)


@pytest.fixture(scope="module")
def split(spark):
    return make_examples(spark, X, Y, fold=col("key") >= 250)


def find_leaf_indices(trees, x):
    """Return the leaf index of every row for each tree, traversing from the root."""

    def find_leaf(node, row):
        while trees.left[node] != node:
            node = trees.left[node] + (row[trees.feature[node]] > trees.threshold[node])
        return node

    return [np.array([find_leaf(root, row) for row in x]) for root in trees.roots]


def predict_exhaustive_tree(
    row_mask, neg_gradient, hessian, depth, l2, min_child_weight, min_gain
):
    """Return per-row predictions of a second-order tree built by exhaustive split search."""

    def node_score(mask):
        return neg_gradient[mask].sum() ** 2 / (hessian[mask].sum() + l2)

    splits = [
        (row_mask & (x <= cut), row_mask & (x > cut))
        for x in X.T
        for cut in np.unique(x)
    ]
    splits = [
        pair
        for pair in splits
        if min(hessian[m].sum() for m in pair) >= min_child_weight
    ]
    best = max(splits, key=lambda pair: sum(map(node_score, pair)), default=None)
    if (
        not depth
        or not best
        or sum(map(node_score, best)) - node_score(row_mask) <= min_gain
    ):
        return row_mask * neg_gradient[row_mask].sum() / (hessian[row_mask].sum() + l2)
    limits = (depth - 1, l2, min_child_weight, min_gain)
    return sum(
        predict_exhaustive_tree(mask, neg_gradient, hessian, *limits) for mask in best
    )


def test_levelwise_tree_matches_exhaustive_search(examples):
    params = {"trees": 1, "depth": 4, "min_child_weight": 3, "min_split_gain": 1.5}
    model = Candidate("levelwise", params).fit(examples)
    p = np.full(len(Y), Y.mean())
    expected = predict_exhaustive_tree(
        np.ones(len(Y), bool), Y - p, p * (1 - p), 4, 1, 3, 1.5
    )
    assert model.trees.total(X) == approx(0.1 * expected)


@pytest.mark.parametrize(
    ("family", "params", "l2"),
    [
        ("boosting", {"depth": 4, "min_leaf_rows": 9}, 0),
        ("levelwise", {"row_share": 0.6, "column_share": 0.5}, 1),
        ("symmetric", {"depth": 3, "split_noise": 5}, 3),
        ("leafwise", {"leaves": 5}, 0),
    ],
)
def test_leaf_values_are_newton_steps_from_cumulative_margin(split, family, params, l2):
    model = Candidate(family, {"trees": 20, "learning_rate": 0.3, **params}).fit(
        split, held_fold=1
    )
    x, y = X[:250], Y[:250]
    margin = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for leaves in find_leaf_indices(model.trees, x):
        p = sigmoid(margin)
        for leaf in np.unique(leaves):
            in_leaf = leaves == leaf
            step = 0.3 * (y - p)[in_leaf].sum() / ((p * (1 - p))[in_leaf].sum() + l2)
            assert model.trees.value[leaf] == approx(step)
            assert in_leaf.sum() >= params.get("min_leaf_rows", 1)
            margin[in_leaf] += step
        assert len(set(leaves)) <= params.get("leaves", 2 ** params.get("depth", 3))
    assert len(model.trees) == 20
    assert model.probability(x) == approx(sigmoid(margin))
    assert auc(Y[250:], model.probability(X[250:])) > 0.85


def test_symmetric_tree_has_one_split_per_level(examples):
    trees = Candidate("symmetric", {"trees": 3, "depth": 4}).fit(examples).trees
    for root in trees.roots:
        level = [root]
        for _ in range(4):
            level = [node for node in level if trees.left[node] != node]
            assert (
                len({(trees.feature[node], trees.threshold[node]) for node in level})
                == 1
            )
            level = [trees.left[node] + side for node in level for side in (0, 1)]


@pytest.mark.parametrize("rule", ["wait", "threshold"])
def test_early_stopping_truncates_model_to_best_iteration(split, rule):
    params = {
        "trees": 500,
        "learning_rate": 0.8,
        "depth": 4,
        "stop_rule": rule,
        "stop_wait": 4,
    }
    model = Candidate("levelwise", params).fit(split, held_fold=1)
    losses = model.history[:, 1]
    p = model.probability(X[250:])
    assert len(model.trees) == losses.argmin() + 1
    assert losses.min() == approx(-np.log(np.where(Y[250:], p, 1 - p)).mean())
    if rule == "wait":
        assert len(losses) == losses.argmin() + 5
    else:
        assert len(losses) >= losses.argmin() + 5 and losses[-1] >= 1.01 * losses.min()


def test_forest_uses_balanced_class_weights(spark):
    label = (np.arange(len(X)) % 10 == 0).astype(int)
    model = Candidate("forest", {"trees": 60}).fit(
        make_examples(spark, np.ones_like(X), label)
    )
    assert model.probability(X[:1]) == approx(0.5, abs=0.03)


def test_forest_learns_within_depth_and_leaf_limits(split):
    params = {"trees": 25, "depth": 6, "leaves": 12, "features_per_split": 3}
    model = Candidate("forest", params).fit(split, held_fold=1)
    assert model.trees.depth <= 6
    assert max(len(set(leaves)) for leaves in find_leaf_indices(model.trees, X)) == 12
    assert auc(Y[250:], model.probability(X[250:])) > 0.85


@pytest.mark.parametrize(
    ("family", "params", "shard_bytes"),
    [
        ("forest", {"trees": 4, "depth": 4}, 10_000),
        ("levelwise", {"trees": 18, "row_share": 0.7}, 10_000),
        ("symmetric", {"trees": 2, "depth": 2}, 10_000),
        ("adaboost", {"variant": "real", "rounds": 2}, 1_400),
    ],
)
def test_sharding_does_not_change_predictions(
    examples, configure, family, params, shard_bytes
):
    baseline_model = Candidate(family, params).fit(examples)
    configure(SHARD_BYTES_SETTING, shard_bytes)
    resharded_model = Candidate(family, params).fit(examples)
    assert resharded_model.probability(X) == approx(
        baseline_model.probability(X), rel=1e-9
    )


def test_tree_growth_is_limited_only_by_hyperparameters(spark):
    rng = np.random.default_rng(0)
    noise = make_examples(
        spark, rng.normal(size=(50_000, 40)), rng.integers(0, 2, 50_000)
    )
    params = {"trees": 1, "depth": 22, "features_per_split": 10}
    trees = Candidate("forest", params).fit(replace(noise, bin_count=8)).trees
    assert np.isnan(trees.gain).sum() > 4096 and trees.depth == 22


def test_level_too_wide_for_one_step_is_fully_grown(spark):
    x = (np.arange(2**10)[:, None] >> np.arange(10) & 1).repeat(4, axis=1).astype(float)
    label = np.random.default_rng(0).integers(0, 2, len(x))
    wide = replace(make_examples(spark, x, label), bin_count=255)
    candidate = Candidate("boosting", {"trees": 1, "depth": 10, "learning_rate": 0.5})
    wide_model = candidate.fit(wide)
    narrow_model = candidate.fit(replace(wide, bin_count=4))
    assert np.isnan(wide_model.trees.gain).sum() > 300
    assert wide_model.probability(x) == approx(narrow_model.probability(x))


@pytest.mark.parametrize(("family", "trees"), [("forest", 2), ("levelwise", 4)])
def test_task_output_fits_byte_budget(
    examples, configure, monkeypatch, tmp_path, family, trees
):
    specs = [FitSpec({"trees": trees, "depth": 4}, seed=seed) for seed in range(12)]
    budget = 30_000
    baseline_models = FAMILIES[family].learner(examples, specs)
    original_measure = shards._measure

    def measure_and_log_sizes(*args):
        batches = list(original_measure(*args))
        packed_sums = [
            payload for batch in batches for payload in batch["sums"].to_pylist()
        ]
        with open(tmp_path / "sizes", "a") as size_log:
            dense_bytes = sum(
                shards._unpack_and_add(payload).nbytes for payload in packed_sums
            )
            size_log.write(f"{sum(map(len, packed_sums))} {dense_bytes}\n")
        return batches

    monkeypatch.setattr(shards, "_measure", measure_and_log_sizes)
    monkeypatch.setattr(shards, "_BLOCK_BYTES", 2000)
    configure(SUMS_BYTES_SETTING, budget)
    for actual, expected in zip(
        FAMILIES[family].learner(examples, specs), baseline_models
    ):
        assert actual.probability(X) == approx(expected.probability(X), rel=1e-9)
    assert budget / 2 < np.loadtxt(tmp_path / "sizes").max() <= budget


def test_tree_learners_reuse_shared_shards(examples, monkeypatch):
    calls, original = [], shards.sharded
    monkeypatch.setattr(
        shards, "sharded", lambda *args: calls.append(args) or original(*args)
    )
    with examples.sharing():
        for family in ("forest", "levelwise"):
            Candidate(family, {"trees": 1, "depth": 1}).fit(examples)
        with shards.binned(examples) as shared_shards:
            assert shared_shards.count > 1
    assert len(calls) == 1


def test_stored_margins_survive_checkpointing_and_cache_eviction(
    spark, examples, monkeypatch
):
    candidate = Candidate("levelwise", {"trees": 11, "depth": 2})
    expected = candidate.fit(examples)
    run = shards.Shards._run
    monkeypatch.setattr("foldspar.learners.margins._TREES_PER_COPY", 2)
    monkeypatch.setattr("foldspar.learners.margins._TREES_PER_CHECKPOINT", 4)
    monkeypatch.setattr(
        shards.Shards, "_run", lambda *a: spark.catalog.clearCache() or run(*a)
    )
    assert candidate.fit(examples).probability(X) == approx(
        expected.probability(X), rel=1e-9
    )


def test_large_ensemble_is_scored_in_tree_batches(spark, examples, monkeypatch):
    model = Candidate("voting", {"trees": 40, "depth": 4}).fit(examples)
    calls = []
    broadcast = scoring.checked_broadcast
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", 16_000)
    monkeypatch.setattr(
        scoring, "checked_broadcast", lambda *a: calls.append(a) or broadcast(*a)
    )
    scores = examples.frame.select(
        "key", scoring.apply_model(spark, model.probability)
    ).collect()
    assert [score for _, score in sorted(scores)] == approx(model.probability(X))
    assert len(calls) > 5


def test_fine_bins_resolve_top_percentile_of_feature(spark):
    x = np.random.default_rng(1).normal(size=(6000, 3))
    label = x[:, 1] > np.quantile(x[:, 1], 0.99)
    examples = replace(make_examples(spark, x, label), bin_count=255)
    model = Candidate("levelwise", {"trees": 10, "learning_rate": 0.5}).fit(examples)
    assert f1(label, model.probability(x) > 0.5) > 0.85


def test_splits_depend_on_labels_at_high_bagging_temperature(spark):
    params = {"trees": 25, "depth": 1, "bagging_temperature": 100, "split_noise": 0}

    def fit_root_features(label):
        trees = Candidate("symmetric", params).fit(make_examples(spark, X, label)).trees
        return trees.feature[trees.roots].tolist()

    roots_x3 = fit_root_features(X[:, 3] > 5)
    roots_x4 = fit_root_features(X[:, 4] > 5)
    assert roots_x3.count(3) > roots_x4.count(3) and roots_x4.count(4) > roots_x3.count(
        4
    )


@pytest.mark.parametrize("family", ["boosting", "levelwise", "leafwise"])
def test_high_learning_rate_reduces_loss_on_imbalanced_data(spark, family):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(20_000, 3))
    label = (x[:, 0] > 1.85) & (rng.random(len(x)) < 0.3)
    params = {"trees": 8, "depth": 2, "learning_rate": 0.5}
    p = Candidate(family, params).fit(make_examples(spark, x, label)).probability(x)
    losses = [
        -np.log(np.where(label, prob, 1 - prob)).mean() for prob in (p, label.mean())
    ]
    assert losses[0] < 0.5 * losses[1]


def test_adaboost_stops_after_zero_error_round(spark):
    (only_round,) = fit_discrete_rounds(
        make_examples(spark, X, X[:, 3] <= 4), rounds=50
    )
    assert only_round == (3, 4.0, 1, 0, 0.0, 1.0, 1.0)


def test_adaboost_stops_when_no_stump_beats_chance(spark):
    (only,) = fit_discrete_rounds(
        make_examples(spark, np.ones((4, 2)), np.array([0, 0, 0, 1])), 50
    )
    assert only == approx((0, 1.0, 0, 0, 0.25, np.log(3), 0.75))


def test_binning_separates_rare_values_and_uses_quantiles_for_high_cardinality(spark):
    x = np.column_stack(
        [np.arange(620.0), np.arange(620) > 0, np.arange(620) == 5, np.zeros(620)]
    )
    bins = make_examples(spark, x, np.zeros(620)).bins.encode(x)
    assert [len(set(column)) for column in bins.T] == [DEFAULT_BINS, 2, 2, 1]
    rank_error = 620 / (16 * DEFAULT_BINS) + 1
    assert np.bincount(bins[:, 0]).cumsum() == approx(
        20 * np.arange(DEFAULT_BINS), abs=rank_error
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_fit_predicts_that_class(spark, label):
    examples = make_examples(spark, X[:5], np.full(5, label))
    for family in FAMILIES:
        assert set(Candidate(family, {}).fit(examples).probability(X)) == {label}
