"""Tests for per-task caching and histogram aggregation in random forests."""

import numpy as np

from foldspar.learners import forest, shards
from foldspar.learners.examples import Examples, FitSpec
from foldspar.learners.trees import GrowthParams, Targets, Tree

RANDOM, ROWS = np.random.default_rng(0), 60_000
BINS = np.asfortranarray(RANDOM.integers(0, 32, (ROWS, 9), np.uint8))


def test_folds_reuse_bootstrap_samples(monkeypatch):
    label = np.arange(ROWS) % 2
    fold = np.arange(ROWS) % 3
    shard = shards.Shard(
        BINS, label, fold, RANDOM.integers(-(2**63), 2**63 - 1, ROWS), None
    )
    examples = Examples(
        None,
        9,
        {(fold_id, class_id): ROWS // 6 for fold_id in range(3) for class_id in (0, 1)},
    )
    bootstrap_counts = np.array(
        [forest._POISSON_CDF.searchsorted(shard.uniform(seed)) for seed in range(2)]
    )
    seeds, uniform = [], shards.Shard.uniform
    monkeypatch.setattr(
        shards.Shard, "uniform", lambda *args: seeds.append(args[1]) or uniform(*args)
    )
    for holdout_fold in range(3):
        (batch,) = forest._init_tree_batches(
            examples, holdout_fold, FitSpec({"trees": 2, "depth": 3}, holdout_fold)
        )
        actual = batch.trees.unpack(*batch.measure(shard))
        assert (
            actual.mass == bootstrap_counts[:, fold != holdout_fold].sum(axis=1)
        ).all()
    assert seeds == [0, 1]


def test_leaf_histograms_use_per_node_column_samples():
    rows = np.arange(ROWS)
    target = RANDOM.normal(size=ROWS)
    weight = 1 + RANDOM.random(ROWS)
    tree = Tree.planted(GrowthParams(depth=4, columns=3, columns_per="node"), seed=0)
    while tree.is_open:
        leaf = tree.leaf_of(BINS)
        expected = np.zeros((len(tree.nodes), 9, 32), complex)
        sums = tree.measure(BINS, Targets(rows, leaf, target, weight, weight))
        np.add.at(
            expected,
            (leaf[:, None], np.arange(9), BINS),
            (target + 1j * weight)[:, None],
        )
        expected = expected[tree.frontier[:, None], tree._columns(9)]
        np.testing.assert_allclose(tree.unpack(sums).histogram, expected.ravel())
        tree = tree.grown(sums, 9)
