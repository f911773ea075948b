"""Tests for per-task caching and histogram aggregation in boosted models."""

import tracemalloc

import numpy as np
import pytest

from foldspar.learners import boosting, shards, trees
from foldspar.learners.margins import Margin


@pytest.mark.parametrize(("room", "draws"), [(2**30, 1), (0, 3)])
def test_folds_reuse_row_sample_when_it_fits_in_cache(monkeypatch, room, draws):
    rng, num_rows = np.random.default_rng(0), 90_000
    bins = np.asfortranarray(rng.integers(0, 32, (num_rows, 5), np.uint8))
    label = rng.integers(0, 2, num_rows)
    fold = np.arange(num_rows) * 3 // num_rows
    shard = shards.Shard(
        bins, label, fold, rng.integers(-(2**63), 2**63 - 1, num_rows), None
    )
    sample_mask = shard.uniform(0) < 0.6
    seeds = []
    uniform = shards.Shard.uniform
    monkeypatch.setattr(
        shards.Shard, "uniform", lambda *args: seeds.append(args[1]) or uniform(*args)
    )
    monkeypatch.setattr(shards, "_DERIVED_BYTES", room)
    params = boosting.LevelwiseParams(row_share=0.6)
    for holdout_fold in range(3):
        objective = boosting._Objective(
            params, holdout_fold, seed=0, width=5, bins=32, rows=num_rows, start=0
        )
        tree = objective.planted(0)
        (sums,) = boosting._BoostingAggregator(
            objective, Margin(0, []), [tree], 0, False
        ).measure(shard)
        train_mask = sample_mask & (fold != holdout_fold)
        expected = np.zeros((5, 32), complex)
        np.add.at(
            expected,
            (np.arange(5), bins[train_mask]),
            label[train_mask, None] - 0.5 + 0.25j,
        )
        assert (tree.unpack(sums[:-1]).histogram == expected.ravel()).all()
        assert sums[-1] == train_mask.sum()
    assert len(seeds) == draws


def test_histogram_skips_middle_holdout_fold_instead_of_zero_filling(monkeypatch):
    rng = np.random.default_rng(1)
    bins = np.asfortranarray(rng.integers(0, 32, (40_000, 5), np.uint8))
    rows = np.r_[3:10_000, 15_000:40_000]
    input_sizes = []
    add_pairs = trees._add_pairs
    residual = rng.normal(size=len(rows))
    weight = 1 + rng.random(len(rows))
    monkeypatch.setattr(
        trees,
        "_add_pairs",
        lambda *args: input_sizes.append(len(args[-1])) or add_pairs(*args),
    )
    tree = trees.Tree.planted(trees.GrowthParams(depth=1, columns=5), seed=0)
    sums = tree.measure(
        bins, trees.Targets(rows, np.zeros_like(rows), residual, weight, weight)
    )
    expected = np.zeros((5, 32), complex)
    np.add.at(expected, (np.arange(5), bins[rows]), (residual + 1j * weight)[:, None])
    np.testing.assert_allclose(tree.unpack(sums).histogram, expected.ravel())
    assert input_sizes == [len(rows)]


@pytest.mark.parametrize("column_share", [1.0, 0.7])
def test_near_duplicate_columns_get_exact_histograms_without_full_scan(
    monkeypatch, column_share
):
    rng, num_rows = np.random.default_rng(2), 30_000
    bins = np.asfortranarray(np.tile(rng.integers(0, 32, (num_rows, 4), np.uint8), 3))
    bins[:, 5:][rng.random((num_rows, 7)) < 0.02] = 7
    bins[rng.random(num_rows) < 0.2, 11] = 9
    label = (bins[:, 0] > bins[:, 5]).astype(int)
    fold = np.arange(num_rows) * 3 // num_rows
    source_shard = shards._sort_and_deduplicate(
        shards.Shard(bins, *np.int32([label, fold]), np.arange(num_rows), None)
    )
    batches = list(shards._serialize_block(source_shard))
    train_mask = fold != 1
    ((_, shard),) = shards._deserialize_blocks(batches, bins.dtype)
    assert sum(len(batch["x"][0].as_py()) for batch in batches) == 5 * num_rows
    assert np.array_equal(shard.x, source_shard.x) and shard.x.flags.f_contiguous

    scanned_columns, fill = [], trees._fill_by_column
    monkeypatch.setattr(
        trees,
        "_fill_by_column",
        lambda *args: scanned_columns.append(args[2]) or fill(*args),
    )
    params = boosting.LevelwiseParams(column_share=column_share)
    objective = boosting._Objective(
        params, 1, seed=0, width=12, bins=32, rows=num_rows, start=0
    )
    tree = objective.planted(0)
    while tree.is_open:
        aggregator = boosting._BoostingAggregator(
            objective, Margin(0, []), [tree], 0, False
        )
        (sums,), expected = aggregator.measure(shard), np.zeros(
            (len(tree.nodes), 12, 32), complex
        )
        indices = tree.leaf_of(bins)[train_mask, None], np.arange(12), bins[train_mask]
        np.add.at(expected, indices, label[train_mask, None] - 0.5 + 0.25j)
        expected = expected[tree.frontier[:, None], tree._columns(12)]
        assert (tree.unpack(sums[:-1]).histogram == expected.ravel()).all()
        tree = aggregator.conclude(0, sums)
    assert (
        len(scanned_columns) == 3
        and max(len(columns[0]) for columns in scanned_columns) <= 5
    )


@pytest.mark.parametrize("size", [2**19, 2**19 + 37])
def test_counts_sampled_duplicate_rows_without_extra_array_copies(size):
    rng = np.random.default_rng(3)
    group_starts = np.unique(np.r_[0, 63, 64, 65, size - 1, rng.integers(0, size, 500)])
    zeros = np.zeros(len(group_starts), int)
    row_hashes = rng.integers(-(2**63), 2**63 - 1, size)
    shard = shards.Shard(
        np.zeros((len(group_starts), 2), np.uint8),
        zeros,
        zeros,
        row_hashes,
        None,
        group_starts,
    )
    tracemalloc.start()
    try:
        sample = boosting._RowSample.of(shard, boosting.Sampling(share=0.3), seed=5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    groups = (
        shards.Shard(None, None, None, hashes, None)
        for hashes in np.split(row_hashes, group_starts[1:])
    )
    expected = np.array([(group.uniform(5) < 0.3).sum() for group in groups])
    assert sample.rows.tolist() == np.flatnonzero(expected).tolist()
    assert sample.count.tolist() == expected[expected > 0].tolist()
    assert peak_bytes < 11 * size


@pytest.mark.parametrize("held", [0, 1])
def test_training_skips_tree_traversal_for_holdout_fold(monkeypatch, held):
    rng, num_rows = np.random.default_rng(4), 12_000
    bins = np.asfortranarray(rng.integers(0, 32, (num_rows, 4), np.uint8))
    label = rng.integers(0, 2, num_rows)
    fold = np.arange(num_rows) * 2 // num_rows
    arrays = (
        bins,
        label,
        fold,
        rng.integers(2**62, size=num_rows),
        rng.normal(size=(num_rows, 1)),
    )
    shard = shards.Shard(*arrays)
    train_shard = shards.Shard(*(array[fold != held] for array in arrays))
    params = boosting.LevelwiseParams(trees=4, depth=9, row_share=0.8)
    state = boosting._TrainingState(
        boosting._Objective(params, held, 0, width=4, bins=32, rows=num_rows, start=0)
    )
    leaves, leaf_of = [], trees.Tree.leaf_of
    monkeypatch.setattr(
        trees.Tree, "leaf_of", lambda *args: leaves.append(leaf_of(*args)) or leaves[-1]
    )
    while not state.is_done:
        (aggregator,) = state.steps(Margin(0, state.finished), shares=1, budget=2**30)
        sums = list(aggregator.measure(shard))
        assert all(map(np.array_equal, sums, aggregator.measure(train_shard)))
        state.advance([aggregator.conclude(*args) for args in enumerate(sums)])
    assert set(map(len, leaves)) == {num_rows // 2}
