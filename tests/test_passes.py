"""Tests for the data that a pass over cached rows reads, shuffles and collects to the driver."""

import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pytest import approx

from foldspar.learners import scoring, shards
from foldspar.learners.forest import Forest
from foldspar.learners.search import Candidate
from foldspar.learners.trees import Ensemble, GrowthParams, Targets, Tree
from tests.support import make_examples


@pytest.mark.parametrize("share", [1, 0.9, 0.4])
@pytest.mark.parametrize(
    ("order", "leaves"), [("level", None), ("symmetric", None), ("best", 14)]
)
def test_columnar_histograms_and_leaves_match_row_wise_results(order, leaves, share):
    rng = np.random.default_rng(1)
    bins = np.asfortranarray(rng.integers(0, 8, (6000, 7), np.uint8))
    rows = np.flatnonzero(rng.random(len(bins)) < share)[50:]
    grad = np.sin(bins[rows] @ np.arange(7) / 30) - 0.5
    hess = 1 + rng.random(len(rows)) / 9
    tree = Tree.planted(
        GrowthParams(depth=9, columns=7, order=order, leaves=leaves, bins=8), seed=0
    )
    while tree.is_open:
        leaf = tree.leaf_of(bins)
        assert (tree.nodes["value"][leaf] == Ensemble.of([tree]).total(bins)).all()
        sums = tree.measure(bins, Targets(rows, leaf[rows], grad, hess, hess))
        expected = np.zeros((len(tree.nodes), 7, 8), complex)
        np.add.at(
            expected,
            (leaf[rows, None], np.arange(7), bins[rows]),
            (grad + 1j * hess)[:, None],
        )
        np.testing.assert_allclose(
            tree.unpack(sums).histogram, expected[tree.frontier].ravel()
        )
        tree = tree.grown(sums, 7)


def test_deep_forest_collects_only_new_nodes_to_driver(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 4))
    examples = make_examples(spark, x, rng.integers(0, 2, len(x)))
    params = {"trees": 3, "depth": 16}
    results = []
    original_run = shards.Shards._run

    def spy_run(*args):
        results.append(original_run(*args))
        return results[-1]

    with examples.sharing():
        baseline = Candidate("forest", params | {"leaves": len(x)}).fit(examples)
        monkeypatch.setattr(shards.Shards, "_run", spy_run)
        model = Candidate("forest", params).fit(examples)
    assert (model.probability(x) == baseline.probability(x)).all()
    assert len(pickle.dumps(results)) < 80 * len(model.trees.left)


def test_large_forest_is_broadcast_without_driver_side_copy(spark, monkeypatch):
    trees = Ensemble.of(
        [Tree.planted(GrowthParams(depth=1, columns=1), 0, 10_000)] * 100
    )
    forest = Forest(replace(trees, roots=trees.roots[::10_000].copy()))
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", 2**23)
    tracemalloc.start()
    try:
        scoring.apply_model(spark, forest.probability)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 14 * len(forest.trees.left)


@pytest.mark.parametrize(
    ("family", "params"),
    [
        ("forest", {"trees": 3, "depth": 4, "min_split_rows": 150}),
        ("boosting", {"trees": 2, "min_leaf_rows": 120}),
        ("levelwise", {"trees": 2, "row_share": 0.5, "stop_rule": "wait"}),
        ("symmetric", {"trees": 2, "depth": 2}),
        ("adaboost", {"variant": "real", "rounds": 3}),
    ],
)
def test_binned_rows_are_deduplicated_without_changing_model(
    spark, monkeypatch, family, params
):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 3, (2000, 3)).astype(float)
    label = x @ [1, 0.7, 0.4] + rng.normal(size=len(x)) > 2
    examples = make_examples(spark, x, label, fold=col("key") % 3 == 0)
    with shards.binned(examples) as cached:
        assert cached._blocks.agg(F.sum(length("x"))).first()[0] < x.size / 5
        model = Candidate(family, params).fit(examples, held_fold=1)

    def build_blocks_without_dedup(block_rows, dtype, batches):
        for batch in batches:
            metadata = (batch[name].to_numpy() for name in ("label", "fold", "ticket"))
            block = shards.Shard(shards.unpack_rows(batch["x"], dtype), *metadata, None)
            yield from shards._serialize_block(block)

    monkeypatch.setattr(shards, "_in_blocks", build_blocks_without_dedup)
    baseline = Candidate(family, params).fit(examples, held_fold=1)
    assert model.probability(x) == approx(baseline.probability(x), rel=1e-9)
    if "stop_rule" in params:
        assert model.history[:, :2] == approx(baseline.history[:, :2], rel=1e-9)


@pytest.mark.parametrize("values", [2, 30])
def test_forest_training_excludes_held_out_fold(spark, values):
    x = np.random.default_rng(6).integers(0, values, (600, 3)).astype(float)
    x[:, 0] %= 2
    label = (x[:, 0] == 1) ^ (np.arange(len(x)) >= 200)
    examples = make_examples(spark, x, label, fold=col("key") >= 200)
    params = {"trees": 2, "depth": 1, "features_per_split": 3}
    assert Candidate("forest", params).fit(examples, held_fold=1).probability(
        x
    ) == approx(x[:, 0])


def test_large_aggregates_are_packed_losslessly_into_small_chunks():
    rng = np.random.default_rng(4)
    shape = (3, 70_001)
    partials = rng.normal(size=shape).round(1), rng.poisson(0.2, shape).astype(float)
    chunks = [
        pickle.dumps(chunk) for sums in partials for chunk in shards._pack_sums(sums)
    ]
    assert max(map(len, chunks)) < 300_000
    assert (
        shards._merge_packed_sums((0, 0, c) for c in chunks)[0, 0] == sum(partials)
    ).all()


def test_large_aggregates_use_fewer_tasks_than_shards(spark, configure):
    class PartitionRowCounter(shards.Aggregator):
        sums_bytes = 9 * 2**20

        def measure(self, shard):
            yield np.bincount([TaskContext.get().partitionId()], [len(shard.x)], 64)

    x = np.random.default_rng(5).normal(size=(800, 2))
    configure(shards.SHARD_BYTES_SETTING, 8000)
    with shards.sharded(make_examples(spark, x, x[:, 0] > 0), np.asarray) as cached:
        cached._cores = 8
        for row_counts in cached.totals([_PickleByValue(PartitionRowCounter())] * 4):
            assert (cached.count, np.count_nonzero(row_counts), row_counts.sum()) == (
                8,
                2,
                len(x),
            )


class _PickleByValue:
    """Serialize an aggregator with its class definition, which executors cannot import."""

    def __init__(self, aggregator):
        self.work = aggregator
        self.sums_bytes = aggregator.sums_bytes
        self.cells = 0

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.work),)


def test_multi_shard_histograms_are_not_collected_to_driver(
    spark, configure, monkeypatch
):
    x = np.random.default_rng(7).normal(size=(900, 120))
    examples = make_examples(spark, x, x[:, 0] > x[:, 1])
    result_sizes = []
    original_collect = type(examples.frame).collect

    def spy_collect(df):
        rows = original_collect(df)
        result_sizes.append(len(pickle.dumps(rows)))
        return rows

    configure(shards.SHARD_BYTES_SETTING, 50_000)
    with shards.binned(examples):
        monkeypatch.setattr(type(examples.frame), "collect", spy_collect)
        model = Candidate("adaboost", {"rounds": 2}).fit(examples)
    assert set(model.stumps.feature[model.stumps.roots]) == {0, 1}
    assert max(result_sizes) < 5000


def test_rows_are_deduplicated_across_shards_without_hot_key_skew(spark, configure):
    x = np.random.default_rng(8).integers(0, 10, (12_000, 3)).astype(float)
    x[::2] = 0
    examples = make_examples(spark, x, x[:, 0] > x[:, 1])
    candidate = Candidate("levelwise", {"trees": 2, "row_share": 0.5})
    baseline = candidate.fit(examples)
    configure(shards.SHARD_BYTES_SETTING, 140_000)
    with shards.binned(examples) as cached:
        sizes = np.array(
            cached._blocks.select(length("x") / 3, length("ticket") / 8).collect()
        )
        model = candidate.fit(examples)
    deduped_counts, raw_counts = sizes.T
    assert (
        cached.count == 6
        and raw_counts.sum() == len(x)
        and raw_counts.max() < len(x) / 4
    )
    assert deduped_counts.sum() <= len(np.unique(x, axis=0)) + cached.count
    assert model.probability(x) == approx(baseline.probability(x), rel=1e-9)


def test_task_coalesces_small_blocks_before_aggregating(spark, configure):
    class BlockStatsAggregator(shards.Aggregator):
        sums_bytes = 9 * 2**20

        def measure(self, shard):
            yield np.array([1.0, len(shard.x), np.count_nonzero(np.diff(shard.fold))])

    x = np.random.default_rng(9).normal(size=(800, 36))
    configure(shards.SHARD_BYTES_SETTING, 10_000)
    with shards.binned(
        make_examples(spark, x, x[:, 0] > 0, fold=col("key") % 3 == 0)
    ) as cached:
        cached._cores = 8
        for blocks, rows, fold_changes in cached.totals(
            [_PickleByValue(BlockStatsAggregator())] * 4
        ):
            assert (cached.count, blocks, rows, fold_changes) == (8, 2, len(x), 2)


@pytest.mark.parametrize(("room", "count"), [(2**20, 1), (30_000, 2), (100, 4)])
def test_coalesced_blocks_keep_hashes_aligned_with_rows(monkeypatch, room, count):
    rng, blocks = np.random.default_rng(10), []
    for i, num_bins in enumerate([2, 30, 2, 30]):
        bins = rng.integers(0, num_bins, (300, 3), np.uint8)
        label, fold = rng.integers(0, [[2], [3]], (2, 300), np.int32)
        block = shards._sort_and_deduplicate(
            shards.Shard(bins, label, fold, np.arange(300) + 300 * i, None)
        )
        blocks.append(replace(block, memo=rng.normal(size=(len(block.x), 2))))

    def expand_and_sort_rows(block_list):
        rows = [
            np.column_stack([b.x, b.label, b.fold, b.memo]).repeat(b.per_row(1), axis=0)
            for b in block_list
        ]
        return np.vstack(rows)[np.concatenate([b.ticket for b in block_list]).argsort()]

    monkeypatch.setattr(shards, "_BLOCK_BYTES", room)
    coalesced = list(shards._coalesce_blocks(blocks))
    assert len(coalesced) == count
    assert np.array_equal(expand_and_sort_rows(coalesced), expand_and_sort_rows(blocks))


def test_dense_chunks_are_packed_without_sparsity_mask():
    rng = np.random.default_rng(11)
    densities = np.repeat([0.95, 0.3], 2**15)
    values = rng.normal(size=len(densities)) * (rng.random(len(densities)) < densities)
    partials = values, np.ceil(np.abs(values))
    chunks = [chunk for sums in partials for chunk in shards._pack_sums(sums)]
    assert [mask is None for _, _, mask, _ in chunks] == [True, False, True, False]
    assert (
        shards._merge_packed_sums((0, 0, pickle.dumps(c)) for c in chunks)[0, 0]
        == sum(partials)
    ).all()
