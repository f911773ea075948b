"""Tests for which networks and rows each MLP pass processes."""

import numpy as np
from pytest import approx

from foldspar.learners import perceptron, shards
from foldspar.learners.examples import FitSpec
from tests.support import make_examples


def test_skipping_held_out_folds_preserves_gradient_sums(monkeypatch):
    rng, num_rows = np.random.default_rng(0), 4000
    x = rng.normal(size=(num_rows, 6)).astype(np.float32)
    label = rng.integers(0, 2, num_rows)
    fold = rng.permutation(np.repeat([0, 1, 2, 3], [1800, 1800, 300, 100]))
    block = shards.Shard(x, label, fold, np.arange(num_rows), None)
    batches = [
        perceptron.Bank.untrained(
            perceptron.PerceptronParams(name, f"{units},3"), 6, range(3)
        )
        for units, name in enumerate(perceptron.ACTIVATIONS, 2)
    ]
    held_out = np.arange(3)
    processed_counts = []
    propagate = perceptron._propagate
    separate = [
        perceptron._GradientAggregator([b], [held_out], 0, 1)._sums(block, fold >= 0)
        for b in batches
    ]
    monkeypatch.setattr(
        perceptron,
        "_propagate",
        lambda *args: processed_counts.append(args[3].size) or propagate(*args),
    )
    combined = perceptron._GradientAggregator(
        batches, [held_out] * len(batches), 0, 1
    ).measure(block)
    assert sum(processed_counts) == len(batches) * (3 * num_rows - 2 * 1800)
    for actual, (expected,) in zip(combined, separate, strict=True):
        assert actual[:, 0].tolist() == [2200, 2200, 3700]
        assert actual == approx(expected, rel=1e-4, abs=1e-3)


def test_converged_network_is_excluded_from_later_passes(spark, monkeypatch):
    x = np.random.default_rng(1).normal(size=(200, 2))
    examples = make_examples(spark, x, x[:, 0] > 0)
    network_counts = []
    params = {"hidden_layers": "8", "solver": "lbfgs", "patience": 2, "epochs": 8}
    specs = [FitSpec(params | {"alpha": alpha}) for alpha in (1e5, 0)]
    original_conclusions = shards.Shards.conclusions

    def spy_conclusions(*args):
        results = original_conclusions(*args)
        network_counts.append(sum(len(sums) for result in results for sums in result))
        return results

    (baseline,) = perceptron.fit_perceptrons(examples, specs[1:])
    monkeypatch.setattr(shards.Shards, "conclusions", spy_conclusions)
    _, model = perceptron.fit_perceptrons(examples, specs)
    assert (network_counts[0], network_counts[-1]) == (2, 1)
    assert model.probability(x) == approx(baseline.probability(x), abs=1e-4)


def test_scoring_scales_inputs_once_per_shared_standardizer(monkeypatch):
    x = np.random.default_rng(2).normal(size=(50, 3))
    params = perceptron.PerceptronParams()
    scalers = [
        perceptron.Standardizer(np.full(3, mean), np.ones(3)) for mean in (0.0, 1.0)
    ]
    models = [
        perceptron.Perceptron(
            scalers[seed % 2], perceptron.Bank.untrained(params, 3, [seed])
        )
        for seed in range(6)
    ]
    expected = [model.probability(x) for model in models]
    cache = {}
    calls, encode = [], perceptron.Standardizer.encode
    monkeypatch.setattr(
        perceptron.Standardizer,
        "encode",
        lambda *args: calls.append(args) or encode(*args),
    )
    assert np.array_equal(
        [model.probability_beside(x, cache) for model in models], expected
    )
    assert len(calls) == 2
