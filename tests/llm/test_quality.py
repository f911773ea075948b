import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foldspar.functions.matrices import sigmoid
from foldspar.llm import queries
from foldspar.llm.labelled import training_sample
from foldspar.llm.network import Network, fit_temperature
from foldspar.llm.quality import fit_quality, score_quality
from foldspar.llm.word_vectors import (
    DIMENSIONS,
    FEATURE_WEIGHTS,
    POOLED_WIDTH,
    WordVectors,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    labels,
    make_edge_case_documents,
    sorted_id_text_pairs,
    generate_text,
)
from tests.support import auc


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [f"furry {rng.choice(['cat', 'dog'])} sleeps" for _ in range(100)]
    texts += [f"fast {rng.choice(['car', 'bus'])} brakes" for _ in range(100)]
    vectors = WordVectors.learn(documents(spark, texts + [generate_text(1, 2000)], 1))
    cat, dog, car = vectors.pooled(pa.array(["cat", "dog", "car"]))[:, :DIMENSIONS]
    assert cat @ dog > 0.6 > 0.3 > cat @ car
    repartitioned_vectors = WordVectors.learn(
        documents(spark, [generate_text(1, 2000)] + texts[::-1], 7)
    )
    assert np.array_equal(repartitioned_vectors.table, vectors.table)


def test_word_vector_training_peak_memory_is_under_twice_table_size(spark):
    docs = documents(spark, [generate_text(seed, 2000) for seed in range(6)])
    vectors, peak_bytes = measure_peak_memory(lambda: WordVectors.learn(docs))
    assert peak_bytes < 2 * vectors.table.nbytes


def test_network_fit_avoids_scaled_copy_of_training_data():
    x = np.random.default_rng(0).normal(size=(12_000, POOLED_WIDTH)).astype(np.float32)
    _, peak_bytes = measure_peak_memory(
        lambda: Network.fit(x, (x[:, 0] > 0).astype(int), FEATURE_WEIGHTS)
    )
    assert peak_bytes < 2 * x.nbytes


def test_pooling_covers_every_word_of_long_text(spark):
    words = generate_text(1, 10_000).replace(".", "").split()
    vectors = WordVectors.learn(documents(spark, [" ".join(words)]))
    embeddings = vectors.pooled(pa.array(words))[:, :DIMENSIONS].astype(float)
    cosines = [
        (embeddings[lag:] * embeddings[:-lag]).sum() / len(embeddings) for lag in (1, 2)
    ]
    expected = [
        *embeddings.mean(axis=0),
        np.linalg.norm(embeddings.mean(axis=0)),
        *cosines,
        np.log1p(len(embeddings)),
    ]
    assert vectors.pooled(pa.array([" ".join(words)]))[0] == pytest.approx(
        expected, abs=1e-4
    )


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(12_000, 2))
    y = (rng.random(len(x)) < sigmoid(12 * x[:, 0] * x[:, 1])).astype(int)
    scores = Network.fit(x[:4000], y[:4000]).probability(x[4000:])
    y_test = y[4000:]
    accuracy = np.mean((scores > 0.5) == y_test)
    assert accuracy > 0.85
    assert np.maximum(scores, 1 - scores).mean() == pytest.approx(accuracy, abs=0.04)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    y = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, y) == pytest.approx(3, rel=0.06)


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [*((i, f"text {i}") for i in range(50)), (0, "again"), (None, "x")]
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (777, 1),
        (4, 0),
    ]
    sample = training_sample(
        docs, labels(spark, label_rows, "good"), "good", 10
    ).collect()
    assert sorted((row.label, row.text) for row in sample) == [
        (0, "text 4"),
        (1, "text 0"),
    ]
    large_labels_df = labels(spark, [(i, i % 2) for i in range(500)], "good")
    assert training_sample(docs, large_labels_df, "good", 10).count() == 10


def test_edge_case_rows_and_column_name_collisions(spark):
    docs = make_edge_case_documents(spark, ["score", "quality", "ticket"])
    labels_df = labels(
        spark, [(1, 0), (2, 0), (3, None), (4, 1), (5, 1), (None, 0)], "quality"
    )
    rows = collect_and_check_passthrough(
        score_quality(docs, fit_quality(docs, labels_df))
    )
    assert sorted_id_text_pairs(rows) == sorted(EDGE_CASE_ROWS, key=repr)
    assert all(0 <= row["score"] <= 1 for row in rows)
    text_scores = {
        ((row["text"] or "").strip(), round(row["score"], 9)) for row in rows
    }
    assert len(text_scores) == len(dict(text_scores))


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_without_both_classes(spark, marks, score):
    docs = documents(spark, ["one text", "another"])
    scored_df = score_quality(docs, fit_quality(docs, labels(spark, marks, "quality")))
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_empty_input(spark):
    docs = documents(spark, [])
    model = fit_quality(docs, labels(spark, [(1, 1)], "quality"))
    assert score_quality(docs, model).collect() == []


def test_quality_query_is_accurate_on_holdout_without_label_leakage(
    spark, sf_dir, tmp_path
):
    ground_truth = pd.read_parquet(f"{sf_dir}/labels.parquet")
    is_holdout = ground_truth.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    ground_truth.assign(quality=ground_truth.quality ^ is_holdout).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{sf_dir}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )

    input_dirs = sf_dir, str(tmp_path)
    scores, flipped_label_scores = (
        queries.quality_scores(spark, path).toPandas() for path in input_dirs
    )
    pd.testing.assert_frame_equal(scores, flipped_label_scores)
    assert (scores.predicted == (scores.score >= 0.3)).all()
    holdout = scores[scores.held_out].merge(ground_truth)
    assert len(holdout) == is_holdout.sum()
    assert (holdout.predicted == holdout.quality).mean() > 0.97 and auc(
        holdout.quality, holdout.score
    ) > 0.98
