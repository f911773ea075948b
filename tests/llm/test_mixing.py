import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, length

from foldspar.llm import mixing, queries
from foldspar.llm.mixing import (
    Marginal,
    calibrate,
    mix,
    sample_mix,
    estimate_tokens_and_topic,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    sorted_id_text_pairs,
)

TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "code": 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"0": 0.25, "1": 0.25, "2": 0.5},
}
MARGINALS = {name: Marginal(name, shares) for name, shares in TARGETS.items()}


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a corpus dominated by one source, where language and length depend on the source."""
    rng, size = np.random.default_rng(0), 40_000
    source = rng.choice(["web", "books", "code"], size, p=[0.75, 0.1, 0.15])
    columns = {
        "doc_id": np.arange(size),
        "text": "",
        "source": source,
        "lang": np.where(
            rng.random(size) < np.where(source == "web", 0.8, 0.5), "en", "de"
        ),
        "topic": rng.integers(3, size=size),
        "n": rng.integers(1, 100, size) * np.where(source == "books", 3, 1),
    }
    return spark.createDataFrame(pd.DataFrame(columns)).cache()


def compute_weighted_shares(pdf, column, weights):
    return (weights.groupby(pdf[column].astype(str)).sum() / weights.sum()).to_dict()


@pytest.mark.parametrize("budget", [0.1, 0.5])
def test_expected_and_sampled_token_shares_match_target_marginals(skewed, budget):
    pdf = mix(skewed, MARGINALS, col("n"), budget).toPandas()
    assert (pdf.probability.max() == 1) == (budget == 0.5)
    assert pdf.n @ pdf.probability == pytest.approx(budget * pdf.n.sum())
    for name, expected in TARGETS.items():
        assert compute_weighted_shares(
            pdf, name, pdf.n * pdf.probability
        ) == pytest.approx(expected)
        assert compute_weighted_shares(pdf, name, pdf.n * pdf.sampled) == pytest.approx(
            expected, abs=0.03
        )


def test_raking_preserves_corpus_odds_ratios(skewed):
    cells = calibrate(skewed, MARGINALS, col("n"), 0.1).toPandas()
    probabilities = cells.pivot_table(
        "probability", "source", ["lang", "topic"]
    ).to_numpy()
    assert np.linalg.matrix_rank(probabilities, tol=1e-9) == 1


def test_sample_depends_on_seed_but_not_partitioning(skewed):
    def sample_ids(docs, seed):
        return set(sample_mix(docs, MARGINALS, col("n"), 0.1, seed).toPandas().doc_id)

    assert (
        sample_ids(skewed, 1)
        == sample_ids(skewed.repartition(5), 1)
        != sample_ids(skewed, 2)
    )


def test_calibration_handles_missing_excluded_and_undersized_categories(skewed, caplog):
    marginals = {"source": Marginal("source", {"web": 1, "code": 1, "absent": 5})}
    cells = calibrate(skewed, marginals, col("n"), 0.5).toPandas().set_index("source")
    assert (cells.probability["books"], cells.probability["code"]) == (0, 1)
    assert cells.probability["web"] * cells.tokens["web"] == pytest.approx(
        cells.tokens.sum() / 4
    )
    assert "cannot all be met" in caplog.text


def test_smoothed_targets_are_capped_at_available_tokens(skewed):
    marginals = {"source": Marginal("source", smoothing=0)}
    cells = calibrate(skewed, marginals, col("n"), 0.5).toPandas().set_index("source")
    allocated_tokens = cells.tokens * cells.probability
    assert allocated_tokens["code"] == pytest.approx(cells.tokens["code"])
    assert allocated_tokens["books"] == pytest.approx(allocated_tokens["web"])
    assert allocated_tokens.sum() == pytest.approx(cells.tokens.sum() / 2)


def test_rejects_invalid_settings(skewed, monkeypatch):
    with pytest.raises(ValueError, match="not negative"):
        Marginal("source", {"web": -1})
    with pytest.raises(ValueError, match="budget"):
        calibrate(skewed, MARGINALS, col("n"), 1.5)
    with pytest.raises(ValueError, match="any tokens"):
        calibrate(skewed, {"source": Marginal("source", {"absent": 1})}, col("n"), 0.5)
    monkeypatch.setattr(mixing, "MOST_CELLS", 10)
    with pytest.raises(ValueError, match="over 10 cells"):
        calibrate(skewed, MARGINALS, col("n"), 0.5)


def test_texts_with_same_keyword_share_topic(spark):
    texts = [
        "Glacier melts as the glacier warms",
        "a glacier is a glacier here",
        "so it is",
        None,
    ]
    rows = (
        documents(spark, texts, 1)
        .select(estimate_tokens_and_topic(spark, 1000))
        .collect()
    )
    assert [row[0].n_tokens for row in rows] == [6, 6, 3, 0]
    assert (
        rows[0][0].topic
        == rows[1][0].topic
        != rows[2][0].topic
        == rows[3][0].topic
        == 0
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    marginals = {name: Marginal(name, smoothing=1) for name in ("source", "lang")}
    docs = make_edge_case_documents(spark, ["probability", "sampled"])
    rows = collect_and_check_passthrough(mix(docs, marginals, length("text") - 1, 0.5))
    assert sorted_id_text_pairs(rows) == sorted(EDGE_CASE_ROWS, key=repr)
    assert [row["probability"] for row in rows] == pytest.approx([0.5] * len(rows))
    assert len({row["sampled"] for row in rows if row["doc_id"] == 4}) == 1


@pytest.mark.parametrize("texts", [[], ["", None]])
def test_probability_defaults_to_budget_without_tokens(spark, texts):
    mixed_df = mix(
        documents(spark, texts), {"source": Marginal("source")}, length("text"), 0.3
    )
    assert [row.probability for row in mixed_df.collect()] == [0.3] * len(texts)


def test_source_mix_query_meets_smoothed_targets(spark, sf_dir):
    pdf = queries.source_mix(spark, sf_dir).toPandas()
    assert sorted(pdf.doc_id) == sorted(
        pd.read_parquet(f"{sf_dir}/documents.parquet").doc_id
    )
    for name in ("source", "lang", "topic"):
        sqrt_shares = np.sqrt(
            pd.Series(compute_weighted_shares(pdf, name, pdf.n_tokens))
        )
        actual = compute_weighted_shares(pdf, name, pdf.n_tokens * pdf.probability)
        assert actual == pytest.approx((sqrt_shares / sqrt_shares.sum()).to_dict())
