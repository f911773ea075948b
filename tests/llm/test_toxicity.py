"""Test toxicity scoring. All insults and misspellings are synthetic test data."""

import random
import zlib

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm import queries
from foldspar.llm.lexicon import Trie, allowed_edits
from foldspar.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    labels,
    make_edge_case_documents,
    sorted_id_text_pairs,
    generate_text,
)
from tests.support import f1


def levenshtein(left, right):
    """Return the edit distance, counting an adjacent transposition as one edit."""
    rows = [list(range(len(right) + 1))]
    for i, left_char in enumerate(left):
        prev_row, row = rows[-1], [i + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
            if i and j and (left[i - 1], left_char) == (right_char, right[j - 1]):
                row[-1] = min(row[-1], rows[-2][j - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("abя", min_size=1, max_size=10), max_size=25, unique=True),
    st.lists(st.text("abяx", max_size=12), max_size=25),
)
def test_trie_fuzzy_search_matches_brute_force(terms, words):
    words = (
        words
        + [f"x{term}" for term in terms]
        + [term[1:-1] for term in terms]
        + ["a" * 99]
    )
    for word, term_index, edits in zip(words, *Trie(terms).nearest(words)):
        distances = [(levenshtein(word, term), i) for i, term in enumerate(terms)]
        matches = [
            (distance, i)
            for distance, i in distances
            if distance <= allowed_edits(terms[i])
        ]
        assert (edits, term_index) == min(matches) if matches else term_index == -1


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "you stupiid morron",
        "YOU 1D10T!!!",
        "you idoit",
        "you stuuuupid idiooooot",
        "you \u0456d\u0456\u043et",
        "you id\u200biot",
        f'It was "fine" {"and so on " * 4}you stupid idiot {"and so on " * 4}and "good".',
        "what an imbesille you are",
        "you a$shole, you id*ot",
        "Don't be a moron, it's what you always do",
        'He wrote "fine", you stupid idiot, and "good"',
    ],
)
def test_detects_abuse_despite_misspellings_and_obfuscation(text):
    assert ToxicityModel().probability([text])[0] >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        'The witness said "you stupid idiot" had been shouted.',
        "Sie sagte „stupid moron“ sei kein Argument.",
        f'She testified: "{"and so on " * 4}you stupid idiot, {"it isn’t so " * 4}there."',
        "Please stop this.\n> you stupid idiot\nWe do not talk like that.",
        "The word idiot comes from Greek.",
        "You pitch the batch of mustard.",
    ],
)
def test_quotations_and_clean_texts_are_not_flagged(text):
    assert ToxicityModel().probability([text])[0] < 0.5


def test_context_does_not_leak_across_documents():
    texts = ['so he said "', "stupid moron", '" to you']
    assert (
        ToxicityModel().probability(texts)[1]
        == ToxicityModel().probability(texts[1:2])[0]
    )


def test_learns_toxic_terms_and_benign_near_matches(spark):
    rng = random.Random(0)
    terms = ["grobnik", "zlorfan", "quaxbold", "vrintel"]
    toxic_texts = [
        f"{generate_text(i, 60)} {' '.join(rng.choices(terms, k=3))}" for i in range(60)
    ]
    benign_texts = [
        f"{generate_text(i, 60)} {'grobnak ' * (i % 4)}" for i in range(60, 400)
    ]
    labels_df = labels(spark, [(i, int(i < 60)) for i in range(400)], "toxic")
    model = fit_toxicity(documents(spark, toxic_texts + benign_texts), labels_df)
    assert (
        set(terms) <= set(model.lexicon.terms) and "grobnak" in model.lexicon.ordinary
    )
    suffixes = ["grobnikk zlorfn kwaxbold", "grobnak grobnak grobnak", ""]
    scores = model.probability(
        [f"{generate_text(999, 60)} {suffix}" for suffix in suffixes]
    )
    assert (scores >= 0.5).tolist() == [True, False, False]


def test_edge_case_rows_and_column_name_collisions(spark):
    docs = make_edge_case_documents(spark, ["score", "toxic", "part"])
    labels_df = labels(
        spark, [(1, 1), (2, 0), (3, None), (4, 0), (5, 1), (None, 0)], "toxic"
    )
    rows = collect_and_check_passthrough(
        score_toxicity(docs, fit_toxicity(docs, labels_df))
    )
    assert sorted_id_text_pairs(rows) == sorted(EDGE_CASE_ROWS, key=repr)
    assert len({row["score"] for row in rows}) == 1 and 0 < rows[0]["score"] < 0.5


def test_empty_input_returns_default_model(spark):
    docs = documents(spark, [])
    model = fit_toxicity(docs, labels(spark, [], "toxic"))
    assert model == ToxicityModel() and score_toxicity(docs, model).collect() == []


def test_toxicity_query_is_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    ground_truth = pd.read_parquet(data_dir / "sf0.1/labels.parquet")
    is_holdout = ground_truth.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    ground_truth.assign(toxic=ground_truth.toxic ^ is_holdout).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(data_dir / "sf0.1/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )

    input_dirs = data_dir / "sf0.1", tmp_path
    scores, flipped_label_scores = (
        queries.toxicity_scores(spark, str(path)).toPandas() for path in input_dirs
    )
    pd.testing.assert_frame_equal(scores, flipped_label_scores)
    holdout = scores[scores.held_out].merge(ground_truth)
    assert (
        len(holdout) == is_holdout.sum() and f1(holdout.toxic, holdout.predicted) > 0.93
    )
