from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from foldspar.llm import exact_duplicates, queries
from foldspar.llm.exact_duplicates import drop_duplicates, mark_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    sorted_id_text_pairs,
    generate_text,
)
from tests.support import assert_tables_equal, run_sql


def group_ids_by_text(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return groups


def assert_duplicates_marked(result, input_rows):
    groups = group_ids_by_text(input_rows)
    assert sorted_id_text_pairs(result) == sorted(input_rows, key=repr)
    for row in result:
        ids = groups[(row["text"] or "").encode().lower()]
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        assert (row["keep_id"], row["group_size"]) == (keep_id, len(ids))
        assert row["kept"] == (row["doc_id"] == keep_id)


@pytest.mark.parametrize("stored_length", [False, True])
def test_distinguishes_texts_at_each_comparison_stage(spark, stored_length):
    long_text = generate_text(1, 200)
    texts = [
        "abc",
        "ABC",
        "abd",
        "abcd",
        "É",
        "é",
        "K",
        "K",
        " abc",
        long_text + "x",
        long_text + "y",
    ]
    texts += [long_text + "X"] * 40
    length = col("n_chars") if stored_length else None
    result = (
        mark_duplicates(documents(spark, texts), length=length).toArrow().to_pylist()
    )
    assert_duplicates_marked(result, list(enumerate(texts)))


def test_hashes_full_text_only_for_remaining_candidates(spark, monkeypatch):
    def fake_digests(texts):
        assert all(text.startswith(b"twin") for text in texts.to_pylist())
        return texts

    monkeypatch.setattr(exact_duplicates, "_digests", fake_digests)
    texts = ["twin a", "twin a", "twin b", "single", "of another length"]
    result = drop_duplicates(
        documents(spark, texts).repartition(2), prefix_chars=4
    ).collect()
    assert sorted(row.doc_id for row in result) == [1, 2, 3, 4]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = make_edge_case_documents(spark, ["keep_id", "Group_Size", "kept"])
    assert_duplicates_marked(
        collect_and_check_passthrough(mark_duplicates(docs)), EDGE_CASE_ROWS
    )
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert group_ids_by_text(
        sorted_id_text_pairs(collect_and_check_passthrough(deduplicated_df))
    ) == {
        text: [max((doc_id for doc_id in ids if doc_id is not None), default=None)]
        for text, ids in group_ids_by_text(EDGE_CASE_ROWS).items()
    }


def test_handles_empty_input(spark):
    assert mark_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sf_dir):
    expected = run_sql(queries.EXACT_DUPLICATES_SQL, sf_dir)
    assert_tables_equal(queries.exact_duplicates(spark, sf_dir).toArrow(), expected)
