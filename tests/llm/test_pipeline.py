import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    sorted_id_text_pairs,
)
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_near_duplicates import brute_force


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sf_dir, tmp_path, rank_file
):
    result = (
        corpus_pipeline.run(spark, sf_dir, str(tmp_path)).toPandas().set_index("doc_id")
    )
    paths = [
        f"{sf_dir}/documents.parquet",
        *(tmp_path / name for name, _ in corpus_pipeline.STAGES),
    ]
    tables = [
        pd.read_parquet(path).set_index("doc_id").sort_index() for path in paths[:-1]
    ]
    for before, after in zip(tables, tables[1:]):
        assert len(after) < len(before)
        pd.testing.assert_frame_equal(after, before.loc[after.index])

    _, quality_filtered, exact_deduped, near_deduped, mixed = tables
    ground_truth = pd.read_parquet(f"{sf_dir}/labels.parquet")
    assert (
        ground_truth.doc_id.isin(quality_filtered.index) == ground_truth.quality
    ).mean() > 0.98
    lowercased = quality_filtered.text.map(lambda text: text.encode().lower())
    assert exact_deduped.index.equals(lowercased.drop_duplicates(keep="last").index)
    assert set(near_deduped.index) == {
        class_id for _, class_id, _ in brute_force(list(exact_deduped.text.items()))
    }
    assert mixed.n_chars.sum() / near_deduped.n_chars.sum() == pytest.approx(
        0.5, abs=0.1
    )
    expected = mixed.text.map(build_tiktoken_encoding(rank_file).encode_ordinary)
    assert (
        result.token_ids.map(list).to_dict() == expected.to_dict()
        and result.round_trips.all()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, sf_dir, name, stage
):
    colliding_columns = [
        "score",
        "kept",
        "class_id",
        "probability",
        "sampled",
        "topic",
        "token_ids",
    ]
    docs = make_edge_case_documents(spark, colliding_columns)
    result = stage(spark, docs, sf_dir)
    rows = collect_and_check_passthrough(result)
    if name == "bpe_encoding":
        assert len(rows) == len(EDGE_CASE_ROWS) and all(
            row["round_trips"] for row in rows
        )
    else:
        assert (
            result.dtypes == docs.dtypes
            and rows
            and set(sorted_id_text_pairs(rows)) <= set(EDGE_CASE_ROWS)
        )
        assert all(
            row[column] == column for row in rows for column in colliding_columns
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, sf_dir, name, stage):
    assert stage(spark, documents(spark, []), sf_dir).collect() == []
