import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import tiktoken

from foldspar.llm import bpe, queries
from foldspar.llm.tokens import tokenizer_file
from foldspar.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    sorted_id_text_pairs,
    generate_tokenizer_stress_text,
)


def build_tiktoken_encoding(rank_file, pattern=bpe.SPLIT_PATTERN):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def model(spark, rank_file):
    return bpe.load_model(spark, rank_file)


def round_trip(docs, model, pattern=bpe.SPLIT_PATTERN):
    decoded = bpe.decoded(docs.sparkSession, model, "token_ids")
    return bpe.encode(docs, model, pattern).withColumn("restored", decoded)


def assert_matches_tiktoken(encoding, rows):
    for row in rows:
        assert row["token_ids"] == encoding.encode_ordinary(row["text"] or "")
        assert row["restored"] == (row["text"] or "").encode()


@pytest.mark.parametrize(
    "name, pattern",
    [
        ("byte_bpe_50k.tiktoken", bpe.SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", bpe.SPLIT_PATTERN),
        ("byte_bpe_50k.tiktoken", r"\S+\s*|\s+"),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, pattern):
    path = tokenizer_file(name)
    docs = documents(
        spark, [generate_tokenizer_stress_text(seed) for seed in range(2000)]
    )
    rows = round_trip(docs, bpe.load_model(spark, path), pattern).toArrow().to_pylist()
    assert_matches_tiktoken(build_tiktoken_encoding(path, pattern), rows)


def test_model_scores_pieces_by_negative_rank():
    tokens = [bytes([byte]) for byte in random.Random(0).sample(range(256), 256)] + [
        b"bc",
        b"ab",
    ]
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=bpe.serialise_model(tokens)
    )
    assert [processor.get_score(rank) for rank in (0, 256, 257)] == [0, -256, -257]
    mapped_text = "".join(
        processor.id_to_piece(tokens.index(bytes([byte]))) for byte in b"abc  "
    )
    assert [tokens[rank] for rank in processor.encode(mapped_text)] == [
        b"a",
        b"bc",
        b" ",
        b" ",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        bpe.serialise_model([b"a", b"b", b"ab"])


def test_decode_returns_empty_for_null_and_rejects_unknown_ids(spark, model):
    decoded = bpe.decoded(spark, model, "ids")
    assert (
        create_local_dataframe(spark, [(None,)], "ids array<int>")
        .select(decoded)
        .first()[0]
        == b""
    )
    with pytest.raises(Exception, match="out of bounds"):
        create_local_dataframe(spark, [([50256],)], "ids array<int>").select(
            decoded
        ).collect()


def test_handles_edge_case_rows_and_conflicting_columns(spark, model, rank_file):
    rows = collect_and_check_passthrough(
        round_trip(make_edge_case_documents(spark, ["token_ids"]), model)
    )
    assert sorted_id_text_pairs(rows) == sorted(EDGE_CASE_ROWS, key=repr)
    assert_matches_tiktoken(build_tiktoken_encoding(rank_file), rows)


def test_handles_empty_input(spark, model):
    assert round_trip(documents(spark, []), model).collect() == []


def test_query_matches_tiktoken_on_standard_table(spark, sf_dir, rank_file):
    docs_pdf = pd.read_parquet(f"{sf_dir}/documents.parquet")
    encoding = build_tiktoken_encoding(rank_file)
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text)
        for ids in [np.array(encoding.encode_ordinary(text), "<u4")]
    ]
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, sf_dir).collect())
    ) == sorted(expected)
