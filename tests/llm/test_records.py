import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from foldspar.llm import queries, record_files, records
from foldspar.llm.crc32c import crc32c
from foldspar.llm.tokens import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    generate_tokenizer_stress_text,
)


def bitwise_crc(data):
    crc = 2**32 - 1
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 2**32 - 1


def masked_crc(data):
    crc = bitwise_crc(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32


def encoder(definition_file, eos_token_id):
    tokenizer = Tokenizer.from_file(definition_file)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


@pytest.fixture
def written(spark, tmp_path, definition_file, many_partitions):
    """Write a dataset of many small files and return its directory and rows in doc_id order."""
    rows = [
        (3 * i - 50, generate_tokenizer_stress_text(i) + generate_text(i, i % 9))
        for i in range(600)
    ]
    docs = documents(spark, random.Random(0).sample(rows, len(rows)))
    output_dir = tmp_path / "token records"
    records.write_token_records(
        docs, str(output_dir), definition_file, end_id=7, file_bytes=3000
    )
    return output_dir, rows


def test_crc32c_matches_bitwise_reference():
    payloads = [
        random.Random(size).randbytes(size)
        for size in [*range(140), 255, 256, 257, 5000]
    ]
    assert crc32c(payloads).tolist() == list(map(bitwise_crc, payloads))
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    assert not len(crc32c([]))


def test_records_round_trip_in_id_order_with_token_offsets(
    spark, written, definition_file
):
    output_dir, rows = written
    token_ids = list(map(encoder(definition_file, 7), (text for _, text in rows)))
    token_offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip(range(len(rows)), token_offsets, (doc_id for doc_id, _ in rows), token_ids)
    )
    assert (
        sorted(map(tuple, records.read_records(spark, str(output_dir)).collect()))
        == expected
    )


def test_record_files_are_readable_without_library(written):
    output_dir, rows = written
    actual_ids = []
    for file in sorted(output_dir.glob("*.records")):
        content, pos = file.read_bytes(), 0
        for offset, size, _ in struct.iter_unpack(
            "<QQQ", file.with_suffix(".index").read_bytes()
        ):
            length, checksum = struct.unpack_from("<QI", content, pos)
            payload = content[pos + 12 : pos + 12 + length]
            assert (offset, size, checksum) == (
                pos,
                length + 16,
                masked_crc(content[pos : pos + 8]),
            )
            assert struct.unpack_from("<I", content, pos + 12 + length) == (
                masked_crc(payload),
            )
            actual_ids += struct.unpack_from("<q", payload)
            pos += size
        assert pos == len(content)
    assert actual_ids == [doc_id for doc_id, _ in rows]


def test_shuffled_reads_are_deterministic_per_seed_and_ignore_orphan_files(
    spark, written
):
    output_dir, _ = written
    # Simulate an orphan file left by a failed write attempt.
    (output_dir / "part-00000000-000000-lost.records").write_bytes(b"half a frame")
    shuffled_dfs = (
        records.read_shuffled(spark, str(output_dir), seed) for seed in (1, 1, 2)
    )
    rows, same_seed_rows, other_seed_rows = (df.collect() for df in shuffled_dfs)
    assert rows == same_seed_rows != other_seed_rows
    assert (
        rows
        != sorted(rows)
        == sorted(records.read_records(spark, str(output_dir)).collect())
    )


def test_detects_corrupt_and_truncated_frames(spark, written):
    # The frames and the file are corrupted on purpose.
    (frame,) = record_files.encode_frames([b"some payload"])
    bit_flipped_frames = [
        frame[:i] + bytes([frame[i] ^ 4]) + frame[i + 1 :] for i in range(len(frame))
    ]
    for corrupt_frame in [*bit_flipped_frames, frame[:-1], b""]:
        with pytest.raises(record_files.CorruptRecordError):
            record_files.decode_frames([corrupt_frame], "test")
    file = next(written[0].glob("*.records"))
    file.write_bytes(file.read_bytes()[:-2])
    with pytest.raises(Exception, match="cut short or fails its checksum"):
        records.read_records(spark, str(written[0])).collect()


def test_write_rejects_non_empty_directory(spark, tmp_path, definition_file):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        records.write_token_records(
            documents(spark, ["a"]), str(tmp_path), definition_file, 0
        )


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_and_column_name_collisions(spark, tmp_path, name, end_id):
    tokenizer_path = tokenizer_file(name)
    records.write_token_records(
        make_edge_case_documents(spark, ["token_ids"]),
        str(tmp_path),
        tokenizer_path,
        end_id,
    )
    rows = sorted(records.read_records(spark, str(tmp_path)).collect())
    encode = encoder(tokenizer_path, end_id)
    assert [row.doc_id for row in rows] == [None] * 3 + [
        -(2**62),
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        2**62,
    ]
    expected = sorted(
        ((doc_id, encode(text)) for doc_id, text in EDGE_CASE_ROWS), key=repr
    )
    assert sorted(((row.doc_id, row.token_ids) for row in rows), key=repr) == expected


def test_empty_input(spark, tmp_path, definition_file):
    manifest = records.write_token_records(
        documents(spark, []), str(tmp_path), definition_file, 0
    )
    assert (
        manifest.collect() == records.read_records(spark, str(tmp_path)).collect() == []
    )


def test_token_records_query_matches_reference_tokenizer(
    spark, sf_dir, definition_file
):
    docs_pdf = pd.read_parquet(f"{sf_dir}/documents.parquet").sort_values("doc_id")
    token_ids = [
        np.array(ids, "<u4") for ids in map(encoder(definition_file, 0), docs_pdf.text)
    ]
    token_offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip(
            docs_pdf.doc_id,
            token_offsets,
            map(len, token_ids),
            map(zlib.crc32, token_ids),
        )
    )
    assert (
        sorted(map(tuple, queries.token_records(spark, sf_dir).collect())) == expected
    )
