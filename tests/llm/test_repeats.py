import hashlib
import os
import random
import tracemalloc
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm import queries
from foldspar.llm.external_memory import SpillConfig, SpillingQueue
from foldspar.llm.induced_sorting import suffix_array
from foldspar.llm.repeats import ShardingConfig, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)


def brute_force(rows, window):
    """Yield (doc_id, text, removed_spans, kept_bytes) for each row by indexing all byte windows."""
    encoded_rows = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, _, data in encoded_rows:
        for i in range(len(data) - window + 1) if doc_id is not None else ():
            ngram = data[i : i + window]
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for doc_id, text, data in encoded_rows:
        is_removed = [False] * len(data)
        for i in range(len(data) - window + 1) if doc_id is not None else ():
            if min_id_by_ngram[data[i : i + window]] < doc_id:
                is_removed[i : i + window] = [True] * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        yield doc_id, text, spans, bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )


def assert_matches_brute_force(result, rows, window):
    columns = ("doc_id", "text", "removed_spans", "kept_bytes")
    actual = [tuple(row[column] for column in columns) for row in result]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


@settings(max_examples=150, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"banana", b"aaaaaaaaa"])
    ),
    copies=st.integers(1, 4),
    cap=st.sampled_from([1, 4, 50, 255, 300]),
    memory=st.sampled_from([1024, 8192, 2**20]),
)
def test_suffix_array_matches_naive_sort(tmp_path_factory, parts, copies, cap, memory):
    data = b"".join(parts) * copies
    spill_config = SpillConfig(str(tmp_path_factory.getbasetemp()), memory)
    suffix_order, lcp = suffix_array(np.frombuffer(data, np.uint8), cap, spill_config)
    assert suffix_order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    prefixes = [
        os.path.commonprefix([data[a:], data[b:]]) for a, b in pairwise(suffix_order)
    ]
    assert lcp[1:].tolist() == [min(len(prefix), cap) for prefix in prefixes]


def test_shard_exceeding_memory_budget_is_sorted_on_disk(tmp_path):
    data = generate_text(1, 100_000).encode() * 2
    memory_bytes = 2**18
    tracemalloc.start()
    suffix_order, lcp = suffix_array(
        np.frombuffer(data, np.uint8), 50, SpillConfig(str(tmp_path), memory_bytes)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_order.nbytes + lcp.nbytes > 20 * memory_bytes
    assert peak_bytes < (suffix_order.nbytes + lcp.nbytes) / 2
    assert not list(tmp_path.iterdir())
    assert np.array_equal(np.sort(suffix_order), np.arange(len(data)))
    for i in range(1, len(data), 997):
        previous, current = (
            data[start : start + 50] for start in suffix_order[i - 1 : i + 1]
        )
        assert previous <= current and lcp[i] == len(
            os.path.commonprefix([previous, current])
        )


def test_queue_preserves_fifo_order_after_spilling(tmp_path):
    queue = SpillingQueue(
        np.array([0, 1, 5]), 2, np.int32, SpillConfig(str(tmp_path), 64)
    )
    for i in range(50):
        queue.push(np.array([[0, 3], [i, -i]]))
    assert queue.pop(0, enough=10)[1].tolist() == list(range(10))
    assert queue.pop(0)[1].tolist() == list(range(10, 50))
    assert not queue.holds(0) and queue.pop(1)[1].tolist() == [-i for i in range(50)]
    queue.close()


@pytest.mark.parametrize("window, crowd", [(50, 2**16), (50, 5), (8, 20), (1, 3)])
def test_repeats_across_many_shards_match_brute_force(spark, window, crowd):
    passage = generate_text(0, 70)
    base = generate_text(1, 900)
    texts = [
        f"{generate_text(i, i)} {passage} {generate_text(-i - 100, 9)}"
        for i in range(2, 22)
    ]
    texts += [
        base,
        base,
        replace_random_words(base, 1, 6),
        replace_random_words(base, 2, 60),
        generate_text(30, 50) * 3,
    ]
    texts += [
        "a" * 5000,
        "a" * 70 + "b",
        "ab" * 3000,
        "ba" * 40,
        "é" * 25,
        "xé" + "é" * 24,
    ]
    random.Random(0).shuffle(texts)
    sharding = ShardingConfig(
        block_bytes=4000, shard_bytes=2000, memory_bytes=2**16, crowd=crowd
    )
    result = remove_repeats(documents(spark, texts), window, sharding)
    assert_matches_brute_force(
        result.toArrow().to_pylist(), list(enumerate(texts)), window
    )


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(3, 80).encode("ascii", "ignore").decode()
    texts = [
        text[:40],
        text[40:80],
        text[10:70],
        f"<{text[100:149]}>",
        text[90:200],
        text[150:200],
    ]
    result = remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [len(row.removed_spans) for row in result] == [0, 0, 0, 0, 0, 1]
    assert result[-1].kept_bytes == b""


def test_edge_case_rows_and_column_name_collisions(spark):
    docs = make_edge_case_documents(
        spark, ["removed_spans", "kept_bytes", "version", "content"]
    )
    duplicates_df = docs.where("doc_id = 5").withColumn("doc_id", docs.doc_id + 1)
    rows = EDGE_CASE_ROWS + [
        (6, text) for doc_id, text in EDGE_CASE_ROWS if doc_id == 5
    ]
    assert_matches_brute_force(
        collect_and_check_passthrough(remove_repeats(docs.union(duplicates_df))),
        rows,
        50,
    )


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    docs_pdf = pd.read_parquet(data_dir / "sf0.001/documents.parquet")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in brute_force(
            list(zip(docs_pdf.doc_id, docs_pdf.text)), 50
        )
        for size in [len(text.encode())]
    ]
    actual = queries.repeated_passages(spark, str(data_dir / "sf0.001")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
