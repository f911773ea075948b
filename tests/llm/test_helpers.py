import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from foldspar import storage
from foldspar.llm import arrays, corpus, words


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 9))
def test_rolling_hashes_match_iff_windows_match(values, width):
    hashes = arrays.rolling_hashes(np.array(values, np.uint8), width).tolist()
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([" ", "\n", "a", "é", "\0", "abcdefgh"])).map("".join)
    )
)
def test_word_counts_and_hashes_match_whitespace_split(texts):
    data, offsets = arrays.flat(pa.array(["skipped", *texts])[1:])
    spans = words.WordSpans.find(words.NOT_BLANK[data], offsets)
    words_per_text = [text.encode().split() for text in texts]
    assert spans.counts.tolist() == list(map(len, words_per_text))
    all_words = sum(words_per_text, [])
    hashes = spans.hashes(data).tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_word_cache_is_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(words, "_REMEMBERED_WORDS", 4)
    cache_misses = []

    def double_words(uncached):
        cache_misses.extend(uncached.to_pylist())
        return pa.array([word * 2 for word in uncached.to_pylist()])

    cache = words.WordCache(double_words)
    rng = np.random.default_rng(0)
    rare_word_batches = [
        [b"a", *(b"%d" % n * n for n in rng.integers(40, size=3))] for _ in range(200)
    ]
    for batch in [[], [b"a", b"a"], [b"a", b""], *rare_word_batches]:
        assert cache(pa.array(batch, pa.binary())).to_pylist() == [
            word * 2 for word in batch
        ]
    assert cache_misses[:2] == [b"a", b""]


def test_undersized_bitmap_filter_has_no_false_negatives_or_dropped_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "_SIEVE_BITS", 128)
    bitmap_filter = corpus.BitmapFilter(spark.range(0, 1000, 10), col("id"))
    splits = bitmap_filter.split(spark.range(1000), col("id"))
    candidate_ids, rejected_ids = (set(df.toPandas().id) for df in splits)
    assert (
        set(range(0, 1000, 10)) < candidate_ids
        and rejected_ids == set(range(1000)) - candidate_ids
    )


def test_bitmap_filter_with_few_keys_is_compact_with_low_false_positive_rate(spark):
    bitmap_filter = corpus.BitmapFilter(spark.range(5000), col("id"))
    assert bitmap_filter._bitmaps.toArrow().nbytes < 2**18
    candidate_ids = set(
        bitmap_filter.split(spark.range(105_000), col("id"))[0].toPandas().id
    )
    assert set(range(5000)) <= candidate_ids and len(candidate_ids) < 5500


def test_working_tables_clean_up_files_and_leave_config_unchanged(spark):
    with corpus.working_tables(spark):
        conf_before = spark.conf.getAll
    with corpus.working_tables(spark) as store:
        file = store(spark.range(5).repartition(2)).inputFiles()[0]
        assert storage.exists(spark, file)
    assert not storage.exists(spark, file) and spark.conf.getAll == conf_before
