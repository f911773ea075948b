"""Queries that run the corpus operators on the full ``documents`` table of a standard dataset."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower, octet_length, sha2, size

from foldspar.llm import bpe, mixing, records, stages
from foldspar.llm.arrays import flatten_list_array
from foldspar.llm.corpus import text_col
from foldspar.llm.exact_duplicates import mark_duplicates, normalised_sha256
from foldspar.llm.labelled import is_held_out
from foldspar.llm.near_duplicates import jaccard_join
from foldspar.llm.pii import replace_personal_data
from foldspar.llm.quality import fit_quality, score_quality
from foldspar.llm.repeats import remove_repeats
from foldspar.llm.tokens import tokenizer_file
from foldspar.llm.toxicity import fit_toxicity, score_toxicity
from foldspar.sources.tables import load
from foldspar.storage import run_folder

SURROGATE_KEY_SETTING = "spark.foldspar.surrogates.secret"

# Insecure placeholder key. For real data, configure a secret key in the setting above.
_SAMPLE_KEY = "sample key"
_ROUND_TRIP_SCHEMA = (
    "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents.

    Returns removal statistics and a hash of the remaining bytes for each document.
    """
    n_bytes = octet_length(text_col()).cast("long")
    return remove_repeats(_load_texts(spark, sf_dir), min_bytes=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _SAMPLE_KEY).encode()
    rewritten_docs = replace_personal_data(_load_texts(spark, sf_dir), key)
    return rewritten_docs.withColumn("n_replaced", size("replaced").cast("long"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _load_texts(spark, sf_dir)
    model = fit_quality(docs, stages.load_training_labels(spark, sf_dir))
    return _select_predictions(score_quality(docs, model), stages.MIN_QUALITY_SCORE)


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and summarize each record."""
    output_dir = run_folder(spark, "records")
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    records.write_token_records(
        _load_texts(spark, sf_dir), output_dir, tokenizer_path, end_id=0
    )
    return records.read_records(spark, output_dir).select(
        "doc_id",
        "start",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_id_checksums, "long")("token_ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's stratum, calibrated sampling probability and selection flag."""
    profile = mixing.estimate_tokens_and_topic(spark, stages.NUM_TOPICS).alias(
        "profile"
    )
    docs = load(spark, sf_dir, "documents").select(
        "doc_id", "text", "source", "lang", profile
    )
    docs = docs.select("*", "profile.topic", "profile.n_tokens").drop("profile")
    marginals = stages.standard_marginals(col("topic"))
    return mixing.mix(docs, marginals, col("n_tokens"), stages.MIX_BUDGET).drop("text")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the retained id, size and text hash of each document's exact-duplicate group."""
    marked_docs = mark_duplicates(_load_texts(spark, sf_dir))
    return marked_docs.withColumn(
        "text_sha256", lower(F.hex(normalised_sha256(spark)))
    ).drop("text")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(plain) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM documents
)
WINDOW equal AS (PARTITION BY plain)
"""


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    model = bpe.load_model(spark, tokenizer_file(stages.RANK_FILE))
    summary = arrow_udf(_summarize_round_trips, _ROUND_TRIP_SCHEMA)(
        bpe.round_trip(spark, model)
    )
    return (
        _load_texts(spark, sf_dir)
        .select("doc_id", summary.alias("own"))
        .select("doc_id", "own.*")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches.

    Uses five-word shingles and a Jaccard similarity threshold of 0.8.
    """
    return jaccard_join(_load_texts(spark, sf_dir)).drop("text")


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^ \t\n\v\f\r]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, w[at_word:at_word + 4] AS shingle
    FROM (SELECT doc_id, w, unnest(range(1, greatest(len(w) - 4, 1) + 1)) AS at_word FROM words)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _load_texts(spark, sf_dir)
    model = fit_toxicity(docs, stages.load_training_labels(spark, sf_dir))
    return _select_predictions(score_toxicity(docs, model), 0.5)


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "documents").select("doc_id", "text")


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def _serialize_ids(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of token ids to an array of little-endian unsigned 32-bit integers."""
    ids, offsets = flatten_list_array(id_lists)
    return np.split(ids.astype("<u4"), offsets[1:-1])


def _id_checksums(id_lists):
    return pa.array(map(zlib.crc32, _serialize_ids(id_lists)), pa.int64())


def _summarize_round_trips(coded):
    ids, decoded = coded.flatten()
    columns = _serialize_ids(ids), decoded.to_pylist()
    digests = (
        pa.array([hashlib.sha256(value).hexdigest() for value in column])
        for column in columns
    )
    field_names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return pa.StructArray.from_arrays(
        [ids.value_lengths().cast("int64"), *digests], field_names
    )
