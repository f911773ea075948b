"""Exact deduplication in stages: by length, then prefix hash, then full hash.

Each stage groups only the candidates from the previous stage and keeps groups of two or more rows.
Full texts are normalised and hashed only for the final candidates. Every grouping uses map-side
partial aggregation, and rows known to be unique are never shuffled.
"""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    lit,
    octet_length,
    substring,
    translate,
    xxhash64,
)

from foldspar.llm.corpus import (
    BitmapFilter,
    doc_id_col,
    prepare_tasks,
    spare_name,
    text_col,
)
from foldspar.storage import materialize

PREFIX_CHARS = 128


def mark_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, length: Column | None = None
) -> DataFrame:
    """Add ``keep_id`` (the largest id in each duplicate group), ``group_size`` and ``kept``.

    Texts are compared after ASCII lowercasing, and all empty and null texts form one group. Null
    ids rank lowest. Repeated rows count towards the group size and are marked identically. Pass a
    precomputed ``length``, which must be equal for duplicates, to skip reading text in stage one.
    """
    keep_id_col, size_col, digest_col = map(spare_name, ("keep_id", "size", "digest"))
    hashed, groups, unique = _find_duplicate_groups(
        docs, prefix_chars, length, digest_col
    )
    joined = hashed.join(groups.toDF(digest_col, keep_id_col, size_col), digest_col)
    unique = unique.withColumns(
        {keep_id_col: doc_id_col(), size_col: lit(1).cast("long")}
    )
    output_cols = {"keep_id": col(keep_id_col), "group_size": col(size_col)}
    output_cols["kept"] = doc_id_col().eqNullSafe(col(keep_id_col))
    return (
        joined.drop(digest_col)
        .union(unique)
        .withColumns(output_cols)
        .drop(keep_id_col, size_col)
    )


def drop_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, length: Column | None = None
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, unchanged, with one copy of repeated rows."""
    digest_col = spare_name("digest")
    keep_id_col = spare_name("keep_id")
    hashed, groups, unique = _find_duplicate_groups(
        docs, prefix_chars, length, digest_col
    )
    # Include the id in the join key to avoid skew from large duplicate groups.
    keep_keys = groups.select(digest_col, array("keep_id").alias(keep_id_col))
    matched = hashed.withColumn(keep_id_col, array(doc_id_col())).join(
        keep_keys, [digest_col, keep_id_col], "semi"
    )
    return (
        matched.dropDuplicates([digest_col, keep_id_col])
        .drop(digest_col, keep_id_col)
        .union(unique)
    )


def normalised_sha256(spark: SparkSession) -> Column:
    """Return the binary SHA-256 digest of the ASCII-lowercased text."""
    prepare_tasks(spark)
    return arrow_udf(_digests, "binary").asNondeterministic()(text_col().cast("binary"))


def _digests(texts):
    return pa.array(
        [hashlib.sha256(text.as_py().lower()).digest() for text in texts], pa.binary()
    )


def _find_duplicate_groups(
    docs: DataFrame, prefix_chars: int, length: Column | None, digest_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the final candidates with ``digest_col``, their groups, and the known unique rows."""
    length = octet_length(text_col()) if length is None else length
    prefix = substring(text_col(), 1, prefix_chars)
    prefix = translate(prefix, string.ascii_uppercase, string.ascii_lowercase)
    prefix_hash = xxhash64(length, prefix)

    same_length, _ = _build_duplicate_key_filter(docs, length).split(docs, length)
    same_prefix, unique = _build_duplicate_key_filter(same_length, prefix_hash).split(
        docs, prefix_hash
    )
    hashed = same_prefix.withColumn(digest_col, normalised_sha256(docs.sparkSession))
    groups = hashed.groupBy(digest_col).agg(
        F.max(doc_id_col()).alias("keep_id"), count("*")
    )
    return hashed, materialize(groups), unique


def _build_duplicate_key_filter(docs: DataFrame, key: Column) -> BitmapFilter:
    counts = docs.select(key.alias("key")).groupBy("key").count()
    return BitmapFilter(counts.filter(col("count") > 1), col("key"))
