"""Holdout splitting and sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from foldspar.llm.corpus import doc_id_col, text_col
from foldspar.storage import materialize

# The sampled ids are broadcast, so the requested sample size must be bounded.
_MAX_SAMPLE_SIZE = 2_000_000


def is_held_out() -> Column:
    """Return true for the 20% of ids held out for evaluation. Null ids are never held out."""
    return coalesce(
        crc32(doc_id_col().cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` documents by id hash, returning ``ticket``, ``label`` and ``text``.

    Labels other than 0 and 1, ids with conflicting labels, and ids that are null or missing from
    ``docs`` are ignored. Each id appears once, with one of its texts. ``ticket`` is a pseudorandom
    sampling key derived from the id.
    """
    if not 0 < sample_size <= _MAX_SAMPLE_SIZE:
        raise ValueError(
            f"a training sample must have between 1 and {_MAX_SAMPLE_SIZE} rows"
        )
    texts = docs.select(doc_id_col().alias("doc_id"), text_col().alias("text"))
    sampled_labels = materialize(
        labels.select(
            doc_id_col().alias("doc_id"),
            col(label_col).try_cast("double").alias("label"),
        )
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(texts, "doc_id", "left_semi")
        .withColumn("ticket", shiftrightunsigned(xxhash64("doc_id"), 1))
        .orderBy("ticket", "doc_id")
        .limit(sample_size)
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("ticket", col("label").cast("int").alias("label"))
        .agg(F.max("text").alias("text"))
    )
