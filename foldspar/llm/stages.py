"""Corpus pipeline stages that wrap the operators with the settings for the standard tables.

Each stage takes the Spark session, the remaining documents and the standard tables' directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from foldspar.llm import bpe, mixing
from foldspar.llm.corpus import spare_name, text_col
from foldspar.llm.exact_duplicates import drop_duplicates
from foldspar.llm.labelled import is_held_out
from foldspar.llm.near_duplicates import drop_near_duplicates
from foldspar.llm.quality import fit_quality
from foldspar.llm.tokens import tokenizer_file
from foldspar.sources.tables import load

MIN_QUALITY_SCORE = 0.3
MIX_BUDGET = 0.5
NUM_TOPICS = 8
RANK_FILE = "byte_bpe_50k.tiktoken"


def load_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "labels").filter(~is_held_out())


def standard_marginals(topic: Column) -> dict[str, mixing.Marginal]:
    """Weight each source, language and topic by the square root of its token count."""
    columns = {"source": "source", "lang": "lang", "topic": topic}
    return {
        name: mixing.Marginal(column, smoothing=0.5) for name, column in columns.items()
    }


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and return the passing rows unchanged.

    Rows are scored on text alone, with null treated as empty. Without labels, all rows are kept.
    """
    score = fit_quality(docs, load_training_labels(spark, sf_dir)).score(spark)
    score_col = spare_name("score")
    return (
        docs.withColumn(score_col, score)
        .filter(col(score_col) >= MIN_QUALITY_SCORE)
        .drop(score_col)
    )


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping one unchanged row with the largest id.

    Null and empty texts are treated as equal.
    """
    return drop_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near duplicates.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample unchanged rows totalling half of the tokens, balanced by source, language and topic.

    A null source or language is its own category. Duplicate rows are kept or dropped together.
    """
    profile_col = spare_name("profile")
    profiled_df = docs.withColumn(
        profile_col, mixing.estimate_tokens_and_topic(spark, NUM_TOPICS)
    )
    marginals = standard_marginals(col(profile_col)["topic"])
    token_count = col(profile_col)["n_tokens"]
    return mixing.sample_mix(profiled_df, marginals, token_count, MIX_BUDGET).drop(
        profile_col
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips``.

    Null and empty texts produce no tokens. Existing columns with those three names are overwritten.
    """
    model = bpe.load_model(spark, tokenizer_file(RANK_FILE))
    encoded_col = spare_name("coded")
    token_ids = col(encoded_col)["token_ids"]
    decoded = col(encoded_col)["decoded"]
    output_cols = {
        "token_ids": token_ids,
        "n_tokens": size(token_ids).cast("long"),
        "round_trips": decoded == text_col().cast("binary"),
    }
    encoded_df = docs.withColumn(encoded_col, bpe.round_trip(spark, model))
    return encoded_df.withColumns(output_cols).drop("text", encoded_col)
