"""Join and union helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from foldspar.storage import materialize

BROADCAST_BYTES = 64 * 2**20
MAX_HOT_KEYS = 1000
NUM_SALTS = 1000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key; ``how`` is ``inner`` or ``left``.

    The lookup table is materialized once and broadcast if its estimated size is at most
    ``broadcast_bytes``. Otherwise both sides are shuffled, with hot keys salted to avoid skew.
    """
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_bytes:
        return df.join(broadcast(lookup_df), list(on), how)
    return _salted_join(df, lookup_df, list(on), how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with the ``MAX_HOT_KEYS`` most frequent keys salted.

    Any other key accounts for at most 1/``MAX_HOT_KEYS`` of the rows.
    """
    top_keys = df.groupBy(*on).count().orderBy(desc("count")).limit(MAX_HOT_KEYS)
    salts_per_key = least("count", lit(NUM_SALTS)).alias("_salts")
    hot_keys = broadcast(materialize(top_keys.select(*on, salts_per_key)))
    salt_count = coalesce("_salts", lit(1))
    left = df.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64("*"), salt_count)
    )
    right = lookup_df.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def merge_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Force an inner sort-merge join so that neither side is collected to the driver.

    Spark's size estimate assumes one element per array and scales file size by the projected
    columns. It can therefore try to broadcast gigabytes of feature arrays or their scores.
    """
    return left.join(right.hint("merge"), list(on))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test sets by column name, tagging each row with its ``source``."""
    return train_df.select(lit("train").alias("source"), "*").unionByName(
        test_df.select(lit("test").alias("source"), "*"), allowMissingColumns=True
    )


def split_by_source(
    combined_df: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``union_train_test`` output into training rows and test rows without the label."""
    return (
        combined_df.filter(col("source") == "train").drop("source"),
        combined_df.filter(col("source") == "test").drop("source", label_col),
    )
