"""Reproducible holdout splits, stratified folds and class weights.

Random splits order rows by a hash of their key. The hash is uniform, so its leading bits divide a
class of any size into evenly sized buckets, and only the bucket counts need a cumulative sum.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, shiftright, struct, when

from foldspar.functions.columns import quoted
from foldspar.functions.draws import ticket
from foldspar.operators.joins import join_lookup, merge_join
from foldspar.operators.ordering import add_running_aggregates

_BUCKET_BITS = 16


def exact_holdout(df: DataFrame, key_col: str, share: float, seed: int) -> Column:
    """Return a predicate that matches exactly ``ceil(share * rows)`` randomly sampled rows.

    It compares each row's hash with that of the last sampled row, so the table is never shuffled.
    Keys must be unique. If an approximate size is enough, ``bernoulli_mask`` avoids the two passes.
    """
    sort_key = struct(
        ticket(col(quoted(key_col)), seed, "holdout").alias("ticket"),
        col(quoted(key_col)).cast("string").alias("key"),
    )
    hashes_df = df.select(
        sort_key.alias("draw"), _bucket(sort_key["ticket"]).alias("bucket")
    )
    bucket_counts = sorted(hashes_df.groupBy("bucket").count().collect())
    remaining = math.ceil(Fraction(str(share)) * sum(size for _, size in bucket_counts))
    if remaining == 0:
        return lit(False)
    for bucket, size in bucket_counts:
        if remaining <= size:
            break
        remaining -= size
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("draw"))
    cutoff_bucket_df = hashes_df.filter(col("bucket") == bucket).withColumn(
        "place", row_number
    )
    cutoff = cutoff_bucket_df.filter(col("place") == remaining).collect()[0].draw
    return sort_key <= struct(lit(cutoff.ticket).cast("bigint"), lit(cutoff.key))


def assign_shuffled_folds(
    df: DataFrame, key_col: str, label_col: str, folds: int, seed: int
) -> DataFrame:
    """Assign ``fold`` round-robin in random order, so a class's fold sizes differ by at most one.

    The size of the bucket counts is measured before the join. Relying on its own estimates, Spark
    can mistake a table of feature arrays for the smaller side and collect it all on the driver.
    """
    bucket_keys = ["_class", "_bucket"]
    key_hash = ticket(col(quoted(key_col)), seed, "folds")
    bucketed_df = df.withColumns(
        {"_class": col(quoted(label_col)), "_bucket": _bucket(key_hash)}
    )
    offset = F.sum("count").over(Window.partitionBy("_class").orderBy("_bucket")) - col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("_dealt"))
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(key_hash, quoted(key_col))
        )
        - 1
    )
    return (
        join_lookup(
            bucketed_df.withColumn("_place", row_index), offsets_df, bucket_keys
        )
        .withColumn("fold", ((col("_dealt") + col("_place")) % folds).cast("int"))
        .drop(*bucket_keys, "_dealt", "_place")
    )


def assign_consecutive_folds(
    df: DataFrame, key_col: str, label_col: str, folds: int
) -> DataFrame:
    """Assign ``fold`` by splitting each class into near-equal key ranges, larger folds first."""
    keys_df = df.select(
        quoted(key_col), col(quoted(label_col)).alias("_class"), lit(1).alias("_rows")
    )
    ranked_df = add_running_aggregates(
        keys_df, [quoted(key_col)], ["_class"], sums=["_rows"]
    )
    row_index = col("_rows_before")
    class_size = col("_rows_total")
    base_size = floor(class_size / folds)
    remainder = class_size % folds
    fold = when(
        row_index < remainder * (base_size + 1), floor(row_index / (base_size + 1))
    ).otherwise(floor((row_index - remainder) / base_size))
    return merge_join(
        df, ranked_df.select(quoted(key_col), fold.cast("int").alias("fold")), [key_col]
    )


def balanced_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``weight`` so that classes have equal total weight and weights sum to the row count."""
    counts_df = df.groupBy(quoted(label_col)).count()
    rows_per_class = counts_df.agg(avg("count")).scalar()
    weights_df = counts_df.select(
        quoted(label_col), (rows_per_class / col("count")).alias("weight")
    )
    return join_lookup(df, weights_df, [label_col]).select(
        *map(quoted, df.columns), "weight"
    )


def _bucket(key_hash: Column) -> Column:
    return shiftright(key_hash, 64 - _BUCKET_BITS)
