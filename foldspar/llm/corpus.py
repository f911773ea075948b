"""Shared Spark helpers for the operators: text columns, staging tables and bitmap filters."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    floor,
    getbit,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from foldspar import storage
from foldspar.llm.arrays import flat, iter_batch_slices
from foldspar.session import shuffle_cleanup, ship_package

Materialiser = Callable[[DataFrame], DataFrame]

BATCH_BYTES = 2**19

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark's bitmaps have 32,768 bits each, so a filter takes at most 16 MB.
_BITMAP_BITS, _SIEVE_BITS = 2**15, 4000 * 2**15
# Below that size cap, the false-positive rate is about 1 / _BITS_PER_KEY.
_BITS_PER_KEY = 256


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is configured.

    With the default size, each task would hold several copies of tens of megabytes of text.
    """
    ship_package(spark)
    spark.conf.set(_ARROW_BATCH_SETTING, spark.conf.get(_ARROW_BATCH_SETTING, "4m"))


def text_col(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def doc_id_col() -> Column:
    return col("doc_id").cast("long")


def spare_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().int % 10**12}"


def apply_text_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``compute`` as an Arrow UDF to whole texts, in batches of about ``batch_bytes``.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice per row.
    """

    def compute_in_batches(texts):
        batches = iter_batch_slices(flat(texts)[1], batch_bytes)
        return pa.concat_arrays([compute(texts[batch]) for batch in batches])

    prepare_tasks(spark)
    text_udf = arrow_udf(compute_in_batches, returns).asNondeterministic()
    return text_udf(make_valid_utf8(text_col(column)))


def group_count(spark: SparkSession, total: int | None, per_group: int) -> int:
    """Return the group count for a target size of ``per_group``, with at least one per core."""
    return max(
        math.ceil((total or 0) / per_group), spark.sparkContext.defaultParallelism
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that materialises DataFrames in a shared staging folder, deleted on exit.

    Staged tables survive executor loss, so their upstream shuffle files are freed immediately.
    Any result used after the context exits must be checkpointed.
    """
    prepare_tasks(spark)
    with storage.staging_folder(spark) as staging_dir:

        def materialise(df: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex}"
            with shuffle_cleanup(spark):
                df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield materialise


class BitmapFilter:
    """A bitmap of hashed join keys that filters out most unmatched rows before a shuffle.

    The bitmap is broadcast, so it is sized to the key count, up to a fixed cap. It has no false
    negatives. False positives increase as it fills and are resolved by the subsequent exact join.
    """

    def __init__(self, keys: DataFrame, key: Column):
        hashes = storage.materialize(keys.select(xxhash64(key).alias("hash")))
        self._bits = min(max(hashes.count() * _BITS_PER_KEY, _BITMAP_BITS), _SIEVE_BITS)
        bucket, bit = self._place(col("hash"))
        bitmaps = hashes.groupBy(bucket.alias("number")).agg(bitmap_construct_agg(bit))
        self._bitmaps = storage.materialize(bitmaps)

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches on ``key``."""
        key_col, bucket_col, bitmap_col = map(spare_name, ("key", "number", "bitmap"))
        bucket, bit = self._place(xxhash64(key_col))
        bitmaps = broadcast(self._bitmaps.toDF(bucket_col, bitmap_col))
        joined = rows.withColumn(key_col, key).join(
            bitmaps, bucket == col(bucket_col), "left"
        )
        byte = conv(
            F.hex(substring(bitmap_col, shiftright(bit, 3) + 1, 1)), 16, 10
        ).cast("int")
        may_match = getbit(coalesce(byte, lit(0)), bit % 8) == 1
        return tuple(
            joined.filter(cond).drop(key_col, bucket_col, bitmap_col)
            for cond in (may_match, ~may_match)
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        slot = pmod(key_hash, lit(self._bits))
        return floor(slot / _BITMAP_BITS), slot % _BITMAP_BITS
