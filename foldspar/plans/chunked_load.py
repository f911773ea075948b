"""Resumable loading of a large signal in numbered chunks.

Each chunk is a single file in its own partition directory, both in CSV staging and in the target
table. Chunks are written atomically, so the directories themselves act as the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, max_by, min_by

from foldspar import storage
from foldspar.operators.ordering import line_chunks
from foldspar.settings import CHUNK_ROWS
from foldspar.sources.outputs import by_partition
from foldspar.sources.tables import CSV_OPTIONS


def load_in_chunks(
    signal: DataFrame, pieces: str, table: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Stage deduplicated samples as CSV chunks under ``pieces``, then append them to ``table``.

    Chunks already staged or loaded by a previous run on the same signal are skipped.
    """
    spark = signal.sparkSession
    chunks_df = line_chunks(signal, "file_id", chunk_rows)
    for path in (pieces, table):
        storage.make_folder(spark, path)
    _build_missing_chunks_writer(chunks_df, pieces).csv(pieces, **CSV_OPTIONS)
    # Spark never splits files in multiLine mode, so each chunk is read by one task with no shuffle.
    staged_df = spark.read.csv(
        pieces, chunks_df.schema, mode="FAILFAST", multiLine=True, **CSV_OPTIONS
    )
    _build_missing_chunks_writer(staged_df, table).parquet(table)
    return spark.read.schema(chunks_df.schema).parquet(table)


def chunk_summary(table: DataFrame) -> DataFrame:
    """Return the row count, first and last line, and sum of readings for each loaded chunk."""
    return (
        table.groupBy("chunk_no", "file_id")
        .agg(
            count("*").alias("rows"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.sum("acoustic_data").alias("readings"),
        )
        .groupBy("chunk_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("file_id").alias("first_file_id"),
            min_by("first_line", "file_id").alias("first_line_no"),
            F.max("file_id").alias("last_file_id"),
            max_by("last_line", "file_id").alias("last_line_no"),
            F.sum("readings").alias("acoustic_sum"),
        )
    )


def _build_missing_chunks_writer(chunks_df: DataFrame, path: str) -> DataFrameWriter:
    """Build a writer that appends the chunks missing from ``path``.

    Existing files are listed but not read. Each chunk must be in a single partition.
    """
    files_df = (
        chunks_df.sparkSession.read.format("binaryFile").load(path).drop("content")
    )
    if "chunk_no" in files_df.columns:
        chunks_df = chunks_df.join(
            broadcast(files_df.select("chunk_no")), "chunk_no", "left_anti"
        )
    sorted_df = chunks_df.sortWithinPartitions("chunk_no", "file_id", "line_no")
    return by_partition(sorted_df, "chunk_no")
