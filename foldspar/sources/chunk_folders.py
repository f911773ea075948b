"""Tables stored as numbered chunks in ``table_name=NAME/chunk_no=N`` partition directories.

Each chunk directory is committed atomically, so the directories themselves track load progress.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar import storage
from foldspar.sources.datasets import sum_numeric_column, table_partition_path
from foldspar.sources.raw_files import FileStore, read_range

CHUNK_KEYS = ["table_name", "chunk_no"]

_CHUNK_KEY_SCHEMA = "table_name string, chunk_no long"
_COLUMN_STATS_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, ordinal int, rows long, first long, last long, nulls long, total double"


class ChunkStore:
    """Provides access to the chunks under a directory, creating the directory if needed.

    Methods take a DataFrame of ``table_name`` and ``chunk_no``, and tasks scan only those chunks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        storage.make_folder(spark, folder)
        self.folder = folder
        self._store = FileStore(spark, folder)

    def missing(self, chunks_df: DataFrame) -> DataFrame:
        """Return a snapshot of the rows whose chunk has not been stored yet."""
        return storage.materialize(
            chunks_df.join(self._files(chunks_df), CHUNK_KEYS, "left_anti")
        )

    def lines(self, chunks_df: DataFrame) -> DataFrame:
        """Read text chunks, returning one row per ``line``."""
        ranges_df = self._store.ranges(self._files(chunks_df))
        return self._store.each(ranges_df, _lines, f"{_CHUNK_KEY_SCHEMA}, line string")

    def column_facts(self, chunks_df: DataFrame) -> DataFrame:
        """Compute statistics per Parquet chunk and ``ordinal``. Column 0 must be the line number."""
        stats_df = self._store.each(
            self._files(chunks_df), _compute_column_stats, _COLUMN_STATS_SCHEMA
        )
        return stats_df.groupBy(*CHUNK_KEYS, "ordinal").agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_line_no"),
            F.max("last").alias("last_line_no"),
            F.sum("nulls").alias("null_count"),
            F.sum("total").alias("total"),
        )

    def _files(self, chunks_df: DataFrame) -> DataFrame:
        keys_df = self._store.dealt(chunks_df.select(CHUNK_KEYS), *CHUNK_KEYS)
        file_schema = "path string, size long"
        return self._store.each(
            keys_df,
            partial(_files, self._store.root),
            f"{_CHUNK_KEY_SCHEMA}, {file_schema}",
        )


def _files(root: str, files: FileSystem, chunk: dict) -> Iterable[tuple]:
    table = chunk["table_name"]
    chunk_no = chunk["chunk_no"]
    selector = FileSelector(
        f"{table_partition_path(root, table)}/chunk_no={chunk_no}", allow_not_found=True
    )
    part_files = (
        info
        for info in files.get_file_info(selector)
        if info.base_name.startswith("part-")
    )
    return zip(*((table, chunk_no, info.path, info.size) for info in part_files))


def _lines(files: FileSystem, row: dict) -> list:
    lines = read_range(files, row).decode().split("\n")[:-1]
    return [*(pa.repeat(row[name], len(lines)) for name in CHUNK_KEYS), lines]


def _compute_column_stats(files: FileSystem, part: dict) -> Iterable[tuple]:
    chunk_key = [part[name] for name in CHUNK_KEYS]
    stats = []
    with pq.ParquetFile(part["path"], filesystem=files) as file:
        for batch in file.iter_batches(use_threads=False):
            line_numbers, *columns = batch.columns
            batch_stats = (
                len(batch),
                pc.min(line_numbers).as_py(),
                pc.max(line_numbers).as_py(),
            )
            for ordinal, column in enumerate(columns, 1):
                stats.append(
                    (
                        *chunk_key,
                        ordinal,
                        *batch_stats,
                        column.null_count,
                        sum_numeric_column(column),
                    )
                )
    return zip(*stats)
