"""Raw file access from Spark tasks: non-recursive listing and byte-range reads.

Spark's built-in readers skip empty files and names starting with ``.`` or ``_``, strip the byte
order mark, and cannot detect a trailing newline. An exact copy must preserve all of these.

A *range* contains the lines that start between two byte offsets, so ranges never split a line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, greatest, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldspar import storage
from foldspar.session import ship_package, create_local_dataframe

RANGE_BYTES_SETTING = "spark.foldspar.rangeBytes"

_RANGE_BYTES = 32 * 2**20
_PEEK_BYTES = 2**16
_FILE_ENTRY_SCHEMA = (
    "path string, name string, is_file boolean, size long, modified_at timestamp"
)


class FileStore:
    """Gives tasks access to a directory's filesystem. ``root`` is the directory's path in it."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self._spark = spark
        self.files, self.root = storage.file_system(storage.uri(spark, folder))

    def each(
        self,
        df: DataFrame,
        func: Callable[[FileSystem, dict], Iterable[Any]],
        schema: str,
    ) -> DataFrame:
        """Flat-map each row with ``func(files, row)``, which returns its output in columnar form."""
        files = self.files
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    if output_columns := list(func(files, row)):
                        yield pa.record_batch(output_columns, schema=arrow_schema)

        return df.mapInArrow(process_batches, schema)

    def do(self, df: DataFrame, func: Callable[[FileSystem, dict], None]) -> None:
        """Eagerly run ``func(files, row)`` on each row for its side effects."""
        self.each(
            df, lambda files, row: func(files, row) or [], "nothing int"
        ).collect()

    def entries(self, dirs_df: DataFrame | None = None) -> DataFrame:
        """List the direct children of each ``path`` in ``dirs_df``, or of the root by default."""
        if dirs_df is None:
            dirs_df = create_local_dataframe(self._spark, [(self.root,)], "path string")
        return self.each(dirs_df.select("path"), _list_entries, _FILE_ENTRY_SCHEMA)

    def ranges(self, files: DataFrame) -> DataFrame:
        """Split files by ``size`` into one row per byte range, repartitioned across tasks.

        Each range has a ``number``, a ``start`` and a ``stop``. An empty file also gets one range.
        """
        range_bytes = int(self._spark.conf.get(RANGE_BYTES_SETTING, str(_RANGE_BYTES)))
        last_index = floor(greatest(col("size") - 1, lit(0)) / range_bytes)
        bounds = {
            "start": col("number") * range_bytes,
            "stop": (col("number") + 1) * range_bytes,
        }
        ranges_df = files.withColumn("number", explode(sequence(lit(0), last_index)))
        return self.dealt(ranges_df.withColumns(bounds), "path", "number")

    def dealt(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition with an explicit count so AQE does not coalesce small but expensive rows."""
        return df.repartition(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), *keys
        )


def read_range(files: FileSystem, row: dict) -> bytes:
    with files.open_input_file(row["path"]) as file:
        start, stop = (
            _find_next_line_start(file, row[bound], row["size"])
            for bound in ("start", "stop")
        )
        return file.read_at(stop - start, start)


def _find_next_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the position of the first line starting at or after ``offset``, or ``size`` if none."""
    while 0 < offset < size:
        if (newline_index := file.read_at(_PEEK_BYTES, offset - 1).find(b"\n")) >= 0:
            return min(offset + newline_index, size)
        offset += _PEEK_BYTES
    return min(offset, size)


def _list_entries(files: FileSystem, folder: dict) -> Iterable[tuple]:
    file_infos = files.get_file_info(FileSelector(folder["path"]))
    return zip(
        *(
            (info.path, info.base_name, info.is_file, info.size, info.mtime)
            for info in file_infos
        )
    )
