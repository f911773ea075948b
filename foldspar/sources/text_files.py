"""Read text files as numbered lines and copy them to a storage prefix.

A stored object is a folder ``PREFIX/file_name=NAME`` of part files that, concatenated in numeric
order, make up the file's content. This lets many tasks read and write one large file in parallel.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    substr,
    url_decode,
)

from foldspar import storage
from foldspar.functions.file_names import base_name
from foldspar.operators.joins import union_all
from foldspar.operators.ordering import add_running_aggregates
from foldspar.sources.outputs import partition_path
from foldspar.sources.raw_files import FileStore, read_range

_LINE_SCHEMA = "file_path string, line_no long, line_text string, modified_at timestamp"


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct lines of a table that stores text files as one row per line."""
    return lines.select("file_path", "line_no", "line_text", "modified_at").distinct()


def list_files(spark: SparkSession, folder: str, descend: bool = False) -> DataFrame:
    """List ``file_path``, ``size`` and ``modified_at`` of all files, even hidden or empty ones."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    store = FileStore(spark, folder)
    levels = [storage.materialize(store.entries())]
    while descend and not (folders := levels[-1].filter("NOT is_file")).isEmpty():
        levels.append(storage.materialize(store.entries(store.dealt(folders, "path"))))
    relative_path = substr("path", lit(len(store.root.rstrip("/")) + 1))
    file_path = concat(lit(folder.rstrip("/")), relative_path).alias("file_path")
    files = union_all(levels).filter("is_file")
    return files.select(file_path, lit(0).alias("piece"), "path", "size", "modified_at")


def read_lines(
    spark: SparkSession, folder: str, parts: DataFrame | None = None
) -> DataFrame:
    """Read files under a folder as ``file_path``, ``line_no``, ``line_text`` and ``modified_at``.

    ``parts`` holds rows from ``list_files`` or ``list_part_files``; by default all files are read.
    Lines are counted per byte range first, so they can be numbered on read without a shuffle. A
    file's byte order mark is stripped from its first line.
    """
    store = FileStore(spark, folder)
    ranges = _count_range_lines(
        store, list_files(spark, folder, descend=True) if parts is None else parts
    )
    with_offsets = add_running_aggregates(
        ranges, ["piece", "number"], ["file_path"], sums=["lines"]
    )
    return store.each(
        storage.materialize(store.dealt(with_offsets, "path", "number")),
        _lines,
        _LINE_SCHEMA,
    )


def store_lines(lines: DataFrame, prefix: str) -> None:
    """Write each file in ``lines`` under the prefix, overwriting objects with the same name."""
    (
        lines.select(
            base_name(col("file_path")).alias("file_name"), "line_no", "line_text"
        )
        .orderBy("file_name", "line_no")
        .drop("line_no")
        .write.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .mode("overwrite")
        .partitionBy("file_name")
        .text(prefix, compression="none", lineSep="\n")
    )


def store_files(files: DataFrame, folder: str, prefix: str) -> None:
    """Copy ``files`` from ``folder`` to the prefix byte for byte, one part file per byte range.

    Part file names and contents are deterministic, so tasks are safe to retry. An existing copy
    is overwritten, and any of its leftover part files are truncated to zero bytes.
    """
    spark = files.sparkSession
    storage.make_folder(spark, prefix)
    source = FileStore(spark, folder)
    target = FileStore(spark, prefix)
    existing_parts = list_part_files(spark, prefix, folder).filter("size > 0")
    target.do(
        existing_parts.join(files, "file_path", "left_semi"), _write_empty_part_file
    )
    source.do(source.ranges(files), partial(_copy_range, target.files, target.root))


def list_part_files(spark: SparkSession, prefix: str, folder: str) -> DataFrame:
    """List the part files of all stored objects, with their source ``file_path`` in ``folder``."""
    store = FileStore(spark, prefix)
    objects = store.entries().filter(col("name").startswith("file_name="))
    parts = store.entries(store.dealt(objects, "path")).filter(
        col("name").startswith("part-")
    )
    return parts.select(
        concat(lit(folder.rstrip("/") + "/"), _decode_object_name(col("path"))).alias(
            "file_path"
        ),
        regexp_extract("name", "^part-([0-9]+)", 1).cast("int").alias("piece"),
        "path",
        "size",
        "modified_at",
    )


def list_stored_objects(spark: SparkSession, prefix: str) -> DataFrame:
    """List ``file_name``, ``size_bytes`` and ``line_count`` of every object under the prefix."""
    return (
        _count_range_lines(FileStore(spark, prefix), list_part_files(spark, prefix, ""))
        .groupBy(base_name(col("file_path")).alias("file_name"))
        .agg(F.sum("bytes").alias("size_bytes"), F.sum("lines").alias("line_count"))
    )


def _decode_object_name(piece: Column) -> Column:
    escaped = regexp_extract(piece, r"/file_name=([^/]*)/[^/]*\z", 1)
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def _count_range_lines(store: FileStore, parts: DataFrame) -> DataFrame:
    """Count ``bytes`` and ``lines`` per byte range, including a final line without a newline."""

    def count_lines(files: FileSystem, row: dict) -> list[list]:
        content = read_range(files, row)
        line_count = content.count(b"\n") + (content[-1:] not in (b"", b"\n"))
        return [[value] for value in (*row.values(), len(content), line_count)]

    ranges = store.ranges(parts)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in ranges.dtypes)
    return storage.materialize(
        store.each(ranges, count_lines, f"{schema}, bytes long, lines long")
    )


def _lines(files: FileSystem, row: dict) -> list:
    content = read_range(files, row)
    line_count = row["lines"]
    text = content.removeprefix(b"" if row["lines_before"] else BOM_UTF8).decode(
        errors="replace"
    )
    line_numbers = row["lines_before"] + 1 + np.arange(line_count)
    paths, timestamps = (
        pa.repeat(row[name], line_count) for name in ("file_path", "modified_at")
    )
    return [paths, line_numbers, text.split("\n")[:line_count], timestamps]


def _write_empty_part_file(files: FileSystem, piece: dict) -> None:
    files.open_output_stream(piece["path"], compression=None).close()


def _copy_range(target: FileSystem, prefix: str, source: FileSystem, row: dict) -> None:
    folder = partition_path(prefix, "file_name", row["file_path"].rsplit("/", 1)[-1])
    target.create_dir(folder)
    with target.open_output_stream(f"{folder}/part-{row['number']:08}") as part_file:
        part_file.write(read_range(source, row))
