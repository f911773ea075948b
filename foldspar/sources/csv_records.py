"""Parallel reader for multiline CSV files, whose quoted fields contain line breaks.

Spark reads such a file in a single task, because a task starting mid-file cannot tell whether it
is inside a quoted field. An odd number of preceding quotes means that it is. This reader therefore
makes two passes: one counts the quotes in each byte range, and the other reads the records that
start in each range.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from itertools import pairwise

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lower

from foldspar import storage
from foldspar.functions.cells import strip_carriage_return, split_cells
from foldspar.operators.ordering import add_running_aggregates
from foldspar.session import create_local_dataframe
from foldspar.sources.raw_files import FileStore, read_range

_RANGE_COLUMNS = ["path", "size", "start", "stop"]
_QUOTE_COUNT_SCHEMA = "path string, size long, start long, stop long, quotes long, is_regular array<boolean>"
_READ_AHEAD_BYTES = 2**20
_QUOTE, _RETURN, _LINE_FEED = b'"\r\n'


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a CSV file or directory of part files as ``cells``, skipping headers and blank lines.

    Return ``None`` if quote counting cannot determine the record boundaries: for glob patterns,
    subdirectories, compressed files, malformed quoting or bare carriage return line endings.
    """
    if not storage.exists(spark, path):
        return None
    store = FileStore(spark, path)
    files_df = _list_visible_files(spark, store)
    if not files_df.filter(
        ~lower("path").endswith(".csv") | col("size").isNull()
    ).isEmpty():
        return None
    quote_counts_df = storage.materialize(
        store.each(store.ranges(files_df), _count_quotes, _QUOTE_COUNT_SCHEMA)
    )
    ranges_df = add_running_aggregates(
        quote_counts_df, ["start"], ["path"], sums=["quotes"]
    )
    ranges_df = storage.materialize(store.dealt(ranges_df, "path", "start"))
    if not ranges_df.filter(
        "quotes_total % 2 = 1 OR NOT is_regular[int(quotes_before % 2)]"
    ).isEmpty():
        return None
    content = strip_carriage_return(col("record"))
    records_df = store.each(ranges_df, _read_range_records, "record string").filter(
        content != ""
    )
    # Use a generator to split each record once; a projection would be inlined into every column.
    return records_df.select(explode(array(split_cells(content))).alias("cells"))


def _list_visible_files(spark: SparkSession, store: FileStore) -> DataFrame:
    root_info = store.files.get_file_info(store.root)
    if root_info.is_file:
        return create_local_dataframe(
            spark, [(root_info.path, root_info.size)], "path string, size long"
        )
    return store.entries().filter(~col("name").rlike("^[._]")).select("path", "size")


def _count_quotes(files: FileSystem, row: dict) -> list[list]:
    """Count a range's quotes and validate them for a start outside and inside a quoted field."""
    content = read_range(files, row).removeprefix(b"" if row["start"] else BOM_UTF8)
    data = np.frombuffer(b"\n" + content + b"\n", np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    cr_offsets = np.flatnonzero(data == _RETURN)
    quotes_before_bare_cr = quote_offsets.searchsorted(
        cr_offsets[data[cr_offsets + 1] != _LINE_FEED]
    )

    def is_well_formed(within: int) -> bool:
        valid_opening = np.isin(data[quote_offsets[within::2] - 1], list(b',"\n')).all()
        valid_closing = np.isin(
            data[quote_offsets[1 - within :: 2] + 1], list(b',"\r\n')
        ).all()
        return bool(
            valid_opening
            and valid_closing
            and ((quotes_before_bare_cr + within) % 2).all()
        )

    return [
        *([row[name]] for name in _RANGE_COLUMNS),
        [len(quote_offsets)],
        [[is_well_formed(0), is_well_formed(1)]],
    ]


def _read_range_records(files: FileSystem, row: dict) -> list[list[str]]:
    """Read the records that start in a byte range. The last one may extend into later ranges."""
    content, within = read_range(files, row), row["quotes_before"] % 2
    record_ends = _find_record_ends(content, within)
    if not content or (within and not record_ends):
        return []
    is_truncated = not record_ends or record_ends[-1] < len(content)
    next_range = row
    while is_truncated and next_range["stop"] < row["size"]:
        next_range = next_range | {
            "start": next_range["stop"],
            "stop": next_range["stop"] + _READ_AHEAD_BYTES,
        }
        next_content = read_range(files, next_range)
        next_ends = _find_record_ends(next_content, within=1)
        content += next_content[: next_ends[0]] if next_ends else next_content
        is_truncated = not next_ends
    # Skip the first segment if it is the header or the tail of a record from an earlier range.
    first_start = [] if within or not row["start"] else [0]
    records = (
        content[start:stop]
        for start, stop in pairwise([*first_start, *record_ends, len(content)])
    )
    return [
        [
            record.removesuffix(b"\n").decode(errors="replace")
            for record in records
            if record
        ]
    ]


def _find_record_ends(content: bytes, within: int) -> list[int]:
    data = np.frombuffer(content, np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    lf_offsets = np.flatnonzero(data == _LINE_FEED)
    return (
        lf_offsets[(quote_offsets.searchsorted(lf_offsets) + within) % 2 == 0] + 1
    ).tolist()
