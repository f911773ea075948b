"""Parse the numbered lines of many CSV files with different schemas in a single job.

The input has one row per line: ``file_path``, ``line_no`` and ``line_text``. Blank lines are
skipped, and a file's first non-blank line is its header. A data line is valid (``CsvFiles.sound``)
if its quoting is well formed and it has as many cells as the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    explode,
    get,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from foldspar.functions.cells import strip_carriage_return, parse_cell, split_cells
from foldspar.operators.joins import join_lookup
from foldspar.storage import materialize

REJECTED_COLUMNS = ("file_path", "line_no", "content", "problem")


@dataclass(frozen=True)
class CsvFiles:
    """Headers and data lines of parsed CSV files.

    ``headers`` has a row per file with its ``header`` cells. ``lines`` has a row per data line
    with its ``content``, and either its ``cells`` or a ``problem``: ``quoting`` or ``cell_count``.
    """

    headers: DataFrame
    lines: DataFrame

    @property
    def sound(self) -> DataFrame:
        return self.lines.filter(col("problem").isNull())

    @property
    def rejected(self) -> DataFrame:
        return self.lines.filter(col("problem").isNotNull()).select(*REJECTED_COLUMNS)

    @property
    def columns(self) -> DataFrame:
        """One row per header column: ``file_path``, 1-based ``ordinal`` and ``column_name``."""
        cells = self.headers.select(
            "file_path", posexplode("header").alias("at", "column_name")
        )
        return cells.select(
            "file_path", (col("at") + 1).alias("ordinal"), "column_name"
        )


def parse_files(lines: DataFrame) -> CsvFiles:
    """Find each file's header and split its data lines into string cells."""
    headers = find_headers(lines)
    return CsvFiles(headers, parse_lines(lines, headers))


def find_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.groupBy("file_path").agg(first_line().alias("first_line"))
    return materialize(parse_headers(first_lines))


def first_line() -> Column:
    """Return an aggregate expression for the number and content of the first non-blank line."""
    content = strip_carriage_return(col("line_text"))
    return F.min(when(content != "", struct("line_no", content.alias("content"))))


def parse_headers(first_lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` and ``header``, which is empty if quoting is malformed."""
    return first_lines.filter(col("first_line").isNotNull()).select(
        "file_path",
        col("first_line.line_no").alias("header_line"),
        coalesce(split_cells(col("first_line.content")), array()).alias("header"),
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the data lines of the files in ``headers``, validating each against its file's header.

    ``extra_cols`` are additional columns of ``headers`` to attach to the lines in the same join.
    """
    metadata = headers.select(
        "file_path", "header_line", size("header").alias("width"), *extra_cols
    )
    cells = col("cells")
    reject_reason = when(cells.isNull(), "quoting").when(
        size(cells) != col("width"), "cell_count"
    )
    return (
        join_lookup(
            lines.select("file_path", "line_no", "line_text"), metadata, ["file_path"]
        )
        .withColumn("content", strip_carriage_return(col("line_text")))
        .filter((col("line_no") > col("header_line")) & (col("content") != ""))
        # Use a generator to split each line once; a projection would be inlined into later filters.
        .select("*", explode(array(split_cells(col("content")))).alias("cells"))
        .select(
            "file_path",
            "line_no",
            "content",
            when(reject_reason.isNull(), cells).alias("cells"),
            reject_reason.alias("problem"),
            *extra_cols,
        )
    )


def cast_by_name(files: CsvFiles, schema: str) -> DataFrame:
    """Cast valid lines to ``schema``, matching each field to the first header column of that name.

    Columns missing from a header and cells that fail to cast become null.
    """
    fields = StructType.fromDDL(schema).fields
    values = [
        parse_cell(col("cells")[i], field.dataType.simpleString()).alias(field.name)
        for i, field in enumerate(fields)
    ]
    lines = select_cells_by_name(files, [field.name for field in fields])
    return lines.filter(col("problem").isNull()).select("file_path", *values)


def select_cells_by_name(files: CsvFiles, names: Sequence[str]) -> DataFrame:
    """Align every data line's ``cells`` to ``names``, using the first matching header column.

    A cell is null if its name is missing from the header or the line is malformed.
    """
    indices = array(*(array_position("header", name).cast("int") - 1 for name in names))
    indices_df = files.headers.select("file_path", indices.alias("places"))
    cells = array(*(get("cells", col("places")[i]) for i in range(len(names))))
    return (
        join_lookup(files.lines, indices_df, ["file_path"])
        .withColumn("cells", cells)
        .drop("places")
    )


def cast_by_position(files: CsvFiles, schema: str) -> DataFrame:
    """Cast every data line to ``schema`` by position; rejected lines get nulls and a ``problem``.

    Unlike in ``cast_by_name``, a cell that fails to cast causes the whole line to be rejected.
    """
    fields = StructType.fromDDL(schema).fields
    cells = [get("cells", i) for i in range(len(fields))]
    values = [
        parse_cell(cell, field.dataType.simpleString())
        for cell, field in zip(cells, fields)
    ]
    cast_failures = array(
        *(cell.isNotNull() & value.isNull() for cell, value in zip(cells, values))
    )
    reject_reason = coalesce(
        "problem",
        when(size("cells") != len(fields), "cell_count"),
        when(array_contains(cast_failures, True), "type"),
    )
    is_valid = col("problem").isNull()
    return files.lines.withColumn("problem", reject_reason).select(
        *REJECTED_COLUMNS,
        *(
            when(is_valid, value).alias(field.name)
            for value, field in zip(values, fields)
        ),
    )
