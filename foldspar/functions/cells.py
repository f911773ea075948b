"""Column expressions for strict CSV parsing.

Spark's CSV reader repairs stray quotes and accepts numbers such as ``1d`` or ``NaN``. Loaders
must reject such input instead, so this module enforces its own rules: a cell either contains no
double quotes or is fully quoted with inner quotes doubled, and multiline cells are not allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long cells.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return from a line, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells (null if empty); return null for malformed quoting."""
    plain_cells = split(line, ",", -1)
    raw_cells = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    cells = when(~line.contains('"'), plain_cells).when(
        is_full_match(line, f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"),
        transform(raw_cells, _unquote),
    )
    return transform(cells, lambda cell: when(cell != "", cell))


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def join_cells(cells: Column) -> Column:
    """Serialize cells to a CSV line; the inverse of ``split_cells``."""
    return array_join(transform(cells, _quote), ",", "")


def _quote(cell: Column) -> Column:
    quoted_cell = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike('[",\r\n]'), quoted_cell).otherwise(cell)


def is_digits(cell: Column) -> Column:
    """Return whether the cell contains only ASCII digits; false if it is empty or null."""
    return coalesce(is_full_match(cell, "[0-9]++"), lit(False))


def parse_cell(cell: Column, spark_type: str) -> Column:
    """Cast the cell to ``spark_type`` without truncation, returning null for invalid values."""
    if spark_type == "string":
        return cell
    if spark_type == "boolean":
        pattern = "(?i)true|false"
    elif spark_type in ("float", "double"):
        pattern = NUMBER_PATTERN
    elif spark_type in ("tinyint", "smallint", "int", "bigint"):
        pattern = "[+-]?[0-9]++"
    else:
        raise ValueError(f"CSV cells cannot be read as {spark_type}")
    return when(is_full_match(cell, pattern), cell.try_cast(spark_type))
