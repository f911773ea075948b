"""Helpers for column names and multi-column expressions.

Expressions over hundreds of columns are built as a single SQL string, which is much faster than
one JVM call per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# Maps Spark types to warehouse type names; all other types map to STRING.
_WAREHOUSE_TYPES = (
    (IntegralType, "INTEGER"),
    ((FloatType, DoubleType), "FLOAT"),
    (BooleanType, "BOOLEAN"),
    ((TimestampType, TimestampNTZType), "TIMESTAMP"),
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Return a SQL expression for a double, with no loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def numeric_columns(df: DataFrame, without: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding those in ``without``."""
    excluded = set(without)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def value_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, preserving nulls."""
    return expr(
        f"array({', '.join(f'CAST({quoted(name)} AS DOUBLE)' for name in columns)})"
    )


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, replacing null and NaN with 0."""
    exprs = (
        f"coalesce(nanvl(CAST({quoted(name)} AS DOUBLE), 0D), 0D)" for name in columns
    )
    return expr(f"array({', '.join(exprs)})")


def to_warehouse_type(data_type: DataType) -> str:
    for spark_type, name in _WAREHOUSE_TYPES:
        if isinstance(data_type, spark_type):
            return name
    return "STRING"


def make_unique_names(
    raw_names: Iterable[str | None], taken: Iterable[str] = ()
) -> list[str]:
    """Return non-empty, case-insensitively unique column names that are not in ``taken``."""
    seen = {name.lower() for name in taken}
    names = []
    for ordinal, raw_name in enumerate(raw_names, 1):
        name = base_name = raw_name or f"column_{ordinal}"
        suffix = 1
        while name.lower() in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        seen.add(name.lower())
        names.append(name)
    return names
