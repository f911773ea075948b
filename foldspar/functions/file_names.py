"""Column expressions that parse metadata from the names of uploaded files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

CSV_EXTENSION = ".csv"
TRAINING_FILE_MARKER = "train"


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def csv_stem(path: Column) -> Column:
    """Extract ``NAME`` from a path ending in ``NAME.csv``."""
    name = base_name(path)
    return left(name, length(name) - len(CSV_EXTENSION))


def is_listed(path: Column, folder: str) -> Column:
    """Return whether the path is a CSV file directly under ``folder`` (case-sensitive)."""
    prefix = folder.rstrip("/") + "/"
    relative_path = substr(path, lit(len(prefix) + 1))
    return (
        path.startswith(prefix)
        & path.endswith(CSV_EXTENSION)
        & ~relative_path.contains("/")
    )


def is_training_file(path: Column) -> Column:
    return csv_stem(path).contains(TRAINING_FILE_MARKER)


def is_table_part_file(path: Column, *tables: str) -> Column:
    """Return whether the file name matches ``TABLE-DIGITS.csv`` for any of the tables."""
    return target_table(path).isin(*tables) & (target_table(path) != csv_stem(path))


def target_table(path: Column) -> Column:
    """Return the target table name: the file stem without its trailing part number."""
    return regexp_replace(csv_stem(path), r"-[0-9]+\z", "")


def write_mode(path: Column) -> Column:
    """Return ``append`` for later parts (``-1`` .. ``-9`` but no ``-0``), else ``replace``."""
    stem = csv_stem(path)
    return when(stem.rlike("-[1-9]") & ~stem.contains("-0"), "append").otherwise(
        "replace"
    )
