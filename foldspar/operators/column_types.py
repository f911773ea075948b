"""Three strategies for inferring warehouse types from the string columns of CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, posexplode, row_number, when

from foldspar.functions.cells import is_digits, parse_cell
from foldspar.operators.csv_files import CsvFiles

_COLUMN_KEY = ["file_path", "ordinal"]
_COUNT_COLUMNS = ["cells", "filled", "integers", "numbers", "truth_words"]


def count_cell_types(lines: DataFrame, group_col: str = "file_path") -> DataFrame:
    """Count the ``cells`` that parse as each type, per group and ``ordinal``."""
    cell = col("cell")
    cells_df = lines.select(
        group_col, "line_no", posexplode("cells").alias("at", "cell")
    ).withColumns({"ordinal": col("at") + 1, "number": parse_cell(cell, "double")})
    return cells_df.groupBy(group_col, "ordinal").agg(
        count("*").alias("cells"),
        count(cell).alias("filled"),
        count(parse_cell(cell, "bigint")).alias("integers"),
        count("number").alias("numbers"),
        count(parse_cell(cell, "boolean")).alias("truth_words"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        min_by(is_digits(cell), "line_no").alias("starts_with_digits"),
    )


def infer_from_all_rows(files: CsvFiles) -> DataFrame:
    """Return each column's ``cells`` count and the narrowest ``column_type`` that fits them all."""
    return _count_cell_types_per_column(files, files.sound).select(
        *_COLUMN_KEY, "column_name", _narrowest_type().alias("column_type"), "cells"
    )


def infer_from_first_rows(files: CsvFiles, sample_size: int = 10) -> DataFrame:
    """Infer types from each file's first valid lines and count the cells that would fail to cast.

    Spark applies the rank limit in every task before the shuffle, so ranking stays cheap for
    large files.
    """
    rank = row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    sample_df = files.sound.withColumn("rank", rank).filter(col("rank") <= sample_size)
    inferred = count_cell_types(sample_df).select(
        *_COLUMN_KEY, _narrowest_type().alias("column_type")
    )
    column_type = col("column_type")
    valid_count = (
        when(column_type == "INTEGER", col("integers"))
        .when(column_type == "FLOAT", col("numbers"))
        .when(column_type == "BOOLEAN", col("truth_words"))
        .otherwise(col("filled"))
    )
    return (
        _count_cell_types_per_column(files, files.sound)
        .join(inferred, _COLUMN_KEY, "left")
        .fillna("STRING", ["column_type"])
        .select(
            *_COLUMN_KEY,
            "column_name",
            column_type,
            (col("filled") - valid_count).alias("misfit_count"),
        )
    )


def promote_digit_columns(files: CsvFiles) -> DataFrame:
    """Infer a numeric type for each column whose first cell is all digits, and report data loss.

    ``coerced_count`` is the number of cells that the promotion coerces to null.
    """
    is_promoted = col("starts_with_digits")
    valid_count = when(is_promoted, col("numbers")).otherwise(col("filled"))
    return _count_cell_types_per_column(files, files.sound).select(
        *_COLUMN_KEY,
        "column_name",
        promoted_type(is_promoted).alias("column_type"),
        (col("filled") - valid_count).alias("coerced_count"),
        (col("cells") - valid_count).alias("null_count"),
        *(
            when(is_promoted, col(name)).alias(name)
            for name in ("min_value", "max_value")
        ),
    )


def promoted_type(is_promoted: Column) -> Column:
    """Choose a type from cell counts: INTEGER (all integers) or FLOAT if promoted, else STRING."""
    numeric_type = when(col("integers") == col("cells"), "INTEGER").otherwise("FLOAT")
    return when(is_promoted, numeric_type).otherwise("STRING")


def _narrowest_type() -> Column:
    return (
        when(col("cells") == 0, "STRING")
        .when(col("integers") == col("cells"), "INTEGER")
        .when(col("numbers") == col("filled"), "FLOAT")
        .when(col("truth_words") == col("cells"), "BOOLEAN")
        .otherwise("STRING")
    )


def _count_cell_types_per_column(files: CsvFiles, lines: DataFrame) -> DataFrame:
    """Return cell type counts for every header column, including files with no valid lines."""
    return files.columns.join(count_cell_types(lines), _COLUMN_KEY, "left").fillna(
        0, _COUNT_COLUMNS
    )
