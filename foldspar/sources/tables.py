"""Batch and streaming readers for Parquet and CSV tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, left, lit, posexplode, regexp_count, when

from foldspar import storage
from foldspar.functions.cells import parse_cell
from foldspar.functions.columns import quoted
from foldspar.sources.csv_records import read_records

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Missing-value markers used by spreadsheets and statistics tools.
NULL_VALUES = ("NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "None", "NaN", "nan")

# Maximum number of characters of a cell to show in reports and messages.
_EXCERPT_LENGTH = 200


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def is_csv(location: str) -> bool:
    return location.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def read_csv(
    spark: SparkSession,
    location: str,
    null_values: Sequence[str] = NULL_VALUES,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV table as string columns, converting empty cells and ``null_values`` to null.

    ``multiline`` specifies whether quoted cells contain line breaks. If unset, it is detected by
    scanning for a line with unbalanced quotes. A multiline file that is compressed or has stray
    quotes is read by a single task.
    """
    if multiline is None:
        quote_count = regexp_count("value", lit('"'))
        multiline = not spark.read.text(location).filter(quote_count % 2 == 1).isEmpty()
    df = spark.read.csv(location, multiLine=multiline, **CSV_OPTIONS)
    if multiline and (records := read_records(spark, location)) is not None:
        df = records.select(
            *(get("cells", i).alias(name) for i, name in enumerate(df.columns))
        )
    columns = ((name, F.col(quoted(name))) for name in df.columns)
    return df.withColumns(
        {name: when(~col.isin(*null_values), col) for name, col in columns}
    )


@dataclass(frozen=True)
class CsvTable:
    """A table of string columns (``texts``) with column types inferred from one full scan.

    ``number_types`` maps each column whose non-null values are all numeric to its type, in header
    order. ``misfits`` maps each remaining column to an example of a non-numeric value.
    """

    texts: DataFrame
    number_types: dict[str, str]
    misfits: dict[str, str]

    @classmethod
    def infer(cls, df: DataFrame) -> CsvTable:
        names, cell = df.columns, F.col("cell")
        cells = posexplode(array(*map(quoted, names)).cast("array<string>")).alias(
            "at", "cell"
        )
        example = F.min(
            when(parse_cell(cell, "double").isNull(), left(cell, lit(_EXCERPT_LENGTH)))
        )
        non_integers = df.select(cells).filter(
            cell.isNotNull() & parse_cell(cell, "bigint").isNull()
        )
        examples = {
            names[i]: value
            for i, value in sorted(non_integers.groupBy("at").agg(example).collect())
        }
        non_numeric = {
            name: value for name, value in examples.items() if value is not None
        }
        dtypes = {
            name: "double" if name in examples else "bigint"
            for name in names
            if name not in non_numeric
        }
        return cls(df, dtypes, non_numeric)

    def typed(self, as_text: Collection[str] = ()) -> DataFrame:
        """Cast numeric columns to their inferred types, except those listed in ``as_text``."""
        dtypes = (
            (name, dtype)
            for name, dtype in self.number_types.items()
            if name not in as_text
        )
        return self.texts.withColumns(
            {name: F.col(quoted(name)).cast(dtype) for name, dtype in dtypes}
        )


def stream_table(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``location`` using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_file(spark, location):
        # The file source only accepts folders and globs, so convert a single file path to a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.parquet(location)
