"""Join blocks of feature columns by row position, for files that have no id column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldspar.functions.cells import parse_cell
from foldspar.functions.columns import quoted
from foldspar.operators import csv_files
from foldspar.operators.joins import split_by_source, union_train_test
from foldspar.operators.ordering import add_row_numbers
from foldspar.session import run_concurrently
from foldspar.sources.outputs import create_overwrite_writer
from foldspar.storage import materialize


@dataclass(frozen=True)
class FeatureBlock:
    """A named group of numeric ``columns`` to parse from the numbered ``lines`` of CSV files."""

    name: str
    lines: DataFrame
    columns: Sequence[str]

    @property
    def attached_names(self) -> list[str]:
        return [f"{self.name}_{column}" for column in self.columns]

    def numbered(self) -> DataFrame:
        """Parse each data line and assign a ``row_no``, ordered by file path and line number.

        Non-numeric values become null. Malformed lines are kept so that later rows do not shift.
        """
        lines = csv_files.select_cells_by_name(
            csv_files.parse_files(self.lines), self.columns
        )
        feature_cols = [
            parse_cell(col("cells")[index], "double").alias(name)
            for index, name in enumerate(self.attached_names)
        ]
        sort_cols = ["file_path", "line_no"]
        return add_row_numbers(lines.select(*sort_cols, *feature_cols), sort_cols).drop(
            *sort_cols
        )


def write_with_blocks(
    train: DataFrame,
    test: DataFrame,
    key: str,
    label: str,
    blocks: Sequence[FeatureBlock],
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Join the feature blocks to ``train`` and ``test``, write both to ``folder`` and return them.

    Training rows are numbered first, then test rows, each ordered by ``key``, which must be unique
    within its table. Only row numbers present in every block are kept. Numbering uses only the key
    columns, so the wide rows are never sorted and are joined only once.
    """
    spark = train.sparkSession
    combined_df = union_train_test(train, test)
    keys_df = combined_df.select("source", quoted(key))
    matched_df = add_row_numbers(keys_df, [col("source") == "test", quoted(key)])
    for block_df in run_concurrently(spark, FeatureBlock.numbered, blocks):
        matched_df = matched_df.join(block_df, "row_no")
    enriched_df = combined_df.join(materialize(matched_df), ["source", key])

    locations = f"{folder}/train", f"{folder}/test"
    for df, location in zip(split_by_source(enriched_df, label), locations):
        create_overwrite_writer(df, location).parquet(location)
    return tuple(map(spark.read.parquet, locations))
