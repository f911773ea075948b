"""Incrementally load training CSV files into tables from a stream of out-of-order lines.

New lines are appended to their target table. A table is rebuilt from the received lines only when
a batch invalidates its earlier results, because a file was replaced or its header arrived late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from foldspar import storage
from foldspar.functions import file_names
from foldspar.operators import csv_files
from foldspar.operators.load_plan import mark_retained_files
from foldspar.session import run_concurrently, create_local_dataframe
from foldspar.sources.datasets import table_partition_path
from foldspar.streaming.runtime import (
    MicroBatchStore,
    deduplicate_line_stream,
    run_stream,
)

_CATALOG_SCHEMA = (
    "file_path string, modified_at timestamp, first_line struct<line_no: bigint, content: string>, "
    "table_name string, survives boolean"
)
_STORED_LINE_SCHEMA = (
    "file_path string, line_no bigint, content string, cells array<string>, problem string, "
    "table_name string, status string, batch bigint"
)


class StreamedTables:
    """Tables maintained in ``folder`` by a streaming load, with cells stored as strings."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tables = f"{folder}/tables"
        self._received = MicroBatchStore(spark, f"{folder}/received")
        self._catalogs = MicroBatchStore(spark, f"{folder}/files")
        storage.make_folder(spark, self._tables)

    def follow(
        self, lines: DataFrame, upload_folder: str, every: str | None = None
    ) -> None:
        """Load the training files in ``upload_folder`` from a stream of their lines."""
        path = col("file_path")
        should_load = file_names.is_listed(
            path, upload_folder
        ) & file_names.is_training_file(path)
        new_lines = deduplicate_line_stream(lines.filter(should_load), "file_path")
        writer = new_lines.withColumn(
            "table_name", file_names.target_table(path)
        ).writeStream
        run_stream(
            self._spark, writer.foreachBatch(self.load_batch), self._folder, every
        )

    def rows(self) -> DataFrame:
        return (
            self._stored()
            .filter("status = 'loaded'")
            .drop("content", "problem", "status")
        )

    def rejected(self) -> DataFrame:
        return self._stored().filter("status = 'rejected'").drop("cells", "status")

    def file_counts(self) -> DataFrame:
        """Count the loaded and rejected lines stored in the tables for each retained file."""
        counts = (
            self._stored()
            .groupBy("file_path")
            .agg(
                count_if(col("status") == "loaded").alias("row_count"),
                count_if(col("status") == "rejected").alias("rejected_count"),
            )
        )
        files = self._catalog(self._catalogs.latest()).filter("survives")
        return (
            files.select("file_path", "table_name")
            .join(counts, "file_path", "left")
            .fillna(0)
        )

    def load_batch(self, lines: DataFrame, batch: int) -> None:
        """Load a micro-batch of new lines. Retrying a batch after a failure is idempotent."""
        self._received.write(lines.sortWithinPartitions("table_name"), batch)
        lines_to_load = self._received.read(batch)
        previous_catalog = self._catalog(self._catalogs.latest(before=batch))
        self._catalogs.write(_update_catalog(previous_catalog, lines_to_load), batch)
        catalog = self._catalog(batch)

        affected_tables = _find_affected_tables(
            previous_catalog, catalog, lines_to_load
        )
        tables_to_rebuild = [
            table.table_name for table in affected_tables if table.rebuild
        ]
        if tables_to_rebuild:
            history = self._received.read(
                *(b for b in self._received.finished() if b < batch)
            )
            lines_to_load = lines_to_load.unionByName(
                history.filter(col("table_name").isin(tables_to_rebuild))
            )

        is_valid = col("problem").isNull()
        headers = csv_files.parse_headers(catalog.filter("survives"))
        parsed_df = csv_files.parse_lines(lines_to_load, headers).withColumns(
            {
                "content": when(~is_valid, col("content")),
                "table_name": file_names.target_table(col("file_path")),
                "status": when(is_valid, "loaded").otherwise("rejected"),
                "batch": lit(batch),
            }
        )
        parsed_df.persist()
        try:
            run_concurrently(
                self._spark,
                lambda table: self._write(parsed_df, table),
                affected_tables,
            )
        finally:
            parsed_df.unpersist()

    def _write(self, parsed_df: DataFrame, table: Row) -> None:
        """Overwrite the whole table (static mode) or only this batch's partitions (dynamic)."""
        (
            parsed_df.filter(col("table_name") == table.table_name)
            .drop("table_name")
            .write.option(
                "partitionOverwriteMode", "static" if table.rebuild else "dynamic"
            )
            .partitionBy("status", "batch")
            .parquet(
                table_partition_path(self._tables, table.table_name), mode="overwrite"
            )
        )

    def _stored(self) -> DataFrame:
        return (
            self._spark.read.schema(_STORED_LINE_SCHEMA)
            .parquet(self._tables)
            .drop("batch")
        )

    def _catalog(self, batch: int | None) -> DataFrame:
        """Return the file catalog as of the end of ``batch``, with one row per file."""
        if batch is None:
            return create_local_dataframe(self._spark, [], _CATALOG_SCHEMA)
        return self._catalogs.read(batch).drop("batch")


def _update_catalog(before: DataFrame, new_lines: DataFrame) -> DataFrame:
    last_modified = F.max("modified_at").alias("modified_at")
    updates = new_lines.groupBy("file_path", "table_name").agg(
        last_modified, csv_files.first_line().alias("first_line")
    )
    return mark_retained_files(
        updates.unionByName(before.drop("survives"))
        .groupBy("file_path", "table_name")
        .agg(last_modified, F.min("first_line").alias("first_line"))
    )


def _find_affected_tables(
    before: DataFrame, after: DataFrame, new_lines: DataFrame
) -> list[Row]:
    """Return the tables with new lines, each flagged with whether it needs a rebuild."""
    header_line_no = when(col("survives"), col("first_line.line_no"))
    previous_headers = before.filter(col("first_line").isNotNull()).select(
        "file_path", lit(True).alias("judged"), header_line_no.alias("verdict")
    )
    is_invalidated = col("judged").isNotNull() & ~header_line_no.eqNullSafe(
        col("verdict")
    )
    return (
        after.join(previous_headers, "file_path", "left")
        .groupBy("table_name")
        .agg(bool_or(is_invalidated).alias("rebuild"))
        .join(new_lines.select("table_name").distinct(), "table_name")
        .collect()
    )
