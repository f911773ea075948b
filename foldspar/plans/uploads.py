"""Ingest a folder of uploaded CSV files into a storage prefix and typed tables.

Every job rebuilds its full output from the source files and overwrites the previous run's output.
Jobs are therefore idempotent and safe to retry after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from foldspar.functions import file_names
from foldspar.operators import column_types, csv_files
from foldspar.operators.load_plan import mark_retained_files, plan_uploads
from foldspar.settings import UploadSettings
from foldspar.sources import text_files
from foldspar.sources.datasets import Dataset
from foldspar.sources.outputs import create_overwrite_writer
from foldspar.storage import materialize


def plan_folder(spark: SparkSession, settings: UploadSettings) -> DataFrame:
    """Dry-run ``load_folder``: return the load plan for each non-empty file without writing."""
    if settings.lines_table:
        lines = text_files.deduplicate_lines(spark.read.parquet(settings.lines_table))
    else:
        lines = text_files.read_lines(spark, settings.upload_folder)
    return plan_uploads(lines, settings.upload_folder)


def list_upload_files(spark: SparkSession, settings: UploadSettings) -> DataFrame:
    """Return ``file_path`` and ``modified_at`` for the upload folder's top-level CSV files."""
    if settings.lines_table:
        lines = spark.read.parquet(settings.lines_table)
        files = lines.groupBy("file_path").agg(
            F.max("modified_at").alias("modified_at")
        )
    else:
        files = text_files.list_files(spark, settings.upload_folder)
    return files.filter(file_names.is_listed(col("file_path"), settings.upload_folder))


def read_upload_lines(spark: SparkSession, settings: UploadSettings) -> DataFrame:
    """Read the lines of the upload folder's top-level CSV files."""
    if not settings.lines_table:
        return text_files.read_lines(
            spark, settings.upload_folder, list_upload_files(spark, settings)
        )
    lines = text_files.deduplicate_lines(spark.read.parquet(settings.lines_table))
    return lines.filter(file_names.is_listed(col("file_path"), settings.upload_folder))


def copy_folder(spark: SparkSession, settings: UploadSettings) -> DataFrame:
    """Copy the uploaded CSV files to the storage prefix, and list the objects stored there."""
    prefix = settings.require("storage_prefix").rstrip("/")
    _copy_files(spark, settings, prefix)
    object_name = concat(lit(prefix.rsplit("/", 1)[-1] + "/"), "file_name")
    return text_files.list_stored_objects(spark, prefix).select(
        object_name.alias("object_name"),
        concat(lit(settings.upload_folder.rstrip("/") + "/"), "file_name").alias(
            "source_path"
        ),
        "size_bytes",
        "line_count",
        to_json(
            struct(object_name.alias("name"), col("size_bytes").alias("size"))
        ).alias("listing"),
    )


def load_folder(spark: SparkSession, settings: UploadSettings) -> DataFrame:
    """Copy the uploaded CSV files to the storage prefix, then load the stored training files.

    Overwrites and appends are resolved up front from file names and modification times, so
    superseded files are never parsed and each table is written once. A table's earliest retained
    file defines its schema: a column is numeric if its first value in that file is all digits.
    Returns one row per column.
    """
    prefix = settings.require("storage_prefix")
    dataset = Dataset(spark, settings.require("dataset"))
    path = col("file_path")
    training_files = (
        _copy_files(spark, settings, prefix)
        .filter(file_names.is_training_file(path))
        .select(
            "file_path",
            "modified_at",
            file_names.target_table(path).alias("table_name"),
        )
    )
    retained_files = materialize(mark_retained_files(training_files).filter("survives"))
    part_files = text_files.list_part_files(spark, prefix, settings.upload_folder)
    stored_lines = text_files.read_lines(
        spark, prefix, part_files.join(retained_files, "file_path", "left_semi")
    )

    file_metadata = materialize(
        _build_file_metadata(retained_files, csv_files.find_headers(stored_lines))
    )
    column_count_error = when(size("cells") != col("table_width"), "table_width")
    lines = csv_files.parse_lines(
        stored_lines, file_metadata, ["table_name", "table_width", "leads"]
    )
    lines = lines.withColumn("problem", coalesce("problem", column_count_error)).drop(
        "table_width"
    )
    return dataset.replace_tables(
        lines.drop("leads"), _table_columns(file_metadata, lines)
    )


def load_each_file(spark: SparkSession, settings: UploadSettings) -> DataFrame:
    """Load each uploaded CSV file into a table named after it, inferring types from all rows."""
    dataset = Dataset(spark, settings.require("dataset"))
    parsed_files = csv_files.parse_files(read_upload_lines(spark, settings))
    table_name = file_names.csv_stem(col("file_path"))
    columns_df = column_types.infer_from_all_rows(parsed_files).withColumn(
        "table_name", table_name
    )
    return dataset.replace_tables(
        parsed_files.lines.withColumn("table_name", table_name),
        columns_df.drop("file_path", "cells"),
    )


def load_by_name(lines: DataFrame, schema: str, quarantine_path: str) -> DataFrame:
    """Return valid lines cast to ``schema`` by header name, and quarantine malformed lines."""
    parsed_files = csv_files.parse_files(lines)
    create_overwrite_writer(parsed_files.rejected, quarantine_path).parquet(
        quarantine_path
    )
    return csv_files.cast_by_name(parsed_files, schema)


def load_declared(
    lines: DataFrame, schema: str, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write lines that conform to ``schema`` to ``table_path`` and the rest to ``quarantine_path``.

    Returns both tables, read back from storage.
    """
    parsed_df = csv_files.cast_by_position(
        csv_files.parse_files(lines), schema
    ).persist()
    valid_df = parsed_df.filter(col("problem").isNull()).drop("content", "problem")
    rejected_df = parsed_df.filter(col("problem").isNotNull()).select(
        *csv_files.REJECTED_COLUMNS
    )
    try:
        create_overwrite_writer(valid_df, table_path).parquet(table_path)
        create_overwrite_writer(rejected_df, quarantine_path).parquet(quarantine_path)
    finally:
        parsed_df.unpersist()
    spark = lines.sparkSession
    return spark.read.parquet(table_path), spark.read.parquet(quarantine_path)


def _copy_files(
    spark: SparkSession, settings: UploadSettings, prefix: str
) -> DataFrame:
    """Copy the uploaded CSV files to ``prefix`` and return the source file listing."""
    files = list_upload_files(spark, settings)
    if settings.lines_table:
        text_files.store_lines(read_upload_lines(spark, settings), prefix)
    else:
        text_files.store_files(files, settings.upload_folder, prefix)
    return files


def _build_file_metadata(retained_files: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the per-file metadata needed for parsing: header, target table and its column count.

    ``leads`` flags each table's earliest file, which defines the schema.
    """
    files = retained_files.join(headers, "file_path", "left")
    column_count = size(coalesce("header", array())).alias("width")
    earliest_file = F.min(struct("modified_at", "file_path", column_count)).alias(
        "leader"
    )
    metadata_cols = {
        "table_width": col("leader.width"),
        "leads": expr("file_path = leader.file_path"),
    }
    schema_files = materialize(files.groupBy("table_name").agg(earliest_file))
    return (
        files.join(schema_files, "table_name").withColumns(metadata_cols).drop("leader")
    )


def _table_columns(file_metadata: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each table's column names and types from its earliest file.

    ``line_no`` is set to null for other files so that their lines cannot be chosen as the first row.
    """
    valid_lines = lines.filter(col("problem").isNull()).withColumn(
        "line_no", when(col("leads"), col("line_no"))
    )
    column_type = column_types.promoted_type(col("starts_with_digits"))
    return (
        file_metadata.filter("leads")
        .select("table_name", posexplode("header").alias("at", "column_name"))
        .withColumn("ordinal", col("at") + 1)
        .join(
            column_types.count_cell_types(valid_lines, "table_name"),
            ["table_name", "ordinal"],
            "left",
        )
        .select(
            "table_name", "ordinal", "column_name", column_type.alias("column_type")
        )
    )
