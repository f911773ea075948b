"""Resumable, chunked loading of each CSV file in a directory into a typed table.

Each chunk is staged under the storage prefix as a CSV file with a header, then appended to its
table. Staged files and tables start with a ``line_no`` column, the row's position in its source
file. Reruns stage and append only missing chunks, so source files must not change between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
    split,
)

from foldspar import storage
from foldspar.functions.cells import join_cells, split_cells
from foldspar.functions.file_names import csv_stem
from foldspar.operators import column_types, csv_files
from foldspar.operators.ordering import add_row_numbers
from foldspar.plans.uploads import read_upload_lines
from foldspar.session import run_concurrently
from foldspar.settings import ChunkSettings, SettingsError
from foldspar.sources.chunk_folders import CHUNK_KEYS, ChunkStore
from foldspar.sources.datasets import Dataset, TableSchema, get_table_schemas
from foldspar.sources.outputs import by_partition

_HEADER_PREFIX = "line_no,"


def load_folder_in_chunks(spark: SparkSession, settings: ChunkSettings) -> DataFrame:
    """Load each ``NAME.csv`` into the table ``NAME``, inferring its schema from all rows.

    Malformed lines are quarantined, and a file with no valid lines produces no table. Returns
    statistics read back from the loaded data, with one row per table, chunk and column.
    """
    dataset = Dataset(spark, settings.require("dataset"))
    staging_store = ChunkStore(spark, settings.require("storage_prefix"))
    target_store = ChunkStore(spark, dataset.tables_folder)
    for path in (staging_store.folder, target_store.folder):
        _enforce_chunk_size(spark, path, settings.chunk_rows)

    parsed = csv_files.parse_files(read_upload_lines(spark, settings))
    table_name = csv_stem(col("file_path"))
    dataset.set_aside(parsed.rejected.withColumn("table_name", table_name))
    columns_df = column_types.infer_from_all_rows(parsed).withColumn(
        "table_name", table_name
    )
    columns_df = storage.materialize(columns_df.filter(col("cells") > 0))
    schemas_df = get_table_schemas(columns_df)
    chunks_df = _plan_chunks(
        parsed.headers, columns_df, schemas_df, settings.chunk_rows
    )

    if not (unstaged_df := staging_store.missing(chunks_df)).isEmpty():
        lines_df = parsed.sound.select(
            table_name.alias("table_name"), "line_no", "content"
        )
        _write_chunks(lines_df, unstaged_df, settings.chunk_rows, staging_store.folder)
    pending_df = target_store.missing(chunks_df)

    def append_chunks(schema: TableSchema) -> None:
        lines_df = staging_store.lines(pending_df.filter(col("layout") == schema.key))
        by_partition(_parse_chunk_lines(lines_df, schema), *CHUNK_KEYS).parquet(
            target_store.folder
        )

    pending_schemas = TableSchema.all_of(
        schemas_df.join(pending_df, "table_name", "left_semi"), [*CHUNK_KEYS, "line_no"]
    )
    run_concurrently(spark, append_chunks, pending_schemas)

    stats_df = target_store.column_facts(chunks_df)
    metadata_cols = ["ordinal", "column_name", "column_type"]
    metric_cols = stats_df.drop(*CHUNK_KEYS, "ordinal").columns
    return stats_df.join(columns_df, ["table_name", "ordinal"]).select(
        *CHUNK_KEYS, *metadata_cols, *metric_cols
    )


def _enforce_chunk_size(spark: SparkSession, path: str, chunk_rows: int) -> None:
    """Record a directory's initial chunk size and reject changes, as mixed sizes would overlap."""
    marker_path = f"{path}/_chunk_rows"
    stored_size = (
        storage.read_bytes(spark, marker_path)
        if storage.exists(spark, marker_path)
        else b""
    )
    if not stored_size:
        storage.write_bytes(spark, marker_path, b"%d" % chunk_rows)
    elif int(stored_size) != chunk_rows:
        raise SettingsError(
            f"{path} holds chunks of {int(stored_size)} rows, not {chunk_rows}"
        )


def _plan_chunks(
    headers_df: DataFrame, columns_df: DataFrame, schemas_df: DataFrame, chunk_rows: int
) -> DataFrame:
    """Return one row per expected chunk, with its table's ``layout`` and ``header``."""
    num_chunks = expr(f"(cells - 1) DIV {chunk_rows} + 1")
    chunk_no = explode(sequence(lit(1), num_chunks)).alias("chunk_no")
    files_df = (
        columns_df.filter("ordinal = 1")
        .join(headers_df, "file_path")
        .join(schemas_df, "table_name")
    )
    return storage.materialize(
        files_df.select("table_name", chunk_no, "layout", "header")
    )


def _write_chunks(
    lines_df: DataFrame, chunks_df: DataFrame, chunk_rows: int, prefix: str
) -> None:
    """Stage the given chunks for all schemas in one job. Headers (null ``line_no``) sort first."""
    rows_df = (
        add_row_numbers(lines_df, ["line_no"], within=["table_name"])
        .withColumn("chunk_no", expr(f"row_no DIV {chunk_rows} + 1"))
        .join(chunks_df, CHUNK_KEYS, "left_semi")
        .select(
            *CHUNK_KEYS, "line_no", concat_ws(",", "line_no", "content").alias("line")
        )
    )
    header = concat(lit(_HEADER_PREFIX), join_cells(col("header"))).alias("line")
    sorted_df = (
        rows_df.unionByName(
            chunks_df.select(*CHUNK_KEYS, header), allowMissingColumns=True
        )
        .repartition(*CHUNK_KEYS)
        .sortWithinPartitions(*CHUNK_KEYS, "line_no")
    )
    by_partition(sorted_df.drop("line_no"), *CHUNK_KEYS).text(
        prefix, compression="none", lineSep="\n"
    )


def _parse_chunk_lines(lines_df: DataFrame, schema: TableSchema) -> DataFrame:
    parts = split("line", ",", 2)
    # Use explode to split each line only once; a projection would be inlined into every column.
    cells = explode(array(split_cells(parts[1]))).alias("cells")
    return (
        lines_df.filter(~col("line").startswith(_HEADER_PREFIX))
        .select(*CHUNK_KEYS, parts[0].cast("long").alias("line_no"), cells)
        .select("line_no", *schema.values(), *CHUNK_KEYS)
    )
