"""Dataset storage: a directory of typed Parquet tables, plus the last load's rejected lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sha1,
    sort_array,
    struct,
    to_json,
    when,
)

from foldspar import storage
from foldspar.functions.cells import parse_cell
from foldspar.functions.columns import make_unique_names
from foldspar.operators.csv_files import REJECTED_COLUMNS
from foldspar.operators.joins import join_lookup
from foldspar.session import run_concurrently
from foldspar.sources.outputs import partition_path, create_overwrite_writer
from foldspar.sources.raw_files import FileStore

# Maps warehouse type names to Spark types.
SPARK_TYPES = {
    "INTEGER": "bigint",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
}

_REJECTED_LAYOUT = "rejected"
_PART_FILE_SCHEMA = "table_name string, path string"
_COLUMN_STATS_SCHEMA = (
    "table_name string, ordinal int, row_count long, filled_count long, total double"
)


def table_partition_path(base_path: str, table: str) -> str:
    """Return the table's directory in an output partitioned by ``table_name``."""
    return partition_path(base_path, "table_name", table)


@dataclass(frozen=True)
class TableSchema:
    """Column names and Spark types shared by one or more tables."""

    key: str
    columns: dict[str, str]

    @classmethod
    def all_of(cls, tables_df: DataFrame, reserved: Sequence[str]) -> list[TableSchema]:
        """Collect distinct schemas from ``get_table_schemas``, avoiding ``reserved`` column names."""
        schemas = []
        for key, columns in tables_df.select("layout", "columns").distinct().collect():
            names = make_unique_names(
                (column.column_name for column in columns), reserved
            )
            data_types = (SPARK_TYPES[column.column_type] for column in columns)
            schemas.append(cls(key, dict(zip(names, data_types))))
        return schemas

    def values(self) -> list[Column]:
        """Return expressions that parse the ``cells`` string array into typed columns."""
        return [
            parse_cell(col("cells")[index], data_type).alias(name)
            for index, (name, data_type) in enumerate(self.columns.items())
        ]


def get_table_schemas(columns_df: DataFrame) -> DataFrame:
    """Return each ``table_name`` with its ordered ``columns`` and their hash as ``layout``."""
    column_struct = struct("ordinal", "column_name", "column_type")
    return storage.materialize(
        columns_df.groupBy("table_name")
        .agg(sort_array(collect_list(column_struct)).alias("columns"))
        .withColumn("layout", sha1(to_json("columns")))
    )


def sum_numeric_column(column: pa.Array) -> float | None:
    """Sum an Arrow column, returning ``None`` if it is non-numeric, empty or all null."""
    is_numeric = column.type in (pa.int64(), pa.float64())
    return pc.sum(column.cast(pa.float64(), safe=False)).as_py() if is_numeric else None


class Dataset:
    """Provides access to the dataset at a path, creating it if needed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.tables_folder = f"{path.rstrip('/')}/tables"
        self._rejected = f"{path.rstrip('/')}/rejected"
        storage.make_folder(spark, self.tables_folder)

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(table_partition_path(self.tables_folder, name))

    def rejected(self) -> DataFrame:
        return self._spark.read.parquet(self._rejected)

    def set_aside(self, lines_df: DataFrame) -> None:
        """Quarantine invalid lines with their ``table_name``, overwriting the previous load's."""
        rejected_df = lines_df.select("table_name", *REJECTED_COLUMNS)
        create_overwrite_writer(rejected_df, self._rejected).parquet(self._rejected)

    def replace_tables(self, lines_df: DataFrame, columns_df: DataFrame) -> DataFrame:
        """Overwrite tables with parsed CSV lines and return column statistics of the written data.

        ``lines_df`` must include ``table_name``; lines with a ``problem`` are quarantined.
        ``columns_df`` provides ``table_name``, ``ordinal``, ``column_name`` and ``column_type``,
        and is returned with each column's ``row_count``, ``filled_count`` and numeric ``total``.

        A single job writes all tables that share a schema. Lines are first staged in one partition
        per schema, so each job reads only its own. Only schemas are collected to the driver, never
        table names.
        """
        columns_df = storage.materialize(columns_df)
        tables_df = get_table_schemas(columns_df)
        with storage.staging_folder(self._spark) as staging_dir:
            staged_df = self._stage(lines_df, tables_df, f"{staging_dir}/lines")
            self.set_aside(staged_df.filter(col("layout") == _REJECTED_LAYOUT))
            loaded_df = staged_df.filter(col("layout") != _REJECTED_LAYOUT).select(
                "table_name"
            )
            empty_tables_df = tables_df.drop("columns").join(
                loaded_df.distinct(), "table_name", "left_anti"
            )
            empty_tables_df = storage.materialize(empty_tables_df)
            output_df = staged_df.unionByName(empty_tables_df, allowMissingColumns=True)
            schemas = TableSchema.all_of(tables_df, reserved=["table_name"])
            run_concurrently(
                self._spark, lambda schema: self._write(output_df, schema), schemas
            )

        store = FileStore(self._spark, self.tables_folder)
        store.do(
            store.dealt(empty_tables_df, "table_name"),
            partial(_remove_placeholder_row, store.root),
        )
        files_df = store.each(
            tables_df.select("table_name"),
            partial(_list_part_files, store.root),
            _PART_FILE_SCHEMA,
        )
        stats_df = store.each(
            store.dealt(files_df, "path"), _compute_column_stats, _COLUMN_STATS_SCHEMA
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("row_count", "filled_count", "total")
        )
        join_keys = ["table_name", "ordinal"]
        result_df = storage.materialize(
            columns_df.join(
                stats_df.groupBy(*join_keys).agg(*sum_exprs), join_keys, "left"
            )
        )
        return result_df.fillna(0, ["row_count", "filled_count"])

    def _stage(
        self, lines_df: DataFrame, tables_df: DataFrame, staging_dir: str
    ) -> DataFrame:
        is_valid = col("problem").isNull()
        routed_df = join_lookup(
            lines_df, tables_df.select("table_name", "layout"), ["table_name"], "left"
        )
        routed_df = routed_df.withColumns(
            {
                "layout": when(is_valid, col("layout")).otherwise(_REJECTED_LAYOUT),
                "content": when(~is_valid, col("content")),
            }
        )
        routed_df.write.partitionBy("layout").parquet(staging_dir)
        return self._spark.read.schema(routed_df.schema).parquet(staging_dir)

    def _write(self, staged_df: DataFrame, schema: TableSchema) -> None:
        (
            staged_df.filter(col("layout") == schema.key)
            .select(*schema.values(), "table_name")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.tables_folder, mode="overwrite", partitionBy="table_name")
        )


def _list_part_files(root: str, files: FileSystem, table: dict) -> list[list[str]]:
    file_infos = files.get_file_info(
        FileSelector(table_partition_path(root, table["table_name"]))
    )
    paths = [info.path for info in file_infos if info.base_name.startswith("part-")]
    return [[table["table_name"]] * len(paths), paths]


def _remove_placeholder_row(root: str, files: FileSystem, table: dict) -> None:
    """Remove the placeholder row that forced Spark to overwrite an empty table's partition."""
    (path,) = _list_part_files(root, files, table)[1]
    pq.write_table(
        pq.read_schema(path, filesystem=files).empty_table(), path, filesystem=files
    )
    parent_dir, file_name = path.rsplit("/", 1)
    if files.get_file_info(checksum_path := f"{parent_dir}/.{file_name}.crc").is_file:
        # Hadoop treats an empty checksum file as missing.
        files.open_output_stream(checksum_path).close()


def _compute_column_stats(files: FileSystem, piece: dict) -> Iterable[tuple]:
    stats = []
    with pq.ParquetFile(piece["path"], filesystem=files) as file:
        for batch in file.iter_batches(use_threads=False):
            for ordinal, column in enumerate(batch.columns, 1):
                counts = len(column), len(column) - column.null_count
                stats.append(
                    (piece["table_name"], ordinal, *counts, sum_numeric_column(column))
                )
    return zip(*stats)
