"""Plan which uploaded files to load, their target tables, and which are later overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from foldspar.functions import file_names
from foldspar.operators.joins import join_lookup
from foldspar.operators.ordering import add_row_numbers


def mark_retained_files(files: DataFrame) -> DataFrame:
    """Add a ``survives`` flag to rows with ``file_path``, ``modified_at`` and ``table_name``.

    Files load in order of modification time, then path. A file is retained unless a later file
    overwrites its table. Files with no target table are never retained.
    """
    sort_key = struct("modified_at", "file_path")
    latest_overwrites = (
        files.filter(file_names.write_mode(col("file_path")) == "replace")
        .groupBy("table_name")
        .agg(F.max(sort_key).alias("_replaced"))
    )
    is_retained = coalesce(sort_key >= col("_replaced"), col("table_name").isNotNull())
    joined = join_lookup(files, latest_overwrites, ["table_name"], "left")
    return joined.select(*files.columns, is_retained.alias("survives"))


def plan_uploads(lines: DataFrame, folder: str) -> DataFrame:
    """Return the upload job's load plan, with one row per file under ``folder``."""
    path = col("file_path")
    is_loaded = col("is_loaded")
    files = (
        lines.groupBy("file_path")
        .agg(count("*").alias("line_count"), F.max("modified_at").alias("modified_at"))
        .withColumn("is_listed", file_names.is_listed(path, folder))
        .withColumn("is_loaded", col("is_listed") & file_names.is_training_file(path))
        .withColumn("table_name", when(is_loaded, file_names.target_table(path)))
        .withColumn("queue", coalesce("table_name", lit("")))
    )
    ordered = add_row_numbers(
        files, ["modified_at", "file_path"], ["queue"], "load_order", start=1
    )
    return mark_retained_files(ordered).select(
        "file_path",
        file_names.base_name(path).alias("file_name"),
        "line_count",
        "is_listed",
        "is_loaded",
        "table_name",
        when(is_loaded, file_names.write_mode(path)).alias("write_mode"),
        when(is_loaded, col("load_order")).alias("load_order"),
        "survives",
    )
