"""Writers for human-readable job outputs: CSV files and reports."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from foldspar import storage
from foldspar.sources.tables import CSV_OPTIONS

log = logging.getLogger(__name__)

# Name prefixes of the part files and markers that Spark writes to an output directory.
_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")
# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def partition_path(base_path: str, column: str, value: str) -> str:
    """Return the partition directory that Spark uses for the given column and value."""
    escaped_value = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", value
    )
    return f"{base_path}/{column}={escaped_value or '__HIVE_DEFAULT_PARTITION__'}"


def create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the path holds anything but Spark output."""
    names = storage.list_child_names(frame.sparkSession, path)
    if unexpected_names := [
        name for name in names if not name.startswith(_OUTPUT_PREFIXES)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is no earlier output"
        )
    return frame.write.mode("overwrite")


def by_partition(frame: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer that produces one file per task and partition.

    Unlike an append, it uses a unique staging directory, so it never commits files left behind by
    a killed write.
    """
    options = {"partitionOverwriteMode": "dynamic", "maxRecordsPerFile": 0}
    return frame.write.options(**options).mode("overwrite").partitionBy(*columns)


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite the output at a path with a directory of CSV part files, each with a header."""
    create_overwrite_writer(frame, path).csv(path, **CSV_OPTIONS)
    log.info("wrote %s", path)


def write_json(spark: SparkSession, path: str, content: object) -> None:
    text = json.dumps(content, indent=2, ensure_ascii=False, default=str)
    storage.write_bytes(spark, path, f"{text}\n".encode())


def write_tsv(spark: SparkSession, path: str, rows: Iterable[Sequence]) -> None:
    """Write a small tab-separated file from the driver."""
    text = "".join("\t".join(map(str, row)) + "\n" for row in rows)
    storage.write_bytes(spark, path, text.encode())


class Reports:
    """Writes a run's named reports to a directory as JSON."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder.rstrip("/")

    def note(self, name: str, content: object) -> None:
        """Write driver-side results to ``NAME.json`` and log them."""
        write_json(self._spark, f"{self.folder}/{name}.json", content)
        log.info("%s: %s", name, content)

    def table(self, name: str, frame: DataFrame) -> None:
        """Write a DataFrame of any size to the ``NAME`` directory as JSON Lines."""
        path = f"{self.folder}/{name}"
        create_overwrite_writer(frame, path).json(path, ignoreNullFields=False)
        log.info("%s: written to %s", name, self.folder)
