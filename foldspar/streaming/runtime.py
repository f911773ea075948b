"""Shared streaming utilities: query execution, deduplication and upserts into a keyed table.

Each job stores its checkpoint and output in one folder. By default it processes all available
input and returns; when restarted on the same folder, it resumes from the checkpoint.
No job uses a watermark, because late rows must not be dropped. State therefore never expires,
and it is kept off-heap in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, shiftright
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from foldspar import storage
from foldspar.operators.joins import union_all
from foldspar.session import STATE_STORE_DEFAULTS, ship_package

SNAPSHOT_INTERVAL = 16
_THINNING_BYTES = 32 * 2**20
_BLOCK_BITS = 16


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None = None
) -> None:
    """Process all available input or, given a trigger interval (``1 minute``), run until stopped."""
    for name, value in STATE_STORE_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    updates: DataFrame, keys: Sequence[str], folder: str, every: str | None = None
) -> DataFrame:
    """Upsert a stream's changed rows into the job's table, and return that table."""
    table = KeyedTable(updates.sparkSession, f"{folder}/table", keys, updates.schema)
    writer = updates.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_stream(updates.sparkSession, writer, folder, every)
    return table.read()


def deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each partition.

    Spark's stateful deduplication shuffles its input without partial aggregation, so without this
    step a heavily duplicated row would overload the task that handles its key.
    """
    ship_package(stream.sparkSession)
    return stream.mapInArrow(_deduplicate_batches, stream.schema)


def deduplicate_line_stream(
    lines: DataFrame, file: str, line: str = "line_no"
) -> DataFrame:
    """Deduplicate by file and line number, however late a line or its duplicates arrive.

    The state tracks seen lines with one bit each, in a bitmap per block of 65,536 line numbers.
    """
    columns = lines.columns

    def filter_unseen_lines(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmap = state.get[0] if state.exists else bytes(2**_BLOCK_BITS // 8)
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
        for pdf in batches:
            offsets, first_idx = np.unique(
                pdf[line].to_numpy() % len(seen), return_index=True
            )
            yield pdf.iloc[first_idx[seen[offsets] == 0]][columns]
            seen[offsets] = 1
        state.update((np.packbits(seen).tobytes(),))

    blocks = deduplicate_within_partitions(lines).withColumn(
        "block", shiftright(line, _BLOCK_BITS)
    )
    return blocks.groupBy(file, "block").applyInPandasWithState(
        filter_unseen_lines,
        lines.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


class MicroBatchStore:
    """Stores one Parquet folder per micro-batch. A replayed batch overwrites its own folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def write(self, frame: DataFrame, batch: int) -> None:
        frame.write.parquet(self._folder(batch), mode="overwrite")
        storage.write_bytes(self._spark, self._marker(batch), b"")

    def read(self, *batches: int) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        reader = self._spark.read.option("basePath", self._location)
        return reader.parquet(*map(self._folder, batches))

    def finished(self, after: int = -1) -> list[int]:
        """Return the IDs of fully written batches in ascending order."""
        return [
            batch
            for batch in self._begun()
            if batch > after and self._is_finished(batch)
        ]

    def latest(self, before: float = float("inf")) -> int | None:
        earlier_batches = (batch for batch in reversed(self._begun()) if batch < before)
        return next(filter(self._is_finished, earlier_batches), None)

    def _begun(self) -> list[int]:
        names = storage.list_child_names(self._spark, self._location)
        return sorted(
            int(name.split("=")[1]) for name in names if name.startswith("batch=")
        )

    def _is_finished(self, batch: int) -> bool:
        return storage.exists(self._spark, self._marker(batch))

    def _folder(self, batch: int) -> str:
        return f"{self._location}/batch={batch}"

    def _marker(self, batch: int) -> str:
        return f"{self._folder(batch)}/_FINISHED"


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows, so its cost scales with batch size, not table size.
    A read returns the latest row per key from the last snapshot and subsequent changes. Folders
    older than that snapshot are never read again and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        schema: StructType,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._schema = schema
        self._changes = MicroBatchStore(spark, f"{location}/changes")
        self._snapshots = MicroBatchStore(spark, f"{location}/snapshots")

    def upsert(self, updates: DataFrame, batch: int) -> None:
        self._changes.write(updates, batch)
        if (batch + 1) % SNAPSHOT_INTERVAL == 0 and self._snapshots.latest() != batch:
            self._snapshots.write(self.read(), batch)

    def read(self) -> DataFrame:
        snapshot_id = self._snapshots.latest()
        change_ids = self._changes.finished(
            after=-1 if snapshot_id is None else snapshot_id
        )
        dfs = [] if snapshot_id is None else [self._snapshots.read(snapshot_id)]
        num_versions = len(dfs) + len(change_ids)
        if num_versions == 0:
            return self._spark.createDataFrame([], self._schema)
        df = union_all(dfs + [self._changes.read(*change_ids)] if change_ids else dfs)
        if num_versions > 1:
            value_cols = [name for name in self._schema.names if name not in self._keys]
            df = df.groupBy(*self._keys).agg(
                *(max_by(c, "batch").alias(c) for c in value_cols)
            )
        return df.select(*self._schema.names)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def deduplicate(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        return (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([])
            .to_batches()
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _THINNING_BYTES:
            yield from deduplicate(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from deduplicate(buffer)
