"""SparkSession setup and runtime utilities."""

from __future__ import annotations

import io
import pickle
import sys
import threading
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldspar import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES = 256 * 2**20

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_DEFAULTS = {
    **STATE_STORE_DEFAULTS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training makes hundreds of short passes, each of which would wait on TCP acknowledgements.
    "spark.python.unix.domain.socket.enabled": "true",
}

_THREAD_SWITCH_INTERVAL = 0.0002
_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_option_lock = threading.Lock()
_option_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_options: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. Any other session also works."""
    builder = SparkSession.builder.appName("foldspar")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
                for module in package_dir.rglob("*.py"):
                    zip_file.write(module, module.relative_to(package_dir.parent))
            zip_path = storage.run_folder(spark, package_dir.name) + ".zip"
            storage.write_bytes(spark, zip_path, buffer.getvalue())
            sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def pickled_size(value: object) -> int:
    """Return the serialized size of a value in bytes, without copying its array buffers."""
    buffers = []
    payload = pickle.dumps(
        value, pickle.HIGHEST_PROTOCOL, buffer_callback=buffers.append
    )
    return len(payload) + sum(buffer.raw().nbytes for buffer in buffers)


def checked_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value, raising ``ValueError`` if its size exceeds ``BROADCAST_BYTES``."""
    size = pickled_size(value)
    if size > BROADCAST_BYTES:
        raise ValueError(
            f"{size} bytes are too many to broadcast; the limit is {BROADCAST_BYTES}"
        )
    return spark.sparkContext.broadcast(value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete a query's shuffle files as soon as the query ends."""
    return _override_option(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python to a size that fits the CPU cache."""
    return _override_option(spark, _ARROW_BATCH_BYTES_SETTING, "1m")


@contextmanager
def _override_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session option and restore it when the last thread exits the context."""
    key = spark, name
    with _option_lock:
        if not _option_ref_counts[key]:
            _original_options[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _option_ref_counts[key] += 1
    try:
        yield
    finally:
        with _option_lock:
            _option_ref_counts[key] -= 1
            if not _option_ref_counts[key]:
                del _option_ref_counts[key]
                spark.conf.unset(name)
                if original_value := _original_options.pop(key):
                    spark.conf.set(name, original_value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for the planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = 12,
) -> list[Result]:
    """Run independent Spark jobs in a thread pool, raising the first failure in input order."""
    # A job makes hundreds of short JVM calls. After each one, it would wait a full switch
    # interval to reacquire the GIL from any CPU-bound thread.
    sys.setswitchinterval(min(sys.getswitchinterval(), _THREAD_SWITCH_INTERVAL))
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
