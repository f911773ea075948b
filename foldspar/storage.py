"""Shared working folder management and small-file I/O on any file system Spark supports."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that must survive executor loss.

    The folder is configured by ``spark.checkpoint.dir``. The setting is optional only in local
    mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="foldspar-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Create a staging folder under the shared folder and delete it on exit."""
    folder = run_folder(spark, "staging")
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without scheme or host."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so it resolves the same on every node."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def file_system(location_uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, for tasks, which have no SparkSession."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location_uri))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in ``location``, since Spark's readers treat paths as globs."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    try:
        created = fs.mkdirs(path)
    except Py4JJavaError as exc:
        raise OSError(
            f"cannot create the folder {location}: {exc.java_exception}"
        ) from exc
    if not created:
        raise OSError(f"cannot create the folder {location}")


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(f"there is no file {location}")
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return a location's Hadoop FileSystem and Path; PySpark has no public API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
