"""Storage helpers for the cluster's shared file system.

This module never overwrites data, and only deletes scratch directories that it created.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickframe.session import overridden

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

PARQUET_OPTIONS = {
    "compression": "zstd",
    # Computed doubles rarely repeat except in nearby rows, which the codec handles. A dictionary only adds overhead.
    "parquet.enable.dictionary": "false",
    # One row may hold an entire market, so don't buffer the default 100 rows before checking the page size.
    "parquet.page.size.row.check.min": "1",
}


class _ProcessState:
    """Tracks the scratch directories to clean up and the fallback directory for local mode."""

    def __init__(self) -> None:
        self.scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")
        self._lock, self._local = threading.Lock(), None

    def local_folder(self) -> str:
        """Return the temporary directory for local mode. It is deleted when the process exits."""
        with self._lock:
            self._local = self._local or TemporaryDirectory(
                prefix="tickframe-", ignore_cleanup_errors=True
            )
            return self._local.name

    def __reduce__(self) -> tuple:
        """Pickle as a fresh instance: pickled classes capture their methods' globals, but executors don't need this."""
        return _ProcessState, ()


_PROCESS_STATE = _ProcessState()


def work_folder(spark: SparkSession, label: str) -> str:
    """A path nobody has used, inside the shared folder named by ``spark.checkpoint.dir``."""
    path = f"{_get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _PROCESS_STATE.scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in the ``with`` block. Results must be written elsewhere."""
    scratch_paths: list[str] = []
    token = _PROCESS_STATE.scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _PROCESS_STATE.scratch_folders.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def generate_run_name() -> str:
    """Generate a unique, chronologically sortable name for a run's outputs."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return checkpoint_dir or _PROCESS_STATE.local_folder()


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer configured with the library's Parquet options."""
    return rows.write.options(**PARQUET_OPTIONS)


def save(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if ``path`` exists."""
    writer(rows).options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to shared storage, so the result can be reused and survives executor loss."""
    return save(rows, work_folder(rows.sparkSession, label))


def publish(
    rows: DataFrame, parent_dir: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Atomically write ``rows`` as Parquet to ``parent_dir/name``.

    Data is staged in a hidden sibling directory, which readers skip, and committed with a single rename. Like
    streaming checkpoints, this requires a file system with atomic renames.
    """
    spark = rows.sparkSession
    staging_name = f"_writing-{uuid.uuid4().hex}"
    target_path = f"{parent_dir}/{name}"
    writer(rows).partitionBy(*partition_by).parquet(f"{parent_dir}/{staging_name}")
    fs, staging_path = _resolve_hadoop_path(spark, f"{parent_dir}/{staging_name}")
    # If a concurrent writer has just created the target, some file systems move the staging directory inside it.
    if exists(spark, target_path) or not fs.rename(
        staging_path, _resolve_hadoop_path(spark, target_path)[1]
    ):
        raise FileExistsError(f"could not publish {target_path}")
    if exists(spark, f"{target_path}/{staging_name}"):
        raise FileExistsError(f"another writer published {target_path} first")


def publish_version(rows: DataFrame, parent_dir: str) -> int:
    """Publish ``rows`` as the next version, ``parent_dir/version=N``, and return N."""
    version = max(versions(rows.sparkSession, parent_dir), default=0) + 1
    publish(rows, parent_dir, f"version={version}")
    return version


def read_published(spark: SparkSession, parent_dir: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of all data published under ``parent_dir``. The result is empty if there is none."""
    if not exists(spark, parent_dir):
        return spark.createDataFrame([], schema)
    # Cap listing parallelism: by default Spark launches a task for each of thousands of small directories.
    with overridden(
        spark, {LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)}
    ):
        return (
            spark.read.schema(schema)
            .parquet(parent_dir)
            .select(*StructType.fromDDL(schema).names)
        )


def versions(spark: SparkSession, parent_dir: str) -> list[int]:
    """List the published versions under ``parent_dir``, oldest first."""
    return sorted(
        int(value) for value in list_partition_values(spark, parent_dir, "version")
    )


def list_partition_values(
    spark: SparkSession, parent_dir: str, column: str
) -> list[str]:
    """List the partition values of the ``column=value`` directories under ``parent_dir``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parent_dir)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
