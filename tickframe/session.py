"""SparkSession helpers. The library works with any session; these only provide sensible defaults."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 4
ROWS_PER_TASK = 1_000_000
STORED_BYTES_PER_ROW = 8
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The legacy INT96 type has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_OVERRIDE_LOCK = threading.RLock()


def build_session(
    name: str = "tickframe",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame, growth: int = 1) -> int | None:
    """Estimate the partition count for a step that needs ``growth`` times the memory of the sources of ``rows``.

    Spark never exceeds its configured shuffle partition count, and coalesces partitions by compressed size regardless
    of how much a task expands them. Returns None if the input is small enough to leave the choice to Spark.
    """
    spark = rows.sparkSession
    required = -(-_estimate_input_rows(rows) * growth // ROWS_PER_TASK)
    return (
        required
        if required
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def _estimate_input_rows(rows: DataFrame) -> int:
    """Estimate the input row count from source statistics without running a job. Skips sources of unknown size."""
    if rows.isStreaming:
        return 0
    # A new projection picks up any cache populated after ``rows`` was planned, which gives an exact row count.
    sources = rows.select("*")._jdf.queryExecution().withCachedData().collectLeaves()
    total_rows = 0
    for source in map(sources.apply, range(sources.size())):
        stats = source.stats()
        # Skip checkpoints: their size is estimated from the original plan, where each join multiplies the estimate.
        if (
            source.nodeName() != "LogicalRDD"
            and (size := stats.sizeInBytes()) < 2**63 - 1
        ):
            total_rows += (
                stats.rowCount().get()
                if stats.rowCount().isDefined()
                else size // STORED_BYTES_PER_ROW
            )
    return total_rows


def spread(rows: DataFrame, num_partitions: int | None, *columns: str) -> DataFrame:
    """Repartition by the given columns. Spark chooses the partition count if ``num_partitions`` is None."""
    return (
        rows.repartition(num_partitions, *columns)
        if num_partitions
        else rows.repartition(*columns)
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    with _CONF_OVERRIDE_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, previous_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions in a bounded thread pool, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
