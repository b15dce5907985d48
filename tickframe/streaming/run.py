"""Streaming job lifecycle: startup, heartbeats, checkpoint recovery and shutdown."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable
from concurrent import futures
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickframe import storage
from tickframe.functions.times import EPOCH, MICROSECOND, MILLISECOND, timestamp_literal
from tickframe.session import cached, overridden, get_shuffle_partitions
from tickframe.streaming.pace import ARRIVALS_OBSERVATION, EventTimeEstimator

Sink = Callable[[DataFrame, int], None]

END_OF_INPUT = datetime(9000, 1, 1)
HEARTBEAT_SCHEMA = "complete_before timestamp"
POLL_SECONDS = 0.2
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Tracking the state row count costs a lookup before every write, and is only useful for monitoring ongoing jobs.
FINAL_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and run settings for a streaming job. Restarting with the same checkpoint resumes the job.

    With an ``interval`` the job runs until it is stopped. Without one it processes the available input and terminates,
    leaving open windows in state for the next run. ``final`` marks the input as complete: once all of it has been
    read, every window closes.

    By default windows otherwise close only on ``send_heartbeat``, so input may arrive in any order. ``disorder`` is
    the maximum out-of-orderness: how far a row may lag behind the bulk of the input. Setting it lets the job send its
    own heartbeats, even while the source is idle. Rows that exceed this bound are counted in ``overdue``.

    Series are hashed into ``state_shards`` state keys. Like the partition count, this is fixed for a checkpoint.
    """

    checkpoint: str
    interval: timedelta | None = None
    final: bool = False
    disorder: timedelta | None = None
    state_partitions: int | None = None
    state_shards: int = 32

    def __post_init__(self) -> None:
        if self.final and self.interval is not None:
            raise ValueError("a final run ends by itself and takes no interval")

    def stage(self, name: str) -> StreamRun:
        """Return a copy with its own checkpoint subdirectory, so each query in a pipeline resumes independently."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def send_heartbeat(self, spark: SparkSession, complete_before: datetime) -> None:
        """Signal that the job has read all input with an event time before ``complete_before``."""
        heartbeat_df = spark.range(0, 1, numPartitions=1).select(
            timestamp_literal(complete_before).alias("complete_before")
        )
        heartbeat_df.write.mode("append").parquet(self._heartbeat_folder)

    def heartbeats(self, spark: SparkSession) -> DataFrame:
        storage.make_dir(spark, self._heartbeat_folder)
        return spark.readStream.schema(HEARTBEAT_SCHEMA).parquet(self._heartbeat_folder)

    def last_heartbeat(self, spark: SparkSession) -> datetime | None:
        heartbeats_df = storage.read_published(
            spark, self._heartbeat_folder, HEARTBEAT_SCHEMA
        )
        latest_micros = heartbeats_df.agg(
            unix_micros(F.max("complete_before"))
        ).first()[0]
        return None if latest_micros is None else EPOCH + latest_micros * MICROSECOND

    def overdue(self, spark: SparkSession) -> DataFrame:
        """Return the ``dropped`` row count for each micro-batch that received late data for closed windows.

        Counts include redeliveries. Jobs that start with an aggregation count partial bars rather than input rows.
        """
        return storage.read_published(
            spark, f"{self.checkpoint}/overdue", "batch_id bigint, dropped bigint"
        )

    def report_overdue(
        self, spark: SparkSession, batch_id: int, dropped_count: int
    ) -> None:
        logger.warning(
            "%s: batch %d had %d rows for windows that had closed",
            self.checkpoint,
            batch_id,
            dropped_count,
        )
        report_df = spark.range(batch_id, batch_id + 1, numPartitions=1).toDF(
            "batch_id"
        )
        report_df.withColumn(
            "dropped", lit(dropped_count).cast("bigint")
        ).write.parquet(f"{self.checkpoint}/overdue", "append")

    def start(self, stream: DataFrame, sink: Sink) -> StreamJob:
        """Start a query that writes each non-empty micro-batch to ``sink``. A batch may be replayed after a failure.

        Scratch directories created by the sink are removed when it returns.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State stores need the batch to be fully materialized exactly once, regardless of how the sink reads it.
            with cached(batch_df), storage.scratch(batch_df.sparkSession):
                if batch_df.count():
                    sink(batch_df, batch_id)

        return self.launch(
            stream.sparkSession, stream.writeStream.foreachBatch(process_batch)
        )

    def launch(self, spark: SparkSession, writer: DataStreamWriter) -> StreamJob:
        """Start a query from ``writer``, which may target any built-in Spark sink."""
        sends_heartbeats = (self.final or self.disorder is not None) and storage.exists(
            spark, self._heartbeat_folder
        )
        if self.interval is not None:
            writer = writer.trigger(
                processingTime=f"{self.interval // MILLISECOND} milliseconds"
            )
        elif not sends_heartbeats:
            writer = writer.trigger(availableNow=True)
        num_partitions = str(self.state_partitions or get_shuffle_partitions(spark))
        settings = STATE_SETTINGS | FINAL_SETTINGS if self.final else STATE_SETTINGS
        with overridden(
            spark, {**settings, "spark.sql.shuffle.partitions": num_partitions}
        ):
            query = writer.option(
                "checkpointLocation", f"{self.checkpoint}/progress"
            ).start()
        return StreamJob(
            spark, query, self, drain=sends_heartbeats and self.interval is None
        )

    @property
    def _heartbeat_folder(self) -> str:
        return f"{self.checkpoint}/heartbeats"


class StreamJob:
    """A running query, with one thread to monitor progress and another to drain and stop it if its trigger won't."""

    def __init__(
        self, spark: SparkSession, query: StreamingQuery, run: StreamRun, drain: bool
    ) -> None:
        self.query = query
        self._spark = spark
        self._run = run
        self._pace = EventTimeEstimator()
        self._reviewed = -1
        self._reviewing = threading.Lock()
        tasks = [self._watch, self._drain] if drain else [self._watch]
        pool = futures.ThreadPoolExecutor(len(tasks))
        self._duties = [
            pool.submit(inheritable_thread_target(spark)(self._then_stop), task)
            for task in tasks
        ]
        pool.shutdown(wait=False)

    def wait(self, timeout_seconds: float | None = None) -> bool:
        """Return whether the job terminated within the timeout. Re-raise its exception if it failed."""
        done, running = futures.wait(self._duties, timeout_seconds)
        for future in done:
            future.result()
        return not running

    def stop(self) -> None:
        self.query.stop()
        futures.wait(self._duties)

    def _then_stop(self, task: Callable[[], None]) -> None:
        try:
            task()
        finally:
            self.query.stop()

    def _watch(self) -> None:
        run = self._run
        if None not in (run.interval, run.disorder) and (
            last_heartbeat := run.last_heartbeat(self._spark)
        ):
            # Heartbeats and batches trigger each other, so resending the last one lets time advance on an idle source.
            self._pace.reached = last_heartbeat + run.disorder
            run.send_heartbeat(self._spark, last_heartbeat)
        while not self.query.awaitTermination(POLL_SECONDS):
            self._review()
        self._review()

    def _drain(self) -> None:
        self.query.processAllAvailable()
        # processAllAvailable() also returns when the query is stopped, which may leave input unprocessed.
        if self.query.isActive:
            self._review()
            if self._run.final:
                with self._reviewing:
                    self._run.send_heartbeat(self._spark, END_OF_INPUT)
            self.query.processAllAvailable()

    def _review(self) -> None:
        run = self._run
        with self._reviewing:
            previous_estimate = self._pace.reached
            batches = self._new_batches()
            for batch in batches:
                if dropped_count := max(
                    (op.numRowsDroppedByWatermark for op in batch.stateOperators),
                    default=0,
                ):
                    run.report_overdue(self._spark, batch.batchId, dropped_count)
                # Ignore wall-clock time for jobs that terminate after processing the available input.
                batch_start = (
                    EPOCH
                    if run.interval is None
                    else datetime.fromisoformat(batch.timestamp)
                )
                self._pace.advance(
                    batch_start, batch.observedMetrics.get(ARRIVALS_OBSERVATION)
                )
                self._reviewed = batch.batchId
            # A long-running job needs a heartbeat to trigger the next batch, even if the estimate hasn't changed.
            if self._pace.reached != previous_estimate or (
                previous_estimate and batches and run.interval is not None
            ):
                run.send_heartbeat(self._spark, self._pace.reached - run.disorder)

    def _new_batches(self) -> list[StreamingQueryProgress]:
        """Return progress reports for batches completed since the last check.

        Idle triggers, which Spark reports under the next batch's ID, are excluded.
        """
        last_progress = self.query.lastProgress
        if last_progress is None:
            return []
        reports = (
            self.query.recentProgress
            if last_progress.batchId > self._reviewed + 1
            else [last_progress]
        )
        return [
            batch
            for batch in reports
            if batch.batchId > self._reviewed and "addBatch" in batch.durationMs
        ]


def start_all(job_iter: Iterable[StreamJob]) -> list[StreamJob]:
    """Collect jobs as a generator starts them. If the generator raises, stop the jobs that are already running."""
    jobs = []
    with ExitStack() as on_failure:
        for job in job_iter:
            on_failure.callback(job.stop)
            jobs.append(job)
        on_failure.pop_all()
    return jobs


def await_all(*jobs: StreamJob) -> None:
    """Wait for all jobs to terminate. If one fails, stop the others and re-raise its exception."""
    running = jobs
    try:
        while running:
            running = [job for job in running if not job.wait(POLL_SECONDS)]
    finally:
        for job in jobs:
            job.stop()
