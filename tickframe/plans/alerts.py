"""The production pipeline from live ticks to metrics, anomaly scores, three archives and reliability flags."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe.functions.signals import RsiBounds
from tickframe.functions.times import MILLISECOND
from tickframe.model.store import ModelStore
from tickframe.model.thresholds import DEFAULT_THRESHOLD
from tickframe.model.windows import WindowSettings
from tickframe.operators.explore import build_reliability_report
from tickframe.operators.metrics import MetricSettings
from tickframe.plans.archive import Archive
from tickframe.plans.live_metrics import start_live_metrics
from tickframe.plans.live_scores import start_live_scores
from tickframe.sources.messages import (
    METRIC_PAYLOAD_SCHEMA,
    PRICE_PAYLOAD_SCHEMA,
    SCORE_PAYLOAD_SCHEMA,
)
from tickframe.streaming.clock import LatenessPolicy
from tickframe.streaming.run import StreamJob, StreamRun, start_all
from tickframe.streaming.sinks import FolderSink
from tickframe.streaming.ticks import TickFeed
from tickframe.streaming.windows import MetricFeed

MESSAGE_BODIES = {
    "prices": PRICE_PAYLOAD_SCHEMA,
    "metrics": METRIC_PAYLOAD_SCHEMA.from_own_job(),
    "reconerr": SCORE_PAYLOAD_SCHEMA.from_own_job(),
}

# The metrics stage timestamps each message at its window end, so the scoring stage allows no extra lateness.
MIN_LATENESS = LatenessPolicy(allowed=MILLISECOND)


@dataclass(frozen=True)
class AlertPipeline:
    """A pipeline whose stages share one configuration. Topics and archives are stored under ``folder``."""

    folder: str
    store: ModelStore
    metrics: MetricSettings = MetricSettings()
    windows: WindowSettings = WindowSettings(bounds=RsiBounds(decimals=6))
    lateness: LatenessPolicy = LatenessPolicy()
    threshold: float = DEFAULT_THRESHOLD
    bootstrap: ModelStore | None = None

    def __post_init__(self) -> None:
        if self.windows.step != self.metrics.bar_length:
            raise ValueError("a step of the model's windows must be one bar long")

    def archive(self, name: str) -> Archive:
        return Archive(f"{self.folder}/archive/{name}", MESSAGE_BODIES[name])

    def start(self, ticks: DataFrame, run: StreamRun) -> list[StreamJob]:
        """Start the five streaming queries. Each reads its upstream output and has its own checkpoint.

        In a bounded run, a stage starts only after its upstream stage has finished.
        """
        self.store.ensure_models(ticks.sparkSession, self.bootstrap)
        return start_all(self._stages(ticks, run))

    def _stages(self, ticks: DataFrame, run: StreamRun) -> Iterator[StreamJob]:
        spark = ticks.sparkSession
        metric_sink = FolderSink(f"{self.folder}/topics/metrics")
        score_sink = FolderSink(f"{self.folder}/topics/scores")
        tick_feed = TickFeed(ticks, lateness=self.lateness)
        metric_feed = MetricFeed(
            metric_sink.stream(spark),
            body=MESSAGE_BODIES["metrics"],
            lateness=MIN_LATENESS,
        )

        def wait_if_bounded(job: StreamJob) -> StreamJob:
            if run.interval is None:
                job.wait()
            return job

        yield self.archive("prices").start(ticks, run.stage("archive-prices"))
        yield wait_if_bounded(
            start_live_metrics(
                tick_feed, metric_sink, run.stage("metrics"), self.metrics
            )
        )
        yield self.archive("metrics").start(
            metric_sink.stream(spark), run.stage("archive-metrics")
        )
        yield wait_if_bounded(
            start_live_scores(
                metric_feed, self.store, score_sink, run.stage("scores"), self.windows
            )
        )
        yield self.archive("reconerr").start(
            score_sink.stream(spark), run.stage("archive-errors")
        )

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Return each archived bar's RSI signals, with the model's reliability flag if its window was ``scored``."""
        metrics = self.archive("metrics").read(spark)
        errors = self.archive("reconerr").read(spark)
        report = build_reliability_report(
            metrics, errors, self.threshold, self.windows.bounds
        )
        return report.withColumn("scored", col("unreliable_rsi").isNotNull())
