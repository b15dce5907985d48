"""Heartbeat-driven watermarks that determine when a streaming window closes.

A watermark on event time is fragile: one future-dated tick would close every window, and which rows are late would
depend on micro-batch boundaries. Instead, lateness is evaluated per message against its publish time, and the
watermark advances only on heartbeats, each of which signals that all data before a given time has been read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from tickframe.functions.times import DAY, SECOND, Grid, to_micros, shift_timestamp
from tickframe.streaming.pace import observe_arrivals
from tickframe.streaming.run import StreamRun

CLOSES_AT = "closes_at"

# Spark's watermark starts at 1970. Shifting the clock forward a century keeps pre-epoch points from counting as late.
CLOCK_OFFSET = 36525 * DAY


@dataclass(frozen=True)
class LatenessPolicy:
    """A message is late if it was published more than ``allowed`` after its event time."""

    allowed: timedelta = 10 * SECOND

    @staticmethod
    def delay_micros() -> Column:
        return unix_micros("publish_time") - unix_micros("ts")

    def is_late(self) -> Column:
        return self.delay_micros() > to_micros(self.allowed)

    def on_time(
        self, decoded_df: DataFrame, window_length: timedelta, run_config: StreamRun
    ) -> DataFrame:
        """Drop late messages and add a watermark that closes a window once no more on-time messages can arrive."""
        return with_window_watermark(
            decoded_df.filter(~self.is_late()),
            window_length,
            run_config,
            arrival="publish_time",
            lag=self.allowed,
        )


def with_window_watermark(
    df: DataFrame,
    window_length: timedelta,
    run_config: StreamRun,
    time: str = "ts",
    arrival: str | None = None,
    lag: timedelta = timedelta(0),
) -> DataFrame:
    """Add the watermarked column ``closes_at``, which marks the end of the window containing ``time``.

    An aggregation or deduplication keyed on this column emits a window and evicts its state once a heartbeat passes
    the window's end. If the run generates its own heartbeats, they trail the ``arrival`` column by ``lag``.
    ``arrival`` defaults to ``time``.
    """
    if run_config.disorder is not None:
        df = observe_arrivals(df, col(arrival or time), lag)
    elif run_config.interval is not None:
        raise ValueError(
            "a job that keeps running needs a bound on disorder, or its windows would never close"
        )
    combined_df = df.unionByName(
        run_config.heartbeats(df.sparkSession), allowMissingColumns=True
    )
    heartbeat_time = coalesce(
        shift_timestamp("complete_before", CLOCK_OFFSET), timestamp_seconds(lit(0))
    )
    watermarked_df = combined_df.withColumn("clock", heartbeat_time).withWatermark(
        "clock", "0 seconds"
    )
    # Drop heartbeats (null event time) with a generator. Spark would push a filter, along with any later filters,
    # below the watermark operator, which would then never see the heartbeats.
    events_df = watermarked_df.select(
        inline(when(col(time).isNotNull(), array(struct(*df.columns))))
    )
    closes_at = shift_timestamp(
        Grid(window_length).floor(time), window_length + CLOCK_OFFSET
    )
    if not (watermark_metadata := watermarked_df.schema["clock"].metadata):
        raise RuntimeError(
            "this version of Spark doesn't mark watermarked columns in their metadata"
        )
    return events_df.select(
        *df.columns, closes_at.alias(CLOSES_AT, metadata=watermark_metadata)
    )


def deduplicate_messages(watermarked_df: DataFrame) -> DataFrame:
    """Deduplicate redeliveries. Each ID stays in state until its window closes; later copies are dropped as late."""
    return watermarked_df.dropDuplicates(["message_id", CLOSES_AT])
