"""Estimate a stream's event-time progress from micro-batch statistics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    count,
    current_timestamp,
    least,
    percentile_approx,
    unix_micros,
)

from tickframe.functions.times import EPOCH, MICROSECOND, to_micros

ARRIVALS_OBSERVATION = "arrivals"

# Maps a minimum batch row count to the timestamp quantile used as the event-time estimate.
QUANTILES = {1: 0.5, 100: 0.9, 1000: 0.99}


def observe_arrivals(df: DataFrame, arrival_time: Column, lag: timedelta) -> DataFrame:
    """Observe each batch's row count and quantiles of ``arrival_time``, capped at the current time, minus ``lag``."""
    event_micros = unix_micros(least(arrival_time, current_timestamp())) - to_micros(
        lag
    )
    quantiles = (
        percentile_approx(event_micros, quantile).alias(f"of_{min_rows}")
        for min_rows, quantile in QUANTILES.items()
    )
    return df.observe(ARRIVALS_OBSERVATION, count("*").alias("rows"), *quantiles)


@dataclass
class EventTimeEstimator:
    """Estimate event time from each batch's timestamp quantiles, advancing with the wall clock when there is no input.

    The estimate ignores a few future-dated outliers, never runs ahead of a backlog and doesn't stall on an idle source.
    """

    reached: datetime | None = None
    last_batch: datetime | None = None

    def advance(self, batch_start: datetime, arrival_stats: Row | None) -> None:
        row_count = arrival_stats["rows"] if arrival_stats else 0
        if row_count > 1 or (row_count and self.reached is None):
            estimate = (
                EPOCH
                + arrival_stats[
                    f"of_{max(min_rows for min_rows in QUANTILES if min_rows <= row_count)}"
                ]
                * MICROSECOND
            )
            self.reached = max(estimate, self.reached or estimate)
        elif self.reached and self.last_batch:
            self.reached += batch_start - self.last_batch
        self.last_batch = batch_start
