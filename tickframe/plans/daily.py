"""Build a metrics table incrementally, one day per run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from tickframe.columns import SYMBOL_KEYS
from tickframe.functions.times import DAY, Grid, midnight, utc_date, in_time_range
from tickframe.operators.metrics import MetricSettings, compute_metrics_in_blocks
from tickframe.operators.points import filter_time_range
from tickframe.session import run_concurrently
from tickframe.sources.metric_tables import DailyTable


def build_day(
    points: DataFrame,
    day: date,
    table: DailyTable,
    settings: MetricSettings = MetricSettings(),
    keys: Sequence[str] = SYMBOL_KEYS,
) -> None:
    """Compute the bars for one UTC date and overwrite the table's rows for that date.

    Reads only that date's points, plus enough history to cover the rolling frame and any gap fills that extend
    into it. The results therefore match a single run over all dates, whatever order the days are built in.
    """
    settings.grid.steps(DAY, "day")
    start, end = midnight(day), midnight(day) + DAY
    input_points = filter_time_range(
        points, start - settings.reach * settings.bar_length, end
    )
    table.replace(
        day,
        compute_metrics_in_blocks(input_points, settings, keys).filter(
            in_time_range("window_start", start, end)
        ),
    )


def list_bar_dates(
    points: DataFrame, settings: MetricSettings = MetricSettings()
) -> list[date]:
    """Return the dates to build, oldest first, including those with only gap-filled bars."""
    grid, day_grid = settings.grid, Grid(DAY)
    last_fill = grid.start(
        grid.bucket("ts") + (settings.fill.reach(grid) if settings.fill else 0)
    )
    day_ranges = points.select(
        day_grid.bucket("ts").alias("first"), day_grid.bucket(last_fill).alias("last")
    ).distinct()
    day_buckets = day_ranges.select(explode(sequence("first", "last")).alias("day"))
    return sorted(
        {
            row[0]
            for row in day_buckets.select(
                utc_date(day_grid.start(col("day")))
            ).collect()
        }
    )


def backfill(
    points: DataFrame,
    table: DailyTable,
    settings: MetricSettings = MetricSettings(),
    keys: Sequence[str] = SYMBOL_KEYS,
) -> list[date]:
    """Build the dates missing from the table and return them. Rerun to resume after an interruption."""
    existing_dates = set(table.dates(points.sparkSession))
    missing_dates = [
        day for day in list_bar_dates(points, settings) if day not in existing_dates
    ]
    run_concurrently(
        points.sparkSession,
        *(
            partial(build_day, points, day, table, settings, keys)
            for day in missing_dates
        ),
    )
    return missing_dates
