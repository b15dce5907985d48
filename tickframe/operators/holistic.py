"""Bars with holistic aggregates, such as the median, which need all of a bar's points at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickframe.columns import SERIES_KEYS
from tickframe.operators.bars import SummaryFunction, bars, with_window_bounds
from tickframe.operators.lookup import Lookup

LARGEST_IN_MEMORY_BAR = 100_000


@dataclass(frozen=True)
class HolisticAggregate:
    """An aggregate with an in-memory Column expression and a distributed fallback for bars too large for memory."""

    in_memory: Column
    distributed: SummaryFunction


def compute_holistic_bars(
    points_df: DataFrame,
    bar_length: timedelta,
    aggregates: Mapping[str, HolisticAggregate],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Count the points per bar, then compute all aggregates in a single shuffle.

    Only oversized bars use the slower distributed implementations.
    """
    bar_keys = [*keys, "window_start"]
    windowed_df = with_window_bounds(points_df, bar_length)
    oversized = Lookup.of(
        windowed_df.groupBy(*bar_keys)
        .count()
        .filter(col("count") > LARGEST_IN_MEMORY_BAR)
        .select(*bar_keys)
    )
    in_memory_aggs = {
        name: aggregate.in_memory for name, aggregate in aggregates.items()
    }
    if oversized.table.isEmpty():
        return bars(points_df, bar_length, keys, in_memory_aggs)
    distributed_aggs = [aggregate.distributed for aggregate in aggregates.values()]
    small_bars_df = bars(
        oversized.attach(windowed_df, bar_keys, "left_anti"),
        bar_length,
        keys,
        in_memory_aggs,
    )
    return small_bars_df.unionByName(
        bars(
            oversized.attach(windowed_df, bar_keys, "left_semi"),
            bar_length,
            keys,
            summaries=distributed_aggs,
        )
    )
