"""Nested bars: one typed entry per metric, so adding a metric requires no schema change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    sort_array,
    timestamp_millis,
    transform,
    when,
)

from tickframe.columns import SERIES_KEYS, published_name
from tickframe.functions import entries
from tickframe.functions.projections import evaluate_once
from tickframe.functions.times import MILLISECOND, Grid, shift_timestamp
from tickframe.operators.metrics import metric_columns

NESTED_KEYS = ("timeseries_key", "timeseries_minor_key")
LOWER_BOUND = "lower_window_boundary"
UPPER_BOUND = "upper_window_boundary"
IS_FILL = "is_gap_fill_value"

NESTED_NAMES = dict(
    zip(
        (*SERIES_KEYS, "window_start", "window_end", "has_gap_fill"),
        (*NESTED_KEYS, LOWER_BOUND, UPPER_BOUND, IS_FILL),
    )
)
NESTED_SCHEMA = (
    f"timeseries_key string, timeseries_minor_key string, {LOWER_BOUND} timestamp, {UPPER_BOUND} timestamp, "
    f"{IS_FILL} boolean, entries array<{entries.ENTRY_TYPE}>"
)
TIME_METRICS = ("FIRST_TIMESTAMP", "LAST_TIMESTAMP")


def nest(bars_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each metric column of flat bars to an entry of the matching type. Columns in ``keep`` stay top-level."""
    entry_cols = (
        entries.make_entry(
            published_name(name), col(name), bars_df.schema[name].dataType
        )
        for name in metric_columns(bars_df, [*SERIES_KEYS, *keep])
    )
    header_cols = (
        col(flat_name).alias(nested_name)
        for flat_name, nested_name in NESTED_NAMES.items()
    )
    return bars_df.select(*header_cols, array(*entry_cols).alias("entries"), *keep)


def flatten(nested_df: DataFrame, metric_types: Mapping[str, str]) -> DataFrame:
    """Flatten entries into the given metric columns and types, the inverse of ``nest``. Missing metrics are null."""
    available = col("entries.metric")
    requested = lit([published_name(name) for name in metric_types])
    reordered = transform(
        requested,
        lambda name: get("entries", array_position(available, name).cast("int") - 1),
    )
    aligned_df = nested_df.withColumn(
        "arranged",
        evaluate_once(
            when(available == requested, col("entries")).otherwise(reordered)
        ),
    )
    value_cols = (
        get("arranged", i)[entries.field_for_type(data_type)]
        .cast(data_type)
        .alias(name)
        for i, (name, data_type) in enumerate(metric_types.items())
    )
    return aligned_df.select(
        *(
            col(nested_name).alias(flat_name)
            for flat_name, nested_name in NESTED_NAMES.items()
        ),
        *value_cols,
    )


def unnest(nested_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Explode the given metrics to one row per entry, with timestamps in ``time_value`` and numbers in ``num_value``."""
    entry = col("entry")
    is_time_metric = entry["metric"].isin(list(TIME_METRICS))
    millis = entry["lng_data"]
    grid = Grid(MILLISECOND)
    in_datetime_range = millis.between(
        grid.bucket_at(datetime.min), grid.bucket_at(datetime.max)
    )
    decoded_cols = {
        "metric": entry["metric"],
        "num_value": when(~is_time_metric, entries.number(entry)),
        "time_value": when(
            is_time_metric & in_datetime_range, timestamp_millis(millis)
        ),
    }
    exploded_df = nested_df.select(
        "*", posexplode("entries").alias("entry_index", "entry")
    )
    return (
        exploded_df.filter(entry["metric"].isin(list(metrics)))
        .withColumns(decoded_cols)
        .drop("entries", "entry")
    )


def with_metric_names(nested_df: DataFrame) -> DataFrame:
    """Add ``metric_names``: the sorted names of the bar's metrics that have a value."""
    return nested_df.withColumn(
        "metric_names", sort_array(F.filter("entries", entries.has_value)["metric"])
    )


def get_latest_entries(nested_df: DataFrame, span: timedelta) -> DataFrame:
    """Return one nested bar per series and tumbling window of length ``span``, with the latest entry for each metric."""
    exploded_df = nested_df.select(
        Grid(span).floor(LOWER_BOUND).alias("span_start"),
        *NESTED_KEYS,
        LOWER_BOUND,
        explode("entries").alias("entry"),
    )
    latest_df = exploded_df.groupBy("span_start", *NESTED_KEYS, "entry.metric").agg(
        max_by("entry", LOWER_BOUND).alias("entry")
    )
    return (
        latest_df.groupBy("span_start", *NESTED_KEYS)
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select(
            *NESTED_KEYS,
            col("span_start").alias(LOWER_BOUND),
            shift_timestamp("span_start", span).alias(UPPER_BOUND),
            "entries",
        )
    )
