"""Batch jobs that build metrics tables and spans from historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, element_at, inline, lit

from tickframe.columns import (
    ALL_METRICS,
    METRIC_TYPES,
    RSI,
    SERIES_KEYS,
    published_name,
)
from tickframe.functions.times import MINUTE, SECOND
from tickframe.operators.features import SPAN_MS_COLUMNS, feature_name
from tickframe.operators.nested import flatten
from tickframe.plans import history
from tickframe.queries import inputs
from tickframe.sources.tables import read_table, table_path
from tickframe.storage import work_folder


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill metrics from quote history; ``span_series`` counts the series in the span ending at each bar."""
    result = history.backfill_quotes(
        spark,
        table_path(data_dir, "quote_lines"),
        work_folder(spark, "backfill"),
        bar_length=MINUTE,
        lookback=10 * MINUTE,
        stop=inputs.QUOTES_STOP,
        input_format="parquet",
    )
    members_df = result.spans.select(
        col("span_end").alias("window_end"),
        col("series_count").alias("span_series"),
        inline(arrays_zip(*(col("members")[key].alias(key) for key in SERIES_KEYS))),
    )
    metrics_df = flatten(result.table.read(spark), METRIC_TYPES).join(
        members_df, ["window_end", *SERIES_KEYS], "left"
    )
    return metrics_df.select(
        *SERIES_KEYS, "window_start", "has_gap_fill", *ALL_METRICS, "span_series"
    )


def bootstrap_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly files of five-second examples from point history and summarise each series per example."""
    result = history.bootstrap_examples(
        read_table(spark, data_dir, "data_points"),
        work_folder(spark, "bootstrap"),
        bar_length=SECOND,
        lookback=5 * SECOND,
        span=5 * SECOND,
        stop=inputs.POINTS_STOP,
        shards=spark.sparkContext.defaultParallelism,
    )
    return result.spans.select(
        *SPAN_MS_COLUMNS, "file_hour", *SERIES_KEYS, *example_summary_columns()
    )


def example_summary_columns() -> list[Column]:
    """Return columns for a series' closing values in an example and its latest moving average and RSI."""

    def get_feature_values(metric: str) -> Column:
        return col("features")[feature_name(lit(published_name(metric)))]

    latest = (
        element_at(get_feature_values(metric), -1).alias(metric)
        for metric in ("simple_moving_average", RSI)
    )
    return [get_feature_values("bar_last").alias("last_values"), *latest]
