"""Queries that decode, validate and union raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from tickframe.columns import SERIES_KEYS
from tickframe.functions.times import HOUR
from tickframe.operators import points
from tickframe.operators.bars import bars
from tickframe.queries import inputs
from tickframe.sources import quotes
from tickframe.sources.messages import (
    METRIC_PAYLOAD_SCHEMA,
    decode,
    decode_ticks,
    deduplicate_messages,
)
from tickframe.sources.tables import read_table
from tickframe.storage import save, work_folder


def ingest_tick_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode JSON tick messages into deduplicated points, using the timestamp attribute as event time."""
    ticks_df = deduplicate_messages(
        decode_ticks(read_table(spark, data_dir, "price_messages"))
    )
    return ticks_df.select("message_id", "symbol", "minor_key", "ts", "value")


def ingest_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode JSON metric messages into deduplicated typed records, using the timestamp attribute as event time."""
    return deduplicate_messages(
        decode(read_table(spark, data_dir, "metric_messages"), METRIC_PAYLOAD_SCHEMA)
    )


def read_quote_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid CSV quote into up to four points: ask, bid and their volumes."""
    return inputs.read_quote_points(spark, data_dir, keep=["line_id"])


def quote_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected quote lines and fields to the dead-letter directory and return them with their reasons."""
    rejected_df = quotes.get_dead_letters(
        quotes.parse_quotes(read_table(spark, data_dir, "quote_lines"))
    )
    saved_df = save(rejected_df, work_folder(spark, "dead-letters"))
    return saved_df.select("line_id", "field", "reason", "file_name", "raw_line")


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point record's validation result, quarantining invalid records with their first failed rule."""
    result = points.validate(
        read_table(spark, data_dir, "data_points"), work_folder(spark, "quarantine")
    )
    records_df = points.union_series(result.valid, result.quarantined)
    return records_df.select(
        "record_id", col("reason").isNull().alias("is_valid"), "reason"
    )


def ingest_point_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid nested records into numeric points."""
    points_df = inputs.points(
        spark, data_dir, record_id=col("record_id"), ts_ms=unix_millis("ts")
    )
    return points_df.select(
        "record_id", *SERIES_KEYS, "ts", "ts_ms", "value", "is_gap_fill"
    )


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label records with one of four routes by value type and return them with one value column per route."""
    labelled_df = points.label_by_type(read_table(spark, data_dir, "data_points"))
    return labelled_df.select(
        "record_id",
        "route",
        *SERIES_KEYS,
        "ts",
        *(f"{route}_value" for route in points.typed_values()),
    )


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived ticks, live ticks, CSV quotes and point records, then aggregate them into hourly bars."""
    archived_df = inputs.ticks(spark, data_dir).withColumn("minor_key", lit("Spot"))
    source_dfs = (
        archived_df,
        ingest_tick_json(spark, data_dir),
        inputs.read_quote_points(spark, data_dir),
        inputs.points(spark, data_dir),
    )
    combined_df = points.union_series(
        *(
            df.withColumnRenamed("symbol", "major_key").select(
                *SERIES_KEYS, "ts", "value"
            )
            for df in source_dfs
        )
    )
    return bars(combined_df, HOUR).select(
        *SERIES_KEYS,
        "window_start",
        "data_point_count",
        "bar_min",
        "bar_max",
        "bar_last",
    )


def points_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived ticks to nested point records, the input format for jobs that process typed points."""
    spot_df = inputs.ticks(spark, data_dir).withColumn("minor_key", lit("Spot"))
    return points.to_nested_points(
        spot_df.select(col("symbol").alias("major_key"), "minor_key", "ts", "value")
    )
