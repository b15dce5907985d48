"""Queries that merge, store, unnest and publish nested metric rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, get, inline, lit, size

from tickframe.columns import BAR_METRICS, METRIC_TYPES, SERIES_KEYS, SPAN_COLUMNS
from tickframe.functions.entries import VALUE_FIELDS
from tickframe.functions.times import MINUTE, SECOND
from tickframe.operators import features, merge, sequences
from tickframe.operators.bars import bars
from tickframe.operators.nested import (
    IS_FILL,
    LOWER_BOUND,
    NESTED_KEYS,
    UPPER_BOUND,
    get_latest_entries,
    unnest,
    with_metric_names,
)
from tickframe.operators.typed_features import build_typed_examples
from tickframe.queries import inputs
from tickframe.sources import documents
from tickframe.sources.metric_tables import NestedTable
from tickframe.sources.tables import read_table
from tickframe.storage import save, work_folder


def _read_partial_metric_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accum_rows")


def merge_metric_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the producers' partial metric sets into complete bars and return one row per bar and metric."""
    merge_result = merge.merge_metric_sets(
        _read_partial_metric_sets(spark, data_dir),
        work_folder(spark, "merge-conflicts"),
    )
    exploded_df = merge_result.bars.select("*", inline("entries"))
    return exploded_df.select(
        *NESTED_KEYS, LOWER_BOUND, "metric", UPPER_BOUND, IS_FILL, *VALUE_FIELDS
    )


def metric_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting metric values, metric types and window bounds across producers."""
    return merge.find_conflicts(_read_partial_metric_sets(spark, data_dir))


def _build_model_spans(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    merged_df = merge.merge_bars(_read_partial_metric_sets(spark, data_dir))
    bars_df = with_metric_names(merged_df).withColumnRenamed(
        LOWER_BOUND, "window_start"
    )
    spans_df = sequences.build_sliding_sequences(
        bars_df,
        5 * SECOND,
        SECOND,
        ["metric_names", IS_FILL, *extra_columns],
        NESTED_KEYS,
    )
    filled_count = size(array_remove(col("bars")[IS_FILL], False))
    return sequences.filter_complete_sequences(
        spans_df, 5, alike_in="metric_names"
    ).withColumn("filled_count", filled_count)


def complete_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-second spans that are valid model input: five merged bars with the same metric names."""
    metric_names = get("bars", 0)["metric_names"].alias("metric_names")
    return _build_model_spans(spark, data_dir).select(
        *NESTED_KEYS, *SPAN_COLUMNS, metric_names, "filled_count"
    )


def typed_span_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete spans as typed examples with their gap-fill count and ratio, and read back one row per feature."""
    fill_features = {
        "FILLED_COUNT": col("filled_count"),
        "FILLED_SHARE": col("filled_count") / col("bar_count"),
    }
    examples_df = save(
        build_typed_examples(
            _build_model_spans(spark, data_dir, "entries"), fill_features
        ),
        work_folder(spark, "examples"),
    )
    return examples_df.select("*", inline("features")).select(
        *NESTED_KEYS,
        *("span_start_ms", "feature", "is_span_level", "span_end_ms", "timesteps"),
        *("feature_type", "int_values", "float_values"),
    )


def flatten_sequence_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest metric values as one flat JSON message per series and five-second span, and read them back."""
    latest_df = get_latest_entries(
        merge.merge_bars(_read_partial_metric_sets(spark, data_dir)), 5 * SECOND
    )
    published_df = save(
        documents.encode_nested_bar_messages(latest_df, keep_clashing=True),
        work_folder(spark, "span-messages"),
    )
    metrics_df = documents.decode_bar_messages(published_df).withColumnRenamed(
        "timeseries_minor_key", "minor_key"
    )
    return metrics_df.select(
        "symbol", "minor_key", "end_timestamp", "metric", "num_value", "text_value"
    )


def publish_metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each merged bar as a flat JSON message to a directory that can be used as a streaming source."""
    messages_df = documents.encode_nested_bar_messages(
        merge.merge_bars(_read_partial_metric_sets(spark, data_dir))
    )
    published_df = save(messages_df, work_folder(spark, "bar-messages"))
    return published_df.select(
        *NESTED_KEYS, LOWER_BOUND, "attr_timestamp", "payload", "field_count"
    )


def append_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one-minute bars to a run-specific nested table and read back one row per entry."""
    spot_df = inputs.ticks(spark, data_dir).withColumns(
        {"major_key": col("symbol"), "minor_key": lit("Spot")}
    )
    table = NestedTable.for_run(
        work_folder(spark, "tables"), "metrics", "prices", datetime.now(timezone.utc)
    )
    table.append(bars(spot_df, MINUTE))
    return table.read(spark).select(
        *NESTED_KEYS, LOWER_BOUND, UPPER_BOUND, IS_FILL, inline("entries")
    )


def unnest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the first and last values, their timestamps and the point count into long format."""
    metric_names = [
        "FIRST",
        "LAST",
        "DATA_POINT_COUNT",
        "FIRST_TIMESTAMP",
        "LAST_TIMESTAMP",
    ]
    return unnest(_read_partial_metric_sets(spark, data_dir), metric_names).select(
        "accum_id",
        "entry_index",
        *NESTED_KEYS,
        LOWER_BOUND,
        UPPER_BOUND,
        IS_FILL,
        "metric",
        "num_value",
        "time_value",
    )


def bars_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize one-minute bars to nested JSON and return each document with the metrics parsed back from it."""
    documents_df = documents.with_bar_document(
        bars(inputs.points(spark, data_dir), MINUTE)
    )
    metric_types = {name: METRIC_TYPES[name] for name in BAR_METRICS}
    return documents.parse_bar_documents(
        documents_df.select(*SERIES_KEYS, "window_start", "document"), metric_types
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature names and types derived from the stored metrics to a metadata directory and return them."""
    return save(
        features.build_feature_catalog(_read_partial_metric_sets(spark, data_dir)),
        work_folder(spark, "metadata"),
    )
