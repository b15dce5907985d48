"""Queries that replay a stored stream through a streaming job to completion and return the job's output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, transform

from tickframe.columns import (
    BAR_METRICS,
    METRIC_TYPES,
    MODEL_FEATURES,
    RSI,
    SERIES_KEYS,
    SPAN_COLUMNS,
)
from tickframe.functions.times import MINUTE, SECOND
from tickframe.operators.blend import Baskets
from tickframe.operators.composite import VolumeWeightedPrice
from tickframe.operators.features import SPAN_MS_COLUMNS
from tickframe.operators.gap_fill import FillPolicy
from tickframe.operators.metrics import MetricSettings
from tickframe.operators.points import union_series
from tickframe.plans.alerts import AlertPipeline
from tickframe.plans.archive import Archive, start_archives
from tickframe.plans.live_examples import span_files, start_live_examples
from tickframe.plans.live_metrics import start_live_metrics
from tickframe.plans.live_scores import PUBLISHED_BODY, start_live_scores
from tickframe.plans.live_sequences import start_live_sequences
from tickframe.queries import inputs
from tickframe.queries.history import example_summary_columns
from tickframe.queries.models import WINDOW_SETTINGS, trained_store
from tickframe.queries.multiseries import SNAPSHOT_METRICS
from tickframe.sources.messages import METRIC_PAYLOAD_SCHEMA, decode
from tickframe.sources.metric_tables import NestedTable
from tickframe.sources.schemas import POINT_RECORDS
from tickframe.sources.tables import read_table, stream_table, table_path
from tickframe.storage import work_folder
from tickframe.streaming import ticks
from tickframe.streaming.points import (
    PointFeed,
    Quarantine,
    start_composite_metrics,
    start_snapshots,
    start_validation,
)
from tickframe.streaming.run import StreamRun, await_all
from tickframe.streaming.sinks import FolderSink
from tickframe.streaming.windows import MetricFeed, start_model_windows

ONE_MINUTE_FILL = FillPolicy(limit=MINUTE)
FILLED_TICKS = "symbol string, ts timestamp, value double, is_gap_fill boolean"


def _replay(spark: SparkSession) -> StreamRun:
    """Configure a new run that processes all input, with one state store partition per core."""
    return StreamRun(
        work_folder(spark, "replay"),
        final=True,
        state_partitions=spark.sparkContext.defaultParallelism,
    )


def _tick_feed(spark: SparkSession, data_dir: str) -> ticks.TickFeed:
    return ticks.TickFeed(stream_table(spark, data_dir, "price_messages"))


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into one-second bars, emitting each bar once."""
    metric_fields = ", ".join(f"{name} {METRIC_TYPES[name]}" for name in BAR_METRICS)
    schema = f"symbol string, window_start timestamp, {metric_fields}"
    run_config = _replay(spark)
    sink = FolderSink(work_folder(spark, "bars"), schema)
    await_all(
        run_config.start(
            ticks.build_closed_bars(_tick_feed(spark, data_dir), SECOND, run_config),
            sink,
        )
    )
    return sink.read(spark)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted ticks and ticks dropped as late, per symbol and minute of publish time."""
    schema = "symbol string, publish_minute timestamp, accepted_count bigint, late_count bigint, max_delay_ms bigint"
    run_config = _replay(spark)
    sink = FolderSink(work_folder(spark, "lateness"), schema)
    report_df = ticks.build_lateness_report(
        _tick_feed(spark, data_dir), run_config, MINUTE
    )
    await_all(
        run_config.start(
            report_df.withColumnRenamed("window_start", "publish_minute"), sink
        )
    )
    return sink.read(spark)


def stream_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's gaps in the tick stream at one-second intervals, for up to one minute."""
    sink = FolderSink(work_folder(spark, "filled"), FILLED_TICKS)
    await_all(
        ticks.start_gap_fill(
            _tick_feed(spark, data_dir), SECOND, ONE_MINUTE_FILL, sink, _replay(spark)
        )
    )
    return sink.read(spark)


def stream_gap_fill_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks after a warm-up period, forward-filling every missing second up to a stop time with no gap limit."""
    sink = FolderSink(work_folder(spark, "filled"), FILLED_TICKS)
    fill_policy = FillPolicy(until=inputs.LIVE_STOP)
    await_all(
        ticks.start_gap_fill(
            _tick_feed(spark, data_dir),
            SECOND,
            fill_policy,
            sink,
            _replay(spark),
            inputs.LIVE_START,
        )
    )
    return sink.read(spark)


def stream_point_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the point stream and return both valid records and quarantined records with their rejection reason."""
    valid_sink = FolderSink(work_folder(spark, "valid"), POINT_RECORDS)
    quarantine = Quarantine(work_folder(spark, "invalid"))
    feed = PointFeed(stream_table(spark, data_dir, "data_points"), quarantine)
    await_all(start_validation(feed, valid_sink, _replay(spark)))
    records_df = union_series(valid_sink.read(spark), quarantine.read(spark))
    return records_df.select(
        "record_id",
        col("reason").isNull().alias("is_valid"),
        "reason",
        *SERIES_KEYS,
        "ts",
        "reading",
    )


def stream_blended_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted indices from a sparse stream of member ticks."""
    feed = _tick_feed(spark, data_dir)
    baskets = Baskets.of(read_table(spark, data_dir, "index_weights"))
    sink = FolderSink(
        work_folder(spark, "indices"),
        "index_name string, ts timestamp, index_value double",
    )
    await_all(
        ticks.start_blended_index(
            feed, baskets, SECOND, ONE_MINUTE_FILL, sink, _replay(spark)
        )
    )
    return sink.read(spark)


def stream_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's five-minute VWAP from price and quantity points that arrive separately."""
    feed = PointFeed(stream_table(spark, data_dir, "data_points"))
    metric = VolumeWeightedPrice()
    sink = FolderSink(
        work_folder(spark, "vwap"),
        "major_key string, window_start timestamp, vwap double",
    )
    await_all(
        start_composite_metrics(
            feed, metric.properties, SECOND, 5 * MINUTE, [metric], sink, _replay(spark)
        )
    )
    return sink.read(spark)


def stream_entity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the five-second bars of all of an instrument's properties as one snapshot when their window closes."""
    member_fields = ", ".join(
        [
            "minor_key: string",
            *(f"{name}: {METRIC_TYPES[name]}" for name in SNAPSHOT_METRICS),
        ]
    )
    schema = f"major_key string, window_start timestamp, series_count int, members array<struct<{member_fields}>>"
    feed = PointFeed(stream_table(spark, data_dir, "data_points"))
    sink = FolderSink(work_folder(spark, "snapshots"), schema)
    group_keys = ["major_key", "window_start"]
    member_columns = ["minor_key", *SNAPSHOT_METRICS]
    await_all(
        start_snapshots(
            feed, 5 * SECOND, group_keys, member_columns, sink, _replay(spark)
        )
    )
    return sink.read(spark)


def stream_model_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every complete 30-second window of extreme-RSI rows in the metric stream."""
    feature_fields = ", ".join(f"{name} array<double>" for name in MODEL_FEATURES)
    sink = FolderSink(
        work_folder(spark, "windows"),
        f"symbol string, end_ts timestamp, {feature_fields}",
    )
    feed = MetricFeed(stream_table(spark, data_dir, "metric_messages"))
    await_all(start_model_windows(feed, WINDOW_SETTINGS, sink, _replay(spark)))
    return sink.read(spark)


def live_tick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gap-filled one-second bars with all indicators from the tick stream and return the decoded messages."""
    sink = FolderSink(work_folder(spark, "metric-messages"))
    await_all(start_live_metrics(_tick_feed(spark, data_dir), sink, _replay(spark)))
    decoded_df = decode(sink.read(spark), METRIC_PAYLOAD_SCHEMA.from_own_job()).drop(
        "message_id", "publish_time"
    )
    return decoded_df.withColumn("end_timestamp", col("end_timestamp").cast("bigint"))


def live_sequence_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarize one snapshot per five-second span, covering the symbols with a bar in every second."""
    sequences_dir = work_folder(spark, "sequences")
    snapshots_dir = work_folder(spark, "snapshots")
    feed = _tick_feed(spark, data_dir)
    await_all(
        start_live_sequences(
            feed,
            FolderSink(sequences_dir),
            FolderSink(snapshots_dir),
            _replay(spark),
            5 * SECOND,
        )
    )
    return read_snapshot_summary(spark, snapshots_dir)


def read_snapshot_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the closing prices, moving averages and RSI values from published snapshots."""
    metric_aliases = {
        "bar_last": "last_values",
        "simple_moving_average": "sma_values",
        RSI: "rsi_values",
    }
    member_fields = f"symbol: string, bars: array<struct<{', '.join(f'{metric}: double' for metric in metric_aliases)}>>"
    schema = f"span_start timestamp, span_end timestamp, series_count int, members array<struct<{member_fields}>>"

    def extract_values(metric: str) -> Column:
        return transform("members", lambda sequence: sequence["bars"][metric]).alias(
            metric_aliases[metric]
        )

    symbols = col("members.symbol").alias("symbols")
    return (
        FolderSink(path, schema)
        .read(spark)
        .select(
            *SPAN_COLUMNS, "series_count", symbols, *map(extract_values, metric_aliases)
        )
    )


def live_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one reconstruction error per complete extreme-RSI window and return the decoded score messages."""
    feed = MetricFeed(stream_table(spark, data_dir, "metric_messages"))
    sink = FolderSink(work_folder(spark, "scores"))
    await_all(
        start_live_scores(
            feed, trained_store(spark, data_dir), sink, _replay(spark), WINDOW_SETTINGS
        )
    )
    return decode(sink.read(spark), PUBLISHED_BODY).drop("message_id", "publish_time")


def live_example_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five-second examples from the point stream to files and return a summary per example and series."""
    export_dir = work_folder(spark, "export")
    example_files = span_files(f"{export_dir}/examples")
    query = start_live_examples(
        PointFeed(stream_table(spark, data_dir, "data_points")),
        MetricSettings(SECOND, 5 * SECOND, FillPolicy(limit=SECOND, carry=False)),
        span=5 * SECOND,
        run=_replay(spark),
        table=NestedTable(f"{export_dir}/metrics"),
        files=example_files,
        messages=FolderSink(f"{export_dir}/messages"),
    )
    await_all(query)
    return example_files.read(spark).select(
        *SPAN_MS_COLUMNS, *SERIES_KEYS, *example_summary_columns()
    )


def archive_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the three message streams to separate tables and return their union with each row's main value."""
    archive_dir = work_folder(spark, "archive")
    sources = {
        "prices": "price_messages",
        "metrics": "metric_messages",
        "reconerr": "score_messages",
    }
    value_columns = {
        "prices": "value",
        "metrics": RSI,
        "reconerr": "reconstruction_error",
    }
    mappings = [
        f"{table}::{table_path(data_dir, source)}::{archive_dir}/{table}"
        for table, source in sources.items()
    ]
    await_all(*start_archives(spark, mappings, _replay(spark)))

    def read_archive(table: str) -> DataFrame:
        df = Archive.at(f"{archive_dir}/{table}").read(spark)
        return df.select(
            lit(table).alias("table_name"),
            "symbol",
            "ts",
            col(value_columns[table]).alias("value"),
        )

    return union_series(*map(read_archive, sources))


def ticks_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert pipeline end to end and return the archived per-second RSI signals with their anomaly scores."""
    pipeline = AlertPipeline(
        work_folder(spark, "alerts"), trained_store(spark, data_dir)
    )
    await_all(
        *pipeline.start(stream_table(spark, data_dir, "price_messages"), _replay(spark))
    )
    return pipeline.alerts(spark).select(
        "symbol",
        "ts",
        "rsi",
        "overvalued",
        "undervalued",
        "scored",
        "reconstruction_error",
        "unreliable_rsi",
    )
