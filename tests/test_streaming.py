"""Test that streams match batch results across micro-batches, restarts and failures, and evict expired state."""

import time
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    greatest,
    percentile_approx,
    timestamp_micros,
    unix_millis,
)

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import at, create_df, to_sorted_tuples, create_single_series_df
from tickframe.columns import BAR_METRICS, SERIES_KEYS, SYMBOL_KEYS
from tickframe.functions.times import (
    DAY,
    EPOCH,
    MILLISECOND,
    MINUTE,
    SECOND,
    timestamp_literal,
    to_micros,
)
from tickframe.model.windows import WindowSettings
from tickframe.operators.blend import Baskets
from tickframe.operators.composite import VolumeWeightedPrice
from tickframe.operators.features import SPAN_MS_COLUMNS, explode_features
from tickframe.operators.gap_fill import FillPolicy, fill_points, drop_warmup_period
from tickframe.operators.metrics import MetricSettings, compute_metrics
from tickframe.operators.nested import nest
from tickframe.operators.points import to_nested_points
from tickframe.operators.sequences import build_sliding_sequences
from tickframe.plans.archive import Archive, start_archives
from tickframe.plans.instruments import start_instrument_metrics
from tickframe.plans.live_examples import span_files, start_live_examples
from tickframe.plans.live_metrics import start_live_metrics
from tickframe.plans.live_sequences import start_live_sequences
from tickframe.queries import ingest_sql, inputs, multiseries_sql, streams_sql
from tickframe.queries.history import example_summary_columns
from tickframe.queries.multiseries import load_instrument_settings
from tickframe.sources import schemas
from tickframe.sources.examples import decode_example_messages
from tickframe.sources.messages import METRIC_PAYLOAD_SCHEMA, decode
from tickframe.sources.metric_tables import NestedTable
from tickframe.sources.tables import read_table, stream_files, table_path
from tickframe.streaming import ticks
from tickframe.streaming.clock import LatenessPolicy
from tickframe.streaming.pace import EventTimeEstimator
from tickframe.streaming.points import (
    PointFeed,
    Quarantine,
    start_composite_metrics,
    start_validation,
)
from tickframe.streaming.run import StreamRun, await_all
from tickframe.streaming.sinks import FolderSink
from tickframe.streaming.windows import MetricFeed, start_model_windows

FILL = FillPolicy(limit=MINUTE)


class StreamHarness:
    """Manage the input directory, checkpoint and output sink for a streaming test."""

    def __init__(self, spark, base_dir, data_dir):
        self.spark = spark
        self.folder = base_dir
        self.data_dir = data_dir
        self.input = base_dir / "input"
        self.input.mkdir()
        self.run = StreamRun(
            f"{base_dir}/checkpoint", state_partitions=2, state_shards=3
        )
        self.sink = FolderSink(f"{base_dir}/output")

    def stream(self, schema=schemas.MESSAGES):
        return stream_files(self.spark, str(self.input), schema)

    def in_instalments(self, table, start_job, order="publish_time", redeliver=True):
        """Deliver a table in three parts, restarting the job for each and optionally redelivering earlier messages."""
        rows = pq.read_table(table_path(self.data_dir, table))
        rows = rows.sort_by(order) if order else rows
        size = len(rows) // 3 + 1
        for part in range(3):
            duplicates = rows[: part * size][::-7] if redeliver and part else rows[:0]
            pq.write_table(
                pa.concat_tables([rows.slice(part * size, size), duplicates]),
                self.input / f"{part}.parquet",
            )
            config = replace(
                self.run, final=part == 2, disorder=SECOND if order else None
            )
            await_all(start_job(self.stream(schemas.TABLES[table]), config))

    def assert_output(self, statement, transform=lambda df: df, least_batches=3):
        expected = run_sql(self.data_dir, statement)
        assert len(list(self.folder.glob("output/batch=*"))) >= least_batches
        assert_same_rows(
            transform(self.spark.read.parquet(self.sink.path)).select(
                *expected.column_names
            ),
            expected,
        )


@pytest.fixture
def rig(spark, tmp_path, awkward_dir):
    return StreamHarness(spark, tmp_path, awkward_dir)


def test_live_metrics_resume_from_checkpoint(rig):
    rig.in_instalments(
        "price_messages",
        lambda stream, config: start_live_metrics(
            ticks.TickFeed(stream), rig.sink, config
        ),
    )
    rig.assert_output(
        f"SELECT * EXCLUDE (end_timestamp) FROM ({streams_sql.LIVE_METRICS})",
        lambda messages_df: decode(messages_df, METRIC_PAYLOAD_SCHEMA.from_own_job()),
    )


def test_gap_fill_resumes_from_checkpoint(rig):
    rig.in_instalments(
        "price_messages",
        lambda stream, config: ticks.start_gap_fill(
            ticks.TickFeed(stream), SECOND, FILL, rig.sink, config
        ),
    )
    rig.assert_output(streams_sql.LIVE_FILLED_TICKS)


def test_gap_fill_until_stop_time_resumes_from_checkpoint(rig):
    def start_job(stream, config):
        fill = FillPolicy(until=stop_time)
        return ticks.start_gap_fill(
            ticks.TickFeed(stream), SECOND, fill, rig.sink, config, warmup_end
        )

    decoded_df = ticks.TickFeed(
        read_table(rig.spark, rig.data_dir, "price_messages")
    ).decoded()
    points_df = (
        decoded_df.filter(~LatenessPolicy().is_late())
        .distinct()
        .select("symbol", "ts", "value")
    )
    p10_ms, p90_ms = points_df.agg(
        percentile_approx(unix_millis("ts"), [0.1, 0.9])
    ).first()[0]
    warmup_end = EPOCH + p10_ms * MILLISECOND
    stop_time = EPOCH + p90_ms * MILLISECOND
    rig.in_instalments("price_messages", start_job)
    clamped_df = points_df.withColumn(
        "ts", greatest("ts", timestamp_literal(warmup_end - DAY))
    )
    expected = drop_warmup_period(
        fill_points(clamped_df, SECOND, FillPolicy(until=stop_time), SYMBOL_KEYS),
        warmup_end,
    )
    assert_same_rows(rig.spark.read.parquet(rig.sink.path).drop("batch"), expected)


@pytest.mark.parametrize("overlapping", [True, False], ids=["sliding", "tumbling"])
def test_partial_sequences_match_batch_result(rig, overlapping):
    settings = MetricSettings(fill=None, indicators=[])
    snapshot_sink = FolderSink(f"{rig.folder}/snapshots")

    def start_job(stream, config):
        feed = ticks.TickFeed(stream)
        return start_live_sequences(
            feed,
            rig.sink,
            snapshot_sink,
            config,
            4 * SECOND,
            settings,
            True,
            overlapping,
        )

    rig.in_instalments("price_messages", start_job)
    expected_bars = run_sql(
        rig.data_dir,
        f"SELECT *, epoch_us(window_start) AS us FROM ({streams_sql.LIVE_BARS})",
    )
    bars_df = rig.spark.createDataFrame(expected_bars).withColumn(
        "window_start", timestamp_micros("us")
    )
    expected = build_sliding_sequences(
        bars_df,
        4 * SECOND,
        SECOND if overlapping else 4 * SECOND,
        BAR_METRICS,
        SYMBOL_KEYS,
    ).toArrow()
    assert_same_rows(rig.spark.read.parquet(rig.sink.path).drop("batch"), expected)
    counts = (
        rig.spark.read.parquet(snapshot_sink.path)
        .agg(count("*"), F.sum("series_count"))
        .first()
    )
    assert counts == (len(expected["span_start"].unique()), len(expected))


def test_instrument_metrics_match_batch_result(rig):
    settings = load_instrument_settings(rig.spark, rig.data_dir)
    quarantine = Quarantine(f"{rig.folder}/invalid")

    def start_job(stream, config):
        return start_instrument_metrics(
            PointFeed(stream, quarantine), settings, rig.sink, config
        )

    rig.in_instalments("data_points", start_job, order="ts", redeliver=False)
    rig.assert_output(multiseries_sql.SERIES_AND_COMPOSITE_METRICS)
    counts_sql = f"SELECT reason, count(*) AS count FROM ({streams_sql.VALIDATED_RECORDS}) WHERE NOT is_valid GROUP BY reason"
    assert_same_rows(quarantine.counts(rig.spark), run_sql(rig.data_dir, counts_sql))


def test_strict_validation_fails_before_writing_output(rig):
    to_nested_points(
        create_single_series_df(rig.spark, [(0, 1.0), (1, float("nan"))])
    ).write.parquet(f"{rig.input}/first")
    with pytest.raises(StreamingQueryException, match="bad_number"):
        await_all(
            start_validation(
                PointFeed(rig.stream(schemas.POINT_RECORDS), strict=True),
                rig.sink,
                rig.run,
            )
        )
    assert rig.sink.read(rig.spark).isEmpty()


def test_blended_index_resumes_from_checkpoint(rig):
    baskets = Baskets.of(read_table(rig.spark, rig.data_dir, "index_weights"))
    rig.in_instalments(
        "price_messages",
        lambda stream, config: ticks.start_blended_index(
            ticks.TickFeed(stream), baskets, SECOND, FILL, rig.sink, config
        ),
    )
    rig.assert_output(streams_sql.LIVE_INDEX_VALUES)


def test_lateness_report_resumes_from_checkpoint(rig):
    rig.in_instalments(
        "price_messages",
        lambda stream, config: config.start(
            ticks.build_lateness_report(ticks.TickFeed(stream), config), rig.sink
        ),
    )
    rig.assert_output(
        streams_sql.LATENESS,
        lambda df: df.withColumnRenamed("window_start", "publish_minute"),
    )


def test_model_windows_resume_from_checkpoint(rig):
    rig.in_instalments(
        "metric_messages",
        lambda stream, config: start_model_windows(
            MetricFeed(stream), WindowSettings(), rig.sink, config
        ),
    )
    rig.assert_output(streams_sql.LIVE_WINDOWS)


def test_bars_tolerate_out_of_order_input_when_closed_only_by_heartbeats(rig):
    def start_job(stream, config):
        feed = ticks.TickFeed(stream)
        return config.start(ticks.build_closed_bars(feed, SECOND, config), rig.sink)

    rig.in_instalments("price_messages", start_job, order=None)
    rig.assert_output(streams_sql.LIVE_BARS, least_batches=1)


def test_vwap_joins_inputs_across_micro_batches(rig):
    def start_job(stream, config):
        feed = PointFeed(stream)
        metric = VolumeWeightedPrice()
        return start_composite_metrics(
            feed, metric.properties, SECOND, 5 * MINUTE, [metric], rig.sink, config
        )

    rig.in_instalments("data_points", start_job, order=None, redeliver=False)
    rig.assert_output(streams_sql.LIVE_VOLUME_WEIGHTED_PRICES, least_batches=1)


def test_example_sinks_are_consistent_across_restarts(rig):
    settings = MetricSettings(SECOND, 5 * SECOND, FillPolicy(limit=SECOND, carry=False))
    table = NestedTable(f"{rig.folder}/table")
    file_sink = span_files(f"{rig.folder}/files")

    def start_job(stream, config):
        return start_live_examples(
            PointFeed(stream), settings, 5 * SECOND, config, table, file_sink, rig.sink
        )

    rig.in_instalments("data_points", start_job, order="ts", redeliver=False)
    examples_df = file_sink.read(rig.spark)
    assert len(list(rig.folder.glob("files/batch=*"))) >= 3
    summary_df = examples_df.select(
        *SPAN_MS_COLUMNS, *SERIES_KEYS, *example_summary_columns()
    )
    assert_same_rows(summary_df, run_sql(rig.data_dir, streams_sql.LIVE_EXAMPLES))
    assert_same_rows(
        explode_features(decode_example_messages(rig.sink.read(rig.spark))),
        explode_features(examples_df),
    )
    assert (
        len(list(rig.folder.glob("files/*/span_start_ms=*/span_end_ms=*")))
        == rig.sink.read(rig.spark).count()
    )
    expected = nest(compute_metrics(inputs.points(rig.spark, rig.data_dir), settings))
    assert_same_rows(table.read(rig.spark).drop("bar_date"), expected)


@pytest.mark.parametrize("horizon", [None, DAY])
def test_archive_deduplicates_messages_and_preserves_all_columns(rig, horizon):
    mapping = f"m::{rig.input}::{rig.folder}/metrics"
    rig.in_instalments(
        "metric_messages",
        lambda _, config: start_archives(rig.spark, [mapping], config, horizon=horizon)[
            0
        ],
    )
    expected = run_sql(
        rig.data_dir,
        f"SELECT * EXCLUDE (message_id) FROM ({ingest_sql.METRIC_RECORDS})",
    )
    assert_same_rows(
        Archive.at(f"{rig.folder}/metrics").read(rig.spark).drop("date"), expected
    )


@pytest.mark.parametrize(
    "mappings", [["in::out"], ["a::in::unknown"], ["a::in::prices", "a::in::metrics"]]
)
def test_invalid_archive_mappings_are_rejected(rig, mappings):
    with pytest.raises(ValueError):
        start_archives(rig.spark, mappings, rig.run)


@pytest.fixture
def one_tick(rig):
    message = (1, at(0.6), "946684800500", '{"symbol": "A", "value": 2.0}')
    create_df(rig.spark, [message], schemas.MESSAGES).write.parquet(
        f"{rig.input}/first"
    )
    return ticks.TickFeed(rig.stream())


@pytest.mark.parametrize(
    "fill",
    [FillPolicy(limit=3 * SECOND), FillPolicy(until=at(4))],
    ids=["limit", "stop time"],
)
def test_idle_symbol_is_gap_filled_then_evicted_from_state(rig, one_tick, fill):
    def run_with_heartbeat(second):
        rig.run.send_heartbeat(rig.spark, at(second))
        job = ticks.start_gap_fill(one_tick, SECOND, fill, rig.sink, rig.run)
        await_all(job)
        filled_rows = to_sorted_tuples(
            rig.spark.read.parquet(rig.sink.path).filter("is_gap_fill"), "ts"
        )
        return [ts for (ts,) in filled_rows], any(
            op.numRowsTotal for op in job.query.lastProgress.stateOperators
        )

    assert run_with_heartbeat(2.5) == ([1.999], True)
    assert run_with_heartbeat(3) == ([1.999, 2.999], True)
    assert run_with_heartbeat(4) == ([1.999, 2.999, 3.999], False)


def test_running_job_automatically_gap_fills_idle_source_across_restarts(rig, one_tick):
    feed = replace(one_tick, lateness=LatenessPolicy(SECOND))
    sink = replace(rig.sink, schema="ts timestamp")
    with pytest.raises(ValueError, match="disorder"):
        ticks.start_gap_fill(
            feed, SECOND, FILL, sink, replace(rig.run, interval=SECOND)
        )
    timestamps = []
    for _ in range(2):
        job = ticks.start_gap_fill(
            feed, SECOND, FILL, sink, replace(rig.run, interval=SECOND, disorder=SECOND)
        )
        min_rows = len(timestamps) + 5
        deadline = time.monotonic() + 120
        while (
            len(timestamps) < min_rows
            and time.monotonic() < deadline
            and not job.wait(1)
        ):
            timestamps = to_sorted_tuples(sink.read(rig.spark), "ts")
        job.stop()
        assert len(timestamps) >= min_rows
        await_all(ticks.start_gap_fill(feed, SECOND, FILL, sink, rig.run))
        timestamps = to_sorted_tuples(sink.read(rig.spark), "ts")
    assert [ts for (ts,) in timestamps] == pytest.approx(
        [0.5, *(second + 0.999 for second in range(1, len(timestamps)))]
    )


def test_event_time_estimate_follows_batch_quantiles_and_wall_clock_when_idle():
    def make_stats(row_count, median, upper_quantile=None):
        return {
            "rows": row_count,
            "of_1": to_micros(at(median) - EPOCH),
            "of_100": upper_quantile and to_micros(at(upper_quantile) - EPOCH),
        }

    estimator, estimates = EventTimeEstimator(), []
    batches = [
        None,
        make_stats(3, 10),
        make_stats(1, 10**6),
        make_stats(200, 15, 20),
        make_stats(2, 5),
        {"rows": 0},
    ]
    for index, batch_stats in enumerate(batches):
        estimator.advance(at(1000 + 2 * index), batch_stats)
        estimates.append(estimator.reached)
    assert estimates == [None, *map(at, [10, 12, 20, 20, 22])]


def test_late_data_for_closed_window_is_reported(rig, one_tick):
    def run_and_get_dropped_counts():
        await_all(
            rig.run.start(ticks.build_closed_bars(one_tick, SECOND, rig.run), rig.sink)
        )
        return to_sorted_tuples(rig.run.overdue(rig.spark), "dropped")

    rig.run.send_heartbeat(rig.spark, at(100))
    assert run_and_get_dropped_counts() == []
    late_message = (2, at(1.6), "946684801500", '{"symbol": "A", "value": 3.0}')
    create_df(rig.spark, [late_message], schemas.MESSAGES).write.parquet(
        f"{rig.input}/second"
    )
    assert run_and_get_dropped_counts() == [(1,)]


def test_retry_after_post_write_failure_produces_no_duplicates(rig, one_tick):
    def write_then_fail(batch_df, batch_id):
        rig.sink(batch_df, batch_id)
        raise OSError("made-up failure")

    final_config = replace(rig.run, final=True)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_all(start_live_metrics(one_tick, write_then_fail, final_config))
    await_all(start_live_metrics(one_tick, rig.sink, final_config))
    counts = (
        rig.sink.read(rig.spark).agg(count("*"), count_distinct("message_id")).first()
    )
    assert tuple(counts) == (61, 61)


def test_pre_epoch_points_are_not_dropped_as_late(rig):
    pre_epoch_offset = -80 * 365 * 86_400
    to_nested_points(
        create_single_series_df(rig.spark, [(pre_epoch_offset, 1.0)])
    ).write.parquet(f"{rig.input}/first")
    feed = PointFeed(rig.stream(schemas.POINT_RECORDS))
    table = NestedTable(f"{rig.folder}/table")
    settings = MetricSettings(SECOND, SECOND, FillPolicy(limit=SECOND))
    await_all(
        start_live_examples(
            feed, settings, SECOND, replace(rig.run, final=True), table=table
        )
    )
    assert to_sorted_tuples(table.read(rig.spark), "lower_window_boundary") == [
        (pre_epoch_offset,),
        (pre_epoch_offset + 1,),
    ]
