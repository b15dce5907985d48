"""Tasks stay small as the input grows, and rows are expanded only after the shuffle."""

import re
import tracemalloc
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, input_file_name, struct, to_json

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import at, create_df, to_sorted_tuples, plan_of, create_points_df
from tickframe import session, storage
from tickframe.columns import SERIES_KEYS, SYMBOL_KEYS
from tickframe.functions.times import SECOND, Grid
from tickframe.operators import blocks, metrics
from tickframe.operators.bars import bars
from tickframe.operators.blend import Baskets
from tickframe.operators.gap_fill import FillPolicy
from tickframe.operators.metrics import (
    MetricSettings,
    build_filled_bars,
    compute_metrics_from_blocks,
)
from tickframe.operators.points import to_nested_points
from tickframe.operators.sequences import blocks_to_full_sequences
from tickframe.plans import daily, history
from tickframe.plans.archive import Archive
from tickframe.plans.live_examples import span_files, start_live_examples
from tickframe.plans.live_sequences import start_live_sequences
from tickframe.queries import indicators, indicators_sql, inputs, multiseries
from tickframe.sources.messages import build_envelope_columns
from tickframe.sources.metric_tables import DailyTable
from tickframe.sources.tables import stream_table
from tickframe.streaming.points import PointFeed
from tickframe.streaming.run import StreamRun, await_all
from tickframe.streaming.ticks import TickFeed, start_blended_index


def get_hash_shuffles(plan):
    """Return the key names and partition count of each hash shuffle, last shuffle first."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), ", plan)
    return [
        (re.findall(r"(\w+)#", keys), int(partitions)) for keys, partitions in matches
    ]


@pytest.fixture
def written(monkeypatch):
    """Capture the query plan of each table the library writes and return a lookup by column name."""
    plans, original_writer = {}, storage.writer

    def recording_writer(df):
        plans[frozenset(df.columns)] = plan_of(df)
        return original_writer(df)

    monkeypatch.setattr(storage, "writer", recording_writer)
    return lambda column: next(
        plan for columns, plan in plans.items() if column in columns
    )


@pytest.fixture
def replay(tmp_path):
    return StreamRun(f"{tmp_path}/progress", final=True, state_partitions=2)


def test_live_examples_are_not_reshuffled_before_write(
    spark, tmp_path, replay, written
):
    series = {
        (key, "a"): [(second, float(second)) for second in range(30)] for key in "AB"
    }
    to_nested_points(create_points_df(spark, series)).write.parquet(
        f"{tmp_path}/data_points.parquet"
    )
    feed = PointFeed(stream_table(spark, str(tmp_path), "data_points"))
    files = span_files(f"{tmp_path}/files")
    settings = MetricSettings(SECOND, SECOND, None, [])
    plans = []

    def record_plan(batch_df, batch_id):
        plans.append(plan_of(batch_df))

    await_all(
        start_live_examples(
            feed, settings, 3 * SECOND, replay, files=files, messages=record_plan
        )
    )
    assert [
        get_hash_shuffles(plan)[0][0] for plan in (*plans, written("features"))
    ] == [[blocks.SLICE]] * 2
    assert len(list(tmp_path.glob("files/*/*/*/*.zstd.parquet"))) == 28
    expected = [([second, second + 1, second + 2],) for second in range(28)]
    assert (
        to_sorted_tuples(
            files.read(spark).filter("major_key = 'B'"), "features.B-a-LAST"
        )
        == expected
    )


@pytest.mark.parametrize(("series", "spans_per_slice"), [(1, 12), (10**9, 1)])
def test_time_slices_shrink_as_series_count_grows_and_preserve_spans(
    spark, series, spans_per_slice
):
    seconds = spark.range(-40, 40).filter("id != 7")
    ticks = seconds.selectExpr(
        "'A' AS symbol", "timestamp_seconds(id) AS ts", "double(id) AS value"
    )
    bar_blocks = blocks.Blocks.cut(
        bars(ticks, SECOND, SYMBOL_KEYS), SYMBOL_KEYS, Grid(SECOND), history=2
    )
    sliced_df = blocks_to_full_sequences(
        bar_blocks.in_time_slices(series), 3, ["bar_last"]
    )
    assert max(to_sorted_tuples(sliced_df.groupBy(blocks.SLICE).count(), "count")) == (
        spans_per_slice,
    )
    assert_same_rows(
        sliced_df.drop(blocks.SLICE),
        blocks_to_full_sequences(bar_blocks, 3, ["bar_last"]),
    )


@pytest.fixture
def small_tasks(monkeypatch, awkward_dir):
    """Simulate a large input: the edge-case ticks need ten tasks before any step expands the rows."""
    estimated_rows = (
        Path(awkward_dir, "prices.parquet").stat().st_size
        // session.STORED_BYTES_PER_ROW
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", estimated_rows // 10)


def assert_shuffle_partitions_scaled(plan):
    """Assert that every hash shuffle has more partitions than the session default of eight."""
    assert min(partitions for _, partitions in get_hash_shuffles(plan)) > 8


def test_partition_estimate_scales_with_input_and_is_none_for_unknown_size(
    spark, awkward_dir, small_tasks
):
    ticks = inputs.ticks(spark, awkward_dir)
    assert session.estimate_partitions(ticks) in (10, 11)
    assert (
        session.estimate_partitions(ticks.union(ticks))
        == session.estimate_partitions(ticks, growth=2)
        >= 20
    )
    assert (
        session.estimate_partitions(spark.createDataFrame([(1,)], "value int")) is None
    )


def test_all_metrics_match_reference_with_many_partitions(
    spark, awkward_dir, small_tasks
):
    result = indicators.all_metrics(spark, awkward_dir)
    assert_shuffle_partitions_scaled(plan_of(result))
    assert_same_rows(result, run_sql(awkward_dir, indicators_sql.ALL_METRICS))


def test_daily_build_scales_partitions_and_writes_zstd(
    spark, awkward_dir, tmp_path, small_tasks, written
):
    table = DailyTable(str(tmp_path))
    settings = MetricSettings(indicators=[])
    daily.build_day(inputs.ticks(spark, awkward_dir), date(2024, 3, 7), table, settings)
    assert_shuffle_partitions_scaled(written("bar_last"))
    assert list(tmp_path.glob("*/*/*.zstd.parquet"))


@pytest.fixture
def midnight_ticks(spark):
    """Two symbols with two ticks per second and 100-second gaps, spanning several blocks around midnight."""
    quarter_seconds = spark.range(-12_000, 12_000).filter("pmod(id + 100, 1280) >= 400")
    ts_expr = f"timestamp_millis({int(at(0).timestamp()) * 1000} + id * 250) AS ts"
    return quarter_seconds.selectExpr(
        "string(pmod(id, 2)) AS symbol", ts_expr, "double(pmod(id * id, 23)) AS value"
    )


@pytest.mark.parametrize(
    "fill", [FillPolicy(limit=60 * SECOND), None], ids=["filled", "unfilled"]
)
def test_daily_build_shuffles_ticks_once_and_never_shuffles_bars(
    spark, midnight_ticks, tmp_path, written, fill
):
    table = DailyTable(str(tmp_path))
    settings = MetricSettings(
        fill=fill,
        indicators=[indicators.max_drawdown],
        aggregates={"mean": avg("value")},
    )
    assert len(daily.backfill(midnight_ticks, table, settings)) == 2
    assert [keys for keys, _ in get_hash_shuffles(written("bar_last"))] == [
        ["symbol", blocks.BLOCK_START]
    ]
    assert_same_rows(
        table.read(spark).drop("bar_date"),
        metrics.compute_metrics(midnight_ticks, settings, SYMBOL_KEYS),
    )


def test_dense_blocks_are_preaggregated_before_block_shuffle(
    midnight_ticks, monkeypatch
):
    monkeypatch.setattr(metrics, "CROWDED_BLOCK_POINTS", 1000)
    plan = plan_of(
        metrics.compute_metrics_in_blocks(
            midnight_ticks, MetricSettings(indicators=[]), SYMBOL_KEYS
        )
    )
    assert [keys for keys, _ in get_hash_shuffles(plan)] == [
        ["symbol", blocks.BLOCK_START],
        ["window_start", "symbol"],
    ]


def test_index_indicators_shuffle_prices_and_values_but_not_memberships(
    spark, awkward_dir, small_tasks
):
    plan = plan_of(multiseries.blended_index_indicators(spark, awkward_dir))
    assert [keys for keys, _ in get_hash_shuffles(plan)[:2]] == [
        ["index_name", "block_start"],
        ["window_end"],
    ]
    assert_shuffle_partitions_scaled(plan)


def test_bootstrapped_examples_are_built_in_hourly_shards(spark, tmp_path, written):
    series = {
        (key, "a"): [(second, float(second)) for second in range(3500, 3700)]
        for key in "AB"
    }
    records = to_nested_points(create_points_df(spark, series))
    bar = 7 * SECOND
    spans = history.bootstrap_examples(
        records, str(tmp_path), bar, bar, 2 * bar, at(3700), shards=2
    ).spans
    assert "map_from_arrays" in written("features").partition("Exchange")[0]
    span_rows = to_sorted_tuples(
        spans.withColumn("file", input_file_name()), "span_end_ms", "file_hour", "file"
    )
    span_ends = [
        (end / 1000 - at(0).timestamp(), hour)
        for end, hour, _ in sorted(set(span_rows))
    ]
    assert len(span_rows) == 2 * len(span_ends) and set(
        np.diff([end for end, _ in span_ends])
    ) == {7}
    assert all(hour < end <= hour + 3600 for end, hour in span_ends)
    assert sorted(hour for hour, _ in {row[1:] for row in span_rows}) == [
        0,
        0,
        3600,
        3600,
    ]


def test_custom_rolling_metric_partitions_scale_with_input(
    spark, awkward_dir, small_tasks
):
    assert_shuffle_partitions_scaled(
        plan_of(indicators.custom_rolling_metric(spark, awkward_dir))
    )


def test_backfilled_snapshots_are_built_without_shuffling_sequences(
    spark, tmp_path, written
):
    # The quotes are synthetic test data.
    (tmp_path / "quotes").write_text(
        "\n".join(f"{ticker},2000-01-01 00:00:00.000000,1,2,3,4" for ticker in "AB")
    )
    output = history.backfill_quotes(
        spark, f"{tmp_path}/quotes", f"{tmp_path}/out", SECOND, 3 * SECOND, at(30)
    )
    assert [keys for keys, _ in get_hash_shuffles(written("members"))] == [
        [blocks.SLICE]
    ]
    assert to_sorted_tuples(output.spans, "span_start", "series_count") == [
        (second, 8) for second in range(28)
    ]


@pytest.fixture
def tick_feed(spark, tmp_path):
    """A feed of two symbols, each with one tick per second for thirty seconds."""
    rows = [
        (symbol, at(second), float(second)) for symbol in "AB" for second in range(30)
    ]
    ticks = create_df(spark, rows, "symbol string, ts timestamp, value double")
    messages = ticks.select(
        *build_envelope_columns(
            SYMBOL_KEYS, col("ts"), to_json(struct("symbol", "value"))
        )
    )
    messages.write.parquet(f"{tmp_path}/price_messages.parquet")
    return TickFeed(stream_table(spark, str(tmp_path), "price_messages"))


def test_live_snapshots_are_built_without_shuffling_sequences(tick_feed, replay):
    batches = []

    def record_batch(batch_df, batch_id):
        batches.append((get_hash_shuffles(plan_of(batch_df))[0][0], batch_df.count()))

    await_all(
        start_live_sequences(
            tick_feed,
            record_batch,
            record_batch,
            replay,
            3 * SECOND,
            MetricSettings(SECOND, SECOND, None, []),
        )
    )
    assert batches == [([blocks.SLICE], 56), ([blocks.SLICE], 28)]


def test_instrument_metrics_partitions_scale_with_input(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    settings = multiseries.load_instrument_settings(spark, awkward_dir)
    assert_shuffle_partitions_scaled(
        plan_of(
            settings.rows(
                build_filled_bars(inputs.points(spark, awkward_dir), settings.series)
            )
        )
    )


def test_blended_index_does_not_shuffle_after_broadcast_join(spark, awkward_dir):
    plan = plan_of(multiseries.blended_index(spark, awkward_dir))
    assert "Exchange" not in plan.partition("BroadcastHashJoin")[0]


def test_bollinger_bands_partitions_scale_with_input(spark, awkward_dir, small_tasks):
    assert_shuffle_partitions_scaled(
        plan_of(indicators.bollinger_bands(spark, awkward_dir))
    )


def test_ema_partitions_scale_with_input(spark, awkward_dir, small_tasks):
    assert_shuffle_partitions_scaled(plan_of(indicators.ema(spark, awkward_dir)))


def test_sma_partitions_scale_with_input(spark, awkward_dir, small_tasks):
    assert_shuffle_partitions_scaled(plan_of(indicators.sma(spark, awkward_dir)))


def test_rolling_stddev_partitions_scale_with_input(spark, awkward_dir, small_tasks):
    assert_shuffle_partitions_scaled(
        plan_of(indicators.rolling_stddev(spark, awkward_dir))
    )


def test_rsi_partitions_scale_with_input(spark, awkward_dir, small_tasks):
    assert_shuffle_partitions_scaled(plan_of(indicators.rsi(spark, awkward_dir)))


def test_micro_batch_partitions_scale_with_bar_count(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    ticks = spark.range(1000).selectExpr(
        "'A' AS symbol", "timestamp_seconds(id) AS ts", "1D AS value"
    )
    bar_blocks = blocks.Blocks.cut(
        bars(ticks, SECOND, SYMBOL_KEYS),
        SYMBOL_KEYS,
        Grid(SECOND),
        MetricSettings().reach,
    )
    batch_df = bar_blocks.rows.localCheckpoint()
    with session.cached(batch_df):
        assert batch_df.count() == 1000
        assert_shuffle_partitions_scaled(
            plan_of(
                compute_metrics_from_blocks(
                    bar_blocks.with_rows(batch_df), MetricSettings()
                ).rows
            )
        )


def test_live_blended_index_partitions_scale_with_input(
    spark, tick_feed, replay, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 6)
    weights = create_df(
        spark,
        [("I", "A", 1.0), ("I", "B", 2.0)],
        "index_name string, symbol string, weight double",
    )
    plans, values = [], []

    def record_batch(batch_df, batch_id):
        plans.append(plan_of(batch_df))
        values.extend(to_sorted_tuples(batch_df, "index_value"))

    await_all(
        start_blended_index(
            tick_feed,
            Baskets.of(weights),
            SECOND,
            FillPolicy(limit=SECOND),
            record_batch,
            replay,
        )
    )
    assert_shuffle_partitions_scaled(plans[0])
    assert values == [(3.0 * second,) for second in (*range(30), 29)]


@pytest.mark.parametrize("final", [True, False])
def test_state_rows_are_counted_only_in_non_final_runs(
    spark, tick_feed, tmp_path, final
):
    archive = Archive.at(f"{tmp_path}/prices")
    redelivered_df = tick_feed.messages.union(tick_feed.messages)
    job = archive.start(
        redelivered_df,
        StreamRun(f"{tmp_path}/progress", final=final, state_partitions=2),
    )
    await_all(job)
    assert archive.read(spark).count() == 60
    assert [
        operator.numRowsTotal for operator in job.query.lastProgress.stateOperators
    ] == [0 if final else 60]
