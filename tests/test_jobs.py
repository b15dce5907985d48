"""End-to-end tests that run jobs through the CLI with non-default settings."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import inline, size

from tests.comparison import assert_same_rows
from tests.helpers import (
    at,
    to_sorted_tuples,
    create_single_series_df,
    create_points_df,
)
from tickframe.cli import main
from tickframe.columns import SYMBOL_KEYS
from tickframe.functions.times import MINUTE
from tickframe.operators.gap_fill import FillPolicy
from tickframe.operators.metrics import MetricSettings, compute_metrics
from tickframe.operators.nested import flatten
from tickframe.operators.points import to_nested_points
from tickframe.queries import inputs
from tickframe.sources.examples import decode_example_messages, read_hourly
from tickframe.sources.metric_tables import DailyTable, NestedTable
from tickframe.streaming.sinks import FolderSink


@pytest.fixture
def job(spark):
    return lambda *args: main(" ".join(args).split(), spark)


def test_quote_files_are_backfilled(spark, job, tmp_path):
    lines = [
        f"{ticker},2000-01-01 00:00:{second:02}.000000,{second}"
        for ticker in "ABC"
        for second in (1, 31)
    ]
    (tmp_path / "quotes.csv").write_text(
        "\n".join(["ticker,time,ask,bid,ask_volume,bid_volume", *lines])
    )
    job(
        f"backfill-quotes --input {tmp_path}/quotes.csv --output {tmp_path}/out --symbols A B",
        "--bar-length 10 --lookback 40 --stop 2000-01-01T00:00:50",
    )
    metrics = flatten(
        NestedTable(f"{tmp_path}/out/metrics").read(spark),
        {"simple_moving_average": "double"},
    )
    expected_averages = [
        (ticker, average) for ticker in "AB" for average in (1, 1, 1, 8.5, 16)
    ]
    assert (
        to_sorted_tuples(metrics, "major_key", "simple_moving_average")
        == expected_averages
    )
    snapshots = spark.read.parquet(f"{tmp_path}/out/snapshots").select(
        "*", inline("members")
    )
    assert to_sorted_tuples(
        snapshots.filter("major_key = 'B'"),
        "span_start",
        "series_count",
        "bars.bar_last",
    ) == [
        (0, 2, [1, 1, 1, 31]),
        (10, 2, [1, 1, 31, 31]),
    ]
    reason_counts = (
        spark.read.parquet(f"{tmp_path}/out/dead_letters").groupBy("reason").count()
    )
    assert to_sorted_tuples(reason_counts, "reason", "count") == [
        ("bad_time", 1),
        ("missing_value", 3 * len(lines)),
    ]


def test_wide_backfill_appends_one_snapshot_per_span_and_cleans_up_temp_dirs(
    spark, job, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    for day in ("2000-01-01", "2000-01-02"):
        (tmp_path / day).write_text(
            "\n".join(f"T{i},{day} 00:00:00.000000,1,2,3,4" for i in range(625))
        )
        job(
            f"backfill-quotes --input {tmp_path}/{day} --output {tmp_path}/out --lookback 1 --stop {day}T00:00:01"
        )
    snapshots = spark.read.parquet(f"{tmp_path}/out/snapshots").withColumn(
        "size", size("members")
    )
    assert to_sorted_tuples(snapshots, "span_start", "size") == [
        (0, 2500),
        (86_400, 2500),
    ]
    assert NestedTable(f"{tmp_path}/out/metrics").read(spark).count() == 5000
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_wide_example_job_writes_one_message_and_cleans_up_temp_dirs(
    spark, job, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    series = {(f"T{i}", "a"): [(0, 1.0)] for i in range(2500)}
    to_nested_points(create_points_df(spark, series)).write.parquet(
        f"{tmp_path}/records"
    )
    job(
        f"live-examples --input {tmp_path}/records --checkpoint {tmp_path}/progress --messages {tmp_path}/topic",
        "--lookback 1 --span 1 --fill-limit 0 --final --files-per-batch 1",
    )
    messages = FolderSink(f"{tmp_path}/topic").read(spark)
    assert (messages.count(), decode_example_messages(messages).count()) == (1, 2500)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_examples_are_bootstrapped(spark, job, tmp_path):
    to_nested_points(
        create_single_series_df(spark, [(0, 7.0), (1, float("nan"))])
    ).write.parquet(f"{tmp_path}/records")
    command = f"bootstrap-examples --input {tmp_path}/records --output {tmp_path}/out --stop {at(6).isoformat()}"
    for invalid_args, expected_error in (
        ("--lookback 4 --span 3", "span length"),
        ("--lookback 3 --span 4", "lookback"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            job(command, "--bar-length 2", invalid_args)
    job(command, "--bar-length 2 --lookback 6 --span 4")
    examples = read_hourly(spark, f"{tmp_path}/out/examples").withColumn(
        "size", size("features")
    )
    assert to_sorted_tuples(examples, "timesteps", "size", "features.A-a-LAST") == [
        (2, 25, [0, 0]),
        (2, 25, [7, 0]),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "reason"
    ) == [("bad_number",)]


def test_days_can_be_built_in_any_order_and_backfill_resumes(
    spark, job, tmp_path, awkward_dir
):
    command = f"daily-metrics --input {awkward_dir}/prices.parquet --output {tmp_path}"
    for date_args in ("--date 2024-03-07", ""):
        job(command, "--bar-length 60 --lookback 600 --fill-limit 180", date_args)
    table = DailyTable(str(tmp_path))
    assert [path.name for path in tmp_path.glob("bar_date=2024-03-07/*")] == [
        "version=1"
    ]
    assert table.dates(spark)[-1] == date(2024, 3, 8)
    settings = MetricSettings(MINUTE, 10 * MINUTE, FillPolicy(limit=3 * MINUTE))
    single_run_df = compute_metrics(
        inputs.ticks(spark, awkward_dir), settings, SYMBOL_KEYS
    )
    assert_same_rows(table.read(spark).drop("bar_date"), single_run_df)


def test_heartbeats_close_point_stream_windows(spark, job, tmp_path):
    to_nested_points(
        create_single_series_df(spark, [(0, 7.0), (5, 1.0)])
    ).write.parquet(f"{tmp_path}/records")
    job(f"heartbeat --checkpoint {tmp_path}/progress --time {at(3).isoformat()}")
    job(
        f"live-examples --input {tmp_path}/records --checkpoint {tmp_path}/progress --table {tmp_path}/table",
        "--lookback 2 --span 2",
    )
    assert to_sorted_tuples(
        NestedTable(f"{tmp_path}/table").read(spark), "lower_window_boundary"
    ) == [(0,), (1,), (2,)]
