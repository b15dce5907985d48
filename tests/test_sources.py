"""Test readers, writers and their round trips."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import assert_true, col, input_file_name

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    at,
    create_df,
    to_sorted_tuples,
    create_single_series_df,
    create_points_df,
)
from tickframe import storage
from tickframe.columns import BAR_METRICS, INTEGER_METRICS, published_name
from tickframe.functions import readings
from tickframe.functions.times import SECOND
from tickframe.operators import points
from tickframe.operators.bars import bars
from tickframe.operators.features import explode_features, build_series_features
from tickframe.operators.sequences import build_full_sequences
from tickframe.queries import inputs_sql, nested, nested_sql
from tickframe.session import run_concurrently
from tickframe.sources import examples, messages, quotes, schemas, tables
from tickframe.sources.metric_tables import DailyTable, NestedTable


def test_tick_field_names_and_minor_key_are_configurable(spark):
    messages_df = create_df(
        spark,
        [(1, at(1), "946684800500", '{"pair": "AB", "mid.price": "2.5"}')],
        schemas.MESSAGES,
    )
    ticks_df = messages.decode_ticks(
        messages_df,
        messages.build_tick_payload_schema("pair", "mid.price"),
        minor_key="Mid",
    )
    assert to_sorted_tuples(ticks_df, "symbol", "minor_key", "ts", "value") == [
        ("AB", "Mid", 0.5, 2.5)
    ]


def test_csv_files_are_parsed_into_points_and_dead_letters(spark, tmp_path):
    # The second line has a deliberately unterminated quote (synthetic test data).
    time = "2000-01-01 00:00:01.000999"
    (tmp_path / "a.csv").write_text(
        f'AB,{time},1.5,1.4,,2\n"AB,{time},1,1,1,1\nCD,{time},7,7,7,7\n'
    )
    parsed_df = quotes.parse_quotes(quotes.read_lines(spark, str(tmp_path)))
    points_df = quotes.quotes_to_points(parsed_df, tickers=["AB"])
    assert to_sorted_tuples(points_df, "minor_key", "ts", "value") == [
        ("ASK", 1, 1.5),
        ("BID", 1, 1.4),
        ("BID_VOLUME", 1, 2),
    ]
    rejected_df = quotes.get_dead_letters(parsed_df)
    assert to_sorted_tuples(rejected_df, "field", "reason") == [
        ("ASK_VOLUME", "missing_value"),
        ("line", "bad_shape"),
    ]
    assert rejected_df.first().file_name.endswith("a.csv")


@pytest.mark.parametrize(
    ("kind", "value", "field"),
    [
        ("int", 3, "int_val"),
        ("bigint", 3, "long_val"),
        ("float", 0.5, "float_val"),
        ("decimal(5,2)", Decimal("0.25"), "num_as_string"),
    ],
)
def test_points_round_trip_through_json_records(spark, tmp_path, kind, value, field):
    points.to_nested_points(
        create_single_series_df(spark, [(1.5, value)], kind)
    ).write.json(f"{tmp_path}/records")
    (tmp_path / "records" / "cut.json").write_text('{"major_key": "made up and cut o')
    records_df = tables.read_point_records(spark, f"{tmp_path}/records", "json")
    flat_df = points.to_numeric_points(records_df, {"field": readings.value_type()})
    assert to_sorted_tuples(flat_df, "major_key", "ts", "value", "field") == [
        ("A", 1.5, float(value), field)
    ]


def test_nested_points_are_valid_input_for_typed_point_jobs(spark):
    records_df = points.to_nested_points(
        create_single_series_df(spark, [(1, 2.0)]).drop("is_gap_fill")
    )
    flat_df = points.to_numeric_points(
        records_df, {name: col(name) for name in ("record_id", "metadata")}
    )
    assert to_sorted_tuples(
        flat_df, "ts", "value", "is_gap_fill", "record_id", "metadata"
    ) == [(1, 2, False, None, None)]


def test_strict_validation_fails_only_on_invalid_records(spark, tmp_path):
    valid_df = points.to_nested_points(create_single_series_df(spark, [(0, 1.0)]))
    assert_same_rows(
        points.validate(valid_df, f"{tmp_path}/none", strict=True).valid, valid_df
    )
    mixed_df = valid_df.unionByName(
        points.to_nested_points(create_single_series_df(spark, [(0, "open")], "string"))
    )
    with pytest.raises(points.InvalidPointError, match="categorical"):
        points.validate(mixed_df, f"{tmp_path}/one", strict=True)
    quarantined_df = spark.read.parquet(f"{tmp_path}/one")
    assert to_sorted_tuples(quarantined_df, "reading.categorical_val", "reason") == [
        ("open", "categorical")
    ]


def test_read_query_uses_and_validates_custom_time_column(spark):
    statement = "SELECT :name AS symbol, TIMESTAMP_NTZ '2000-01-01 00:00:05' AS seen"
    df = tables.read_query(spark, statement, "seen", {"name": "AB"})
    assert to_sorted_tuples(df, *df.columns) == [("AB", 5)]
    with pytest.raises(ValueError, match="not a timestamp"):
        tables.read_query(spark, "SELECT 1 AS seen", "seen")


def test_nested_table_is_created_then_appended_to(spark, tmp_path):
    table = NestedTable.for_run(
        str(tmp_path), "metrics", "demo", datetime(2024, 3, 5, 1, 2, 3)
    )
    assert table.path.endswith("/metrics_demo_2024_03_05_01_02_03")
    assert table.read(spark).isEmpty()
    for second in (0, -1):
        table.append(bars(create_single_series_df(spark, [(second, 1.0)]), SECOND))
    stored_rows = to_sorted_tuples(
        table.read(spark), "lower_window_boundary", "bar_date"
    )
    assert stored_rows == [(-1, date(1999, 12, 31)), (0, date(2000, 1, 1))]


def test_daily_table_replaces_partition_atomically(spark, tmp_path):
    table = DailyTable(str(tmp_path))
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    table.replace(first_day, spark.range(3))
    table.replace(second_day, spark.range(10, 11))
    table.replace(first_day, spark.range(5, 6))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "made-up failure").isNull()
    )
    for day in (second_day, date(2024, 1, 3)):
        with pytest.raises(Exception, match="made-up failure"):
            table.replace(day, failing_df)
    assert to_sorted_tuples(table.read(spark), "bar_date", "id") == [
        (first_day, 5),
        (second_day, 10),
    ]
    assert table.dates(spark) == [first_day, second_day]


def test_publish_does_not_overwrite_existing_directory(spark, tmp_path):
    storage.publish(spark.range(1), str(tmp_path), "only")
    with pytest.raises(FileExistsError):
        storage.publish(spark.range(5), str(tmp_path), "only")
    assert spark.read.parquet(f"{tmp_path}/only").count() == 1


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    work_dirs = {storage.work_folder(spark, "same") for _ in range(2)}
    assert len(work_dirs) == 2
    assert all(
        work_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        for work_dir in work_dirs
    )


def test_scratch_removes_only_work_dirs_created_in_its_scope(spark, tmp_path):
    existing_df = storage.materialize(spark.range(1), "earlier")
    with storage.scratch(spark):
        (temp_df,) = run_concurrently(
            spark, lambda: storage.materialize(existing_df, "passing")
        )
        result_df = storage.save(temp_df, f"{tmp_path}/result")
    assert not storage.exists(spark, temp_df.inputFiles()[0])
    assert existing_df.count() == result_df.count() == 1


@pytest.fixture
def two_hours_of_examples(spark):
    series = {
        (key, "a"): [(second, float(second)) for second in range(3580, 3620)]
        for key in "ABCDE"
    }
    sequences_df = build_full_sequences(
        bars(create_points_df(spark, series), SECOND),
        SECOND,
        2 * SECOND,
        ["bar_last", "data_point_count"],
    )
    return build_series_features(sequences_df, ["bar_last", "data_point_count"])


def test_hourly_files_are_sharded_without_splitting_examples(
    spark, tmp_path, two_hours_of_examples
):
    examples.write_hourly(two_hours_of_examples, f"{tmp_path}/out", shards=3)
    assert [
        len(list(hour_dir.glob("*.parquet")))
        for hour_dir in tmp_path.glob("out/hour_start=*")
    ] == [3, 3]
    written_df = examples.read_hourly(spark, f"{tmp_path}/out")
    assert (
        written_df.select("span_start_ms", input_file_name()).distinct().count() == 39
    )
    assert written_df.filter(col("file_hour") == at(0)).count() == 19 * 5


@pytest.mark.parametrize(("series_per_message", "is_split"), [(5, False), (2, True)])
def test_example_messages_round_trip_losslessly(
    two_hours_of_examples, series_per_message, is_split
):
    encoded_df = examples.encode_example_messages(
        two_hours_of_examples, series_per_message
    )
    assert (encoded_df.count() > 39) == is_split
    assert_same_rows(
        explode_features(examples.decode_example_messages(encoded_df)),
        explode_features(two_hours_of_examples),
    )


def test_published_messages_match_merged_metrics(spark, data_dir):
    expected = {}
    statement = f"SELECT *, epoch_us(upper_window_boundary) AS upper_us FROM ({nested_sql.MERGED_METRICS})"
    for row in run_sql(data_dir, statement).to_pylist():
        series_key = (row["timeseries_key"], row["timeseries_minor_key"])
        key = (*series_key, row["lower_window_boundary"], row["upper_us"] // 1000 - 1)
        typed_values = (
            row[name]
            for name in ("dbl_data", "flt_data", "lng_data", "int_data", "str_data")
        )
        value = next((value for value in typed_values if value is not None), None)
        body = expected.setdefault(
            key, {"symbol": key[0], "endTimestamp": row["upper_us"] // 10**6}
        )
        body.setdefault(
            row["metric"],
            None if isinstance(value, float) and not math.isfinite(value) else value,
        )
    published = nested.publish_metric_messages(spark, data_dir).toArrow().to_pylist()
    assert len(published) == len(expected)
    for major_key, minor_key, window_start, attr_timestamp, payload, field_count in map(
        dict.values, published
    ):
        body = expected[
            major_key, minor_key, window_start.replace(tzinfo=None), int(attr_timestamp)
        ]
        assert (json.loads(payload), field_count) == (body, len(body))


def test_bar_documents_contain_all_bar_fields(spark, data_dir):
    exported = nested.bars_to_json(spark, data_dir).toArrow()
    minute_bars_sql = inputs_sql.bars(inputs_sql.POINTS, inputs_sql.SERIES_COLUMNS, 60)
    statement = f"SELECT major_key, minor_key, {inputs_sql.start(60)} AS window_start, {inputs_sql.BAR_COLUMNS}"
    assert_same_rows(
        exported.drop_columns("document"),
        run_sql(data_dir, f"{statement} FROM ({minute_bars_sql})"),
    )
    for row in exported.to_pylist():
        document = json.loads(row["document"])
        assert document["key"] == {
            "majorKey": row["major_key"],
            "minorKeyString": row["minor_key"],
        }
        assert document["lowerWindowBoundary"].endswith("Z")
        assert (
            datetime.fromisoformat(document["lowerWindowBoundary"])
            == row["window_start"]
        )
        assert (
            datetime.fromisoformat(document["upperWindowBoundary"])
            == row["window_start"] + 60 * SECOND
        )
        assert document["dataStore"] == {
            published_name(name): {
                "longVal" if name in INTEGER_METRICS else "doubleVal": row[name]
            }
            for name in BAR_METRICS
        }
