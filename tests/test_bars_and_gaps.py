"""Tests for bar aggregation and gap filling against hand-computed examples."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import count, count_distinct, create_map, lit

from tests.comparison import assert_same_rows
from tests.helpers import (
    at,
    create_df,
    to_sorted_tuples,
    create_single_series_df,
    create_points_df,
)
from tickframe.columns import BAR_METRICS
from tickframe.functions.times import DAY, SECOND
from tickframe.operators.bars import bars, build_single_point_bars
from tickframe.operators.gap_fill import (
    Exclusions,
    FillPolicy,
    fill_bars,
    fill_points,
    drop_warmup_period,
)


def test_bar_aggregates_points_in_window(spark):
    points = create_single_series_df(spark, [(10, 3), (0, 1), (5, 2), (30, 9)], "int")
    origin_ms = int(at(0).timestamp()) * 1000
    first_bar = to_sorted_tuples(
        bars(points, 30 * SECOND), "window_start", "window_end", *BAR_METRICS
    )[0]
    assert first_bar == (0, 30, 3, 6, 1, 3, 1, 3, origin_ms, origin_ms + 10_000)


@pytest.mark.parametrize(
    ("flags", "expected"),
    [
        ((True,), (True, True)),
        ((True, True), (False, True)),
        ((True, False), (False, False)),
    ],
)
def test_gap_fill_flags(spark, flags, expected):
    points = create_single_series_df(spark, [(0, 1.0, flag) for flag in flags])
    assert to_sorted_tuples(
        bars(points, SECOND), "has_gap_fill", "is_all_gap_fill"
    ) == [expected]


def test_bars_and_gap_fill_preserve_decimal_precision(spark):
    points = create_single_series_df(
        spark, [(0, Decimal("0.1")), (0.5, Decimal("0.2"))], "decimal(9,2)"
    )
    filled_df = fill_bars(
        bars(points, SECOND), SECOND, FillPolicy(limit=SECOND, carry=False)
    )
    assert to_sorted_tuples(filled_df, "window_start", "bar_sum") == [
        (0, Decimal("0.3")),
        (1, Decimal(0)),
    ]


def test_single_point_bars_match_aggregated_bars(spark):
    sparse_points = create_single_series_df(spark, [(0.5, 4.0), (3, 2.0)])
    assert_same_rows(
        build_single_point_bars(sparse_points, SECOND), bars(sparse_points, SECOND)
    )


@pytest.mark.parametrize(
    ("real", "policy", "filled", "value"),
    [
        ([0, 1, 2, 3], FillPolicy(limit=0 * SECOND), [], None),
        ([0, 1, 3, 4], FillPolicy(limit=SECOND), [2, 5], 5),
        ([0, 1, 4, 6], FillPolicy(limit=SECOND), [2, 5, 7], 5),
        ([0, 1, 4, 6], FillPolicy(until=at(8)), [2, 3, 5, 7], 5),
        ([0], FillPolicy(limit=2 * SECOND, carry=False), [1, 2], 0),
        ([0], FillPolicy(limit=1.2 * SECOND), [1, 2], 5),
        ([0], FillPolicy(until=at(3.9)), [1, 2], 5),
        ([0, 9], FillPolicy(until=at(2)), [1], 5),
    ],
)
def test_fills_windows_according_to_policy(spark, real, policy, filled, value):
    points = fill_points(
        create_single_series_df(spark, [(second, 5) for second in real], "int"),
        SECOND,
        policy,
    )
    expected = [(second, 5, False) for second in real] + [
        (round(second + 0.999, 3), value, True) for second in filled
    ]
    assert to_sorted_tuples(points, "ts", "value", "is_gap_fill") == sorted(expected)
    assert dict(points.dtypes)["value"] == "int"


def test_excluded_series_are_zero_filled(spark):
    keys = [("A", "a"), ("A", "b"), ("B", "a"), ("B", "b")]
    excluded_df = create_df(
        spark,
        [("A", "a"), ("", "b"), (None, "b")],
        "major_key string, minor_key string",
    )
    exclusions = Exclusions.of(excluded_df)
    points = create_points_df(spark, dict.fromkeys(keys, [(0, 5.0)]))
    gap_fills_df = fill_points(
        points, SECOND, FillPolicy(limit=SECOND, exclusions=exclusions)
    ).filter("is_gap_fill")
    assert [
        value
        for *_, value in to_sorted_tuples(
            gap_fills_df, "major_key", "minor_key", "value"
        )
    ] == [0, 0, 5, 0]


def test_gap_fill_inherits_metadata_map(spark):
    points = create_single_series_df(spark, [(0, 5.0)]).withColumn(
        "metadata", create_map(lit("venue"), lit("x"))
    )
    gap_fill_row = (
        fill_points(points, SECOND, FillPolicy(limit=SECOND))
        .filter("is_gap_fill")
        .first()
    )
    assert gap_fill_row.metadata == {"venue": "x"}


def test_dropped_warmup_points_still_seed_forward_fill(spark):
    filled_df = fill_points(
        create_single_series_df(spark, [(s, 5.0) for s in (0, 1, 4, 6)]),
        SECOND,
        FillPolicy(until=at(8)),
    )
    assert to_sorted_tuples(drop_warmup_period(filled_df, at(5)), "ts", "value") == [
        (5.999, 5),
        (6, 5),
        (7.999, 5),
    ]


@pytest.mark.parametrize(
    "policy", [FillPolicy(limit=DAY), FillPolicy(until=at(106_401))]
)
def test_fills_gaps_spanning_multiple_blocks(spark, policy):
    gap_fills_df = fill_points(
        create_single_series_df(spark, [(0, 1.0), (20_000, 2.0)]), SECOND, policy
    ).filter("is_gap_fill")
    counts_df = gap_fills_df.groupBy("value").agg(
        count("*").alias("rows"), count_distinct("ts").alias("times")
    )
    assert to_sorted_tuples(counts_df, "value", "rows", "times") == [
        (1, 19_999, 19_999),
        (2, 86_400, 86_400),
    ]


@pytest.mark.parametrize(
    "policy", [FillPolicy(limit=3 * SECOND), FillPolicy(until=at(20), carry=False)]
)
def test_filling_bars_equals_aggregating_filled_points(spark, policy):
    points = create_single_series_df(
        spark, [(0, 1.0), (0.5, 3.0), (0.5, 2.0), (2, 4.0, True), (9, -1.0)]
    )
    assert_same_rows(
        fill_bars(bars(points, SECOND), SECOND, policy),
        bars(fill_points(points, SECOND, policy), SECOND),
    )


@pytest.mark.parametrize(
    "arguments", [{}, {"limit": SECOND, "until": at(0)}, {"limit": -SECOND}]
)
def test_fill_policy_requires_exactly_one_valid_bound(arguments):
    with pytest.raises(ValueError, match="fill limit"):
        FillPolicy(**arguments)
