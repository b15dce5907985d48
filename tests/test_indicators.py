"""Test indicators against known values and, on random series, against an exact pure-Python reference."""

import math
from collections import defaultdict
from fractions import Fraction
from statistics import pstdev

import pandas as pd
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, median, pandas_udf

from tests.comparison import assert_same_rows
from tests.helpers import (
    at,
    to_sorted_tuples,
    create_single_series_df,
    create_points_df,
)
from tickframe.functions.times import SECOND
from tickframe.operators.bars import bars
from tickframe.operators.gap_fill import FillPolicy, fill_points
from tickframe.operators.indicators import DEFAULT_INDICATORS, ExponentialMovingAverage
from tickframe.operators.metrics import MetricSettings, compute_metrics
from tickframe.operators.rolling import with_rolling_metrics

KNOWN_VALUES = [
    ((1, 4, 7), {"relative_strength": 0, "relative_strength_indicator": 100}),
    (
        (0, 12, 6),
        {
            "relative_strength": 2,
            "relative_strength_indicator": 200 / 3,
            "abs_moving_average_gain": 4,
        },
    ),
    (
        (7, 4, 1),
        {
            "relative_strength": 100,
            "relative_strength_indicator": 0,
            "sum_down_movement": -6,
        },
    ),
    (
        (100, 1, 2, 3),
        {
            "sum_down_movement": 0,
            "relative_strength_indicator": 100,
            "sum_movement_count": 3,
        },
    ),
    (
        (12, 12, 12),
        {
            "relative_strength_indicator": 0,
            "exponential_moving_average": 12,
            "standard_deviation": 0,
        },
    ),
    ((12, 0, 12), {"log_rtn": 0}),
    ((1, 2, -4), {"log_rtn": math.log(2)}),
    (
        (1, 3, 8),
        {
            "simple_moving_average": 4,
            "exponential_moving_average": 39 / 7,
            "log_rtn": math.log(8 / 3),
        },
    ),
    (
        (1, 3, 8),
        {"standard_deviation": 2.9439202888, "bb_upper_band_sma": 9.8878405776},
    ),
    (
        (16, 12, 8),
        {"exponential_moving_average": 72 / 7, "bb_bottom_band_sma": 5.4680273526},
    ),
]


def test_known_values(spark):
    series = {
        (f"{case:02}", "a"): [(5 * step, close) for step, close in enumerate(closes)]
        for case, (closes, _) in enumerate(KNOWN_VALUES)
    }
    metrics = compute_metrics(
        create_points_df(spark, series, "int"),
        MetricSettings(5 * SECOND, 15 * SECOND, fill=None),
    )
    latest_by_key = {
        row.major_key: row
        for row in metrics.orderBy("major_key", "window_start").collect()
    }
    for row, (closes, expected) in zip(
        latest_by_key.values(), KNOWN_VALUES, strict=True
    ):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, abs=1e-9
        ), closes


def test_sma_is_tick_weighted_over_time_range_frame(spark):
    points = create_single_series_df(
        spark, [(0, 1.0), (0.1, 2.0), (0.2, 3.0), (1, 10.0), (4, 8.0)]
    )
    metrics = compute_metrics(points, MetricSettings(SECOND, 3 * SECOND, fill=None))
    rows = to_sorted_tuples(
        metrics, "window_start", "sum_movement_count", "simple_moving_average"
    )
    assert rows == [(0, 1, 2), (1, 2, 4), (4, 1, 8)]


def test_outlier_outside_frame_does_not_affect_metrics(spark):
    baseline = 1e9 + 0.1
    points = create_single_series_df(
        spark, [(second, 1e150 if second == 5 else baseline) for second in range(40)]
    )
    after_outlier_df = compute_metrics(
        points, MetricSettings(SECOND, 7 * SECOND, fill=None)
    ).where(col("window_start") >= at(12))
    columns = (
        "standard_deviation",
        "sum_up_movement",
        "sum_down_movement",
        "exponential_moving_average",
    )
    assert set(to_sorted_tuples(after_outlier_df, *columns)) == {(0, 0, 0, baseline)}


def test_custom_metrics_and_aggregates(spark):
    def build_custom_metrics(frame):
        close = col("bar_last")
        return {
            "low": frame.min(close),
            "high": frame.max(close),
            "oldest": frame.fold(close, lambda closes: closes[0]),
            "squares": frame.sum(col("square")),
        }

    points = create_single_series_df(spark, [(0, 5.0), (1, 9.0), (2, 4.0), (4, 6.0)])
    metrics = with_rolling_metrics(
        bars(points, SECOND, extra={"square": F.sum(col("value") ** 2)}),
        SECOND,
        3 * SECOND,
        [build_custom_metrics],
    )
    expected = [
        (0, 5, 5, 5, 25),
        (1, 5, 9, 5, 106),
        (2, 4, 9, 5, 122),
        (4, 4, 6, 4, 52),
    ]
    assert (
        to_sorted_tuples(metrics, "window_start", "low", "high", "oldest", "squares")
        == expected
    )


def test_custom_aggregates_treat_gap_fills_as_ticks(spark):
    aggregates = {
        "square": F.sum(col("value") ** 2),
        "median": median("value"),
        "real": count_if(~col("is_gap_fill")),
    }
    points = create_single_series_df(spark, [(0, 5.0), (0.5, 3.0), (4, 6.0)])
    policy = FillPolicy(limit=2 * SECOND)
    metrics = compute_metrics(
        points,
        MetricSettings(SECOND, SECOND, policy, indicators=[], aggregates=aggregates),
    )
    assert_same_rows(
        metrics, bars(fill_points(points, SECOND, policy), SECOND, extra=aggregates)
    )


def test_pandas_udfs_work_as_aggregates_and_metrics(spark):
    @pandas_udf("double")
    def compute_spread(values: pd.Series) -> float:
        return values.max() - values.min()

    @pandas_udf("double")
    def get_first_value(frames: pd.Series) -> pd.Series:
        return frames.str[0]

    points = create_single_series_df(spark, [(0, 5.0), (0.5, 3.0), (1, 6.0)])
    bars_df = bars(
        points,
        SECOND,
        summaries=[
            lambda df, keys: df.groupBy(*keys).agg(
                compute_spread("value").alias("spread")
            )
        ],
    )
    metrics = with_rolling_metrics(
        bars_df,
        SECOND,
        2 * SECOND,
        [lambda frame: {"oldest": frame.fold(col("bar_last"), get_first_value)}],
    )
    assert to_sorted_tuples(metrics, "window_start", "spread", "oldest") == [
        (0, 2, 3),
        (1, 0, 3),
    ]


def test_lookback_must_be_multiple_of_bar_length():
    with pytest.raises(ValueError, match="lookback"):
        MetricSettings(6 * SECOND, 10 * SECOND)


def expected_metrics(points, steps, policy, alpha):
    ticks = defaultdict(list)
    for second, value in sorted(points):
        ticks[math.floor(second)].append(Fraction(value))
    observed_buckets = sorted(ticks)
    for bucket, next_bucket in zip(observed_buckets, [*observed_buckets[1:], math.inf]):
        fill_end = (
            (policy.until - at(0)) // SECOND - 1
            if policy.until
            else bucket + math.ceil(policy.limit / SECOND)
        )
        for gap_bucket in range(bucket + 1, min(next_bucket, fill_end + 1)):
            ticks[gap_bucket] = [ticks[bucket][-1] if policy.carry else Fraction(0)]
    for bucket in sorted(ticks):
        frame = [
            ticks[frame_bucket]
            for frame_bucket in range(bucket - steps + 1, bucket + 1)
            if frame_bucket in ticks
        ]
        closes = [bar[-1] for bar in frame]
        changes = [current - previous for previous, current in zip(closes, closes[1:])]
        weights = [(1 - alpha) ** lag for lag in reversed(range(len(closes)))]
        total_gain = sum(change for change in changes if change > 0)
        total_movement = sum(map(abs, changes))
        yield (
            bucket,
            len(closes),
            float(sum(map(sum, frame)) / sum(map(len, frame))),
            sum(weight * close for weight, close in zip(weights, closes))
            / sum(weights),
            pstdev(closes),
            float(100 * total_gain / total_movement) if total_movement else 0,
            (
                math.log(abs(closes[-1] / closes[-2]))
                if len(closes) > 1 and closes[-1] and closes[-2]
                else 0
            ),
        )


# A boundary between time blocks lies 1152 seconds after the origin.
SECONDS = st.integers(4 * 1130, 4 * 1175).map(lambda quarter: quarter / 4)
POINTS = st.lists(
    st.tuples(SECONDS, st.sampled_from([0.0, 1.0, -1.5, 0.1, 7.25, 18000.3])),
    min_size=1,
    max_size=25,
)
POLICIES = st.one_of(
    st.builds(
        FillPolicy,
        limit=st.sampled_from([0, 1, 2.5, 9]).map(lambda seconds: seconds * SECOND),
        carry=st.booleans(),
    ),
    st.builds(FillPolicy, until=SECONDS.map(at), carry=st.booleans()),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(POINTS, min_size=6, max_size=6),
    st.integers(1, 12),
    POLICIES,
    st.sampled_from([0.0, 0.3, 1.0]),
)
def test_random_series_match_python_reference(spark, series, steps, policy, alpha):
    points = create_points_df(
        spark, {(str(i), "a"): rows for i, rows in enumerate(series)}
    )
    indicators = [*DEFAULT_INDICATORS, ExponentialMovingAverage(alpha, "average")]
    metrics = compute_metrics(
        points, MetricSettings(SECOND, steps * SECOND, policy, indicators)
    )
    columns = "sum_movement_count simple_moving_average average standard_deviation relative_strength_indicator log_rtn"
    expected = [
        row for rows in series for row in expected_metrics(rows, steps, policy, alpha)
    ]
    actual = to_sorted_tuples(metrics, "major_key", "window_start", *columns.split())
    for (_, *actual_row), expected_row in zip(actual, expected, strict=True):
        assert actual_row == pytest.approx(expected_row, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("steps", [300, 399, 1000])
def test_ema_stays_accurate_across_lookbacks_and_after_spikes(spark, steps):
    closes = {
        t: 1e12 if t % 600 == 0 else 1.2 + t % 7 / 100
        for t in range(2400)
        if t % 11 != 3
    }
    alphas = {"none": 0, "slow": 0.01, "half": 0.5, "quick": 0.99, "instant": 1}
    indicators = [
        ExponentialMovingAverage(alpha, name) for name, alpha in alphas.items()
    ]
    settings = MetricSettings(SECOND, steps * SECOND, None, indicators)
    metrics = compute_metrics(create_single_series_df(spark, closes.items()), settings)
    seconds, values = np.array(list(closes.items())).T
    for second, *averages in to_sorted_tuples(metrics, "window_start", *alphas):
        newest_first = values[(seconds > second - steps) & (seconds <= second)][::-1]
        weights = np.power.outer(
            1 - np.array(list(alphas.values())), np.arange(len(newest_first))
        )
        assert averages == pytest.approx(
            weights @ newest_first / weights.sum(axis=1), rel=1e-12
        )
