"""Test baskets, composites, snapshots, sequences, features and merges against hand-computed results."""

import pytest
from pyspark.sql.functions import col, inline, size

from tests.comparison import assert_same_rows
from tests.helpers import (
    at,
    create_df,
    to_sorted_tuples,
    create_single_series_df,
    create_points_df,
)
from tickframe.columns import SERIES_KEYS
from tickframe.functions.times import SECOND
from tickframe.operators import merge, sequences
from tickframe.operators.bars import bars
from tickframe.operators.blend import Baskets, compute_member_prices
from tickframe.operators.composite import (
    VolumeWeightedPrice,
    build_composite_bars,
    composite_key,
)
from tickframe.operators.features import explode_features, build_series_features
from tickframe.operators.gap_fill import FillPolicy
from tickframe.operators.nested import (
    LOWER_BOUND,
    NESTED_KEYS,
    NESTED_SCHEMA,
    flatten,
    nest,
)
from tickframe.operators.rolling import with_rolling_metrics
from tickframe.operators.snapshots import build_chunked_snapshots
from tickframe.operators.typed_features import build_typed_examples

WEIGHTS = [("mix", "A", 0.25), ("mix", "B", 0.25), ("mix", "C", 0.5)]


def create_baskets(spark, weights):
    return Baskets.of(
        create_df(spark, weights, "index_name string, symbol string, weight double")
    )


def blend(spark, weights, missing=()):
    rows = [
        (symbol, at(second), base_price + 10.0 * second)
        for symbol, base_price in (("A", 10), ("B", 110), ("C", 210))
        for second in range(3)
        if (symbol, second) not in missing
    ]
    baskets = create_baskets(spark, weights)
    ticks = create_df(spark, rows, "symbol string, ts timestamp, value double")
    return to_sorted_tuples(
        baskets.blend(
            compute_member_prices(ticks, baskets, SECOND, FillPolicy(until=at(3)))
        ),
        "ts",
        "index_value",
    )


def test_index_is_weighted_sum_of_members(spark):
    assert blend(spark, WEIGHTS) == [(0.999, 135), (1.999, 145), (2.999, 155)]


def test_missing_member_price_is_forward_filled(spark):
    assert blend(spark, WEIGHTS, missing=[("B", 1), ("C", 2)]) == [
        (0.999, 135),
        (1.999, 142.5),
        (2.999, 150),
    ]


def test_index_is_empty_when_member_has_no_ticks(spark):
    assert blend(spark, [*WEIGHTS, ("mix", "D", 0.5)]) == []


def test_index_with_missing_weight_is_reported(spark):
    baskets = create_baskets(
        spark,
        [
            *WEIGHTS,
            ("broken", "A", None),
            ("broken", "B", float("nan")),
            ("broken", "C", 1.0),
        ],
    )
    assert to_sorted_tuples(baskets.rejected(), "index_name", "missing_weights") == [
        ("broken", 2)
    ]


def test_volume_weighted_price(spark):
    series = {
        ("A", "Price"): [(0, 1.0), (1, 5.0), (2, 3.0), (20, 9.0)],
        ("A", "QTY"): [(0, 1.0), (1, 1.0), (2, 1.0)],
    }
    composite_df = build_composite_bars(
        create_points_df(spark, series), 5 * SECOND, ["QTY", "Price"]
    )
    metrics = with_rolling_metrics(
        composite_df, 5 * SECOND, 10 * SECOND, [VolumeWeightedPrice()], ["major_key"]
    )
    assert to_sorted_tuples(metrics, "window_start", "volume", "vwap") == [
        (0, 3, 3),
        (20, 0, None),
    ]
    assert composite_key(["QTY", "Price"]) == "Price-QTY"


@pytest.mark.parametrize(
    "properties", [["Price"], ["Price", "Price"], ["Price", "PRICE"]]
)
def test_composite_requires_two_distinct_properties(spark, properties):
    with pytest.raises(ValueError, match="properties"):
        build_composite_bars(create_single_series_df(spark, []), SECOND, properties)


def test_three_bars_produce_five_sliding_spans(spark):
    bars_df = bars(
        create_single_series_df(spark, [(0, 1.0), (1, 2.0), (2, 3.0)]), SECOND
    )
    spans = sequences.build_sliding_sequences(bars_df, 3 * SECOND, SECOND, ["bar_last"])
    expected = [(-2, [1]), (-1, [1, 2]), (0, [1, 2, 3]), (1, [2, 3]), (2, [3])]
    assert to_sorted_tuples(spans, "span_start", "bars.bar_last") == expected


def test_full_sequences_match_complete_sliding_sequences(spark):
    sparse_bars_df = bars(
        create_single_series_df(
            spark,
            [(second, float(second)) for second in range(1140, 1170) if second % 11],
        ),
        SECOND,
    )
    expected = sequences.filter_complete_sequences(
        sequences.build_sliding_sequences(
            sparse_bars_df, 4 * SECOND, SECOND, ["bar_last"]
        ),
        4,
    )
    assert_same_rows(
        sequences.build_full_sequences(
            sparse_bars_df, SECOND, 4 * SECOND, ["bar_last"]
        ),
        expected,
    )


def test_exploding_tumbling_sequences_restores_bars(spark):
    bars_df = bars(
        create_single_series_df(spark, [(0, 1.0), (5, 3.0), (10, 2.0), (31, 7.0)]),
        SECOND,
    )
    exploded_df = sequences.explode_sequences(
        sequences.build_tumbling_sequences(bars_df, 30 * SECOND, ["bar_last"])
    )
    assert to_sorted_tuples(exploded_df, "window_start", "step", "bar_last") == [
        (0, 0, 1),
        (5, 1, 3),
        (10, 2, 2),
        (31, 0, 7),
    ]


@pytest.mark.parametrize(
    ("entity_in_name", "name"), [(True, "A-a-MAX"), (False, "a-MAX")]
)
def test_feature_names_include_series_keys(spark, entity_in_name, name):
    bars_df = bars(
        create_single_series_df(spark, [(0, 1.0), (5, 3.0), (10, 2.0)]), 5 * SECOND
    )
    spans = sequences.build_full_sequences(
        bars_df, 5 * SECOND, 15 * SECOND, ["bar_max"]
    )
    features = explode_features(
        build_series_features(spans, ["bar_max"], entity_in_name)
    )
    assert to_sorted_tuples(features, "feature", "timesteps", "feature_values") == [
        (name, 3, [1, 3, 2])
    ]


def test_wide_snapshot_is_chunked_without_data_loss(spark):
    series = {(f"{i}", "a"): [(0, 1.0), (1, 1.0)][: 1 + (i < 5)] for i in range(200)}
    chunks = build_chunked_snapshots(
        bars(create_points_df(spark, series), SECOND),
        ["window_start"],
        SERIES_KEYS,
        part_size=50,
    )
    sizes = to_sorted_tuples(
        chunks.withColumn("size", size("members")),
        "window_start",
        "part",
        "series_count",
        "size",
    )
    assert [row[:3] for row in sizes] == [
        (0, 0, 200),
        (0, 1, 200),
        (0, 2, 200),
        (0, 3, 200),
        (1, 0, 5),
    ]
    assert max(row[3] for row in sizes) < 75
    assert chunks.select("window_start", inline("members")).distinct().count() == 205


def create_partial_sets_df(spark, *metric_sets):
    rows = [
        (
            "A",
            "a",
            at(0),
            at(1),
            is_gap_fill,
            [{"metric": name, "int_data": value} for name, value in metrics.items()],
        )
        for metrics, is_gap_fill in metric_sets
    ]
    return create_df(spark, rows, NESTED_SCHEMA)


def test_merge_combines_metrics_and_gap_fill_flags(spark, tmp_path):
    partial_sets_df = create_partial_sets_df(
        spark, ({"DATA_POINT_COUNT": 1, "B": 2}, True), ({"B": 2, "C": 3}, False)
    )
    merged = merge.merge_metric_sets(partial_sets_df, f"{tmp_path}/report", strict=True)
    flat_df = flatten(merged.bars, {"c": "int", "b": "int", "absent": "double"})
    assert to_sorted_tuples(flat_df, "has_gap_fill", "b", "c", "absent") == [
        (True, 2, 3, None)
    ]


def test_merge_reports_conflicts_or_raises_in_strict_mode(spark, tmp_path):
    partial_sets_df = create_partial_sets_df(
        spark, ({"DATA_POINT_COUNT": 1, "B": 1}, False), ({"B": 2}, False)
    )
    merged = merge.merge_metric_sets(partial_sets_df, f"{tmp_path}/report")
    assert merged.bars.isEmpty()
    assert to_sorted_tuples(merged.in_conflict, *merged.in_conflict.columns) == [
        ("A", "a", 0)
    ]
    with pytest.raises(merge.MergeConflictError):
        merge.merge_metric_sets(partial_sets_df, f"{tmp_path}/strict", strict=True)


def test_typed_examples_preserve_integer_precision_and_support_instrument_prefix(spark):
    large_int = 2**53 + 1
    nested_df = nest(
        bars(
            create_points_df(spark, {("A", "a"): [(0, large_int), (1, 2)]}, "bigint"),
            SECOND,
        )
    )
    renamed_df = nested_df.withColumnRenamed(LOWER_BOUND, "window_start")
    spans = sequences.build_tumbling_sequences(
        renamed_df, 2 * SECOND, ["entries"], NESTED_KEYS
    )
    (example,) = build_typed_examples(
        spans, {"HALF": col("bar_count") / 2}, entity_in_name=True
    ).collect()
    features_by_name = {
        feature.feature: tuple(feature)[2:] for feature in example.features
    }
    assert features_by_name["A-a-LAST"] == (False, "INT64", [large_int, 2], None)
    assert features_by_name["A-a-HALF"] == (True, "FLOAT", None, [1.0])
    assert "timeseries_key" not in example
