"""Test scalability properties: shuffle counts, pushdown, and handling of skewed keys."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import plan_of
from tickframe.columns import RSI, SYMBOL_KEYS
from tickframe.functions.signals import RsiBounds
from tickframe.functions.times import DAY, SECOND, Grid, midnight, utc_date
from tickframe.operators import distributions, holistic, lookup, ordering
from tickframe.operators.bars import bars
from tickframe.operators.blocks import Blocks, compute_block_size
from tickframe.operators.explore import get_day_in_local_time, get_chart_data
from tickframe.operators.indicators import bar_count
from tickframe.operators.metrics import MetricSettings, compute_metrics
from tickframe.plans import daily
from tickframe.queries import bars as bar_queries
from tickframe.queries import (
    bars_sql,
    explore,
    explore_sql,
    indicators,
    ingest,
    inputs,
    models,
    multiseries,
    multiseries_sql,
)
from tickframe.session import overridden
from tickframe.sources.metric_tables import DailyTable
from tickframe.sources.tables import read_table


@pytest.mark.parametrize(
    "query",
    [
        indicators.all_metrics,
        indicators.rsi,
        indicators.custom_rolling_metric,
        multiseries.vwap,
        models.model_windows,
    ],
    ids=lambda query: query.__name__,
)
def test_rolling_queries_use_two_shuffles_and_no_python_udfs(spark, sample_dir, query):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("FileScan") == 1
    assert "partial_" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition", "Join")
    )


def test_time_split_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    scan = plan_of(models.train_eval_time_split(spark, sample_dir)).partition(
        "FileScan"
    )[2]
    assert "GreaterThanOrEqual(ts" in scan
    assert "bar_last" not in scan


def test_archive_readers_prune_date_partitions(
    spark, sample_dir, tmp_path, monkeypatch
):
    history_df = read_table(spark, sample_dir, "metric_history").withColumn(
        "value", col("bar_last")
    )
    history_df.withColumn("date", utc_date("ts")).write.partitionBy("date").parquet(
        f"{tmp_path}/archive"
    )
    archive_df = spark.read.parquet(f"{tmp_path}/archive")
    day = date(2024, 3, 4)
    captured_dfs = []
    monkeypatch.setattr(
        DailyTable, "replace", lambda table, day, df: captured_dfs.append(df)
    )

    def build_queries(df):
        daily.build_day(
            df, day, DailyTable("unused"), MetricSettings(indicators=[bar_count])
        )
        sufficiency_df = models.TRAINING_SETTINGS.gate.check(
            df, models.TRAINING_SETTINGS.split
        )
        chart_df = get_chart_data(df, midnight(day), midnight(day) + DAY, ["value"])
        return (
            sufficiency_df,
            chart_df,
            get_day_in_local_time(df, day, 2).drop("date"),
            captured_dfs.pop().select("bar_count"),
        )

    for pruned_df, unpartitioned_df in zip(
        build_queries(archive_df), build_queries(history_df)
    ):
        assert plan_of(pruned_df).count("PartitionFilters: [isnotnull(date") == plan_of(
            pruned_df
        ).count("FileScan")
        assert_same_rows(pruned_df, unpartitioned_df)


@pytest.mark.parametrize("decimals", [None, 6])
def test_rsi_bounds_filter_is_pushed_down(spark, sample_dir, decimals):
    extreme_df = read_table(spark, sample_dir, "metric_history").filter(
        RsiBounds(decimals=decimals).extreme()
    )
    assert f"PushedFilters: [Or(GreaterThan({RSI}" in plan_of(extreme_df)


def test_ticks_are_scanned_once_and_shuffled_at_most_once(
    spark, sample_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        ordering, "materialize", lambda df, label: captured_dfs.append(df) or df
    )
    ordering.compute_successive_differences(
        read_table(spark, sample_dir, "prices"), col("value"), SYMBOL_KEYS
    )
    dfs = [
        *captured_dfs,
        bar_queries.custom_bar_aggregate(spark, sample_dir),
        ingest.route_by_type(spark, sample_dir),
    ]
    counts = [
        (plan.count("FileScan"), plan.count("Exchange")) for plan in map(plan_of, dfs)
    ]
    assert counts == [(1, 1), (1, 1), (1, 0)]


def test_chart_query_scans_timestamps_and_values_once_each(spark, sample_dir):
    chart_df = explore.series_slice(spark, sample_dir)
    assert chart_df.collect()
    executed_plan = (
        chart_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert executed_plan.count("FileScan") == 2


@pytest.mark.parametrize("steps", [399, 1800])
def test_long_lookback_avoids_collect_list(spark, sample_dir, steps):
    plan = plan_of(
        compute_metrics(
            inputs.ticks(spark, sample_dir),
            MetricSettings(lookback=steps * SECOND),
            SYMBOL_KEYS,
        )
    )
    assert "collect_list" not in plan and plan.count("Exchange") == 2


def test_payload_is_parsed_once_on_fast_path(spark, sample_dir):
    plan = plan_of(ingest.ingest_tick_json(spark, sample_dir))
    assert plan.count("StructField(value,DoubleType") == 1


def test_long_series_is_split_into_bounded_blocks(spark):
    ticks_df = spark.range(200_000).selectExpr(
        "'HOT' AS symbol", "timestamp_seconds(id) AS ts", "1D AS value"
    )
    blocks = Blocks.cut(
        bars(ticks_df, SECOND, SYMBOL_KEYS), SYMBOL_KEYS, Grid(SECOND), history=359
    )
    sizes = [
        row["count"] for row in blocks.rows.groupBy(*blocks.identity).count().collect()
    ]
    assert max(sizes) == compute_block_size(359) + 359
    assert sum(sizes) < 1.13 * 200_000


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (multiseries.blended_index, multiseries_sql.INDEX_VALUES),
        (explore.latest_price, explore_sql.LATEST_PRICES),
        (explore.describe_metrics, explore_sql.METRIC_SUMMARIES),
        (bar_queries.gap_fill_exclusions, bars_sql.POINTS_FILLED_WITH_EXCLUSIONS),
    ],
    ids=["inner", "semi", "two keys", "left"],
)
def test_salted_join_fallback_matches_reference_sql(
    spark, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 2)
    result_df = query(spark, awkward_dir)
    assert "salt" in plan_of(result_df)
    assert_same_rows(result_df, run_sql(awkward_dir, statement))


def test_medians_match_reference_sql_when_bars_exceed_in_memory_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(holistic, "LARGEST_IN_MEMORY_BAR", 30)
    expected = run_sql(awkward_dir, bars_sql.MEDIAN_AND_TIME_WEIGHTED_BARS)
    assert_same_rows(bar_queries.custom_bar_aggregate(spark, awkward_dir), expected)


@pytest.mark.parametrize("partitions", ["3", "150"])
def test_returns_distribution_is_independent_of_partition_count(
    spark, awkward_dir, partitions
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        result_df = explore.returns_distribution(spark, awkward_dir)
    assert_same_rows(result_df, run_sql(awkward_dir, explore_sql.RETURN_DISTRIBUTIONS))


@pytest.mark.parametrize("accuracy", [5, 100, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(1)
    groups = [rng.normal(size=size) for size in range(1, 12)]
    groups += [rng.lognormal(0, 5, 30_000), rng.integers(0, 3, 30_000).astype(float)]
    table = pa.table(
        {
            "group": np.repeat(range(len(groups)), list(map(len, groups))),
            "value": np.concatenate(groups),
        }
    )
    quantiles = {"least": 0.0, "p1": 0.01, "p50": 0.5, "p51": 0.51, "greatest": 1.0}
    values_df = spark.createDataFrame(table).repartition(5)
    for row in distributions.describe(
        values_df, ["group"], quantiles, accuracy
    ).collect():
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(groups[row.group], list(quantiles.values()))
        )


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    statement = f"SELECT symbol, metric, list(x) FILTER (x IS NOT NULL) FROM ({explore_sql.METRIC_VALUES}) GROUP BY ALL"
    reference_rows = map(dict.values, run_sql(data_dir, statement).to_pylist())
    groups = {
        (symbol, metric): np.array(values or [])
        for symbol, metric, values in reference_rows
    }
    summary_rows = explore.describe_metrics_approx(spark, data_dir).collect()
    assert len(summary_rows) == len(groups)
    for symbol, metric, count, *stats in summary_rows:
        values = groups[symbol, metric]
        assert count == len(values)
        if not count:
            assert stats == [None] * 5
            continue
        assert stats == sorted(stats) and (stats[0], stats[-1]) == (
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), stats[1:4]):
            assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1
