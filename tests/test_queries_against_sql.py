"""Compare every query expressible in SQL with its DuckDB reference, on both the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tickframe.queries import (
    bars,
    bars_sql,
    explore,
    explore_sql,
    history,
    history_sql,
    indicators,
    indicators_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    multiseries,
    multiseries_sql,
    nested,
    nested_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    ingest.ingest_tick_json: ingest_sql.TICK_POINTS,
    ingest.ingest_metric_records: ingest_sql.METRIC_RECORDS,
    ingest.read_quote_csv: ingest_sql.QUOTE_POINTS,
    ingest.quote_dead_letters: ingest_sql.DEAD_LETTERS,
    ingest.validate_points: ingest_sql.RECORD_VALIDATION_RESULTS,
    ingest.ingest_point_records: ingest_sql.FLAT_POINTS,
    ingest.route_by_type: ingest_sql.ROUTED_RECORDS,
    ingest.union_series: ingest_sql.ALL_SOURCES_HOURLY_BARS,
    ingest.points_to_rows: ingest_sql.NESTED_TICKS,
    bars.tick_bars: bars_sql.TICK_BARS,
    bars.typed_point_bars: bars_sql.TYPED_POINT_BARS,
    bars.latest_point_per_window: bars_sql.LATEST_POINTS,
    bars.merge_metadata: bars_sql.MERGED_TAGS,
    bars.custom_bar_aggregate: bars_sql.MEDIAN_AND_TIME_WEIGHTED_BARS,
    bars.gap_fill_previous: bars_sql.FILLED_TICKS,
    bars.gap_fill_until: bars_sql.FILLED_QUOTES,
    bars.suppress_early_values: bars_sql.FILLED_QUOTES_AFTER_WARM_UP,
    bars.gap_fill_zero: bars_sql.ZERO_FILLED_POINTS,
    bars.gap_fill_exclusions: bars_sql.POINTS_FILLED_WITH_EXCLUSIONS,
    bars.sliding_sequences: bars_sql.SLIDING_SEQUENCES,
    bars.tumbling_sequences: bars_sql.TUMBLING_SEQUENCES,
    indicators.all_metrics: indicators_sql.ALL_METRICS,
    indicators.sma: indicators_sql.SIMPLE_AVERAGES,
    indicators.ema: indicators_sql.EXPONENTIAL_AVERAGES,
    indicators.rolling_stddev: indicators_sql.DEVIATIONS,
    indicators.bollinger_bands: indicators_sql.BANDS,
    indicators.rsi: indicators_sql.RELATIVE_STRENGTH,
    indicators.log_return: indicators_sql.LOG_RETURNS,
    indicators.custom_rolling_metric: indicators_sql.WEIGHTED_AVERAGE_AND_DRAWDOWN,
    indicators.rsi_signals_hourly: indicators_sql.HOURLY_SIGNALS,
    indicators.backfill_metrics_by_day: indicators_sql.DAILY_METRICS,
    multiseries.align_streams: multiseries_sql.ALIGNED_BASKETS,
    multiseries.blended_index: multiseries_sql.INDEX_VALUES,
    multiseries.blended_index_until: multiseries_sql.INDEX_VALUES_UNTIL_STOP,
    multiseries.blended_index_indicators: multiseries_sql.INDEX_INDICATORS,
    multiseries.composite_bars: multiseries_sql.COMPOSITE_BARS,
    multiseries.vwap: multiseries_sql.VOLUME_WEIGHTED_PRICES,
    multiseries.instrument_metrics: multiseries_sql.SERIES_AND_COMPOSITE_METRICS,
    multiseries.custom_composite_metric: multiseries_sql.SPREAD_AND_IMBALANCE,
    multiseries.window_snapshot: multiseries_sql.MARKET_SNAPSHOTS,
    multiseries.entity_snapshot: multiseries_sql.INSTRUMENT_SNAPSHOTS,
    multiseries.entity_features: multiseries_sql.INSTRUMENT_FEATURES,
    multiseries.coalesce_span_examples: multiseries_sql.WIDE_EXAMPLES,
    nested.merge_metric_sets: nested_sql.MERGED_METRICS,
    nested.metric_merge_conflicts: nested_sql.CONFLICTS,
    nested.complete_sequences: nested_sql.COMPLETE_SEQUENCES,
    nested.typed_span_features: nested_sql.TYPED_FEATURES,
    nested.flatten_sequence_latest: nested_sql.LATEST_METRICS_PER_SPAN,
    nested.append_metrics_table: nested_sql.MINUTE_BAR_ENTRIES,
    nested.unnest_metrics: nested_sql.UNNESTED_METRICS,
    nested.feature_catalog: nested_sql.FEATURE_CATALOG,
    history.history_backfill: history_sql.QUOTE_METRICS,
    history.bootstrap_examples: history_sql.HOURLY_EXAMPLES,
    models.train_eval_time_split: models_sql.SPLIT_ROWS,
    models.retrain_gate: models_sql.DATA_SUFFICIENCY,
    models.model_windows: models_sql.WINDOWS,
    models.partial_model_windows: models_sql.PARTIAL_WINDOWS,
    models.read_table_query: models_sql.BAND_WIDTH_WINDOWS,
    models.feature_statistics: models_sql.FEATURE_STATISTICS,
    models.infer_feature_schema: models_sql.FEATURE_SCHEMA,
    models.validate_examples: models_sql.VALIDATION_REPORT,
    models.zscore_features: models_sql.SCALED_FEATURES,
    models.last_step_histogram: models_sql.LAST_STEP_HISTOGRAM,
    models.calibrate_threshold: models_sql.THRESHOLDS,
    models.anomaly_rate_curve: models_sql.ANOMALY_RATES,
    models.flag_anomalies: models_sql.FLAGGED_ERRORS,
    explore.latest_price: explore_sql.LATEST_PRICES,
    explore.latest_metrics_top_k: explore_sql.LATEST_METRICS,
    explore.series_slice: explore_sql.CHART_DATA,
    explore.day_slice_local_time: explore_sql.DAY_IN_LOCAL_TIME,
    explore.leading_period: explore_sql.FIRST_HOURS,
    explore.distinct_symbols: explore_sql.SYMBOLS,
    explore.series_coverage: explore_sql.COVERAGE,
    explore.describe_metrics: explore_sql.METRIC_SUMMARIES,
    explore.metric_histogram_outliers: explore_sql.OUTLIER_HISTOGRAMS,
    explore.tick_interval_histogram: explore_sql.INTERVAL_HISTOGRAMS,
    explore.returns_distribution: explore_sql.RETURN_DISTRIBUTIONS,
    explore.rsi_reliability_board: explore_sql.RELIABILITY_REPORT,
    streams.stream_bars: streams_sql.LIVE_BARS,
    streams.stream_late_data: streams_sql.LATENESS,
    streams.stream_gap_fill: streams_sql.LIVE_FILLED_TICKS,
    streams.stream_gap_fill_until: streams_sql.TICKS_FILLED_TO_STOP_TIME,
    streams.stream_point_quarantine: streams_sql.VALIDATED_RECORDS,
    streams.stream_blended_index: streams_sql.LIVE_INDEX_VALUES,
    streams.stream_vwap: streams_sql.LIVE_VOLUME_WEIGHTED_PRICES,
    streams.stream_entity_snapshot: multiseries_sql.INSTRUMENT_SNAPSHOTS,
    streams.stream_model_windows: streams_sql.LIVE_WINDOWS,
    streams.live_tick_metrics: streams_sql.LIVE_METRICS,
    streams.live_sequence_snapshots: streams_sql.SEQUENCE_SNAPSHOTS,
    streams.live_example_export: streams_sql.LIVE_EXAMPLES,
    streams.archive_streams: streams_sql.ARCHIVED_VALUES,
}

# Z-score scaling divides by small standard deviations, which amplifies rounding error.
TOLERANCES = {models.zscore_features: 1e-6}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on these small tables leaves most cores idle."""
    selected = (
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
        for query in dict.fromkeys(selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected, TOLERANCES.get(query, 1e-10))
