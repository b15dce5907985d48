"""DuckDB SQL for the queries in ``explore``."""

from tickframe.columns import BAND_METRICS, MODEL_FEATURES, RSI
from tickframe.queries.inputs_sql import (
    EXTREME_RSI,
    FEATURE_COLUMNS,
    TICKS,
    histogram,
    unpivot,
)


def _utc_subquery(table: str) -> str:
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM {table})"


_PRICES, _HISTORY, _ERRORS = map(
    _utc_subquery, ("prices", "metric_history", "recon_errors")
)
_SUMMARY_METRICS = (RSI, *MODEL_FEATURES)

LATEST_PRICES = f"""
    SELECT symbol, ts, value FROM {_PRICES} QUALIFY rank() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"""

LATEST_METRICS = f"""
    SELECT (row_number() OVER (ORDER BY ts DESC, symbol, simple_moving_average NULLS FIRST, log_rtn NULLS FIRST,
                               {RSI} NULLS FIRST))::INT AS row_no,
           ts, symbol, simple_moving_average, log_rtn, {RSI}
    FROM {_HISTORY} QUALIFY row_no <= 17"""

CHART_DATA = f"""
    SELECT symbol, ts, (dense_rank() OVER (PARTITION BY symbol ORDER BY ts))::INT AS step, bar_last, {RSI},
           {FEATURE_COLUMNS}, {", ".join(BAND_METRICS)}
    FROM {_HISTORY} WHERE ts BETWEEN TIMESTAMP '2024-03-04 23:00:00' AND TIMESTAMP '2024-03-04 23:55:00'"""

DAY_IN_LOCAL_TIME = f"""
    SELECT symbol, ts + INTERVAL 10 HOUR AS local_ts, value FROM {_PRICES} WHERE ts::DATE = DATE '2024-03-07'"""

FIRST_HOURS = f"""
    SELECT symbol, ts, {RSI}, {FEATURE_COLUMNS}, coalesce({EXTREME_RSI}, false)::INT AS rsi_condition
    FROM {_HISTORY} QUALIFY ts < min(ts) OVER (PARTITION BY symbol) + INTERVAL 1 HOUR"""

SYMBOLS = "SELECT DISTINCT symbol FROM prices"

COVERAGE = f"""
    SELECT table_name, symbol, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
           (sum(count(*)) OVER whole)::BIGINT AS table_rows, min(min(ts)) OVER whole AS table_first_ts,
           max(max(ts)) OVER whole AS table_last_ts
    FROM (SELECT 'prices' AS table_name, symbol, ts FROM {_PRICES}
          UNION ALL SELECT 'metric_history', symbol, ts FROM {_HISTORY}
          UNION ALL SELECT 'recon_errors', symbol, ts FROM {_ERRORS})
    GROUP BY table_name, symbol WINDOW whole AS (PARTITION BY table_name)"""

METRIC_VALUES = f"""
    SELECT symbol, metric, if(isfinite(x), x, NULL) AS x
    FROM ({unpivot("FROM metric_history", "symbol", _SUMMARY_METRICS, "metric")})"""

METRIC_SUMMARIES = f"""
    SELECT symbol, metric, count(x) AS value_count, favg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
           max(x) AS max_value
    FROM ({METRIC_VALUES}) GROUP BY symbol, metric"""

_EXTREME_VALUES = unpivot(
    f"FROM metric_history WHERE {EXTREME_RSI}", "symbol", _SUMMARY_METRICS, "metric"
)

OUTLIER_HISTOGRAMS = f"""
    SELECT symbol, metric, bin, left_edge, n AS value_count,
           coalesce(abs(left_edge - mean) > 1.96 * spread, false) AS is_outlier
    FROM ({histogram(_EXTREME_VALUES, "symbol, metric")})"""

_INTERVALS = """
    SELECT symbol, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY symbol ORDER BY ts)) / 1000 AS x FROM prices"""

INTERVAL_HISTOGRAMS = f"SELECT symbol, bin, left_edge, n AS interval_count FROM ({histogram(_INTERVALS, 'symbol')})"

_RETURNS = f"""
    SELECT symbol, coalesce(value - lag(value) OVER (PARTITION BY symbol ORDER BY us, value), 0) AS x FROM ({TICKS})"""

RETURN_DISTRIBUTIONS = f"""
    SELECT symbol, bin, left_edge, n AS return_count, n / sum(n) OVER (PARTITION BY symbol) AS frequency,
           boosted / sum(boosted) OVER (PARTITION BY symbol) AS boosted_frequency
    FROM (SELECT *, CASE n WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE n END AS boosted FROM ({histogram(_RETURNS, "symbol")}))"""

RELIABILITY_REPORT = f"""
    SELECT symbol, ts, overvalued, undervalued, unreliable_rsi,
           coalesce(overvalued + undervalued > 0 AND has_error AND unreliable_rsi = 0, false) AS rsi_trusted
    FROM (SELECT symbol, ts, max(if(isfinite({RSI}) AND {RSI} > 70, 1, 0)) AS overvalued,
                 max(if(isfinite({RSI}) AND {RSI} < 30, 1, 0)) AS undervalued
          FROM {_HISTORY} GROUP BY symbol, ts)
    FULL JOIN (SELECT symbol, ts, bool_or(isfinite(reconstruction_error)) AS has_error,
                      max(if(isfinite(reconstruction_error) AND reconstruction_error > 72, 1, 0)) AS unreliable_rsi
               FROM {_ERRORS} GROUP BY symbol, ts) USING (symbol, ts)"""
