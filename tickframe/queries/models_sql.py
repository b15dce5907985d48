"""DuckDB SQL for the queries in ``models`` that do not require a trained model."""

from tickframe.columns import MODEL_FEATURES
from tickframe.queries import inputs_sql as shared
from tickframe.queries.inputs_sql import (
    EXTREME_RSI,
    FEATURE_COLUMNS,
    FINITE_FEATURES,
    unpivot,
    epoch_micros,
    windows,
)

_HISTORY = f"""
    SELECT *, epoch_us(ts) AS us,
           CASE WHEN us < {epoch_micros("2024-03-03 22:00:00")} THEN NULL
                WHEN us < {epoch_micros("2024-03-04 22:00:00")} THEN 'train'
                WHEN us < {epoch_micros("2024-03-05")} THEN 'eval' END AS split
    FROM metric_history"""
_SPLIT_ROWS = f"FROM ({_HISTORY}) WHERE {EXTREME_RSI} AND split IS NOT NULL"
_USABLE_ROWS = f"FROM ({_HISTORY}) WHERE {EXTREME_RSI} AND {FINITE_FEATURES}"
_ALL_WINDOWS = windows(_USABLE_ROWS)

SPLIT_ROWS = (
    f"SELECT symbol, split, make_timestamp(us) AS ts, {FEATURE_COLUMNS} {_SPLIT_ROWS}"
)

DATA_SUFFICIENCY = f"""
    SELECT symbol, count(*) FILTER ({EXTREME_RSI} AND split = 'train') AS train_rows,
           count(*) FILTER ({EXTREME_RSI} AND split = 'eval') AS eval_rows,
           train_rows >= 500 AND eval_rows >= 100 AS passes
    FROM ({_HISTORY}) GROUP BY symbol"""

WINDOWS = f"SELECT symbol, end_ts, timestamps, {FEATURE_COLUMNS} FROM ({_ALL_WINDOWS})"

PARTIAL_WINDOWS = f"""
    SELECT symbol, {shared.start(1, "end_b")} AS span_end, make_timestamp(max(us)) AS end_ts,
           list(b ORDER BY b) AS timestamps,
           {", ".join(f"list({name} ORDER BY b) AS {name}" for name in MODEL_FEATURES)}
    FROM (SELECT *, unnest(range(b + 1, b + 31)) AS end_b FROM ({shared.filter_unambiguous_seconds(_USABLE_ROWS, "symbol")}))
    GROUP BY symbol, end_b"""

_BAND_WIDTHS = f"""
    SELECT symbol, us, bb_upper_band_sma - bb_bottom_band_sma AS band_width FROM ({_HISTORY})
    WHERE {EXTREME_RSI} AND isfinite(band_width)"""

BAND_WIDTH_WINDOWS = (
    f"SELECT * EXCLUDE (times) FROM ({windows(_BAND_WIDTHS, features=('band_width',))})"
)

_FEATURE_LISTS = f"""
    SELECT *, list_count(x)::INT AS length
    FROM ({unpivot(windows(_SPLIT_ROWS, "symbol, split"), "symbol, split, end_ts", MODEL_FEATURES, "feature")})"""

FEATURE_STATISTICS = f"""
    SELECT symbol, split, feature, count(DISTINCT end_ts) AS example_count, count(*) - count(v) AS missing_count,
           count(*) FILTER (v = 0) AS zero_count, favg(v) AS mean, stddev_pop(v) AS std_dev,
           min(v) AS min_value, max(v) AS max_value, min(length) AS min_length, max(length) AS max_length
    FROM (SELECT *, unnest(x) AS v FROM ({_FEATURE_LISTS})) GROUP BY symbol, split, feature"""

FEATURE_SCHEMA = f"""
    WITH training AS (FROM ({_FEATURE_LISTS}) WHERE split = 'train')
    SELECT symbol, feature, 'FLOAT' AS feature_type, bool_and(length > 0) AS is_required,
           if(is_required AND count(DISTINCT length) = 1, max(length), NULL) AS fixed_length
    FROM training GROUP BY symbol, feature
    UNION ALL SELECT DISTINCT symbol, 'timestamp', 'INT64', true, 30 FROM training"""

VALIDATION_REPORT = f"""
    SELECT symbol, feature, count(*) FILTER (is_required AND length = 0) AS absent_count,
           count(*) FILTER (length > 0 AND length != fixed_length) AS wrong_length_count,
           absent_count = 0 AND wrong_length_count = 0 AS is_valid
    FROM ({_FEATURE_LISTS}) JOIN ({FEATURE_SCHEMA}) USING (symbol, feature)
    WHERE split = 'eval' GROUP BY symbol, feature"""

_CLEAN_WINDOWS = windows(f"{_SPLIT_ROWS} AND {FINITE_FEATURES}", "symbol, split")

SCALED_FEATURES = f"""
    WITH steps AS (
        SELECT symbol, split, feature, unnest(times) AS us, unnest(x) AS v
        FROM ({unpivot(_CLEAN_WINDOWS, "symbol, split, times", MODEL_FEATURES, "feature")})),
    scaling AS (
        SELECT symbol, feature, if(min(v) = max(v), min(v), favg(v)) AS mean,
               if(min(v) = max(v), 1, stddev_pop(v)) AS scale
        FROM steps WHERE split = 'train' GROUP BY symbol, feature)
    SELECT symbol, make_timestamp(us) AS ts, split,
           {", ".join(f"max((v - mean) / scale) FILTER (feature = '{name}') AS {name}" for name in MODEL_FEATURES)}
    FROM steps JOIN scaling USING (symbol, feature) GROUP BY symbol, us, split"""

_LAST_STEPS = f"""
    SELECT symbol, feature, x[-1] AS x FROM ({unpivot(_ALL_WINDOWS, "symbol", MODEL_FEATURES, "feature")})"""

LAST_STEP_HISTOGRAM = f"""
    SELECT symbol, feature, bin, left_edge, n AS example_count
    FROM ({shared.histogram(_LAST_STEPS, "symbol, feature")})"""

_ERRORS = "FROM recon_errors WHERE isfinite(reconstruction_error)"

ANOMALY_RATES = f"""
    SELECT symbol, threshold, count(*) AS error_count,
           count(*) FILTER (reconstruction_error >= threshold) AS anomaly_count,
           floor(1000 * anomaly_count / error_count + 0.5) / 10 AS anomaly_rate
    FROM (SELECT *, unnest(range(0, 500, 2))::INT AS threshold {_ERRORS}) GROUP BY symbol, threshold"""

THRESHOLDS = f"""
    FROM ({ANOMALY_RATES}) WHERE anomaly_rate < 10 OR threshold = 498
    QUALIFY threshold = min(threshold) OVER (PARTITION BY symbol)"""

FLAGGED_ERRORS = f"""
    SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, reconstruction_error, threshold,
           (reconstruction_error >= threshold)::INT AS anomaly, (reconstruction_error > 72)::INT AS unreliable_rsi
    FROM ({_ERRORS}) JOIN ({THRESHOLDS}) USING (symbol)"""
