"""DuckDB SQL for the final results of the queries in ``streams`` that do not require a trained model."""

from tickframe.queries import inputs_sql as shared
from tickframe.queries.history_sql import zero_filled_examples
from tickframe.queries.inputs_sql import bars, bucket, start
from tickframe.queries.multiseries_sql import VOLUME_WEIGHTED_PRICES, index_values

_ON_TIME = "published - us <= 10000000"
_TICKS = f"FROM ({shared.DECODED_TICKS}) WHERE {_ON_TIME}"
_FILLED = shared.with_gap_fills(_TICKS, "symbol", 1, "b + 60")

LIVE_BARS = f"SELECT symbol, {start(1)} AS window_start, {shared.BAR_COLUMNS} FROM ({bars(_TICKS, 'symbol', 1)})"

LATENESS = f"""
    SELECT symbol, {start(60, bucket(60, "published"))} AS publish_minute,
           count(*) FILTER ({_ON_TIME}) AS accepted_count, count(*) FILTER (NOT {_ON_TIME}) AS late_count,
           max({bucket(0.001, "(published - us)")}) AS max_delay_ms
    FROM ({shared.DECODED_TICKS}) GROUP BY symbol, publish_minute"""

LIVE_FILLED_TICKS = (
    f"SELECT symbol, make_timestamp(us) AS ts, value, is_gap_fill FROM ({_FILLED})"
)

_START, _STOP = (
    bucket(1, shared.epoch_micros(f"2024-03-08 {time}"))
    for time in ("11:58:00", "12:05:00")
)

TICKS_FILLED_TO_STOP_TIME = f"""
    WITH ticks AS MATERIALIZED ({_TICKS}),
    seconds AS (SELECT symbol, unnest(range({_START}, {_STOP})) AS b FROM (SELECT DISTINCT symbol FROM ticks))
    SELECT symbol, make_timestamp(us) AS ts, value, is_gap_fill FROM ticks WHERE us > {_START} * 1000000
    UNION ALL
    SELECT seconds.symbol, make_timestamp(seconds.b * 1000000 + 999000), bar_last, true
    FROM seconds ASOF JOIN ({bars("FROM ticks", "symbol", 1)}) AS bars
        ON seconds.symbol = bars.symbol AND seconds.b >= bars.b
    WHERE seconds.b > bars.b"""

VALIDATED_RECORDS = f"""
    SELECT record_id, reason IS NULL AS is_valid, reason, major_key, minor_key, make_timestamp(us) AS ts, reading
    FROM ({shared.RECORDS})"""

LIVE_INDEX_VALUES = index_values(_TICKS)

LIVE_VOLUME_WEIGHTED_PRICES = (
    f"SELECT major_key, window_start, vwap FROM ({VOLUME_WEIGHTED_PRICES})"
)

_STEPS = f"FROM ({shared.DECODED_METRICS}) WHERE {_ON_TIME} AND {shared.EXTREME_RSI} AND {shared.FINITE_FEATURES}"

LIVE_WINDOWS = (
    f"SELECT symbol, end_ts, {shared.FEATURE_COLUMNS} FROM ({shared.windows(_STEPS)})"
)

LIVE_METRICS = f"""
    SELECT symbol, make_timestamp(b * 1000000 + 999000) AS ts, b + 1 AS end_timestamp, {shared.METRIC_COLUMNS}
    FROM ({shared.metrics(bars(_FILLED, "symbol", 1), "symbol", 300)})"""

SEQUENCE_SNAPSHOTS = f"""
    SELECT {start(1, "b - 4")} AS span_start, {start(1, "b + 1")} AS span_end, count(*)::INT AS series_count,
           list(symbol ORDER BY symbol) AS symbols, list(closes ORDER BY symbol) AS last_values,
           list(averages ORDER BY symbol) AS sma_values, list(strengths ORDER BY symbol) AS rsi_values
    FROM (SELECT symbol, b, list(bar_last) OVER frame AS closes, list(simple_moving_average) OVER frame AS averages,
                 list(relative_strength_indicator) OVER frame AS strengths
          FROM (SELECT *, end_timestamp - 1 AS b FROM ({LIVE_METRICS})) {shared.window_frame_clause("symbol", 5)})
    WHERE len(closes) = 5 GROUP BY b"""

LIVE_EXAMPLES = f"SELECT * EXCLUDE (file_hour) FROM ({zero_filled_examples('b + 1')})"

ARCHIVED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, symbol, make_timestamp(us) AS ts, {shared.parse_json_number(field)} AS value
        FROM ({shared.messages(source)})"""
    for table, source, field in (
        ("prices", "price_messages", "value"),
        ("metrics", "metric_messages", "RELATIVE_STRENGTH_INDICATOR"),
        ("reconerr", "score_messages", "reconstruction_error"),
    )
)
