"""Shared DuckDB SQL for inputs and common transformations.

The statements favour straightforward logic over performance. Internally, ``us`` is a timestamp in epoch microseconds
and ``b`` is a time bucket index. Output timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from tickframe.columns import (
    ALL_METRICS,
    BAR_METRICS,
    METRIC_TYPES,
    MODEL_FEATURES,
    published_name,
)

BAR_COLUMNS = ", ".join(BAR_METRICS)
METRIC_COLUMNS = ", ".join(ALL_METRICS)
FEATURE_COLUMNS = ", ".join(MODEL_FEATURES)
SERIES_COLUMNS = "major_key, minor_key"

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
EXTREME_RSI = "(isfinite(relative_strength_indicator) AND relative_strength_indicator NOT BETWEEN 30 AND 70)"
FINITE_FEATURES = " AND ".join(f"isfinite({name})" for name in MODEL_FEATURES)


def bucket(seconds: float, micros_expr: str = "us") -> str:
    width_us = round(seconds * 1_000_000)
    return f"(({micros_expr} - ({micros_expr} % {width_us} + {width_us}) % {width_us}) // {width_us})"


def start(seconds: int, bucket_expr: str = "b") -> str:
    return f"make_timestamp(({bucket_expr}) * {seconds * 1_000_000})"


def epoch_micros(timestamp: str) -> str:
    return f"epoch_us(TIMESTAMP '{timestamp}')"


def parse_number(expr: str) -> str:
    parsed = f"TRY_CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND isfinite({parsed}) THEN {parsed} END)"


def parse_json_number(field: str, dtype: str = "double") -> str:
    parsed = parse_number(f"(body ->> '$.{field}')")
    return (
        parsed
        if dtype == "double"
        else f"(CASE WHEN {parsed} % 1 = 0 THEN TRY_CAST({parsed} AS BIGINT) END)"
    )


def messages(table: str) -> str:
    """Build SQL that selects and deduplicates a stream's valid messages."""
    return f"""
        SELECT DISTINCT message_id, epoch_us(publish_time) AS published, body ->> '$.symbol' AS symbol,
               TRY_CAST(attr_timestamp AS BIGINT) % 10000000000000 * 1000 AS us, body
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM {table})
        WHERE regexp_full_match(attr_timestamp, '[0-9]{{1,13}}') AND json_type(body, '$.symbol') = 'VARCHAR'"""


def bars(points_sql: str, keys: str, seconds: int, extra: str = "") -> str:
    return f"""
        SELECT {keys}, {bucket(seconds)} AS b, count(*) AS data_point_count, fsum(value) AS bar_sum,
               min(value) AS bar_min, max(value) AS bar_max,
               first(value ORDER BY us, value) AS bar_first, last(value ORDER BY us, value) AS bar_last,
               {bucket(0.001, "min(us)")} AS first_timestamp, {bucket(0.001, "max(us)")} AS last_timestamp,
               bool_and(is_gap_fill) AS is_all_gap_fill, bool_and(is_gap_fill) AND count(*) = 1 AS has_gap_fill
               {extra}
        FROM ({points_sql}) GROUP BY {keys}, b"""


def gap_fill_rows(
    points_sql: str, keys: str, seconds: int, last_bucket: str, tie_break: str = ""
) -> str:
    """Build SQL that forward-fills each bucket's latest point into the empty buckets after it, up to ``last_bucket``.

    Each generated row is timestamped at the last millisecond of its bucket.
    """
    return f"""
        SELECT * EXCLUDE (b, next_b, empty_b)
                 REPLACE ((empty_b + 1) * {seconds * 1_000_000} - 1000 AS us, true AS is_gap_fill)
        FROM (SELECT *, unnest(range(b + 1, least(next_b, {last_bucket} + 1))) AS empty_b
              FROM (SELECT *, lead(b) OVER (PARTITION BY {keys} ORDER BY b) AS next_b
                    FROM (SELECT *, {bucket(seconds)} AS b FROM ({points_sql})
                          QUALIFY row_number() OVER (
                              PARTITION BY {keys}, b ORDER BY us DESC, value DESC {tie_break}) = 1)))"""


def with_gap_fills(
    points_sql: str,
    keys: str,
    seconds: int,
    last_bucket: str,
    fill_value: str = "value",
) -> str:
    return f"""
        WITH unfilled AS MATERIALIZED ({points_sql})
        SELECT {keys}, us, value, is_gap_fill FROM unfilled
        UNION ALL
        SELECT {keys}, us, {fill_value}, is_gap_fill
        FROM ({gap_fill_rows("FROM unfilled", keys, seconds, last_bucket)}) AS fill"""


def exponential_average(alpha: float) -> str:
    weight = f"pow({1 - alpha!r}::DOUBLE, len(closes) - i)"
    return f"list_sum([x * {weight} FOR x, i IN closes]) / list_sum([{weight} FOR x, i IN closes])"


def metrics(bars_sql: str, keys: str, steps: int) -> str:
    """Build SQL that adds all indicators to bars, using the list of closing values in each window frame."""
    return f"""
        SELECT *,
               len(closes) AS sum_movement_count,
               coalesce(list_sum([d FOR d IN changes IF d > 0]), 0) AS sum_up_movement,
               coalesce(list_sum([d FOR d IN changes IF d < 0]), 0) AS sum_down_movement,
               sum_up_movement / len(closes) AS abs_moving_average_gain,
               abs(sum_down_movement) / len(closes) AS abs_moving_average_loss,
               CASE WHEN sum_down_movement = 0 THEN 0 WHEN sum_up_movement = 0 THEN 100
                    ELSE -sum_up_movement / sum_down_movement END AS relative_strength,
               CASE WHEN sum_up_movement = 0 THEN 0
                    ELSE 100 * sum_up_movement / (sum_up_movement - sum_down_movement)
                    END AS relative_strength_indicator,
               CASE WHEN isfinite(closes[-1] / closes[-2]) AND closes[-1] / closes[-2] != 0
                    THEN ln(abs(closes[-1] / closes[-2])) ELSE 0 END AS log_rtn,
               {exponential_average(0.5)} AS exponential_moving_average,
               list_stddev_pop([x - bar_last FOR x IN closes]) AS standard_deviation,
               simple_moving_average AS bb_middle_band_sma,
               simple_moving_average + 2 * standard_deviation AS bb_upper_band_sma,
               simple_moving_average - 2 * standard_deviation AS bb_bottom_band_sma,
               exponential_moving_average AS bb_middle_band_ema,
               exponential_moving_average + 2 * standard_deviation AS bb_upper_band_ema,
               exponential_moving_average - 2 * standard_deviation AS bb_bottom_band_ema
        FROM (SELECT *, [pair[2] - pair[1] FOR pair IN list_zip(closes, closes[2:], true)] AS changes
              FROM (SELECT *, list(bar_last) OVER frame AS closes,
                           (sum(data_point_count) OVER frame)::BIGINT AS tick_count,
                           sum(bar_sum) OVER frame / sum(data_point_count) OVER frame AS simple_moving_average
                    FROM ({bars_sql}) {window_frame_clause(keys, steps)}))"""


def window_frame_clause(keys: str, steps: int) -> str:
    return f"WINDOW frame AS (PARTITION BY {keys} ORDER BY b RANGE BETWEEN {steps - 1} PRECEDING AND CURRENT ROW)"


def filter_unambiguous_seconds(source_sql: str, keys: str) -> str:
    return f"SELECT *, {bucket(1)} AS b FROM ({source_sql}) QUALIFY count(*) OVER (PARTITION BY {keys}, b) = 1"


def windows(
    source_sql: str, keys: str = "symbol", features: tuple[str, ...] = MODEL_FEATURES
) -> str:
    """Build SQL that collects features into lists over 30-second sliding windows with exactly one row per second."""
    list_exprs = ", ".join(
        f"list(if(isfinite({name}), {name}, NULL)) OVER frame AS {name}"
        for name in features
    )
    return f"""
        SELECT {keys}, make_timestamp(us) AS end_ts, list(us) OVER frame AS times,
               list(b) OVER frame AS timestamps, {list_exprs}
        FROM ({filter_unambiguous_seconds(source_sql, keys)}) {window_frame_clause(keys, 30)} QUALIFY count(*) OVER frame = 30"""


def histogram(source_sql: str, keys: str) -> str:
    """Build SQL for a 100-bin histogram of column ``x`` per group, with bin counts in ``n``."""
    return f"""
        WITH measured AS MATERIALIZED (SELECT {keys}, x FROM ({source_sql}) WHERE isfinite(x)),
        ranges AS (
            SELECT {keys}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
                   avg(x) AS mean, if(min(x) < max(x), stddev_samp(x), NULL) AS spread
            FROM measured GROUP BY {keys}),
        counts AS (
            SELECT {keys}, least(99, floor(100 * (x - lo) / (hi - lo)))::INT AS bin, count(*) AS n
            FROM measured JOIN ranges USING ({keys}) GROUP BY ALL)
        SELECT {keys}, bin, lo + bin * (hi - lo) / 100 AS left_edge, coalesce(n, 0) AS n, mean, spread
        FROM (SELECT *, unnest(range(100))::INT AS bin FROM ranges) LEFT JOIN counts USING ({keys}, bin)"""


def unpivot(source_sql: str, keys: str, columns: tuple[str, ...], label: str) -> str:
    """Build SQL that unpivots ``columns`` into rows, with the values in ``x``."""
    return f"SELECT {keys}, unnest({list(columns)}) AS {label}, unnest([{', '.join(columns)}]) AS x FROM ({source_sql})"


TICKS = "SELECT symbol, epoch_us(ts) AS us, value, false AS is_gap_fill FROM prices WHERE isfinite(value)"

DECODED_TICKS = f"""
    SELECT * FROM (SELECT message_id, published, symbol, us, {parse_json_number("value")} AS value, false AS is_gap_fill
                   FROM ({messages("price_messages")}))
    WHERE value IS NOT NULL"""

DECODED_METRICS = f"""
    SELECT message_id, published, symbol, us, body ->> '$.endTimestamp' AS end_timestamp,
           {", ".join(f"{parse_json_number(published_name(name), dtype)} AS {name}" for name, dtype in METRIC_TYPES.items())}
    FROM ({messages("metric_messages")})"""

RECORDS = f"""
    SELECT record_id, major_key, minor_key, epoch_us(ts) AS us, reading, metadata,
           coalesce(is_gap_fill, false) AS is_gap_fill,
           coalesce(reading.double_val, reading.float_val::DOUBLE, reading.long_val::DOUBLE,
                    reading.int_val::DOUBLE, {parse_number("reading.num_as_string")}) AS value,
           CASE WHEN reading.double_val IS NOT NULL THEN 'double_val'
                WHEN reading.float_val IS NOT NULL THEN 'float_val'
                WHEN reading.long_val IS NOT NULL THEN 'long_val'
                WHEN reading.int_val IS NOT NULL THEN 'int_val'
                WHEN reading.num_as_string IS NOT NULL THEN 'num_as_string'
                WHEN reading.categorical_val IS NOT NULL THEN 'categorical_val' END AS value_type,
           CASE WHEN value_type IS NULL THEN 'no_data'
                WHEN reading.categorical_val IS NOT NULL THEN 'categorical'
                WHEN major_key IS NULL OR minor_key IS NULL THEN 'no_key'
                WHEN us IS NULL THEN 'no_timestamp'
                WHEN us <= {epoch_micros("1900-01-01")} OR us >= {epoch_micros("2200-01-01")} THEN 'time_limit'
                WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_number' END AS reason
    FROM data_points"""

POINTS = f"SELECT * FROM ({RECORDS}) WHERE reason IS NULL"

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
QUOTE_SIDES = "['ASK', 'BID', 'ASK_VOLUME', 'BID_VOLUME']"
QUOTES = rf"""
    SELECT *, fields[1] AS ticker, fields[3:6] AS numbers,
           epoch_us(try_strptime(fields[2], '%Y-%m-%d %H:%M:%S.%f')) AS us,
           CASE WHEN NOT regexp_full_match(raw_line, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN}){{0,5}}') THEN 'bad_shape'
                WHEN ticker = '' THEN 'no_ticker'
                WHEN us IS NULL OR NOT regexp_full_match(fields[2], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{{6}}')
                     THEN 'bad_time'
                WHEN len([x FOR x IN numbers IF x != '' AND {parse_number("x")} IS NULL]) > 0 THEN 'bad_number'
                END AS reason
    FROM (SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
                     FOR x IN regexp_extract_all(raw_line || ',,,,,,', '{CSV_FIELD_PATTERN},', 1)] AS fields
          FROM quote_lines WHERE raw_line != '')"""

QUOTE_POINTS = f"""
    SELECT line_id, ticker AS major_key, minor_key, {bucket(0.001)} * 1000 AS us, {parse_number("text")} AS value,
           false AS is_gap_fill
    FROM (SELECT *, unnest({QUOTE_SIDES}) AS minor_key, unnest(numbers) AS text FROM ({QUOTES}) WHERE reason IS NULL)
    WHERE text != ''"""

FILLED_QUOTE_POINTS = with_gap_fills(
    QUOTE_POINTS, SERIES_COLUMNS, 60, f"{bucket(60, epoch_micros('2024-02-27'))} - 1"
)
