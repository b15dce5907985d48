"""DuckDB SQL for the queries in ``ingest``."""

from tickframe.queries import inputs_sql as shared

TICK_POINTS = f"""
    SELECT message_id, symbol, 'Spot' AS minor_key, make_timestamp(us) AS ts, value FROM ({shared.DECODED_TICKS})"""

METRIC_RECORDS = f"""
    SELECT message_id, symbol, make_timestamp(us) AS ts, end_timestamp, {shared.METRIC_COLUMNS}
    FROM ({shared.DECODED_METRICS})"""

QUOTE_POINTS = f"SELECT line_id, major_key, minor_key, make_timestamp(us) AS ts, value FROM ({shared.QUOTE_POINTS})"

DEAD_LETTERS = f"""
    WITH quotes AS ({shared.QUOTES})
    SELECT line_id, 'line' AS field, reason, file_name, raw_line FROM quotes WHERE reason IS NOT NULL
    UNION ALL
    SELECT line_id, field, 'missing_value', file_name, raw_line
    FROM (SELECT *, unnest({shared.QUOTE_SIDES}) AS field, unnest(numbers) AS text FROM quotes WHERE reason IS NULL)
    WHERE text = ''"""

RECORD_VALIDATION_RESULTS = (
    f"SELECT record_id, reason IS NULL AS is_valid, reason FROM ({shared.RECORDS})"
)

FLAT_POINTS = f"""
    SELECT record_id, major_key, minor_key, make_timestamp(us) AS ts, {shared.bucket(0.001)} AS ts_ms, value,
           is_gap_fill
    FROM ({shared.POINTS})"""

ROUTED_RECORDS = f"""
    SELECT record_id,
           CASE WHEN value_type = 'int_val' THEN 'int' WHEN value_type = 'long_val' THEN 'long'
                WHEN value IS NOT NULL THEN 'double' ELSE 'string' END AS route,
           major_key, minor_key, make_timestamp(us) AS ts,
           if(route = 'int', reading.int_val, NULL) AS int_value,
           if(route = 'long', reading.long_val, NULL) AS long_value,
           if(route = 'double', value, NULL) AS double_value,
           if(route = 'string', coalesce(reading.num_as_string, reading.categorical_val), NULL) AS string_value
    FROM ({shared.RECORDS}) WHERE value_type IS NOT NULL"""

_ALL_POINTS = f"""
    SELECT symbol AS major_key, 'Spot' AS minor_key, us, value, is_gap_fill FROM ({shared.TICKS})
    UNION ALL SELECT symbol, 'Spot', us, value, false FROM ({shared.DECODED_TICKS})
    UNION ALL SELECT major_key, minor_key, us, value, false FROM ({shared.QUOTE_POINTS})
    UNION ALL SELECT major_key, minor_key, us, value, false FROM ({shared.POINTS})"""

ALL_SOURCES_HOURLY_BARS = f"""
    SELECT major_key, minor_key, {shared.start(3600)} AS window_start, data_point_count, bar_min, bar_max, bar_last
    FROM ({shared.bars(_ALL_POINTS, shared.SERIES_COLUMNS, 3600)})"""

NESTED_TICKS = f"""
    SELECT NULL::BIGINT AS record_id, symbol AS major_key, 'Spot' AS minor_key, make_timestamp(us) AS ts,
           struct_pack(double_val := value, int_val := NULL::INT, float_val := NULL::FLOAT, long_val := NULL::BIGINT,
                       num_as_string := NULL::VARCHAR, categorical_val := NULL::VARCHAR) AS reading,
           NULL::STRUCT(name VARCHAR, value VARCHAR)[] AS metadata, NULL::BOOLEAN AS is_gap_fill
    FROM ({shared.TICKS})"""
