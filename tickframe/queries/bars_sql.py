"""DuckDB reference SQL for the queries in ``bars``."""

from tickframe.queries import inputs_sql as shared
from tickframe.queries.inputs_sql import (
    POINTS,
    SERIES_COLUMNS,
    TICKS,
    bars,
    bucket,
    with_gap_fills,
    start,
)

TICK_BARS = f"""
    SELECT symbol, {start(1)} AS window_start, {start(1, "b + 1")} AS window_end, {shared.BAR_COLUMNS}
    FROM ({bars(TICKS, "symbol", 1)})"""

_INTEGER_SUM = """, CASE WHEN bool_and(value_type IN ('int_val', 'long_val'))
                       THEN sum(coalesce(reading.long_val, reading.int_val))::DECIMAL(38, 0) END AS integer_sum"""

TYPED_POINT_BARS = f"""
    SELECT major_key, minor_key, {start(1)} AS window_start, data_point_count, bar_sum, bar_min, bar_max,
           bar_first, bar_last, integer_sum, is_all_gap_fill, has_gap_fill
    FROM ({bars(POINTS, SERIES_COLUMNS, 1, _INTEGER_SUM)})"""

LATEST_POINTS = f"""
    SELECT major_key, minor_key, {start(5, bucket(5))} AS window_start, record_id, make_timestamp(us) AS ts, value
    FROM ({POINTS})
    QUALIFY row_number() OVER (
        PARTITION BY major_key, minor_key, window_start ORDER BY us DESC, value DESC, record_id DESC) = 1"""

MERGED_TAGS = f"""
    SELECT major_key, {start(60, bucket(60))} AS window_start, tag.name AS name,
           last(tag.value ORDER BY us, record_id, place) AS value
    FROM (SELECT *, unnest(metadata) AS tag, generate_subscripts(metadata, 1) AS place FROM ({POINTS}))
    WHERE tag.name IS NOT NULL AND tag.value IS NOT NULL GROUP BY ALL"""

MEDIAN_AND_TIME_WEIGHTED_BARS = f"""
    SELECT symbol, {start(60)} AS window_start, count(*) AS data_point_count,
           last(value ORDER BY us, value) AS bar_last, median(value) AS median_value,
           fsum(value * held) / sum(held) AS time_weighted_mean
    FROM (SELECT *, coalesce(lead(us) OVER (PARTITION BY symbol, b ORDER BY us, value), (b + 1) * 60000000) - us AS held
          FROM (SELECT *, {bucket(60)} AS b FROM ({TICKS})))
    GROUP BY symbol, b"""

FILLED_TICKS = f"""
    SELECT symbol, make_timestamp(us) AS ts, value, is_gap_fill FROM ({with_gap_fills(TICKS, "symbol", 1, "b + 60")})"""

FILLED_QUOTES = f"""
    SELECT major_key, minor_key, make_timestamp(us) AS ts, value, is_gap_fill FROM ({shared.FILLED_QUOTE_POINTS})"""

FILLED_QUOTES_AFTER_WARM_UP = (
    f"FROM ({FILLED_QUOTES}) QUALIFY ts > min(ts) OVER () + INTERVAL 10 MINUTE"
)

ZERO_FILLED_POINTS = f"""
    SELECT record_id, make_timestamp(us) AS ts, major_key, minor_key, value, value_type, is_gap_fill, metadata
    FROM ({POINTS}
          UNION ALL
          SELECT * REPLACE (0 AS value)
          FROM ({shared.gap_fill_rows(POINTS, SERIES_COLUMNS, 2, "b + 3", ", record_id DESC")}))"""

_ZERO_IF_EXCLUDED = """
    if(EXISTS (FROM fill_exclusions AS listed
               WHERE listed.minor_key = fill.minor_key AND coalesce(listed.major_key, '') IN ('', fill.major_key)),
       0, value)"""

POINTS_FILLED_WITH_EXCLUSIONS = f"""
    SELECT major_key, minor_key, make_timestamp(us) AS ts, value, is_gap_fill
    FROM ({with_gap_fills(POINTS, SERIES_COLUMNS, 1, "b + 60", _ZERO_IF_EXCLUDED)})"""

_BAR_LIST = """count(*)::INT AS bar_count,
    list(struct_pack(window_start, data_point_count, bar_min, bar_max, bar_first, bar_last) ORDER BY b) AS bars"""

SLIDING_SEQUENCES = f"""
    SELECT symbol, {start(5, "first_b")} AS span_start, {start(5, "first_b + 12")} AS span_end, {_BAR_LIST}
    FROM (SELECT *, {start(5)} AS window_start, unnest(range(b - 11, b + 1)) AS first_b
          FROM ({bars(TICKS, "symbol", 5)}))
    GROUP BY symbol, first_b"""

TUMBLING_SEQUENCES = f"""
    SELECT symbol, {start(30, "span")} AS span_start, {start(30, "span + 1")} AS span_end, {_BAR_LIST}
    FROM (SELECT *, {start(1)} AS window_start, floor(b / 30)::BIGINT AS span FROM ({bars(TICKS, "symbol", 1)}))
    GROUP BY symbol, span"""
