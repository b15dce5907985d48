"""DuckDB SQL for the queries in ``history``."""

from tickframe.queries import inputs_sql as shared
from tickframe.queries.inputs_sql import SERIES_COLUMNS, bars, metrics, start

QUOTE_METRICS = f"""
    SELECT major_key, minor_key, {start(60)} AS window_start, has_gap_fill, {shared.METRIC_COLUMNS},
           if(complete, count(*) FILTER (complete) OVER (PARTITION BY b), NULL) AS span_series
    FROM (SELECT *, len(closes) = 10 AS complete
          FROM ({metrics(bars(shared.FILLED_QUOTE_POINTS, SERIES_COLUMNS, 60), SERIES_COLUMNS, 10)}))"""


def zero_filled_examples(last_bucket: str) -> str:
    points_sql = shared.with_gap_fills(
        shared.POINTS, SERIES_COLUMNS, 1, last_bucket, "0"
    )
    return f"""
        SELECT (b - 4) * 1000 AS span_start_ms, (b + 1) * 1000 AS span_end_ms,
               date_trunc('hour', {start(1)}) AS file_hour, major_key, minor_key, closes AS last_values,
               simple_moving_average, relative_strength_indicator
        FROM ({metrics(bars(points_sql, SERIES_COLUMNS, 1), SERIES_COLUMNS, 5)}) WHERE len(closes) = 5"""


HOURLY_EXAMPLES = zero_filled_examples(
    f"{shared.bucket(1, shared.epoch_micros('2024-03-01 10:01:00'))} - 1"
)
