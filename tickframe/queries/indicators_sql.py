"""DuckDB SQL for the queries in ``indicators``."""

from tickframe.columns import BAND_METRICS, RSI_METRICS
from tickframe.queries import inputs_sql as shared
from tickframe.queries.inputs_sql import TICKS, bars, with_gap_fills, metrics, start

_FILLED_METRICS = metrics(
    bars(with_gap_fills(TICKS, "symbol", 1, "b + 60"), "symbol", 1), "symbol", 300
)


def _unfilled_metrics_query(columns: str) -> str:
    metrics_sql = metrics(bars(TICKS, "symbol", 1), "symbol", 300)
    return f"SELECT symbol, {start(1)} AS window_start, {columns} FROM ({metrics_sql})"


ALL_METRICS = f"""
    SELECT symbol, {start(1)} AS window_start, has_gap_fill, {shared.METRIC_COLUMNS} FROM ({_FILLED_METRICS})"""

DAILY_METRICS = f"""
    SELECT symbol, {start(1)} AS window_start, window_start::DATE AS bar_date, has_gap_fill, bar_last,
           sum_movement_count, relative_strength_indicator, {shared.FEATURE_COLUMNS}
    FROM ({_FILLED_METRICS})"""

SIMPLE_AVERAGES = _unfilled_metrics_query("tick_count, simple_moving_average")
EXPONENTIAL_AVERAGES = _unfilled_metrics_query(
    f"exponential_moving_average, {shared.exponential_average(2 / 301)} AS slow_moving_average"
)
DEVIATIONS = _unfilled_metrics_query("len(closes) AS bar_count, standard_deviation")
BANDS = _unfilled_metrics_query(", ".join(BAND_METRICS))
RELATIVE_STRENGTH = _unfilled_metrics_query(", ".join(RSI_METRICS))
LOG_RETURNS = _unfilled_metrics_query("bar_last, log_rtn")

WEIGHTED_AVERAGE_AND_DRAWDOWN = _unfilled_metrics_query(
    """list_sum([x * i FOR x, i IN closes]) / list_sum([i FOR x, i IN closes]) AS weighted_moving_average,
       list_reduce([{peak: x, fall: 0::DOUBLE} FOR x IN closes],
                   lambda so_far, bar: {peak: greatest(so_far.peak, bar.peak),
                                        fall: greatest(so_far.fall, so_far.peak - bar.peak)}).fall AS max_drawdown"""
)

_EVENTS = """
    SELECT event_type, epoch_us(ts) AS us, value, false AS is_gap_fill FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL AND isfinite(value)"""

HOURLY_SIGNALS = f"""
    SELECT event_type, {start(3600)} AS window_start, has_gap_fill, round(relative_strength_indicator, 6) AS rsi,
           (rsi > 70)::INT AS overvalued, (rsi < 30)::INT AS undervalued, overvalued + undervalued AS rsi_condition
    FROM ({metrics(bars(with_gap_fills(_EVENTS, "event_type", 3600, "b + 3"), "event_type", 3600), "event_type", 6)})"""
