"""Rolling indicators per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tickframe.columns import ALL_METRICS, MODEL_FEATURES, RSI, SYMBOL_KEYS
from tickframe.functions.signals import RsiBounds
from tickframe.functions.times import HOUR, MINUTE, SECOND
from tickframe.operators import indicators
from tickframe.operators.bars import bars
from tickframe.operators.explore import with_rsi_signals
from tickframe.operators.gap_fill import FillPolicy
from tickframe.operators.indicators import BollingerBands, ExponentialMovingAverage
from tickframe.operators.metrics import MetricSettings, compute_metrics
from tickframe.operators.points import filter_finite_points
from tickframe.operators.rolling import Frame, RollingMetric, with_rolling_metrics
from tickframe.plans import daily
from tickframe.queries import inputs
from tickframe.sources.metric_tables import DailyTable
from tickframe.sources.tables import read_table, with_event_time
from tickframe.storage import work_folder


def _compute_five_minute_metrics(
    spark: SparkSession, data_dir: str, *metrics: RollingMetric, keep: str | None = None
) -> DataFrame:
    """Compute rolling metrics on one-second bars without gap filling, dropping all bar metrics except ``keep``."""
    bars_df = bars(inputs.ticks(spark, data_dir), SECOND, SYMBOL_KEYS)
    columns_to_drop = set(bars_df.columns) - {"symbol", "window_start", keep}
    return with_rolling_metrics(bars_df, SECOND, 5 * MINUTE, metrics, SYMBOL_KEYS).drop(
        *columns_to_drop
    )


def all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled one-second bars with all default indicators over a five-minute lookback."""
    metrics_df = compute_metrics(
        inputs.ticks(spark, data_dir), MetricSettings(), SYMBOL_KEYS
    )
    return metrics_df.select("symbol", "window_start", "has_gap_fill", *ALL_METRICS)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute simple moving average of each symbol's ticks for every second with a tick."""
    return _compute_five_minute_metrics(
        spark, data_dir, indicators.tick_count, indicators.simple_moving_average
    )


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of closing prices, reset for each five-minute frame."""
    slow_ema = ExponentialMovingAverage(2 / 301, "slow_moving_average")
    return _compute_five_minute_metrics(
        spark, data_dir, ExponentialMovingAverage(0.5), slow_ema
    )


def rolling_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility as the five-minute rolling standard deviation of closing prices."""
    return _compute_five_minute_metrics(
        spark, data_dir, indicators.bar_count, indicators.standard_deviation
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations above and below both the SMA and the EMA."""
    return _compute_five_minute_metrics(
        spark, data_dir, BollingerBands(), BollingerBands(alpha=0.5)
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute relative strength index and its underlying gain and loss totals."""
    return _compute_five_minute_metrics(spark, data_dir, indicators.relative_strength)


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log return from the previous bar, provided it is less than five minutes older."""
    return _compute_five_minute_metrics(
        spark, data_dir, indicators.log_return, keep="bar_last"
    )


def weighted_moving_average(frame: Frame) -> dict[str, Column]:
    """Compute the linearly weighted average of closing prices, with weights from 1 (oldest) to n (newest)."""
    close = col("bar_last")
    position = frame.position()
    count = frame.count()
    anchor = frame.anchor(close)
    weighted_sum = frame.sum(position * (close - anchor)) + (
        count - position
    ) * frame.sum(close - anchor)
    return {
        "weighted_moving_average": anchor + weighted_sum / (count * (count + 1) / 2)
    }


def max_drawdown(frame: Frame) -> dict[str, Column]:
    """Compute the maximum drawdown of closing prices within or across the frame's older and newer segments."""
    close = col("bar_last")
    older_drawdown = frame.older(
        lambda running_agg: running_agg(F.max, close - running_agg(F.min, close))
    )
    newer_drawdown = frame.newer(
        lambda running_agg: running_agg(F.max, running_agg(F.max, close) - close)
    )
    cross_drawdown = frame.older(
        lambda running_agg: running_agg(F.max, close)
    ) - frame.newer(lambda running_agg: running_agg(F.min, close))
    return {"max_drawdown": greatest(older_drawdown, newer_drawdown, cross_drawdown)}


def custom_rolling_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two custom rolling metrics: a linearly weighted moving average and the maximum drawdown."""
    return _compute_five_minute_metrics(
        spark, data_dir, weighted_moving_average, max_drawdown
    )


def rsi_signals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly overbought and oversold signals for each event type from its six-hour RSI."""
    timestamped_df = with_event_time(read_table(spark, data_dir, "events"), "ts")
    events_df = filter_finite_points(timestamped_df).dropna(subset=["ts", "event_type"])
    settings = MetricSettings(
        HOUR, 6 * HOUR, FillPolicy(limit=3 * HOUR), [indicators.relative_strength]
    )
    bounds = RsiBounds(decimals=6)
    signals_df = with_rsi_signals(
        compute_metrics(events_df, settings, ["event_type"]), bounds
    )
    return signals_df.withColumn("rsi", bounds.value()).select(
        "event_type",
        "window_start",
        "has_gap_fill",
        "rsi",
        "overvalued",
        "undervalued",
        "rsi_condition",
    )


def backfill_metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the metrics table one date per run, then rebuild the earliest date."""
    ticks_df = inputs.ticks(spark, data_dir)
    table = DailyTable(work_folder(spark, "daily-metrics"))
    if backfilled_dates := daily.backfill(ticks_df, table):
        daily.build_day(ticks_df, backfilled_dates[0], table)
        metrics_df = table.read(spark)
    else:
        metrics_df = all_metrics(spark, data_dir).withColumn(
            "bar_date", lit(None).cast("date")
        )
    return metrics_df.select(
        "symbol",
        "window_start",
        "bar_date",
        "has_gap_fill",
        "bar_last",
        "sum_movement_count",
        RSI,
        *MODEL_FEATURES,
    )
