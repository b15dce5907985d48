"""Built-in rolling indicators. Each is a rolling metric: a function from a Frame to named Columns.

All indicators support partial frames. They use a bar's close (``bar_last``), except for the simple moving
average, which weights every tick equally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from tickframe.functions.numbers import finite_or_null
from tickframe.operators.rolling import Frame, RollingMetric


def _close() -> Column:
    return col("bar_last").cast("double")


def _anchor_close(frame: Frame) -> Column:
    return frame.anchor(_close())


def _tick_mean(frame: Frame) -> Column:
    return frame.sum(col("bar_sum").cast("double")) / frame.sum(col("data_point_count"))


def _standard_deviation(frame: Frame) -> Column:
    """Compute the population standard deviation of the closes.

    Values are shifted by a close within the frame, so constant closes give exactly 0 at any price level.
    """
    offset = _close() - frame.shared(_anchor_close)
    count = frame.shared(Frame.count)
    mean = frame.sum(offset) / count
    return sqrt(greatest(frame.sum(offset * offset) / count - mean * mean, lit(0.0)))


def simple_moving_average(frame: Frame) -> dict[str, Column]:
    """Compute the mean of all ticks in the frame, which weights each bar by its tick count."""
    return {"simple_moving_average": frame.shared(_tick_mean)}


def tick_count(frame: Frame) -> dict[str, Column]:
    return {"tick_count": frame.sum(col("data_point_count"))}


def bar_count(frame: Frame) -> dict[str, Column]:
    return {"bar_count": frame.shared(Frame.count)}


def standard_deviation(frame: Frame) -> dict[str, Column]:
    """Compute the population standard deviation of the closes."""
    return {"standard_deviation": frame.shared(_standard_deviation)}


def log_return(frame: Frame) -> dict[str, Column]:
    """Compute the log of the absolute ratio of the last two closes, or 0 where it is undefined."""
    ratio = try_divide(_close(), frame.previous(_close()))
    return {"log_rtn": coalesce(finite_or_null(log(F.abs(ratio))), lit(0.0))}


def relative_strength(frame: Frame) -> dict[str, Column]:
    """Compute the relative strength index (RSI) from simple averages of the gains and losses in the frame.

    The averages divide by the number of bars, not the number of price changes. (RS, RSI) is (0, 0) for a flat
    frame, (100, 0) if there are only losses and (0, 100) if there are only gains.
    """
    change = frame.following(_close()) - _close()
    total_gain = frame.sum_of_steps(greatest(change, lit(0.0)))
    total_loss = frame.sum_of_steps(least(change, lit(0.0)))
    count = frame.shared(Frame.count)
    avg_gain = total_gain / count
    avg_loss = F.abs(total_loss) / count
    rs = (
        when(avg_loss == 0, 0.0)
        .when(avg_gain == 0, 100.0)
        .otherwise(try_divide(avg_gain, avg_loss))
    )
    rsi = (
        when(avg_gain == 0, 0.0)
        .when(avg_loss == 0, 100.0)
        .otherwise(100 - 100 / (1 + rs))
    )
    return {
        "sum_movement_count": count,
        "sum_up_movement": total_gain,
        "sum_down_movement": total_loss,
        "abs_moving_average_gain": avg_gain,
        "abs_moving_average_loss": avg_loss,
        "relative_strength": rs,
        "relative_strength_indicator": rsi,
    }


@dataclass(frozen=True)
class _ExponentialMean:
    alpha: float

    def __call__(self, frame: Frame) -> Column:
        if not 0 <= self.alpha <= 1:
            raise ValueError(f"alpha must lie between 0 and 1, not {self.alpha}")
        # Rounding error could shift the mean of constant closes and put a flat price outside its Bollinger Bands.
        is_flat = frame.shared(_standard_deviation) == 0
        return when(is_flat, _close()).otherwise(
            frame.decaying_mean(_close(), 1.0 - self.alpha)
        )


@dataclass(frozen=True)
class ExponentialMovingAverage:
    """Weighted mean of the frame's closes, where each has ``1 - alpha`` times the weight of the next.

    Weights decay by position, not by time, and the average is computed independently for each frame.
    """

    alpha: float = 0.5
    name: str = "exponential_moving_average"

    def __call__(self, frame: Frame) -> dict[str, Column]:
        return {self.name: frame.shared(_ExponentialMean(self.alpha))}


@dataclass(frozen=True)
class BollingerBands:
    """Bands ``width`` standard deviations above and below a moving average.

    The middle band is the SMA, or the EMA if ``alpha`` is set. The standard deviation is unweighted in
    both cases.
    """

    width: float = 2
    alpha: float | None = None

    def __call__(self, frame: Frame) -> dict[str, Column]:
        if self.alpha is None:
            ma_type = "sma"
            middle_band = frame.shared(_tick_mean)
        else:
            ma_type = "ema"
            middle_band = frame.shared(_ExponentialMean(self.alpha))
        band_offset = frame.shared(_standard_deviation) * self.width
        return {
            f"bb_middle_band_{ma_type}": middle_band,
            f"bb_upper_band_{ma_type}": middle_band + band_offset,
            f"bb_bottom_band_{ma_type}": middle_band - band_offset,
        }


DEFAULT_INDICATORS: tuple[RollingMetric, ...] = (
    relative_strength,
    log_return,
    simple_moving_average,
    ExponentialMovingAverage(alpha=0.5),
    standard_deviation,
    BollingerBands(),
    BollingerBands(alpha=0.5),
)
