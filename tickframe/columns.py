"""Column names shared across operators.

* points: series keys, ``ts``, ``value`` and optionally ``is_gap_fill``
* bars: series keys, ``window_start``, ``window_end``, the bar metrics and the two gap flags
* metrics: bars plus indicator columns
"""

SERIES_KEYS = ("major_key", "minor_key")
SYMBOL_KEYS = ("symbol",)
SPAN_COLUMNS = ("span_start", "span_end")

BAR_METRICS = (
    "data_point_count",
    "bar_sum",
    "bar_min",
    "bar_max",
    "bar_first",
    "bar_last",
    "first_timestamp",
    "last_timestamp",
)
RSI_METRICS = (
    "sum_movement_count",
    "sum_up_movement",
    "sum_down_movement",
    "abs_moving_average_gain",
    "abs_moving_average_loss",
    "relative_strength",
    "relative_strength_indicator",
)
MODEL_FEATURES = (
    "log_rtn",
    "simple_moving_average",
    "exponential_moving_average",
    "standard_deviation",
)
BAND_METRICS = tuple(
    f"bb_{band}_band_{average}"
    for average in ("sma", "ema")
    for band in ("middle", "upper", "bottom")
)
ALL_METRICS = BAR_METRICS + RSI_METRICS + MODEL_FEATURES + BAND_METRICS
INTEGER_METRICS = frozenset(
    {"data_point_count", "first_timestamp", "last_timestamp", "sum_movement_count"}
)
METRIC_TYPES = {
    name: "bigint" if name in INTEGER_METRICS else "double" for name in ALL_METRICS
}

RSI = "relative_strength_indicator"

# Count column of a frequency table: the number of occurrences of the row's value.
COPIES = "copies"


def published_name(column: str) -> str:
    """Return a metric's name as used in messages, nested rows and features, e.g. ``LAST`` for ``bar_last``."""
    return column.removeprefix("bar_").upper()
