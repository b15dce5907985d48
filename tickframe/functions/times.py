"""Time arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
)

from tickframe.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that supports predicate pushdown."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - EPOCH)))


def in_time_range(ts: Column | str, start: datetime, end: datetime) -> Column:
    """Return whether ``ts`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    ts = col(ts) if isinstance(ts, str) else ts
    return (ts >= timestamp_literal(start)) & (ts < timestamp_literal(end))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def last_millisecond(window_end: Column | str = "window_end") -> Column:
    """Return the last millisecond of a window, which is used as the timestamp of window-level values."""
    return shift_timestamp(window_end, -MILLISECOND)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(Grid(DAY).bucket(ts).cast("int"))


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return timestamp_add("MICROSECOND", unix_micros(ts), _epoch_ntz())


def from_utc_ntz(ts_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` holding a UTC wall-clock time to a timestamp."""
    return timestamp_micros(timestamp_diff("MICROSECOND", _epoch_ntz(), ts_ntz))


def _epoch_ntz() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


@dataclass(frozen=True)
class Grid:
    """Tumbling windows aligned to the epoch. Bucket ``b`` is the window ``[b * length, (b + 1) * length)``."""

    length: timedelta

    def __post_init__(self) -> None:
        if self.length <= timedelta(0) or self.length % MILLISECOND:
            raise ValueError(
                f"a window must last a positive whole number of milliseconds, not {self.length}"
            )

    def bucket(self, ts: Column | str) -> Column:
        return floor_div(unix_micros(ts), to_micros(self.length))

    def bucket_at(self, dt: datetime) -> int:
        return (as_utc(dt) - EPOCH) // self.length

    def start(self, bucket: Column) -> Column:
        return timestamp_micros(bucket * to_micros(self.length))

    def floor(self, ts: Column | str) -> Column:
        """Return the start of the window containing ``ts``."""
        return self.start(self.bucket(ts))

    def steps(self, span: timedelta, label: str) -> int:
        """Return the number of windows in ``span``, which must be a positive multiple of the window length."""
        if span <= timedelta(0) or span % self.length:
            raise ValueError(
                f"the {label} ({span}) must be a positive multiple of {self.length}"
            )
        return span // self.length

    def steps_covering(self, span: timedelta) -> int:
        """Return the number of windows in ``span``, rounded up."""
        return -(-span // self.length)
