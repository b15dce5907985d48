"""Snapshots: rows from multiple series that share a window or span, collected into one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickframe.columns import SERIES_KEYS
from tickframe.operators.lookup import Lookup


def build_snapshots(
    rows: DataFrame, group_keys: Sequence[str], member_columns: Sequence[str]
) -> DataFrame:
    """Group by ``group_keys`` and collect ``member_columns`` into a sorted array of structs.

    Row size grows with the number of series, but not with their length or density. If the number of series is
    unbounded, use ``build_chunked_snapshots``.
    """
    snapshots = rows.groupBy(*group_keys).agg(
        sort_array(collect_list(struct(*member_columns))).alias("members")
    )
    return snapshots.select(
        *group_keys, size("members").alias("series_count"), "members"
    )


def build_chunked_snapshots(
    rows: DataFrame,
    group_keys: Sequence[str],
    member_columns: Sequence[str],
    part_size: int | None,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Like ``build_snapshots``, but split each snapshot into chunks of about ``part_size`` series, one per row.

    If ``part_size`` is None, each snapshot is a single row with ``part`` 0. All members are kept, in no particular
    order. ``part`` is the 0-based chunk index, and ``series_count`` is the size of the whole snapshot, so a
    consumer can tell when it has every chunk.
    """
    members = collect_list(struct(*member_columns)).alias("members")
    series_count = count("*").alias("series_count")
    if part_size is None:
        return rows.groupBy(*group_keys).agg(
            series_count, lit(0).alias("part"), members
        )
    count_lookup = Lookup.of(rows.groupBy(*group_keys).agg(series_count))
    part = pmod(xxhash64(*keys), ceil(col("series_count") / part_size)).cast("int")
    return (
        count_lookup.attach(rows, group_keys)
        .groupBy(*group_keys, "series_count", part.alias("part"))
        .agg(members)
    )
