"""Order-dependent operations on series of any length, without sorting a whole series in one task.

Each series is split into consecutive slices that are sorted independently. Values that depend on earlier slices
come from a much smaller summary table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tickframe.columns import COPIES
from tickframe.functions.times import MINUTE, Grid
from tickframe.storage import materialize

SLICE_LENGTH = 5 * MINUTE


def compute_successive_differences(
    rows: DataFrame, value_col: Column, keys: Sequence[str], first: float | None = None
) -> DataFrame:
    """Return the differences in ``value_col`` between consecutive rows, as ``value, copies`` rows.

    Each series is ordered by ``ts``, then by ``value_col``. Its first row has no predecessor, so its difference
    defaults to ``first``, or is omitted if that is None. The input is shuffled once, into range partitions that
    stay balanced even when the data is skewed towards one timestamp or one duplicated row.
    """
    levels = rows.select(
        *keys, "ts", value_col.alias("level"), spark_partition_id().alias("source")
    )
    ordered = levels.repartitionByRange(*levels.columns).sortWithinPartitions(
        *keys, "ts", "level"
    )
    level_type = levels.schema["level"].dataType.simpleString()
    stats_ddl = f"value double, {COPIES} long, end_of long, opening {level_type}, closing {level_type}"
    schema = StructType([*levels.select(*keys).schema, *StructType.fromDDL(stats_ddl)])
    batch_stats = materialize(
        ordered.select(*keys, "level").mapInArrow(
            partial(_count_batch_differences, keys), schema
        ),
        "differences",
    )
    slices = (
        batch_stats.dropna(subset="end_of")
        .groupBy(*keys, "end_of")
        .agg(F.max("opening").alias("opening"), F.max("closing").alias("closing"))
    )
    boundary_diff = col("opening") - lag("closing").over(
        Window.partitionBy(*keys).orderBy("end_of")
    )
    boundary_rows = slices.select(
        *keys, coalesce(boundary_diff, lit(first)).cast("double"), lit(1)
    )
    return (
        batch_stats.select(*keys, "value", COPIES)
        .union(boundary_rows)
        .dropna(subset="value")
    )


def _count_batch_differences(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each series' difference counts and first and last values, treating each sorted batch as a slice.

    A window function would give the same result, but would shuffle the sorted rows a second time.
    """
    for slice_id, batch in enumerate(
        filter(len, batches), TaskContext.get().partitionId() << 32
    ):
        key_codes = np.stack(
            [batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys]
        )
        same_series = (np.diff(key_codes) == 0).all(axis=0)
        level = batch["level"]
        key_table = pa.table(batch.select(keys))
        diffs = key_table[1:].append_column(
            "value", pc.subtract(level[1:], level[:-1]).cast(pa.float64(), safe=False)
        )
        diff_counts = (
            diffs.filter(same_series)
            .group_by([*keys, "value"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        first_indices = np.flatnonzero(np.append(True, ~same_series))
        last_indices = np.flatnonzero(np.append(~same_series, True))
        boundaries = key_table.take(first_indices).append_column(
            "end_of", pa.repeat(slice_id, len(first_indices))
        )
        boundaries = boundaries.append_column(
            "opening", level.take(first_indices)
        ).append_column("closing", level.take(last_indices))
        tables = [diff_counts.rename_columns({"count_all": COPIES}), boundaries]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def with_time_steps(
    rows: DataFrame, keys: Sequence[str], slice_length: timedelta = SLICE_LENGTH
) -> DataFrame:
    """Add ``step``, the 1-based dense rank of ``ts`` within each series. Equal timestamps share a step."""
    slices = rows.groupBy(Grid(slice_length).bucket("ts").alias("slice"), *keys).agg(
        sort_array(collect_set("ts")).alias("times")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum(size("times")).over(preceding_window), lit(0))
    offsets = slices.select(
        *keys, col("slice").alias("offset_of"), offset.alias("offset")
    )
    # Plain equality would push a null filter down only one side of the join, so the two could not share a scan.
    slices_with_offsets = slices.join(offsets, list(keys)).filter(
        col("slice").eqNullSafe(col("offset_of"))
    )
    timestamps = slices_with_offsets.select(
        *keys, "offset", posexplode("times").alias("place", "ts")
    )
    steps = timestamps.select(
        *keys, "ts", (col("offset") + col("place") + 1).cast("int").alias("step")
    )
    return rows.join(steps, [*keys, "ts"])
