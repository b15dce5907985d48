"""Writers for model examples, represented as one row per span and member series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    timestamp_millis,
    timestamp_seconds,
    to_json,
    unix_seconds,
    xxhash64,
)

from tickframe import storage
from tickframe.columns import SERIES_KEYS
from tickframe.functions.projections import evaluate_once
from tickframe.functions.times import HOUR, Grid
from tickframe.operators.blocks import SLICE, Blocks, compute_slice_size
from tickframe.operators.features import EXAMPLE_SCHEMA, SPAN_MS_COLUMNS
from tickframe.operators.snapshots import build_chunked_snapshots
from tickframe.session import get_shuffle_partitions
from tickframe.sources.messages import build_envelope_columns

MESSAGE_SCHEMA = (
    "span_start_ms bigint, span_end_ms bigint, timesteps int, series_count bigint, part int, "
    "members array<struct<major_key:string, minor_key:string, features:map<string,array<double>>>>"
)


def _repartition_by_hour_shard(
    df: DataFrame, hour: Column, shard_key: Column, shards: int
) -> DataFrame:
    """Add ``hour_start`` and ``task``, and repartition so rows with the same hour and ``shard_key`` share a shard."""
    if shards < 1:
        raise ValueError(f"the number of shards must be positive, not {shards}")
    num_partitions = max(shards, get_shuffle_partitions(df.sparkSession))
    partition_id = pmod(
        hour * shards + pmod(shard_key, lit(shards)), lit(num_partitions)
    ).cast("int")
    assigned_df = df.withColumns(
        {"hour_start": unix_seconds(Grid(HOUR).start(hour)), "task": partition_id}
    )
    return assigned_df.repartitionById(num_partitions, "task")


def shard_bars_by_hour(bars: Blocks, shards: int) -> Blocks:
    """Repartition bars to the tasks that will write their spans. ``hour_start`` becomes the leading sort key."""
    sliced_bars = bars.divided("hour", HOUR).divided(
        SLICE, compute_slice_size(bars.history + 1) * bars.grid.length
    )
    sharded_df = _repartition_by_hour_shard(
        sliced_bars.rows, col("hour"), col(SLICE), shards
    ).drop("hour")
    return replace(
        bars, rows=sharded_df, keys=("hour_start", "task", SLICE, *bars.keys)
    )


def write_hourly(examples: DataFrame, path: str, shards: int) -> None:
    """Write one partition per UTC hour, each with at most ``shards`` files. An example is never split across files.

    A span belongs to the hour of its last millisecond. The partition value is the hour's start in epoch seconds.
    Examples that still have ``hour_start`` from ``shard_bars_by_hour`` are already sharded and skip the shuffle.
    """
    if "hour_start" not in examples.columns:
        hour = Grid(HOUR).bucket(timestamp_millis(col("span_end_ms") - 1))
        sharded_df = _repartition_by_hour_shard(
            examples, hour, xxhash64("span_start_ms"), shards
        ).drop("task")
        examples = sharded_df.sortWithinPartitions("hour_start", "span_start_ms")
    storage.writer(examples).partitionBy("hour_start").parquet(path)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Read examples written by ``write_hourly``, adding the partition's hour as ``file_hour``."""
    examples = storage.read_published(
        spark, path, f"{EXAMPLE_SCHEMA}, hour_start bigint"
    )
    return examples.withColumn("file_hour", timestamp_seconds("hour_start"))


def encode_example_messages(
    examples: DataFrame,
    series_per_message: int | None = None,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Encode each example as a compact JSON message, split into numbered parts if ``series_per_message`` is set.

    If the input is partitioned by columns derived from the span, pass them as ``partition_columns`` to avoid a shuffle.
    """
    group_keys = [*partition_columns, *SPAN_MS_COLUMNS, "timesteps"]
    snapshots = build_chunked_snapshots(
        examples, group_keys, [*SERIES_KEYS, "features"], series_per_message
    ).drop(*partition_columns)
    last_millisecond = timestamp_millis(col("span_end_ms") - 1)
    return snapshots.select(
        *build_envelope_columns(["part"], last_millisecond, to_json(struct("*")))
    )


def decode_example_messages(messages: DataFrame) -> DataFrame:
    """Decode messages produced by ``encode_example_messages`` back into example rows."""
    parsed_df = messages.select(
        evaluate_once(from_json("payload", MESSAGE_SCHEMA)).alias("body")
    ).select("body.*")
    return parsed_df.select(*SPAN_MS_COLUMNS, "timesteps", inline("members"))
