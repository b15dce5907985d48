"""Sharding by best-fit-decreasing bin packing, without splitting document groups across shards.

Groups of equal size are interchangeable for bin packing, so shards are planned from a histogram of group sizes.
Spark then indexes the groups of each size and joins each index to a run: an index range assigned to one shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tickframe.llm.best_fit import Placement, best_fit_decreasing
from tickframe.llm.frames import DOC_KEYS, AliasedFrame
from tickframe.llm.prefix_sums import with_row_index
from tickframe.storage import materialize

# Group sizes are rounded up to this many significant bits. This wastes under 0.05% of a shard and limits the
# histogram to 110,000 distinct sizes regardless of corpus size.
SIZE_DIGITS = 12
MAX_SHARDS = 1_000_000


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group_by: Sequence[str] = ("text",),
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus a separator), ``shard`` and ``slot`` (0-based index in the shard).

    Pass either ``capacity``, the shard size in bytes, to get as few shards as best fit finds, or a number of
    ``shards`` to get roughly equal sizes. Rows with the same ``group_by`` key share a shard, and a group larger than
    the capacity gets its own. Some shards stay empty if there are few groups. Slot order is pseudo-random but
    deterministic.

    Null and empty texts have size 1, and null is a valid group key. Duplicate rows and rows with a null id each get
    their own slot. Groups of equal size are ordered by their hash. Empty input returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    aliased = AliasedFrame.of(docs)
    # A hash collision is harmless: the two groups just share a shard.
    keyed_df = aliased.identified().withColumns(
        {
            "size": coalesce(octet_length(aliased["text"]), lit(0)).cast("long") + 1,
            "group": xxhash64(
                *(
                    expr
                    for name in group_by
                    for expr in (aliased[name], aliased[name].isNull())
                )
            ),
            "draw": xxhash64(*DOC_KEYS),
        }
    )
    groups_df = materialize(
        keyed_df.groupBy("group").agg(_round_up_size(F.sum("size")).alias("bulk")),
        "shard-groups",
    )
    size_counts = dict(groups_df.groupBy("bulk").count().collect())
    if (
        shards
        or sum(min(size / capacity, 1) * count for size, count in size_counts.items())
    ) > MAX_SHARDS:
        raise ValueError(f"more than {MAX_SHARDS} shards; choose a larger capacity")
    placements = list(
        best_fit_decreasing(
            size_counts, capacity or find_min_capacity(size_counts, shards)
        )
    )

    indexed_df = with_row_index(groups_df, "bulk", "group", sum(size_counts.values()))
    group_shards_df = materialize(
        _with_shard(indexed_df, placements).select("group", "shard"), "shard-homes"
    )
    # Both sides are shuffled only for this join, so adaptive query execution can split a skewed group.
    assigned_df = with_row_index(
        keyed_df.join(group_shards_df, "group"), "shard", "draw", docs.count()
    )
    return aliased.release(assigned_df, "size", "shard", slot=col("before"))


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitioned by shard, with ranges of consecutive slots in order. Fails if ``path`` exists."""
    sorted_df = assigned_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def find_min_capacity(size_counts: Mapping[int, int], shards: int) -> int:
    """Binary search for the minimum capacity at which best fit needs at most ``shards`` bins."""
    low = 0
    high = max(sum(size * count for size, count in size_counts.items()), 1)
    while high - low > max(high >> 16, 1):
        mid = (low + high) // 2
        if all(
            placement.bin < shards
            for placement in best_fit_decreasing(size_counts, mid)
        ):
            high = mid
        else:
            low = mid
    return high


def _round_up_size(size: Column) -> Column:
    step = F.pow(2, greatest(length(F.bin(size)) - SIZE_DIGITS, lit(0))).cast("long")
    return size + pmod(-size, step)


def _with_shard(indexed_df: DataFrame, placements: Sequence[Placement]) -> DataFrame:
    """Add each group's shard by matching its index to a run with a bucketed range join.

    The bucket width (``page_length``) is the length of the longest run for that group size. There is about one run
    per distinct size plus one per shard, and both counts are bounded.
    """
    runs_df = _create_runs_df(indexed_df.sparkSession, placements)
    bucket_widths_df = broadcast(
        runs_df.groupBy("bulk").agg(
            F.max(col("last") - col("first") + 1).alias("page_length")
        )
    )

    def to_bucket(index_col: str) -> Column:
        return call_function("div", col(index_col), col("page_length"))

    bucketed_runs_df = runs_df.join(bucket_widths_df, "bulk").withColumn(
        "page", explode(sequence(to_bucket("first"), to_bucket("last")))
    )
    bucketed_groups_df = indexed_df.join(bucket_widths_df, "bulk").withColumn(
        "page", to_bucket("before")
    )
    return bucketed_groups_df.join(bucketed_runs_df, ["bulk", "page"]).filter(
        col("before").between(col("first"), col("last"))
    )


def _create_runs_df(spark: SparkSession, placements: Sequence[Placement]) -> DataFrame:
    next_index: Counter[int] = Counter()
    runs = []
    for size, count, shard in placements:
        runs.append(
            {
                "bulk": size,
                "first": next_index[size],
                "last": next_index[size] + count - 1,
                "shard": shard,
            }
        )
        next_index[size] += count
    schema = pa.schema(
        {
            "bulk": pa.int64(),
            "first": pa.int64(),
            "last": pa.int64(),
            "shard": pa.int32(),
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(runs, schema))
