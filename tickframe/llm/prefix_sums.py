"""Distributed prefix sums over groups that are too large for one task.

Each group is split into ordered buckets with pre-aggregated totals. Every bucket can then be summed independently,
offset by the totals of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright


def hash_range_bucket(hash_col: Column, row_count: int) -> Column:
    """Return an order-preserving bucket id from the leading bits of a 64-bit hash.

    Both bucket count and bucket size grow with the square root of ``row_count``. The bucket count does not affect
    row order, so it does not affect results.
    """
    return shiftright(hash_col, 64 - max(row_count.bit_length() // 2 - 3, 1))


def with_prefix_sum(
    df: DataFrame,
    totals: DataFrame,
    group_col: str,
    bucket_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group.

    Rows are ordered by ``bucket_cols``, then ``order_cols``. ``totals`` must contain the ``total`` for each group
    and bucket. Keys must not be null.
    """
    keys = [group_col, *bucket_cols]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = df.join(_compute_cell_offsets(totals, group_col, bucket_cols), keys)
    return joined_df.withColumn(
        "before", col("before") + F.sum(value).over(running_window) - value
    )


def with_row_index(
    df: DataFrame, group_col: str, hash_col: str, row_count: int
) -> DataFrame:
    """Add ``before``, the zero-based row index within each group, ordered by the 64-bit hash in ``hash_col``."""
    bucketed_df = df.withColumn("stripe", hash_range_bucket(col(hash_col), row_count))
    totals = bucketed_df.groupBy(group_col, "stripe").agg(count("*").alias("total"))
    return with_prefix_sum(
        bucketed_df, totals, group_col, ["stripe"], [hash_col], lit(1)
    ).drop("stripe")


def _compute_cell_offsets(
    totals: DataFrame, group_col: str, bucket_cols: Sequence[str]
) -> DataFrame:
    *outer_cols, inner_col = bucket_cols
    keys = [group_col, *outer_cols]
    offset = F.sum("total").over(Window.partitionBy(*keys).orderBy(inner_col)) - col(
        "total"
    )
    if outer_cols:
        outer_totals = totals.groupBy(*keys).agg(F.sum("total").alias("total"))
        totals = totals.join(
            _compute_cell_offsets(outer_totals, group_col, outer_cols), keys
        )
        offset = offset + col("before")
    return totals.select(*keys, inner_col, offset.alias("before"))
