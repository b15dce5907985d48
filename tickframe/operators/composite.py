"""Composite bars, which pivot several properties of one instrument into columns, and rolling metrics over them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, try_divide, when

from tickframe.operators.bars import bar_aggregates, aggregate_by_window
from tickframe.operators.blocks import BLOCK_END, BUCKET, Blocks
from tickframe.operators.rolling import ROLLING_GROWTH, Frame

PROPERTY_METRICS = ("sum", "min", "max", "first", "last")


def property_column_name(prop: str, metric: str) -> str:
    """Return the composite bar column name for a property's metric, such as ``price_max``."""
    return (
        "".join(char if char.isalnum() else "_" for char in prop.lower()) + f"_{metric}"
    )


def property_column(prop: str, metric: str) -> Column:
    return col(property_column_name(prop, metric))


def composite_key(properties: Sequence[str]) -> str:
    """Return the minor key that identifies a composite series."""
    return "-".join(sorted(properties))


def check_properties(properties: Sequence[str]) -> None:
    if len(set(properties)) < 2:
        raise ValueError("a composite needs at least two different properties")
    if len({property_column_name(prop, "") for prop in properties}) < len(properties):
        raise ValueError(f"the properties {list(properties)} would share column names")


def build_composite_bars(
    points: DataFrame,
    bar_length: timedelta,
    properties: Sequence[str],
    keys: Sequence[str] = ("major_key",),
) -> DataFrame:
    """Return one row per instrument and window in which any of ``properties`` (minor keys) has a point.

    Each property gets ``count``, ``sum``, ``min``, ``max``, ``first``, ``last`` and ``hb``, the heartbeat flag,
    which is 1 if all its points are gap fills. These columns are null where the property has no points.
    Conditional aggregation pivots the properties in a single shuffle, without a join.
    """
    check_properties(properties)
    aggregates = {}
    for prop in properties:
        bar_exprs = bar_aggregates(points, only=col("minor_key") == prop)
        aggregates[property_column_name(prop, "count")] = nullif(
            bar_exprs["data_point_count"], lit(0)
        )
        aggregates.update(
            {
                property_column_name(prop, metric): bar_exprs[f"bar_{metric}"]
                for metric in PROPERTY_METRICS
            }
        )
        aggregates[property_column_name(prop, "hb")] = when(
            bar_exprs["data_point_count"] > 0, bar_exprs["is_all_gap_fill"].cast("int")
        )
    return aggregate_by_window(
        points.filter(col("minor_key").isin(list(properties))),
        bar_length,
        keys,
        aggregates,
    )


def build_composite_blocks(blocks: Blocks, properties: Sequence[str]) -> Blocks:
    """Pivot existing per-series bars, which may be gap-filled, into the columns of ``build_composite_bars``."""
    metric_exprs = {
        "count": col("data_point_count"),
        **{metric: col(f"bar_{metric}") for metric in PROPERTY_METRICS},
        "hb": col("is_all_gap_fill").cast("int"),
    }
    pivot_exprs = (
        F.max(when(col("minor_key") == prop, expr)).alias(
            property_column_name(prop, metric)
        )
        for prop in properties
        for metric, expr in metric_exprs.items()
    )
    filtered_blocks = replace(
        blocks,
        rows=blocks.rows.filter(col("minor_key").isin(list(properties))),
        keys=("major_key",),
    )
    partitioned_df = filtered_blocks.sized(ROLLING_GROWTH).rows
    return filtered_blocks.with_rows(
        partitioned_df.groupBy(*filtered_blocks.identity, BLOCK_END, BUCKET).agg(
            *pivot_exprs
        )
    )


@dataclass(frozen=True)
class VolumeWeightedPrice:
    """Rolling VWAP over composite bars: the typical price (mean of low, high and close) weighted by quantity.

    Only includes bars with a non-gap-fill point for both price and quantity. ``vwap`` is null when their volume is 0.
    """

    price: str = "Price"
    quantity: str = "QTY"

    @property
    def properties(self) -> tuple[str, str]:
        return self.price, self.quantity

    def __call__(self, frame: Frame) -> dict[str, Column]:
        has_trade = (property_column(self.price, "hb") == 0) & (
            property_column(self.quantity, "hb") == 0
        )
        typical_price = (
            property_column(self.price, "min")
            + property_column(self.price, "max")
            + property_column(self.price, "last")
        ) / 3
        quantity = when(has_trade, property_column(self.quantity, "sum").cast("double"))
        volume = frame.sum(quantity)
        return {
            "volume": volume,
            "vwap": try_divide(frame.sum(typical_price * quantity), volume),
        }
