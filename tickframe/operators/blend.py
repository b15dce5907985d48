"""Align sparse prices to a common time grid and compute weighted indices over baskets of symbols."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    size,
    sort_array,
    struct,
)

from tickframe.columns import SYMBOL_KEYS
from tickframe.functions.numbers import finite_or_null
from tickframe.functions.times import last_millisecond
from tickframe.operators.bars import bars
from tickframe.operators.gap_fill import FillPolicy, fill_bars
from tickframe.operators.lookup import Lookup
from tickframe.session import estimate_partitions, spread

# Memory multiplier: prices are gap-filled, and each then fans out to several baskets.
BASKET_GROWTH = 4


@dataclass(frozen=True)
class Baskets:
    """Index definitions, with the index's member count on each member row."""

    members: Lookup

    @classmethod
    def of(cls, weights: DataFrame) -> Baskets:
        """Build baskets from ``index_name, symbol, weight`` rows, one per member."""
        member_counts = weights.groupBy("index_name").agg(
            count("*").alias("member_count"),
            count_if(finite_or_null(col("weight")).isNull()).alias("missing_weights"),
        )
        return cls(
            Lookup.of(
                weights.select("index_name", "symbol", "weight").join(
                    member_counts, "index_name"
                )
            )
        )

    def rejected(self) -> DataFrame:
        """Return the indices that cannot be computed because a weight is null or non-finite."""
        return (
            self.members.table.filter("missing_weights > 0")
            .select("index_name", "missing_weights")
            .distinct()
        )

    def only_members(self, ticks: DataFrame) -> DataFrame:
        """Filter ticks to basket members if a broadcast join is possible; otherwise skip the filter to avoid a shuffle."""
        return (
            self.members.attach(ticks, SYMBOL_KEYS, "left_semi")
            if self.members.is_small
            else ticks
        )

    def _priced(self, closes: DataFrame, window_col: str) -> DataFrame:
        """Join closing prices to basket members, returning one row per basket, member and window.

        When the baskets are broadcast, prices are first repartitioned by ``window_col``. Each price is then shuffled
        once instead of once per basket, and grouping by window and basket needs no further shuffle.
        """
        if self.members.is_small:
            closes = spread(
                closes, estimate_partitions(closes, BASKET_GROWTH), window_col
            )
        return self.members.attach(closes, SYMBOL_KEYS)

    def blend(self, closes: DataFrame) -> DataFrame:
        """Compute the weighted sum of prices for each index and window in which every member has a price.

        Weights are not normalised and need not sum to 1.
        """
        member_prices = self._priced(closes, "window_end").filter("missing_weights = 0")
        totals = member_prices.groupBy("window_end", "index_name", "member_count").agg(
            count("*").alias("present"),
            F.sum(col("weight") * col("bar_last")).alias("index_value"),
        )
        complete_df = totals.filter("present = member_count")
        return complete_df.select(
            "index_name", last_millisecond().alias("ts"), "index_value"
        )

    def align(self, closes: DataFrame) -> DataFrame:
        """Collect the available member prices and their symbols into parallel arrays for each basket and window."""
        aligned_df = (
            self._priced(closes, "window_start")
            .groupBy("window_start", "index_name", "member_count")
            .agg(
                sort_array(collect_list(struct("symbol", "bar_last"))).alias("present"),
                count_if("is_all_gap_fill").cast("int").alias("filled_count"),
            )
        )
        return aligned_df.select(
            "index_name",
            "window_start",
            col("present.symbol").alias("symbols"),
            col("present.bar_last").alias("closes"),
            "filled_count",
            (size("present") == col("member_count")).alias("is_complete"),
        )


def compute_closes(
    ticks: DataFrame, bar_length: timedelta, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Return the closing price and gap-fill flag for each series and window."""
    return bars(ticks, bar_length, keys).select(
        *keys, "window_start", "bar_last", "is_all_gap_fill"
    )


def compute_member_prices(
    ticks: DataFrame, baskets: Baskets, bar_length: timedelta, fill_policy: FillPolicy
) -> DataFrame:
    """Return each member's gap-filled close per window. A symbol is filled once, even if it is in several baskets."""
    return fill_bars(
        compute_closes(baskets.only_members(ticks), bar_length),
        bar_length,
        fill_policy,
        SYMBOL_KEYS,
    )
