"""Train/evaluation splits and minimum row count checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64

from tickframe.functions.signals import RsiBounds
from tickframe.functions.times import DAY, HOUR, timestamp_literal
from tickframe.operators.points import filter_time_range

TRAIN, EVAL = "train", "eval"
SPLIT_KEYS = ("symbol", "split")


@dataclass(frozen=True)
class TimeSplit:
    """An evaluation period ending at ``now``, preceded by a training period. Both are end-exclusive."""

    now: datetime
    train_period: timedelta = DAY
    eval_period: timedelta = 2 * HOUR

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter to the two periods and label each row ``train`` or ``eval`` in the ``split`` column."""
        eval_start = self.now - self.eval_period
        split = when(col("ts") < timestamp_literal(eval_start), TRAIN).otherwise(EVAL)
        return filter_time_range(
            df, eval_start - self.train_period, self.now
        ).withColumn("split", split)


def split_by_ratio(
    df: DataFrame, id_cols: Sequence[str], train_weight: int = 2, eval_weight: int = 1
) -> DataFrame:
    """Label rows in the ratio ``train_weight : eval_weight``, hashing ``id_cols`` so the split is deterministic."""
    hash_bucket = pmod(xxhash64(*id_cols), lit(train_weight + eval_weight))
    return df.withColumn(
        "split", when(hash_bucket < train_weight, TRAIN).otherwise(EVAL)
    )


@dataclass(frozen=True)
class MinRowCounts:
    """Minimum number of extreme-RSI rows required in each split for retraining."""

    train_rows: int = 500
    eval_rows: int = 100

    def passes(self) -> Column:
        return (col("train_rows") >= self.train_rows) & (
            col("eval_rows") >= self.eval_rows
        )

    def check(
        self, metrics: DataFrame, split: TimeSplit, bounds: RsiBounds = RsiBounds()
    ) -> DataFrame:
        """Return per-split row counts and a ``passes`` flag for each symbol with extreme-RSI rows in either period."""
        count_exprs = (
            count_if(col("split") == name).alias(f"{name}_rows")
            for name in (TRAIN, EVAL)
        )
        extreme_rsi_df = split.apply(metrics).filter(bounds.extreme())
        return (
            extreme_rsi_df.groupBy("symbol")
            .agg(*count_exprs)
            .withColumn("passes", self.passes())
        )

    def for_all_symbols(
        self, check_results: DataFrame, metrics: DataFrame
    ) -> DataFrame:
        """Add zero-count rows for symbols missing from a ``check`` result. Reads only ``symbol`` from ``metrics``."""
        all_symbols = (
            metrics.select("symbol").distinct().join(check_results, "symbol", "left")
        )
        return all_symbols.fillna(0, ["train_rows", "eval_rows"]).withColumn(
            "passes", self.passes()
        )
