"""Reconstruction error threshold calibration and anomaly flagging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
)

from tickframe.columns import SYMBOL_KEYS
from tickframe.functions.numbers import floor_div, is_finite
from tickframe.functions.signals import flag
from tickframe.operators.lookup import Lookup

ERROR = "reconstruction_error"

# Dashboards mark an RSI signal as unreliable above this error, unless a calibrated threshold overrides it.
DEFAULT_THRESHOLD = 72


@dataclass(frozen=True)
class Calibration:
    """Select the lowest threshold in 0, ``step``, ..., ``highest`` with an anomaly rate below ``target_percent``."""

    target_percent: float = 10
    step: int = 2
    highest: int = 498

    def __post_init__(self) -> None:
        if (
            not 0 < self.target_percent <= 100
            or self.step < 1
            or self.highest < 0
            or self.highest % self.step
        ):
            raise ValueError(f"unusable calibration settings: {self}")

    def rates(self, errors: DataFrame) -> DataFrame:
        """Count the errors at or above each candidate ``threshold``, for each symbol with a finite error.

        Errors are pre-aggregated into histogram bins before the shuffle, so large symbols don't cause skew.
        The rate is a percentage to one decimal place, computed with integer arithmetic to round half up.
        """
        clamped = least(greatest(col(ERROR), lit(-1.0)), lit(float(self.highest)))
        error_bin = (
            (floor_div(floor(clamped), self.step) * self.step)
            .cast("int")
            .alias("reached")
        )
        bin_counts = (
            errors.filter(is_finite(ERROR)).groupBy("symbol", error_bin).count()
        )
        histograms = bin_counts.groupBy("symbol").agg(
            F.sum("count").alias("error_count"),
            map_from_entries(collect_list(struct("reached", "count"))).alias("cells"),
        )
        candidates = sequence(lit(0), lit(self.highest), lit(self.step))
        descending_window = Window.partitionBy("symbol").orderBy(desc("threshold"))
        anomaly_count = F.sum(
            coalesce(try_element_at("cells", "threshold"), lit(0))
        ).over(descending_window)
        rate_per_mille = floor_div(
            2000 * col("anomaly_count") + col("error_count"), 2 * col("error_count")
        )
        return (
            histograms.withColumn("threshold", explode(candidates))
            .select(
                "symbol",
                "threshold",
                "error_count",
                anomaly_count.alias("anomaly_count"),
            )
            .withColumn("anomaly_rate", rate_per_mille / 10)
        )

    def thresholds(self, errors: DataFrame) -> DataFrame:
        """Return each symbol's ``rates`` row for the lowest acceptable threshold, falling back to ``highest``."""
        is_acceptable = (col("anomaly_rate") < self.target_percent) | (
            col("threshold") == self.highest
        )
        rank = row_number().over(Window.partitionBy("symbol").orderBy("threshold"))
        return (
            self.rates(errors)
            .filter(is_acceptable)
            .withColumn("rank", rank)
            .filter("rank = 1")
            .drop("rank")
        )


def flag_anomalies(
    errors: DataFrame, calibration: Calibration = Calibration()
) -> DataFrame:
    """Filter to finite errors, add each symbol's calibrated ``threshold`` and set ``anomaly`` at or above it."""
    thresholds = Lookup.of(calibration.thresholds(errors).select("symbol", "threshold"))
    joined_df = thresholds.attach(errors.filter(is_finite(ERROR)), SYMBOL_KEYS)
    return joined_df.withColumn("anomaly", flag(col(ERROR) >= col("threshold")))


def flag_unreliable_rsi(
    errors: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    return errors.withColumn(
        "unreliable_rsi", flag(is_finite(ERROR) & (col(ERROR) > threshold))
    )
