"""Parquet tables for computed metrics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe import storage
from tickframe.columns import SERIES_KEYS
from tickframe.functions.times import as_utc, utc_date
from tickframe.operators.nested import NESTED_SCHEMA, nest
from tickframe.session import estimate_partitions


@dataclass(frozen=True)
class NestedTable:
    """An append-only Parquet table of nested bars, partitioned by UTC date. Written by batch jobs or one stream."""

    path: str

    @classmethod
    def for_run(
        cls, base_dir: str, prefix: str, source: str, run_time: datetime
    ) -> NestedTable:
        return cls(f"{base_dir}/{prefix}_{source}_{as_utc(run_time):%Y_%m_%d_%H_%M_%S}")

    def append(self, bars: DataFrame) -> None:
        """Nest and append flat bars, creating the table if it doesn't exist."""
        storage.writer(self._dated(bars)).mode("append").partitionBy(
            "bar_date"
        ).parquet(self.path)

    def append_batch(
        self, bars: DataFrame, batch_id: int, clustered: bool = False
    ) -> None:
        """Append a micro-batch idempotently. Set ``clustered`` to skip the shuffle for bars clustered by time."""
        if not storage.exists(bars.sparkSession, f"{self.path}/batch={batch_id}"):
            storage.publish(
                self._dated(bars, clustered),
                self.path,
                f"batch={batch_id}",
                ["bar_date"],
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_published(
            spark, self.path, f"{NESTED_SCHEMA}, bar_date date"
        )

    @staticmethod
    def _dated(bars: DataFrame, clustered: bool = False) -> DataFrame:
        """Nest bars with a ``bar_date``. Time clustering limits each task to one or two dates, avoiding small files."""
        if not clustered:
            bars = bars.repartitionByRange(
                *filter(None, [estimate_partitions(bars)]), "window_start", *SERIES_KEYS
            )
        # Sort before nesting: the writer would otherwise sort the nested rows, which are ten times as large.
        bars_with_date = bars.withColumn("bar_date", utc_date("window_start"))
        return nest(
            bars_with_date.sortWithinPartitions(
                "bar_date", *SERIES_KEYS, "window_start"
            ),
            keep=["bar_date"],
        )


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table that is rebuilt one date partition at a time, laid out as ``bar_date=D/version=N``.

    A partition is replaced by publishing a new version, and ``read`` selects the latest version of each. Readers
    therefore never see a partial write, and an interrupted run changes nothing. Superseded versions remain until a
    retention policy removes them.
    """

    path: str

    def replace(self, day: date, rows: DataFrame) -> None:
        storage.publish_version(rows, self._folder(day))

    def dates(self, spark: SparkSession) -> list[date]:
        """List the dates that have a published version."""
        return list(self._newest_versions(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        version_paths = [
            f"{self._folder(day)}/version={version}"
            for day, version in self._newest_versions(spark).items()
        ]
        if not version_paths:
            raise FileNotFoundError(f"no date has been built in {self.path}")
        df = spark.read.option("basePath", self.path).parquet(*version_paths)
        return df.withColumn("bar_date", col("bar_date").cast("date")).drop("version")

    def _newest_versions(self, spark: SparkSession) -> dict[date, int]:
        days = map(
            date.fromisoformat,
            storage.list_partition_values(spark, self.path, "bar_date"),
        )
        return {
            day: versions[-1]
            for day in days
            if (versions := storage.versions(spark, self._folder(day)))
        }

    def _folder(self, day: date) -> str:
        return f"{self.path}/bar_date={day.isoformat()}"
