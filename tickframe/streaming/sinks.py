"""An idempotent sink that writes each micro-batch exactly once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickframe import storage
from tickframe.sources import schemas
from tickframe.sources.tables import stream_files


@dataclass(frozen=True)
class FolderSink:
    """Write each micro-batch atomically as Parquet under ``path/batch=N``, skipping batches that already exist.

    With the message schema, this can serve as a topic between jobs. Set ``grouped`` to avoid a shuffle when the rows
    for each ``partition_by`` directory are already in a single Spark partition.
    """

    path: str
    schema: str = schemas.MESSAGES
    partition_by: tuple[str, ...] = ()
    grouped: bool = False

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        if not storage.exists(rows.sparkSession, f"{self.path}/batch={batch_id}"):
            partitioned_df = (
                rows.repartition(*self.partition_by)
                if self.partition_by and not self.grouped
                else rows
            )
            storage.publish(
                partitioned_df, self.path, f"batch={batch_id}", self.partition_by
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_published(spark, self.path, self.schema)

    def stream(self, spark: SparkSession) -> DataFrame:
        storage.make_dir(spark, self.path)
        return stream_files(spark, self.path, self.schema)
