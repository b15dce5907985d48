"""Joins between a large, possibly skewed table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, TimestampType

from tickframe import storage

BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALT_BUCKETS = 32
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 1000

# Only these types are hashed for salts. A floating-point sum could differ in its last digit on a task retry.
EXACT_TYPES = (IntegralType, StringType, TimestampType)

# Disable compression and dictionary encoding so that the size on disk reflects the raw data size.
UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v1",
}


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, such as per-symbol statistics or index weights.

    These tables grow with the number of series, so their measured size determines whether they are broadcast.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        spark = table.sparkSession
        path = storage.work_folder(spark, "lookup")
        materialized_df = storage.save(table, path, UNCOMPRESSED_PARQUET_OPTIONS)
        return cls(
            materialized_df, storage.get_size_in_bytes(spark, path) <= BROADCAST_BYTES
        )

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` (the left side) with the lookup table.

        If the table is too large to broadcast, find the hot keys in ``rows`` and use a salted join. Only lookup rows
        for hot keys are replicated across the salt buckets, and AQE splits any partitions that remain skewed.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        frequent_keys_df = rows.groupBy(*on).count().filter(col("count") > HOT_KEY_ROWS)
        top_keys_df = frequent_keys_df.orderBy(desc("count"), *on).limit(MAX_HOT_KEYS)
        hot_keys_df = broadcast(
            top_keys_df.select(*on, lit(NUM_SALT_BUCKETS).alias("salts"))
        )
        num_salts = coalesce("salts", lit(1))
        hash_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, EXACT_TYPES)
        ]
        row_hash = xxhash64(spark_partition_id(), *hash_cols)
        salted_df = rows.join(hot_keys_df, list(on), "left").withColumn(
            "salt", pmod(row_hash, num_salts)
        )
        replicated_df = self.table.join(hot_keys_df, list(on), "left").withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        return (
            salted_df.drop("salts")
            .join(replicated_df.drop("salts").hint("merge"), [*on, "salt"], how)
            .drop("salt")
        )
