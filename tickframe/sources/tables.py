"""Batch and streaming table readers."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType, TimestampType

from tickframe import storage
from tickframe.functions.times import from_utc_ntz
from tickframe.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(schemas.TABLES[name])
        if name in schemas.TABLES
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), schemas.TABLES[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Create a file stream from ``path``, which may be a single file or a directory to scan recursively."""
    if storage.is_file(spark, path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(
        path, file_format, schema, recursiveFileLookup="true", **options
    )


def read_point_records(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read nested point records from Parquet, JSON or ORC. A malformed JSON line yields an all-null, invalid record."""
    return spark.read.load(path, file_format, schemas.POINT_RECORDS, timeZone="UTC")


def read_query(
    spark: SparkSession,
    sql: str,
    time_column: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query and use ``time_column`` as the event time of its result."""
    return with_event_time(spark.sql(sql, args=dict(args or {})), time_column)


def with_event_time(df: DataFrame, time_column: str) -> DataFrame:
    """Replace ``time_column`` with the event-time column ``ts``. Timestamps without a time zone are treated as UTC."""
    data_type = df.schema[time_column].dataType
    if not isinstance(data_type, (TimestampType, TimestampNTZType)):
        raise ValueError(
            f"the event-time column {time_column} is {data_type.simpleString()}, not a timestamp"
        )
    event_time_df = df.withColumn(
        "ts",
        col(time_column) if data_type == TimestampType() else from_utc_ntz(time_column),
    )
    return event_time_df if time_column == "ts" else event_time_df.drop(time_column)
