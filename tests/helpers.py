"""Helpers for small test DataFrames, with timestamps given as seconds since 2000-01-01 UTC."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

ORIGIN = datetime(2000, 1, 1, tzinfo=timezone.utc)


def at(seconds):
    return ORIGIN + timedelta(seconds=seconds)


def create_df(spark, rows, schema):
    """Create a JVM-backed DataFrame via Arrow, so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def create_points_df(spark, series, value_type="double"):
    """Create a DataFrame of points from ``{(major_key, minor_key): [(second, value[, is_gap_fill]), ...]}``."""
    rows = [
        (*keys, at(second), value, bool(gap_fill_flag and gap_fill_flag[0]))
        for keys, points in series.items()
        for second, value, *gap_fill_flag in points
    ]
    return create_df(
        spark,
        rows,
        f"major_key string, minor_key string, ts timestamp, value {value_type}, is_gap_fill boolean",
    )


def create_single_series_df(spark, points, value_type="double"):
    return create_points_df(spark, {("A", "a"): points}, value_type)


def to_sorted_tuples(rows, *columns):
    """Collect the given columns as sorted tuples, converting timestamps to seconds since ``ORIGIN``."""

    def normalize_column(name):
        is_timestamp = (
            name in rows.columns and rows.schema[name].dataType == TimestampType()
        )
        return (
            (unix_micros(name) - int(ORIGIN.timestamp()) * 10**6) / 1e6
            if is_timestamp
            else col(name)
        )

    return sorted(map(tuple, rows.select(*map(normalize_column, columns)).collect()))


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
