"""Typed point records: validation, flattening, routing by type, tags and unions."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tickframe.columns import SERIES_KEYS
from tickframe.functions import readings
from tickframe.functions.numbers import is_finite
from tickframe.functions.projections import alias_columns
from tickframe.functions.times import (
    EPOCH,
    MICROSECOND,
    as_utc,
    timestamp_literal,
    in_time_range,
)
from tickframe.operators.bars import aggregate_by_window
from tickframe.sources.schemas import POINT_RECORDS
from tickframe.storage import save

# Sentinel timestamps that producers use for an unbounded start or end.
MIN_TIMESTAMP = datetime(1900, 1, 1)
MAX_TIMESTAMP = datetime(2200, 1, 1)


class InvalidPointError(ValueError):
    """Raised when strict validation finds a record that cannot be aggregated."""


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid record must meet, in check order, keyed by rejection reason."""
    ts = col("ts")
    return {
        "no_data": readings.value_type().isNotNull(),
        "categorical": readings.field("categorical_val").isNull(),
        "no_key": col("major_key").isNotNull() & col("minor_key").isNotNull(),
        "no_timestamp": ts.isNotNull(),
        "time_limit": (ts > timestamp_literal(MIN_TIMESTAMP))
        & (ts < timestamp_literal(MAX_TIMESTAMP)),
        "bad_number": is_finite(readings.numeric_value()),
    }


def rejection_reason() -> Column:
    """Return the name of the first rule a record fails, or null if it is valid."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in _validation_rules().items()
        )
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that pass every rule. Key and timestamp predicates are pushed down to the scan."""
    return records.filter(reduce(operator.and_, _validation_rules().values()))


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with all original columns and a ``reason``."""
    return records.withColumn("reason", rejection_reason()).dropna(subset="reason")


@dataclass(frozen=True)
class ValidationResult:
    valid: DataFrame
    quarantined: DataFrame


def validate(
    records: DataFrame, quarantine_path: str, strict: bool = False
) -> ValidationResult:
    """Pass valid records through unchanged and write invalid ones, with their reason, to ``quarantine_path``."""
    rejected = save(filter_invalid_records(records), quarantine_path)
    if strict and (example := rejected.select("reason").first()):
        raise InvalidPointError(
            f"invalid records ({example.reason}, for one) were written to {quarantine_path}"
        )
    return ValidationResult(filter_valid_records(records), rejected)


def to_numeric_points(
    records: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten valid records into points with a double ``value``, plus ``extra_columns`` computed from each record."""
    return filter_valid_records(records).select(
        *SERIES_KEYS,
        "ts",
        readings.numeric_value().alias("value"),
        col("is_gap_fill").eqNullSafe(True).alias("is_gap_fill"),
        *alias_columns(extra_columns or {}),
    )


def to_nested_points(points: DataFrame) -> DataFrame:
    """Convert flat points to full point records, with nulls for missing fields. Inverse of ``to_numeric_points``.

    ``value`` moves to the field of ``reading`` that matches its type.
    """
    nested = points.withColumn(
        "reading", readings.make_reading(col("value"), points.schema["value"].dataType)
    )
    schema = StructType.fromDDL(POINT_RECORDS)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in nested.columns
    }
    return nested.withColumns(missing_columns).select(*schema.names)


def filter_finite_points(points: DataFrame) -> DataFrame:
    return points.filter(is_finite("value"))


def get_earliest_time(points: DataFrame) -> datetime | None:
    """Return the earliest UTC timestamp across all series, or None if there are no points."""
    min_micros = points.agg(unix_micros(F.min("ts"))).first()[0]
    return None if min_micros is None else EPOCH + timedelta(microseconds=min_micros)


def filter_time_range(rows: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the rows from ``start`` (inclusive) to ``end`` (exclusive).

    Archives are partitioned by ``date``, the UTC date of ``ts``. If present, it is used for partition pruning.
    """
    if ("date", "date") in rows.dtypes:
        rows = rows.filter(
            col("date").between(as_utc(start).date(), as_utc(end - MICROSECOND).date())
        )
    return rows.filter(in_time_range("ts", start, end))


def filter_series(
    rows: DataFrame, key: str, allowed_values: Sequence[str] | None
) -> DataFrame:
    """Return the rows whose ``key`` is in ``allowed_values``, or all rows if that is None."""
    return (
        rows
        if allowed_values is None
        else rows.filter(col(key).isin(list(allowed_values)))
    )


def typed_values() -> dict[str, Column]:
    """Return a value expression for each route: ``int``, ``long``, ``double`` and ``string``.

    Each is null unless the record belongs to that route. Floats and string-encoded numbers count as doubles.
    No validation is applied; only empty readings have no route.
    """
    value_type = readings.value_type()
    numeric_value = readings.numeric_value()
    return {
        "int": when(value_type == "int_val", readings.field("int_val")),
        "long": when(value_type == "long_val", readings.field("long_val")),
        "double": when(~value_type.isin("int_val", "long_val"), numeric_value),
        "string": when(
            numeric_value.isNull(),
            coalesce(*map(readings.field, ("num_as_string", "categorical_val"))),
        ),
    }


def route_by_type(records: DataFrame) -> dict[str, DataFrame]:
    """Split records into one output per route, each with a typed ``value``."""
    return {
        route: records.withColumn("value", value)
        .filter(value.isNotNull())
        .drop("reading")
        for route, value in typed_values().items()
    }


def label_by_type(records: DataFrame) -> DataFrame:
    """Label each record with its ``route`` and add one ``<route>_value`` column per route, in a single pass."""
    values = typed_values()
    route = coalesce(*(when(value.isNotNull(), name) for name, value in values.items()))
    labelled = records.withColumns(
        {"route": route, **{f"{name}_value": value for name, value in values.items()}}
    )
    return labelled.dropna(subset="route").drop("reading")


def union_series(*dfs: DataFrame) -> DataFrame:
    """Union point or bar tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_metadata(
    points: DataFrame,
    window_length: timedelta,
    keys: Sequence[str] = SERIES_KEYS,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return each tag's latest value per series and window, ordered by ``ts``, ``tie_break``, then array position."""
    tags = points.select(
        *keys, "ts", *tie_break, posexplode("metadata").alias("place", "tag")
    )
    valid_tags = tags.select("*", "tag.name", "tag.value").dropna(
        subset=["name", "value"]
    )
    latest = max_by("value", struct("ts", *tie_break, "place"))
    return aggregate_by_window(
        valid_tags, window_length, [*keys, "name"], {"value": latest}
    )
