"""General helpers for building column lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def tagged_union_fields(
    value: Column, active_field: str, field_types: Mapping[str, str]
) -> list[Column]:
    """Build the fields of a tagged union: ``active_field`` holds ``value``, and the others are typed nulls."""
    return [
        (value if name == active_field else lit(None)).cast(data_type).alias(name)
        for name, data_type in field_types.items()
    ]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression as a top-level column that is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, so a parser would run once per
    condition and once more for the result. Filters on a generator's output are not pushed below it.
    """
    return explode(array(expr))
