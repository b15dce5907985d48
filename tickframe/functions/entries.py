"""Expressions over metric entries: structs with a metric name and one value field per data type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, struct, when
from pyspark.sql.types import DataType

from tickframe.functions.projections import tagged_union_fields

VALUE_FIELDS = {
    "str_data": "string",
    "dbl_data": "double",
    "int_data": "int",
    "flt_data": "float",
    "lng_data": "bigint",
}
ENTRY_TYPE = f"struct<metric:string,{','.join(f'{name}:{data_type}' for name, data_type in VALUE_FIELDS.items())}>"


def field_for_type(data_type: DataType | str) -> str:
    """Return the value field for a Spark type. Types with no dedicated field, such as decimals, use the string field."""
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    return next(
        (
            field
            for field, field_type in VALUE_FIELDS.items()
            if field_type == type_name
        ),
        "str_data",
    )


def make_entry(metric: str, value: Column, data_type: DataType) -> Column:
    return struct(
        lit(metric).alias("metric"),
        *tagged_union_fields(value, field_for_type(data_type), VALUE_FIELDS),
    )


def populated_field_names(entry: Column) -> Column:
    """Return the comma-separated names of the non-null value fields, or an empty string if all are null."""
    return concat_ws(
        ",", *(when(entry[name].isNotNull(), name) for name in VALUE_FIELDS)
    )


def has_value(entry: Column) -> Column:
    return number(entry).isNotNull() | entry["str_data"].isNotNull()


def floating_point_value(entry: Column) -> Column:
    return coalesce(entry["dbl_data"], entry["flt_data"].cast("double"))


def whole(entry: Column) -> Column:
    return coalesce(entry["lng_data"], entry["int_data"].cast("bigint"))


def number(entry: Column) -> Column:
    """Return the entry's numeric value as a double. Floating-point fields take precedence over integer fields."""
    return coalesce(floating_point_value(entry), whole(entry).cast("double"))


def select_by_value_type(
    entry: Column, if_float: Column, if_integer: Column, if_string: Column
) -> Column:
    """Return the expression matching the entry's value type, or null if the entry has no value."""
    return (
        when(floating_point_value(entry).isNotNull(), if_float)
        .when(whole(entry).isNotNull(), if_integer)
        .when(entry["str_data"].isNotNull(), if_string)
    )
