"""Expressions over the ``reading`` struct of point records, which has one field per value type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import DataType

from tickframe.functions.numbers import parse_decimal
from tickframe.functions.projections import tagged_union_fields

FIELD_TYPES = {
    "double_val": "double",
    "int_val": "int",
    "float_val": "float",
    "long_val": "bigint",
    "num_as_string": "string",
    "categorical_val": "string",
}
READING_TYPE = f"struct<{','.join(f'{name}:{data_type}' for name, data_type in FIELD_TYPES.items())}>"

# In order of precedence: if several fields are set, the first one is used.
BINARY_FIELDS = ("double_val", "float_val", "long_val", "int_val")
FIELDS = (*BINARY_FIELDS, "num_as_string", "categorical_val")


def make_reading(value: Column, data_type: DataType) -> Column:
    """Build a reading. Strings are categorical; numbers with no dedicated field, such as decimals, become strings."""
    field_by_type = {
        field_type: name
        for name, field_type in FIELD_TYPES.items()
        if name != "num_as_string"
    }
    return struct(
        *tagged_union_fields(
            value,
            field_by_type.get(data_type.simpleString(), "num_as_string"),
            FIELD_TYPES,
        )
    )


def field(name: str) -> Column:
    return col("reading")[name]


def value_type() -> Column:
    """Return the name of the field that holds the value, or null if the reading is empty."""
    return coalesce(*(when(field(name).isNotNull(), name) for name in FIELDS))


def numeric_value() -> Column:
    """Return the value as a double, or null for categorical values, empty readings and non-numeric strings."""
    binary_values = (field(name).cast("double") for name in BINARY_FIELDS)
    return coalesce(*binary_values, parse_decimal(field("num_as_string")))


def integer_value() -> Column:
    """Return the exact value of an int or long reading, or null for any other type."""
    is_not_float = field("double_val").isNull() & field("float_val").isNull()
    return when(
        is_not_float, coalesce(field("long_val"), field("int_val").cast("bigint"))
    )
