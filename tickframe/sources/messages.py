"""Encoding and decoding of JSON messages in a broker envelope, and payload schemas for the three streams."""

from __future__ import annotations

import operator
import secrets
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    timestamp_millis,
    transform,
    unix_millis,
    when,
    xxhash64,
)

from tickframe.columns import METRIC_TYPES, published_name
from tickframe.functions.numbers import finite_or_null, parse_decimal, parse_whole
from tickframe.functions.projections import evaluate_once
from tickframe.functions.times import MILLISECOND, shift_timestamp

PARSERS = {"double": parse_decimal, "bigint": parse_whole, "string": lambda text: text}

# Random, so that a payload cannot spoof the marker.
END_MARKER = secrets.token_hex(6)


@dataclass(frozen=True)
class Field:
    """A top-level payload field, with its target column name and data type."""

    name: str
    column: str
    kind: str


@dataclass(frozen=True)
class PayloadSchema:
    """The schema of a stream's JSON payloads: a symbol and typed fields.

    Event times are epoch milliseconds of at most ``time_digits`` digits, which rejects microsecond timestamps.
    """

    fields: tuple[Field, ...]
    symbol_field: str = "symbol"
    time_digits: int = 13

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def table_schema(self) -> str:
        return ", ".join(
            [
                "symbol string",
                "ts timestamp",
                *(f"{field.column} {field.kind}" for field in self.fields),
            ]
        )

    def only(self, columns: Sequence[str]) -> PayloadSchema:
        """Return the schema pruned to ``columns``, which is cheaper to decode."""
        if unknown_columns := set(columns) - set(self.columns):
            raise ValueError(
                f"the messages have no field for {sorted(unknown_columns)}"
            )
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.column in columns),
        )

    def from_own_job(self) -> PayloadSchema:
        """Return the schema for messages published by this library, where gap fills may have 14-digit timestamps."""
        return replace(self, time_digits=14)


def build_tick_payload_schema(
    symbol_field: str = "symbol", value_field: str = "value"
) -> PayloadSchema:
    return PayloadSchema((Field(value_field, "value", "double"),), symbol_field)


PRICE_PAYLOAD_SCHEMA = build_tick_payload_schema()
SCORE_PAYLOAD_SCHEMA = PayloadSchema(
    (Field("reconstruction_error", "reconstruction_error", "double"),)
)
METRIC_PAYLOAD_SCHEMA = PayloadSchema(
    (
        Field("endTimestamp", "end_timestamp", "string"),
        *(
            Field(published_name(column), column, data_type)
            for column, data_type in METRIC_TYPES.items()
        ),
    )
)


def decode(messages: DataFrame, schema: PayloadSchema) -> DataFrame:
    """Decode batch or streaming messages into ``message_id``, ``publish_time``, ``symbol``, ``ts`` and payload columns.

    Drops messages that lack a valid timestamp, a JSON object or a string symbol. Numbers may be quoted. Missing fields
    and invalid or non-finite numbers become null without affecting other fields. Redeliveries are not deduplicated.
    """
    valid_time_df = messages.filter(
        col("attr_timestamp").rlike(rf"\A\d{{1,{schema.time_digits}}}\z")
    )
    # Nearly all payloads parse directly to their declared types. Only the rest use the slower, permissive parser.
    typed_df = valid_time_df.withColumn(
        "typed",
        evaluate_once(_parse_payload(schema, [field.kind for field in schema.fields])),
    )
    has_all_fields = reduce(
        operator.and_,
        (get("typed", 0)[field.name].isNotNull() for field in schema.fields),
        lit(True),
    )
    parsed_df = typed_df.withColumn(
        "bodies",
        evaluate_once(
            when(has_all_fields, col("typed")).otherwise(
                _parse_payload_permissive(schema)
            )
        ),
    )
    record = get("bodies", 0)
    symbol = record[schema.symbol_field]

    def get_field_value(field: Field) -> Column:
        return (
            finite_or_null(record[field.name])
            if field.kind == "double"
            else record[field.name]
        )

    is_single_record = (
        get("bodies", 1)[schema.symbol_field].try_cast("string") == END_MARKER
    )
    return parsed_df.filter(
        is_single_record & (schema_of_variant(symbol) == "STRING")
    ).select(
        "message_id",
        "publish_time",
        symbol.try_cast("string").alias("symbol"),
        timestamp_millis(col("attr_timestamp").try_cast("bigint")).alias("ts"),
        *(get_field_value(field).alias(field.column) for field in schema.fields),
    )


def _parse_payload(schema: PayloadSchema, data_types: Sequence[str]) -> Column:
    """Parse the payload and an end marker as an array, since ``from_json`` otherwise ignores trailing content.

    The symbol is read as a variant to preserve its JSON type; a string field would also accept numbers and objects.
    """
    fields_ddl = "".join(
        f", `{field.name}`: {data_type}"
        for field, data_type in zip(schema.fields, data_types)
    )
    array_ddl = f"array<struct<`{schema.symbol_field}`: variant{fields_ddl}>>"
    suffix = lit(f',{{"{schema.symbol_field}":"{END_MARKER}"}}]')
    return from_json(
        concat(lit("["), "payload", suffix), array_ddl, {"allowSingleQuotes": "false"}
    )


def _parse_payload_permissive(schema: PayloadSchema) -> Column:
    """Parse every field as a string, then convert each one independently."""

    def convert_fields(raw_record: Column) -> Column:
        fields = (
            PARSERS[field.kind](raw_record[field.name]).alias(field.name)
            for field in schema.fields
        )
        return struct(
            raw_record[schema.symbol_field].alias(schema.symbol_field), *fields
        )

    return transform(
        _parse_payload(schema, ["string"] * len(schema.fields)), convert_fields
    )


def decode_ticks(
    messages: DataFrame,
    schema: PayloadSchema = PRICE_PAYLOAD_SCHEMA,
    minor_key: str = "Spot",
) -> DataFrame:
    """Decode tick messages into points, dropping those without a finite value."""
    return (
        decode(messages, schema)
        .filter(col("value").isNotNull())
        .withColumn("minor_key", lit(minor_key))
    )


def deduplicate_messages(decoded_df: DataFrame) -> DataFrame:
    """Deduplicate redeliveries in batch. They are exact copies, so partial aggregation drops them before the shuffle."""
    return decoded_df.drop("publish_time").distinct()


def build_envelope_columns(
    keys: Sequence[str], ts: Column, payload: Column
) -> list[Column]:
    """Build the envelope columns of an outgoing message for one series at event time ``ts``.

    The ID and publish time are derived from the series keys and event time rather than a counter and the wall clock.
    A resent message is therefore an exact duplicate, and replayed history is not treated as late downstream.
    """
    return [
        xxhash64(*keys, ts).alias("message_id"),
        shift_timestamp(ts, MILLISECOND).alias("publish_time"),
        unix_millis(ts).cast("string").alias("attr_timestamp"),
        payload.alias("payload"),
    ]
