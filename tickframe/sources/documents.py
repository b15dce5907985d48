"""JSON serialization of bars: flat messages for consumers, and nested documents that preserve data types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    map_from_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    unix_seconds,
    when,
)

from tickframe.columns import SYMBOL_KEYS, published_name
from tickframe.functions import entries
from tickframe.functions.numbers import finite_or_null
from tickframe.functions.projections import evaluate_once
from tickframe.functions.times import last_millisecond
from tickframe.operators.metrics import metric_columns
from tickframe.operators.nested import LOWER_BOUND, NESTED_KEYS, UPPER_BOUND
from tickframe.sources.messages import build_envelope_columns

HEADER_FIELDS = ("symbol", "endTimestamp")
RESERVED_NAME_PATTERN = rf"_*(?:{'|'.join(HEADER_FIELDS)})\z"

RFC_3339_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
DOCUMENT_FIELDS = {
    "double": "doubleVal",
    "float": "floatVal",
    "bigint": "longVal",
    "int": "intVal",
    "string": "categoricalVal",
}


def metric_messages(metrics: DataFrame) -> DataFrame:
    """Encode each row of flat metrics as a message with ``symbol``, ``endTimestamp`` and one field per metric."""
    fields = (
        col(name).alias(published_name(name))
        for name in metric_columns(metrics, SYMBOL_KEYS)
    )
    payload = struct(
        "symbol", unix_seconds("window_end").alias("endTimestamp"), *fields
    )
    return metrics.select(
        *build_envelope_columns(SYMBOL_KEYS, last_millisecond(), to_json(payload))
    )


def encode_nested_bar_messages(
    nested_bars: DataFrame, keep_clashing: bool = False
) -> DataFrame:
    """Encode each nested bar's metrics as a flat message, keeping the keys and window start as separate columns.

    A metric whose name collides with a header field is dropped. With ``keep_clashing`` it is instead escaped with
    a leading underscore, which ``decode_bar_messages`` strips.
    """

    def entry_to_field(entry: Column) -> Column:
        name = (
            regexp_replace(entry["metric"], rf"\A(?={RESERVED_NAME_PATTERN})", "_")
            if keep_clashing
            else entry["metric"]
        )
        typed_values = (
            finite_or_null(entries.floating_point_value(entry)),
            entries.whole(entry),
            entry["str_data"],
        )
        return _build_field_struct(
            name,
            entries.select_by_value_type(
                entry, *(value.cast("variant") for value in typed_values)
            ),
        )

    metrics = col("entries")
    if not keep_clashing:
        metrics = F.filter(
            metrics, lambda entry: ~entry["metric"].isin(list(HEADER_FIELDS))
        )
    header_values = (col("timeseries_key"), unix_seconds(UPPER_BOUND))
    header = array(
        *(
            _build_field_struct(lit(name), value.cast("variant"))
            for name, value in zip(HEADER_FIELDS, header_values)
        )
    )
    payload = to_json(
        map_from_entries(concat(header, transform(metrics, entry_to_field)))
    )
    return nested_bars.select(
        *NESTED_KEYS,
        LOWER_BOUND,
        *build_envelope_columns(
            [*NESTED_KEYS, LOWER_BOUND], last_millisecond(UPPER_BOUND), payload
        ),
        (size(metrics) + len(HEADER_FIELDS)).alias("field_count"),
    )


def _build_field_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("name"), value.alias("value"))


def decode_bar_messages(messages: DataFrame) -> DataFrame:
    """Decode arbitrary metrics into one row per message and metric, with values in ``num_value`` or ``text_value``."""
    parsed_df = messages.withColumn(
        "body", evaluate_once(from_json("payload", "map<string,variant>"))
    ).drop("payload")
    exploded_df = parsed_df.select(
        "*",
        col("body")["symbol"].cast("string").alias("symbol"),
        col("body")["endTimestamp"].cast("bigint").alias("end_timestamp"),
        explode("body").alias("name", "value"),
    )
    value = col("value")
    is_string = schema_of_variant(value) == "STRING"
    decoded_columns = {
        "metric": regexp_replace("name", rf"\A_(?={RESERVED_NAME_PATTERN})", ""),
        "num_value": when(~is_string, value.try_cast("double")),
        "text_value": when(is_string, value.try_cast("string")),
    }
    return (
        exploded_df.filter(~col("name").isin(list(HEADER_FIELDS)))
        .withColumns(decoded_columns)
        .drop("body", "name", "value")
    )


def with_bar_document(bars: DataFrame) -> DataFrame:
    """Add a ``document`` column containing the full bar as nested JSON, with each metric tagged by type."""

    def build_typed_field(name: str) -> Column:
        data_type = bars.schema[name].dataType.simpleString()
        value = col(name) if data_type in DOCUMENT_FIELDS else col(name).cast("string")
        return struct(value.alias(_get_document_field(data_type))).alias(
            published_name(name)
        )

    document = struct(
        struct(
            col("major_key").alias("majorKey"), col("minor_key").alias("minorKeyString")
        ).alias("key"),
        col("window_start").alias("lowerWindowBoundary"),
        col("window_end").alias("upperWindowBoundary"),
        struct(*map(build_typed_field, metric_columns(bars))).alias("dataStore"),
    )
    return bars.withColumn("document", to_json(document, RFC_3339_OPTIONS))


def parse_bar_documents(
    documents: DataFrame, metric_types: Mapping[str, str]
) -> DataFrame:
    """Parse the ``document`` column and add a typed column for each metric in ``metric_types``."""
    data_store_ddl = ", ".join(
        f"`{published_name(name)}`: struct<{_get_document_field(data_type)}: {data_type if data_type in DOCUMENT_FIELDS else 'string'}>"
        for name, data_type in metric_types.items()
    )
    parsed_df = documents.withColumn(
        "parsed",
        evaluate_once(from_json("document", f"dataStore struct<{data_store_ddl}>")),
    )
    metric_values = {
        name: col("parsed.dataStore")[published_name(name)][
            _get_document_field(data_type)
        ].cast(data_type)
        for name, data_type in metric_types.items()
    }
    return parsed_df.withColumns(metric_values).drop("parsed")


def _get_document_field(data_type: str) -> str:
    return DOCUMENT_FIELDS.get(data_type, "numAsString")
