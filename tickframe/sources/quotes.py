"""Headerless CSV quote history: ``ticker,time,ask,bid,ask_volume,bid_volume``.

Lines are read as text and parsed one by one, so that a broken quote cannot swallow the lines after it and every
rejected line can be reported exactly as it was written.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tickframe.functions.numbers import parse_decimal
from tickframe.functions.projections import evaluate_once
from tickframe.functions.times import MILLISECOND, Grid
from tickframe.operators.points import filter_series

QUOTE_SCHEMA = {
    "ticker": "string",
    "time": "timestamp",
    "ask": "double",
    "bid": "double",
    "ask_volume": "double",
    "bid_volume": "double",
}
NUMBERS = tuple(
    name for name, data_type in QUOTE_SCHEMA.items() if data_type == "double"
)

FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,{len(QUOTE_SCHEMA) - 1}}}\z"
TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\z"


def read_lines(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read CSV files into ``file_name`` and ``raw_line`` columns, or load a table that already has them."""
    if file_format != "csv":
        return spark.read.load(path, file_format)
    lines = spark.read.text(path)
    return lines.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("raw_line")
    )


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Add ``ticker``, ``ts``, the four numeric columns and a rejection ``reason`` (null if valid). Skips empty lines."""
    parsers = {
        "string": lambda text: text,
        "timestamp": _parse_time,
        "double": parse_decimal,
    }
    raw_fields = {
        name: coalesce(get("fields", index), lit(""))
        for index, name in enumerate(QUOTE_SCHEMA)
    }
    quote_struct = struct(
        *(
            parsers[data_type](raw_fields[name]).alias(name)
            for name, data_type in QUOTE_SCHEMA.items()
        )
    )
    quote = col("quote")
    rejection_reason = (
        when(col("fields").isNull() | (size("fields") > len(QUOTE_SCHEMA)), "bad_shape")
        .when(quote["ticker"] == "", "no_ticker")
        .when(quote["time"].isNull(), "bad_time")
        .when(
            reduce(
                operator.or_,
                ((raw_fields[name] != "") & quote[name].isNull() for name in NUMBERS),
            ),
            "bad_number",
        )
    )
    split_df = lines.filter("raw_line != ''").withColumn(
        "fields", evaluate_once(_split_csv_line(col("raw_line")))
    )
    return split_df.withColumn("quote", evaluate_once(quote_struct)).select(
        *lines.columns,
        *(quote[name].alias(name) for name in ("ticker", *NUMBERS)),
        Grid(MILLISECOND).floor(quote["time"]).alias("ts"),
        evaluate_once(rejection_reason).alias("reason"),
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, returning null if its quoting is malformed.

    ``from_csv`` is too permissive here: it repairs stray quotes and drops anything before a byte order mark.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    unquoted_fields = transform(
        raw_fields, lambda field: regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(LINE_PATTERN), unquoted_fields
    )


def _parse_time(text: Column) -> Column:
    return when(text.rlike(TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp"))


def quotes_to_points(
    quotes: DataFrame, tickers: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot valid quotes into one point per non-null value, with minor keys ASK, BID, ASK_VOLUME and BID_VOLUME."""
    valid_quotes = filter_series(
        quotes.filter(col("reason").isNull()), "ticker", tickers
    )
    point_structs = array(
        *(
            struct(lit(name.upper()).alias("minor_key"), col(name).alias("value"))
            for name in NUMBERS
        )
    )
    points = valid_quotes.select(
        *keep, col("ticker").alias("major_key"), "ts", inline(point_structs)
    )
    return points.dropna(subset="value").select(
        *keep, "major_key", "minor_key", "ts", "value"
    )


def get_dead_letters(quotes: DataFrame) -> DataFrame:
    """Return a dead-letter row for each rejected line (``field`` is "line") and each missing value in a valid line."""
    missing_fields = array(
        *(when(col(name).isNull(), name.upper()) for name in NUMBERS)
    )
    rejected_fields = when(col("reason").isNull(), missing_fields).otherwise(
        array(lit("line"))
    )
    dead_letters = quotes.withColumn("field", explode(rejected_fields)).dropna(
        subset="field"
    )
    return dead_letters.fillna({"reason": "missing_value"}).drop(
        "ticker", "ts", *NUMBERS
    )
