"""Declared schemas of the input tables and streams."""

from tickframe.columns import METRIC_TYPES
from tickframe.functions.readings import READING_TYPE
from tickframe.operators.nested import NESTED_SCHEMA

# Broker envelope. Redeliveries are identical in every column; event time is stored outside the JSON payload.
MESSAGES = (
    "message_id bigint, publish_time timestamp, attr_timestamp string, payload string"
)

POINT_RECORDS = (
    f"record_id bigint, major_key string, minor_key string, ts timestamp, reading {READING_TYPE}, "
    "metadata array<struct<name:string,value:string>>, is_gap_fill boolean"
)

METRIC_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in METRIC_TYPES.items()
)

TABLES = {
    "prices": "symbol string, ts timestamp, value double",
    "price_messages": MESSAGES,
    "metric_messages": MESSAGES,
    "score_messages": MESSAGES,
    "metric_history": f"symbol string, ts timestamp, end_timestamp string, {METRIC_COLUMNS}",
    "recon_errors": "symbol string, ts timestamp, reconstruction_error double",
    "quote_lines": "line_id bigint, file_name string, raw_line string",
    "data_points": POINT_RECORDS,
    "accum_rows": f"accum_id bigint, {NESTED_SCHEMA}",
    "index_weights": "index_name string, symbol string, weight double",
    "fill_exclusions": "major_key string, minor_key string",
}
