"""Test the JSON and CSV parsers against small mutations of valid input. All corrupt input is synthetic."""

import json
import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import at, create_df, to_sorted_tuples
from tickframe.queries import ingest, ingest_sql, inputs_sql
from tickframe.sources import schemas
from tickframe.sources.messages import PayloadSchema, Field, decode


def generate_corrupted_strings(text, insert_chars):
    """Yield ``text`` mutated at every position by truncation, deletion, or insertion of one of ``insert_chars``."""
    for position in range(len(text) + 1):
        head, tail = text[:position], text[position:]
        yield from (
            head,
            head + tail[1:],
            *(head + char + tail for char in insert_chars),
        )


def reference_parse_number(value):
    is_number = type(value) in (int, float) or (
        isinstance(value, str) and re.fullmatch(inputs_sql.DECIMAL_PATTERN, value)
    )
    return float(value) if is_number and math.isfinite(float(value)) else None


def reference_decode(payload):
    try:
        body = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(body, dict) or not isinstance(body.get("symbol"), str):
        return None
    count = reference_parse_number(body.get("n"))
    return (
        body["symbol"],
        reference_parse_number(body.get("x")),
        None if count is None or count % 1 else int(count),
    )


def test_decode_rejects_payloads_with_trailing_content(spark):
    suffixes = [",{}]", ",null] junk", ',{"symbol":"A"}]', ",{}", "]", ""]
    rows = [
        (message_id, at(0), "1", '{"symbol":"A","x":1}' + suffix)
        for message_id, suffix in enumerate(suffixes)
    ]
    decoded_df = decode(
        create_df(spark, rows, schemas.MESSAGES),
        PayloadSchema((Field("x", "x", "double"),)),
    )
    assert to_sorted_tuples(decoded_df, "message_id") == [(suffixes.index(""),)]


@pytest.mark.parametrize(
    "good",
    [
        '{"symbol": "A\\u00e9", "x": -1.5e2, "more": [{"x": "y"}], "n": 12}',
        '{"n":"12","x":"2.50","symbol":"B"}',
    ],
)
def test_decode_matches_python_json_parser(spark, good):
    payloads = list(generate_corrupted_strings(good, "\"',:{}[]\\ \n\t0.e-+x/"))
    messages_df = create_df(
        spark,
        [(index, at(0), "1", text) for index, text in enumerate(payloads)],
        schemas.MESSAGES,
    )
    decoded_df = decode(
        messages_df,
        PayloadSchema((Field("x", "x", "double"), Field("n", "n", "bigint"))),
    )
    actual = {
        payloads[index]: tuple(row)
        for index, *row in to_sorted_tuples(
            decoded_df, "message_id", "symbol", "x", "n"
        )
    }
    assert actual == {
        payload: row for payload in payloads if (row := reference_decode(payload))
    }


@pytest.mark.parametrize(
    "good",
    [
        "AB,2024-02-29 23:59:59.123456,1.5,-2,,4e1",
        '"A""B,","2024-02-26 10:00:00.000000","1","",3,"4"',
    ],
)
def test_quote_parsing_matches_reference_sql(spark, tmp_path, good):
    lines = list(generate_corrupted_strings(good, "\",' \t\r\n\0\ufeff\\#0.e-x"))
    table = pa.table(
        {
            "line_id": range(len(lines)),
            "file_name": ["quotes.csv"] * len(lines),
            "raw_line": lines,
        }
    )
    pq.write_table(table, tmp_path / "quote_lines.parquet")
    assert_same_rows(
        ingest.quote_dead_letters(spark, str(tmp_path)),
        run_sql(tmp_path, ingest_sql.DEAD_LETTERS),
    )
    assert_same_rows(
        ingest.read_quote_csv(spark, str(tmp_path)),
        run_sql(tmp_path, ingest_sql.QUOTE_POINTS),
    )
