"""Small tables of edge-case rows. All data is synthetic, and the malformed text is intentional."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tickframe.columns import METRIC_TYPES, MODEL_FEATURES, RSI, published_name

TIME = pa.timestamp("us", tz="UTC")
TEXT = pa.string()
DOUBLE = pa.float64()
LONG = pa.int64()
NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_SYMBOLS = ("AAA", "aaa", "AAA ", "ＡAA", "", "😀", 'A"-\\B')


def parse_utc(text, offset_seconds=0.0):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc) + timedelta(
        seconds=offset_seconds
    )


def table(fields, rows):
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def generate_random_walk(
    rng, start, count, initial_value, pauses=(0, 0, 0.001, 0.25, 0.4, 1, 1, 2, 7)
):
    """Yield ticks with duplicate timestamps, constant runs, spikes and gaps near the gap-fill and lookback limits."""
    seconds, value = 0.0, initial_value
    for index in range(count):
        seconds += (
            rng.choice((59, 60, 61, 62, 299, 300, 301, 361))
            if index % 97 == 96
            else rng.choice(pauses)
        )
        value = round(value + rng.choice((-2, -1, 0, 0, 1, 2)) * 0.001, 3)
        yield parse_utc(start, seconds), value * 10 if index % 211 == 210 else value


def prices(rng):
    rows = [
        ("AAA", *tick)
        for tick in generate_random_walk(rng, "2024-03-06 23:00", 2000, 18000.0)
    ]
    rows += [
        ("ZERO", *tick)
        for tick in generate_random_walk(rng, "2024-03-06 23:55", 400, 0.0)
    ]
    rows += [
        ("PEG", ts, 1e6 + 0.1)
        for ts, _ in generate_random_walk(rng, "2024-03-06 23:57", 300, 1.0)
    ]
    rows += [
        ("OLD", *tick)
        for tick in generate_random_walk(
            rng, "1969-12-31 23:59:30", 60, -3.0, pauses=(0.0004, 0.7, 1.9)
        )
    ]
    rows += [
        (symbol, parse_utc("2024-03-06 23:59:59.999999"), 1.5)
        for symbol in EDGE_CASE_SYMBOLS
    ]
    rows += [
        ("AAA", parse_utc("2024-03-07"), value)
        for value in (*NULL_AND_NON_FINITE_VALUES, 0.0, 18000.0, 18000.0)
    ]
    rows += [
        ("VOID", parse_utc("2024-03-07 00:01"), value)
        for value in NULL_AND_NON_FINITE_VALUES
    ]
    rows += [("EVE", parse_utc("2024-03-07 23:59:30"), 2.0)] * 40
    return table({"symbol": TEXT, "ts": TIME, "value": DOUBLE}, rows)


def messages(rng, timestamped_payloads):
    rows = []
    for message_id, (ts, payload) in enumerate(timestamped_payloads):
        delay = (
            rng.choice((-0.8, 10, 10.000001, 400))
            if message_id % 150 == 149
            else rng.random()
        )
        rows.append(
            (
                message_id,
                ts + timedelta(seconds=delay),
                str(round(ts.timestamp() * 1000)),
                payload,
            )
        )
    _, publish_time, _, payload = rows[0]
    for attr_timestamp in (
        None,
        "",
        "soon",
        "-1",
        "0",
        "1709899200\n",
        "１７０９",
        "17098992000000",
        "9999999999999",
    ):
        rows.append((len(rows), publish_time, attr_timestamp, payload))
    return table(
        {
            "message_id": LONG,
            "publish_time": TIME,
            "attr_timestamp": TEXT,
            "payload": TEXT,
        },
        rows + rows[::9],
    )


def edge_case_payloads(field):
    values = (
        '"1.5"',
        '"+.5e1"',
        "1E2",
        "NaN",
        '"NaN"',
        "1e999",
        "true",
        '" 1"',
        '"1d"',
        '"0x10"',
        "[1]",
        "null",
        '""',
    )
    payloads = [f'{{"symbol": "ODD", "{field}": {value}}}' for value in values]
    symbols = ("7", "null", "true", '["A"]', '"\\u0041AA"', '"7"')
    payloads += [f'{{"symbol": {symbol}, "{field}": 1}}' for symbol in symbols]
    payloads += [
        json.dumps({field: 2, "source": {"symbol": "X", field: 9}, "symbol": symbol})
        for symbol in EDGE_CASE_SYMBOLS
    ]
    valid = f'{{"symbol": "ODD", "{field}": 3}}'
    malformed = [
        "",
        "null",
        "[]",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        valid.title(),
    ]
    return [*payloads, *malformed, f"\n {valid}\n"]


def price_messages(rng):
    ticks = [
        ("AAA", tick)
        for tick in generate_random_walk(rng, "2024-03-08 11:50", 900, 18000.0)
    ]
    ticks += [
        ("ZERO", tick)
        for tick in generate_random_walk(rng, "2024-03-08 11:58", 300, 0.0)
    ]
    ticks += [
        ("PEG", (ts, 7.8))
        for ts, _ in generate_random_walk(rng, "2024-03-08 11:58", 150, 1.0)
    ]
    payloads = [
        (ts, json.dumps({"symbol": symbol, "value": value}))
        for symbol, (ts, value) in ticks
    ]
    return messages(
        rng,
        payloads
        + [
            (parse_utc("2024-03-08 12:00", second), payload)
            for second, payload in enumerate(edge_case_payloads("value"))
        ],
    )


def metric_rows(rng, symbol, start, count, edge_case_rate=0.004):
    """Yield per-second metrics with mostly extreme RSI, plus rare gaps, duplicates, and boundary or invalid values."""
    for second in range(count):
        values = {
            name: 1 if dtype == "bigint" else rng.random()
            for name, dtype in METRIC_TYPES.items()
        }
        values["simple_moving_average"] = (
            18000 + math.sin(second / 9) + rng.gauss(0, 0.01)
        )
        values["exponential_moving_average"] = 18000 + math.sin(second / 9 + 1)
        values["log_rtn"] = rng.choice((0.0, 0.0, 1e-5, -1e-5))
        values[RSI] = rng.choice((5.0, 29.9, 70.1, 100.0))
        if symbol == "PEG":
            values.update(dict.fromkeys(MODEL_FEATURES, 7.8))
        copies = 1
        if rng.random() < edge_case_rate:
            copies = rng.choice((0, 2))
        if rng.random() < edge_case_rate:
            values[RSI] = rng.choice((30.0, 70.0, 50.0, *NULL_AND_NON_FINITE_VALUES))
        if rng.random() < edge_case_rate or (symbol == "HOLE" and second > 620):
            values["log_rtn"] = rng.choice(NULL_AND_NON_FINITE_VALUES)
        yield from [(symbol, parse_utc(start, second + 0.999), values)] * copies


def metric_history(rng):
    rows = [
        *metric_rows(rng, "AAA", "2024-03-04 21:15", 3100),
        *metric_rows(rng, "AAA", "2024-03-03 21:59", 200),
    ]
    rows += [
        *metric_rows(rng, "PEG", "2024-03-04 21:50", 760),
        *metric_rows(rng, "HOLE", "2024-03-04 21:50", 760, 0),
    ]
    rows += [
        *metric_rows(rng, "aaa", "2024-03-04 12:00", 33, 0),
        *metric_rows(rng, "LATE", "2024-03-04 23:48", 800),
    ]
    rows += [
        ("VOID", parse_utc(time), dict.fromkeys(METRIC_TYPES))
        for time in ("2024-03-04 23:00", "2024-03-04 23:55")
    ] * 2
    rows += [("VOID", parse_utc("2024-03-05"), dict.fromkeys(METRIC_TYPES))]
    rows += [
        ("TIED", parse_utc("2024-03-06"), {**rows[0][2], "log_rtn": value})
        for value in (*NULL_AND_NON_FINITE_VALUES, 0.0)
    ]
    metric_fields = {
        name: LONG if dtype == "bigint" else DOUBLE
        for name, dtype in METRIC_TYPES.items()
    }
    fields = {"symbol": TEXT, "ts": TIME, "end_timestamp": TEXT, **metric_fields}
    return table(
        fields, [(symbol, ts, None, *values.values()) for symbol, ts, values in rows]
    )


def metric_messages(rng):
    rows = [
        row
        for symbol in ("AAA", "PEG", "NEW")
        for row in metric_rows(rng, symbol, "2024-03-08 04:00", 200)
    ]
    payloads = [
        (
            ts,
            json.dumps(
                {"symbol": symbol, "endTimestamp": 17}
                | {published_name(k): v for k, v in values.items()}
            ),
        )
        for symbol, ts, values in rows
    ]
    edge_cases = edge_case_payloads("DATA_POINT_COUNT") + edge_case_payloads(
        published_name(RSI)
    )
    return messages(
        rng,
        payloads + [(parse_utc("2024-03-08 05:00"), payload) for payload in edge_cases],
    )


def score_messages(rng):
    return messages(
        rng,
        [
            (parse_utc("2024-03-08 04:00"), payload)
            for payload in edge_case_payloads("reconstruction_error")
        ],
    )


def recon_errors(rng):
    errors_by_symbol = {
        "AAA": [rng.expovariate(0.02) for _ in range(500)]
        + [72.0, *NULL_AND_NON_FINITE_VALUES],
        "HUGE": [498.0, 1e300, 497.9],
        "BELOW": [-1.0, -1e300],
        "HALF": [5.0] * 199 + [0.0] * 1801,
        "VOID": NULL_AND_NON_FINITE_VALUES,
    }
    rows = [
        (symbol, parse_utc("2024-03-04 21:14", index // 2 + 0.999), error)
        for symbol, values in errors_by_symbol.items()
        for index, error in enumerate(values)
    ]
    return table({"symbol": TEXT, "ts": TIME, "reconstruction_error": DOUBLE}, rows)


def quote_lines(rng):
    lines = [
        f"{ticker},{ts:%Y-%m-%d %H:%M:%S.%f},{value},{value - 0.002:.3f},{rng.choice((0, 0.5, 2))},{rng.choice((0, 1))}"
        for ticker, start in (
            ("AAA", "2024-02-26 23:10"),
            ("EARLY", "2024-02-24 22:00"),
        )
        for ts, value in generate_random_walk(
            rng, start, 150, 1.2, pauses=(0, 0.0003, 5, 20, 130)
        )
    ]
    time = "2024-02-26 23:40:00.123999"
    tickers = ("", '""', " ", " AAA", '"A,B"', '"A""B"', '"A"B', '"A', "A\\", "#A")
    numbers = ("", '""', '"1,5"', " 1", "1e3", ".5", "5.", "1e999", "NaN", "1f")
    invalid_times = (
        time[:19],
        time + "0",
        "2024-02-30" + time[10:],
        time.replace(" 23", " 24"),
    )
    lines += [f"{ticker},{time},1,2,3,4" for ticker in tickers]
    lines += [f"ODD,{time},{number},2,3,4" for number in numbers]
    lines += [f"ODD,{invalid_time},1,2,3,4" for invalid_time in invalid_times]
    lines += [
        "",
        " ",
        "ODD",
        f"ODD,{time}",
        f"HALF,{time},1",
        f"ODD,{time},1,2,3,4,",
        f"ODD;{time};1;2;3;4",
    ]
    lines += [
        "ticker,time,ask,bid,ask_volume,bid_volume",
        f'"ODD","{time}","1","2","3","4"',
        f'ODD,"{"x" * 50_000}"',
    ]
    lines += ["AFTER,2024-02-27 00:05:00.000000,1,2,0,0"]
    fields = {"line_id": LONG, "file_name": TEXT, "raw_line": TEXT}
    return table(
        fields,
        [
            (line_id, "quotes.csv", line)
            for line_id, line in enumerate(lines + lines[:5])
        ],
    )


def data_points(rng):
    rows = []
    for major_key, start in (
        ("A", "2024-03-01 09:59:20"),
        ("A-B", "2024-03-01 10:00:30"),
        ("", "2024-03-01 10:00:40"),
    ):
        for ts, value in generate_random_walk(
            rng, start, 90, 99.0, pauses=(0, 0.000001, 0.3, 0.5, 1, 1, 1, 4)
        ):
            quantity = rng.choice(
                (
                    {"int_val": 0},
                    {"int_val": 7},
                    {"int_val": 2**31 - 1},
                    {"long_val": 3},
                )
            )
            rows += [
                (major_key, "Price", ts, {"double_val": value}),
                (major_key, "QTY", ts, quantity),
            ][: rng.choice((1, 2, 2))]
    fixed_ts = parse_utc("2024-03-01 10:00:45")
    for second in range(16):
        ts = parse_utc("2024-03-01 10:00:40", second)
        rows += [
            ("A", "B-C", ts, {"float_val": 0.1}),
            ("A-B", "C", ts, {"float_val": 0.2}),
        ]
    rows += [("A", "Depth", fixed_ts, {"long_val": 2**63 - 1})] * 3
    texts = ("1.25", "-1e-2", "tbd", "", "NaN", "1e999", " 1")
    rows += [("A", "Yield", fixed_ts, {"num_as_string": text}) for text in texts]
    rows += [
        ("A", "Mixed", fixed_ts, {"double_val": value, "int_val": 1})
        for value in (*NULL_AND_NON_FINITE_VALUES, 2.5)
    ]
    rows += [
        ("A", "Status", fixed_ts, reading)
        for reading in (None, {}, {"categorical_val": "x"})
    ]
    rows += [("A", "Status", fixed_ts, {"categorical_val": "x", "int_val": 1})]
    rows += [("A", "Status", fixed_ts, {"categorical_val": "x", "num_as_string": "y"})]
    rows += [
        (*keys, fixed_ts, {"int_val": 1})
        for keys in ((None, "Price"), ("A", None), ("A", "price"))
    ]
    boundary_timestamps = (
        None,
        parse_utc("1900-01-01"),
        parse_utc("2200-01-01"),
        parse_utc("2199-12-31"),
    )
    rows += [("A", "Price", ts, {"int_val": 1}) for ts in boundary_timestamps]
    incomplete_tags = [("venue", None), (None, "x"), ("note", "")]
    tag_lists = (
        None,
        [],
        [("venue", "x"), ("venue", "y")],
        incomplete_tags,
        [("Venue", "z")],
    )
    reading_fields = {
        "double_val": DOUBLE,
        "int_val": pa.int32(),
        "float_val": pa.float32(),
        "long_val": LONG,
    }
    fields = {
        "record_id": LONG,
        "major_key": TEXT,
        "minor_key": TEXT,
        "ts": TIME,
        "reading": pa.struct(
            {**reading_fields, "num_as_string": TEXT, "categorical_val": TEXT}
        ),
        "metadata": pa.list_(pa.struct({"name": TEXT, "value": TEXT})),
        "is_gap_fill": pa.bool_(),
    }
    gap_fill_flags = (False, False, False, None, True)
    indexed_rows = enumerate(rows + rows[:20])
    return table(
        fields,
        [
            (record_id, *row, rng.choice(tag_lists), rng.choice(gap_fill_flags))
            for record_id, row in indexed_rows
        ],
    )


def accum_rows(rng):
    base_entries = [
        {"metric": "DATA_POINT_COUNT", "lng_data": 2},
        {"metric": "LAST", "dbl_data": 1.5},
    ]
    extra_entries = (
        [],
        [None, {"metric": None, "int_data": 1}, {"metric": None, "int_data": 2}],
        [{"metric": "UNSET"}],
        [{"metric": "LAST", "dbl_data": 2.5}],
        [{"metric": "LAST", "flt_data": 1.5}, {"metric": "LAST"}],
        [
            {"metric": "FIRST", "dbl_data": math.nan},
            {"metric": "FIRST", "dbl_data": math.nan},
        ],
        [{"metric": "FIRST", "flt_data": 0.1, "str_data": "both"}],
        [{"metric": "HUGE", "dbl_data": math.inf, "int_data": 1}],
        [
            {"metric": name, "int_data": 4}
            for name in ("symbol", "_symbol", "endTimestamp", "", "a.b", "Symbol")
        ],
        [
            {"metric": "NOTE", "str_data": 'a "quote",\n\\ 灯台 😀'},
            {"metric": "DIGITS", "str_data": "12"},
        ],
        [
            {"metric": "LAST_TIMESTAMP", "lng_data": 2**62 + 1},
            {"metric": "FIRST_TIMESTAMP", "lng_data": -1},
        ],
    )
    rows = []
    for key in ("A", "a", ""):
        for second in range(120):
            lower, upper = (
                parse_utc("2024-02-29 14:00", second + offset) for offset in (0, 1)
            )
            if second % 41 != 40:
                rows += [
                    (key, "Price", lower, upper, rng.random() < 0.1, base_entries)
                ] * rng.choice((1, 1, 2))
            rows.append(
                (
                    key,
                    "Price",
                    lower,
                    upper,
                    False,
                    [{"metric": "MEAN", "dbl_data": second / 7}],
                )
            )
            if second % 9 == 8:
                rows.append(
                    (
                        key,
                        "Price",
                        lower,
                        upper,
                        rng.random() < 0.5,
                        extra_entries[second // 9 % len(extra_entries)],
                    )
                )
    rows.append(
        (
            "A",
            "Price",
            parse_utc("2024-02-29 14:00", 3),
            parse_utc("2024-02-29 14:00", 9),
            False,
            [],
        )
    )
    rows.append(
        (
            "a",
            "Price",
            parse_utc("2024-02-29 14:00", 2.5),
            parse_utc("2024-02-29 14:00", 3.5005),
            False,
            base_entries,
        )
    )
    entry_fields = {
        "str_data": TEXT,
        "dbl_data": DOUBLE,
        "int_data": pa.int32(),
        "flt_data": pa.float32(),
        "lng_data": LONG,
    }
    fields = {
        "accum_id": LONG,
        "timeseries_key": TEXT,
        "timeseries_minor_key": TEXT,
        "lower_window_boundary": TIME,
        "upper_window_boundary": TIME,
        "is_gap_fill_value": pa.bool_(),
        "entries": pa.list_(pa.struct({"metric": TEXT, **entry_fields})),
    }
    return table(fields, [(accum_id, *row) for accum_id, row in enumerate(rows)])


def index_weights(_):
    weights_by_index = {
        "pair": {"AAA": 0.25, "ZERO": -1.5},
        "with idle member": {"AAA": 1.0, "PEG": 0.0},
        "lookalikes": dict.fromkeys(EDGE_CASE_SYMBOLS, 0.5),
        "never complete": {"AAA": 0.5, "ABSENT": 0.5},
        **{
            f"bad weight {weight}": {"AAA": 1.0, "ZERO": weight}
            for weight in NULL_AND_NON_FINITE_VALUES
        },
    }
    rows = [
        (name, *member)
        for name, members in weights_by_index.items()
        for member in members.items()
    ]
    return table({"index_name": TEXT, "symbol": TEXT, "weight": DOUBLE}, rows)


def fill_exclusions(_):
    rows = [
        (None, "QTY"),
        ("", "QTY"),
        ("A", "QTY"),
        ("A-B", "Price"),
        ("A-B", "Price"),
        ("", "PRICE"),
    ]
    return table({"major_key": TEXT, "minor_key": TEXT}, rows)


def events(rng):
    timestamps = (
        datetime(2024, 4, 5) + timedelta(minutes=rng.randrange(0, 6000, 20))
        for _ in range(150)
    )
    rows = [
        (
            ts,
            rng.choice(("view", "View", None)),
            rng.choice((3.0, 7.0, 10.0, 0.0, *NULL_AND_NON_FINITE_VALUES)),
        )
        for ts in timestamps
    ]
    fields = {
        "event_id": LONG,
        "ts": pa.timestamp("us"),
        "event_type": TEXT,
        "value": DOUBLE,
    }
    return table(
        fields,
        [(event_id, *row) for event_id, row in enumerate([*rows, (None, "view", 1.0)])],
    )


def write_edge_case_tables(output_dir, seed=7):
    builders = (
        prices,
        price_messages,
        metric_history,
        metric_messages,
        score_messages,
        recon_errors,
    )
    for builder in (
        *builders,
        quote_lines,
        data_points,
        accum_rows,
        index_weights,
        fill_exclusions,
        events,
    ):
        rng = random.Random(seed)
        rows = builder(rng)
        pq.write_table(
            rows.take(rng.sample(range(len(rows)), len(rows))),
            output_dir / f"{builder.__name__}.parquet",
        )
