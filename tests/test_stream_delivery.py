"""Every stream query gives its one-batch result however its input is delivered.

Each table is dealt alternately into four files, like the partitions of a broker, and read one file per micro-batch.
The job is stopped after two files. The first file has a row dated a year ahead, and the last has redeliveries.
"""

import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.test_queries_against_sql import REFERENCE_SQL
from tickframe.functions.times import DAY, as_utc
from tickframe.queries import inputs, models, streams
from tickframe.sources import schemas
from tickframe.sources.tables import stream_files, table_path
from tickframe.streaming.run import StreamRun

MODEL_QUERIES = [streams.ticks_to_alerts, streams.live_anomaly_scores]
QUERIES = [
    *MODEL_QUERIES,
    *(query for query in REFERENCE_SQL if query.__module__ == streams.__name__),
]
SORT_COLUMNS = dict.fromkeys(
    ["price_messages", "metric_messages", "score_messages"], "publish_time"
) | {"data_points": "ts"}

AHEAD = as_utc(inputs.LIVE_STOP + 365 * DAY)
# One made-up row that is a usable message of every stream, and a valid point record too.
FUTURE_ROW = {
    "message_id": -1,
    "publish_time": AHEAD,
    "attr_timestamp": f"{AHEAD.timestamp():.0f}000",
    "payload": '{"symbol": "AAA", "value": 1, "RELATIVE_STRENGTH_INDICATOR": 99}',
    "record_id": -1,
    "major_key": "AHEAD",
    "minor_key": "Price",
    "ts": AHEAD,
    "reading": {"double_val": 1.0},
}


@pytest.fixture(scope="module")
def whole_tables(tmp_path_factory, awkward_dir):
    folder = shutil.copytree(awkward_dir, tmp_path_factory.mktemp("whole") / "tables")
    for table, order in SORT_COLUMNS.items():
        rows = pq.read_table(table_path(folder, table)).sort_by(order)
        ahead = pa.Table.from_pylist([FUTURE_ROW], rows.schema)
        pq.write_table(pa.concat_tables([ahead, rows]), table_path(folder, table))
    return str(folder)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory, whole_tables):
    """The queries run a few at a time, each in a folder of its own that lets a second call resume the first."""
    current = threading.local()
    root = tmp_path_factory.mktemp("delivery")
    store = models.trained_store(spark, whole_tables)

    def arriving(_, table):
        return str(current.folder / table)

    def rate_limited(session, data_dir, table):
        return stream_files(
            session,
            arriving(data_dir, table),
            schemas.TABLES[table],
            maxFilesPerTrigger="1",
        )

    def run_in(query, *deliveries):
        files = sum(map(len, deliveries))
        current.folder = root / f"{query.__name__}-{files}"
        for delivery in deliveries:
            for table in SORT_COLUMNS:
                rows = pq.read_table(table_path(whole_tables, table))
                (current.folder / table).mkdir(parents=True, exist_ok=True)
                for number in delivery:
                    again = (
                        rows[::7]
                        if number == files - 1 and table != "data_points"
                        else rows[:0]
                    )
                    part = pa.concat_tables([rows[number::files], again])
                    pq.write_table(part, current.folder / table / f"{number}.parquet")
            final = delivery == deliveries[-1]
            current.run = StreamRun(
                f"{current.folder}/checkpoint", final=final, state_partitions=1
            )
            result = query(spark, whole_tables)
        return result.toArrow()

    def outcome(query):
        expected = (
            run_in(query, [0])
            if query in MODEL_QUERIES
            else run_sql(whole_tables, REFERENCE_SQL[query])
        )
        return run_in(query, [0, 1], [2, 3]), expected

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(streams, "_replay", lambda _: current.run)
        patch.setattr(
            streams, "work_folder", lambda _, label: f"{current.folder}/{label}"
        )
        patch.setattr(streams, "trained_store", lambda *_: store)
        patch.setattr(streams, "table_path", arriving)
        patch.setattr(streams, "stream_table", rate_limited)
        patch.setattr(
            streams,
            "start_archives",
            partial(streams.start_archives, maxFilesPerTrigger="1"),
        )
        yield {query: pool.submit(outcome, query) for query in selected}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_delivery_does_not_change_the_result(outcomes, query):
    actual, expected = outcomes[query].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected, 1e-6 if query in MODEL_QUERIES else 1e-10)
