"""Write message streams to archive tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tickframe import storage
from tickframe.functions.times import MILLISECOND, utc_date
from tickframe.sources import schemas
from tickframe.sources.messages import (
    METRIC_PAYLOAD_SCHEMA,
    PRICE_PAYLOAD_SCHEMA,
    SCORE_PAYLOAD_SCHEMA,
    PayloadSchema,
    decode,
)
from tickframe.sources.tables import stream_files
from tickframe.streaming.run import StreamJob, StreamRun, start_all

# Payload schema of each archive, keyed by table name.
MESSAGE_BODIES: Mapping[str, PayloadSchema] = {
    "prices": PRICE_PAYLOAD_SCHEMA,
    "metrics": METRIC_PAYLOAD_SCHEMA,
    "reconerr": SCORE_PAYLOAD_SCHEMA,
}


@dataclass(frozen=True)
class Archive:
    """A Parquet table of decoded messages, partitioned by UTC date."""

    path: str
    body: PayloadSchema

    @classmethod
    def at(
        cls, path: str, bodies: Mapping[str, PayloadSchema] = MESSAGE_BODIES
    ) -> Archive:
        """Return the archive at ``path``, looking up its schema by the last path segment."""
        table_name = path.rstrip("/").rpartition("/")[2]
        if table_name not in bodies:
            raise ValueError(
                f"no schema is declared for the table {table_name}; known are {', '.join(bodies)}"
            )
        return cls(path, bodies[table_name])

    def start(
        self, messages: DataFrame, run: StreamRun, horizon: timedelta | None = None
    ) -> StreamJob:
        """Deduplicate valid messages by id and append them, regardless of their timestamps or lateness.

        By default, deduplication state is kept indefinitely. With ``horizon``, an id expires that long after it
        was read, in processing time. No messages are lost, but a redelivery after expiry is archived again.
        """
        decoded = decode(messages, self.body)
        if horizon is None:
            deduplicated = decoded.dropDuplicates(["message_id"])
        else:
            timestamped = decoded.withColumn("read_at", current_timestamp())
            watermarked = timestamped.withWatermark(
                "read_at", f"{horizon // MILLISECOND} milliseconds"
            )
            deduplicated = watermarked.dropDuplicatesWithinWatermark(["message_id"])
        rows = deduplicated.drop("message_id", "publish_time", "read_at")
        writer = (
            rows.withColumn("date", utc_date("ts"))
            .writeStream.format("parquet")
            .partitionBy("date")
        )
        return run.launch(messages.sparkSession, writer.option("path", self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_published(
            spark, self.path, f"{self.body.table_schema}, date date"
        )


class Route(NamedTuple):
    """A mapping from a source stream to a target table. The label names the route's checkpoint."""

    label: str
    source: str
    table: str

    @classmethod
    def parse(cls, mapping: str) -> Route:
        parts = mapping.split("::")
        if len(parts) != 3 or not all(parts):
            raise ValueError(
                f"a mapping must read label::input::table, unlike {mapping}"
            )
        return cls(*parts)


def start_archives(
    spark: SparkSession,
    mappings: Sequence[str],
    run: StreamRun,
    bodies: Mapping[str, PayloadSchema] = MESSAGE_BODIES,
    horizon: timedelta | None = None,
    **source_options: str,
) -> list[StreamJob]:
    """Validate all ``label::input::table`` mappings, then start one streaming query for each."""
    routes = [Route.parse(mapping) for mapping in mappings]
    if (
        not len(routes)
        == len({route.label for route in routes})
        == len({route.table for route in routes})
    ):
        raise ValueError("each mapping needs a label and a table of its own")
    archives = [Archive.at(route.table, bodies) for route in routes]
    sources = [
        stream_files(spark, route.source, schemas.MESSAGES, **source_options)
        for route in routes
    ]
    return start_all(
        archive.start(source, run.stage(route.label), horizon)
        for route, source, archive in zip(routes, sources, archives)
    )
