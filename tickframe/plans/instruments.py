"""Batch and streaming jobs for gap filling, per-series indicators and per-instrument composite metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickframe import storage
from tickframe.columns import SERIES_KEYS
from tickframe.functions.times import utc_date
from tickframe.operators.bars import bars
from tickframe.operators.blocks import Blocks
from tickframe.operators.composite import (
    VolumeWeightedPrice,
    check_properties,
    build_composite_blocks,
    composite_key,
)
from tickframe.operators.metrics import (
    MetricSettings,
    build_filled_bars,
    build_filled_blocks,
)
from tickframe.operators.points import to_numeric_points, union_series, validate
from tickframe.operators.rolling import RollingMetric, apply_rolling_to_blocks
from tickframe.streaming.clock import CLOSES_AT
from tickframe.streaming.history import build_closed_blocks, make_compute_sink
from tickframe.streaming.points import PointFeed
from tickframe.streaming.run import Sink, StreamJob, StreamRun


@dataclass(frozen=True)
class InstrumentSettings:
    """Settings for per-series bars, gap filling and metrics, plus rolling ``composites`` across ``properties``."""

    series: MetricSettings = MetricSettings()
    properties: Sequence[str] = VolumeWeightedPrice().properties
    composites: Sequence[RollingMetric] = (VolumeWeightedPrice(),)

    def __post_init__(self) -> None:
        check_properties(self.properties)

    def rows(self, filled_blocks: Blocks) -> DataFrame:
        """Return one metrics row per series and bar, plus one ``is_composite`` row per instrument and bar."""
        series_df = apply_rolling_to_blocks(
            filled_blocks, self.series.steps, self.series.indicators
        ).stitch()
        composite_df = apply_rolling_to_blocks(
            build_composite_blocks(filled_blocks, self.properties),
            self.series.steps,
            self.composites,
        ).stitch()
        return union_series(
            series_df.withColumn("is_composite", lit(False)),
            composite_df.withColumns(
                {
                    "minor_key": lit(composite_key(self.properties)),
                    "is_composite": lit(True),
                }
            ),
        )


def append_instrument_metrics(
    records: DataFrame, output_dir: str, settings: InstrumentSettings
) -> DataFrame:
    """Append metrics to ``output_dir/metrics``, partitioned by UTC date, and return the table as a DataFrame.

    Invalid records are written to a new run directory under ``output_dir/quarantine``.
    """
    valid_df = validate(
        records, f"{output_dir}/quarantine/run={storage.generate_run_name()}"
    ).valid
    metrics_df = settings.rows(
        build_filled_bars(to_numeric_points(valid_df), settings.series)
    )
    output_df = metrics_df.withColumn("bar_date", utc_date("window_start"))
    writer = storage.writer(output_df.hint("rebalance", "bar_date")).partitionBy(
        "bar_date"
    )
    writer.mode("append").parquet(f"{output_dir}/metrics")
    return storage.read_published(
        records.sparkSession,
        f"{output_dir}/metrics",
        output_df.schema.toNullable().toDDL(),
    )


def start_instrument_metrics(
    feed: PointFeed, settings: InstrumentSettings, sink: Sink, run: StreamRun
) -> StreamJob:
    """Start a stream that emits the same rows as the batch job, each once, when its window closes."""
    metric_settings = settings.series
    bars_df = bars(
        feed.points(metric_settings.bar_length, run),
        metric_settings.bar_length,
        [*SERIES_KEYS, CLOSES_AT],
        metric_settings.aggregates,
    )
    blocks = build_closed_blocks(
        bars_df, SERIES_KEYS, metric_settings.grid, metric_settings.reach, run
    )
    metrics_sink = make_compute_sink(
        blocks,
        lambda closed_blocks: settings.rows(
            build_filled_blocks(closed_blocks, metric_settings)
        ),
        sink,
    )
    return feed.start(blocks.rows, metrics_sink, run)
