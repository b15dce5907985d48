"""Batch jobs that build a metrics table and multi-series spans from historical data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickframe.columns import SERIES_KEYS, SPAN_COLUMNS
from tickframe.operators.blocks import SLICE, Blocks, estimate_series_count
from tickframe.operators.features import build_series_features
from tickframe.operators.gap_fill import FillPolicy
from tickframe.operators.metrics import MetricSettings, compute_metrics, metric_columns
from tickframe.operators.points import to_numeric_points, validate
from tickframe.operators.sequences import blocks_to_full_sequences
from tickframe.operators.snapshots import build_chunked_snapshots
from tickframe.session import cached, run_concurrently
from tickframe.sources import quotes
from tickframe.sources.examples import shard_bars_by_hour, read_hourly, write_hourly
from tickframe.sources.metric_tables import NestedTable
from tickframe.storage import materialize, generate_run_name, save, scratch


@dataclass(frozen=True)
class HistoryOutput:
    """A job's metrics table, plus DataFrames that read the spans and rejected records it wrote."""

    table: NestedTable
    spans: DataFrame
    rejected: DataFrame


def backfill_quotes(
    spark: SparkSession,
    input_path: str,
    output: str,
    bar_length: timedelta,
    lookback: timedelta,
    stop: datetime,
    tickers: Sequence[str] | None = None,
    input_format: str = "csv",
    table: NestedTable | None = None,
    series_per_row: int | None = None,
) -> HistoryOutput:
    """Backfill metrics from CSV quote history, forward-filling every gap up to ``stop``.

    Each run writes a new subdirectory of ``dead_letters`` and ``snapshots`` under ``output``. A snapshot holds the
    sequences of all series that are complete over a span of one lookback. It is a single row unless chunked by
    ``series_per_row``. Bars are appended to ``table``, by default ``metrics`` under ``output``.
    """
    settings = MetricSettings(bar_length, lookback, FillPolicy(until=stop))
    table, run_partition = (
        table or NestedTable(f"{output}/metrics"),
        f"run={generate_run_name()}",
    )
    parsed = quotes.parse_quotes(quotes.read_lines(spark, input_path, input_format))
    with scratch(spark):
        with cached(parsed):
            rejected = save(
                quotes.get_dead_letters(parsed),
                f"{output}/dead_letters/{run_partition}",
            )
            metrics = materialize(
                compute_metrics(quotes.quotes_to_points(parsed, tickers), settings),
                "metrics",
            )
        blocks = Blocks.cut(metrics, SERIES_KEYS, settings.grid, settings.steps - 1)
        sliced_blocks = blocks.in_time_slices(
            estimate_series_count(metrics, SERIES_KEYS)
        )
        sequences = blocks_to_full_sequences(
            sliced_blocks, settings.steps, metric_columns(metrics)
        )
        snapshots = build_chunked_snapshots(
            sequences, [SLICE, *SPAN_COLUMNS], [*SERIES_KEYS, "bars"], series_per_row
        ).drop(SLICE)
        snapshots_path = f"{output}/snapshots/{run_partition}"
        spans, _ = run_concurrently(
            spark,
            lambda: save(snapshots, snapshots_path),
            lambda: table.append(metrics),
        )
    return HistoryOutput(table, spans, rejected)


def bootstrap_examples(
    records: DataFrame,
    output: str,
    bar_length: timedelta,
    lookback: timedelta,
    span: timedelta,
    stop: datetime,
    shards: int,
    table: NestedTable | None = None,
) -> HistoryOutput:
    """Build training examples from typed point records, zero-filling every gap up to ``stop``.

    Each run writes a new subdirectory of ``quarantine`` and ``examples`` under ``output``, with up to ``shards``
    example files per hour. Bars are appended to ``table``, by default ``metrics`` under ``output``.
    """
    spark = records.sparkSession
    settings = MetricSettings(bar_length, lookback, FillPolicy(until=stop, carry=False))
    steps = settings.grid.steps(span, "span length")
    table, run_partition = (
        table or NestedTable(f"{output}/metrics"),
        f"run={generate_run_name()}",
    )
    validation = validate(records, f"{output}/quarantine/{run_partition}")
    examples_path = f"{output}/examples/{run_partition}"
    with scratch(spark):
        metrics = materialize(
            compute_metrics(to_numeric_points(validation.valid), settings), "metrics"
        )
        metric_names = metric_columns(metrics)
        sharded_blocks = shard_bars_by_hour(
            Blocks.cut(metrics, SERIES_KEYS, settings.grid, steps - 1), shards
        )
        examples = build_series_features(
            blocks_to_full_sequences(sharded_blocks, steps, metric_names),
            metric_names,
            keep=["hour_start"],
        )
        run_concurrently(
            spark,
            lambda: write_hourly(examples, examples_path, shards),
            lambda: table.append(metrics),
        )
    return HistoryOutput(
        table, read_hourly(spark, examples_path), validation.quarantined
    )
