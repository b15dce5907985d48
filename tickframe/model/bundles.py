"""Bundles: rows that each pack a bounded subset of one symbol's runs and serve as the unit of numerical work.

Models are joined per bundle rather than per window. The join is not explicitly broadcast, because the model table
grows with the number of symbols. A symbol with a long history has many bundles, so it is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tickframe.columns import SYMBOL_KEYS
from tickframe.functions.numbers import floor_div
from tickframe.functions.times import to_micros
from tickframe.model.windows import WindowSettings, window_count

STEPS_PER_BUNDLE = 8192
WINDOWS_PER_PIECE = 32


def bundle_by_time(
    runs_df: DataFrame, settings: WindowSettings, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Build one bundle per time bucket, with ``keys``, ``run_sizes``, and concatenated ``times`` and ``values``."""
    return _aggregate_runs(
        runs_df,
        settings,
        keys,
        floor_div(get("times", 0), STEPS_PER_BUNDLE * to_micros(settings.step)),
    )


def bundle_by_hash(runs_df: DataFrame, settings: WindowSettings) -> DataFrame:
    """Build bundles that are each a representative sample of their symbol's full history.

    This is required for averaging independently trained weights. Runs are split into short chunks, which are
    hash-partitioned into the fewest bundles needed for the symbol's window count.
    """
    bundle_counts_df = runs_df.groupBy("symbol").agg(
        ceil(F.sum(window_count(settings)) / STEPS_PER_BUNDLE).alias("parts")
    )
    chunk_starts = explode(
        sequence(lit(1), window_count(settings), lit(WINDOWS_PER_PIECE))
    )
    chunk_size = WINDOWS_PER_PIECE + settings.length - 1
    sliced_columns = {
        name: F.slice(name, "start", chunk_size)
        for name in ("times", *settings.features)
    }
    chunks_df = (
        runs_df.join(bundle_counts_df, "symbol")
        .withColumn("start", chunk_starts)
        .withColumns(sliced_columns)
    )
    return _aggregate_runs(
        chunks_df, settings, SYMBOL_KEYS, pmod(xxhash64(get("times", 0)), col("parts"))
    )


def _aggregate_runs(
    runs_df: DataFrame, settings: WindowSettings, keys: Sequence[str], part: Column
) -> DataFrame:
    sorted_runs = sort_array(collect_list(struct("times", *settings.features)))
    grouped_df = runs_df.groupBy(*keys, part.alias("part")).agg(
        sorted_runs.alias("runs")
    )
    return grouped_df.select(
        *keys,
        "part",
        transform("runs.times", size).alias("run_sizes"),
        flatten("runs.times").alias("times"),
        concat(*(flatten(col("runs")[name]) for name in settings.features)).alias(
            "values"
        ),
    )


def with_parameters(bundles_df: DataFrame, parameters_df: DataFrame) -> DataFrame:
    """Join per-symbol parameters to bundles, then repartition, as the join may co-locate a symbol's bundles."""
    return bundles_df.join(parameters_df, "symbol").repartition("symbol", "part")


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of the Arrow batches as a dict, converting lists to NumPy arrays."""

    def convert_scalar(scalar: pa.Scalar):
        return (
            scalar.values.to_numpy(zero_copy_only=False)
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )

    for batch in batches:
        for row_index in range(batch.num_rows):
            yield {
                name: convert_scalar(batch[name][row_index])
                for name in batch.schema.names
            }


def make_single_row_batch(**column_values) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in column_values.items()})


def extract_windows(record: dict, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a bundle's sliding windows, shaped (window, step, feature), and the timestamps of their last steps."""
    run_sizes = record["run_sizes"]
    times = record["times"]
    index_in_run = np.arange(len(times)) - np.repeat(
        np.cumsum(run_sizes) - run_sizes, run_sizes
    )
    end_indices = np.flatnonzero(index_in_run >= length - 1)
    feature_matrix = record["values"].reshape(-1, len(times)).T
    return (
        feature_matrix[end_indices[:, None] + np.arange(1 - length, 1)],
        times[end_indices],
    )


def standardise(windows: np.ndarray, record: dict) -> np.ndarray:
    return (windows - record["means"]) / record["scales"]
