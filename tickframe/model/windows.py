"""Model input windows: ``length`` consecutive time steps of one symbol, all with an extreme RSI.

Windows overlap heavily, so they are represented as *runs*: one row per contiguous sequence of steps, with ``times``
(epoch microseconds) and one array per feature. A run of ``n`` steps encodes ``n - length + 1`` windows, which
reduces shuffle and storage costs. Long sequences are split into overlapping runs of bounded size.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    unix_seconds,
)

from tickframe.columns import MODEL_FEATURES, SYMBOL_KEYS
from tickframe.functions.numbers import finite_or_null, is_finite
from tickframe.functions.signals import RsiBounds
from tickframe.functions.times import SECOND, Grid
from tickframe.operators.bars import aggregate_by_window
from tickframe.operators.blocks import BUCKET, Blocks
from tickframe.operators.sequences import build_sliding_sequences


@dataclass(frozen=True)
class WindowSettings:
    length: int = 30
    features: tuple[str, ...] = MODEL_FEATURES
    bounds: RsiBounds = RsiBounds()
    step: timedelta = SECOND

    def __post_init__(self) -> None:
        if self.length < 1 or not self.features:
            raise ValueError("a window needs at least one step and one feature")


def filter_extreme_rsi_rows(
    metrics: DataFrame, settings: WindowSettings, allow_missing: bool = False
) -> DataFrame:
    """Keep rows with an extreme RSI and, unless ``allow_missing`` is set, finite values for every feature."""
    if missing_features := [
        name for name in settings.features if name not in metrics.columns
    ]:
        raise ValueError(f"the input has no feature {', '.join(missing_features)}")
    finite_checks = () if allow_missing else map(is_finite, settings.features)
    return metrics.filter(
        reduce(operator.and_, finite_checks, settings.bounds.extreme())
    )


def filter_unambiguous_steps(
    df: DataFrame,
    settings: WindowSettings,
    keys: Sequence[str] = SYMBOL_KEYS,
    row_id: str | None = None,
) -> DataFrame:
    """Keep steps with exactly one row and drop the rest as ambiguous. Rows that share a ``row_id`` count as one."""
    is_unique = count("*") == 1 if row_id is None else F.min(row_id) == F.max(row_id)
    feature_exprs = {
        name: finite_or_null(F.max(name).cast("double")) for name in settings.features
    }
    steps = aggregate_by_window(
        df,
        settings.step,
        keys,
        {"single": is_unique, "time": unix_micros(F.max("ts")), **feature_exprs},
    )
    return steps.filter("single").drop("single")


def find_runs(
    metrics: DataFrame,
    settings: WindowSettings,
    keys: Sequence[str] = SYMBOL_KEYS,
    allow_missing: bool = False,
) -> DataFrame:
    """Return runs that cover every window exactly once. With ``allow_missing``, non-finite values become null."""
    steps = filter_unambiguous_steps(
        filter_extreme_rsi_rows(metrics, settings, allow_missing), settings, keys
    )
    return blocks_to_runs(
        Blocks.cut(steps, keys, Grid(settings.step), settings.length - 1), settings
    )


def blocks_to_runs(blocks: Blocks, settings: WindowSettings) -> DataFrame:
    """Group consecutive steps into runs. Requires ``length - 1`` steps of history so each window is in exactly one block."""
    if blocks.history != settings.length - 1:
        raise ValueError(
            f"runs need a history of exactly {settings.length - 1} steps, not {blocks.history}"
        )
    steps_with_run_id = blocks.rows.withColumn(
        "run", col(BUCKET) - row_number().over(blocks.in_time_order)
    )
    runs = steps_with_run_id.groupBy(*blocks.identity, "run").agg(
        sort_array(collect_list(struct("time", *settings.features))).alias("steps")
    )
    return runs.filter(size("steps") >= settings.length).select(
        *blocks.keys,
        col("steps.time").alias("times"),
        *(col("steps")[name].alias(name) for name in settings.features),
    )


def window_count(settings: WindowSettings) -> Column:
    """Return the number of windows in a run."""
    return size("times") - settings.length + 1


def runs_to_windows(
    runs: DataFrame, settings: WindowSettings, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Explode runs into windows with ``end_ts``, ``timestamps`` (epoch seconds) and an array per feature, oldest first."""
    exploded_df = runs.withColumn(
        "timestamps", _to_epoch_seconds(col("times"))
    ).withColumn("start", explode(sequence(lit(1), window_count(settings))))
    end_ts = timestamp_micros(element_at("times", col("start") + settings.length - 1))
    slice_exprs = (
        F.slice(name, "start", settings.length).alias(name)
        for name in ("timestamps", *settings.features)
    )
    return exploded_df.select(*keys, end_ts.alias("end_ts"), *slice_exprs)


def build_model_windows(
    metrics: DataFrame,
    settings: WindowSettings = WindowSettings(),
    keys: Sequence[str] = SYMBOL_KEYS,
    partial: bool = False,
) -> DataFrame:
    """Return all complete windows or, with ``partial``, all non-empty spans, identified by ``span_end``."""
    if not partial:
        return runs_to_windows(find_runs(metrics, settings, keys), settings, keys)
    steps = filter_unambiguous_steps(
        filter_extreme_rsi_rows(metrics, settings), settings, keys
    )
    spans = build_sliding_sequences(
        steps,
        settings.length * settings.step,
        settings.step,
        ["time", *settings.features],
        keys,
    )
    return spans.select(
        *keys,
        "span_end",
        timestamp_micros(array_max("bars.time")).alias("end_ts"),
        _to_epoch_seconds(col("bars.time")).alias("timestamps"),
        *(col("bars")[name].alias(name) for name in settings.features),
    )


def runs_to_steps(runs: DataFrame, settings: WindowSettings) -> DataFrame:
    """Explode runs into one row per step.

    ``uses`` counts the run's windows that contain the step, and ``ends_window`` marks the last step of a window.
    """
    array_cols = ("times", *settings.features)
    passthrough_cols = [name for name in runs.columns if name not in array_cols]
    position = col("place")
    num_windows = col("windows")
    steps = runs.select(
        *passthrough_cols,
        window_count(settings).alias("windows"),
        posexplode(arrays_zip(*array_cols)).alias("place", "step"),
    )
    return steps.select(
        *passthrough_cols,
        timestamp_micros("step.times").alias("ts"),
        *(col("step")[name].alias(name) for name in settings.features),
        (
            least(position, num_windows - 1)
            - greatest(position - settings.length + 1, lit(0))
            + 1
        ).alias("uses"),
        (position >= settings.length - 1).alias("ends_window"),
    )


def get_last_steps(runs: DataFrame, settings: WindowSettings) -> DataFrame:
    """Return the last step of every window."""
    return (
        runs_to_steps(runs, settings).filter("ends_window").drop("uses", "ends_window")
    )


def _to_epoch_seconds(times: Column) -> Column:
    return transform(times, lambda micros: unix_seconds(timestamp_micros(micros)))
