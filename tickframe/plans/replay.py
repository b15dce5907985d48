"""Backtest scheduled retraining: the models each run would have published and the resulting window scores.

Retraining runs don't depend on each other's models, so they need not be replayed sequentially. Each (symbol, version)
pair is treated as a separate symbol, so one training pass and one scoring pass cover the whole archive. ``version``
identifies a retraining run by its time, in schedule intervals since the Unix epoch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    unix_micros,
    when,
)

from tickframe.functions.numbers import floor_div
from tickframe.functions.times import DAY, HOUR, Grid, to_micros
from tickframe.model.linear import LinearAutoencoder
from tickframe.model.scoring import score
from tickframe.model.splits import TRAIN, MinRowCounts
from tickframe.model.store import ModelStore
from tickframe.model.training import Learner, fit_models
from tickframe.model.windows import (
    WindowSettings,
    find_runs,
    get_last_steps,
    window_count,
)
from tickframe.operators.points import filter_series, union_series
from tickframe.storage import materialize, save, scratch

MODEL_VERSION_KEYS = ["symbol", "version"]


@dataclass(frozen=True)
class Schedule:
    """Retraining schedule with a run at each multiple of ``every``.

    Each run trains on ``train_period`` of data ending ``eval_period`` before the run time.
    """

    every: timedelta = 2 * HOUR
    train_period: timedelta = DAY
    eval_period: timedelta = 2 * HOUR
    windows: WindowSettings = WindowSettings()
    symbols: Sequence[str] | None = None
    gate: MinRowCounts = MinRowCounts()
    learner: Learner = LinearAutoencoder()

    def version_at(
        self, epoch_micros: Column, offset: timedelta = timedelta(0)
    ) -> Column:
        """Return the version of the latest retraining run at or before ``epoch_micros`` plus ``offset``."""
        return floor_div(epoch_micros + to_micros(offset), to_micros(self.every))


@dataclass(frozen=True)
class ReplayResult:
    """Results of a retraining backtest.

    ``scores`` has one row per window. ``report`` has one row per retraining run and symbol with data in that run's
    training or evaluation period.
    """

    scores: DataFrame
    report: DataFrame


def replay_retraining(
    history: DataFrame, store: ModelStore, schedule: Schedule = Schedule()
) -> ReplayResult:
    """Backfill an empty ``store`` with all model versions up to the end of ``history``, and write the results.

    Each window is scored with its symbol's latest model as of its last time step, or gets nulls if none existed yet.
    A symbol skipped by a retraining run keeps its previous model, regardless of age.
    """
    last_version = history.agg(schedule.version_at(unix_micros(F.max("ts")))).first()[0]
    selected_df = filter_series(history, "symbol", schedule.symbols)
    run_time = Grid(schedule.every).start(col("version"))
    with scratch(history.sparkSession):
        row_counts_df = materialize(
            _check_row_counts(selected_df, schedule).filter(
                col("version") <= lit(last_version)
            ),
            "gate",
        )
        runs_df = materialize(find_runs(selected_df, schedule.windows), "runs")
        train_df = materialize(
            _build_training_runs(runs_df, schedule).join(
                row_counts_df.filter("passes"), MODEL_VERSION_KEYS, "semi"
            ),
            "runs",
        )
        fitted_df = _decode_version_from_symbol(
            fit_models(
                _encode_version_in_symbol(train_df), schedule.windows, schedule.learner
            )
        )
        window_counts_df = train_df.groupBy(*MODEL_VERSION_KEYS).agg(
            F.sum(window_count(schedule.windows)).alias("train_windows")
        )
        models_df = store.publish_history(
            fitted_df.join(window_counts_df, MODEL_VERSION_KEYS).withColumn(
                "model_time", run_time
            )
        )
        report_df = row_counts_df.join(
            window_counts_df, MODEL_VERSION_KEYS, "left"
        ).withColumn("trained", col("train_windows").isNotNull())
        return ReplayResult(
            save(
                _score_runs(runs_df, models_df, schedule), f"{store.path}/replay/scores"
            ),
            save(
                report_df.withColumn("run_time", run_time),
                f"{store.path}/replay/report",
            ),
        )


def _check_row_counts(history: DataFrame, schedule: Schedule) -> DataFrame:
    """Check the training and evaluation row counts of each symbol and version against the minimums.

    Rows are pre-aggregated by the versions that use them, so only the counts are exploded per version.
    """
    epoch_micros = unix_micros("ts")
    version = col("version")
    row_counts_df = history.groupBy(
        "symbol",
        schedule.version_at(epoch_micros).alias("before"),
        schedule.version_at(epoch_micros, schedule.eval_period).alias("last_eval"),
        schedule.version_at(
            epoch_micros, schedule.eval_period + schedule.train_period
        ).alias("last_train"),
    ).agg(count_if(schedule.windows.bounds.extreme()).alias("rows"))
    exploded_df = row_counts_df.withColumn(
        "version", explode(sequence("before", "last_train"))
    ).filter("version > before")
    train_rows = when(version > col("last_eval"), col("rows")).otherwise(0)
    totals = F.sum(train_rows).alias("train_rows"), F.sum(
        col("rows") - train_rows
    ).alias("eval_rows")
    return (
        exploded_df.groupBy(*MODEL_VERSION_KEYS)
        .agg(*totals)
        .withColumn("passes", schedule.gate.passes())
    )


def _build_training_runs(runs_df: DataFrame, schedule: Schedule) -> DataFrame:
    first_version = schedule.version_at(array_min("times"), schedule.eval_period)
    last_version = schedule.version_at(
        array_max("times"), schedule.eval_period + schedule.train_period
    )
    train_end = col("version") * to_micros(schedule.every) - to_micros(
        schedule.eval_period
    )
    exploded_df = runs_df.withColumns(
        {"version": explode(sequence(first_version, last_version)), "split": lit(TRAIN)}
    )
    return _cut(
        exploded_df,
        _count_steps_before(train_end - to_micros(schedule.train_period)),
        _count_steps_before(train_end),
        schedule.windows,
    )


def _score_runs(
    runs_df: DataFrame, models_df: DataFrame, schedule: Schedule
) -> DataFrame:
    window_settings = schedule.windows
    period_start = col("period") * to_micros(schedule.every)
    periods = sequence(
        schedule.version_at(array_min("times")), schedule.version_at(array_max("times"))
    )
    start_index = greatest(
        _count_steps_before(period_start) - (window_settings.length - 1), lit(0)
    )
    end_index = _count_steps_before(period_start + to_micros(schedule.every))
    segments_df = _cut(
        runs_df.withColumn("period", explode(periods)),
        start_index,
        end_index,
        window_settings,
    )

    published_df = models_df.select(*MODEL_VERSION_KEYS, col("version").alias("period"))
    events_df = union_series(segments_df.select("symbol", "period"), published_df)
    latest_version = F.max(F.max("version")).over(
        Window.partitionBy("symbol").orderBy("period")
    )
    active_versions_df = materialize(
        events_df.groupBy("symbol", "period").agg(latest_version.alias("version")),
        "versions-in-force",
    )
    segments_df = segments_df.join(active_versions_df, ["symbol", "period"])

    scores_df = score(
        _encode_version_in_symbol(segments_df.dropna(subset="version")),
        _encode_version_in_symbol(models_df),
        window_settings,
        checked=True,
    )
    enriched_df = _decode_version_from_symbol(scores_df).join(
        models_df.select(*MODEL_VERSION_KEYS, "model_time", "train_windows"),
        MODEL_VERSION_KEYS,
    )
    return union_series(
        enriched_df.select(
            "symbol",
            "end_ts",
            "model_time",
            "train_windows",
            "scaled_energy",
            "reconstruction_error",
        ),
        get_last_steps(segments_df.filter("version IS NULL"), window_settings).select(
            "symbol", col("ts").alias("end_ts")
        ),
    )


def _count_steps_before(cutoff: Column) -> Column:
    return size(F.filter("times", lambda step_time: step_time < cutoff))


def _cut(
    runs_df: DataFrame,
    start_index: Column,
    end_index: Column,
    window_settings: WindowSettings,
) -> DataFrame:
    """Slice each run to ``[start_index, end_index)``, dropping slices shorter than one window."""
    bounded_df = runs_df.select(
        "*", inline(array(struct(start_index.alias("first"), end_index.alias("end"))))
    )
    slice_length = col("end") - col("first")
    sliced_columns = {
        name: F.slice(name, col("first") + 1, slice_length)
        for name in ("times", *window_settings.features)
    }
    return (
        bounded_df.filter(slice_length >= window_settings.length)
        .withColumns(sliced_columns)
        .drop("first", "end")
    )


def _encode_version_in_symbol(df: DataFrame) -> DataFrame:
    return df.withColumn("symbol", concat_ws(":", "version", "symbol")).drop("version")


def _decode_version_from_symbol(df: DataFrame) -> DataFrame:
    parts = split("symbol", ":", 2)
    return df.withColumns({"version": parts[0].cast("bigint"), "symbol": parts[1]})
