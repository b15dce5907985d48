"""Retrain each symbol's reconstruction model on historical metrics and publish a new version."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tickframe.columns import SYMBOL_KEYS
from tickframe.functions.times import as_utc
from tickframe.model import profile
from tickframe.model.linear import LinearAutoencoder
from tickframe.model.scoring import evaluate, score
from tickframe.model.splits import SPLIT_KEYS, EVAL, MinRowCounts, TimeSplit
from tickframe.model.store import ModelStore
from tickframe.model.thresholds import Calibration, flag_anomalies
from tickframe.model.training import Learner, fit_models
from tickframe.model.windows import WindowSettings, find_runs, runs_to_windows
from tickframe.operators.lookup import Lookup
from tickframe.operators.points import filter_series, union_series
from tickframe.session import run_concurrently
from tickframe.storage import materialize, save, scratch


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for model training. ``symbols=None`` trains every symbol that meets the minimum row counts."""

    split: TimeSplit
    windows: WindowSettings = WindowSettings()
    symbols: Sequence[str] | None = None
    gate: MinRowCounts = MinRowCounts()
    learner: Learner = LinearAutoencoder()


@dataclass(frozen=True)
class RetrainingResult:
    """Results of a retraining run.

    ``report`` has one row per symbol and is saved under ``folder``, along with the examples and their data profile.
    """

    version: int
    folder: str
    report: DataFrame


def check_data_sufficiency(history: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Return each selected symbol's row counts and whether they meet the minimums."""
    selected_df = filter_series(history, "symbol", settings.symbols)
    return settings.gate.for_all_symbols(
        _count_recent_rows(history, settings), selected_df
    )


def _count_recent_rows(history: DataFrame, settings: TrainingSettings) -> DataFrame:
    selected_df = filter_series(history, "symbol", settings.symbols)
    return settings.gate.check(selected_df, settings.split, settings.windows.bounds)


def split_runs(
    history: DataFrame, settings: TrainingSettings, allow_missing: bool = False
) -> DataFrame:
    """Return the windows that fall entirely within the training or evaluation period, grouped into runs."""
    split_df = settings.split.apply(filter_series(history, "symbol", settings.symbols))
    return find_runs(split_df, settings.windows, SPLIT_KEYS, allow_missing)


def _materialize_eligible_runs(
    history: DataFrame, row_counts_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Materialize ``split_runs`` for symbols with enough rows, since training makes several passes over them."""
    eligible_symbols = Lookup.of(row_counts_df.filter("passes").select("symbol"))
    return materialize(
        eligible_symbols.attach(
            split_runs(history, settings), SYMBOL_KEYS, "left_semi"
        ),
        "runs",
    )


def publish_models(
    history: DataFrame, store: ModelStore, settings: TrainingSettings
) -> DataFrame:
    """Fit and publish a new model version without a report. Return its training and evaluation data as runs."""
    runs_df = _materialize_eligible_runs(
        history, _count_recent_rows(history, settings), settings
    )
    with scratch(history.sparkSession):
        store.publish(fit_models(runs_df, settings.windows, settings.learner))
    return runs_df


def retrain(
    history: DataFrame, store: ModelStore, settings: TrainingSettings
) -> RetrainingResult:
    """Publish a new model version and save the examples, their profile and an evaluation of the reloaded models.

    Symbols with too few rows or no training window are skipped and keep their previous model. Validation failures
    are reported but don't fail the job.
    """
    spark = history.sparkSession
    window_settings = settings.windows
    output_dir = f"{store.path}/runs/{as_utc(settings.split.now):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    with scratch(spark):
        row_counts_df = materialize(_count_recent_rows(history, settings), "gate")
        runs_df = _materialize_eligible_runs(history, row_counts_df, settings)
        version, _, _ = run_concurrently(
            spark,
            lambda: store.publish(
                fit_models(runs_df, window_settings, settings.learner)
            ),
            lambda: runs_to_windows(runs_df, window_settings, SPLIT_KEYS)
            .write.partitionBy("split")
            .parquet(f"{output_dir}/examples"),
            lambda: _write_profile(history, settings, output_dir),
        )
        evaluation_df = evaluate(
            score(
                runs_df,
                store.load(spark).filter(col("version") == version),
                window_settings,
                SPLIT_KEYS,
            )
        )
        report_df = (
            settings.gate.for_all_symbols(
                row_counts_df, filter_series(history, "symbol", settings.symbols)
            )
            .join(evaluation_df, "symbol", "left")
            .withColumn("trained", col("train_mse").isNotNull())
            .select(
                "symbol",
                "train_rows",
                "eval_rows",
                "trained",
                *evaluation_df.columns[1:],
            )
        )
        return RetrainingResult(
            version, output_dir, save(report_df, f"{output_dir}/report")
        )


def _write_profile(
    history: DataFrame, settings: TrainingSettings, output_dir: str
) -> None:
    """Profile the windows before rows with missing features are dropped, so validation can detect them."""
    runs_df = materialize(split_runs(history, settings, allow_missing=True), "runs")
    profile.feature_statistics(runs_df, settings.windows).write.parquet(
        f"{output_dir}/statistics"
    )
    lengths_df = profile.feature_lengths(runs_df, settings.windows)
    schema_df = save(
        profile.infer_schema(lengths_df, settings.windows), f"{output_dir}/schema"
    )
    profile.validate_examples(lengths_df, schema_df).write.parquet(
        f"{output_dir}/validation"
    )


def run_evaluation(
    history: DataFrame,
    store: ModelStore,
    settings: TrainingSettings,
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Train, score the held-out windows with the reloaded models, and flag anomalies using calibrated thresholds."""
    holdout_df = publish_models(history, store, settings).filter(col("split") == EVAL)
    scores_df = materialize(
        score(holdout_df, store.load(history.sparkSession), settings.windows), "scores"
    )
    return flag_anomalies(scores_df, calibration)


def compare_window_lengths(
    history: DataFrame,
    output_dir: str,
    settings: TrainingSettings,
    lengths: Sequence[int],
) -> DataFrame:
    """Train once per window length and flag the length with the lowest evaluation MSE per value for each symbol.

    Models are published under ``output_dir/length=N``.
    """
    spark = history.sparkSession

    def run_trial(length: int) -> DataFrame:
        window_settings = replace(settings.windows, length=length)
        store = ModelStore(f"{output_dir}/length={length}")
        runs_df = publish_models(
            history, store, replace(settings, windows=window_settings)
        )
        return score(
            runs_df, store.load(spark), window_settings, SPLIT_KEYS
        ).withColumn("window_length", lit(length))

    trial_scores = run_concurrently(
        spark, *(partial(run_trial, length) for length in lengths)
    )
    evaluation_df = evaluate(union_series(*trial_scores), ["symbol", "window_length"])
    mse_per_value = col("eval_mse") / (
        len(settings.windows.features) * col("window_length")
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        mse_per_value.asc_nulls_last(), "window_length"
    )
    is_best = (row_number().over(rank_window) == 1) & mse_per_value.isNotNull()
    return evaluation_df.withColumns(
        {"eval_mse_per_value": mse_per_value, "is_best": is_best}
    )
