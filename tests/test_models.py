"""Test the model queries against a NumPy SVD reference, and the lifecycle of saved models."""

import math
from dataclasses import replace
from datetime import datetime
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, count_if, desc, log1p, size

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import at, create_df, to_sorted_tuples
from tickframe.columns import MODEL_FEATURES, RSI
from tickframe.functions.times import DAY, HOUR, SECOND
from tickframe.model import bundles
from tickframe.model.linear import LinearAutoencoder
from tickframe.model.splits import MinRowCounts, TimeSplit, split_by_ratio
from tickframe.model.windows import WindowSettings, find_runs, build_model_windows
from tickframe.plans import retrain
from tickframe.plans.replay import Schedule, replay_retraining
from tickframe.queries import inputs_sql, models, models_sql, streams, streams_sql

SPLITS = {
    "train": (datetime(2024, 3, 3, 22), datetime(2024, 3, 4, 22)),
    "eval": (datetime(2024, 3, 4, 22), datetime(2024, 3, 5)),
}
ROW_FILTER_SQL = f"{inputs_sql.EXTREME_RSI} AND {inputs_sql.FINITE_FEATURES}"


@cache
def plain_windows(data_dir, length=30, source="metric_history"):
    """Return ``(symbol, end time, split, values)`` for every window, using a brute-force scan of each second."""
    query = f"SELECT symbol, make_timestamp(epoch_us(ts)), {inputs_sql.FEATURE_COLUMNS} FROM {source} WHERE {ROW_FILTER_SQL}"
    rows_by_second = {}
    for symbol, ts, *values in map(dict.values, run_sql(data_dir, query).to_pylist()):
        rows_by_second.setdefault((symbol, ts.replace(microsecond=0)), []).append(
            (ts, values)
        )
    windows = []
    for symbol, end_second in rows_by_second:
        steps = [
            rows_by_second.get((symbol, end_second - lag * SECOND), [])
            for lag in reversed(range(length))
        ]
        if all(len(step) == 1 for step in steps):
            times, values = zip(*(step[0] for step in steps))
            split = next(
                (
                    name
                    for name, (start, end) in SPLITS.items()
                    if start <= times[0] and times[-1] < end
                ),
                None,
            )
            windows.append((symbol, times[-1], split, np.array(values)))
    return windows


class ReferenceModel:
    def __init__(self, windows):
        steps = np.concatenate(windows).astype(np.longdouble)
        is_constant = np.ptp(steps, axis=0) == 0
        self.means = np.where(is_constant, steps[0], steps.mean(axis=0))
        self.scales = np.where(is_constant, 1, steps.std(axis=0))
        vectors = np.array([self.scaled(window) for window in windows])
        self.centre = vectors.mean(axis=0)
        _, singular_values, components = np.linalg.svd(
            vectors - self.centre, full_matrices=False
        )
        self.directions = components[singular_values**2 / len(vectors) >= 1e-9][:16]

    def scaled(self, window):
        return ((window - self.means) / self.scales).ravel().astype(float)

    def rebuilt(self, window):
        return self.centre + self.directions.T @ (
            self.directions @ (self.scaled(window) - self.centre)
        )

    def error(self, window):
        return float(np.square(self.scaled(window) - self.rebuilt(window)).sum())


@cache
def plain_models(data_dir, length=30, gated=True):
    eligible_symbols = {
        row["symbol"]
        for row in run_sql(data_dir, models_sql.DATA_SUFFICIENCY).to_pylist()
        if row["passes"] or not gated
    }
    train_windows = {}
    for symbol, _, split, values in plain_windows(data_dir, length):
        if split == "train" and symbol in eligible_symbols:
            train_windows.setdefault(symbol, []).append(values)
    return {
        symbol: ReferenceModel(windows) for symbol, windows in train_windows.items()
    }


def reference_model_quality(data_dir, length=30):
    """Return each symbol's window counts and mean reconstruction errors for the train and eval splits."""
    quality = {}
    for symbol, model in plain_models(data_dir, length).items():
        symbol_windows = [
            window for window in plain_windows(data_dir, length) if window[0] == symbol
        ]
        errors = [
            [
                model.error(values)
                for _, _, split, values in symbol_windows
                if split == name
            ]
            for name in SPLITS
        ]
        quality[symbol] = (
            *map(len, errors),
            *(
                np.mean(split_errors) if split_errors else None
                for split_errors in errors
            ),
        )
    return quality


def assert_rows(result_df, expected_rows):
    actual = result_df.toArrow()
    assert expected_rows
    expected = pa.Table.from_pylist(
        [dict(zip(actual.column_names, row)) for row in expected_rows], actual.schema
    )
    assert_same_rows(actual, expected, 1e-6)


def test_linear_fit_matches_svd_reference(spark, data_dir, monkeypatch):
    monkeypatch.setattr(bundles, "STEPS_PER_BUNDLE", 128)
    reference_models = plain_models(data_dir, gated=False)
    expected = [
        (symbol, end, split, reference_models[symbol].error(values))
        for symbol, end, split, values in plain_windows(data_dir)
        if split and symbol in reference_models
    ]
    assert_rows(models.fit_linear_reconstruction(spark, data_dir), expected)


def test_retraining_report_matches_reference(spark, data_dir):
    quality = reference_model_quality(data_dir)
    expected = [
        (
            symbol,
            train_rows,
            eval_rows,
            symbol in quality,
            *quality.get(symbol, [None] * 4),
        )
        for symbol, train_rows, eval_rows, _ in map(
            dict.values, run_sql(data_dir, models_sql.DATA_SUFFICIENCY).to_pylist()
        )
    ]
    assert_rows(models.retrain_model(spark, data_dir), expected)


def test_batch_scores_include_raw_scaled_and_reconstructed_values(spark, data_dir):
    expected = [
        (
            symbol,
            end,
            values.ravel(),
            model.scaled(values),
            model.rebuilt(values),
            model.error(values),
        )
        for symbol, end, _, values in plain_windows(data_dir)
        if (model := plain_models(data_dir).get(symbol))
    ]
    assert_rows(models.score_windows(spark, data_dir), expected)


def test_window_length_comparison_fits_one_model_per_length(spark, data_dir):
    trials = [
        (symbol, length, *quality, quality[-1] and quality[-1] / (4 * length))
        for length in (5, 10, 30, 60)
        for symbol, quality in reference_model_quality(data_dir, length).items()
    ]

    def is_best(trial):
        candidates = [
            other for other in trials if other[0] == trial[0] and other[-1] is not None
        ]
        return trial is min(
            candidates, key=lambda candidate: candidate[-1], default=None
        )

    assert_rows(
        models.compare_window_lengths(spark, data_dir),
        [(*trial, is_best(trial)) for trial in trials],
    )


def test_replay_matches_individual_retraining_runs(spark, data_dir, awkward_dir):
    query = f"SELECT symbol, make_timestamp(epoch_us(ts)), {inputs_sql.EXTREME_RSI} FROM metric_history"
    rows = [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    boundaries = {
        ts.replace(hour=ts.hour // 2 * 2, minute=0, second=0, microsecond=0)
        for _, ts, _ in rows
    }
    expected = []
    for symbol in {row[0] for row in rows}:
        extreme_rsi_times = [
            ts for name, ts, is_extreme in rows if name == symbol and is_extreme
        ]
        symbol_windows, versions = [
            (end, values)
            for name, end, _, values in plain_windows(data_dir)
            if name == symbol
        ], {}
        for boundary in boundaries - {max(boundaries)}:
            train_rows = sum(
                boundary - DAY <= ts < boundary for ts in extreme_rsi_times
            )
            eval_rows = sum(
                boundary <= ts < boundary + 2 * HOUR for ts in extreme_rsi_times
            )
            train_windows = [
                values
                for end, values in symbol_windows
                if boundary - DAY + 29 * SECOND <= end < boundary
            ]
            if train_rows >= 500 and eval_rows >= 100 and train_windows:
                versions[boundary + 2 * HOUR] = len(train_windows), ReferenceModel(
                    train_windows
                )
        for end, values in symbol_windows:
            score_fields = (None,) * 4
            if latest_version := max(
                (trained_at for trained_at in versions if trained_at <= end),
                default=None,
            ):
                train_size, model = versions[latest_version]
                score_fields = (
                    latest_version,
                    train_size,
                    *np.log1p(
                        [np.square(model.scaled(values)).sum(), model.error(values)]
                    ),
                )
            expected.append((symbol, end, *score_fields))
    log_columns = {
        name: log1p(name) for name in ("scaled_energy", "reconstruction_error")
    }
    assert data_dir == awkward_dir or any(row[2] for row in expected)
    assert_rows(
        models.replay_retraining_schedule(spark, data_dir).withColumns(log_columns),
        expected,
    )


def test_evaluation_run_flags_under_ten_percent_of_windows(spark, data_dir):
    expected = []
    for symbol, model in plain_models(data_dir).items():
        symbol_windows = [
            window for window in plain_windows(data_dir) if window[0] == symbol
        ]
        eval_windows = [
            (end, values) for _, end, split, values in symbol_windows if split == "eval"
        ]
        errors = np.array([model.error(values) for _, values in eval_windows])
        valid_thresholds = (
            t
            for t in range(0, 500, 2)
            if 2000 * (errors >= t).sum() < 199 * len(errors)
        )
        threshold = next(valid_thresholds, 498)
        expected += [
            (symbol, end, *values[-1], error, threshold, int(error >= threshold))
            for (end, values), error in zip(eval_windows, errors)
        ]
    assert_rows(models.model_evaluation_run(spark, data_dir), expected)


def test_live_scores_match_batch_model(spark, data_dir):
    on_time_sql = f"(SELECT *, make_timestamp(us) AS ts FROM ({inputs_sql.DECODED_METRICS}) WHERE published - us <= 1e7)"
    expected = [
        (symbol, end, np.square(model.scaled(values)).sum(), model.error(values))
        for symbol, end, _, values in plain_windows(data_dir, source=on_time_sql)
        if (model := plain_models(data_dir).get(symbol))
    ]
    assert_rows(streams.live_anomaly_scores(spark, data_dir), expected)


def test_ticks_to_alerts_end_to_end(spark, data_dir):
    live_sql = f"(SELECT * REPLACE (round({RSI}, 6) AS {RSI}) FROM ({streams_sql.LIVE_METRICS}))"
    errors = {
        (symbol, end): model.error(values)
        for symbol, end, _, values in plain_windows(data_dir, source=live_sql)
        if (model := plain_models(data_dir).get(symbol))
    }
    expected = []
    for symbol, ts, rsi in map(
        dict.values,
        run_sql(data_dir, f"SELECT symbol, ts, {RSI} FROM {live_sql}").to_pylist(),
    ):
        error = errors.get((symbol, ts))
        score_fields = (
            (False, None, None)
            if error is None
            else (True, math.log1p(error), int(error > 72))
        )
        expected.append((symbol, ts, rsi, int(rsi > 70), int(rsi < 30), *score_fields))
    assert errors
    # Ticks far from the training data give errors in the millions, so they are compared on a logarithmic scale.
    alerts = streams.ticks_to_alerts(spark, data_dir)
    assert_rows(
        alerts.withColumn("reconstruction_error", log1p("reconstruction_error")),
        expected,
    )


def test_ratio_split_is_two_to_one(spark, data_dir):
    split_df = models.train_eval_ratio_split(spark, data_dir)
    assert_rows(
        split_df.drop("split"), [window[:2] for window in plain_windows(data_dir)]
    )
    for _, total, train_count in (
        split_df.rollup("symbol")
        .agg(count("*"), count_if(col("split") == "train"))
        .collect()
    ):
        assert abs(train_count - 2 * total / 3) <= 1 + 2.5 * math.sqrt(total)


def test_ratio_split_is_stable_when_rows_are_added_and_reordered(spark):
    original_df = spark.range(100)
    extended_df = spark.range(300).orderBy(desc("id"))
    assert_same_rows(
        split_by_ratio(extended_df, ["id"]).filter("id < 100"),
        split_by_ratio(original_df, ["id"]),
    )


def test_recurrent_models_beat_mean_baseline_on_sample_data(spark, sample_dir):
    report = models.train_recurrent_autoencoder(spark, sample_dir).collect()
    assert {row.symbol for row in report} == set(plain_models(sample_dir))
    assert all(
        row.mse < max(0.6 * row.baseline_mse, 0.1)
        for row in report
        if row.split == "train"
    )
    assert all(
        row.mse < max(row.baseline_mse, 0.1) for row in report if row.split == "eval"
    )
    linear_errors = {
        symbol: quality[2]
        for symbol, quality in reference_model_quality(sample_dir).items()
    }
    assert all(
        row.mse < 3 * linear_errors[row.symbol] + 0.1
        for row in report
        if row.split == "train"
    )


WAVE_WINDOW_SETTINGS = WindowSettings(length=8, features=("sine", "cosine"))
SPLIT = TimeSplit(at(600), train_period=500 * SECOND, eval_period=100 * SECOND)
SMALL_TRAINING_SETTINGS = retrain.TrainingSettings(
    SPLIT,
    WAVE_WINDOW_SETTINGS,
    gate=MinRowCounts(200, 50),
    learner=LinearAutoencoder(2),
)
SPIKE_SECOND = 560


def create_waves_df(spark, symbols="AB", seconds=range(600)):
    """Create sine and cosine features with one spike in the evaluation period. Every 97th second has a neutral RSI."""
    rows = [
        (
            symbol,
            at(t),
            90.0 if t % 97 else 50.0,
            math.sin(t / 5) + 4 * (t == SPIKE_SECOND),
            math.cos(t / 5),
        )
        for symbol in symbols
        for t in seconds
    ]
    return create_df(
        spark,
        rows,
        f"symbol string, ts timestamp, {RSI} double, sine double, cosine double",
    )


def test_partial_windows_are_included_when_enabled(spark):
    windows_df = build_model_windows(
        create_waves_df(spark, "A", [1, 2]),
        replace(WAVE_WINDOW_SETTINGS, length=3),
        partial=True,
    )
    sizes_df = windows_df.withColumn("size", size("sine"))
    assert to_sorted_tuples(sizes_df, "span_end", "end_ts", "size") == [
        (2, 1, 1),
        (3, 2, 2),
        (4, 2, 2),
        (5, 2, 1),
    ]


def test_unknown_feature_is_rejected(spark):
    with pytest.raises(ValueError, match=MODEL_FEATURES[0]):
        build_model_windows(create_waves_df(spark))
