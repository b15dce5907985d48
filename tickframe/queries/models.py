"""Queries for training data preparation, model training, scoring and threshold calibration."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tickframe.columns import MODEL_FEATURES, SYMBOL_KEYS
from tickframe.model import profile, thresholds, windows
from tickframe.model.recurrent import RecurrentAutoencoder
from tickframe.model.scaling import fit_scaling, scaled_steps
from tickframe.model.scoring import DETAILS, score
from tickframe.model.splits import SPLIT_KEYS, TRAIN, TimeSplit, split_by_ratio
from tickframe.model.store import ModelStore
from tickframe.model.training import fit_models
from tickframe.operators.distributions import compute_histogram, unpivot_metrics
from tickframe.plans import retrain
from tickframe.plans.replay import replay_retraining
from tickframe.queries import inputs
from tickframe.sources.tables import read_query, read_table, table_path
from tickframe.storage import materialize, save, work_folder

TRAINING_SETTINGS = retrain.TrainingSettings(TimeSplit(inputs.NOW))
WINDOW_SETTINGS = TRAINING_SETTINGS.windows


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_history")


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(work_folder(spark, "models"))


def trained_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return a new model store populated with models trained on the metrics archive."""
    store = _create_model_store(spark)
    retrain.publish_models(_history(spark, data_dir), store, TRAINING_SETTINGS)
    return store


def train_eval_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split extreme-RSI rows by time: the last two hours for evaluation and the preceding day for training."""
    split_df = windows.filter_extreme_rsi_rows(
        TRAINING_SETTINGS.split.apply(_history(spark, data_dir)),
        WINDOW_SETTINGS,
        allow_missing=True,
    )
    return split_df.select("symbol", "split", "ts", *MODEL_FEATURES)


def retrain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each symbol has enough extreme-RSI rows for retraining."""
    return retrain.check_data_sufficiency(_history(spark, data_dir), TRAINING_SETTINGS)


def model_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all complete 30-second windows of extreme-RSI rows, with one array per feature."""
    return windows.build_model_windows(_history(spark, data_dir), WINDOW_SETTINGS)


def partial_model_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 30-second windows with at least one extreme-RSI row, for models that accept ragged input."""
    return windows.build_model_windows(
        _history(spark, data_dir), WINDOW_SETTINGS, partial=True
    )


def read_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model windows from a SQL query with a derived feature and a custom event-time column."""
    query = f"""
        SELECT symbol, ts AS observed_at, relative_strength_indicator,
               bb_upper_band_sma - bb_bottom_band_sma AS band_width
        FROM parquet.`{table_path(data_dir, "metric_history")}`"""
    features_df = read_query(spark, query, time_column="observed_at")
    return windows.build_model_windows(
        features_df, replace(WINDOW_SETTINGS, features=("band_width",))
    )


def train_eval_ratio_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split windows deterministically into training and evaluation sets at a 2:1 ratio."""
    return split_by_ratio(
        model_windows(spark, data_dir).select("symbol", "end_ts"), ["symbol", "end_ts"]
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature statistics for each symbol's training and evaluation windows."""
    return profile.feature_statistics(
        _materialize_runs_with_missing(spark, data_dir), WINDOW_SETTINGS
    )


def infer_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the feature schema (type, presence and fixed length) from training windows and save it for validation."""
    lengths_df = profile.feature_lengths(
        _materialize_runs_with_missing(spark, data_dir), WINDOW_SETTINGS
    )
    return save(
        profile.infer_schema(lengths_df, WINDOW_SETTINGS), work_folder(spark, "schema")
    )


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate evaluation windows against the training schema, then save and return the report."""
    lengths_df = profile.feature_lengths(
        _materialize_runs_with_missing(spark, data_dir), WINDOW_SETTINGS
    )
    report_df = profile.validate_examples(
        lengths_df, profile.infer_schema(lengths_df, WINDOW_SETTINGS)
    )
    return save(report_df, work_folder(spark, "validation"))


def _materialize_runs_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        retrain.split_runs(
            _history(spark, data_dir), TRAINING_SETTINGS, allow_missing=True
        ),
        "runs",
    )


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the rows of all windows using the saved mean and standard deviation of the training windows."""
    runs_df = materialize(
        retrain.split_runs(_history(spark, data_dir), TRAINING_SETTINGS), "runs"
    )
    scaling_df = save(
        fit_scaling(runs_df.filter(col("split") == TRAIN), WINDOW_SETTINGS),
        work_folder(spark, "scaling"),
    )
    return scaled_steps(runs_df, scaling_df, WINDOW_SETTINGS).select(
        "symbol", "ts", "split", *MODEL_FEATURES
    )


def last_step_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's histogram at the last window step, showing the distribution the models must learn."""
    runs_df = materialize(
        windows.find_runs(_history(spark, data_dir), WINDOW_SETTINGS), "runs"
    )
    values_df = unpivot_metrics(
        windows.get_last_steps(runs_df, WINDOW_SETTINGS),
        MODEL_FEATURES,
        SYMBOL_KEYS,
        label="feature",
    )
    return compute_histogram(values_df, ["symbol", "feature"]).withColumnRenamed(
        "value_count", "example_count"
    )


def fit_linear_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear model per symbol with training windows, and return each window's reconstruction error."""
    runs_df = materialize(
        retrain.split_runs(_history(spark, data_dir), TRAINING_SETTINGS), "runs"
    )
    store = _create_model_store(spark)
    store.publish(fit_models(runs_df, WINDOW_SETTINGS))
    return score(runs_df, store.load(spark), WINDOW_SETTINGS, SPLIT_KEYS).select(
        "symbol", "end_ts", "split", "reconstruction_error"
    )


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run retraining and return a report of the retrained symbols and their model errors."""
    return retrain.retrain(
        _history(spark, data_dir), _create_model_store(spark), TRAINING_SETTINGS
    ).report


def train_recurrent_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a recurrent autoencoder per symbol, and compare each split's MSE to a mean-prediction baseline."""
    store = _create_model_store(spark)
    settings = replace(TRAINING_SETTINGS, learner=RecurrentAutoencoder())
    runs_df = retrain.publish_models(_history(spark, data_dir), store, settings)
    return (
        score(runs_df, store.load(spark), WINDOW_SETTINGS, SPLIT_KEYS)
        .groupBy(*SPLIT_KEYS)
        .agg(
            count("*").alias("window_count"),
            avg("reconstruction_error").alias("mse"),
            avg("scaled_energy").alias("baseline_mse"),
        )
    )


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all archived windows with the saved models, returning raw, scaled and reconstructed values and errors."""
    runs_df = windows.find_runs(_history(spark, data_dir), WINDOW_SETTINGS)
    scores_df = score(
        runs_df,
        trained_store(spark, data_dir).load(spark),
        WINDOW_SETTINGS,
        details=True,
    )
    return scores_df.select("symbol", "end_ts", *DETAILS, "reconstruction_error")


def model_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out windows and flag anomalies using thresholds calibrated to an anomaly rate below 10 percent."""
    flagged_df = retrain.run_evaluation(
        _history(spark, data_dir), _create_model_store(spark), TRAINING_SETTINGS
    )
    return flagged_df.select(
        "symbol",
        "end_ts",
        *MODEL_FEATURES,
        "reconstruction_error",
        "threshold",
        "anomaly",
    )


def compare_window_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's errors for windows of 5, 10, 30 and 60 steps and identify the best length."""
    model_dir = work_folder(spark, "models")
    return retrain.compare_window_lengths(
        _history(spark, data_dir), model_dir, TRAINING_SETTINGS, [5, 10, 30, 60]
    )


def replay_retraining_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining every two hours, scoring each archived window with the model active at that time."""
    return replay_retraining(
        _history(spark, data_dir), _create_model_store(spark)
    ).scores


def anomaly_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly rate of each symbol's logged errors at every candidate threshold."""
    return thresholds.Calibration().rates(read_table(spark, data_dir, "recon_errors"))


def calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each symbol's threshold so that fewer than 10 percent of its logged errors meet or exceed it."""
    return thresholds.Calibration().thresholds(
        read_table(spark, data_dir, "recon_errors")
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each logged error against both its symbol's calibrated threshold and the default threshold."""
    return thresholds.flag_unreliable_rsi(
        thresholds.flag_anomalies(read_table(spark, data_dir, "recon_errors"))
    )
