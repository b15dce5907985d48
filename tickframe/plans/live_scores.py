"""Streaming job that computes and publishes anomaly scores from metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from tickframe.columns import SYMBOL_KEYS
from tickframe.model.scoring import score
from tickframe.model.store import ModelStore, check_fit
from tickframe.model.windows import WindowSettings
from tickframe.operators.points import filter_series
from tickframe.sources.messages import PayloadSchema, Field, build_envelope_columns
from tickframe.streaming.run import Sink, StreamJob, StreamRun
from tickframe.streaming.windows import MetricFeed, start_on_runs

PUBLISHED_BODY = PayloadSchema(
    tuple(
        Field(name, name, "double")
        for name in ("scaled_energy", "reconstruction_error")
    )
)


@dataclass
class _LatestModelCache:
    """Cache of the latest model per symbol, reloaded and revalidated only when the store's versions change."""

    spark: SparkSession
    store: ModelStore
    symbols: Sequence[str] | None
    settings: WindowSettings
    versions: list[int] | None = None
    models: DataFrame | None = None

    def current(self) -> DataFrame:
        if (versions := self.store.versions(self.spark)) != self.versions:
            if self.models is not None:
                self.models.unpersist()
            self.models = filter_series(
                self.store.load(self.spark), "symbol", self.symbols
            ).persist()
            check_fit(self.models, self.settings)
            self.versions = versions
        return self.models


def start_live_scores(
    feed: MetricFeed,
    store: ModelStore,
    sink: Sink,
    run: StreamRun,
    settings: WindowSettings = WindowSettings(),
    bootstrap: ModelStore | None = None,
) -> StreamJob:
    """Publish the reconstruction error of every complete extreme-RSI window for each symbol that has a model.

    An empty store is seeded from ``bootstrap``; if none is given, the job fails at startup. Each micro-batch uses the
    latest models and their saved scaling parameters, so retraining takes effect without a restart.
    """
    spark = feed.messages.sparkSession
    store.ensure_models(spark, bootstrap)
    model_cache = _LatestModelCache(spark, store, feed.symbols, settings)
    model_cache.current()

    def build_messages(runs_df: DataFrame) -> DataFrame:
        scores_df = score(runs_df, model_cache.current(), settings, checked=True)
        return scores_df.select(
            *build_envelope_columns(
                SYMBOL_KEYS,
                col("end_ts"),
                to_json(struct("symbol", *PUBLISHED_BODY.columns)),
            )
        )

    return start_on_runs(feed, settings, build_messages, sink, run)
