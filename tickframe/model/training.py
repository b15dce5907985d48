"""Per-symbol model training."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickframe.model.linear import LinearAutoencoder
from tickframe.model.scaling import fit_scaling
from tickframe.model.splits import TRAIN
from tickframe.model.windows import WindowSettings
from tickframe.storage import materialize


class Learner(Protocol):
    def fit(
        self, runs: DataFrame, scaling: DataFrame, settings: WindowSettings
    ) -> DataFrame:
        """Return one ``symbol, kind, layers, weights`` row for each symbol in ``runs``."""


def fit_models(
    runs: DataFrame, settings: WindowSettings, learner: Learner = LinearAutoencoder()
) -> DataFrame:
    """Fit scaling parameters and model weights for each symbol, using only runs whose ``split`` is ``train``."""
    train_runs = runs.filter(col("split") == TRAIN)
    scaling = materialize(fit_scaling(train_runs, settings), "scaling")
    weights = learner.fit(train_runs, scaling.drop("features"), settings)
    return weights.join(scaling, "symbol").withColumn(
        "window_length", lit(settings.length)
    )
