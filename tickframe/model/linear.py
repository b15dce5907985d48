"""Per-symbol linear autoencoder (PCA), defined by the mean and top principal components of the symbol's windows.

PCA minimises training reconstruction error among linear maps with the same latent size (Baldi and Hornik, 1989).
It is fitted in one pass: scatter matrices are computed per bundle, merged per symbol and eigendecomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickframe.model.bundles import (
    bundle_by_time,
    make_single_row_batch,
    extract_windows,
    records,
    standardise,
    with_parameters,
)
from tickframe.model.windows import WindowSettings

MODEL_KIND = "linear"
MIN_VARIANCE = 1e-9


@dataclass(frozen=True)
class LinearAutoencoder:
    code_size: int = 16

    def fit(
        self, runs: DataFrame, scaling: DataFrame, settings: WindowSettings
    ) -> DataFrame:
        bundles = with_parameters(bundle_by_time(runs, settings), scaling)
        length = settings.length
        code_size = self.code_size

        def compute_partial_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record in records(batches):
                windows = standardise(extract_windows(record, length)[0], record)
                vectors = windows.reshape(len(windows), -1)
                mean = vectors.mean(axis=0)
                centred = vectors - mean
                scatter = (centred.T @ centred).ravel()
                yield make_single_row_batch(
                    symbol=record["symbol"],
                    size=len(vectors),
                    centre=mean,
                    scatter=scatter,
                )

        def fit_pca(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            mean, covariance = _merge_moments(records(batches))
            eigenvalues, eigenvectors = np.linalg.eigh(covariance)
            components = eigenvectors[:, eigenvalues >= MIN_VARIANCE].T[::-1][
                :code_size
            ]
            yield make_single_row_batch(
                symbol=key[0].as_py(),
                layers=[len(components)],
                weights=np.vstack([mean, components]).ravel(),
            )

        partial_moments = bundles.mapInArrow(
            compute_partial_moments,
            "symbol string, size long, centre array<double>, scatter array<double>",
        )
        models = partial_moments.groupBy("symbol").applyInArrow(
            fit_pca, "symbol string, layers array<long>, weights array<double>"
        )
        return models.withColumn("kind", lit(MODEL_KIND))


def _merge_moments(partial_moments: Iterator[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally merge partial moments into a mean and covariance (Chan, Golub and LeVeque, 1979)."""
    count, mean, scatter = 0, 0.0, 0.0
    for partial in partial_moments:
        delta = partial["centre"] - mean
        weight = partial["size"] / (count + partial["size"])
        scatter = (
            scatter
            + partial["scatter"].reshape(len(delta), -1)
            + np.outer(delta, delta) * count * weight
        )
        mean = mean + delta * weight
        count = count + partial["size"]
    return mean, scatter / count


def reconstruct(model: dict, windows: np.ndarray) -> np.ndarray:
    """Project scaled windows onto the model's subspace."""
    vectors = windows.reshape(len(windows), -1)
    weights = model["weights"].reshape(-1, vectors.shape[1])
    mean, components = weights[0], weights[1:]
    return (mean + (vectors - mean) @ components.T @ components).reshape(windows.shape)
