"""Environment settings and broadcast helpers for the Python workers that run this package's array code."""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Array operations allocate and free megabytes at every step. By default the allocators release that memory to the
# OS each time, and on virtual machines reallocating it costs more than the computation itself.
WORKER_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(128 << 20),
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "TOKENIZERS_PARALLELISM": "false",
}


def configure_workers(spark: SparkSession) -> None:
    """Apply ``WORKER_ENV`` to workers started after this call. Values in ``spark.executorEnv`` take precedence."""
    for name, value in WORKER_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so workers don't need the package installed."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _Pickled:
    """Unpickles to the wrapped object. Needed because broadcasts use plain pickle, which stores classes by reference."""

    payload: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)
