"""Mix sources to target weights using systematic sampling.

Within a source, each document gets an interval on the cumulative sum of expected copies. The intervals are shifted
by a single random offset, and a document is sampled once per integer in its interval. Its copy count is therefore
its expected value rounded down or up. Because documents are ordered by size, the sampled word count differs from
the source's target by at most about one document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
)

from tickframe.llm.frames import AliasedFrame, with_columns_evaluated_once, word_count
from tickframe.llm.prefix_sums import hash_range_bucket, with_prefix_sum
from tickframe.storage import materialize

# Expected copies are summed as fixed-point integers, so results do not depend on summation order.
FIXED_POINT_SCALE = 10**12
SIZE_CLASSES_PER_DOUBLING = 32
MAX_SOURCES = 100_000


@dataclass(frozen=True)
class MixtureSettings:
    """Source weights and sampling limits.

    A budget of ``total_share`` times the corpus word count is split across sources by weight. Each source is capped
    at ``max_epochs`` times its own word count.

    ``weights`` maps sources to weights; missing sources default to 0. It can also be a callable that takes all
    sources, sorted by code point with nulls last, and returns such a mapping.
    """

    weights: (
        Mapping[str | None, float]
        | Callable[[Sequence[str | None]], Mapping[str | None, float]]
    )
    total_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return the target word count per source, redistributing any shortfall to the other sources by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = self.weights(sources) if callable(self.weights) else self.weights
        if min(self.total_share, self.max_epochs, *raw_weights.values()) < 0:
            raise ValueError("weights, total_share and max_epochs must not be negative")
        weights = {
            source: Fraction(raw_weights[source])
            for source in sources
            if raw_weights.get(source)
        }
        remaining_words = Fraction(self.total_share) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sources, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                remaining_words * weights[source] / remaining_weight,
                Fraction(self.max_epochs) * sizes[source],
            )
            remaining_words -= targets[source]
            remaining_weight -= weights[source]
        return targets


def plan_mix(docs: DataFrame, settings: MixtureSettings) -> DataFrame:
    """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and its sampled ``copies``.

    The result is deterministic for a given input and seed, regardless of row order or partitioning. Null is treated
    as its own source. Null and empty texts have size 0 but are still sampled; a source with no words gets no copies.
    Duplicate rows and rows with a null id count as separate documents. Empty input returns no rows.
    Raises ``ValueError`` for more than ``MAX_SOURCES`` sources, because the per-source targets are broadcast.
    """
    aliased = AliasedFrame.of(docs)
    df = with_columns_evaluated_once(
        aliased.identified(), size=word_count(aliased["text"])
    ).withColumns(
        {
            "source": aliased["source"].cast("string"),
            "size_class": coalesce(
                floor(log2(col("size") + 1) * SIZE_CLASSES_PER_DOUBLING), lit(0)
            ),
            "draw": xxhash64("doc_rank", "text_hash", lit(settings.seed)),
        }
    )
    df = df.withColumn("stripe", hash_range_bucket(col("draw"), docs.count()))
    bucket_cols = ["size_class", "stripe"]
    bucket_stats = df.groupBy("source", *bucket_cols).agg(
        count("*").alias("documents"), F.sum("size").alias("words")
    )
    bucket_stats = materialize(bucket_stats, "mix-census")
    rates = broadcast(_compute_sampling_rates(bucket_stats, settings))

    def join_rates(table: DataFrame) -> DataFrame:
        return table.join(rates, col("source").eqNullSafe(col("rated_source")))

    expected_copies = col("rate").cast("decimal(19, 0)")
    totals = join_rates(bucket_stats).select(
        "source_number",
        *bucket_cols,
        (expected_copies * col("documents")).alias("total"),
    )
    cumulative_df = with_prefix_sum(
        join_rates(df),
        totals,
        "source_number",
        bucket_cols,
        ["draw", "doc_rank"],
        expected_copies,
    )
    start = col("before") + pmod(
        xxhash64("source", lit(settings.seed)), lit(FIXED_POINT_SCALE)
    )
    copies = _count_full_copies(start + expected_copies) - _count_full_copies(start)
    return aliased.release(
        cumulative_df, "size", "source_size", "target", copies=copies
    )


def mix_sources(docs: DataFrame, settings: MixtureSettings) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged once per copy assigned by ``plan_mix``."""
    aliased = AliasedFrame.of(docs)
    plan = plan_mix(
        aliased.rows.withColumns(
            {name: aliased[name] for name in ("doc_id", "text", "source")}
        ),
        settings,
    )
    return aliased.release(
        plan.select("*", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _count_full_copies(position: Column) -> Column:
    return call_function("div", position, lit(FIXED_POINT_SCALE))


def _compute_sampling_rates(
    bucket_stats: DataFrame, settings: MixtureSettings
) -> DataFrame:
    sizes = dict(
        bucket_stats.groupBy("source").agg(F.sum("words")).take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    targets = settings.targets(sizes)
    rates = [
        round(FIXED_POINT_SCALE * target / max(sizes[source], 1))
        for source, target in targets.items()
    ]
    columns = {
        "rated_source": pa.array(list(targets), pa.string()),
        "source_number": pa.array(range(len(targets)), pa.int32()),
        "source_size": pa.array([sizes[source] for source in targets], pa.int64()),
        "target": pa.array(map(float, targets.values()), pa.float64()),
        "rate": pa.array(rates, pa.int64()),
    }
    return bucket_stats.sparkSession.createDataFrame(pa.table(columns))
