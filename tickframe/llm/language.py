"""Compression-based language identification: predict the language whose PPM model gives the shortest code length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, floor, log2
from pyspark.sql.types import StructType

from tickframe.llm.arrays import slice_text_batches
from tickframe.llm.frames import AliasedFrame
from tickframe.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from tickframe.llm.workers import broadcast_with_code, configure_workers
from tickframe.storage import materialize

UNDETERMINED = "und"
NGRAMS_PER_TASK = 1_000_000
LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, max_grams: int | None = None
    ) -> LanguageModel:
        """Fit the model by counting the byte n-grams of ``text`` per ``lang``, with contexts of up to ``order`` bytes.

        By default the model keeps every count. It is broadcast, and grows with the number of distinct n-grams per
        language. Rows without a language or text are ignored, and duplicate rows count once per occurrence. Empty
        input produces a model with no languages.

        Set ``max_grams`` for a smaller, approximate model. The budget is split equally among languages, and unused
        quota is redistributed. A language that exceeds its quota uses only its most frequent n-grams, at every order.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
        configure_workers(docs.sparkSession)
        aliased = AliasedFrame.of(docs)
        labelled = aliased.rows.select(
            aliased["lang"].cast("string").alias("lang"), aliased["text"].alias("text")
        )
        partial = labelled.dropna().mapInArrow(
            lambda rows: _count_ngrams(rows, order), "lang string, gram long, n long"
        )
        counts = materialize(
            partial.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram-counts"
        )
        model_counts = (
            counts if max_grams is None else _keep_top_ngrams(counts, max_grams)
        ).toArrow()
        trees = {}
        for lang in sorted(model_counts["lang"].unique().to_pylist()):
            lang_counts = model_counts.filter(pc.equal(model_counts["lang"], lang))
            trees[lang] = ContextTree.of(
                lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
            )
        return cls(order, trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language (columns)."""
        ngrams, offsets = extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        nonempty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits[nonempty, column] = np.add.reduceat(
                tree.code_lengths(distinct).take(indices), offsets[nonempty]
            )
        return bits

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``score`` (posterior probability under a uniform prior) and ``bits_per_byte``.

        Prediction reads only the text, in full, using memory proportional to its length. A text that is null or has
        no letters gets ``und`` with score 0 and a null code length, as does every text if the model has no languages.
        Ties go to the language that sorts first. Rows are classified independently, and empty input produces no rows.
        """
        configure_workers(docs.sparkSession)
        aliased = AliasedFrame.of(docs)
        text_col = aliased.private("text")
        model = broadcast_with_code(docs.sparkSession, self)

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, text_col):
                yield pa.record_batch(
                    {
                        **dict(zip(batch.column_names, batch)),
                        **model.value.verdicts(batch[text_col]),
                    }
                )

        prediction_schema = StructType.fromDDL(
            "lang_pred string, score double, bits_per_byte double"
        )
        classified = aliased.rows.mapInArrow(
            classify, StructType([*aliased.rows.schema, *prediction_schema])
        )
        return aliased.release(classified, *prediction_schema.names)

    def verdicts(self, texts: pa.Array) -> dict[str, pa.Array]:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        can_classify = has_letter & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        byte_lengths = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.trees]).take(
                can_classify * (bits.argmin(axis=1) + 1)
            ),
            "score": pa.array(
                can_classify / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "bits_per_byte": pa.array(min_bits / byte_lengths, mask=~can_classify),
        }


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts before the shuffle, flushing above ``NGRAMS_PER_TASK`` entries."""
    counts_by_lang: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, (ngrams, counts) = counts_by_lang.popitem()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.astype(np.int64),
                    "n": counts,
                }
            )

    for batch in slice_text_batches(batches, "text"):
        for lang in batch["lang"].unique().to_pylist():
            lang_ngrams, _ = extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            )
            ngrams, counts = np.unique(lang_ngrams, return_counts=True)
            if lang in counts_by_lang:
                ngrams, inverse = np.unique(
                    np.concatenate([counts_by_lang[lang][0], ngrams]),
                    return_inverse=True,
                )
                counts = np.bincount(
                    inverse, np.concatenate([counts_by_lang[lang][1], counts])
                ).astype(np.int64)
            counts_by_lang[lang] = ngrams, counts
        if sum(len(ngrams) for ngrams, _ in counts_by_lang.values()) > NGRAMS_PER_TASK:
            yield from flush()
    yield from flush()


def _max_ngrams_per_language(sizes: list[int], budget: int) -> int:
    """Return the per-language n-gram quota after redistributing the budget that smaller languages leave unused."""
    for index, size in enumerate(sorted(sizes)):
        quota = budget // (len(sizes) - index)
        if size > quota:
            return quota
        budget -= size
    return max(sizes, default=0)


def _keep_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep at most ``max_grams`` rows. Per-language cutoffs come from a histogram of counts to avoid a large sort."""
    quota = _max_ngrams_per_language(
        [size for _, size in counts.groupBy("lang").count().collect()], max_grams
    )
    bucket = floor(log2("n") * LEVELS_PER_DOUBLING)
    histogram = counts.groupBy("lang", bucket).agg(
        count("*").alias("grams"), F.min("n").alias("n")
    )
    running_total = F.sum("grams").over(Window.partitionBy("lang").orderBy(desc("n")))
    within_quota = histogram.withColumn("as_frequent", running_total).filter(
        col("as_frequent") <= quota
    )
    # Only languages that keep at least one n-gram appear here, so the broadcast has at most ``max_grams`` rows.
    cutoffs = broadcast(within_quota.groupBy("lang").agg(F.min("n").alias("least")))
    return counts.join(cutoffs, "lang").filter("n >= least").drop("least")
