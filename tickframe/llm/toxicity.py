"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier uses bag-of-words features and the predicted probabilities of the preceding categories. Training
uses out-of-fold predictions for those probabilities, so their errors match those seen at inference time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from tickframe.llm.arrays import (
    sizes_to_offsets,
    lookup_sorted,
    from_binary,
    offsets_to_segment_ids,
    slice_text_batches,
    to_binary,
)
from tickframe.llm.frames import AliasedFrame
from tickframe.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tickframe.llm.words import TokenizedTexts, fingerprints
from tickframe.llm.workers import configure_workers
from tickframe.storage import materialize

TERM_BITS = 32
STEM_LETTERS = 6
PUNCTUATION = string.punctuation + "¡«»¿‘’“”„…"


@dataclass(frozen=True)
class ChainTrainingSettings:
    """Settings for fitting the chain on the driver, on at most ``max_rows`` labelled rows and ``max_terms`` terms.

    Each distinct word in a row counts as one term. Each classifier keeps the ``vocabulary`` most discriminative
    words whose G statistic is at least ``evidence``; 10.83 corresponds to the 0.1% significance level.
    """

    max_rows: int = 20_000
    max_terms: int = 4_000_000
    folds: int = 5
    vocabulary: int = 4096
    evidence: float = 10.83
    penalty: float = 1.0

    def __post_init__(self) -> None:
        if (
            self.folds < 2
            or min(self.max_rows, self.max_terms, self.vocabulary, self.penalty) <= 0
        ):
            raise ValueError(
                "the bounds and the penalty must be positive, with two folds or more"
            )


@dataclass(frozen=True)
class BagsOfWords:
    """Hashed term frequencies. Text ``i`` has ``terms[bounds[i]:bounds[i + 1]]``, with frequencies in ``counts``."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> BagsOfWords:
        """Count three terms per word: its lowercase form with punctuation trimmed, its prefix and its word shape."""
        words = TokenizedTexts.of(texts)
        dict_encoded = words.values.dictionary_encode()
        terms = np.stack(
            [
                fingerprints(form)[:, 0].astype(np.uint32)
                for form in _extract_word_forms(dict_encoded.dictionary)
            ],
            axis=1,
        )
        keys = offsets_to_segment_ids(words.bounds)[:, None] << TERM_BITS | terms.take(
            dict_encoded.indices.to_numpy(), axis=0
        )
        keys, counts = np.unique(keys, return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << TERM_BITS)
        return cls(keys.astype(np.uint32), counts.astype(np.uint32), bounds)


@dataclass(frozen=True)
class Classifier:
    """One binary classifier in the chain. ``weights`` cover the terms, preceding categories, length and intercept."""

    vocabulary: np.ndarray
    salience: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        bags: BagsOfWords,
        previous_probs: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
        settings: ChainTrainingSettings,
    ) -> Classifier:
        vocabulary, salience = _select_discriminative_words(
            bags, labels, train_mask, settings
        )
        weights = fit_logistic(
            _build_features(bags, previous_probs, vocabulary, salience),
            labels,
            train_mask,
            settings.penalty,
        )
        return cls(vocabulary, salience, weights)

    def probabilities(
        self, bags: BagsOfWords, previous_probs: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            _build_features(bags, previous_probs, self.vocabulary, self.salience).times(
                self.weights
            )
        )


@dataclass(frozen=True)
class ClassifierChain:
    links: dict[str, Classifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        settings: ChainTrainingSettings = ChainTrainingSettings(),
    ) -> ClassifierChain:
        """Fit one classifier per category, in order, from the 0/1 columns in ``labels``, joined on ``doc_id``.

        A null label excludes the row for that category only, and conflicting labels resolve to positive. Rows with
        a null id or no words are ignored. Identical texts are deduplicated to prevent leakage across folds.
        A category with no labels predicts probability 0.5 and flags nothing.
        """
        configure_workers(docs.sparkSession)
        sample = _sample_labelled_rows(docs, labels, categories, settings)
        terms, bounds = from_binary(sample["terms"], "<u4")
        bags = BagsOfWords(terms, from_binary(sample["counts"], "<u4")[0], bounds)
        fold_ids = sample["draw"].to_numpy() % settings.folds
        classifiers = {}
        previous_probs = np.zeros((len(sample), 0))
        for index, category in enumerate(categories):
            raw_labels = sample[f"label_{index}"].fill_null(-1).to_numpy()
            targets = raw_labels > 0
            is_labelled = raw_labels >= 0
            classifiers[category] = Classifier.fit(
                bags, previous_probs, targets, is_labelled, settings
            )
            if index + 1 < len(categories):
                previous_probs = np.column_stack(
                    [
                        previous_probs,
                        predict_out_of_fold(
                            bags,
                            previous_probs,
                            targets,
                            is_labelled,
                            fold_ids,
                            settings,
                        ),
                    ]
                )
        return cls(classifiers)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        bags = BagsOfWords.of(texts)
        probs = np.zeros((len(texts), 0))
        for classifier in self.links.values():
            probs = np.column_stack([probs, classifier.probabilities(bags, probs)])
        return probs * (np.diff(bags.bounds) > 0)[:, None]

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """For each category, add ``<category>_score`` and a ``<category>`` flag for scores above ``threshold``.

        Each text is scored whole and independently, without a shuffle, so ids may be null or duplicated. Null and
        blank texts score 0. Empty input returns no rows.
        """
        configure_workers(docs.sparkSession)
        aliased = AliasedFrame.of(docs)
        text_col = aliased.private("text")
        score_cols = [f"score_{index}" for index in range(len(self.links))]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, text_col):
                yield pa.record_batch(
                    [*batch, *self.probabilities(batch[text_col]).T],
                    [*batch.column_names, *score_cols],
                )

        schema = StructType(
            [
                *aliased.rows.schema,
                *(StructField(name, DoubleType()) for name in score_cols),
            ]
        )
        output_cols = {}
        for category, name in zip(self.links, score_cols):
            output_cols |= {
                f"{category}_score": col(name),
                category: col(name) > threshold,
            }
        return aliased.release(
            aliased.rows.mapInArrow(score_batches, schema), **output_cols
        )


def predict_out_of_fold(
    bags: BagsOfWords,
    previous_probs: np.ndarray,
    labels: np.ndarray,
    is_labelled: np.ndarray,
    fold_ids: np.ndarray,
    settings: ChainTrainingSettings,
) -> np.ndarray:
    """Predict each row's probability with a classifier whose vocabulary and weights are fitted on the other folds."""
    probabilities = np.zeros(len(fold_ids))
    for fold in np.unique(fold_ids):
        is_held_out = fold_ids == fold
        classifier = Classifier.fit(
            bags, previous_probs, labels, is_labelled & ~is_held_out, settings
        )
        probabilities[is_held_out] = classifier.probabilities(bags, previous_probs)[
            is_held_out
        ]
    return probabilities


def _extract_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return each word's normalized form, prefix (a crude stem) and shape (all caps or not, trailing punctuation)."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    last_char = pc.utf8_slice_codeunits(words, -1)
    is_punctuation = pc.equal(pc.utf8_trim(last_char, PUNCTUATION), "")
    case = pc.if_else(pc.utf8_is_upper(words), "A", "a")
    shape = pc.binary_join_element_wise(
        case, pc.if_else(is_punctuation, last_char, ""), " "
    )
    return [normalized, pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS), shape]


def _build_features(
    bags: BagsOfWords,
    previous_probs: np.ndarray,
    vocabulary: np.ndarray,
    salience: np.ndarray,
) -> SparseMatrix:
    in_vocabulary, columns = lookup_sorted(vocabulary, bags.terms)
    rows = np.searchsorted(bags.bounds, np.flatnonzero(in_vocabulary), side="right") - 1
    term_features = SparseMatrix(
        rows,
        columns,
        np.log1p(bags.counts[in_vocabulary]) * salience[columns],
        (len(previous_probs), len(vocabulary)),
    )
    # Scaling up a feature weakens its effective penalty; these few dense features need little regularization.
    return term_features.beside(
        np.column_stack(
            [
                5 * previous_probs,
                np.log1p(np.diff(bags.bounds)),
                np.full(len(previous_probs), 10),
            ]
        )
    )


def _select_discriminative_words(
    bags: BagsOfWords,
    labels: np.ndarray,
    train_mask: np.ndarray,
    settings: ChainTrainingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most overrepresented in positive rows by G-test, sorted by hash, with their log-count ratios."""
    sizes = np.diff(bags.bounds)
    terms, positive_counts = np.unique(
        bags.terms[np.repeat(train_mask & labels, sizes)], return_counts=True
    )
    negative_terms = np.sort(bags.terms[np.repeat(train_mask & ~labels, sizes)])
    negative_counts = np.searchsorted(
        negative_terms, terms, side="right"
    ) - np.searchsorted(negative_terms, terms)
    positive_rate = (positive_counts.sum() + 1) / (
        positive_counts.sum() + len(negative_terms) + 2
    )
    total_counts = positive_counts + negative_counts
    log_likelihood_ratio = positive_counts * np.log(
        positive_counts / (total_counts * positive_rate)
    )
    log_likelihood_ratio += negative_counts * np.log(
        np.maximum(negative_counts, 1) / (total_counts * (1 - positive_rate))
    )
    salience = np.log(
        (positive_counts / positive_rate + 2)
        / (negative_counts / (1 - positive_rate) + 2)
    )
    ranked = np.argsort(-log_likelihood_ratio, kind="stable")
    is_discriminative = (2 * log_likelihood_ratio >= settings.evidence) & (salience > 0)
    selected = np.sort(ranked[is_discriminative[ranked]][: settings.vocabulary])
    return terms[selected], salience[selected]


def _sample_labelled_rows(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainTrainingSettings,
) -> pa.Table:
    """Collect bags of words and labels for a hash-ordered sample, limited by ``max_rows`` and ``max_terms``."""
    aliased_labels = AliasedFrame.of(labels)
    aliased_docs = AliasedFrame.of(docs)
    label_cols = [f"label_{index}" for index in range(len(categories))]
    labels_df = aliased_labels.rows.select(
        aliased_labels["doc_id"],
        *((aliased_labels[name].cast("int") > 0).cast("int") for name in categories),
    )
    max_label_exprs = [F.max(name).alias(name) for name in label_cols]
    labels_df = (
        labels_df.toDF("doc_id", *label_cols)
        .dropna("all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*max_label_exprs)
    )
    sampled_labels_df = broadcast(
        labels_df.orderBy(xxhash64("doc_id")).limit(settings.max_rows)
    )
    texts_df = aliased_docs.rows.select(
        aliased_docs["doc_id"].alias("doc_id"), aliased_docs["text"].alias("text")
    ).join(sampled_labels_df, "doc_id")

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text"):
            bags = BagsOfWords.of(batch["text"])
            batch = batch.drop_columns("text").append_column(
                "terms", to_binary(bags.terms, bags.bounds)
            )
            yield batch.append_column("counts", to_binary(bags.counts, bags.bounds))

    schema = ", ".join(
        [
            "draw long",
            *(f"{name} int" for name in label_cols),
            "terms binary, counts binary",
        ]
    )
    bags_df = texts_df.select(
        xxhash64("text").alias("draw"), *label_cols, "text"
    ).mapInArrow(vectorize_batches, schema)
    distinct_df = (
        bags_df.filter(length("terms") > 0)
        .groupBy("draw", "terms", "counts")
        .agg(*max_label_exprs)
    )
    distinct_df = materialize(
        distinct_df.withColumn("size", length("terms") * 8 / TERM_BITS), "labelled-bags"
    )
    sizes = (
        distinct_df.select("draw", "size")
        .orderBy("draw")
        .limit(settings.max_rows)
        .toArrow()
    )
    sampled_hashes = sizes["draw"].to_numpy()[
        sizes_to_offsets(sizes["size"].to_numpy())[1:] <= settings.max_terms
    ]
    in_sample = (
        col("draw") <= int(sampled_hashes[-1]) if len(sampled_hashes) else lit(False)
    )
    return distinct_df.filter(in_sample).toArrow().sort_by("draw")
