"""Tests for toxicity classification, using harmless placeholder words as the "toxic" vocabulary."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)
from tickframe.llm import queries
from tickframe.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tickframe.llm.toxicity import (
    BagsOfWords,
    Classifier,
    ClassifierChain,
    ChainTrainingSettings,
    predict_out_of_fold,
)
from tickframe.sources.tables import read_table

CATEGORIES = ["insult", "threat", "toxic"]
LABELS = "doc_id long, insult int, threat int, toxic int"
NEUTRAL = split_words(generate_text("neutral", 300))


def example(number):
    rng = random.Random(number)
    insult = int(number % 5 == 0)
    threat = int(number % 7 == 0)
    words = rng.choices(NEUTRAL, k=rng.randint(10, 60))
    words += rng.choices(["turnip", "Cabbage!"], k=2 * insult) + rng.choices(
        ["tickle", "pinch,"], k=2 * threat
    )
    return (number, " ".join(words)), (number, insult, threat, insult | threat)


@pytest.fixture(scope="module")
def chain(spark):
    rows, labels = zip(*map(example, range(100, 500)))
    edge_case_labels = [
        (None, 1, 1, 1),
        (1, 1, 1, 1),
        (7, 0, None, 0),
        (8, None, None, None),
        (100, 0, 0, 0),
        (99, 1, 1, 1),
    ]
    docs = create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    labels_df = create_df(spark, [*labels, *edge_case_labels], LABELS)
    return ClassifierChain.fit(
        with_conflicting_columns(docs), with_conflicting_columns(labels_df), CATEGORIES
    )


def test_chain_learns_all_categories_and_uses_upstream_predictions(chain):
    rows, labels = zip(*map(example, range(500, 700)))
    assert (
        (chain.probabilities(pa.array([text for _, text in rows])) > 0.5)
        == np.array(labels)[:, 1:]
    ).all()
    toxic_classifier = chain.links["toxic"]
    neutral_bags = BagsOfWords.of(pa.array([NEUTRAL[0]] * 3))
    baseline_prob, *flagged_probs = toxic_classifier.probabilities(
        neutral_bags, np.array([[0, 0], [1, 0], [0, 1]])
    )
    assert min(flagged_probs) > 2 * baseline_prob


def test_predict_handles_edge_cases_and_scores_full_text(spark, chain):
    rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join(NEUTRAL[:40] * 5 + ["TURNIP.", "cabbage"] * 5)),
    ]
    result = chain.predict(
        with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
            "*", "'mine' AS toxic"
        )
    ).collect()
    assert count_rows_by(result, "doc_id", "text") == Counter(rows)
    assert [(row.doc_id, row.insult, row.threat) for row in result if row.toxic] == [
        (20, True, False)
    ]
    assert all(row.toxic_score == 0 for row in result if not split_words(row.text))
    assert_conflicting_columns_preserved(result)


def test_out_of_fold_predictions_have_no_label_leakage():
    labels = np.random.default_rng(0).random(200) < 0.5
    bags = BagsOfWords.of(pa.array([generate_text(seed, 8) for seed in range(200)]))
    train_mask = np.ones(200, bool)
    empty_features = np.zeros((200, 0))
    overfit_settings = ChainTrainingSettings(evidence=0, penalty=0.01)
    in_sample = Classifier.fit(
        bags, empty_features, labels, train_mask, overfit_settings
    ).probabilities(bags, empty_features)
    held_out = predict_out_of_fold(
        bags, empty_features, labels, train_mask, np.arange(200) % 5, overfit_settings
    )
    assert (
        np.mean((in_sample > 0.5) == labels) > 0.95
        and np.mean((held_out > 0.5) == labels) < 0.65
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(len(features)) < sigmoid(features @ true_weights)
    matrix = SparseMatrix(
        *np.indices(features.shape).reshape(2, -1), features.ravel(), features.shape
    )
    assert fit_logistic(
        matrix, labels, np.ones(len(features)), penalty=1.0
    ) == pytest.approx(true_weights, abs=0.1)


def test_held_out_accuracy(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    train_labels_df = labels_df.where("doc_id % 4 > 0").selectExpr(
        "doc_id", "quality = 0 AS junk", "toxic"
    )
    predictions = dict(
        ClassifierChain.fit(docs, train_labels_df, ["junk", "toxic"])
        .predict(docs)
        .select("doc_id", "toxic")
        .collect()
    )
    confusion_matrix = Counter(
        (row.toxic, predictions[row.doc_id])
        for row in labels_df.where("doc_id % 4 = 0").collect()
    )
    assert (
        confusion_matrix[1, True] > confusion_matrix[1, False]
        and confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
    )


def test_query_scores_every_document(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert (
        len(scores) == queries.read_documents(spark, sample_dir).count()
        and 0.05 < scores.toxic.mean() < 0.2
    )


def test_training_sample_respects_max_terms(spark):
    rows, labels = zip(*map(example, range(0, 500, 5)))
    settings = ChainTrainingSettings(max_terms=400, evidence=-1)
    model = ClassifierChain.fit(
        create_documents_df(spark, rows),
        create_df(spark, labels, LABELS),
        ["threat"],
        settings,
    )
    assert len(model.links["threat"].vocabulary) <= 400


def test_empty_input(spark):
    model = ClassifierChain.fit(
        create_documents_df(spark, []), create_df(spark, [], LABELS), CATEGORIES
    )
    assert model.predict(create_documents_df(spark, [])).collect() == []
    assert model.predict(create_documents_df(spark, [(1, "turnip")])).select(
        "toxic", "toxic_score"
    ).first() == (False, 0.5)
