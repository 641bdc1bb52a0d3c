"""Test the toxicity classifier chain on held-out texts. The abusive words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pagelake.llm import jobs, toxicity
from pagelake.llm.logistic import (
    SparseDataset,
    ChainClassifier,
    fit_chain,
    fit_classifier,
    predict_out_of_fold,
    predict_chain,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    collect_sorted_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows, labels = random.Random(9), [], []
    for doc_id in range(400):
        insult = doc_id % 10 == 0
        threat = doc_id % 12 == 0
        toxic_suffix = f" Zorgl{rng.choice('abcdefgh')}!" * insult + " squash" * threat
        rows.append((doc_id, random_text(rng, 30) + toxic_suffix))
        labels.append((doc_id, int(insult), int(threat) or None, int(insult or threat)))
    edge_case_labels = [
        labels[0],
        (1, None, None, None),
        (None, 1, 1, 1),
        (999, 1, 1, 1),
        (400, 0, 0, 0),
    ]
    return documents(spark, [*rows, (400, None)]), spark.createDataFrame(
        labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    examples = toxicity.sample_labelled_examples(*labelled, CATEGORIES)
    return toxicity.train_toxicity_model(examples, CATEGORIES)


def test_detects_toxic_word_in_long_text_and_unseen_variant(spark, model):
    long_text = random_text(random.Random(10), 100_000)
    rows = [
        (1, f"{long_text} SQUASH"),
        (2, "you zorglish thing"),
        (3, long_text),
        (4, None),
    ]
    scores = collect_sorted_rows(toxicity.score_toxicity(documents(spark, rows), model))
    assert [(*(p > 0.5 for p in row[1:4]), row[4]) for row in scores] == [
        (False, True, True, True),
        (True, False, True, True),
        (False, False, False, False),
        (False, False, False, False),
    ]


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark, model):
    clean_df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "fine")] * 2])
    )
    toxic_df = with_conflicting_columns(
        documents(spark, [(None, "squash"), (3, "zorgla")])
    )
    assert collect_sorted_rows(
        toxicity.drop_toxic(clean_df.union(toxic_df), model)
    ) == collect_sorted_rows(clean_df)


def test_final_classifier_uses_earlier_category_predictions(model):
    assert [len(classifier.earlier_weights) for classifier in model.links] == [0, 1, 2]
    assert (model.links[-1].earlier_weights > 0).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    folds = np.arange(200) % 2
    labels = (np.arange(200) % 10 == 0).astype(float)
    positive_rows = np.flatnonzero(labels)
    examples = SparseDataset(
        positive_rows, np.zeros(len(positive_rows), int), 1, np.ones(200)
    )
    classifiers = fit_chain(examples, labels[:, None], folds)
    assert (
        predict_chain(classifiers, examples.rows, examples.columns, 200)[
            positive_rows
        ].min()
        > 0.9
    )
    # All positives are in one fold, so the classifier that scores that fold is trained without any.
    assert (
        predict_out_of_fold(examples, np.zeros((200, 0)), labels, folds)[
            positive_rows
        ].max()
        < 0.1
    )


def test_sample_is_capped_per_class_and_reweighted(labelled):
    examples = toxicity.sample_labelled_examples(*labelled, CATEGORIES, per_class=50)
    (_, clean_weight, n_clean), (_, toxic_weight, n_toxic) = collect_sorted_rows(
        examples.groupBy("toxic", "weight").count()
    )
    assert max(n_clean, n_toxic) <= 50
    assert clean_weight / toxic_weight == pytest.approx(334 / 68)


def test_seed_words_assign_categories_only_to_toxic_examples(spark):
    rows = [("You IDIOT, scum!", 1), ("take out the trash", 0), ("zorgla", 1)]
    examples = spark.createDataFrame(rows, ["text", "toxic"])
    seed_words = {"insult": ["idiot"], "degradation": ["scum", "trash"]}
    seeded_df, categories = toxicity.with_seeded_categories(examples, seed_words)
    assert collect_sorted_rows(seeded_df, *categories) == [
        (0, 0, 0, 0),
        (0, 0, 1, 1),
        (1, 1, 0, 1),
    ]


def test_infers_categories_from_word_cooccurrence(spark):
    rng = random.Random(23)
    category_terms = [["zorgla", "blarfu", "quimzy"], ["vexxor", "wumpus", "yurtle"]]
    doc_terms = [
        rng.sample(category_terms[n % 3 == 0], 2) if n < 90 else [] for n in range(600)
    ]
    rows = [
        (" ".join([random_text(rng, 20), *terms]), int(bool(terms)), 1.0)
        for terms in doc_terms
    ]
    examples = spark.createDataFrame(rows, "text string, toxic int, weight double")
    trained_model = toxicity.train_toxicity_model(examples, n_kinds=2)
    assert trained_model.categories == ("kind_1", "kind_2", "toxic")
    docs = documents(
        spark, [(n, " ".join(terms)) for n, terms in enumerate(category_terms)]
    )
    scores = collect_sorted_rows(toxicity.score_toxicity(docs, trained_model))
    assert [[p > 0.5 for p in row[1:4]] for row in scores] == [[1, 0, 1], [0, 1, 1]]


def test_learns_large_toxic_vocabulary(spark):
    rng = random.Random(24)
    toxic_terms = ["".join(rng.choices("qrstuvwxyz", k=9)) for _ in range(1000)]
    clean_words = random_words(rng, 2000)

    def make_texts(n_toxic: int, n_clean: int) -> list[str]:
        suffixes = [toxic_terms[n % len(toxic_terms)] for n in range(n_toxic)] + [
            ""
        ] * n_clean
        return [
            " ".join([*rng.choices(clean_words, k=12), suffix]) for suffix in suffixes
        ]

    rows = [
        (text, int(n < 8000), 1.0) for n, text in enumerate(make_texts(8000, 10_000))
    ]
    examples = spark.createDataFrame(rows, "text string, toxic int, weight double")
    trained_model = toxicity.train_toxicity_model(
        examples, n_kinds=jobs.NUM_TOXICITY_CATEGORIES
    )
    held_out_df = documents(spark, list(enumerate(make_texts(1000, 1000))))
    predictions = [
        row[-1]
        for row in collect_sorted_rows(
            toxicity.score_toxicity(held_out_df, trained_model)
        )
    ]
    assert np.mean(predictions[:1000]) >= 0.99 and np.mean(predictions[1000:]) <= 0.01


def test_fit_classifier_matches_reference_gradient_descent():
    rng = np.random.default_rng(25)
    features = rng.random((900, 3)) < 0.08
    labels = (rng.random(900) < np.where(features.any(axis=1), 0.8, 0.05)).astype(float)
    classifier = fit_classifier(
        SparseDataset(*np.nonzero(features), 3, np.ones(900)),
        features[:, :0],
        labels,
        np.ones(900),
    )
    inputs = np.column_stack([features, np.ones(900)])
    weights = np.zeros(4)
    for _ in range(5000):
        gradient = (1 / (1 + np.exp(-inputs @ weights)) - labels) @ inputs
        weights -= 0.005 * (gradient + 0.005 * weights + [0.05, 0.05, 0.05, 0])
    assert [*classifier.feature_weights, classifier.bias] == pytest.approx(
        weights, abs=1e-3
    )


def test_probability_equal_to_threshold_is_not_toxic(spark):
    classifier = ChainClassifier(np.zeros(0), np.zeros(0), bias=0.0)
    constant_model = toxicity.ToxicityModel(
        ("toxic",), np.zeros(0, np.int64), [classifier]
    )
    docs = documents(spark, [(1, "a b")])
    assert collect_sorted_rows(toxicity.score_toxicity(docs, constant_model)) == [
        (1, 0.5, False)
    ]
    assert toxicity.drop_toxic(docs, constant_model).count() == 1


def test_toxicity_scores_job_matches_reference_chain_inference(spark, sample_dir):
    trained_model = jobs.build_toxicity_model(spark, sample_dir)
    scores = {
        row.doc_id: row[1:-1]
        for row in jobs.toxicity_scores(spark, sample_dir).collect()
    }
    for row in read_rows(sample_dir, "documents"):
        _, features = toxicity._extract_features(pa.array([row["text"]]))
        feature_mask = np.isin(trained_model.vocabulary, features)
        probs = []
        for classifier in trained_model.links:
            logit = (
                classifier.feature_weights @ feature_mask
                + classifier.earlier_weights @ probs
                + classifier.bias
            )
            probs.append(1 / (1 + np.exp(-logit)))
        assert scores.pop(row["doc_id"]) == pytest.approx(probs, abs=1e-6)
    assert not scores


def test_empty_training_set_flags_nothing_as_toxic(spark):
    empty_examples = toxicity.sample_labelled_examples(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    empty_model = toxicity.train_toxicity_model(empty_examples, n_kinds=2)
    assert toxicity.drop_toxic(documents(spark, [(1, "a b")]), empty_model).count() == 1
    assert (
        collect_sorted_rows(toxicity.score_toxicity(documents(spark, []), empty_model))
        == []
    )


def test_precision_and_recall_on_held_out_sample_data(spark, sample_dir):
    docs, labels = (
        jobs.load_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    examples = toxicity.sample_labelled_examples(docs, labels.filter("doc_id % 4 > 0"))
    trained_model = toxicity.train_toxicity_model(
        examples, n_kinds=jobs.NUM_TOXICITY_CATEGORIES
    )
    held_out_df = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    scores_df = toxicity.score_toxicity(docs, trained_model)
    pairs = collect_sorted_rows(scores_df.join(held_out_df, "doc_id"), "truth", "toxic")
    true_positives = pairs.count((True, True))
    assert true_positives >= 2 * pairs.count(
        (True, False)
    ) and true_positives >= 9 * pairs.count((False, True))
