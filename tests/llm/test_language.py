"""Tests for the recurrent network's gradients and its accuracy on unseen texts."""

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from pagelake.llm import jobs, language, recurrent
from pagelake.llm.recurrent import PADDING, BidirectionalRNN
from tests.llm.corpus import (
    write_corpus_tables,
    documents,
    create_docs_from_texts,
    random_words,
    collect_sorted_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows

# The first two languages have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "bca", "cab"],
    "down": ["cba", "acb", "bac"],
    "greek": ["αβ", "γδ"],
}


def random_text_in_language(lang, rng, n_words):
    return random_text(rng, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(5)
    rows = [
        (n, random_text_in_language(lang, rng, 20), lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    return documents(
        spark, [*rows, rows[0], (90, None, "no"), (91, "1 2", "no"), (92, "x", None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return language.train_language_model(examples)


def test_backpropagation_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalRNN(
        *(param.astype(float) for param in BidirectionalRNN.random(3, 2, rng).weights)
    )
    sequences = np.array([[1, 2], [2, 1], [1, PADDING], [0, PADDING]])
    labels = np.array([0, 1])
    _, gradients = network.gradients(sequences, labels)
    for weights, gradient in zip(network.weights, gradients.weights):
        delta = rng.normal(0, 1e-6, weights.shape)
        weights += delta
        loss_plus = network.gradients(sequences, labels)[0]
        weights -= 2 * delta
        loss_minus = network.gradients(sequences, labels)[0]
        weights += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    rng = random.Random(6)
    mostly_down = f"{random_text_in_language('up', rng, 1000)} {random_text_in_language('down', rng, 15_000)}"
    cases = [(random_text_in_language(lang, rng, 8), lang) for lang in SYLLABLES]
    cases += [(mostly_down, "down"), (None, "und"), ("", "und"), ("12 + 3 🙂", "und")]
    rows = [(n, text) for n, (text, _) in enumerate(cases)] + [(None, cases[0][0])] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = collect_sorted_rows(language.identify_languages(docs, model))
    assert [lang for _, lang, _ in predictions] == [
        "up",
        "up",
        *(lang for _, lang in cases),
    ]
    assert all(
        (0.5 < score <= 1) if lang != "und" else score == 0
        for _, lang, score in predictions
    )


def test_language_spans_label_every_byte(spark, model):
    rng = random.Random(7)
    first = random_text_in_language("up", rng, 30)
    second = random_text_in_language("greek", rng, 30)
    spans = language.detect_language_spans(
        create_docs_from_texts(spark, [None, first + second, ""]), model
    ).collect()
    labels = [
        span.lang
        for span in sorted(spans, key=lambda s: s.start)
        for _ in range(*span[2:])
    ]
    expected = ["up"] * len(first) + ["greek"] * len(second.encode())
    assert (
        np.mean(
            [
                label == true_label
                for label, true_label in zip(labels, expected, strict=True)
            ]
        )
        > 0.95
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    first, second = (
        language._sample_training_texts(docs, 5, 0)
        for docs in (examples, examples.repartition(7))
    )
    assert first.equals(second)
    assert first["lang"].to_pylist() == sorted([*SYLLABLES] * 5)


def reference_probabilities(network: BidirectionalRNN, data: bytes) -> np.ndarray:
    """Compute per-byte probabilities with sequential forward and backward passes over the text."""

    def softsign(values):
        return values / (1 + abs(values))

    logits = np.tile(network.bias.astype(float), (len(data), 1))
    for direction, positions in enumerate(
        [range(len(data)), reversed(range(len(data)))]
    ):
        state = np.zeros(network.readout.shape[1])
        for position in positions:
            input_proj = network.embedding[direction, :, data[position]]
            hidden_proj = state @ network.recurrence[direction]
            update, reset = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += state @ network.readout[direction]
    return np.exp(logits.T) / np.exp(logits.T).sum(axis=0)


@pytest.mark.parametrize("reluctance", [0, 60])
def test_chunked_inference_matches_sequential_reference(model, monkeypatch, reluctance):
    monkeypatch.setattr(recurrent, "_LANE_BYTES", 32)
    monkeypatch.setattr(recurrent, "_BLOCK_NUMBERS", 8000)
    # With update gates near zero, the hidden state persists across many lanes.
    biased_embedding = (
        model.network.embedding - np.float32([reluctance, 0, 0])[:, None, None]
    )
    network = replace(model.network, embedding=biased_embedding)
    rng = random.Random(26)
    texts = [
        random_text_in_language("up", rng, 40)
        + random_text_in_language("greek", rng, 40),
        "",
        "a",
        random_text_in_language("down", rng, 30),
    ]
    chunks = list(replace(model, network=network).label_bytes(pa.array(texts)))
    for text_index, text in enumerate(texts):
        probabilities = np.hstack(
            [np.zeros((3, 0)), *[chunk for n, chunk in chunks if n == text_index]]
        )
        assert probabilities == pytest.approx(
            reference_probabilities(network, text.encode()), abs=1e-3
        )


def test_ties_are_broken_by_language_sort_order(spark, model):
    uniform_network = replace(
        model.network, readout=0 * model.network.readout, bias=0 * model.network.bias
    )
    predictions = language.identify_languages(
        create_docs_from_texts(spark, ["abc"]), replace(model, network=uniform_network)
    )
    assert collect_sorted_rows(predictions) == [(0, "down", pytest.approx(1 / 3))]


def test_duplicates_do_not_displace_texts_or_languages_from_training_sample(
    spark, examples
):
    duplicates = spark.range(200_000).selectExpr("id", "'ωω'", "'greek'", "NULL")
    sample = language._sample_training_texts(examples.union(duplicates), 20, 0)
    assert Counter(sample["lang"].to_pylist()) == {"down": 15, "greek": 16, "up": 15}


def test_distinguishes_languages_with_shared_alphabet_by_vocabulary(spark):
    rng = random.Random(27)
    vocabularies = {f"lang{n}": random_words(rng, 100) for n in range(12)}
    rows = [
        (n, " ".join(rng.choices(vocabularies[lang], k=60)), lang)
        for n, lang in enumerate([*vocabularies] * 30)
    ]
    trained_model = language.train_language_model(documents(spark, rows[:240]))
    predictions = collect_sorted_rows(
        language.identify_languages(documents(spark, rows[240:]), trained_model)
    )
    assert np.mean([lang == rows[n][2] for n, lang, _ in predictions]) > 0.97


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = language.train_language_model(documents(spark, []))
    for texts, expected in [(["a"], [(0, "und", 0)]), ([], [])]:
        assert (
            collect_sorted_rows(
                language.identify_languages(
                    create_docs_from_texts(spark, texts), untrained_model
                )
            )
            == expected
        )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    held_out = {n for n in true_labels if zlib.crc32(str(n).encode()) % 5 == 0}
    predictions = jobs.language_id(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in predictions} == held_out
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.97
    )


def test_job_matches_reference_and_excludes_held_out_rows_from_training(
    spark, tmp_path
):
    rng, rows = random.Random(32), []
    held_out = {n for n in range(45) if zlib.crc32(str(n).encode()) % 5 == 0}
    for n, lang in enumerate([*SYLLABLES] * 15):
        mixed_text = f"{random_text_in_language(lang, rng, 20)} {random_text_in_language('up', rng, 5)}"
        rows.append(
            (n, mixed_text, "unseen")
            if n in held_out
            else (n, random_text_in_language(lang, rng, 20), lang)
        )
    examples = documents(spark, [row for row in rows if row[0] not in held_out])
    network = language.train_language_model(examples).network
    expected = []
    for n, text, _ in rows:
        mean_probs = reference_probabilities(network, text.encode()).mean(axis=1)
        score = pytest.approx(mean_probs.max(), abs=1e-3)
        expected.append(
            (n, n in held_out, sorted(SYLLABLES)[mean_probs.argmax()], score)
        )
    data_dir = write_corpus_tables(tmp_path, documents=documents(spark, rows))
    assert collect_sorted_rows(jobs.language_id(spark, data_dir)) == expected
