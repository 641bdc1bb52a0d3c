"""Check repeated substring removal against a brute-force n-gram count."""

import random
from collections import Counter

import duckdb
import pytest

from pagelake.crosscheck import load_job_sql
from pagelake.llm import jobs, repeats
from pagelake.llm.frames import select_keyed_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    create_docs_from_texts,
    plain_words,
    random_words,
    collect_sorted_rows,
    random_text,
    with_conflicting_columns,
)


def reference_remove_repeats(rows, window):
    doc_words = [plain_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed_indices = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), " ".join(remaining_words)


def test_removes_all_occurrences_of_repeated_spans(spark):
    rng = random.Random(3)
    passage = random_words(rng, 90)
    repeated_text = random_text(rng, 40)
    texts = [
        " ".join([*random_words(rng, 20), *passage[:60], *random_words(rng, 5)]),
        "\n\t".join(passage[20:]),
        " ".join([*passage[50:85], "end"]),
        " ".join(passage[:34]),
        " ".join(passage).upper(),
        f"{repeated_text} between {repeated_text}",
        random_text(rng, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    duplicate = random_text(rng, 50)
    unique = random_text(rng, 50)
    rows = [
        *enumerate(texts),
        (50, duplicate),
        (50, duplicate),
        (50, unique),
        (None, repeated_text),
        (None, "short"),
    ]
    cleaned_df = repeats.remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(cleaned_df) == sort_rows(
        reference_remove_repeats(rows, 35)
    )


@pytest.mark.parametrize(
    ("window", "shard_stretches"), [(1, 4000), (12, 3), (14, 4000)]
)
def test_overlapping_repeats_match_brute_force(spark, window, shard_stretches):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "aa"], k=rng.randint(0, 90)))) for n in range(25)
    ]
    cleaned_df = repeats.remove_repeated_spans(
        documents(spark, rows), window, shard_stretches
    )
    assert collect_sorted_rows(cleaned_df) == sort_rows(
        reference_remove_repeats(rows, window)
    )


def test_common_phrase_in_distinct_contexts_does_not_skew_shards(spark):
    rng = random.Random(4)
    phrase = random_text(rng, 30)
    docs = create_docs_from_texts(
        spark,
        [f"{random_text(rng, 20)} {phrase} {random_text(rng, 20)}" for _ in range(300)],
    )
    anchors_df = repeats._find_shared_anchors(
        repeats._extract_anchored_segments(select_keyed_texts(docs), 35), 20
    )
    assert not anchors_df.filter("crowded").isEmpty()
    assert repeats.repeated_spans(docs, shard_stretches=200).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(repeats.remove_repeated_spans(documents(spark, []))) == []
    )


def test_substring_dedup_job_matches_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(load_job_sql(jobs.substring_dedup)).fetchall()
    assert collect_sorted_rows(jobs.substring_dedup(spark, sample_dir)) == sorted(
        expected
    )
