"""Tests that edited benchmark items are detected at the target recall with no false positives."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagelake.llm import jobs
from pagelake.llm.decontamination import (
    MatchTolerance,
    build_contamination_report,
    drop_contaminated,
    find_contamination,
)
from pagelake.llm.edit_search import closest_match
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    documents,
    create_docs_from_texts,
    random_words,
    collect_sorted_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return words


@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_match(pattern, text) == reference_edit_distance(pattern, text)


def apply_evenly_spaced_edits(words, n_deleted, n_inserted, rng):
    """Apply the same type of edit at every fourth word, up to a 20% edit rate."""
    words = list(words)
    for pos in reversed(range(3, len(words), 4)[: len(words) // 5]):
        words[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return words


def collect_leaks(spark, texts, items, **options):
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    leaks_df = find_contamination(
        documents(spark, doc_rows),
        spark.createDataFrame(item_rows, ITEMS_SCHEMA),
        **options,
    )
    return set(collect_sorted_rows(leaks_df, "doc_id", "item_id", "edits", "end_word"))


def test_meets_target_recall_at_max_edits_without_false_positives(spark):
    rng = random.Random(15)
    passages = [random_words(rng, rng.randint(5, 64)) for _ in range(300)]
    edit_counts = [
        len(passage) // 5 + 3 * (index % 4 == 0)
        for index, passage in enumerate(passages)
    ]
    texts = [
        [
            *random_words(rng, rng.choice([0, 9])),
            *apply_random_edits(passage, n, rng),
            *random_words(rng, rng.choice([0, 9])),
        ]
        for passage, n in zip(passages, edit_counts)
    ]
    best_matches = [
        (i, i, *reference_edit_distance(*pair))
        for i, pair in enumerate(zip(passages, texts))
    ]
    expected = {
        match for match in best_matches if match[2] <= len(passages[match[0]]) // 5
    }
    actual = collect_leaks(spark, texts, passages)
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 200


def test_meets_target_recall_for_each_edit_type_and_item_length(spark):
    rng = random.Random(21)
    cases = list(product([(1, 0), (0, 1), (1, 1)], [5, 10, 31, 39, 63, 70, 150])) * 60
    items = [random_words(rng, length) for _, length in cases]
    texts = [
        [
            *random_words(rng, rng.choice([0, 20])),
            *apply_evenly_spaced_edits(item, *edit, rng),
            *random_words(rng, 3),
        ]
        for (edit, _), item in zip(cases, items)
    ]
    actual = collect_leaks(spark, texts, items)
    assert actual <= {
        (i, i, *reference_edit_distance(*pair))
        for i, pair in enumerate(zip(items, texts))
    }
    matches_per_case = Counter(cases[doc_id] for doc_id, *_ in actual)
    assert min(matches_per_case[case] for case in cases) >= 0.95 * 60


def test_all_pairs_match_brute_force_on_small_vocabulary(spark):
    rng = random.Random(22)
    vocabulary = ["a", "b", "c", "d"]
    items = [rng.choices(vocabulary, k=rng.randint(1, 12)) for _ in range(40)]
    texts = [rng.choices(vocabulary, k=rng.randint(0, 60)) for _ in range(40)]
    expected = {
        (doc_id, item_id, *match)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if (match := reference_edit_distance(item, text))[0] <= len(item) // 5
    }
    actual = collect_leaks(spark, texts, items)
    assert {match[:2] for match in actual} <= {match[:2] for match in expected}
    assert actual >= {match for match in expected if match[2] == 0}
    assert len(actual & expected) >= 0.97 * len(expected)


@pytest.mark.parametrize("max_slots", [1 << 22, 256])
def test_handles_reformatted_long_and_edge_case_inputs(spark, max_slots):
    rng = random.Random(16)
    short_item = random_words(rng, 20)
    long_item = random_words(rng, 150)
    items = [
        (1, " ".join(short_item)),
        (1, " ".join(short_item)),
        (2, "\n".join(short_item)),
        (3, " ".join(long_item)),
    ]
    items += [(4, "Lone!"), (5, None), (None, "")]
    long_text = " ".join(
        [
            random_text(rng, 80_000),
            *apply_random_edits(short_item, 1, rng),
            random_text(rng, 5),
        ]
    )
    contaminated_rows = [
        (20, "“" + "”, “".join(short_item).upper()),
        (21, long_text),
        (None, " ".join(long_item[30:])),
    ]
    contaminated_rows += [(25, "a lone word")]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "same id"),
        (None, "no id"),
        (24, " ".join(long_item[31:])),
    ]
    clean_rows += [(22, " ".join(short_item[:10])), (23, " ".join(short_item[10:]))]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, *contaminated_rows, contaminated_rows[0]])
    )

    leaks_df = find_contamination(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), max_slots=max_slots
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "edits") == [
        (None, 3, 30),
        (20, 1, 0),
        (20, 2, 0),
        (21, 1, 1),
        (21, 2, 1),
        (25, 4, 0),
    ]
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    flagged_rows = collect_sorted_rows(
        build_contamination_report(docs_df, leaks_df).filter("contaminated"),
        "doc_id",
        "n_items",
    )
    assert flagged_rows == [(None, 1), (20, 2), (20, 2), (21, 2), (25, 1)]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    text = "five words make an item"
    for rows, items in [([], [(1, text)]), ([(1, text)], [])]:
        assert find_contamination(
            documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
        ).isEmpty()


def test_rejects_tolerance_unsupported_by_embedding():
    with pytest.raises(ValueError):
        MatchTolerance(edit_share=0.6)


def test_job_flags_documents_with_exact_matches(spark, sample_dir):
    def normalise_text(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [normalise_text(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalise_text(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = sorted(
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    )
    report_df = jobs.benchmark_leaks(spark, sample_dir)
    assert (
        expected
        and collect_sorted_rows(report_df.filter("edits = 0"), "doc_id") == expected
    )


def test_job_matches_brute_force_on_edited_items(spark, tmp_path):
    rng = random.Random(31)
    items = [random_words(rng, length) for length in (4, 12, 31, 70)]
    texts = [
        [
            *random_words(rng, 6),
            *apply_random_edits(item, len(item) * edit_percent // 100, rng),
            *random_words(rng, 6),
        ]
        for item, edit_percent in product(items, (0, 10, 15, 75))
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        match_distances = [
            edits
            for item in items
            if (edits := reference_edit_distance(item, text)[0]) <= len(item) // 5
        ]
        expected.append(
            (doc_id, bool(match_distances), min(match_distances, default=None))
        )
    assert {None, 0} < {edits for *_, edits in expected}

    docs_df = create_docs_from_texts(spark, list(map(" ".join, texts)))
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    corpus_dir = write_corpus_tables(
        tmp_path, documents=docs_df, benchmark=benchmark_df
    )
    report_df = jobs.benchmark_leaks(spark, corpus_dir)
    assert collect_sorted_rows(report_df, "doc_id", "contaminated", "edits") == expected
