"""Tests for text statistics against a reference, and for robust estimates with injected outliers."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pagelake.llm import jobs, quality, robust
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    documents,
    sort_rows,
    plain_words,
    random_words,
    collect_sorted_rows,
    random_text,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_metrics(doc_id, text):
    words = plain_words(text)
    lines = list(filter(plain_words, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_statistics_match_reference_and_use_no_python_udfs(spark, capsys):
    rng = random.Random(11)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "#<", " \r"], k=n))
        for n in range(0, 120, 3)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *noisy_texts, f"{random_text(rng, 20_000)} " * 2]
        ),
        *[(None, "x")] * 2,
    ]
    statistics = quality.compute_text_statistics(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(statistics, *BASE_COLUMNS) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )
    statistics.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "InArrow" not in plan


@pytest.mark.parametrize("broadcast_numbers", [robust.BROADCAST_NUMBERS, 0])
def test_mcd_estimate_is_robust_to_one_third_outliers(
    spark, monkeypatch, broadcast_numbers
):
    monkeypatch.setattr(robust, "BROADCAST_NUMBERS", broadcast_numbers)
    rng = np.random.default_rng(12)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    inliers = rng.multivariate_normal([5, -2], covariance, 4000)
    cohorts = {
        1: np.vstack([inliers, rng.normal([9, -6], 0.3, (2000, 2))]),
        2: np.ones((10, 2)),
    }
    rows = [
        {"cohort": cohort, "x": list(x)}
        for cohort, points in cohorts.items()
        for x in points
    ]
    points = spark.createDataFrame(pa.Table.from_pylist(rows))
    (_, centre, precision), degenerate = collect_sorted_rows(
        robust.fit_mcd(points, [0.05, 0.05])
    )
    assert centre == pytest.approx([5, -2], abs=0.06)
    assert np.linalg.inv(precision) == pytest.approx(covariance, abs=0.08)
    assert np.array(degenerate[2]) == pytest.approx(400 * np.eye(2), abs=1e-6)


def test_chi_square_quantiles_match_tabulated_values():
    assert robust.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert robust.chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_documents_are_scored_within_their_language_and_source_cohort(spark):
    rng = random.Random(13)

    def make_table_row():
        return " | ".join(random_words(rng, 120))

    rows = [(n, random_text(rng, 120), "en", "web") for n in range(80)]
    rows += [(n, make_table_row(), "en", None) for n in range(100, 125)]
    rows += [
        (200, make_table_row(), "en", "web"),
        (201, random_text(rng, 120).upper(), "en", "web"),
    ]
    rows += [
        (300, random_text(rng, 120), "en", "rare"),
        (301, make_table_row(), "en", "rare"),
    ]
    rows += [
        (400, random_text(rng, 120), None, None),
        (401, make_table_row(), None, None),
        (500, None),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[0]]))
    assessed = quality.assess_quality(docs)
    results = collect_sorted_rows(assessed, "doc_id", "kept")
    assert len(results) == len(rows) + 1
    assert [doc_id for doc_id, is_kept in results if not is_kept] == [
        200,
        201,
        301,
        401,
        500,
    ]


def test_tiny_corpus_rejects_only_base_rule_failures(spark):
    rng = random.Random(14)
    repeated_phrase = f"{random_text(rng, 5)} " * 2
    texts = [
        random_text(rng, 9),
        random_text(rng, 10),
        repeated_phrase + random_text(rng, 40),
        repeated_phrase + random_text(rng, 39),
    ]
    assessed = quality.assess_quality(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(
        assessed.selectExpr("doc_id", "base_failed", "distance < 1", "kept")
    ) == [
        (0, True, None, False),
        (1, False, True, True),
        (2, False, True, True),
        (3, True, None, False),
    ]


def test_mean_distance_is_stable_when_cohort_grows_by_one_document(spark):
    rng, sizes = random.Random(28), (34, 35, 49, 50)
    baseline = [(random_text(rng, 120), "web") for _ in range(400)]
    cohort_texts = [random_text(rng, 120, ["ab", "cd"]) for _ in range(max(sizes))]
    texts = baseline + [
        (text, f"of {size}") for size in sizes for text in cohort_texts[:size]
    ]
    docs = documents(
        spark, [(n, text, "en", source) for n, (text, source) in enumerate(texts)]
    )
    means = dict(
        collect_sorted_rows(
            quality.assess_quality(docs).groupBy("source").avg("distance")
        )
    )
    for size in sizes[::2]:
        assert means[f"of {size}"] == pytest.approx(means[f"of {size + 1}"], rel=0.05)


def test_distance_limit_is_inclusive(spark, monkeypatch):
    monkeypatch.setattr(quality, "distance_limit", lambda _: 0.0)
    duplicates = documents(spark, [(1, random_text(random.Random(29), 30))] * 3)
    assert (
        collect_sorted_rows(quality.assess_quality(duplicates), "distance", "kept")
        == [(0.0, True)] * 3
    )


def test_outliers_match_exhaustive_mcd_search(spark):
    rng = np.random.default_rng(30)
    expected = {}
    rows = []
    for cohort in range(6):
        points = np.vstack([rng.normal(0, 1, (11, 2)), rng.normal(30, 10, (4, 2))])
        subsets = points[list(combinations(range(len(points)), 9))]
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        offsets = points - best_subset.mean(axis=0)
        distances = (offsets @ np.linalg.inv(np.cov(best_subset.T)) * offsets).sum(
            axis=1
        )
        expected[cohort] = set(np.argsort(distances)[-4:])
        rows += [(cohort, index, x) for index, x in enumerate(points.tolist())]
    points_df = spark.createDataFrame(rows, "cohort int, place int, x array<double>")
    points_with_estimates = points_df.join(
        robust.fit_mcd(points_df, [0.05, 0.05]), "cohort"
    )
    ranked = collect_sorted_rows(
        points_with_estimates.select("cohort", robust.squared_mahalanobis(2), "place")
    )
    for cohort, outliers in expected.items():
        assert (
            set([index for row_cohort, _, index in ranked if row_cohort == cohort][-4:])
            == outliers
        )


def test_empty_table_returns_no_rows(spark):
    assert collect_sorted_rows(quality.assess_quality(documents(spark, []))) == []


def test_unsupervised_job_agrees_with_quality_labels(spark, sample_dir):
    labels = jobs.load_table(spark, sample_dir, "labels")
    assessed = jobs.quality_outliers(spark, sample_dir).join(labels, "doc_id")
    confusion_matrix = Counter(
        collect_sorted_rows(assessed.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )


def test_job_matches_reference_and_rejects_injected_outliers(spark, tmp_path):
    rng = random.Random(33)
    inliers = [random_text(rng, 120) for _ in range(80)]
    outliers = [" | ".join(random_words(rng, 120)), random_text(rng, 120).upper()]
    texts = [
        *inliers,
        *outliers,
        None,
        "",
        random_text(rng, 9),
        f"{random_text(rng, 20)}\n" * 2,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        _, n_words, *_, n_repeat_words = metrics = reference_quality_metrics(
            doc_id, text
        )
        base_failed = n_words < 10 or 100 * n_repeat_words > 20 * n_words
        expected.append(
            (*metrics, base_failed, not base_failed and text not in outliers)
        )
    docs = documents(spark, [(n, text, "en", "web") for n, text in enumerate(texts)])
    assessed = jobs.quality_outliers(
        spark, write_corpus_tables(tmp_path, documents=docs)
    )
    assert (
        collect_sorted_rows(assessed, *BASE_COLUMNS, "base_failed", "kept") == expected
    )
