"""Tests that balanced sampling meets source targets and preserves inclusion probabilities."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagelake.llm import jobs, mixing
from tests.llm.corpus import (
    documents,
    plain_words,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import read_rows


def create_docs_with_sizes(spark, sizes_by_source):
    rows = [
        ("w " * n, None, source)
        for source, sizes in sizes_by_source.items()
        for n in sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def plan_for(docs, weights, **options):
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.weights_from_mapping(docs.sparkSession, weights)
    )
    return mixing.plan_mix(sizes, targets, **options)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 7, 7, 300, 20_000]), st.integers(1, 3)),
        max_size=25,
    ),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    units, probability, seed
):
    word_counts, row_counts = (
        np.array(sorted((size * n, n) for size, n in units), int).reshape(-1, 2).T
    )
    before = np.full(len(word_counts), probability)
    after = mixing.cube_flight_phase(
        before, word_counts, row_counts, random.Random(seed)
    )
    assert np.count_nonzero(after * (1 - after)) <= 2
    assert (
        (after - before) @ word_counts,
        (after - before) @ row_counts,
    ) == pytest.approx((0, 0), abs=0.01)


def test_flight_phase_preserves_inclusion_probabilities():
    word_counts = np.array([1, 2, 3, 5, 8, 13, 40, 100])
    rng = random.Random(1)
    probabilities = np.linspace(0.1, 0.8, len(word_counts))
    samples = [
        mixing.cube_flight_phase(
            probabilities, word_counts, np.ones(len(word_counts)), rng
        )
        for _ in range(1500)
    ]
    assert np.mean(samples, axis=0) == pytest.approx(probabilities, abs=0.05)


def get_planned_word_counts(spark, sources: dict, **options) -> dict:
    """Return the planned word count per source, given `{source: (target, document sizes)}`."""
    units = [(name, size) for name, (_, sizes) in sources.items() for size in sizes]
    rows = [(name, doc_id, b"", size, 1) for doc_id, (name, size) in enumerate(units)]
    totals = [
        (name, sum(doc_sizes), len(doc_sizes), float(target))
        for name, (target, doc_sizes) in sources.items()
    ]
    plan = mixing.plan_mix(
        spark.createDataFrame(
            rows, ["source", "doc_id", "text_hash", "size", "n_rows"]
        ),
        spark.createDataFrame(totals, ["source", "source_size", "n_units", "target"]),
        **options,
    )
    assert plan.count() == len(rows)
    return dict(
        collect_sorted_rows(
            plan.groupBy("source").agg(F.sum(col("copies") * col("size")))
        )
    )


def test_plan_compensates_for_oversized_documents_across_source_sizes(spark):
    sources = {
        f"{target} of {n_docs}": (target, [20_000, *[10] * (n_docs - 1)])
        for n_docs in (1024, 1025, 3001)
        for target in (100, 9040, 21_000, 30_100)
    }
    sources["many giants"] = (52_345, [*range(30_000, 50_000, 500), *[10] * 5000])
    sources["only giants"] = (10_500, [12_000, 10_000, *[10] * 100])
    expected = {name: target for name, (target, _) in sources.items()}
    assert get_planned_word_counts(spark, sources) == pytest.approx(
        expected, rel=mixing.TOLERANCE
    )


def test_small_sources_match_optimal_subset_sum_error(spark):
    sizes = [400, *[7] * 9]
    totals = {
        sum(subset) for n in range(len(sizes) + 1) for subset in combinations(sizes, n)
    }
    targets = range(5, sum(sizes), 13)
    planned_counts = get_planned_word_counts(
        spark, {str(target): (target, sizes) for target in targets}, tolerance=0
    )
    for target in targets:
        assert abs(planned_counts[str(target)] - target) == min(
            abs(total - target) for total in totals
        )


def test_weights_cycle_in_code_point_order_and_capped_excess_is_redistributed(spark):
    sizes = mixing.compute_document_sizes(
        create_docs_with_sizes(
            spark, {"B": [700], "a": [10], "é": [100], None: [190, 0]}
        )
    )
    weights = mixing.assign_cyclic_weights(sizes, (1, 2, 3))
    assert collect_sorted_rows(weights) == [(None, 1), ("B", 1), ("a", 2), ("é", 3)]
    targets = collect_sorted_rows(
        mixing.compute_source_targets(sizes, weights), "source", "source_size", "target"
    )
    assert targets == [
        (None, 190, 335),
        ("B", 700, 335),
        ("a", 10, 30),
        ("é", 100, 300),
    ]


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    rng = random.Random(2)
    doc_counts = {"hot": 900, "small": 200}
    docs = create_docs_with_sizes(
        spark, {name: rng.choices(range(1, 80), k=n) for name, n in doc_counts.items()}
    )
    plan = plan_for(docs, {"hot": 2, "small": 1}, block_size=16)
    rate = col("target") / col("source_size")
    errors = plan.groupBy("source").agg(
        F.abs(F.sum(col("copies") * col("size")) - F.max("target")),
        F.abs(F.sum(col("copies") - rate)),
        F.max(F.abs(col("copies") - rate)),
    )
    assert all(
        word_error <= 40 and row_error <= 2 and max_doc_error < 1
        for _, word_error, row_error, max_doc_error in errors.collect()
    )
    repartitioned_plan = plan_for(
        docs.repartition(5), {"hot": 2, "small": 1}, block_size=16
    )
    assert collect_sorted_rows(repartitioned_plan) == collect_sorted_rows(plan)


def test_apply_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, "a b", None, "up")] * 2 + [
        (None, None, None, "up"),
        (2, "", None, "empty"),
    ]
    rows += [(3, "w " * 50, None, "unwanted"), (4, "c", None, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed = mixing.apply_mix(
        docs, plan_for(docs, {"up": 1, "empty": 1, None: 1, "absent": 9})
    )
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 6, None: 3, 4: 3}


def test_empty_table_returns_empty_mix(spark):
    assert collect_sorted_rows(jobs.build_mix_plan(documents(spark, []))) == []


def test_job_allocates_full_word_budget(spark, sample_dir):
    mix = jobs.source_mix(spark, sample_dir)
    sources = (
        mix.groupBy("source", "source_size", "target").sum("size", "taken").collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row[3] for row in sources)
    )
    for _, source_size, target, size, sampled_words in sources:
        assert size == source_size and sampled_words == pytest.approx(target, rel=0.01)
    assert mix.filter("taken > 3 * size").isEmpty()


def test_job_sizes_and_targets_match_reference(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    sizes = {row["doc_id"]: len(plain_words(row["text"])) for row in docs}
    totals = Counter()
    for row in docs:
        totals[row["source"]] += sizes[row["doc_id"]]
    weights = {name: 1 + n % 3 for n, name in enumerate(sorted(totals))}
    targets = Counter()
    while (remaining := totals.total() - targets.total()) > 1e-6:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if targets[name] < 3 * totals[name]
        }
        for name, weight in uncapped_weights.items():
            targets[name] = min(
                targets[name] + remaining * weight / sum(uncapped_weights.values()),
                3 * totals[name],
            )

    mix = jobs.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in mix} == sizes
    assert {row.source: row.target for row in mix} == pytest.approx(dict(targets))
    assert all(
        abs(row.copies - targets[row.source] / totals[row.source]) < 1 for row in mix
    )
