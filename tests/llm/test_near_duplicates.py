"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from pagelake.llm import jobs, near_duplicates
from pagelake.llm.components import EDGE_SCHEMA, connected_components
from pagelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from pagelake.llm.sketches import EMPTY_BIN, ShingleSets
from pagelake.llm.words import TokenizedTexts
from pagelake.storage.paths import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    collect_sorted_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows


def reference_clusters(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        passes_size_filter = 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b), 1)
        if (
            passes_size_filter
            and id_b not in groups[id_a]
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def replace_words(words, n_changes, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = random_words(rng, 1)[0]
    return words


@pytest.mark.parametrize("n_words", [3, 30, 3000])
def test_sketches_are_dense_and_give_unbiased_jaccard_estimates(n_words):
    words = [f"w{n}" for n in range(n_words * 4 // 3)]
    texts = pa.array([" ".join(words[:n_words]), " ".join(words[-n_words:]), ""])
    shingles = ShingleSets.hashed(TokenizedTexts.split(texts), 1)
    sketches = [shingles.sketch(64, seed) for seed in range(150)]
    assert all(
        (sketch[:2] != EMPTY_BIN).all() and (sketch[2] == EMPTY_BIN).all()
        for sketch in sketches
    )
    estimates = [np.mean(sketch[0] == sketch[1]) for sketch in sketches]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.std(estimates) < 1.2 * (0.25 / 64) ** 0.5


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(17).sample(range(60), 60)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(500, leaf) for leaf in range(100, 160)] * 2
    with ScratchDir(spark, "test") as scratch:
        roots = connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), scratch, task_links=20
        )
        expected = [(n, 0) for n in range(1, 60)] + [
            (n, 100) for n in [*range(101, 160), 500]
        ]
        assert collect_sorted_rows(roots) == expected


@pytest.mark.parametrize(("width", "block_docs"), [(2, 8), (5, 1024)])
def test_groups_match_reference_even_when_split_across_blocks(spark, width, block_docs):
    rng = random.Random(width)
    base = random_words(rng, 100)
    header = random_text(rng, 80)
    edit_chain = [random_words(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 8 // width, rng))
    boundary_words = random_words(rng, 9 + width)
    texts = [
        " ".join(replace_words(base, rng.randint(0, 18 // width), rng))
        for _ in range(90)
    ]
    texts += [f"{header} {random_text(rng, rng.randint(5, 30))}" for _ in range(40)]
    texts += [
        " ".join(words)
        for words in [
            *edit_chain,
            boundary_words,
            boundary_words[:-2],
            boundary_words[3:],
        ]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *[random_text(rng, 20_000)] * 2,
    ]
    rows = list(zip(rng.sample(range(-50, 950), len(texts)), texts))
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(width), block_docs
    )
    assert collect_sorted_rows(groups) == reference_clusters(rows, width)


@pytest.mark.parametrize("bridged", [False, True])
def test_large_clusters_sharing_buckets_avoid_all_pairs_comparison(
    spark, monkeypatch, bridged
):
    rng = random.Random(20)
    words = random_words(rng, 240)
    cluster_bases = [words[:200], words[34:234]]
    members = [
        replace_words(base, 1, rng) for base in cluster_bases for _ in range(300)
    ]
    outliers = [
        replace_words(base, 30, rng) for base in cluster_bases for _ in range(4)
    ]
    bridge = [words[8:208], words[26:226]] * bridged
    rows = list(enumerate(map(" ".join, members + outliers + bridge)))

    tile_row_counts = []
    original_verify = near_duplicates._CandidateVerifier._verify

    def verify_spy(verifier, tiles, candidates):
        tile_row_counts.append(tiles.distinct().count())
        return original_verify(verifier, tiles, candidates)

    monkeypatch.setattr(near_duplicates._CandidateVerifier, "_verify", verify_spy)
    groups = collect_sorted_rows(
        near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(1), block_docs=32
        )
    )
    assert groups == reference_clusters(rows, 1)
    assert groups[300][2] == (0 if bridged else 300)
    assert sum(tile_row_counts) < 6 * len(rows)


def generate_templated_pages(n_pages: int) -> list[tuple]:
    """Generate pages with a long shared header and six slots, each filled with one of 30 phrases."""
    rng = random.Random(31)
    header = random_text(rng, 100)
    slots = [[random_text(rng, 15) for _ in range(30)] for _ in range(6)]
    return [(n, " ".join([header, *map(rng.choice, slots)])) for n in range(n_pages)]


def test_templated_page_candidates_are_pruned_before_text_comparison(
    spark, monkeypatch
):
    rows, pair_counts, original_verify = (
        generate_templated_pages(1500),
        [],
        near_duplicates._CandidateVerifier._verify,
    )
    rows += [(2000 + n, text.rsplit(" ", 36)[0]) for n, text in rows[:40]]

    def verify_spy(verifier, tiles, candidates):
        sizes = tiles.distinct().groupBy("tile").count()
        pair_counts.append(sizes.selectExpr("sum(count * (count - 1) / 2)").first()[0])
        return original_verify(verifier, tiles, candidates)

    monkeypatch.setattr(near_duplicates._CandidateVerifier, "_verify", verify_spy)
    groups = collect_sorted_rows(
        near_duplicate_groups(documents(spark, rows), SimilarityConfig(2))
    )
    assert groups == reference_clusters(rows, 2)
    first_pass_pairs, second_pass_pairs = pair_counts
    assert first_pass_pairs < near_duplicates.BLOCK_DOCS * len(rows)
    assert second_pass_pairs < 0.1 * len(rows) ** 2 / 2


def test_sketches_at_similarity_threshold_meet_minimum_agreement():
    words = [f"w{n}" for n in range(1000)]
    config = SimilarityConfig(1)
    shingles = ShingleSets.hashed(
        TokenizedTexts.split(pa.array(map(" ".join, [words[:900], words[100:]]))), 1
    )
    agreements = [
        np.equal(*shingles.sketch(config.n_bins, seed)).sum() for seed in range(2000)
    ]
    assert 0.6 * config.n_bins < config.least_agreement <= min(agreements)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(18)
    first, second, third = (random_text(rng, 100) for _ in range(3))
    expected_rows = [
        (1, first),
        (1, second),
        (None, third),
        (2, None),
        (3, None),
        (4, " "),
    ]
    duplicate_rows = [(1, first), (5, f"{first} more"), (None, second), (None, third)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_keeps_unrelated_texts_with_null_ids_despite_32_bit_hash_collision(spark):
    texts = spark.range(400_000).selectExpr("md5(string(id)) AS text")
    texts_by_hash = texts.groupBy(F.hash("text")).agg(
        collect_list("text").alias("texts")
    )
    colliding_texts = texts_by_hash.filter("size(texts) > 1").first().texts
    assert (
        drop_near_duplicates(
            documents(spark, [(None, text) for text in colliding_texts])
        ).count()
        == 2
    )


def test_empty_table_has_no_groups(spark):
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, []))) == []


def test_band_count_is_minimum_that_meets_miss_rate():
    config = SimilarityConfig(threshold=0.7, band_bins=4, miss_rate=1e-3)
    assert (1 - 0.7**4) ** config.n_bands <= 1e-3 < (1 - 0.7**4) ** (config.n_bands - 1)


def test_job_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert collect_sorted_rows(
        jobs.near_duplicates(spark, sample_dir)
    ) == reference_clusters(rows, 2)
