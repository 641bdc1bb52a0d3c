"""Tests that the pipeline filters out injected bad documents and writes clean ones to shards."""

import random
import shutil
from collections import Counter

import pytest

import corpus_pipeline
from pagelake.llm import jobs
from pagelake.llm.shards import read_layout, read_sequences
from tests.llm.corpus import (
    documents,
    collect_sorted_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus where source `b` has twice the weight of `a` but as many words. Toxic text is synthetic."""
    rng = random.Random(19)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 30)
    clean = [(n, random_text(rng, 60), "en", "ab"[n % 2]) for n in range(240)]
    toxic = [(n, f"{random_text(rng, 60)} zorgla", "en", "b") for n in range(300, 340)]
    duplicates = [
        (400 + n, text + " more" * (n % 2), "en", "b") for n, text, *_ in clean[:10]
    ]
    contaminated_or_null = [
        (500, f"{random_text(rng, 40)} {benchmark_text.title()}", "en", "b"),
        (600, None, None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + toxic + duplicates + contaminated_or_null)
    )
    labels = [(row[0], int(row in toxic)) for row in clean + toxic[:25]]
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_shards_contain_weighted_mix_of_clean_documents(spark, corpus, tmp_path):
    index = corpus_pipeline.run_pipeline(spark, corpus, str(tmp_path)).collect()
    written_ids = {doc_id for row in index for doc_id in row.doc_ids}
    assert written_ids <= set(range(240))
    assert Counter(doc_id % 2 for doc_id in written_ids) == {0: 80, 1: 120}
    assert len(list(read_sequences(str(tmp_path)))) == len(index)


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES) - 1))
def test_stage_preserves_schema_of_empty_table(spark, corpus, stage):
    empty_docs = with_conflicting_columns(documents(spark, []))
    result = corpus_pipeline.STAGES[stage][1](spark, empty_docs, corpus)
    assert (result.dtypes, result.collect()) == (empty_docs.dtypes, [])


def write_corpus_with_documents(
    spark, corpus: str, output_dir, rows: list[tuple]
) -> str:
    """Copy the labels and benchmark from `corpus`, write `rows` as documents and return the path."""
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copytree(f"{corpus}/{name}", output_dir / name)
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


def test_empty_corpus_produces_valid_output_with_no_shards(spark, corpus, tmp_path):
    data_dir = write_corpus_with_documents(spark, corpus, tmp_path, [])
    shards_dir = f"{tmp_path}/shards"
    assert corpus_pipeline.run_pipeline(spark, data_dir, shards_dir).isEmpty()
    assert list(read_sequences(shards_dir)) == []


def test_pipeline_and_jobs_handle_long_whitespace_and_duplicate_rows(
    spark, corpus, tmp_path
):
    rows = [(1, f"a{' ' * 2_000_000}b", "en")] * 2 + [(None, "c", "en"), (2, None)]
    data_dir = write_corpus_with_documents(spark, corpus, tmp_path, rows)
    shards_dir = f"{tmp_path}/shards"
    index = corpus_pipeline.run_pipeline(spark, data_dir, shards_dir).collect()
    assert {doc_id for row in index for doc_id in row.doc_ids} == {1, 2, None}
    assert read_layout(shards_dir).n_tokens == 2_000_001 + 1 + 3

    for job in (
        jobs.token_counts,
        jobs.substring_dedup,
        jobs.language_id,
        jobs.quality_outliers,
    ):
        assert [row[0] for row in collect_sorted_rows(job(spark, data_dir))] == [
            None,
            1,
            1,
            2,
        ]
