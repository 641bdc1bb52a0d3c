"""Pipeline that turns raw documents into token shards in training order.

Each stage takes the session, the documents output by the previous stage, and the directory of the
corpus tables, which contains the labels and benchmark items. Every stage except the last preserves
its input columns, whatever their names. Texts are never truncated, and an empty input produces an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.llm import jobs
from pagelake.llm.decontamination import drop_contaminated, find_contamination
from pagelake.llm.mixing import apply_mix
from pagelake.llm.near_duplicates import drop_near_duplicates
from pagelake.llm.toxicity import drop_toxic
from pagelake.storage.paths import ScratchDir, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents.

    Null or empty texts have no features and are scored at the base rate. A probability of exactly
    0.5 is not flagged. Duplicate rows and rows with a null id are scored like any other.
    """
    return drop_toxic(docs, jobs.build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates sharing at least 80% of five-word shingles.

    The document with the smallest id is kept (nulls last), with ties broken by a hash of the text.
    The threshold is inclusive. Texts without words never match as near-duplicates, but rows with
    the same id and text are still deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 20% of the item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Rows that only share
    an id, or have a null id, are each evaluated on their own text.
    """
    return drop_contaminated(
        docs, find_contamination(docs, jobs.load_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count.

    Null is treated as its own source, and a null text has zero words. Duplicate rows are sampled
    together, and ties between documents of equal size are broken by hash for reproducibility.
    """
    return apply_mix(docs, jobs.build_mix_plan(docs))


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token shards, by default to scratch space, and return their sequence index.

    All rows, including duplicates, are written in keyed-hash order. A null or empty text is encoded
    as just the end-of-document token, and a long text spans multiple sequences.
    """
    return jobs.shard_documents(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_shards", write_token_shards),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all stages to `documents`, and return the index of the shards in `output_dir`.

    Intermediate results are materialized as Parquet, so losing an executor does not rerun a stage.
    """
    *filter_stages, (_, write_shards) = STAGES
    docs = jobs.load_table(spark, sf_dir)
    with ScratchDir(spark, "corpus") as scratch:
        for stage_name, stage_fn in filter_stages:
            with scratch_scope(spark):
                docs = scratch.stage(stage_fn(spark, docs, sf_dir), stage_name)
        return write_shards(spark, docs, sf_dir, output_dir)
