"""Predefined jobs over a directory of corpus tables, each stored as `<name>.parquet`.

- `documents`: `doc_id`, `text`, `lang` and `source`
- `labels`: `doc_id` and `toxic` (0 or 1) for a subset of the documents
- `benchmark`: `item_id` and `text` of the evaluation items that must be excluded from training
- `pages`: `page_id`, `url` and `html` of crawled pages
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, explode, lit, sequence, sha2

from pagelake.llm import (
    boilerplate,
    decontamination,
    language,
    mixing,
    quality,
    repeats,
    toxicity,
)
from pagelake.llm.chunking import resolve_tokenizer_path
from pagelake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from pagelake.llm.shards import write_shards
from pagelake.llm.token_counts import count_tokens
from pagelake.llm.token_ids import Vocabulary
from pagelake.storage.paths import scratch_path, stage

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_VOCABULARY = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)
LANGUAGE_FOLDS = 5
NUM_TOXICITY_CATEGORIES = 3


def load_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 2,048-token context window."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(load_table(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with cyclic source weights 1, 2 and 3."""
    plan = build_mix_plan(load_table(spark, data_dir))
    exploded = plan.withColumn("row", explode(sequence(lit(1), "n_rows")))
    sampled_size = (col("copies") * col("size")).alias("taken")
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word spans and report removal stats and a text hash per document."""
    cleaned = repeats.remove_repeated_spans(load_table(spark, data_dir))
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents as a test set."""
    docs = load_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    model = language.train_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Write all documents as token sequences in training order, and return their index."""
    return shard_documents(load_table(spark, data_dir), output_dir, **options)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, overall and per category learned from the labelled data."""
    docs = load_table(spark, data_dir)
    return toxicity.score_toxicity(docs, build_toxicity_model(spark, data_dir))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is a quality outlier for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = quality.assess_quality(load_table(spark, data_dir))
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% word-bigram similarity, and keep the first of each group."""
    return near_duplicate_groups(
        load_table(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark item."""
    docs = load_table(spark, data_dir)
    matches = decontamination.find_contamination(
        docs, load_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs, matches)


def site_boilerplate(
    spark: SparkSession, data_dir: str, max_ratio: float = 0.05
) -> DataFrame:
    """Extract each page's text, removing lines found on over `max_ratio` of its site's pages."""
    pages = stage(
        boilerplate.page_texts(load_table(spark, data_dir, "pages")), "page-texts"
    )
    return boilerplate.remove_boilerplate(pages, max_ratio)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier chain on labelled documents, splitting the toxic label into categories."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    examples = toxicity.sample_labelled_examples(docs, labels)
    return toxicity.train_toxicity_model(examples, n_kinds=NUM_TOXICITY_CATEGORIES)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix weighted by `SOURCE_WEIGHTS`, with the same total word count as `docs`."""
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, mixing.compute_source_targets(sizes, weights))


def shard_documents(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    **options,
) -> DataFrame:
    """Write shards of `docs` to `output_dir`, which defaults to a new scratch directory.

    `options` are passed to `write_shards`. Increase `stream_buckets` for multi-terabyte corpora.
    """
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir)
    )
    shard_dir = output_dir or scratch_path(docs.sparkSession, "shards")
    return write_shards(docs, vocabulary, shard_dir, **options)
