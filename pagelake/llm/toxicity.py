"""Score documents by toxicity category with a chain of linear classifiers.

Each classifier uses word and word-prefix features, plus the probabilities of earlier categories.
The last category is the overall toxicity label. Features are binary (presence, not frequency), so
a slur carries the same weight in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from pagelake.llm.frames import (
    SLICE_BYTES,
    map_slices,
    slice_batches,
    select_texts,
    deterministic_uniform,
    sanitize_text,
)
from pagelake.llm.logistic import (
    MIN_LIFT,
    SparseDataset,
    ChainClassifier,
    select_features,
    fit_chain,
    predict_chain,
)
from pagelake.llm.words import TokenizedTexts, mix, prefix_sums
from pagelake.storage.paths import ScratchDir, stage

EXAMPLES_PER_CLASS = 10_000
THRESHOLD = 0.5

_PREFIX_BYTES = (4, 5, 6)
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A chain with one classifier per category. `vocabulary` holds the sorted feature hashes."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: list[ChainClassifier]

    def probabilities(self, text: Column) -> Column:
        """Return an array column with the probability of each category."""

        @arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            predictions = [np.zeros((0, len(self.links)))]
            for batch in slice_batches(
                [pa.record_batch([texts], ["text"])], SLICE_BYTES
            ):
                feature_coords = _lookup_features(batch["text"], self.vocabulary)
                predictions.append(
                    predict_chain(self.links, *feature_coords, batch.num_rows)
                )
            offsets = np.arange(len(texts) + 1) * len(self.links)
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(predictions).ravel()
            )

        return predict(text)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    per_class: int = EXAMPLES_PER_CLASS,
) -> DataFrame:
    """Return a stratified sample of labelled documents: `text`, 0/1 `categories` and `weight`.

    At most `per_class` documents are sampled per overall label, and `weight` corrects for the
    unequal sampling rates. Rows with a null overall label or no matching document are skipped, and
    other null categories count as 0. Examples are deduplicated by text, keeping the maximum of
    each label.
    """
    label_col = categories[-1]

    def aggregate_labels(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
        flags = [
            F.max(coalesce(col(name).cast("int"), lit(0))) > 0 for name in categories
        ]
        label_aggs = [
            flag.cast("int").alias(name) for flag, name in zip(flags, categories)
        ]
        return df.groupBy(key).agg(*label_aggs, *extra_aggs)

    doc_labels = aggregate_labels(labels.dropna(subset=["doc_id", label_col]), "doc_id")
    class_counts = dict(doc_labels.groupBy(label_col).count().collect())
    rates = [min(1.0, per_class / class_counts.get(label, 1)) for label in (0, 1)]
    rate = lit(rates)[col(label_col)]
    rand = deterministic_uniform("doc_id")
    candidates = doc_labels.filter(rand < rate)
    clean, toxic = (
        candidates.filter(col(label_col) == label).orderBy(rand) for label in (0, 1)
    )
    sampled_labels = clean.limit(per_class).union(toxic.limit(per_class))
    texts = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    return stage(
        aggregate_labels(texts, "text").withColumn("weight", max(rates) / rate),
        "examples",
    )


def with_seeded_categories(
    examples: DataFrame, seeds: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, list[str]]:
    """Derive category labels from `toxic`; return the examples and the categories in chain order.

    A toxic example is assigned every category with a matching seed word, or `other_abuse` if none
    match. Seed words never make an example toxic and are not used for scoring.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    is_toxic = col("toxic") == 1
    flags = {
        name: is_toxic & arrays_overlap(words, lit(list(terms)))
        for name, terms in seeds.items()
    }
    seeded = examples.withColumns(
        {name: flag.cast("int") for name, flag in flags.items()}
    )
    is_other = is_toxic & (sum(map(col, seeds), lit(0)) == 0)
    return seeded.withColumn("other_abuse", is_other.cast("int")), [
        *seeds,
        "other_abuse",
        "toxic",
    ]


def train_toxicity_model(
    examples: DataFrame,
    categories: Sequence[str] = ("toxic",),
    n_folds: int = 4,
    n_kinds: int = 0,
) -> ToxicityModel:
    """Fit a classifier chain to the output of `sample_labelled_examples`.

    Set `n_kinds` when only the overall label is available. The chain then starts with that many
    inferred categories (`kind_1`, `kind_2`, ...), found by clustering words that co-occur in the
    toxic examples.

    Features are counted on the executors, and only those associated with toxic texts are collected
    to the driver for each example. There is no cap on how many of them the model uses. A category
    with no positive examples, including every category of an empty sample, gets a probability
    near 0 for all texts.
    """
    vocabulary, n_candidates = _select_features(examples, categories[-1])

    def vectorize(
        text_hashes: pa.Array, weights: pa.Array, labels: pa.Array, texts: pa.Array
    ):
        rows, columns = _lookup_features(texts, vocabulary)
        offsets = prefix_sums(np.bincount(rows, minlength=len(texts)))
        return text_hashes, weights, labels, pa.ListArray.from_arrays(offsets, columns)

    vectorized = map_slices(
        examples.select(xxhash64("text"), "weight", array(*categories), "text"),
        vectorize,
        "draw long, weight double, labels array<int>, features array<int>",
    )
    text_hashes, weights, labels, features = (
        column.combine_chunks()
        for column in vectorized.toArrow().sort_by("draw").columns
    )
    rows = features.value_parent_indices().to_numpy()
    columns = features.flatten().to_numpy()
    dataset = SparseDataset(
        rows, columns, len(vocabulary), weights.to_numpy(), n_candidates
    )
    targets = labels.flatten().to_numpy().reshape(-1, len(categories)).astype(float)
    targets = np.hstack(
        [_cluster_toxic_examples(dataset, targets[:, -1], n_kinds), targets]
    )
    classifiers = fit_chain(dataset, targets, text_hashes.to_numpy() % n_folds)

    is_used = np.any([clf.feature_weights for clf in classifiers], axis=0)
    classifiers = [
        replace(clf, feature_weights=clf.feature_weights[is_used])
        for clf in classifiers
    ]
    cluster_names = (f"kind_{i + 1}" for i in range(n_kinds))
    return ToxicityModel(
        (*cluster_names, *categories), vocabulary[is_used], classifiers
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `p_<category>` probability per category and a `toxic` flag for every row.

    A row is toxic if the last category's probability exceeds `threshold`. Null or empty texts have
    no features and get the model's base rates. Does not shuffle.
    """
    scored = select_texts(docs).select(
        "doc_id", model.probabilities(col("text")).alias("p")
    )
    columns = [
        col("p")[i].alias(f"p_{name}") for i, name in enumerate(model.categories)
    ]
    return scored.select(
        "doc_id", *columns, (element_at("p", -1) > threshold).alias("toxic")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag as toxic, keeping all columns."""
    return docs.filter(
        element_at(model.probabilities(sanitize_text()), -1) <= threshold
    )


def _cluster_toxic_examples(
    dataset: SparseDataset, labels: np.ndarray, n_kinds: int
) -> np.ndarray:
    """Return an example-by-cluster membership matrix, with the largest cluster first.

    An example is a member if it is toxic and has one of the cluster's features. Features are
    clustered by the examples they occur in, using spherical k-means. Centroids are initialized
    greedily: the most frequent feature first, then those covering the most remaining examples.
    """
    features = dataset.only(
        select_features(dataset, labels, np.ones(len(labels), bool))
    )
    if not (n_kinds and features.n_columns):
        return np.zeros((len(labels), n_kinds))
    scale = features.totals(labels) ** -0.5

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        sums = np.stack(
            [
                features.row_totals(scale * (assignments == k)) * labels
                for k in range(n_kinds)
            ]
        )
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)

    assignments, best_score = np.full(features.n_columns, -1), 0.0
    for cluster in range(n_kinds):
        uncovered_counts = features.totals(
            labels * ~compute_centroids(assignments).any(axis=0)
        )
        assignments[np.argmax(np.where(assignments < 0, uncovered_counts, -1))] = (
            cluster
        )
    while True:
        similarity = np.stack(
            [features.totals(c) * scale for c in compute_centroids(assignments)]
        )
        if similarity.max(axis=0).sum() <= best_score:
            membership = compute_centroids(assignments) > 0
            return membership[np.argsort(-membership.sum(axis=1), kind="stable")].T
        assignments, best_score = (
            similarity.argmax(axis=0),
            similarity.max(axis=0).sum(),
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word and, if long enough, its prefixes."""
    words = TokenizedTexts.normalised(texts)
    text_indices = words.owners
    lengths = words.ends - words.starts
    rows, hashes = [text_indices], [words.hashes()]
    for n_bytes in _PREFIX_BYTES:
        rows.append(text_indices[lengths >= n_bytes])
        hashes.append(mix(words.prefixes(n_bytes)[lengths >= n_bytes]))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _lookup_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, `vocabulary` index) pairs found in `texts`, sorted by row."""
    rows, hashes = _extract_features(texts)
    hash_mask = (1 << _FILTER_BITS) - 1
    prefilter = np.zeros(hash_mask + 1, bool)
    prefilter[vocabulary & hash_mask] = True
    is_candidate = prefilter[hashes & hash_mask]
    indices = np.searchsorted(vocabulary[:-1], hashes[is_candidate])
    pairs = np.unique(
        (rows[is_candidate] << 32 | indices)[
            vocabulary[indices] == hashes[is_candidate]
        ]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _select_features(examples: DataFrame, label_col: str) -> tuple[np.ndarray, int]:
    """Return the sorted hashes of features with high toxic-class lift, and the candidate count."""

    def count_features(labels: pa.Array, texts: pa.Array):
        rows, hashes = _extract_features(texts)
        occurrences = pa.table(
            {"row": rows, "feature": hashes, "toxic": labels.take(rows)}
        )
        distinct = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([])
        aggs = [("toxic", "count"), ("toxic", "sum")]
        doc_freq = distinct.group_by("feature", use_threads=False).aggregate(aggs)
        return [
            doc_freq[name].combine_chunks()
            for name in ("feature", "toxic_count", "toxic_sum")
        ]

    n_total, n_toxic = examples.agg(count("*"), count_if(col(label_col) == 1)).first()
    counts = map_slices(
        examples.select(label_col, "text"),
        count_features,
        "feature long, n int, toxic int",
    )
    totals = counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    toxic_count = col("toxic")
    clean_count = col("n") - col("toxic")
    lift = toxic_count / (n_toxic + 1) / ((clean_count + 0.5) / (n_total - n_toxic + 1))
    with ScratchDir(examples.sparkSession, "features") as scratch:
        frequent, metrics = scratch.stage_and_tally(
            totals.filter("n > 2"), n_features=count("*")
        )
        selected = (
            frequent.filter((toxic_count > 2) & (lift >= MIN_LIFT))
            .select("feature")
            .toArrow()
        )
    return np.sort(selected["feature"].to_numpy()), metrics["n_features"]
