"""Identify languages with a recurrent network that labels every byte of a text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, lit, row_number, xxhash64

from pagelake.llm.frames import (
    map_slices,
    select_texts,
    deterministic_uniform,
    sanitize_text,
)
from pagelake.llm.recurrent import PADDING, BidirectionalRNN, train
from pagelake.llm.words import to_bytes_and_offsets, find_run_starts, prefix_sums
from pagelake.operators.groups import join_summary
from pagelake.storage.paths import ScratchDir

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 1000

_LETTER_PATTERN = r"\p{L}"
_TRAINING_SEQUENCE_BYTES = 64
_TRAINING_BATCH_SIZE = 128
_EPOCH_STEPS_PER_LANGUAGE = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language identification network and the language label of each output class."""

    languages: tuple[str, ...]
    network: BidirectionalRNN | None

    def label_bytes(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's index and per-byte language probabilities, in chunks for long texts.

        Each text is processed in full in both directions, with the hidden state reset at each end.
        """
        lowercased = pc.ascii_lower(texts).cast(pa.binary())
        data, offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(lowercased, b"", bytes([PADDING]))
        )
        position = 0
        stream = np.frombuffer(data, np.uint8)
        for probs in self.network.label(stream) if self.network else ():
            starts, stops = np.clip(
                [offsets[:-1] - position, offsets[1:] - 1 - position], 0, None
            )
            for text_idx in np.flatnonzero(
                (starts < stops) & (starts < probs.shape[1])
            ).tolist():
                yield text_idx, probs[:, starts[text_idx] : stops[text_idx]]
            position += probs.shape[1]


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    hidden_size: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and `lang` columns of `docs` using backpropagation through time.

    Training runs on the driver until the loss plateaus. Sequences start at random offsets in at
    most `docs_per_language` full texts per language, with languages sampled uniformly. By default,
    `hidden_size` scales with the number of languages. Rows with a null language or no letters are
    ignored, and texts are deduplicated. If there are no training examples, the model labels every
    text as undetermined.
    """
    sample = _sample_training_texts(docs, docs_per_language, seed)
    languages, counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
    if not len(languages):
        return LanguageModel((), None)
    texts = sample["text"].cast(pa.large_string()).combine_chunks()
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    symbols = np.frombuffer(data, np.uint8)
    lang_offsets = prefix_sums(counts)
    rng = np.random.default_rng(seed)
    timesteps = np.arange(_TRAINING_SEQUENCE_BYTES)[:, None]

    def sample_sequences() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        text_indices = rng.integers(lang_offsets[labels], lang_offsets[labels + 1])
        lengths = offsets[text_indices + 1] - offsets[text_indices]
        positions = (rng.integers(lengths) + timesteps) % (lengths + 1)
        sequences = symbols.take(offsets[text_indices] + positions, mode="clip")
        return np.where(positions < lengths, sequences, PADDING), labels

    def sample_batch() -> list[np.ndarray]:
        """Splice sequence pairs at random positions so the network learns language switches."""
        after_splice = timesteps >= rng.integers(
            _TRAINING_SEQUENCE_BYTES, size=_TRAINING_BATCH_SIZE
        )
        return [
            np.where(after_splice, *pair)
            for pair in zip(sample_sequences(), sample_sequences())
        ]

    hidden_size = hidden_size or 8 * math.ceil(math.sqrt(len(languages)))
    network = BidirectionalRNN.random(hidden_size, len(languages), rng)
    train(network, sample_batch, _EPOCH_STEPS_PER_LANGUAGE * len(languages))
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each document, based only on its text.

    The score is the top language's mean probability over all bytes, with ties broken by language
    sort order. Null texts and texts without letters get `und` with score 0. No shuffle is needed.
    """
    languages = np.array([UNDETERMINED, *model.languages], object)

    def predict_batch(doc_ids: pa.Array, has_letter: pa.Array, texts: pa.Array):
        prob_sums = np.zeros((len(texts), len(languages)))
        for text_idx, probs in model.label_bytes(texts):
            prob_sums[text_idx, 1:] += probs.sum(axis=1)
        prob_sums *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        scores = prob_sums.max(axis=1) / np.maximum(prob_sums.sum(axis=1), 1e-9)
        return doc_ids, languages[prob_sums.argmax(axis=1)], scores

    texts = select_texts(docs).select(
        "doc_id", col("text").rlike(_LETTER_PATTERN), "text"
    )
    return map_slices(
        texts, predict_batch, "doc_id long, lang_pred string, score double"
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang` and UTF-8 byte offsets `start` and `stop` for each language span.

    Span boundaries show where a text switches language. Null or empty texts produce no spans.
    """
    languages = np.array(model.languages, object)

    def find_spans(doc_ids: pa.Array, texts: pa.Array):
        chunks = [
            probs.argmax(axis=0).astype(np.int32)
            for _, probs in model.label_bytes(texts)
        ]
        labels = np.concatenate([np.zeros(0, np.int32), *chunks])
        offsets = prefix_sums(pc.binary_length(texts).to_numpy())
        starts = np.union1d(find_run_starts(labels), offsets[offsets < len(labels)])
        stops = starts + np.diff(starts, append=len(labels))
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        doc_starts = offsets[doc_indices]
        return (
            doc_ids.take(doc_indices),
            languages[labels[starts]],
            starts - doc_starts,
            stops - doc_starts,
        )

    return map_slices(
        select_texts(docs),
        find_spans,
        "doc_id long, lang string, start long, stop long",
    )


def _sample_training_texts(
    docs: DataFrame, docs_per_language: int, seed: int
) -> pa.Table:
    """Collect `lang` and `text` for the distinct valid texts with the lowest hashes per language."""
    labelled = docs.select(col("lang").cast("string"), sanitize_text())
    valid_docs = labelled.filter(isnotnull("lang") & col("text").rlike(_LETTER_PATTERN))
    hashed_docs = valid_docs.withColumn("draw", xxhash64(lit(seed), "lang", "text"))
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(deterministic_uniform("draw"), "draw")
    )
    with ScratchDir(docs.sparkSession, "language") as scratch:
        hashes = scratch.stage(hashed_docs.select("lang", "draw").distinct())
        # Downsample first so that little more than the sample is ranked, even for large languages.
        # Stage this step separately, or the window would prevent Spark from splitting the join.
        with_counts = join_summary(hashes, hashes.groupBy("lang").count(), ["lang"])
        downsampled = with_counts.filter(
            deterministic_uniform("draw") * col("count") < 1.25 * docs_per_language + 50
        )
        ranked = scratch.stage(downsampled).withColumn("rank", rank)
        sampled_hashes = scratch.stage(ranked.filter(col("rank") <= docs_per_language))
        sampled_docs = hashed_docs.join(sampled_hashes, "draw", "left_semi").distinct()
        return sampled_docs.toArrow().sort_by(
            [("lang", "ascending"), ("draw", "ascending")]
        )
