"""Remove every passage that occurs more than once in a corpus, using sharded Aho-Corasick automata.

The repeated passages of a large corpus don't fit in one automaton, and scanning every document in
every shard would cost O(documents * shards). Instead, word windows are sharded by their *anchor*
(minimizer), the n-gram in the window with the lowest hash. Identical windows have identical
anchors. Adjacent windows usually share an anchor and are merged into a *segment*, whose text is
stored in the `stretch` column.

1. Split documents into segments and drop those with a unique anchor, which cannot match.
2. Deduplicate the remaining segments, keeping occurrence counts, and partition them by anchor.
3. In each shard, find repeated passages by exact comparison, compile them into an automaton, and
   scan the shard's segments to locate every occurrence.
4. Join the matches back to their documents and remove the matched words.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pagelake.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    ddl_to_arrow_schema,
    join_null_safe,
    select_keyed_texts,
    map_slices,
    build_record_batch,
)
from pagelake.llm.words import (
    TokenizedTexts,
    gram_codes,
    gram_hashes,
    pair_codes,
    find_run_starts,
    sliding_reduce,
)
from pagelake.storage.paths import ScratchDir, stage

WINDOW = 35
ANCHOR_WORDS = 10
SEGMENTS_PER_SHARD = 4000

_MATCH_SCHEMA = "digest binary, start int, stop int"


def remove_repeated_spans(
    docs: DataFrame,
    window_size: int = WINDOW,
    shard_stretches: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed` and the remaining `text` for each row of `docs`.

    A word is removed if it is in a run of `window_size` words that also occurs at another position
    in any document, including its own. All occurrences are removed, and new repeats created by the
    removal are not checked. The remaining words are joined with single spaces. Duplicate rows count
    as repeats of each other. No words are removed from null texts or texts shorter than the window.
    """

    def remove_spans(doc_ids: pa.Array, spans: pa.Array, texts: pa.Array):
        n_words, n_removed, cleaned_texts = [], [], []
        for doc_spans, text in zip(spans, texts.cast(pa.large_binary()).to_pylist()):
            words = remaining_words = text.split()
            if doc_spans.is_valid:
                start_counts, stop_counts = (
                    np.bincount(bound.to_numpy(), minlength=len(words) + 1)
                    for bound in doc_spans.values.flatten()
                )
                remaining_words = list(
                    compress(
                        words, (np.cumsum(start_counts - stop_counts) == 0).tolist()
                    )
                )
            n_words.append(len(words))
            n_removed.append(len(words) - len(remaining_words))
            cleaned_texts.append(b" ".join(remaining_words))
        return doc_ids, n_words, n_removed, cleaned_texts

    spans = repeated_spans(docs, window_size, shard_stretches)
    docs_with_spans = join_null_safe(select_keyed_texts(docs), spans, ROW_KEY, "left")
    schema = "doc_id long, n_words long, n_removed long, text string"
    return map_slices(
        docs_with_spans.select("doc_id", "spans", "text"), remove_spans, schema
    )


def repeated_spans(
    docs: DataFrame,
    window_size: int = WINDOW,
    shard_stretches: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Return `ROW_KEY` and `spans` for each document that contains a repeated passage.

    Spans are zero-based word ranges [`start`, `stop`) and may overlap. Each automaton handles about
    `shard_stretches` segments, which bounds its memory use without affecting the result.
    """
    if min(window_size, shard_stretches) < 1:
        raise ValueError("window and shard_stretches must be positive")
    texts = select_keyed_texts(docs)
    with ScratchDir(docs.sparkSession, "repeats") as scratch:
        anchored_segments = scratch.stage(
            _extract_anchored_segments(texts, window_size)
        )
        shared_anchors = scratch.stage(
            _find_shared_anchors(anchored_segments, shard_stretches)
        )
        candidates = (
            anchored_segments.join(shared_anchors, "anchor")
            .groupBy(*ROW_KEY)
            .agg(
                collect_set(struct("first", "n_windows", "anchor", "crowded")).alias(
                    "wanted"
                )
            )
        )
        segments = scratch.stage(
            _cut(join_null_safe(texts, candidates, ROW_KEY), window_size)
        )
        n_shards = segments.count() // shard_stretches + 1
        matches = scratch.stage(_find_repeated_spans(segments, window_size, n_shards))

        span = struct(
            *[(col("first") + col(bound)).alias(bound) for bound in ("start", "stop")]
        )
        matches_by_doc = segments.join(matches, "digest").groupBy(*ROW_KEY)
        return stage(
            matches_by_doc.agg(collect_set(span).alias("spans")), "repeated-spans"
        )


def _extract_anchored_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per segment, without its text. `variant` is a coarse hash of that text."""
    ngram_size = min(ANCHOR_WORDS, window_size)
    ngrams_per_window = window_size - ngram_size + 1

    def compute_anchors(doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array):
        words = TokenizedTexts.split(texts)
        window_rows, window_starts = words.windows(window_size)
        hashes = gram_hashes(words.hashes(), ngram_size)
        # Pack the position into the low 32 bits of each hash so the minimum also gives the argmin.
        packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchor_idx = sliding_reduce(packed, ngrams_per_window, np.minimum)[
            window_starts
        ].astype(np.uint32)
        run_starts = find_run_starts(anchor_idx)
        rows = window_rows[run_starts]
        starts = window_starts[run_starts]
        n_windows = np.diff(run_starts, append=len(anchor_idx))
        hash_sums = np.cumulative_sum(hashes, include_initial=True)
        variant = (
            hash_sums[starts + n_windows + ngrams_per_window - 1] - hash_sums[starts]
        ).astype(np.int16)
        keys = doc_ids.take(rows), text_hashes.take(rows)
        anchors = hashes[anchor_idx[run_starts]].view(np.int64)
        return *keys, anchors, starts - words.bounds[rows], n_windows, variant

    schema = f"{ROW_KEY_SCHEMA}, anchor long, first int, n_windows int, variant short"
    return map_slices(texts, compute_anchors, schema)


def _find_shared_anchors(segments: DataFrame, shard_stretches: int) -> DataFrame:
    """Find anchors shared by multiple segments. `crowded` flags too many variants for one shard."""
    n_variants = approx_count_distinct("variant", rsd=0.3)
    is_skewed = n_variants > min(shard_stretches, 1 << 13)
    anchor_counts = segments.groupBy("anchor").agg(
        count("*").alias("n"), is_skewed.alias("crowded")
    )
    return anchor_counts.filter("n > 1").drop("n")


def _cut(candidates: DataFrame, window_size: int) -> DataFrame:
    """Extract the text of each candidate segment, with a single space on both sides of every word.

    Segments with a skewed (`crowded`) anchor are split into individual windows, each keyed by its
    own hash. This spreads them across all shards while keeping identical windows co-located.
    """

    def extract_segments(
        doc_ids: pa.Array, text_hashes: pa.Array, candidates: pa.Array, texts: pa.Array
    ):
        rows = []
        offsets = []
        anchors = []
        digests = []
        segments = []
        for row_idx, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            words = text.split()
            fields = (
                f.to_numpy(zero_copy_only=False)
                for f in candidates[row_idx].values.flatten()
            )
            for start, n_windows, anchor, is_skewed in zip(
                *map(np.ndarray.tolist, fields)
            ):
                step = 1 if is_skewed else n_windows
                for offset in range(start, start + n_windows, step):
                    segment = b" %b " % b" ".join(
                        words[offset : offset + step + window_size - 1]
                    )
                    digest = blake2b(segment, digest_size=16).digest()
                    rows.append(row_idx)
                    offsets.append(offset)
                    anchors.append(int.from_bytes(digest[:7]) if is_skewed else anchor)
                    digests.append(digest)
                    segments.append(segment)
        return (
            doc_ids.take(rows),
            text_hashes.take(rows),
            offsets,
            anchors,
            digests,
            segments,
        )

    schema = f"{ROW_KEY_SCHEMA}, first int, anchor long, digest binary, stretch binary"
    return map_slices(
        candidates.select(*ROW_KEY, "wanted", "text"),
        extract_segments,
        schema,
        slice_bytes=1 << 19,
    )


def _find_repeated_spans(
    segments: DataFrame, window_size: int, n_shards: int
) -> DataFrame:
    """Find the repeated words in each distinct segment. They form one span around its anchor."""
    arrow_schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def match_shard(shard: pa.Table) -> pa.Table:
        words = TokenizedTexts.split(shard["stretch"].combine_chunks())
        passages = find_repeated_passages(words, shard["count"].to_numpy(), window_size)
        if not passages:
            return arrow_schema.empty_table()
        starts, stops = locate_passages(passages, words)
        match_rows = words.owners[starts]
        run_starts = find_run_starts(match_rows)
        segment_offsets = words.bounds[match_rows[run_starts]]
        columns = (
            shard["digest"].combine_chunks().take(match_rows[run_starts]),
            np.minimum.reduceat(starts, run_starts) - segment_offsets,
            np.maximum.reduceat(stops, run_starts) - segment_offsets,
        )
        return pa.Table.from_batches([build_record_batch(columns, arrow_schema)])

    segment_counts = segments.groupBy("anchor", "digest", "stretch").count()
    sharded = segment_counts.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(match_shard, _MATCH_SCHEMA)


def find_repeated_passages(
    words: TokenizedTexts, segment_counts: np.ndarray, window_size: int
) -> list[bytes]:
    """Return passages that together contain each repeated window in the segments exactly once.

    Adjacent windows are merged into one passage only if they always occur together, so an
    occurrence of any window implies an occurrence of its whole passage.
    """
    window_rows, window_starts = words.windows(window_size)
    window_ids = gram_codes(words.codes(), window_size)[window_starts]
    weights = segment_counts[window_rows]
    window_counts = np.bincount(window_ids, weights)[window_ids]
    is_adjacent = window_rows[:-1] == window_rows[1:]
    pair_ids = pair_codes(window_ids[:-1], window_ids[1:])
    pair_counts = np.bincount(pair_ids, weights[1:] * is_adjacent)[pair_ids]
    can_merge = (
        is_adjacent
        & (pair_counts == window_counts[:-1])
        & (pair_counts == window_counts[1:])
    )

    first_windows = np.flatnonzero(np.append(True, ~can_merge) & (window_counts > 1))
    last_windows = np.flatnonzero(np.append(~can_merge, True) & (window_counts > 1))
    unique_idx = np.unique(window_ids[first_windows], return_index=True)[1]
    starts = words.starts[window_starts[first_windows[unique_idx]]] - 1
    ends = words.ends[window_starts[last_windows[unique_idx]] + window_size - 1] + 1
    return [words.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def locate_passages(
    passages: list[bytes], words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop word indices of every passage match, in stream order."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage in passages:
        automaton.add_word(passage.decode("latin-1"), passage.count(b" ") - 1)
    automaton.make_automaton()
    matches = list(automaton.iter(words.data.decode("latin-1")))
    ends, n_words = np.array(matches, np.int64).reshape(-1, 2).T
    stops = np.searchsorted(words.ends, ends) + 1
    return stops - n_words, stops
