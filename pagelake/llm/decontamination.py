"""Find documents that contain a benchmark item, even if reformatted or slightly reworded.

Executors embed the items and, in one pass over the corpus, the item-sized windows of the documents.
A join on their LSH keys generates candidate pairs, each verified against the full item. Two hash
filters prune nearly all windows before embedding and nearly all keys before the join, with no false
negatives. Only the filters are broadcast, and their size is bounded regardless of benchmark size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from pagelake.llm.edit_search import (
    MAX_PASSAGE_WORDS,
    PassageLengthGroup,
    HashFilter,
    RandomWalks,
    closest_match,
    key_bitmask,
)
from pagelake.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_null_safe,
    select_keyed_rows,
    select_keyed_texts,
    map_rows,
    map_slices,
    map_slices_with_setup,
    sanitize_text,
)
from pagelake.llm.words import TokenizedTexts, gram_hashes, find_run_starts
from pagelake.storage.paths import ScratchDir, stage

# Maximum number of 8-byte slots in each of the two hash filters.
MAX_SLOTS = 1 << 22

_SLOTS_PER_WORD = 32
_EXCERPT_SCHEMA = f"{ROW_KEY_SCHEMA}, first_word long, excerpt string, keys array<long>"
_MATCH_SCHEMA = f"{ROW_KEY_SCHEMA}, wording long, edits int, end_word int"


@dataclass(frozen=True)
class MatchTolerance:
    """The word-level edit distance threshold and target recall for finding items in documents.

    Words are lowercased alphanumeric runs, and up to `edit_share` of an item's words may be
    inserted, substituted or deleted. Exact copies are always found. Copies at the edit limit are
    found with a probability of about `recall` or higher, regardless of edit type. Every item with
    at least one word is searched for, so exclude items short enough to match by chance.
    """

    edit_share: float = 0.2
    recall: float = 0.99

    def __post_init__(self):
        if not (0 <= self.edit_share <= 0.3 and 0 < self.recall < 1):
            raise ValueError("need 0 <= edit_share <= 0.3 and 0 < recall < 1")

    def max_edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed in `n_words` words."""
        return int(self.edit_share * n_words + 1e-9)

    def length_class(self, width: int) -> PassageLengthGroup:
        """Return the length group for passages of `width` words."""
        return PassageLengthGroup(width, self.max_edits(width))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    max_slots: int = MAX_SLOTS,
) -> DataFrame:
    """Return `ROW_KEY` and `item_id` for every match, verified exactly against the full item.

    `edits` is the minimum edit distance and `end_word` the exclusive end index of that match, the
    earliest among ties. `benchmark` needs `item_id` and `text`. Items with identical words are all
    reported, duplicate rows are reported once, and texts with no words match nothing. Setting
    `max_slots` below the benchmark's word count is slower but does not change the result.
    """
    with ScratchDir(docs.sparkSession, "leaks") as scratch:
        items = _normalize_items(benchmark)
        deduplicated = items.drop("item_id").distinct()
        unique_items = scratch.stage(
            deduplicated.withColumn("wording", monotonically_increasing_id())
        )
        plan = _SearchPlan.calibrated(unique_items, tolerance)
        item_hashes = scratch.stage(plan.embed(unique_items))
        filters = docs.sparkSession.sparkContext.broadcast(
            plan.marks(item_hashes, max_slots)
        )
        raw_excerpts = plan.excerpts(select_keyed_texts(docs), filters)
        excerpts = scratch.stage(
            raw_excerpts.withColumn("excerpt_id", monotonically_increasing_id())
        )
        filters.destroy()

        candidates = (
            excerpts.select("excerpt_id", explode("keys").alias("hash"))
            .join(item_hashes.filter("is_key"), "hash")
            .select("excerpt_id", "wording")
            .distinct()
        )
        matches = plan.verify(
            candidates.join(excerpts, "excerpt_id").join(unique_items, "wording")
        )
        item_matches = matches.join(
            unique_items.join(items, "item").select("wording", "item_id"), "wording"
        )
        closest = F.min(struct("edits", "end_word")).alias("closest")
        best_matches = item_matches.groupBy(*ROW_KEY, "item_id").agg(closest)
        return stage(best_matches.select(*ROW_KEY, "item_id", "closest.*"), "leaks")


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the minimum `edits` for each row of `docs`."""
    match_stats = matches.groupBy(*ROW_KEY).agg(
        count("*").alias("n"), F.min("edits").alias("edits")
    )
    return join_null_safe(
        select_keyed_texts(docs), match_stats, ROW_KEY, "left"
    ).select(
        "doc_id",
        isnotnull("n").alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        "edits",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item, preserving all columns."""
    contaminated_keys = matches.select(struct(*ROW_KEY).alias("key"))
    return (
        select_keyed_rows(docs)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _normalize_items(benchmark: DataFrame) -> DataFrame:
    """Normalize each `item` to space-separated words and add the `widths` of its passages.

    An item is one passage, unless it is too long for a random walk to stay aligned. It is then
    split, and any match must contain at least one passage within its share of the edit budget.
    """

    def normalize_slice(item_ids: pa.Array, texts: pa.Array):
        items = _split_into_words(texts)
        passages = (
            np.array_split(range(len(words)), _count_passages(len(words)))
            for words in items
        )
        return (
            item_ids,
            list(map(b" ".join, items)),
            [list(map(len, splits)) for splits in passages],
        )

    texts = benchmark.select(col("item_id").cast("long"), sanitize_text())
    normalized = map_slices(
        texts, normalize_slice, "item_id long, item string, widths array<int>"
    )
    return normalized.filter("item != ''")


def _count_passages(n_words: int) -> int:
    return max(1, -(-n_words // MAX_PASSAGE_WORDS))


def _split_into_words(texts: pa.Array) -> list[list[bytes]]:
    tokens = TokenizedTexts.normalised(texts)
    flat_words = tokens.cut(tokens.starts, tokens.ends).to_numpy(zero_copy_only=False)
    return [words.tolist() for words in np.split(flat_words, tokens.bounds[1:-1])]


@dataclass(frozen=True)
class _SearchPlan:
    """Search parameters per passage width: random walk batch count and longest item in words."""

    tolerance: MatchTolerance
    n_batches: dict[int, int]
    longest: dict[int, int]
    n_words: int

    @classmethod
    def calibrated(
        cls, unique_items: DataFrame, tolerance: MatchTolerance
    ) -> _SearchPlan:
        def calibrate(groups: Iterator[tuple]) -> Iterator[tuple]:
            for width, *stats in groups:
                yield width, tolerance.length_class(width).calibrate(
                    tolerance.recall
                ), *stats

        n_words = expr(
            "aggregate(widths, 0, (total, width) -> total + width) AS n_words"
        )
        passages = unique_items.select(n_words, "widths").selectExpr(
            "*", "explode(widths) AS width"
        )
        stats = passages.groupBy("width").agg(F.max("n_words"), F.sum("width"))
        repartitioned = stats.repartition(
            unique_items.sparkSession.sparkContext.defaultParallelism
        )
        rows = map_rows(
            repartitioned, calibrate, "width int, n_batches int, longest int, n long"
        ).collect()
        by_width = [
            {row.width: row[name] for row in rows} for name in ("n_batches", "longest")
        ]
        return cls(tolerance, *by_width, sum(row.n for row in rows))

    def walks(self, width: int) -> RandomWalks:
        return RandomWalks.draw(width, range(self.n_batches[width]))

    def embed(self, unique_items: DataFrame) -> DataFrame:
        """Return the `hash` and bitmask (`mark`) of each unique item's LSH keys and word n-grams."""

        def setup():
            get_walks = cache(self.walks)

            def embed_slice(ids: pa.Array, width_lists: pa.Array, items: pa.Array):
                hashes = TokenizedTexts.split(items).hashes()
                widths = width_lists.flatten().to_numpy()
                wording_ids = np.repeat(
                    ids.to_numpy(), width_lists.value_lengths().to_numpy()
                )
                starts, parts = np.cumsum(widths) - widths, []
                for width in np.unique(widths).tolist():
                    in_group = widths == width
                    group = self.tolerance.length_class(width)
                    passages = hashes[starts[in_group, None] + np.arange(width)]
                    keys = get_walks(width).keys(passages)
                    ngrams = gram_hashes(passages.T, group.gram_words).T
                    for fields in (True, keys, key_bitmask(keys)), (
                        False,
                        ngrams,
                        group.mark,
                    ):
                        parts.append(
                            map(
                                np.ravel,
                                np.broadcast_arrays(
                                    wording_ids[in_group, None], *fields
                                ),
                            )
                        )
                wording, is_key, *unsigned_columns = map(np.concatenate, zip(*parts))
                return (
                    wording,
                    is_key,
                    *(column.view(np.int64) for column in unsigned_columns),
                )

            return embed_slice

        schema = "wording long, is_key boolean, hash long, mark long"
        items = unique_items.select("wording", "widths", "item")
        return map_slices_with_setup(items, setup, schema, slice_bytes=1 << 18).filter(
            "hash != 0"
        )

    def marks(self, item_hashes: DataFrame, max_slots: int) -> np.ndarray:
        """Build the slot arrays of the n-gram filter and the LSH key filter."""
        n_slots = (
            1 << min(_SLOTS_PER_WORD * self.n_words + 1, max_slots).bit_length() - 1
        )
        slot_index = expr(f"int(is_key) * {n_slots}L + (hash & {n_slots - 1}) AS place")
        slot_masks = (
            item_hashes.groupBy(slot_index).agg(bit_or("mark").alias("marks")).toArrow()
        )
        slots = np.zeros(2 * n_slots, np.int64)
        slots[slot_masks["place"].to_numpy()] = slot_masks["marks"].to_numpy()
        return slots.view(np.uint64).reshape(2, n_slots)

    def excerpts(self, texts: DataFrame, filters: Broadcast) -> DataFrame:
        """Extract candidate excerpts around windows whose LSH `keys` may match an item's."""

        def setup():
            (ngram_filter, key_filter), get_walks = map(
                HashFilter, filters.value
            ), cache(self.walks)

            def search_slice(doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array):
                tokens = TokenizedTexts.normalised(texts)
                rows = []
                hashes = tokens.hashes()
                for group, starts in self._plausible_windows(hashes, ngram_filter):
                    hits = group.known_keys(
                        hashes, starts, get_walks(group.width), key_filter
                    )
                    rows += self._cut(tokens, group.width, *hits)
                doc_indices, *columns = zip(*rows) if rows else [[]] * 4
                doc_indices = pa.array(doc_indices, pa.int64())
                return (
                    doc_ids.take(doc_indices),
                    text_hashes.take(doc_indices),
                    *columns,
                )

            return search_slice

        return map_slices_with_setup(texts, setup, _EXCERPT_SCHEMA)

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Keep the candidate pairs whose `excerpt` contains the `item` within the edit limit."""

        def verify_slice(
            doc_ids, text_hashes, wording_ids, word_offsets, items, excerpts
        ):
            items = _split_into_words(items)
            edits, stops = np.array(
                list(map(closest_match, items, _split_into_words(excerpts)))
            ).T
            is_match = edits <= [
                self.tolerance.max_edits(len(words)) for words in items
            ]
            key_columns = (
                column.filter(is_match)
                for column in (doc_ids, text_hashes, wording_ids)
            )
            return (
                *key_columns,
                edits[is_match],
                (word_offsets.to_numpy() + stops)[is_match],
            )

        inputs = candidates.select(*ROW_KEY, "wording", "first_word", "item", "excerpt")
        return map_slices(inputs, verify_slice, _MATCH_SCHEMA)

    def _plausible_windows(
        self, hashes: np.ndarray, ngram_filter: HashFilter
    ) -> Iterator[tuple[PassageLengthGroup, np.ndarray]]:
        @cache
        def find_ngram_hits(ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
            bitmasks = ngram_filter.of(gram_hashes(hashes, ngram_size))
            return np.flatnonzero(bitmasks), bitmasks[bitmasks != 0]

        for group in map(self.tolerance.length_class, self.n_batches):
            positions, bitmasks = find_ngram_hits(group.gram_words)
            if len(
                starts := group.plausible_starts(positions[bitmasks & group.mark != 0])
            ):
                yield group, starts

    def _cut(
        self, tokens: TokenizedTexts, width: int, starts: np.ndarray, keys: np.ndarray
    ) -> Iterator:
        """Group nearby windows and their keys into excerpts, padded to fit any full item."""
        padding = (
            self.longest[width]
            + self.tolerance.max_edits(self.longest[width])
            + width // 2
        )
        midpoints = np.clip(starts + width // 2, 0, len(tokens.starts) - 1)
        doc_indices = np.searchsorted(tokens.bounds, midpoints, "right") - 1
        boundaries = [
            *find_run_starts(
                doc_indices, (midpoints - tokens.bounds[doc_indices]) // padding
            ),
            len(starts),
        ]
        for low, high in zip(boundaries, boundaries[1:]):
            doc_start, doc_end = tokens.bounds[doc_indices[low] : doc_indices[low] + 2]
            start = max(midpoints[low] - padding, doc_start)
            stop = min(midpoints[high - 1] + padding, doc_end)
            excerpt = tokens.data[tokens.starts[start] : tokens.ends[stop - 1]]
            yield doc_indices[low], start - doc_start, excerpt, np.unique(
                keys[low:high]
            ).view(np.int64)
