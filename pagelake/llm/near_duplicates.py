"""Group documents whose shingle sets are similar, by sketching, LSH banding and exact verification.

Identical sets are deduplicated into one node. Nodes whose sketches match in a band share a bucket.
All such candidate pairs are covered without being materialized, since a bucket may hold millions:

1. Each node is assigned an *anchor* (`home`), the smallest node that it shares a bucket with. An
   anchor's nodes are verified in blocks of bounded size, each together with the anchor. This
   connects nearly all duplicate groups, at a cost linear in their size.
2. Only a bucket that still spans several components can contain a missing edge, and such an edge
   needs an *unmatched* node (`stray`), one outside the bucket's largest component. Shared shingle
   counts prune most unmatched nodes. The sketches of the rest are compared with those in their
   buckets, and only nodes with similar sketches are verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pagelake.llm.components import EDGE_SCHEMA, connected_components, find_local_roots
from pagelake.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_rows,
    select_keyed_texts,
    map_slices,
    hint_shuffle_hash,
    rebatch_by_key,
)
from pagelake.llm.sketches import ShingleSets, band_keys
from pagelake.llm.words import (
    TokenizedTexts,
    to_bytes_and_offsets,
    concat_ranges,
    find_run_starts,
    prefix_sums,
)
from pagelake.operators.groups import join_summary
from pagelake.storage.paths import ScratchDir, stage

BLOCK_DOCS = 256
# A document longer than this counts as several toward the block size.
_DOC_BYTES = 2048
# One node in this many is also verified with the anchor of one of its buckets, chosen by hash.
_REPRESENTATIVE_STRIDE = 4
_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingle sets is at least `threshold`.

    Shingles are n-grams of `shingle_words` words, with ASCII letters lowercased. Enough bands of
    `band_bins` bins are used to limit the false negative rate at the threshold to `miss_rate`.
    Filtering on full sketches adds a further false negative rate of less than `miss_rate`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_bins: int = 6
    miss_rate: float = 1e-5

    def __post_init__(self):
        if min(self.shingle_words, self.band_bins) < 1:
            raise ValueError("shingle_words and band_bins must be positive")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def n_bands(self) -> int:
        """The number of bands."""
        band_miss_prob = 1 - self.threshold**self.band_bins
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def n_bins(self) -> int:
        """The length of a sketch."""
        return self.n_bands * self.band_bins

    @property
    def least_agreement(self) -> int:
        """The minimum number of equal sketch bins required of a pair, from the Chernoff bound."""

        def chernoff_exponent(n_equal: int) -> float:
            outcomes = (n_equal, self.threshold), (
                self.n_bins - n_equal,
                1 - self.threshold + 1e-12,
            )
            return sum(
                n * math.log(n / self.n_bins / prob) for n, prob in outcomes if n
            )

        lower_tail = range(int(self.threshold * self.n_bins))
        return sum(
            chernoff_exponent(n_equal) > -math.log(self.miss_rate)
            for n_equal in lower_tail
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. A text without words matches nothing. Identical rows get identical results.
    Null ids sort last, so a component's id is null only if all of its ids are. A task compares at
    most about twice `block_docs` documents, which bounds its memory without losing any matches.
    """
    return _label_components(docs, similarity, block_docs).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Keep the row with the smallest id from each group of `near_duplicate_groups`."""
    labelled = _label_components(docs, similarity, block_docs)
    leader_keys = labelled.filter(struct(*ROW_KEY) == col("leader")).selectExpr(
        "leader AS key"
    )
    leader_rows = select_keyed_rows(docs).join(
        hint_shuffle_hash(leader_keys), "key", "left_semi"
    )
    return leader_rows.dropDuplicates(["key"]).select("row.*")


def _label_components(
    docs: DataFrame, similarity: SimilarityConfig, block_docs: int
) -> DataFrame:
    """Return each row's `ROW_KEY` and `n_shingles`, and the key of its component's `leader`."""
    texts = select_keyed_texts(docs)
    key = struct(*ROW_KEY)
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.stage(_compute_sketches(texts, similarity))
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        first_row = _min_by_doc_id(
            struct(key.alias("key"), "n_shingles", "load", "buckets"), key
        )
        distinct_sets = by_digest.agg(first_row.alias("set")).withColumn(
            "node", monotonically_increasing_id()
        )
        nodes = scratch.stage(distinct_sets.select("node", "digest", "set.*"))

        roots = _CandidateVerifier(similarity, block_docs, scratch).components(
            nodes, texts
        )
        node_roots = _with_roots(nodes.select("node", "digest", "key"), roots)
        leader = _min_by_doc_id(col("key"), col("key")).alias("leader")
        node_leaders = join_summary(
            node_roots, node_roots.groupBy("root").agg(leader), ["root"]
        )
        labelled = sketches.join(
            node_leaders.select("digest", "leader"), "digest", "left"
        )
        return stage(
            labelled.select(
                *ROW_KEY, "n_shingles", coalesce("leader", key).alias("leader")
            ),
            "near-duplicate-groups",
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_bands = similarity.n_bands

    def sketch_batch(doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array):
        sets = ShingleSets.hashed(
            _split_lowercase_words(texts), similarity.shingle_words
        )
        keys = band_keys(sets.sketch(similarity.n_bins), n_bands)
        buckets = pa.ListArray.from_arrays(
            prefix_sums(np.full(len(keys), n_bands)), keys.ravel()
        )
        loads = np.maximum(1, pc.binary_length(texts).to_numpy() / _DOC_BYTES)
        return doc_ids, text_hashes, sets.sizes, loads, sets.digests(), buckets

    schema = f"{ROW_KEY_SCHEMA}, n_shingles long, load double, digest binary"
    return map_slices(texts, sketch_batch, f"{schema}, buckets array<long>")


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verify candidates in two rounds. A *membership* is a (node, bucket) row of a shared bucket."""

    similarity: SimilarityConfig
    block_docs: int
    scratch: ScratchDir

    def components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the component `root` of every `node` that is connected to a smaller one."""
        materialize = self.scratch.stage
        node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
        buckets = node_buckets.groupBy("bucket").agg(
            F.min("node").alias("home"), count("*").alias("n")
        )
        memberships = materialize(
            node_buckets.join(materialize(buckets.filter("n > 1").drop("n")), "bucket")
        )
        second_anchor = min_by("home", xxhash64("node", "bucket")).alias("second_home")
        anchors = memberships.groupBy("node").agg(
            F.min("home").alias("home"), second_anchor
        )
        keyed_texts = texts.select(struct(*ROW_KEY).alias("key"), "text")
        anchored_nodes = anchors.join(
            nodes.select("node", "key", "n_shingles", "load"), "node"
        )
        candidate_texts = keyed_texts.join(hint_shuffle_hash(anchored_nodes), "key")
        candidates = materialize(candidate_texts.dropDuplicates(["key"]).drop("key"))

        edges = self._verify(self._home_tiles(candidates), candidates)
        roots = connected_components(edges, self.scratch)

        unresolved = self._unsettled(_with_roots(memberships.drop("home"), roots))
        if not unresolved.isEmpty():
            isolated_nodes = self._loners(
                candidates.join(unresolved, "node", "left_semi")
            )
            unresolved = self._unsettled(
                unresolved.join(isolated_nodes, "node", "left_anti")
            )
        if unresolved.isEmpty():
            return roots
        similar_groups = self._close_groups(
            self._part_families(unresolved, candidates), candidates
        )
        similar_groups, metrics = self.scratch.stage_and_tally(
            similar_groups, n_seats=count("*")
        )
        if not metrics["n_seats"]:
            return roots
        edges = self._verify(self._stray_tiles(similar_groups, candidates), candidates)
        return connected_components(roots.unionByName(edges), self.scratch)

    def _blocks(self, nodes: DataFrame, group_cols: list[str]) -> DataFrame:
        """Add a `block` id that splits each group into blocks of about `block_docs` documents."""
        n_blocks = ceil(F.sum("load") / self.block_docs).alias("n_blocks")
        with_counts = join_summary(
            nodes, nodes.groupBy(*group_cols).agg(n_blocks), group_cols
        )
        return with_counts.withColumn(
            "block", xxhash64(*group_cols, pmod(xxhash64("node"), "n_blocks"))
        )

    def _home_tiles(self, candidates: DataFrame) -> DataFrame:
        """Build one comparison tile for each block of an anchor's nodes, including the anchor.

        Sampled representatives are also assigned to a second anchor. This keeps a large duplicate
        group connected even if its first anchor is a dissimilar text that happens to share a bucket.
        """
        is_representative = F.hash("node") % _REPRESENTATIVE_STRIDE == 0
        anchors = when(is_representative, array("home", "second_home")).otherwise(
            array("home")
        )
        assignments = candidates.withColumn("home", explode(array_distinct(anchors)))
        tiles = self._blocks(assignments, ["home"]).select(
            "block", explode(array("node", "home"))
        )
        return tiles.toDF("tile", "node")

    def _unsettled(self, memberships: DataFrame) -> DataFrame:
        """Keep multi-component buckets, flagging rows outside the `largest` component as `stray`."""
        component_sizes = (
            memberships.groupBy("bucket", "root").count().groupBy("bucket")
        )
        largest = F.max(struct("count", "root")).alias("largest")
        mixed_buckets = component_sizes.agg(
            largest, count("*").alias("n_roots")
        ).filter("n_roots > 1")
        unresolved = join_summary(
            memberships.drop("largest"), mixed_buckets.drop("n_roots"), ["bucket"]
        )
        return self.scratch.stage(
            unresolved.withColumn("stray", expr("root != largest.root"))
        )

    def _loners(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes with too many unique shingles to match any other of `nodes`.

        Counting takes linear time and prunes the buckets created by a common header or passage.
        """
        numerator, denominator = self.similarity.ratio
        shingles = self._shingles(nodes, ["node"])
        doc_freqs = shingles.groupBy("shingle").agg(
            F.min("node").alias("node"), count("*").alias("n")
        )
        unique_counts = (
            doc_freqs.filter("n = 1")
            .groupBy("node")
            .count()
            .join(nodes.drop("text"), "node")
        )
        is_isolated = denominator * (
            col("n_shingles") - col("count")
        ) < numerator * col("n_shingles")
        return self.scratch.stage(unique_counts.filter(is_isolated).select("node"))

    def _part_families(
        self, memberships: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Where large components share a bucket, flag only their high-affinity members as `stray`.

        A component is *large* if it has more than a block of members in some bucket. Comparing two
        similar but distinct ones would otherwise cost the product of their sizes. Each gets a
        cutoff (`bar`) such that any two cutoffs sum to at most 0, while the affinities of a matching
        pair sum to at least 0. So every edge between large components has a flagged endpoint. A
        bucket whose largest component is not large is left unchanged.
        """
        materialize = self.scratch.stage
        component_key = ["bucket", "root"]
        sizes = memberships.groupBy(*component_key, "stray").count()
        bucket_window = Window.partitionBy("bucket")
        large_roots = sizes.filter(col("count") > self.block_docs).select("root")
        is_mixed = F.min("stray").over(bucket_window) < F.max("stray").over(
            bucket_window
        )
        large_components = sizes.join(large_roots, "root", "left_semi").withColumn(
            "meeting", is_mixed
        )
        colliding = materialize(
            large_components.filter("meeting").select(component_key)
        )
        if colliding.isEmpty():
            return memberships
        members = memberships.join(colliding, component_key, "left_semi")
        nodes = candidates.join(
            hint_shuffle_hash(members.select("node", "root").distinct()), "node"
        )
        scored = materialize(members.join(self._affinities(nodes), "node"))

        means = scored.groupBy(component_key).agg(floor(avg("affinity")).alias("mean"))
        rank_window = Window.partitionBy("bucket").orderBy(desc("mean"), "root")
        second_mean = when(
            row_number().over(rank_window) == 1, lead("mean").over(rank_window)
        )
        max_other_mean = second_mean.otherwise(first("mean").over(rank_window))
        cutoffs = materialize(
            means.withColumn("bar", (col("mean") - max_other_mean) / 2)
        )
        flagged = scored.join(cutoffs, component_key).withColumn(
            "stray", expr("affinity >= bar")
        )
        return memberships.join(colliding, component_key, "left_anti").unionByName(
            flagged.select(memberships.columns)
        )

    def _affinities(self, nodes: DataFrame) -> DataFrame:
        """Score each node's `affinity` so that a match across components sums to at least 0.

        A shingle is *frequent* in a component if most of its nodes contain it. A shingle shared by
        nodes of two components scores one point for each if it is frequent in both, and otherwise
        two points where it is infrequent. So a pair's total points are at least twice its overlap.
        """
        numerator, denominator = self.similarity.ratio
        shingles = self._shingles(nodes, ["node", "root"])
        sizes = nodes.groupBy("root").agg(count("*").alias("n_nodes"))
        doc_freqs = join_summary(
            shingles.groupBy("shingle", "root").count(), sizes, ["root"]
        )
        is_frequent = 2 * col("count") > col("n_nodes")
        shingle_window = Window.partitionBy("shingle")
        n_components = count("*").over(shingle_window)
        n_frequent = count_if(is_frequent).over(shingle_window)
        weight = when(is_frequent & (n_frequent > 1), 1).when(
            ~is_frequent & (n_components > 1), 2
        )
        weights = doc_freqs.select("shingle", "root", weight.alias("worth")).dropna()
        weights_by_node = join_summary(shingles, weights, ["shingle", "root"]).groupBy(
            "node"
        )
        scored = nodes.join(
            weights_by_node.agg(F.sum("worth").alias("points")), "node", "left"
        )
        affinity = (numerator + denominator) * zeroifnull(
            "points"
        ) - 2 * numerator * col("n_shingles")
        return scored.select("node", affinity.alias("affinity"))

    def _shingles(self, nodes: DataFrame, id_cols: list[str]) -> DataFrame:
        """Return `id_cols` and the `shingle` hash for each distinct shingle of each node's text."""
        shingle_words = self.similarity.shingle_words

        def explode_shingles(*columns: pa.Array):
            sets = ShingleSets.hashed(
                _split_lowercase_words(columns[-1]), shingle_words
            )
            repeated_ids = [
                np.repeat(column.to_numpy(), sets.sizes) for column in columns[:-1]
            ]
            return *repeated_ids, sets.shingles.view(np.int64)

        schema = ", ".join(f"{name} long" for name in [*id_cols, "shingle"])
        return map_slices(nodes.select(*id_cols, "text"), explode_shingles, schema)

    def _close_groups(self, memberships: DataFrame, candidates: DataFrame) -> DataFrame:
        """Split each bucket into groups of nodes connected by similar full sketches.

        Pages from one template share buckets by the thousand, yet hardly any two match. This
        separates them using one byte per bin, which avoids shuffling their texts to the tiles.
        """
        similarity = self.similarity
        min_equal_bins = self.similarity.least_agreement

        def sketch_batch(nodes: pa.Array, texts: pa.Array):
            sets = ShingleSets.hashed(
                _split_lowercase_words(texts), similarity.shingle_words
            )
            return nodes, list(
                map(bytes, sets.sketch(similarity.n_bins).astype(np.uint8))
            )

        def group_by_similarity(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "tile"):
                sketches = np.frombuffer(
                    to_bytes_and_offsets(batch["sketch"])[0], np.uint8
                )
                sketches = sketches.reshape(len(batch), -1)
                labels = np.arange(len(batch))
                for left, right in _iter_unmatched_pairs(batch):
                    is_similar = (sketches[left] == sketches[right]).sum(
                        axis=1
                    ) >= min_equal_bins
                    endpoints = labels[left[is_similar]], labels[right[is_similar]]
                    labels = find_local_roots(len(batch), *endpoints)[labels]
                grouped = batch.select(output_cols).append_column(
                    "group", batch["node"].take(labels)
                )
                yield grouped.filter(np.bincount(labels)[labels] > 1)

        output_cols = ["tile", "node", "stray", "largest"]
        texts = candidates.join(
            hint_shuffle_hash(memberships.select("node").distinct()), "node"
        )
        node_sketches = map_slices(
            texts.select("node", "text"), sketch_batch, "node long, sketch binary"
        )
        blocks = self._blocks(
            memberships.withColumn("load", lit(1)), ["bucket", "stray"]
        )
        tiles = (
            _assign_tiles(self.scratch.stage(blocks))
            .select(*output_cols, "root")
            .join(node_sketches, "node")
        )
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", desc("stray"), "node"
        )
        groups = sorted_tiles.mapInArrow(
            group_by_similarity,
            tiles.select(*output_cols, expr("node AS group")).schema,
        )
        return groups.select(
            xxhash64("tile", "group").alias("bucket"), *output_cols[1:]
        )

    def _stray_tiles(self, memberships: DataFrame, candidates: DataFrame) -> DataFrame:
        """Build tiles of two blocks that pair each unmatched node with the rest of its buckets.

        Unmatched nodes compared with the same component share blocks, to minimize reads of it.
        """
        largest_root = F.max("largest")["root"].alias("host")
        nodes = memberships.groupBy("node").agg(
            largest_root, F.max("stray").alias("ever_stray")
        )
        with_loads = nodes.join(candidates.select("node", "load"), "node")
        blocks = self._blocks(with_loads, ["host", "ever_stray"]).select(
            "node", "block"
        )
        with_blocks = self.scratch.stage(
            memberships.select("bucket", "node", "stray").join(blocks, "node")
        )
        return _assign_tiles(with_blocks).select("tile", "node")

    def _verify(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compare exact shingle sets per tile and link each node to its smallest connected node."""
        shingle_words = self.similarity.shingle_words
        numerator, denominator = self.similarity.ratio

        def find_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            sets = ShingleSets.exact(
                _split_lowercase_words(tile["text"].combine_chunks()), shingle_words
            )
            min_overlap = -(
                -numerator
                * np.add.outer(sets.sizes, sets.sizes)
                // (numerator + denominator)
            )
            adjacency = np.triu(sets.overlaps() >= min_overlap, 1)
            nodes = tile["node"].to_numpy()
            roots = nodes[find_local_roots(len(nodes), *np.nonzero(adjacency))]
            return pa.table(
                {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
            )

        tile_texts = tiles.distinct().join(candidates.select("node", "text"), "node")
        return tile_texts.groupBy("tile").applyInArrow(find_edges, EDGE_SCHEMA)


def _assign_tiles(memberships: DataFrame) -> DataFrame:
    """Assign each row a `tile` with every `block` of its bucket, if either side has a `stray`."""

    def pair_with_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        other_blocks = right.select("bucket", col("block").alias("other")).distinct()
        tile = xxhash64(least("block", "other"), greatest("block", "other"))
        return left.join(other_blocks, "bucket").withColumn("tile", tile)

    unmatched = memberships.filter("stray")
    return pair_with_blocks(unmatched, memberships).unionByName(
        pair_with_blocks(memberships.filter("NOT stray"), unmatched)
    )


def _iter_unmatched_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index batches pairing each `stray` row with later rows of other components in its tile."""
    tiles = batch["tile"].to_numpy()
    roots = batch["root"].to_numpy()
    unmatched = np.flatnonzero(batch["stray"].to_numpy(zero_copy_only=False))
    n_later = np.searchsorted(tiles, tiles[unmatched], "right") - unmatched - 1
    split_points = find_run_starts(np.cumsum(n_later) // _PAIR_BATCH_SIZE)[1:]
    for indices, counts in zip(
        np.split(unmatched, split_points), np.split(n_later, split_points)
    ):
        left = np.repeat(indices, counts)
        right = concat_ranges(indices + 1, counts)
        roots_differ = roots[left] != roots[right]
        yield left[roots_differ], right[roots_differ]


def _split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(pc.ascii_lower(texts))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _min_by_doc_id(value: Column, key: Column) -> Column:
    return min_by(value, struct(key["doc_id"].isNull(), key))
