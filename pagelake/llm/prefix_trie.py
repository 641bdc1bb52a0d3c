"""Build a trie of shared conversation prefixes as a distributed burst trie.

A burst trie keeps only its high-cardinality upper nodes as trie heads, and the suffixes below them
in containers of bounded size. All conversations start in the root's container. An oversized
container bursts: its node becomes a head, and its suffixes move to new containers by their next
turn id. The remaining containers are partitioned, sorted, and converted to nodes by a stack-based
sweep.

Each head's partial counts are summed across partitions at the end. This avoids skew from a system
prompt that all conversations share or from a heavily duplicated conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from pagelake.llm.frames import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    map_rows,
    build_record_batch,
    slice_batches,
)
from pagelake.llm.words import TokenizedTexts
from pagelake.operators.groups import join_summary
from pagelake.storage.paths import ScratchDir, stage

CONTAINER_SUFFIXES = 256

_ID_BYTES = 16
_IDS_PER_RUN = 1000
_TURN_FIELDS = ["role", "text"]
_PATH_SCHEMA = (
    "conv_id long, node_id binary, turn_ids array<binary>, n_words array<long>"
)
_NODE_SCHEMA = """
    node_id binary, parent_id binary, conv_id long, depth long, parent_conv_id long, n_words long,
    n_convs long, n_ends long, n_children long, n_leaves long, saved_tokens long, is_head boolean
"""
_COUNT_COLUMNS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix, whose members are the conversations sharing it.

    Attributes:
        nodes: `node_id`, `parent_id` and `depth`; `conv_id` and `parent_conv_id`, the smallest
            member ids of the node and its parent; `n_words` in the last turn; `n_convs` members,
            of which `n_ends` end here; `n_children`; and over the subtree including the node,
            `n_leaves` and `saved_tokens`, the words saved by processing each node's turn only once.
        ends: Each `conv_id` with the `node_id` at which it ends.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids ending there.

        Sorting and serializing a long id list is spread over many tasks. Only the hash itself
        cannot be parallelized, and it streams over the serialized chunks.
        """

        def serialize_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
            indexed = (
                (node_id, i // _IDS_PER_RUN, conv_id)
                for i, (node_id, conv_id) in enumerate(rows)
            )
            for (node_id, _), run in groupby(indexed, itemgetter(0, 1)):
                ids = [conv_id for *_, conv_id in run]
                yield node_id, ids[0], ids[-1], ",".join(map(str, ids)).encode()

        def hash_runs(runs: Iterator[tuple]) -> Iterator[tuple]:
            for node_id, node_runs in groupby(runs, itemgetter(0)):
                hasher = hashlib.sha256(next(node_runs)[-1])
                for run in node_runs:
                    hasher.update(b"," + run[-1])
                yield node_id, hasher.hexdigest()

        ends = self.ends.select("node_id", "conv_id").dropna()
        sorted_ends = ends.repartitionByRange(*ends.columns).sortWithinPartitions(
            *ends.columns
        )
        runs = map_rows(
            sorted_ends,
            serialize_runs,
            "node_id binary, low long, high long, ids binary",
        )
        sorted_runs = runs.repartition("node_id").sortWithinPartitions(
            "node_id", "low", "high"
        )
        digests = map_rows(sorted_runs, hash_runs, "node_id binary, ends_sha256 string")
        with_digests = self.nodes.join(digests, "node_id", "left")
        return with_digests.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def build_prefix_trie(
    conversations: DataFrame, capacity: int = CONTAINER_SUFFIXES
) -> PrefixTrie:
    """Build a trie from rows with `conv_id` and `turns`, such as the output of `collect_turns`.

    Turns are compared by role and full text, with nulls treated as empty strings. Every row is a
    member of the root, even if `turns` is empty or null; empty input produces no nodes. Rows with
    duplicate ids count separately, and a row with a null id is counted but its id is ignored.
    `capacity` limits the distinct suffixes in each final container and does not affect the result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    paths = stage(_build_paths(conversations), "paths")
    suffixes = paths.groupBy("node_id", "turn_ids", "n_words").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    with ScratchDir(conversations.sparkSession, "containers") as scratch:
        with_ids = scratch.stage(
            suffixes.withColumn("suffix", monotonically_increasing_id())
        )
        with_heads = _burst(with_ids, capacity, scratch)
        container_id = coalesce(get("turn_ids", size("heads")), "node_id")
        partitioned = with_heads.repartition(container_id).sortWithinPartitions(
            "turn_ids"
        )
        columns = [
            "turn_ids",
            "n_words",
            "conv_id",
            "n_convs",
            "heads.smallest",
            "heads.is_own",
        ]
        nodes = stage(
            map_rows(partitioned.select(columns), _sweep, _NODE_SCHEMA), "nodes"
        )

    complete_nodes, partial_heads = (
        nodes.filter(col("is_head") == flag).drop("is_head") for flag in (False, True)
    )
    group_cols = [name for name in partial_heads.columns if name not in _COUNT_COLUMNS]
    heads = partial_heads.groupBy(group_cols).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return PrefixTrie(
        complete_nodes.unionByName(heads), paths.select("conv_id", "node_id")
    )


def _build_paths(conversations: DataFrame) -> DataFrame:
    """Encode each conversation as lists of turn ids and word counts, both starting at the root.

    A turn's id is a 128-bit digest of that turn and all earlier ones, so it is also its node id.
    """
    arrow_schema = ddl_to_arrow_schema(_PATH_SCHEMA)

    def encode_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_ids, roles, texts in (batch.columns for batch in batches):
            turns = _iter_turns_with_word_counts(roles.flatten(), texts.flatten())
            paths, word_counts = [], []
            for start, stop in pairwise(texts.offsets.to_pylist()):
                hasher = hashlib.sha256()
                paths.append([hasher.digest()[:_ID_BYTES]])
                word_counts.append([0])
                for _, (role, text, n_words) in zip(range(start, stop), turns):
                    hasher.update(b"%d:%b%d:%b" % (len(role), role, len(text), text))
                    paths[-1].append(hasher.digest()[:_ID_BYTES])
                    word_counts[-1].append(n_words)
            yield build_record_batch(
                [conv_ids, [path[-1] for path in paths], paths, word_counts],
                arrow_schema,
            )

    turn_exprs = [
        f"nvl(cast(turns.{name} AS array<string>), array()) AS {name}"
        for name in _TURN_FIELDS
    ]
    return conversations.selectExpr("bigint(conv_id) AS id", *turn_exprs).mapInArrow(
        encode_paths, _PATH_SCHEMA
    )


def _iter_turns_with_word_counts(
    roles: pa.Array, texts: pa.Array
) -> Iterator[tuple[bytes, bytes, int]]:
    turns = pa.record_batch(
        [column.fill_null("").cast(pa.binary()) for column in (roles, texts)],
        _TURN_FIELDS,
    )
    for batch in slice_batches([turns], SLICE_BYTES):
        byte_columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        yield from zip(
            *byte_columns, TokenizedTexts.split(batch["text"]).counts.tolist()
        )


def _burst(suffixes: DataFrame, capacity: int, scratch: ScratchDir) -> DataFrame:
    """Burst oversized containers and add the `heads` above each suffix's container.

    Each head records its `smallest` member id, and `is_own` is true for exactly one suffix below
    it. Each pass processes only the containers that are still oversized and covers twice as many
    levels as the previous pass, so a long common prefix takes few passes.
    """
    empty_heads = array().cast(
        "array<struct<level: int, smallest: long, is_own: boolean>>"
    )
    pending = suffixes.withColumn("heads", empty_heads)
    completed = []
    depth = 0
    n_levels = 2
    while True:
        next_levels = posexplode(F.slice("turn_ids", depth + 1, n_levels)).alias(
            "level", "container"
        )
        entries = pending.select("suffix", "conv_id", next_levels)
        containers = entries.groupBy("container").agg(
            count("*").alias("size"),
            F.min("conv_id").alias("smallest"),
            F.min("suffix").alias("owner"),
        )
        head = struct(
            "level", "smallest", (col("owner") == col("suffix")).alias("is_own")
        )
        new_heads = (
            join_summary(
                entries, containers.filter(col("size") > capacity), ["container"]
            )
            .groupBy("suffix")
            .agg(sort_array(collect_list(head)).alias("passed"))
        )
        updated = pending.join(new_heads, "suffix", "left").withColumn(
            "heads", concat("heads", coalesce("passed", empty_heads))
        )
        depth = depth + n_levels
        n_levels = 2 * n_levels
        observation = Observation()
        is_pending = (size("heads") == depth) & (size("turn_ids") > depth)
        updated = scratch.stage(
            updated.drop("passed").observe(observation, count_if(is_pending).alias("n"))
        )
        completed.append(updated.filter(~is_pending))
        if not observation.get["n"]:
            return reduce(DataFrame.union, completed)
        pending = updated.filter(is_pending)


@dataclass(slots=True)
class _Node:
    """A node on the sweep's stack. A head's counts cover only the suffixes in this partition."""

    node_id: bytes
    parent_id: bytes | None
    conv_id: int | None
    depth: int
    n_words: int
    is_head: bool
    is_own: bool
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    waiting: list[_Node] = field(default_factory=list)

    def admit(self, conv_id: int | None, n_convs: int) -> None:
        self.n_convs += n_convs
        if self.conv_id is None or (conv_id is not None and conv_id < self.conv_id):
            self.conv_id = conv_id


def _sweep(suffixes: Iterator[tuple]) -> Iterator[tuple]:
    """Convert sorted suffixes to nodes. A node is complete once a suffix diverges from its path."""
    stack: list[_Node] = []
    to_row = attrgetter(*[column.split()[0] for column in _NODE_SCHEMA.split(",")])
    for turn_ids, n_words, conv_id, n_convs, head_min_ids, owner_flags in suffixes:
        prefix_len = min(len(stack), len(turn_ids))
        while prefix_len and stack[prefix_len - 1].node_id != turn_ids[prefix_len - 1]:
            prefix_len -= 1
        yield from map(to_row, _pop_nodes(stack, prefix_len))
        for depth in range(prefix_len, len(turn_ids)):
            is_head = depth < len(head_min_ids)
            parent_id = turn_ids[depth - 1] if depth else None
            min_conv_id = head_min_ids[depth] if is_head else conv_id
            node_args = turn_ids[depth], parent_id, min_conv_id, depth, n_words[depth]
            stack.append(_Node(*node_args, is_head, is_own=not is_head))
        for head, is_owner in zip(stack, owner_flags):
            head.is_own |= is_owner
        stack[-1].admit(conv_id, n_convs)
        stack[-1].n_ends = n_convs
    yield from map(to_row, _pop_nodes(stack, 0))


def _pop_nodes(stack: list[_Node], depth: int) -> Iterator[_Node]:
    """Pop the nodes at `depth` or deeper and add their counts to their parents.

    A node is buffered until its parent's smallest member id is known. A head's is known up front.
    """
    while len(stack) > depth:
        node = stack.pop()
        node.n_leaves += not (node.n_children or node.is_head)
        node.saved_tokens += (node.n_convs - node.is_own) * node.n_words
        for child in node.waiting:
            child.parent_conv_id = node.conv_id
            yield child
        node.waiting = []
        if not stack:
            yield node
            return
        parent = stack[-1]
        parent.admit(node.conv_id, node.n_convs)
        parent.n_children += node.is_own
        parent.n_leaves += node.n_leaves
        parent.saved_tokens += node.saved_tokens
        if parent.is_head:
            node.parent_conv_id = parent.conv_id
            yield node
        else:
            parent.waiting.append(node)
