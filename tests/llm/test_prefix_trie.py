"""Tests for the prefix trie against a reference implementation. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get, size

from pagelake.llm import prefix_trie
from pagelake.llm.conversations import collect_turns
from pagelake.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_turns_df,
    sort_rows,
    plain_words,
    collect_sorted_rows,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"]
COLUMNS += ["saved_tokens", "ends_sha256"]


def reference_trie_nodes(conversations: list[tuple]) -> list[tuple]:
    rows = []

    def visit(
        members: list[tuple], depth: int, parent_conv_id: int | None
    ) -> tuple[int, int]:
        min_conv_id = min(
            (conv_id for conv_id, _ in members if conv_id is not None), default=None
        )
        children, terminal_ids = defaultdict(list), []
        for conv_id, turns in members:
            if len(turns) > depth:
                children[turns[depth]].append((conv_id, turns))
            elif conv_id is not None:
                terminal_ids.append(conv_id)
        child_stats = [
            visit(child_members, depth + 1, min_conv_id)
            for child_members in children.values()
        ]
        n_words = len(plain_words(members[0][1][depth - 1][1])) if depth else 0
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        saved_tokens = (len(members) - 1) * n_words + sum(
            saved_tokens for _, saved_tokens in child_stats
        )
        digest = hashlib.sha256(
            ",".join(map(str, sorted(terminal_ids))).encode()
        ).hexdigest()
        rows.append(
            (
                min_conv_id,
                depth,
                parent_conv_id,
                len(members),
                len(child_stats),
                n_leaves,
                saved_tokens,
                digest,
            )
        )
        return n_leaves, saved_tokens

    def fill_nulls(turn: tuple | None) -> tuple:
        return tuple(field or "" for field in turn or (None, None))

    visit(
        [
            (conv_id, [*map(fill_nulls, turns or [])])
            for conv_id, turns in conversations
        ],
        0,
        None,
    )
    return sort_rows(rows)


def collect_trie_nodes(conversations, **options) -> list[tuple]:
    return collect_sorted_rows(
        build_prefix_trie(conversations, **options).with_end_digests(), *COLUMNS
    )


def test_small_trie_matches_hand_computed_result(spark):
    rows = [(conv_id, 0, "system", "be very brief") for conv_id in (7, 5, 9)]
    rows += [
        (7, 1, "user", "hi there"),
        (9, 1, "user", "hi there"),
        (9, 2, "assistant", "hello"),
    ]
    rows += [(2, 0, "user", "be very brief")]
    trie = build_prefix_trie(collect_turns(create_turns_df(spark, rows)))
    assert collect_sorted_rows(trie.nodes, *COLUMNS[:-1], "n_ends") == [
        (2, 0, None, 4, 2, 2, 8, 0),
        (2, 1, 2, 1, 0, 1, 0, 1),
        (5, 1, 2, 3, 1, 1, 8, 1),
        (7, 2, 5, 2, 1, 1, 2, 1),
        (9, 3, 7, 1, 0, 1, 0, 1),
    ]
    depths = trie.nodes.select("node_id", "depth")
    assert collect_sorted_rows(
        trie.ends.join(depths, "node_id"), "conv_id", "depth"
    ) == [
        (2, 1),
        (5, 1),
        (7, 2),
        (9, 3),
    ]
    edges = trie.nodes.join(depths.toDF("parent_id", "parent_depth"), "parent_id")
    assert collect_sorted_rows(edges, "parent_depth", "depth") == [
        (0, 1),
        (0, 1),
        (1, 2),
        (2, 3),
    ]


@pytest.mark.parametrize("capacity", [1, 7, 256])
def test_random_conversations_match_reference_across_container_capacities(
    spark, capacity
):
    rng = random.Random(capacity)
    turns = [
        ("user", "a"),
        ("user", "a b"),
        ("assistant", "a"),
        ("usera", ""),
        ("", "c d e"),
    ]
    ids = rng.sample(range(-5000, 5000), 900)
    rows = [(n, rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randint(0, 9))) for n in ids]
    assert collect_trie_nodes(
        spark.createDataFrame(rows, SCHEMA), capacity=capacity
    ) == reference_trie_nodes(rows)


def test_long_common_prefix_bursts_into_small_containers_in_few_passes(
    spark, monkeypatch
):
    prefix = [("user", f"turn {depth}") for depth in range(100)]
    rows = [
        (n, [*prefix[: min(n, 100)], ("assistant", f"reply {n}")]) for n in range(160)
    ]
    rows += [(n, prefix) for n in range(1000, 3500)]
    original_burst, observed = prefix_trie._burst, {}

    def burst_spy(*args):
        container_rows = original_burst(*args)
        sizes = container_rows.groupBy(get("turn_ids", size("heads"))).count()
        pass_dirs = {file.rpartition("/")[0] for file in container_rows.inputFiles()}
        observed.update(
            largest=sizes.agg(F.max("count")).first()[0], n_passes=len(pass_dirs)
        )
        return container_rows

    monkeypatch.setattr(prefix_trie, "_burst", burst_spy)
    assert collect_trie_nodes(
        spark.createDataFrame(rows, SCHEMA), capacity=8
    ) == reference_trie_nodes(rows)
    assert observed["largest"] <= 8 and observed["n_passes"] == 6


def test_nulls_duplicates_and_long_texts_match_reference(spark):
    rows = [
        (n, [("user", text), (None, text)])
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (40, None),
        (41, []),
        (42, [None]),
        (None, [("user", "alone")]),
        (None, []),
    ]
    rows += [(43, [("user", "one")]), (43, [("user", "one")]), (43, [("user", "two")])]
    rows += [
        (44 + n, [("user", "w " * 1_000_000 + suffix)])
        for n, suffix in enumerate("aab")
    ]
    conversations = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert collect_trie_nodes(conversations, capacity=1) == reference_trie_nodes(rows)


def test_collect_turns_sorts_by_turn_then_role_then_text(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, "z"),
    ]
    rows += [(1, None, "system", None), (None, 0, "user", "x")]
    assert collect_sorted_rows(
        collect_turns(with_conflicting_columns(create_turns_df(spark, rows)))
    ) == [
        (None, [("user", "x")]),
        (1, [("system", ""), ("", "z"), ("user", "a"), ("user", "a"), ("user", "b")]),
    ]


def test_empty_table_has_no_nodes(spark):
    assert collect_trie_nodes(collect_turns(create_turns_df(spark, []))) == []
