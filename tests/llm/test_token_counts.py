"""Check token counts derived from BPE merges against the `tokenizers` library."""

import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagelake.llm import chunking, jobs
from pagelake.llm.chunking import BoundedCache, map_chunks, resolve_tokenizer_path
from pagelake.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import read_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def make_reference_token_counter(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (99, "word " * 500_000),
    ]
    reference_count = make_reference_token_counter(name)
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), resolve_tokenizer_path(name)
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(counts_df) == sort_rows(expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_preserves_token_counts(name):
    with open(resolve_tokenizer_path(name), encoding="utf-8") as file:
        cache = BoundedCache(TokenCounter(json.load(file)).count)
        reference_count = make_reference_token_counter(name)
    edge_case_fragments = st.sampled_from(
        [*" \n\u00a0\u2003", "  ", "'s", "<|endoftext|>", "\u0301"]
    )

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(edge_case_fragments | st.text(max_size=3), max_size=12).map("".join)
    )
    def assert_matches_reference(text):
        assert sum(
            map_chunks(pa.array([text]), cache, pa.int64())[0].to_pylist()
        ) == reference_count(text)

    assert_matches_reference()


@given(st.text("ab", min_size=1, max_size=30), st.permutations(range(6)))
def test_heap_merge_count_matches_linear_search(word, rank_order):
    pairs = [("a", "a"), ("a", "b"), ("b", "a"), ("aa", "a"), ("ab", "ab"), ("b", "aa")]
    ranks = dict(zip(pairs, rank_order))
    symbols = list(word)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert count_merges(list(word), ranks) == len(word) - len(symbols)


def test_token_counts_job_flags_documents_over_context_limit(spark, sample_dir):
    reference_count = make_reference_token_counter(jobs.COUNTING_TOKENIZER)
    expected_counts = {
        row["doc_id"]: reference_count(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    result = collect_sorted_rows(
        jobs.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert result == sorted(
        (doc_id, n, n > 2048) for doc_id, n in expected_counts.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            count_tokens(
                documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
            )
        )
        == []
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    (tmp_path / "pieces.json").write_text(json.dumps({"model": {"type": "WordPiece"}}))
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), str(tmp_path / "pieces.json"))


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(chunking, "_MEMO_ENTRIES", 3)
    cache = BoundedCache(len)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 3
