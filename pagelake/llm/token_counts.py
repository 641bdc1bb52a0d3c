"""Count BPE tokens per document without materializing token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from pagelake.llm.chunking import BoundedCache, map_chunks
from pagelake.llm.frames import map_slices_with_setup, select_texts
from pagelake.llm.words import prefix_sums

# Unsupported BPE model and added-token options that would affect the token count.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every row of `docs`.

    `tokenizer_path` is the JSON file of a byte-level BPE tokenizer whose tokens never span a word
    and its trailing whitespace. No BOS or EOS tokens are added, and a special token that appears
    literally in a text counts as one token. Null texts have zero bytes and tokens; duplicate rows
    and null ids are counted like any other row. Does not shuffle.
    """
    spec = json.loads(Path(tokenizer_path).read_text("utf-8"))
    _check_supported(spec)
    broadcast_spec = docs.sparkSession.sparkContext.broadcast(spec)

    def setup():
        count_cache = BoundedCache(TokenCounter(broadcast_spec.value).count)

        def count_slice(doc_ids: pa.Array, texts: pa.Array):
            chunk_counts, bounds = map_chunks(texts, count_cache, pa.int64())
            cumulative_counts = prefix_sums(chunk_counts.to_numpy())
            return doc_ids, pc.binary_length(texts), np.diff(cumulative_counts[bounds])

        return count_slice

    return map_slices_with_setup(
        select_texts(docs), setup, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Pre-tokenizes text according to a tokenizer spec and counts the tokens after BPE merges."""

    def __init__(self, spec: dict):
        model = spec["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        minimal_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(minimal_spec))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._piece_counts = BoundedCache(self._count_piece)

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        parts = self._special.split(text)
        total = len(parts) - 1
        for part in parts:
            for piece, _ in self._split(self._normalise(part)):
                total += self._piece_counts[piece]
        return total

    def _count_piece(self, piece: str) -> int:
        symbols = list(piece)
        symbols[-1] += self._word_end
        return len(symbols) - count_merges(symbols, self._ranks)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, applying the lowest-ranked pair first and the leftmost on ties.

    Symbols are stored in a doubly linked list and candidate pairs in a heap. Entries invalidated
    by a merge are skipped when popped (lazy deletion), so n symbols take O(n log n).
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The None sentinel follows the last symbol and, at index -1, also precedes the first.
    nodes = [*symbols, None]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(nodes)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        n_merges += 1
        if (rank := get_rank((nodes[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _check_supported(spec: dict) -> None:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if spec["model"].get("type") != "BPE" or all(
        s.get("type") != "ByteLevel" for s in steps
    ):
        raise ValueError("only byte-level BPE tokenizers can be counted")
    unsupported = [
        *(option for option in _MODEL_OPTIONS if spec["model"].get(option)),
        *(
            option
            for token in spec["added_tokens"]
            for option in _TOKEN_OPTIONS
            if token[option]
        ),
        *("add_prefix_space" for step in steps if step.get("add_prefix_space")),
    ]
    if unsupported:
        raise ValueError(
            f"the tokenizer uses unsupported options: {sorted(set(unsupported))}"
        )
