"""Encode documents as packed token ids."""

from __future__ import annotations

import base64
import re
import struct
from dataclasses import dataclass
from functools import cache
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from pagelake.llm.chunking import BoundedCache, map_chunks
from pagelake.llm.frames import map_slices_with_setup, select_texts
from pagelake.llm.words import to_binary_array, to_bytes_and_offsets

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode whitespace. The lookahead above overflows the regex engine's stack on very long
# whitespace runs, so the piece it would match is split out beforehand.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITESPACE_RE = re.compile(rf"([{_SPACE}]{{256,}})(?![^{_SPACE}])")
_NO_SPLIT_PATTERN = r"(?s).+"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The id after the highest rank is the end-of-document id."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_id(self) -> int:
        """The end-of-document id, also used to pad the last sequence."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """Little-endian uint16 if every token id fits, otherwise uint32."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encoding(self, split_pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        """Build a tiktoken encoding with no special tokens."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=split_pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `ids` per row: the token ids plus `end_id`, packed as `vocabulary.dtype`.

    Null or empty texts produce only `end_id`. Text content never encodes to `end_id`.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    format_char = vocabulary.dtype.char
    packed_end_id = struct.pack(f"<{format_char}", vocabulary.end_id)

    def setup():
        get_encoding = cache(Vocabulary(broadcast_ranks.value).encoding)

        def encode_chunk(chunk: str) -> bytes:
            token_ids = []
            for part, pattern in zip(
                _LONG_WHITESPACE_RE.split(chunk),
                cycle([SPLIT_PATTERN, _NO_SPLIT_PATTERN]),
            ):
                token_ids += get_encoding(pattern).encode_ordinary(part)
            return struct.pack(f"<{len(token_ids)}{format_char}", *token_ids)

        chunk_cache = BoundedCache(encode_chunk)

        def encode_slice(doc_ids: pa.Array, texts: pa.Array):
            encoded_chunks, bounds = map_chunks(texts, chunk_cache, pa.large_binary())
            data, offsets = to_bytes_and_offsets(encoded_chunks)
            encoded_texts = to_binary_array(data, offsets[bounds]).cast(pa.binary())
            return doc_ids, pc.binary_join_element_wise(
                encoded_texts, packed_end_id, b""
            )

        return encode_slice

    return map_slices_with_setup(select_texts(docs), setup, "doc_id long, ids binary")
