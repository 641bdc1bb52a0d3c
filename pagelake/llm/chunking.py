"""Tokenize texts chunk by chunk, caching the result for each distinct chunk.

A chunk is a word with its leading whitespace. The split patterns of BPE tokenizers never join a
word to its trailing whitespace, so a text's tokens are the concatenation of its chunks' tokens.
Words repeat so often in a corpus that nearly all chunks are cache hits.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagelake.llm.words import to_binary_array, to_bytes_and_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WHITESPACE_TABLE = bytes(bytes([byte]).isspace() for byte in range(256))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

_MEMO_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 64


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class BoundedCache(dict):
    """A memoization cache that bounds memory by skipping long keys and clearing when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


def map_chunks(
    texts: pa.Array, cache: BoundedCache, kind: pa.DataType
) -> tuple[pa.Array, np.ndarray]:
    """Look up every chunk in `cache`, and return the values and each text's offsets into them."""
    data, offsets = to_bytes_and_offsets(texts)
    is_space = np.frombuffer(data.translate(_WHITESPACE_TABLE), bool)
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # Never split inside a run of whitespace. Skipping a valid split point is harmless.
    is_unsafe = np.isin(np.frombuffer(data, np.uint8)[splits - 2], _UNICODE_SPACE_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits[~is_unsafe]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    chunks = pc.dictionary_encode(to_binary_array(data, boundaries))
    distinct_chunks = chunks.dictionary.cast(pa.large_string()).to_numpy(
        zero_copy_only=False
    )
    values = pa.array([cache[chunk] for chunk in distinct_chunks], kind)
    return values.take(chunks.indices), np.searchsorted(boundaries, offsets)
