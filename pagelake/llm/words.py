"""Vectorized word tokenization for batches of texts, using NumPy arrays over UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def split_words(text: Column | str) -> Column:
    """Split a text column into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as word offsets into a shared byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`; text `t` contains words `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, leaving the words unchanged."""
        return cls._runs_of(texts, _NOT_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric words, ignoring case and punctuation."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        return cls._runs_of(cleaned, _ALPHANUMERIC)

    @classmethod
    def _runs_of(cls, texts: pa.Array, word_byte_table: bytes) -> TokenizedTexts:
        data, offsets = to_bytes_and_offsets(texts)
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `width`-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Pack the first `n_bytes` bytes (at most 8) of each word into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix(self.prefixes(8) + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_lanes = (lengths[long_words] - 1) // 8
            word = np.repeat(long_words, n_lanes)
            lane = concat_ranges(np.ones_like(n_lanes), n_lanes)
            offsets = self.starts[word] + 8 * lane
            lane_hashes = mix(
                self._load(offsets, np.minimum(self.ends[word] - offsets, 8))
            )
            lane_hashes = mix(lane_hashes + lane.view(np.uint64) * GOLDEN_RATIO_64)
            hashes[long_words] += np.add.reduceat(
                lane_hashes, np.cumsum(n_lanes) - n_lanes
            )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free integer codes."""
        return pc.dictionary_encode(self.cut(self.starts, self.ends)).indices.to_numpy()

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges, which must be sorted and non-overlapping."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def _load(self, offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return unaligned[offsets] & _LOW_BYTE_MASKS[n_bytes]


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array without nulls."""
    offsets = prefix_sums(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return b"", offsets
    large_binary = values.cast(pa.large_binary())
    start_offset = np.frombuffer(large_binary.buffers()[1], np.int64)[
        large_binary.offset
    ]
    return (
        large_binary.buffers()[2].slice(start_offset, offsets[-1]).to_pybytes(),
        offsets,
    )


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`, with values delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `counts`, with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i`."""
    offsets = prefix_sums(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two subwindows that may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into a hash for every n-gram of `width` words."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix(left * GOLDEN_RATIO_64 + right)
    )


def gram_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode the n-grams of `width` words as collision-free integer codes."""
    return sliding_reduce(codes, width, pair_codes)


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode `(left, right)` pairs as collision-free integer codes."""
    return pc.dictionary_encode(
        pa.array(left.astype(np.int64) << 32 | right)
    ).indices.to_numpy()
