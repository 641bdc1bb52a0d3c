"""Build shingle sets from texts and compute their similarity sketches and exact overlaps."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from pagelake.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    gram_codes,
    gram_hashes,
    mix,
    concat_ranges,
    find_run_starts,
    prefix_sums,
)

EMPTY_BIN = np.iinfo(np.uint64).max

_VALUE_BITS = 48
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingles per text, with text `t` at `shingles[bounds[t]:bounds[t + 1]]`.

    A text shorter than the shingle size has a single shingle containing all of its words. A text
    with no words has no shingles.
    """

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def hashed(cls, words: TokenizedTexts, shingle_size: int) -> ShingleSets:
        """Encode shingles as 64-bit hashes, which are comparable across batches of texts."""
        return cls._of(words, words.hashes(), shingle_size, gram_hashes)

    @classmethod
    def exact(cls, words: TokenizedTexts, shingle_size: int) -> ShingleSets:
        """Encode shingles as collision-free ids, which are comparable only within this batch."""
        return cls._of(words, words.codes() + 1, shingle_size, gram_codes)

    @classmethod
    def _of(
        cls,
        words: TokenizedTexts,
        tokens: np.ndarray,
        shingle_size: int,
        encode_ngrams: Callable,
    ) -> ShingleSets:
        word_counts = words.counts
        padded_lengths = np.where(
            word_counts > 0, np.maximum(word_counts, shingle_size), 0
        )
        offsets = prefix_sums(padded_lengths)
        padded = np.zeros(offsets[-1], tokens.dtype)
        padded[concat_ranges(offsets[:-1], word_counts)] = tokens
        n_shingles = np.maximum(padded_lengths - shingle_size + 1, 0)
        shingles = encode_ngrams(padded, shingle_size)[
            concat_ranges(offsets[:-1], n_shingles)
        ]
        bounds = prefix_sums(n_shingles)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        unique_idx = find_run_starts(
            np.repeat(np.arange(len(word_counts)), n_shingles), shingles
        )
        return cls(shingles[unique_idx], np.searchsorted(unique_idx, bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each text."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit fingerprint of each set."""
        spans = pairwise(self.bounds.tolist())
        return [
            xxhash.xxh3_128_digest(self.shingles[start:stop]) for start, stop in spans
        ]

    def sketch(self, n_bins: int, seed: int = 0) -> np.ndarray:
        """Compute the fast similarity sketch (Dahlgaard, Knudsen and Thorup), one row per hashed set.

        Each round assigns every shingle to a bin with a value greater than any from earlier rounds,
        and each bin keeps its minimum. The first `n_bins` rounds choose the bin by hash. The next
        `n_bins` each assign all shingles to one bin, so every bin of a non-empty set is filled. A
        set stops early once its bins are full, after about `size + n_bins * log(n_bins)` updates.
        Two rows match in a bin with probability equal to the sets' Jaccard similarity, and the
        match count satisfies the same Chernoff bounds as `n_bins` independent MinHashes.
        """
        sketch = np.full((len(self.sizes), n_bins), EMPTY_BIN)
        rows = np.flatnonzero(self.sizes)
        sizes = self.sizes
        shingles = self.shingles
        row_offsets = np.repeat(rows * n_bins, sizes[rows])
        round_keys = mix(
            np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            + np.uint64(seed)
        )
        for round_idx, round_key in enumerate(round_keys):
            if not len(rows):
                break
            hashes = mix(shingles ^ round_key)
            bin_by_hash = round_idx < n_bins
            bins = (
                ((hashes >> 32) * n_bins >> 32).view(np.int64)
                if bin_by_hash
                else round_idx - n_bins
            )
            values = hashes & ((1 << _VALUE_BITS) - 1) | (round_idx << _VALUE_BITS)
            np.minimum.at(sketch.reshape(-1), row_offsets + bins, values)
            has_empty_bins = sketch[rows].max(axis=1) == EMPTY_BIN
            if not has_empty_bins.all():
                is_active = np.repeat(has_empty_bins, sizes[rows])
                rows = rows[has_empty_bins]
                shingles = shingles[is_active]
                row_offsets = row_offsets[is_active]
        return sketch

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes of exact sets, valid off the diagonal."""
        n_sets = len(self.sizes)
        is_shared = np.bincount(self.shingles) > 1
        shared_mask = is_shared[self.shingles]
        columns = (np.cumsum(is_shared) - 1)[self.shingles[shared_mask]]
        order = np.argsort(columns)
        rows = np.repeat(np.arange(n_sets), self.sizes)[shared_mask][order]
        columns = columns[order]

        overlaps = np.zeros((n_sets, n_sets), np.int32)
        n_columns = int(is_shared.sum())
        for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
            )
            incidence = np.zeros(
                (n_sets, min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
            )
            incidence[rows[batch], columns[batch] - start] = 1
            np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
        return overlaps


def band_keys(sketch: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket key per row and band. Different bands don't share buckets."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for bins in np.split(sketch, sketch.shape[1] // n_bands, axis=1):
        keys = mix(keys * GOLDEN_RATIO_64 + bins)
    return keys.view(np.int64)
