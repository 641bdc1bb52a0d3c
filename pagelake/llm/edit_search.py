"""Find passages in texts under edit distance, using CGK embedding and bit-sampling LSH.

The Chakraborty-Goldenberg-Koucky (CGK) embedding is a random walk over a word sequence. Each step
emits the current word, then advances or stays based on a random bit that depends only on the step
and that word. Two walks misaligned by an edit soon resynchronise, so a small edit distance maps to
a small Hamming distance. Hashing a few sampled steps makes a passage and its edited copy collide
with reasonable probability, and repetitions make a collision almost certain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from pagelake.llm.words import concat_ranges

MAX_PASSAGE_WORDS = 64

_SAMPLED_STEPS = 3
_MAX_NGRAM_SIZE = 3
_REPETITION_BATCH_SIZE = 8
_WALK_BATCH_SIZE = 1 << 15
# Calibration scenarios: the (removed, added) word counts per edit, the spacing between edits as a
# fraction of the maximum (None for random positions), and the number of trials per scenario.
_EDIT_KINDS = ((1, 0), (0, 1), (1, 1))
_SPACINGS = (0.5, 0.8, 1.0, None)
_NUM_TRIALS = 100


@dataclass(frozen=True)
class RandomWalks:
    """CGK embedding parameters, as two matrices with a row per step and a column per repetition.

    `coins` holds odd multipliers whose product with a word hash decides whether the walk advances.
    `samples` holds odd multipliers at the sampled steps and 0 elsewhere.
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, width: int, batch_ids: Sequence[int]) -> RandomWalks:
        """Generate a seeded batch of walks per batch ID, covering `width` words on average."""
        coins, samples = [], []
        for rng in (np.random.default_rng([width, batch_id]) for batch_id in batch_ids):
            moves, multipliers = _random_odd_uint64(
                rng, (2, 2 * width, _REPETITION_BATCH_SIZE)
            )
            coins.append(moves)
            samples.append(
                multipliers * (rng.random(moves.shape).argsort(axis=0) < _SAMPLED_STEPS)
            )
        return cls(np.hstack(coins), np.hstack(samples))

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return an LSH key per row of word hashes and repetition, or 0 if no word was sampled."""
        n_windows, width = windows.shape
        # A walk that leaves its window stays on the zero padding, which adds nothing to the key.
        words = np.pad(windows, ((0, 0), (0, 1))).ravel()
        cursors = np.repeat(
            np.arange(n_windows)[:, None] * (width + 1), self.coins.shape[1], axis=1
        )
        keys = np.zeros(cursors.shape, np.uint64)
        for coins, samples in zip(self.coins, self.samples):
            current_words = words.take(cursors)
            keys += current_words * samples
            cursors += (current_words * coins >> 63).view(np.int64)
        return keys


@dataclass(frozen=True)
class HashFilter:
    """A fixed-size membership filter that allows false positives but no false negatives.

    Each slot is a 64-bit bitset, and the number of slots is a power of two.
    """

    slots: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bitset in each hash's slot, which may include bits set by other hashes."""
        return self.slots.take((hashes & (len(self.slots) - 1)).view(np.int64))

    def has_key(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key may be present, by testing its `key_bitmask` bit."""
        return self.of(keys) & key_bitmask(keys) != 0


def key_bitmask(keys: np.ndarray) -> np.ndarray:
    """Return the single-bit mask that each LSH key sets in its filter slot."""
    return np.uint64(1) << (keys >> 58)


@dataclass(frozen=True)
class PassageLengthGroup:
    """Passages of exactly `width` words, matched with up to `max_edits` word edits."""

    width: int
    max_edits: int

    @property
    def mark(self) -> np.uint64:
        """The bitmask that identifies this group's word n-grams in the filter."""
        return np.uint64(1 << self.width - 1)

    @property
    def gram_words(self) -> int:
        """The largest supported n-gram size for which any match has at least one intact n-gram."""
        return min(_MAX_NGRAM_SIZE, self.width // (self.max_edits + 1))

    def plausible_starts(self, hits: np.ndarray) -> np.ndarray:
        """Return candidate window starts, given the start positions of matching n-grams.

        An edit only changes the n-grams that overlap it, so windows with too few nearby hits need
        no embedding. Passing this count filter doesn't identify a passage or guarantee a match.
        """
        min_hits = self.width + 1 - self.gram_words * (self.max_edits + 1)
        stops = hits[: max(len(hits) - min_hits + 1, 0)] + self.max_edits + 1
        starts = hits[min_hits - 1 :] + self.gram_words - self.width - self.max_edits
        starts[1:] = np.maximum(starts[1:], stops[:-1])
        return concat_ranges(starts, np.maximum(stops - starts, 0))

    def known_keys(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        walks: RandomWalks,
        key_filter: HashFilter,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Embed the windows and return the start and LSH key for each hit in `key_filter`."""
        matches = []
        batch_size = max(1, _WALK_BATCH_SIZE // walks.coins.shape[1])
        for batch in np.split(starts, range(batch_size, len(starts), batch_size)):
            keys = walks.keys(
                hashes.take(batch[:, None] + np.arange(self.width), mode="clip")
            )
            in_filter = key_filter.has_key(keys) & (keys != 0)
            matches.append((batch[np.nonzero(in_filter)[0]], keys[in_filter]))
        return tuple(map(np.concatenate, zip(*matches)))

    def calibrate(self, recall: float) -> int:
        """Return the number of walk batches needed to reach `recall` in the worst-case scenario.

        Each scenario applies `max_edits` edits of one type: deletion, insertion or substitution.
        An edited copy is found if the window aligned with its start, centre or end matches.
        """
        rng = np.random.default_rng(self.width)
        scenarios = list(product(_EDIT_KINDS, _SPACINGS))
        windows = np.concatenate(
            [self._trials(*scenario, rng) for scenario in scenarios]
        )
        scenario_ids = np.repeat(np.arange(len(scenarios)), _NUM_TRIALS)
        n_batches = 0
        while len(scenario_ids):
            keys = RandomWalks.draw(self.width, [n_batches]).keys(
                windows.reshape(-1, self.width)
            )
            original, copies = np.split(
                keys.reshape(*windows.shape[:2], -1), [1], axis=1
            )
            missed = ~((copies == original) & (original != 0)).any(axis=(1, 2))
            missed &= (
                np.bincount(scenario_ids, missed)[scenario_ids]
                > (1 - recall) * _NUM_TRIALS
            )
            windows = windows[missed]
            scenario_ids = scenario_ids[missed]
            n_batches = n_batches + 1
        return n_batches

    def _trials(
        self,
        edit_kind: tuple[int, int],
        spacing: float | None,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Generate random passages, each with three windows over a randomly padded edited copy."""
        (removed, added), width, n_edits = edit_kind, self.width, self.max_edits
        originals, new_words, padding = _random_odd_uint64(rng, (3, _NUM_TRIALS, width))
        edit_mask = np.zeros(originals.shape, bool)
        gap = (spacing or 1) * width / max(n_edits, 1)
        edit_mask[:, ((np.arange(n_edits) + 0.5) * gap).astype(int)] = True
        if spacing is None:
            edit_mask = rng.permuted(edit_mask, axis=1)
        keep_mask = np.stack(
            [edit_mask & bool(added), ~(edit_mask & bool(removed))], axis=-1
        )
        copies = np.stack([new_words, originals], axis=-1)[keep_mask].reshape(
            _NUM_TRIALS, -1
        )
        text = np.hstack([padding, copies, padding])
        len_diff = copies.shape[1] - width
        windows = [
            text[:, width + shift :][:, :width]
            for shift in (0, len_diff // 2, len_diff)
        ]
        return np.stack([originals, *windows], axis=1)


def closest_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` within `text`.

    Uses Myers's bit-parallel algorithm: each column of the edit distance matrix is encoded as two
    bit vectors, marking the rows with positive and negative vertical deltas.
    """
    symbol_masks: dict = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for stop, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        ) & full_mask
        h_pos = v_neg | ~(diag_zero | v_pos) & full_mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row) - (h_neg >> last_row)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero
        if distance < best[0]:
            best = (distance, stop)
    return best


def _random_odd_uint64(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
