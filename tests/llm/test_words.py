"""Check vectorized word splitting and hashing against a per-text reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelake.llm.frames import slice_batches
from pagelake.llm.words import TokenizedTexts, gram_codes, gram_hashes
from tests.llm.corpus import plain_words

pieces = st.sampled_from(["a", "b", "\0", "é", "abcdefgh", " ", "\n", "\x0b", "\u00a0"])
texts = st.lists(st.lists(pieces, max_size=30).map("".join), max_size=6)


def is_same_grouping(left, right) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None)
@given(texts, st.integers(1, 5))
def test_hashes_and_codes_are_equal_iff_ngrams_are_equal(texts, width):
    tokenized = TokenizedTexts.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [plain_words(text) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]

    ngrams = [
        tuple(words[i : i + width])
        for words in expected
        for i in range(len(words) - width + 1)
    ]
    _, start_indices = tokenized.windows(width)
    assert is_same_grouping(
        ngrams, gram_hashes(tokenized.hashes(), width)[start_indices].tolist()
    )
    assert is_same_grouping(
        ngrams, gram_codes(tokenized.codes(), width)[start_indices].tolist()
    )


def test_normalised_words_ignore_case_and_punctuation():
    tokenized = TokenizedTexts.normalised(
        pa.array(["“Élan”, it's—42!", "élan IT S 42"])
    )
    assert np.array_equal(*np.split(tokenized.hashes(), tokenized.bounds[1:-1]))


def test_slice_batches_preserves_rows_and_limits_batch_bytes():
    values = ["x" * size for size in (3, 0, 50, 4, 4, 4, 4)]
    batches = [
        batch[0].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": values})], 8)
    ]
    assert sum(batches, []) == values
    assert all(len("".join(batch[1:])) <= 8 for batch in batches)
