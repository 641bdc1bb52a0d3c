"""Check that shards round-trip documents in an order determined only by the shuffle key."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelake.llm import jobs
from pagelake.llm.chunking import resolve_tokenizer_path
from pagelake.llm.shards import permute, read_layout, read_sequences, write_shards
from pagelake.llm.token_ids import Vocabulary, encode
from pagelake.llm.words import GOLDEN_RATIO_64, mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows

SMALL_SHARD_OPTIONS = {
    "sequence_length": 64,
    "shard_sequences": 50,
    "stream_buckets": 7,
}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (None, "no id"),
    (99, random_text(random.Random(8), 3000)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards")
    docs = with_conflicting_columns(documents(spark, ROWS))
    return output_dir, sorted(
        write_shards(
            docs, vocabulary, str(output_dir), key=1, **SMALL_SHARD_OPTIONS
        ).collect()
    )


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(-(2**63), 2**63))
def test_permute_assigns_each_sequence_a_unique_slot(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_different_keys_give_uncorrelated_permutations_of_large_range():
    indices = np.arange(2000)
    first, second = (permute(indices, 10**12, key) for key in (1, 2))
    assert first.max() < 10**12
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.1


def test_shards_round_trip_all_document_tokens(written, vocabulary):
    output_dir, index = written
    by_slot = list(read_sequences(str(output_dir)))
    assert [row.slot for row in index] == list(range(len(by_slot)))
    in_stream_order = sorted(index, key=lambda row: row.sequence)
    assert in_stream_order != index
    stream = np.concatenate(
        [by_slot[row.slot][: row.n_tokens] for row in in_stream_order]
    )
    *doc_tokens, remainder = np.split(
        stream, np.flatnonzero(stream == vocabulary.end_id) + 1
    )
    expected = map(
        vocabulary.encoding().encode_ordinary, (text or "" for _, text in ROWS)
    )
    assert Counter(tuple(ids[:-1]) for ids in doc_tokens) == Counter(
        map(tuple, expected)
    )
    assert len(remainder) == 0 and len(stream) == read_layout(str(output_dir)).n_tokens
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


def test_sequences_have_fixed_stride_and_reads_resume_from_any_slot(written):
    output_dir, index = written
    shard_bytes = [file.read_bytes() for file in sorted(output_dir.glob("*.bin"))]
    assert {len(data) for data in shard_bytes[:-1]} == {50 * 128}
    for row in index:
        assert (row.shard, row.byte_offset) == (row.slot // 50, row.slot % 50 * 128)
        assert zlib.crc32(shard_bytes[row.shard][row.byte_offset :][:128]) == row.crc32
    for slot in (1, 50, 77, len(index), len(index) + 9):
        assert (
            b"".join(read_sequences(str(output_dir), slot))
            == b"".join(shard_bytes)[slot * 128 :]
        )


def test_output_is_independent_of_partitioning_and_wave_count(
    spark, written, vocabulary, tmp_path
):
    docs = documents(spark, ROWS[::-1]).repartition(4)
    write_shards(docs, vocabulary, str(tmp_path), key=1, waves=1, **SMALL_SHARD_OPTIONS)
    assert b"".join(read_sequences(str(tmp_path))) == b"".join(
        read_sequences(str(written[0]))
    )


def test_encode_preserves_tokens_in_long_whitespace_runs(spark, vocabulary):
    def make_texts(n: int) -> list[str]:
        return [f"a{' ' * n}b", "\n" * n, f"x.{'\n' * n}'s{'\u3000 ' * (n // 2)}1"]

    tokenize = vocabulary.encoding().encode_ordinary
    docs = documents(spark, list(enumerate(make_texts(1000) + make_texts(2_000_000))))
    encoded = collect_sorted_rows(encode(docs, vocabulary))
    ids = [np.frombuffer(packed, "<u2")[:-1].tolist() for _, packed in encoded]
    assert ids[:3] == list(map(tokenize, make_texts(1000)))
    assert ids[3:5] == [
        tokenize("a") + tokenize(" ") * 1_999_999 + tokenize(" b"),
        tokenize("\n\n") * 10**6,
    ]
    assert vocabulary.encoding().decode(ids[5]) == make_texts(2_000_000)[2]


def reference_feistel_permutation(index: int, size: int, key: int = 0) -> int:
    """Apply an eight-round Feistel network to a Python int, cycle-walking until it is in range."""

    def mix_scalar(value: int) -> int:
        return int(mix(np.array([value % 2**64], np.uint64))[0])

    base = next(2**bits for bits in range(1, 64) if 4**bits >= size)
    left, right = divmod(index, base)
    for round_number in range(1, 9):
        left, right = (
            right,
            left
            ^ mix_scalar(right + mix_scalar(round_number * int(GOLDEN_RATIO_64) + key))
            % base,
        )
    slot = left * base + right
    return slot if slot < size else reference_feistel_permutation(slot, size, key)


def test_training_shards_job_matches_reference_packing_in_feistel_order(
    spark, sample_dir, vocabulary, tmp_path
):
    index = (
        jobs.training_shards(spark, sample_dir, str(tmp_path))
        .orderBy("sequence")
        .collect()
    )
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    doc_order = dict.fromkeys(doc_id for row in index for doc_id in row.doc_ids)
    encoding = vocabulary.encoding()
    eos = [vocabulary.end_id]
    stream = [
        token
        for doc_id in doc_order
        for token in encoding.encode_ordinary(texts.pop(doc_id)) + eos
    ]
    sequences = np.reshape(stream + eos * (-len(stream) % 2048), (-1, 2048))
    slots = [
        reference_feistel_permutation(i, len(sequences)) for i in range(len(sequences))
    ]
    assert np.array_equal(
        np.stack(list(read_sequences(str(tmp_path))))[slots], sequences
    )
    assert not texts


def test_large_vocabulary_uses_uint32_token_ids(spark):
    large_vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 70_000}
    )
    ((_, ids),) = collect_sorted_rows(
        encode(documents(spark, [(1, "ab a")]), large_vocabulary)
    )
    assert np.frombuffer(ids, "<u4").tolist() == [70_000, 32, 97, 70_001]


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, vocabulary, tmp_path
):
    assert (
        collect_sorted_rows(
            write_shards(documents(spark, []), vocabulary, str(tmp_path))
        )
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), vocabulary, str(tmp_path))
