"""Write token sequences to binary shards in training order.

Documents are concatenated into one stream of token ids and split into fixed-length sequences. A
keyed permutation assigns each sequence a global slot, and shard `k` stores the `k`-th range of slots
at a fixed stride. Training reads the files sequentially and can resume at any slot with one seek.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, lit, pmod, row_number, xxhash64

from pagelake.llm.frames import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    map_slices,
    build_record_batch,
    slice_batches,
)
from pagelake.llm.token_ids import Vocabulary, encode
from pagelake.llm.words import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_bytes_and_offsets,
    mix,
    concat_ranges,
    prefix_sums,
)
from pagelake.storage.paths import (
    ScratchDir,
    escape_glob,
    glob,
    qualify_path,
    get_task_filesystem,
    write_new,
)

SEQUENCE_LENGTH = 2048
SHARD_SEQUENCES = 4096
STREAM_BUCKETS = 1 << 14

INDEX_SCHEMA = (
    "slot long, sequence long, shard long, path string, byte_offset long, n_tokens long, "
    "crc32 long, doc_ids array<long>"
)
_LAYOUT_FILE = "layout.json"
_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a directory of shards."""

    dtype: str
    end_id: int
    sequence_length: int
    shard_sequences: int
    n_tokens: int
    key: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    key: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    stream_buckets: int = STREAM_BUCKETS,
    waves: int = 2,
) -> DataFrame:
    """Write all documents as shuffled sequences to a new or empty directory and return the index.

    The index has one row per sequence: `slot`, `sequence` (position in the stream), `shard`, `path`,
    `byte_offset`, `n_tokens` (before padding), the `crc32` of its bytes, and the `doc_ids` it
    contains. Every row of `docs` is written, including duplicates, followed by the vocabulary's end
    id; an empty text produces only that id. Long documents span multiple sequences, and only the
    stream's last sequence is padded. The output is byte-identical for the same rows and `key`.

    The stream is assembled in `stream_buckets` buckets, each handled by one task. Shards are written
    in `waves` passes, each of which rereads the stream but shuffles only the data for its shards.
    Each shard is renamed into place once complete. `layout.json` is written last as a commit
    marker: a directory without it is incomplete.
    """
    if min(sequence_length, shard_sequences, stream_buckets, waves) < 1:
        raise ValueError("lengths and counts must be positive")
    spark = docs.sparkSession
    shard_dir = qualify_path(spark, output_dir)
    if glob(spark, shard_dir, "*"):
        raise FileExistsError(f"{output_dir} is not empty")

    with ScratchDir(spark, "token-stream") as scratch:
        stream = scratch.stage(
            _assign_stream_offsets(encode(docs, vocabulary), key, stream_buckets)
        )
        bucket_sizes = np.zeros(stream_buckets, np.int64)
        for bucket, n_bytes in stream.groupBy("bucket").agg(F.max("end")).collect():
            bucket_sizes[bucket] = n_bytes
        dtype = vocabulary.dtype
        n_tokens = int(bucket_sizes.sum()) // vocabulary.dtype.itemsize
        layout = ShardLayout(
            dtype.str,
            vocabulary.end_id,
            sequence_length,
            shard_sequences,
            n_tokens,
            key,
        )
        chunks = _split_into_slots(stream, prefix_sums(bucket_sizes), layout)
        shards_per_wave = max(1, -(-layout.n_shards // waves))
        for first_shard in range(0, max(1, layout.n_shards), shards_per_wave):
            index = _write_shard_range(
                chunks, first_shard, shards_per_wave, shard_dir, layout
            )
            write_new(index, f"{shard_dir}/index/from-{first_shard:06d}")

    filesystem, root = get_task_filesystem(shard_dir)
    with filesystem.open_output_stream(f"{root}/{_LAYOUT_FILE}") as file:
        file.write(json.dumps(asdict(layout), indent=1).encode())
    return read_index(spark, shard_dir)


def read_index(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read the index that `write_shards` wrote to `shard_dir`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        f"{escape_glob(shard_dir)}/index/from-*"
    )


def read_layout(shard_dir: str) -> ShardLayout:
    """Read the layout of a completed shard directory, given as an absolute path or a URI."""
    filesystem, root = get_task_filesystem(
        shard_dir if ":" in shard_dir else f"file:{shard_dir}"
    )
    with filesystem.open_input_stream(f"{root}/{_LAYOUT_FILE}") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Needs no Spark session."""
    layout = read_layout(shard_dir)
    filesystem, root = get_task_filesystem(
        shard_dir if ":" in shard_dir else f"file:{shard_dir}"
    )
    first_shard, n_skipped = divmod(
        min(first_slot, layout.n_sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.n_shards):
        with filesystem.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            file.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map `indices` through a pseudorandom permutation of `range(size)` determined by `key`.

    Uses a Feistel network over an even number of bits, with cycle walking: results of `size` or
    more are permuted again until they are in range. This terminates as each cycle starts in range.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    rounds = np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
    round_keys = mix(rounds * GOLDEN_RATIO_64 + np.uint64(key % (1 << 64)))
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def _assign_stream_offsets(encoded: DataFrame, key: int, n_buckets: int) -> DataFrame:
    """Assign each document a `bucket` and an `end` byte offset within that bucket.

    Documents are ordered by a keyed hash. Duplicates sort after all first occurrences in the
    bucket, so that a sequence doesn't contain the same text twice in a row.
    """
    hashed = encoded.withColumn("draw", xxhash64(lit(key), "doc_id", "ids"))
    bucketed = hashed.withColumn("bucket", pmod("draw", lit(n_buckets))).repartition(
        "bucket"
    )
    copy_number = row_number().over(
        Window.partitionBy("bucket", "draw").orderBy("doc_id")
    )
    bucket_window = Window.partitionBy("bucket").orderBy("copy", "draw")
    end_offset = F.sum(length("ids")).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.withColumn("copy", copy_number).select(
        "doc_id", "bucket", end_offset.alias("end"), "ids"
    )


def _split_into_slots(
    stream: DataFrame, bucket_starts: np.ndarray, layout: ShardLayout
) -> DataFrame:
    """Split documents at sequence boundaries and assign each chunk a slot and an offset within it."""
    stride = layout.stride

    def split_docs(
        doc_ids: pa.Array, buckets: pa.Array, ends: pa.Array, token_ids: pa.Array
    ):
        data, offsets = to_bytes_and_offsets(token_ids)
        stops = bucket_starts[buckets.to_numpy()] + ends.to_numpy()
        starts = stops - np.diff(offsets)
        n_chunks = (stops - 1) // stride - starts // stride + 1
        doc_idx = np.repeat(np.arange(len(starts)), n_chunks)
        sequences = concat_ranges(starts // stride, n_chunks)
        chunk_starts = np.maximum(starts[doc_idx], sequences * stride)
        chunk_bounds = np.append(
            offsets[doc_idx] + chunk_starts - starts[doc_idx], len(data)
        )
        slots = permute(sequences, layout.n_sequences, layout.key)
        chunks = to_binary_array(data, chunk_bounds)
        return slots, sequences, chunk_starts % stride, doc_ids.take(doc_idx), chunks

    return map_slices(
        stream,
        split_docs,
        "slot long, sequence long, offset long, doc_id long, ids binary",
    )


def _write_shard_range(
    chunks: DataFrame,
    first_shard: int,
    n_shards: int,
    shard_dir: str,
    layout: ShardLayout,
) -> DataFrame:
    """Write and index a range of shards, partitioning slots so each task handles whole shards."""
    arrow_schema = ddl_to_arrow_schema(INDEX_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, SLICE_BYTES)
            for row in batch.to_pylist()
        )
        for shard, shard_rows in groupby(
            rows, lambda row: row["slot"] // layout.shard_sequences
        ):
            yield build_record_batch(
                list(zip(*_write_shard(shard_rows, shard, shard_dir, layout))),
                arrow_schema,
            )

    n_tasks = min(
        n_shards, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    relative_shard = f"(slot DIV {layout.shard_sequences} - {first_shard})"
    chunks_in_range = chunks.filter(f"{relative_shard} BETWEEN 0 AND {n_shards - 1}")
    partitioned = chunks_in_range.repartitionById(
        n_tasks, expr(f"int({relative_shard} * {n_tasks} DIV {n_shards})")
    )
    return partitioned.sortWithinPartitions("slot", "offset").mapInArrow(
        write_partition, INDEX_SCHEMA
    )


def _write_shard(
    chunks: Iterable[dict], shard: int, shard_dir: str, layout: ShardLayout
) -> list[tuple]:
    """Write one shard from its sorted chunks and return its index rows. Retries are idempotent."""
    filesystem, root = get_task_filesystem(shard_dir)
    filename = _shard_name(shard)
    padding = np.array([layout.end_id], layout.dtype).tobytes()
    temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
    index = []
    with filesystem.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as file:
        for (slot, sequence), slot_chunks in groupby(
            chunks, itemgetter("slot", "sequence")
        ):
            doc_ids, token_ids = zip(*map(itemgetter("doc_id", "ids"), slot_chunks))
            n_tokens = sum(map(len, token_ids)) // len(padding)
            data = b"".join(token_ids) + padding * (layout.sequence_length - n_tokens)
            location = (shard, f"{shard_dir}/{filename}", len(index) * layout.stride)
            index.append(
                (slot, sequence, *location, n_tokens, zlib.crc32(data), doc_ids)
            )
            file.write(data)
    filesystem.move(temp_path, f"{root}/{filename}")
    return index


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"
