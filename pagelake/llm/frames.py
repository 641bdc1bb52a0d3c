"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pagelake.catalog import to_struct_type

# Target bytes of text that a task processes at a time. A single long text may exceed this.
SLICE_BYTES = 2 << 20

# Join key that links results to their source row, even when IDs are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]
ROW_KEY_SCHEMA = "doc_id long, text_hash binary"

Transform = Callable[..., Sequence]

_ROW_BATCH_SIZE = 1024


def map_slices(
    df: DataFrame, transform: Transform, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `transform` to the Arrow columns of each slice of rows.

    `transform` returns the columns of `schema`, with any number of rows. Slices are sized by the
    byte length of the last column of `df`, which must be string or binary.
    """
    return map_slices_with_setup(df, lambda: transform, schema, slice_bytes)


def map_slices_with_setup(
    df: DataFrame,
    setup: Callable[[], Transform],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_slices`, but call `setup` once per task to build the transform."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in slice_batches(batches, slice_bytes):
            transform = transform or setup()
            yield build_record_batch(transform(*batch.columns), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `transform` as plain tuples, for sequential processing."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                columns = batch.slice(start, _ROW_BATCH_SIZE).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(iter_rows(batches))
        while rows := list(islice(results, _ROW_BATCH_SIZE)):
            yield build_record_batch(list(zip(*rows)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of roughly `slice_bytes`, measured on its last column."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = pc.index(combined[key], combined[key][-1]).as_py()
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(to_struct_type(schema))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to match `schema`."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def text_hash(text: Column | str = "text") -> Column:
    """Return a 128-bit text digest, wide enough to make collisions within a corpus negligible."""
    return unhex(substring(sha2(text, 256), 1, 32)).alias("text_hash")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the full sanitized text of each document."""
    return docs.select(col("doc_id").cast("long"), sanitize_text())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and the full sanitized text of each document."""
    return select_texts(docs).select("doc_id", text_hash(), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `ROW_KEY` as a `key` struct and all document columns as a `row` struct."""
    key = struct(col("doc_id").cast("long").alias("doc_id"), text_hash(sanitize_text()))
    return docs.select(key.alias("key"), struct("*").alias("row"))


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared `join_keys` columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join against the texts, with the narrow `df` as the build side.

    `df` grows with the corpus, so it must not be broadcast. A sort-merge join would sort the texts.
    """
    return df.hint("shuffle_hash")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
