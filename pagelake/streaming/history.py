"""Table-backed streaming state, for keys that may have too many rows for a state store."""

from __future__ import annotations

from collections.abc import Iterable
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession

from pagelake.catalog import Schema, to_struct_type
from pagelake.storage.paths import glob
from pagelake.storage.tables import (
    Table,
    TableVersions,
    append_split_tables,
    read_folders,
)

# Compact a bucket once it has more than this many live writes.
MAX_WRITES = 8


class BucketedHistory:
    """Row history stored as one small table per bucket, so a batch reads only the buckets it needs.

    The cost of a batch scales with the affected buckets rather than the size of the full history.
    Replaying a batch appends duplicates, which readers must ignore.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema, bucket: Column):
        self._spark = spark
        self._path = path
        self._schema = to_struct_type(schema)
        self._bucket = bucket

    def extend(self, batch_df: DataFrame) -> list[int]:
        """Append a batch and return the IDs of the affected buckets."""
        aligned_df = batch_df.select(self._schema.names).to(self._schema)
        affected_buckets = append_split_tables(aligned_df, self._path, self._bucket)
        for name in affected_buckets:
            table = Table(self._spark, f"{self._path}/{name}", self._schema)
            if len(table.versions.live()) > MAX_WRITES:
                table.replace(table.read().distinct())
        return sorted(map(int, affected_buckets))

    def buckets(self) -> list[int]:
        """Return the IDs of all non-empty buckets."""
        return sorted(
            int(basename(table_path))
            for table_path in glob(self._spark, self._path, "[!_]*")
        )

    def read(self, buckets: Iterable[int]) -> DataFrame:
        """Read the rows in the given buckets."""
        bucket_versions = (
            TableVersions(self._spark, f"{self._path}/{bucket}") for bucket in buckets
        )
        folders = [folder for versions in bucket_versions for folder in versions.live()]
        return read_folders(self._spark, folders, self._schema)
