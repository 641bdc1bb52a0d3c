"""Versioned Parquet tables that stay readable during writes and after interrupted writes.

Each write goes to a new version directory and is committed once its marker file exists. Data files
are never modified or deleted, so a DataFrame read earlier stays valid. A table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import takewhile
from posixpath import basename, dirname

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from pagelake.catalog import Schema, to_struct_type
from pagelake.storage.paths import (
    escape_glob,
    exists,
    glob,
    move,
    read_text,
    write_new,
    write_text,
)

# A keyed table is compacted into a new snapshot after this many merges since the last one.
COMPACT_AFTER = 64
# `Table.consolidate` compacts this many directories with equal write counts into one.
FAN_IN = 16

_MARKER, _HINT = "_COMMITTED", "_LAST"
_FULL, _ADDED = "full", "added"
_VERSION_DIGITS = 10


class TableVersions:
    """The version directories of a table: full snapshots and the deltas written after them.

    Each commit marker lists the directories that make up that version, with their write counts.
    A hint file points to the latest marker, so reads and commits avoid listing the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)

    def live(self) -> list[str]:
        """Return the paths of the latest committed snapshot and the deltas committed after it."""
        return [f"{self._path}/{name}" for name in self._state()[1]]

    def last_alike(self) -> list[str]:
        """Return the trailing deltas in `live` that have the same write count."""
        manifest = self._state()[1]
        deltas = [name for name in reversed(manifest) if name.endswith(_ADDED)]
        same_tier = takewhile(
            lambda name: manifest[name] == manifest[deltas[0]], deltas
        )
        return sorted(f"{self._path}/{name}" for name in same_tier)

    def next_number(self) -> int:
        """Return the version number of the next write."""
        return self._state()[0]

    @contextmanager
    def commit(self, full: bool, instead_of: Sequence[str] = ()) -> Iterator[str]:
        """Yield a new version path for the `with` block to create, and commit it on success."""
        version, manifest = self._state()
        folder = self._folder(version, _FULL if full else _ADDED)
        yield folder
        n_writes = sum(manifest.pop(basename(replaced)) for replaced in instead_of) or 1
        new_manifest = ({} if full else manifest) | {basename(folder): n_writes}
        write_text(self._spark, f"{folder}/{_MARKER}.draft", json.dumps(new_manifest))
        move(self._spark, f"{folder}/{_MARKER}.draft", f"{folder}/{_MARKER}")
        write_text(self._spark, f"{self._path}/{_HINT}", basename(folder))

    def _state(self) -> tuple[int, dict[str, int]]:
        """Return the next version number and latest manifest, probing past a stale hint."""
        version, manifest = self._last_known(), {}
        while True:
            candidates = (self._folder(version, kind) for kind in (_ADDED, _FULL))
            folder = next(
                (path for path in candidates if exists(self._spark, path)), None
            )
            if folder is None:
                return version, manifest
            if marker := read_text(self._spark, f"{folder}/{_MARKER}"):
                manifest = json.loads(marker)
            version += 1

    def _last_known(self) -> int:
        """Return a committed version, listing files only if the hint is missing or incomplete."""
        with suppress(Py4JJavaError):
            hint = read_text(self._spark, f"{self._path}/{_HINT}") or ""
            if hint.endswith((_FULL, _ADDED)):
                return int(hint[:_VERSION_DIGITS])
        markers = glob(
            self._spark, self._path, f"{'[0-9]' * _VERSION_DIGITS}-*/{_MARKER}"
        )
        return int(basename(dirname(markers[-1]))[:_VERSION_DIGITS]) if markers else 0

    def _folder(self, number: int, kind: str) -> str:
        return f"{self._path}/{number:0{_VERSION_DIGITS}d}-{kind}"


class Table:
    """A table with a declared schema that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = str(path)
        self.schema = to_struct_type(schema)
        self.versions = TableVersions(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.live())

    def read(self) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if the table was never written."""
        return read_folders(self.spark, self.versions.live(), self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, and read the written rows back."""
        return self._commit(df.select(self._typed_columns()), full=True)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df`, and read the written rows back."""
        return self._commit(df.select(self._typed_columns()), full=False)

    def consolidate(self, fan_in: int = FAN_IN) -> None:
        """Compact the latest deltas whenever `fan_in` of them have the same write count.

        When called after each of n appends, this keeps at most `fan_in - 1` directories per tier
        and rewrites each row once per tier, with one tier for each digit of n in base `fan_in`.
        """
        while len(same_tier := self.versions.last_alike()) >= max(fan_in, 2):
            with self.versions.commit(full=False, instead_of=same_tier) as folder:
                write_new(self._additions(same_tier), folder)

    def _additions(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(self.spark, folders, self.schema)

    def _typed_columns(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema]

    def _commit(self, df: DataFrame, full: bool) -> DataFrame:
        with self.versions.commit(full) as folder:
            return write_new(df, folder)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key. A merge writes only its input rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        folders = self.versions.live()
        snapshot_dirs = [folder for folder in folders if folder.endswith(_FULL)]
        delta_dirs = folders[len(snapshot_dirs) :]
        snapshot = read_folders(self.spark, snapshot_dirs, self.schema)
        if not delta_dirs:
            return snapshot
        unchanged = snapshot.join(self._changes(delta_dirs), self.keys, "left_anti")
        upserts = self._additions(delta_dirs).filter("NOT _deleted")
        return unchanged.select(self.schema.names).union(
            upserts.select(self.schema.names)
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, and read the written rows back."""
        return self.merge(df.select(self.schema.names))

    def merge(self, changes: DataFrame, delete_if: Column | None = None) -> DataFrame:
        """Upsert or delete one row per key, and read the written changes back.

        Columns outside the table schema are stored with the changes but ignored by `read`.
        """
        if len(self.versions.live()) > COMPACT_AFTER:
            self.replace(self.read())
        change_records = changes.select(
            *self._typed_columns(),
            *[name for name in changes.columns if name not in self.schema.names],
            lit(self.versions.next_number()).cast("long").alias("_merge"),
            (lit(False) if delete_if is None else delete_if.eqNullSafe(True)).alias(
                "_deleted"
            ),
        )
        return self._commit(change_records, full=False).drop("_merge", "_deleted")

    def _changes(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_merge", "long")
            .add("_deleted", "boolean")
        )
        return read_folders(self.spark, folders, schema)

    def _additions(self, folders: Sequence[str]) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        if len(folders) == 1:
            return self._changes(folders)
        latest_change = max_by(struct("*"), "_merge").alias("last")
        return (
            self._changes(folders)
            .groupBy(self.keys)
            .agg(latest_change)
            .select("last.*")
        )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if not folders:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(null_cols).limit(0)
    return spark.read.schema(schema).parquet(*map(escape_glob, folders))


def read_table(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Read a table, inferring the schema from its files. Keyed tables require `keys`."""
    folders = TableVersions(spark, path).live()
    if not folders:
        raise FileNotFoundError(f"no table was committed at {path}")
    oldest_df, latest_df = (
        spark.read.parquet(escape_glob(folders[index])) for index in (0, -1)
    )
    if not keys and "_merge" in latest_df.columns:
        raise ValueError(f"{path} is merged by key, so its keys are needed to read it")
    schema = oldest_df.drop("_merge", "_deleted").schema
    return (
        KeyedTable(spark, path, schema, keys) if keys else Table(spark, path, schema)
    ).read()


def save_as_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df`, and read the written rows back."""
    return Table(df.sparkSession, path, df.schema).replace(df)


def save_split_tables(
    df: DataFrame, folder: str, table_name: Column, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Overwrite the tables `names` in `folder`, routing each row by `table_name`.

    The rows are computed and written once. Returns each table, read back from storage.
    """
    written = _commit_split(df.withColumn("table", table_name), folder, full=True)
    tables = {
        name: Table(df.sparkSession, f"{folder}/{name}", df.schema) for name in names
    }
    return {
        name: table.read() if name in written else table.replace(df.limit(0))
        for name, table in tables.items()
    }


def append_split_tables(df: DataFrame, folder: str, table_name: Column) -> list[str]:
    """Append rows to tables in `folder`, routing by `table_name`, and return the names written."""
    routed_df = df.withColumn("table", table_name).hint("rebalance", "table")
    return _commit_split(routed_df, folder, full=False)


def _commit_split(routed_df: DataFrame, folder: str, full: bool) -> list[str]:
    spark = routed_df.sparkSession
    staging_dir = f"{folder}/_drafts/{uuid.uuid4().hex}"
    routed_df.write.partitionBy("table").parquet(staging_dir)
    names = [
        basename(path).partition("=")[2] for path in glob(spark, staging_dir, "table=*")
    ]
    for name in names:
        with TableVersions(spark, f"{folder}/{name}").commit(full) as version_dir:
            move(spark, f"{staging_dir}/table={name}", version_dir)
    return names
