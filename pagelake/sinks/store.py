"""Store large numbers of chunks in a single Parquet table instead of one folder per chunk."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pagelake.catalog import Schema, to_struct_type
from pagelake.protocol import Service
from pagelake.sources.options import ScanOptions
from pagelake.sources.scan import scan_in_waves
from pagelake.storage.paths import scratch_scope, stage_and_tally
from pagelake.storage.tables import FAN_IN, KeyedTable, Table, read_folders

_ROW_METADATA_SCHEMA = "write_id string, chunk_id bigint, position bigint"
_MANIFEST_SCHEMA = "output_id string, chunk_id bigint, n_rows bigint, write_id string"
_FAILURE_SCHEMA = "chunk_id bigint, page_offset bigint, code int, message string"
_CHUNK_ID_SCHEMA = StructType().add("chunk_id", "long")


class ChunkStore:
    """A table of chunk rows, with a manifest mapping each output to its chunk ID and write ID.

    Rows are committed before their manifest entry and are only read through the manifest, so
    overwrites are atomic and interrupted writes are never visible. Folders of similar size are
    compacted in groups of `fan_in`, leaving only a few dozen after a million writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, fan_in: int = FAN_IN
    ):
        self.schema = to_struct_type(schema)
        self._fan_in = fan_in
        storage_schema = StructType(
            [*to_struct_type(_ROW_METADATA_SCHEMA), *self.schema]
        )
        self._rows = Table(spark, f"{path}/rows", storage_schema)
        self.manifest = KeyedTable(
            spark, f"{path}/manifest", _MANIFEST_SCHEMA, ["output_id"]
        )
        self.failures = Table(spark, f"{path}/failures", _FAILURE_SCHEMA)

    def write(self, outputs: DataFrame, rows: DataFrame) -> None:
        """Create or replace `outputs`, described by `chunk_id` and `n_rows`, with `rows`.

        If there is no `output_id` column, it defaults to `chunk_id`.
        """
        if "output_id" not in outputs.columns:
            outputs = outputs.withColumn("output_id", col("chunk_id"))
        write_id = lit(uuid.uuid4().hex)
        self._rows.append(rows.withColumn("write_id", write_id))
        self.manifest.append(outputs.withColumn("write_id", write_id))
        for table in (self._rows, self.manifest):
            table.consolidate(self._fan_in)

    def read(self) -> DataFrame:
        """Return the current rows of all outputs, with their `chunk_id` and `position`."""
        current = self._rows.read().join(
            self.manifest.read(), ["chunk_id", "write_id"], "semi"
        )
        return current.drop("write_id")

    def compact(self) -> None:
        """Rewrite the current rows as a single version, dropping superseded and orphaned rows."""
        live_writes = self.manifest.read().select("chunk_id", "write_id")
        self._rows.replace(
            self._rows.read().join(live_writes, live_writes.columns, "semi")
        )

    def download(
        self, chunks: DataFrame, service: Service, options: ScanOptions = ScanOptions()
    ) -> None:
        """Fetch and store the chunks that aren't stored yet, recording errors in `failures`."""
        with scratch_scope(chunks.sparkSession):
            for wave in scan_in_waves(self._not_stored(chunks), service, options):
                self.write(wave.row_counts(), wave.rows(self.schema, []))
                if wave.any_call_failed:
                    self.failures.append(wave.failures)
                    self.failures.consolidate(self._fan_in)

    def _not_stored(self, chunks: DataFrame) -> DataFrame:
        """Return the chunks missing from the manifest, reading only entries in their ID range."""
        chunks, id_range = stage_and_tally(
            chunks, "new", low=F.min("chunk_id"), high=F.max("chunk_id")
        )
        entries = read_folders(
            chunks.sparkSession, self.manifest.versions.live(), _CHUNK_ID_SCHEMA
        )
        stored_ids = entries.filter(
            col("chunk_id").between(id_range["low"], id_range["high"])
        )
        return chunks.join(stored_ids, "chunk_id", "left_anti")
