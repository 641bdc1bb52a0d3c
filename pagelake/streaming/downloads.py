"""Download chunks as they arrive in a queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pagelake.catalog import Schema
from pagelake.protocol import Service
from pagelake.sinks.store import ChunkStore
from pagelake.sources.options import ScanOptions
from pagelake.storage.tables import FAN_IN
from pagelake.streaming.folders import for_each_batch


def download_stream(
    chunks: DataFrame,
    service: Service,
    path: str,
    schema: Schema,
    options: ScanOptions = ScanOptions(),
    fan_in: int = FAN_IN,
) -> DataStreamWriter:
    """Download a stream of chunks into the `ChunkStore` at `path`.

    The store's manifest makes batch replays idempotent: completed chunks aren't fetched again.
    A failed chunk is recorded in the store, and stops the stream unless `continue_on_error` is set.
    Batches never list earlier batches' directories, which the store compacts `fan_in` at a time.
    """

    def download_batch(batch: DataFrame) -> None:
        store = ChunkStore(batch.sparkSession, path, schema, fan_in)
        store.download(batch.dropDuplicates(["chunk_id"]), service, options)

    return for_each_batch(chunks, path, download_batch)
