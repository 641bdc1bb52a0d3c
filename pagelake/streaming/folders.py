"""Read Parquet directories as streams, and replay stored tables through streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from pagelake.catalog import Schema
from pagelake.session import one_task_per_core
from pagelake.storage.paths import scratch_path, scratch_scope

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def for_each_batch(
    stream: DataFrame, path: str, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a `foreachBatch` writer checkpointed under `path`. `handler` must be idempotent.

    Any scratch space the handler uses is cleaned up after each batch.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch)

    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{path}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Start or resume a stream, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    n_batches: int = 3,
    stateful: bool = True,
) -> None:
    """Replay every row of a Parquet table through a streaming job in `n_batches` batches.

    The job stops after each batch and resumes from its checkpoint for the next. Rows are assigned
    round-robin, so every batch after the first contains many late rows. Set `stateful` to False for
    a job without a state store, which then keeps the session's shuffle partition count.
    """
    spark = df.sparkSession
    input_dir = scratch_path(spark, "inbox")
    assigned_batch = col("_metadata.row_index") % n_batches
    for batch_index in range(n_batches):
        df.filter(assigned_batch == batch_index).write.mode("append").parquet(input_dir)
        # A stateful stream cannot coalesce small partitions, and commits a state store for each.
        with (
            one_task_per_core(spark, _SHUFFLE_PARTITIONS_KEY)
            if stateful
            else nullcontext()
        ):
            run_available_now(job(read_folder_stream(spark, input_dir, df.schema)))
