"""Stream from the landing folder to route each response once and track chunk completion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftright
from pyspark.sql.streaming import DataStreamWriter

from pagelake.catalog import TABLE_SCHEMAS
from pagelake.landing.pages import (
    ARRIVAL_ORDER,
    PAGE_KEY,
    SERIAL_END_CONDITION,
    get_response_metadata,
    summarise_chunks,
)
from pagelake.landing.routing import with_response_class, destination_table
from pagelake.operators.groups import get_latest_by
from pagelake.protocol import RETRYABLE_CODES
from pagelake.storage.tables import KeyedTable
from pagelake.streaming.folders import for_each_batch
from pagelake.streaming.history import BucketedHistory

_ROUTED_SCHEMA = (
    f"{TABLE_SCHEMAS['responses']}, code int, msg string, n_rows int, has_more boolean, "
    "reply_class string, cause string, table string"
)
_PAGE_METADATA_SCHEMA = (
    "chunk_id bigint, page_offset bigint, received_at timestamp, response_id bigint, "
    "page_limit bigint, code int, n_rows int, has_more boolean, error_message string"
)
_STATUS_SCHEMA = (
    "chunk_id bigint, n_pages bigint, n_rows bigint, end_offset bigint, status string"
)
_STATUS_SQL = """
    CASE WHEN failure IS NOT NULL THEN 'failed'
         WHEN misaligned THEN 'misaligned'
         WHEN end_offset IS NULL THEN 'open'
         ELSE 'complete'
    END
"""


def route_stream(
    responses: DataFrame,
    path: str,
    retryable_codes: Sequence[int] = RETRYABLE_CODES,
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Append each response once to the `good`, `replay` or `dead_letter` table under `path`.

    The tables are partitions of one file sink, so each batch commits to all three atomically. The
    deduplication state holds response IDs but not bodies. `max_lateness` (e.g. "3 days") sets a
    watermark that lets Spark evict older IDs and drop responses that arrive later than that.
    """
    if max_lateness is not None:
        responses = responses.withWatermark("received_at", max_lateness)
    return (
        with_response_class(responses, retryable_codes)
        .withColumn("table", destination_table())
        .writeStream.format("parquet")
        .partitionBy("table")
        .options(path=f"{path}/tables", checkpointLocation=f"{path}/checkpoint")
    )


def read_routed(
    spark: SparkSession, path: str, table_name: str | None = None
) -> DataFrame:
    """Read committed rows from one `route_stream` output table, or from all three by default."""
    routed_df = spark.read.schema(_ROUTED_SCHEMA).parquet(f"{path}/tables")
    return (
        routed_df
        if table_name is None
        else routed_df.filter(col("table") == table_name)
    )


def get_chunk_status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the chunk status table maintained by `track_completion`."""
    return KeyedTable(spark, f"{path}/statuses", _STATUS_SCHEMA, ["chunk_id"])


def track_completion(
    responses: DataFrame, path: str, bucket_bits: int = 16
) -> DataStreamWriter:
    """Maintain each chunk's `status`: `complete`, `open`, `misaligned` or `failed`.

    An arbitrarily late response can change a chunk's status, and a chunk's page count is unbounded,
    so the metadata of every response is retained. Chunk IDs that differ only in their lowest
    `bucket_bits` bits share a bucket, and each batch recomputes all statuses in the affected buckets.
    """

    def update_statuses(batch_df: DataFrame) -> None:
        bucket = shiftright("chunk_id", bucket_bits)
        history = BucketedHistory(
            batch_df.sparkSession, f"{path}/facts", _PAGE_METADATA_SCHEMA, bucket
        )
        metadata_df = history.read(history.extend(get_response_metadata(batch_df)))
        summary_df = summarise_chunks(
            get_latest_by(metadata_df, PAGE_KEY, ARRIVAL_ORDER), SERIAL_END_CONDITION
        )
        statuses_df = summary_df.withColumn("status", expr(_STATUS_SQL))
        get_chunk_status_table(batch_df.sparkSession, path).append(statuses_df)

    return for_each_batch(responses, path, update_statuses)
