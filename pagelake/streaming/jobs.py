"""Jobs that replay a stored table through a stream, with restarts, and return the final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr
from pyspark.sql.streaming import DataStreamWriter

from pagelake.catalog import BAR_SCHEMA, ACCOUNT_API_KEY, load
from pagelake.functions.dates import to_utc_date
from pagelake.limits.store import load_api_limits
from pagelake.plans.chunks import join_runs
from pagelake.protocol import Service
from pagelake.sinks.store import ChunkStore
from pagelake.sources.market import to_bar_requests
from pagelake.sources.options import ScanOptions
from pagelake.storage.paths import scratch_path, stage
from pagelake.streaming import calls, responses
from pagelake.streaming.downloads import download_stream
from pagelake.streaming.folders import replay


def stream_chunks(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Download queued chunks of daily bars as they arrive and summarise the stored rows per chunk."""
    path = scratch_path(spark, "downloads")
    options = ScanOptions.for_service(service)
    runs_df = load(spark, data_dir, "pull_runs").filter("api_name = 'daily'")

    def build_writer(queue_df: DataFrame) -> DataStreamWriter:
        requests_df = to_bar_requests(join_runs(queue_df, runs_df))
        return download_stream(requests_df, service, path, BAR_SCHEMA, options)

    replay(load(spark, data_dir, "chunks"), build_writer)
    store = ChunkStore(spark, path, BAR_SCHEMA)
    chunk_stats_df = (
        store.read()
        .groupBy("chunk_id")
        .agg(
            count("*").alias("n_stored"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return (
        store.manifest.read()
        .join(chunk_stats_df, "chunk_id", "left")
        .selectExpr(
            "chunk_id",
            "nvl(n_stored, 0) AS n_rows",
            "IF(n_stored IS NULL, 'empty', 'written') AS status",
            "first_date",
            "last_date",
        )
    )


def stream_response_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming responses to three tables and count them by endpoint, date and class."""
    path = scratch_path(spark, "routed")
    replay(
        load(spark, data_dir, "responses"),
        lambda stream_df: responses.route_stream(stream_df, path),
    )
    return (
        responses.read_routed(spark, path)
        .groupBy(
            "api_name", to_utc_date("received_at").alias("received_date"), "reply_class"
        )
        .agg(
            count("*").alias("n_responses"),
            count_distinct("chunk_id").alias("n_chunks"),
            expr("nvl(sum(n_rows), 0) AS n_rows"),
        )
    )


def stream_chunk_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which chunks are complete and ready to publish as pages arrive out of order."""
    path = scratch_path(spark, "completion")
    responses_df = load(spark, data_dir, "responses")
    replay(responses_df, lambda stream_df: responses.track_completion(stream_df, path))
    return responses.get_chunk_status_table(spark, path).read()


def stream_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the request log and return each minute in which an account exceeded its stored quota."""
    path = scratch_path(spark, "usage")
    limits_df = stage(load_api_limits(spark, data_dir), "limits")
    log_df = load(spark, data_dir, "request_log").select(
        "call_id", *ACCOUNT_API_KEY, "sent_at", "code"
    )
    replay(
        log_df,
        lambda stream_df: calls.watch_quotas(stream_df, limits_df, path),
        stateful=False,
    )
    return calls.get_quota_alerts_table(spark, path).read()


def stream_page_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of page size caps from the request log, showing when the service changed them."""
    path = scratch_path(spark, "caps")
    response_columns = ["code", "page_limit", "n_rows", "has_more"]
    log_df = load(spark, data_dir, "request_log").select(
        "call_id", *ACCOUNT_API_KEY, "sent_at", *response_columns
    )
    replay(log_df, lambda stream_df: calls.watch_caps(stream_df, path))
    return calls.get_page_caps_table(spark, path).read().drop("witnesses")
