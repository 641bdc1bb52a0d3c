"""Chunk builders and fetch helpers shared by the market data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagelake.catalog import BAR_SCHEMA, Schema
from pagelake.functions.dates import is_eight_digits
from pagelake.plans.chunks import (
    to_chunks,
    create_chunks,
    format_field_list,
    load_queued_chunks,
    stringify_params,
)
from pagelake.protocol import Service
from pagelake.sources.options import ScanOptions
from pagelake.sources.scan import Scan, scan


def load_queued_bar_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every queued `daily` chunk, requesting all fields regardless of its run's options."""
    return to_bar_requests(load_queued_chunks(spark, data_dir, "daily"))


def to_bar_requests(chunks: DataFrame) -> DataFrame:
    """Drop the run options from the chunks, and set `fields` to all bar fields."""
    base_cols = [
        "chunk_id",
        "run_id",
        "chunk_index",
        "account_id",
        "api_name",
        "params",
    ]
    return chunks.select(*base_cols, lit(format_field_list(BAR_SCHEMA)).alias("fields"))


def build_trading_day_chunks(bars: DataFrame, schema: Schema = BAR_SCHEMA) -> DataFrame:
    """Build one `daily` chunk per distinct eight-digit `trade_date`, indexed by that number."""
    trade_date = col("trade_date")
    days = bars.select(trade_date).distinct().filter(is_eight_digits(trade_date))
    indexed = days.withColumn("chunk_index", trade_date.try_cast("long"))
    return to_chunks(
        indexed,
        "chunk_index",
        "daily",
        {"trade_date": trade_date},
        format_field_list(schema),
    )


def pull_listed_codes(spark: SparkSession, service: Service) -> DataFrame:
    """Fetch the `ts_code` of every listed stock, keeping those valid as request parameters."""
    request = create_chunks(spark, "stock_basic", [{"list_status": "L"}], "ts_code")
    result = scan(request, service, ScanOptions.for_service(service))
    return stringify_params(result.rows("ts_code string"), "ts_code")


def pull_history(
    code_lists: DataFrame,
    id_col: str,
    codes_col: str,
    service: Service,
    period: tuple[str, str],
) -> Scan:
    """Fetch bars in `period` for the comma-separated codes in `codes_col`, one chunk per row."""
    params = {"ts_code": col(codes_col), "start_date": period[0], "end_date": period[1]}
    chunks = to_chunks(
        code_lists, id_col, "daily", params, format_field_list(BAR_SCHEMA)
    )
    return scan(chunks, service, ScanOptions.for_service(service))
