"""Jobs that evaluate queued requests against the landed tables, and reshape those tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from pagelake.catalog import load
from pagelake.operators import filters, matching
from pagelake.operators.packing import pack_items
from pagelake.plans.chunks import load_queued_chunks


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and code range of the stocks matching each queued stock-list request."""
    chunks_df = load_queued_chunks(spark, data_dir, "stock_basic")
    matches_df = matching.match_equalities(
        chunks_df, load(spark, data_dir, "stock_basic"), "ts_code"
    )
    return matches_df.selectExpr(
        "chunk_id",
        "n_rows AS n_stocks",
        "first_key AS first_code",
        "last_key AS last_code",
    )


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars for each code listed in a queued chunk, to identify unmatched codes."""
    chunks_df = load_queued_chunks(spark, data_dir, "daily")
    return matching.match_members(chunks_df, load(spark, data_dir, "daily"), "ts_code")


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landed bars in each date range requested by a queued chunk."""
    chunks_df = load_queued_chunks(spark, data_dir, "daily")
    return matching.match_date_ranges(chunks_df, load(spark, data_dir, "daily"))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed bars per stock code."""
    return filters.count_by_key(load(spark, data_dir, "daily"), "ts_code")


def head_keys(
    spark: SparkSession, data_dir: str, n_codes: int = 10, n_bars: int = 5
) -> DataFrame:
    """Preview a pull: the first listed codes, and the first bars of each in source order."""
    listed_df = load(spark, data_dir, "stock_basic").filter("list_status = 'L'")
    stocks_df = filters.head(
        listed_df.select("ts_code", "name"), ["ts_code"], n_codes, "key_position"
    )
    bars_df = load(spark, data_dir, "daily").join(broadcast(stocks_df), "ts_code")
    return filters.head(
        bars_df, ["row_id"], n_bars, "bar_position", ["ts_code"]
    ).select("key_position", "bar_position", "ts_code", "name", "trade_date", "close")


def rows_to_items(
    spark: SparkSession, data_dir: str, block_size: int = 100
) -> DataFrame:
    """Serialize each code's closing prices into blocks in the API's raw JSON format."""
    fields = ["ts_code", "trade_date", "close"]
    blocks_df = pack_items(
        load(spark, data_dir, "daily"), ["ts_code"], "row_id", fields, block_size
    )
    return blocks_df.selectExpr(
        "first AS first_row_id", "ts_code", "block_index", "n_items", "payload"
    )
