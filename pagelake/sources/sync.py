"""Incrementally sync a table of daily bars, fetching only the missing days for each stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnull, lit, map_filter

from pagelake.catalog import BAR_KEY, BAR_SCHEMA
from pagelake.functions.dates import format_date, parse_date
from pagelake.operators.groups import get_latest_by
from pagelake.plans.chunks import to_chunks, format_field_list
from pagelake.protocol import Service
from pagelake.sources.market import pull_listed_codes
from pagelake.sources.options import ScanOptions
from pagelake.sources.scan import scan_in_waves
from pagelake.storage.paths import scratch_scope, stage
from pagelake.storage.tables import Table

SYNCED_BAR_SCHEMA = f"{BAR_SCHEMA}, sync_index int, requested_from string"


def synced_bars(spark: SparkSession, path: str) -> Table:
    """Return the table of one bar per code and day, with its sync index and request start date."""
    return Table(spark, path, SYNCED_BAR_SCHEMA)


def sync_bars(
    table: Table,
    service: Service,
    end_date: str,
    sync_index: int = 0,
    options: ScanOptions = ScanOptions(),
) -> None:
    """Append each listed stock's bars from the day after its latest stored bar up to `end_date`.

    Bars with invalid dates are dropped, and each day is deduplicated to the last bar received.
    A stock's new bars are committed atomically, so after a failure the next sync resumes from a
    consistent state. No request is sent for a stock that is up to date.
    """
    with scratch_scope(table.spark):
        chunks = stage(
            _plan_incremental_chunks(
                pull_listed_codes(table.spark, service), table.read(), end_date
            )
        )
        for wave in scan_in_waves(chunks, service, options):
            bars = wave.rows(BAR_SCHEMA, ["requested_from"])
            valid_bars = bars.filter(parse_date(col("trade_date")).isNotNull())
            deduplicated = get_latest_by(valid_bars, BAR_KEY, ["position"])
            table.append(deduplicated.withColumn("sync_index", lit(sync_index)))


def _plan_incremental_chunks(
    codes: DataFrame, stored_bars: DataFrame, end_date: str
) -> DataFrame:
    """Build one chunk for each code whose stored bars are missing or end before `end_date`."""
    latest_dates = stored_bars.groupBy("ts_code").agg(
        F.max("trade_date").alias("latest")
    )
    stale_codes = (
        codes.join(latest_dates, "ts_code", "left")
        .filter(isnull("latest") | (col("latest") < end_date))
        .withColumn(
            "requested_from", format_date(date_add(parse_date(col("latest")), 1))
        )
    )
    stock_params = {"ts_code": col("ts_code"), "start_date": col("requested_from")}
    params = stock_params | {"end_date": end_date}
    chunks = to_chunks(
        stale_codes, "ts_code", "daily", params, format_field_list(BAR_SCHEMA)
    )
    return chunks.withColumn(
        "params", map_filter("params", lambda _, value: value.isNotNull())
    )
