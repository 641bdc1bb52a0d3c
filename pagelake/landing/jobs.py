"""Jobs that process landed responses. Tables are written to `output_dir` or a scratch directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagelake.catalog import (
    BAR_KEY,
    BAR_KEY_SCHEMA,
    BAR_CLOSE_SCHEMA,
    FUND_NAV_SCHEMA,
    Schema,
    load,
)
from pagelake.landing import audits, bars, fields, pages
from pagelake.landing.decode import decode_status
from pagelake.landing.items import to_rows
from pagelake.landing.routing import route_responses
from pagelake.operators.matching import match_chunks
from pagelake.plans.chunks import load_queued_chunks
from pagelake.protocol import RETRYABLE_CODES
from pagelake.storage.paths import scratch_path
from pagelake.storage.tables import save_as_table

DATED_STOCK_SCHEMA = "ts_code string, name string, industry string, area string, list_status string, list_date date"


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct response into its status, message and page metadata."""
    decoded = decode_status(load(spark, data_dir, "responses"))
    return decoded.selectExpr(
        "response_id",
        "code",
        "msg",
        "array_join(fields, ',') AS field_names",
        "n_rows",
        "has_more",
    ).distinct()


def classify_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retryable_codes: Sequence[int] = RETRYABLE_CODES,
) -> DataFrame:
    """Route responses to the good, replay and dead-letter tables, and read back the result."""
    output_path = output_dir or scratch_path(spark, "routed")
    routed = route_responses(
        load(spark, data_dir, "responses"), output_path, retryable_codes
    )
    return routed.select("response_id", "chunk_id", "code", "reply_class", "cause")


def items_to_rows(
    spark: SparkSession, data_dir: str, schema: Schema = DATED_STOCK_SCHEMA
) -> DataFrame:
    """Convert the items of each successful stock-list response into named, typed columns."""
    responses = pages.get_successful_responses(
        _load_api_responses(spark, data_dir, "stock_basic")
    )
    return to_rows(responses, schema, ["response_id", "item_index"])


def decode_exact_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed fund NAVs as decimals without losing precision."""
    nav_pages = pages.get_successful_pages(
        _load_api_responses(spark, data_dir, "fund_nav")
    )
    return to_rows(nav_pages, FUND_NAV_SCHEMA, [*pages.PAGE_KEY, "item_index"])


def trim_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each chunk's end-of-data page and any pages fetched beyond it."""
    flagged = pages.flag_overfetched_pages(
        pages.get_page_metadata(load(spark, data_dir, "responses"))
    )
    return flagged.select(*pages.PAGE_KEY, "n_rows", "is_end", "kept")


def order_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the source order of each run's bars across its chunks and pages."""
    responses = _load_api_responses(spark, data_dir, "daily")
    return pages.assign_run_positions(
        responses, load(spark, data_dir, "chunks"), BAR_KEY_SCHEMA
    )


def chunk_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed pages and rows for each queued chunk, defaulting to 0."""
    chunks = load(spark, data_dir, "chunks").select("chunk_id", "run_id", "chunk_index")
    return pages.count_chunk_rows(chunks, load(spark, data_dir, "responses"))


def scan_chunks_tolerant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble each chunk's bars from its responses, skipping failed chunks entirely.

    Failed chunks and their errors are written to the `failed_chunks` table.
    """
    responses = _load_api_responses(spark, data_dir, "daily")
    rows, failures = pages.assemble_chunks(
        responses, BAR_CLOSE_SCHEMA, continue_on_error=True
    )
    save_as_table(
        failures, f"{output_dir or scratch_path(spark, 'assembled')}/failed_chunks"
    )
    return rows


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each run's selected fields were received, with their non-null counts."""
    tables = [
        load(spark, data_dir, name) for name in ("pull_runs", "chunks", "responses")
    ]
    return fields.compute_field_coverage(*tables)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each endpoint's column types, and count the chunks whose own inferred type differs."""
    return fields.infer_types(load(spark, data_dir, "responses")).drop("field_index")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages whose fields differ from those of their chunk's first page."""
    return fields.detect_schema_drift(load(spark, data_dir, "responses"))


def page_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges that a pull silently skipped or received more than once."""
    return audits.find_gaps_and_overlaps(
        pages.get_page_metadata(load(spark, data_dir, "responses"))
    )


def page_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars duplicated across a chunk's pages, a sign that the source changed mid-pull."""
    return audits.find_cross_page_duplicates(
        _load_api_responses(spark, data_dir, "daily")
    )


def follow_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pull is complete, and the resume offset for those that are not."""
    return audits.traverse_page_chains(
        pages.get_page_metadata(load(spark, data_dir, "responses"))
    )


def truncated_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pulls that ended without an error although the service reported more rows."""
    page_metadata = pages.get_page_metadata(load(spark, data_dir, "responses"))
    return audits.find_truncated_chunks(
        load_queued_chunks(spark, data_dir), page_metadata
    )


def reconcile_chunks(
    spark: SparkSession, data_dir: str, snapshot_end: str = "20210430"
) -> DataFrame:
    """Reconcile the bars that each chunk received against its matching rows in the stored table."""
    chunks = load_queued_chunks(spark, data_dir, "daily")
    expected = match_chunks(chunks, load(spark, data_dir, "daily"), "ts_code", "row_id")
    return audits.reconcile_bar_counts(
        chunks, expected, load(spark, data_dir, "responses"), snapshot_end
    )


def ingest_landed_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed bars into typed and quarantine tables, and read back their union."""
    output_path = output_dir or scratch_path(spark, "ingested")
    ingested = bars.ingest_bars(
        _load_api_responses(spark, data_dir, "daily"), output_path
    )
    valid_bars = ingested.bars.withColumn("verdict", lit("ok"))
    return valid_bars.unionByName(ingested.quarantine.select(valid_bars.columns))


def upsert_daily_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed bars into the stored table, and return it with each bar's `outcome`."""
    table = bars.get_bar_table(spark, output_dir or scratch_path(spark, "bars"))
    if not table.exists():
        table.replace(bars.deduplicate_bars(load(spark, data_dir, "daily"), ["row_id"]))
    changes = bars.upsert_bars(
        table, bars.extract_latest_bars(_load_api_responses(spark, data_dir, "daily"))
    )
    merged = table.read().join(changes.select(*BAR_KEY, "outcome"), BAR_KEY, "left")
    return merged.fillna("unchanged", ["outcome"])


def _load_api_responses(spark: SparkSession, data_dir: str, api_name: str) -> DataFrame:
    return load(spark, data_dir, "responses").filter(col("api_name") == api_name)
