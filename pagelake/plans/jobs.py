"""Jobs that plan and validate downloads. Tables are written to `output_dir` or a scratch path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.catalog import BAR_SCHEMA, load
from pagelake.plans import checks, chunks, ranges, requests
from pagelake.plans.chunks import get_valid_keys, load_queued_chunks
from pagelake.storage.paths import scratch_path
from pagelake.storage.tables import save_as_table


def merge_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each chunk's effective parameters and their origins."""
    return chunks.get_param_origins(
        load(spark, data_dir, "chunks"), load(spark, data_dir, "pull_runs")
    )


def batch_keys(spark: SparkSession, data_dir: str, batch_size: int = 3) -> DataFrame:
    """Split the sorted codes of listed stocks into comma-separated request batches."""
    listed_df = get_valid_keys(load(spark, data_dir, "stock_basic"))
    batches_df = chunks.filter_listed_stocks(listed_df, "ts_code", batch_size)
    return batches_df.selectExpr("batch_index", "keys AS ts_codes", "n_keys AS n_codes")


def partition_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default, filesystem-safe output name of each queued chunk."""
    named_df = checks.with_default_names(load_queued_chunks(spark, data_dir))
    return named_df.select("chunk_id", "partition_name")


def partition_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name collisions that would let one request's output be mistaken for another's."""
    return checks.find_name_collisions(load_queued_chunks(spark, data_dir))


def identical_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map duplicate requests across all runs to one canonical chunk, so each is fetched once."""
    return checks.mark_duplicate_chunks(load_queued_chunks(spark, data_dir))


def pending_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks that a restarted download must still fetch, and why."""
    pending_df = checks.get_pending_chunks(
        load_queued_chunks(spark, data_dir), load(spark, data_dir, "chunk_progress")
    )
    return pending_df.select("chunk_id", "run_id", "chunk_index", "reason", "n_starts")


def validate_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine chunks that would fail or fetch the wrong rows, and list their problems."""
    tables = checks.quarantine_invalid_chunks(
        load(spark, data_dir, "chunks"),
        load(spark, data_dir, "pull_runs"),
        output_dir or scratch_path(spark, "validated"),
    )
    return tables["quarantine"].selectExpr(
        "chunk_id", "explode(problems) AS problem", "run_id"
    )


def plan_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the chunks of concurrent runs into page requests, to budget calls before fetching."""
    return requests.plan_pages(load_queued_chunks(spark, data_dir))


def replay_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the page requests to retry, and write them as a chunk table that a scan accepts."""
    pages_df = requests.find_pages_to_replay(load(spark, data_dir, "responses"))
    replay_df = requests.pages_to_chunks(pages_df, load_queued_chunks(spark, data_dir))
    saved_df = save_as_table(replay_df, output_dir or scratch_path(spark, "replay"))
    return saved_df.selectExpr(
        "source_chunk_id AS chunk_id", *pages_df.drop("chunk_id").columns
    )


def plan_month_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: tuple[str, str] = ("20200101", "20210331"),
) -> DataFrame:
    """Write the chunk table for a full history download: one chunk per listed stock and month."""
    months_df = ranges.get_history_months(
        get_valid_keys(load(spark, data_dir, "stock_basic")), *period
    )
    return _save_bar_chunks(months_df, output_dir).select(
        "chunk_index", *months_df.columns
    )


def plan_backfill_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the minimal set of date-range chunks needed to backfill each stock's missing bars."""
    listed_df = get_valid_keys(load(spark, data_dir, "stock_basic"))
    gaps_df = ranges.find_missing_date_ranges(listed_df, load(spark, data_dir, "daily"))
    return _save_bar_chunks(gaps_df, output_dir).select(gaps_df.columns)


def merge_overlapping_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping date ranges queued for each stock, so that no day is fetched twice."""
    return ranges.merge_ranges(load_queued_chunks(spark, data_dir, "daily"), "ts_code")


def split_ranges_to_cap(
    spark: SparkSession, data_dir: str, page_cap: int = 40
) -> DataFrame:
    """Bisect each index's date range until every subrange fits in one page and needs no offsets."""
    return ranges.split_to_cap(
        load(spark, data_dir, "index_weight"), "index_code", page_cap
    )


def _save_bar_chunks(ranges_df: DataFrame, output_dir: str | None) -> DataFrame:
    plan_df = ranges.ranges_to_chunks(
        ranges_df, "daily", ["ts_code"], chunks.format_field_list(BAR_SCHEMA)
    )
    return save_as_table(
        plan_df, output_dir or scratch_path(ranges_df.sparkSession, "plan")
    )
