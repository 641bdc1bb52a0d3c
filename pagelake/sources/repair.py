"""Repair interrupted pulls by fetching only the missing rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_add

from pagelake.functions.params import (
    get_chunk_literals,
    parse_row_count_param,
    start_offset,
)
from pagelake.landing.pages import (
    PAGE_KEY,
    is_within_data_range,
    get_page_metadata,
    summarise_chunks,
)
from pagelake.operators.groups import with_running_aggs, id_block, join_summary
from pagelake.plans.requests import to_subchunks, find_pages_to_replay
from pagelake.protocol import Service
from pagelake.sources.options import ScanOptions
from pagelake.sources.scan import scan
from pagelake.storage.paths import stage

# Sentinel end offset for a chunk that has no limit.
_UNBOUNDED_OFFSET = 2**63 - 1

# A gap starts where the previous page ended. If that page failed or overlaps the current one,
# it is refetched so that the new response supersedes it.
_FIRST_MISSING_OFFSET_SQL = """
    CASE WHEN before IS NULL THEN start
         WHEN before.next_offset <= page_offset THEN before.next_offset
         ELSE before.page_offset
    END
"""


def fetch_missing_pages(
    chunks: DataFrame,
    responses: DataFrame,
    service: Service,
    options: ScanOptions = ScanOptions(),
) -> DataFrame:
    """Fetch the missing pages of chunks with transient failures, as new `responses` rows.

    This covers failed pages, gaps between pages, and everything after the last page if the pull
    stopped there. A chunk absent from `chunks` cannot be repaired, as its parameters are unknown.
    """
    failed = chunks.join(
        find_pages_to_replay(responses, options.retry), "chunk_id", "left_semi"
    )
    requests = stage(_with_bounds(failed), "stopped")
    gaps = find_missing_offset_ranges(
        _get_page_metadata_in_bounds(requests, responses), requests
    )
    subchunks = to_subchunks(
        gaps.join(requests, "chunk_id"), col("first_offset"), col("n_missing")
    )
    new_responses = scan(
        subchunks, service, replace(options, continue_on_error=True)
    ).responses
    (max_id,) = responses.agg(F.max("response_id")).first()
    new_response_id = col("response_id") + (max_id or 0) + 1
    id_cols = {"response_id": new_response_id, "chunk_id": col("source_chunk_id")}
    return new_responses.withColumns(id_cols).select(responses.columns)


def find_missing_offset_ranges(
    page_metadata: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Return each chunk's missing ranges as `first_offset` and `n_missing` (null if unbounded).

    `bounds` holds each chunk's `start` offset and, if it has a limit, its `stop` offset.
    """
    end_offsets = summarise_chunks(page_metadata).select("chunk_id", "end_offset")
    chunk_ranges = stage(
        bounds.select("chunk_id", "start", "stop").join(
            end_offsets, "chunk_id", "left"
        ),
        "ends",
    )
    pages = (
        page_metadata.join(chunk_ranges, "chunk_id")
        .filter(is_within_data_range())
        .select(*PAGE_KEY, "start", "n_rows")
    )
    sentinels = chunk_ranges.filter("end_offset IS NULL").selectExpr(
        "chunk_id", f"nvl(stop, {_UNBOUNDED_OFFSET})", "start", "NULL"
    )
    page_range = expr("struct(page_offset, page_offset + n_rows AS next_offset)")
    aggs = {"before": (F.max, page_range)}
    block = id_block("page_offset")
    return (
        with_running_aggs(
            pages.union(sentinels), ["chunk_id"], ["page_offset"], aggs, block
        )
        .withColumn("first_offset", expr(_FIRST_MISSING_OFFSET_SQL))
        .filter("first_offset < page_offset")
        .withColumn(
            "n_missing",
            expr(f"nullif(page_offset, {_UNBOUNDED_OFFSET}) - first_offset"),
        )
        .select("chunk_id", "first_offset", "n_missing")
    )


def compute_repair_outcomes(
    chunks: DataFrame, responses: DataFrame, new_responses: DataFrame
) -> DataFrame:
    """Return `n_calls`, `repaired` and `n_rows` for each chunk in `new_responses`.

    A chunk is repaired if its pages are contiguous from its start offset to its limit or the end
    of the data, with no failures, gaps or overlaps.
    """
    call_counts = new_responses.groupBy("chunk_id").agg(count("*").alias("n_calls"))
    bounds = stage(_with_bounds(chunks).join(call_counts, "chunk_id"), "repaired")
    page_metadata = _get_page_metadata_in_bounds(
        bounds, responses.unionByName(new_responses)
    )
    is_last_page = "NOT has_more OR n_rows = 0 AND has_more IS NULL"
    is_complete = """
        failure IS NULL AND NOT misaligned AND first_offset = start
        AND (end_offset IS NOT NULL OR start + n_rows >= stop)
    """
    return (
        join_summary(
            bounds, summarise_chunks(page_metadata, is_last_page), ["chunk_id"], "left"
        )
        .withColumn("repaired", expr(f"({is_complete}) IS TRUE"))
        .selectExpr(
            "chunk_id", "n_calls", "repaired", "IF(repaired, n_rows, NULL) AS n_rows"
        )
    )


def _with_bounds(chunks: DataFrame) -> DataFrame:
    """Select each chunk's request columns, and add its `start` and `stop` offsets."""
    params = col("params")
    literals = get_chunk_literals(chunks)
    start = start_offset(params, literals)
    stop = try_add(start, parse_row_count_param(params, "limit", literals))
    quota_cols = [name for name in ("account_id", "quota") if name in chunks.columns]
    bound_cols = literals.alias("literals"), start.alias("start"), stop.alias("stop")
    return chunks.select(
        "chunk_id", "api_name", "fields", "params", *quota_cols, *bound_cols
    )


def _get_page_metadata_in_bounds(bounds: DataFrame, responses: DataFrame) -> DataFrame:
    """Return metadata for the pages that start within their chunk's bounds."""
    pages = get_page_metadata(responses).join(
        bounds.select("chunk_id", "start", "stop"), "chunk_id"
    )
    pages_in_bounds = pages.filter(
        "page_offset >= start AND (stop IS NULL OR page_offset < stop)"
    )
    return stage(pages_in_bounds.drop("start", "stop"), "pages")
