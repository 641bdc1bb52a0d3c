"""Plan page requests as DataFrames, both for downloads and for replaying failed pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    map_filter,
    map_keys,
    max_by,
    struct,
)

from pagelake.functions.params import (
    get_chunk_literals,
    merge_params,
    build_param_map,
    parse_row_count_param,
    start_offset,
)
from pagelake.functions.replies import backoff_seconds, reply_class
from pagelake.landing.pages import (
    ARRIVAL_ORDER,
    PAGE_KEY,
    is_within_data_range,
    get_response_metadata,
    summarise_chunks,
)
from pagelake.operators.groups import repeat_rows, join_summary
from pagelake.protocol import DEFAULT_PAGE_SIZE, RetryPolicy
from pagelake.storage.paths import stage

# Page count to plan for when a chunk's length is unknown. Scans are not limited by this value.
ASSUMED_PAGES = 1000


def plan_pages(chunks: DataFrame, assumed_pages: int = ASSUMED_PAGES) -> DataFrame:
    """Return the index, offset and limit of each page request for concurrently paged chunks."""
    chunk_bounds = (
        chunks.filter("auto_paging AND concurrent")
        .select(
            "chunk_id",
            "max_pages",
            coalesce("limit_per_request", lit(DEFAULT_PAGE_SIZE)).alias("size"),
            start_offset(col("params")).alias("start"),
            parse_row_count_param(col("params"), "limit").alias("row_limit"),
        )
        .filter("size > 0")
    )
    required_pages_sql = "row_limit DIV size + int(row_limit % size > 0)"
    n_pages = expr(f"nvl(least(max_pages, {required_pages_sql}), {assumed_pages:d})")
    return repeat_rows(chunk_bounds, n_pages, "page").selectExpr(
        "chunk_id",
        "int(page) AS page_index",
        "start + page * size AS page_offset",
        "least(size, row_limit - page * size) AS page_limit",
    )


def find_pages_to_replay(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Find pages within their chunk's data range whose latest response is retryable.

    Chunks that also have a fatal page are excluded, since a replay cannot complete them. `delay_s`
    is the backoff before the next attempt, and `exhausted` flags pages with no retries left.
    """
    unique_responses = get_response_metadata(responses).distinct()
    latest_response = max_by(
        struct(*unique_responses.drop(*PAGE_KEY).columns), struct(*ARRIVAL_ORDER)
    )
    page_summary = unique_responses.groupBy(*PAGE_KEY).agg(
        latest_response.alias("last"), count("*").alias("n_responses")
    )
    pages = stage(page_summary.select(*PAGE_KEY, "last.*", "n_responses"), "pages")

    category = reply_class(col("code"), policy.retryable_codes)
    first_fatal_offset = F.min("page_offset").alias("fatal_at")
    fatal_chunks = (
        pages.filter(category == "fatal").groupBy("chunk_id").agg(first_fatal_offset)
    )
    recoverable_chunks = (
        summarise_chunks(pages)
        .join(fatal_chunks, "chunk_id", "left")
        .filter("failure IS NOT NULL AND (fatal_at IS NULL OR fatal_at > end_offset)")
        .select("chunk_id", "end_offset")
    )
    return (
        join_summary(
            pages.filter(category == "retryable"), recoverable_chunks, ["chunk_id"]
        )
        .filter(is_within_data_range())
        .select(
            *PAGE_KEY,
            "api_name",
            "page_limit",
            col("code").alias("last_code"),
            "n_responses",
            ceil(backoff_seconds(col("n_responses"), policy))
            .cast("int")
            .alias("delay_s"),
            (col("n_responses") > policy.max_retries).alias("exhausted"),
        )
    )


def pages_to_chunks(pages: DataFrame, chunks: DataFrame) -> DataFrame:
    """Convert pages to chunks that a scan fetches with a single request each.

    Each page inherits `fields` and `params` from its parent chunk, recorded as `source_chunk_id`.
    `chunk_known` is false if the parent chunk is missing and its parameters are unavailable.
    """
    requests = chunks.select(
        "chunk_id", "fields", "params", get_chunk_literals(chunks).alias("literals")
    )
    page_requests = pages.join(requests, "chunk_id", "left").withColumns(
        {
            "chunk_known": col("params").isNotNull(),
            "fields": coalesce("fields", lit("")),
            "params": coalesce("params", build_param_map({})),
            "paging": lit("single"),
        }
    )
    return to_subchunks(page_requests, col("page_offset"), col("page_limit"))


def to_subchunks(chunks: DataFrame, offset: Column, limit: Column) -> DataFrame:
    """Convert each row to a subchunk that reads its parent (`source_chunk_id`) from `offset`.

    `offset` and `limit` are 64-bit integers. A null `limit` preserves the chunk's existing limit.
    """
    bounds = build_param_map({"offset": offset, "limit": limit})
    overrides = map_filter(bounds, lambda _, value: value.isNotNull())
    return chunks.withColumns(
        {
            "source_chunk_id": col("chunk_id"),
            "chunk_id": concat_ws("@", "chunk_id", offset),
            "params": merge_params(col("params"), overrides),
            "literals": array_union(get_chunk_literals(chunks), map_keys(overrides)),
        }
    )
