"""Reconstruct pages and chunks from landed responses.

A page is keyed by `chunk_id` and `page_offset`. Retries and repeated pulls can produce several
responses for a page, in which case the latest one received is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when

from pagelake.catalog import Schema
from pagelake.landing.decode import (
    decode,
    decode_valid_pages,
    decode_status,
    error_message,
)
from pagelake.landing.items import row_position, to_rows
from pagelake.operators.groups import (
    id_block,
    join_summary,
    get_latest_by,
    with_prefix_sum,
)
from pagelake.protocol import ServiceError
from pagelake.storage.paths import stage

PAGE_KEY = ["chunk_id", "page_offset"]
ARRIVAL_ORDER = ["received_at", "response_id"]

# The reason serial pagination stops at a page, or null if it continues.
SERIAL_STOP_REASON = """
    CASE WHEN code IS DISTINCT FROM 0 THEN 'failed'
         WHEN n_rows = 0 THEN 'empty_page'
         WHEN NOT has_more THEN 'no_more'
         WHEN has_more IS NULL AND (page_limit IS NULL OR page_limit > n_rows) THEN 'short_page'
    END
"""
# End-of-data conditions for a page with code 0. Concurrent pagination requests fixed ranges, so
# only serial pagination can treat an empty or short page as the end. Two consecutive empty pages
# end the data in both modes.
CONCURRENT_END_CONDITION = "NOT has_more"
SERIAL_END_CONDITION = f"{SERIAL_STOP_REASON} IS NOT NULL"


def get_successful_pages(responses: DataFrame) -> DataFrame:
    """Decode the latest response for each page and return those with code 0."""
    return decode(_get_latest_bodies(responses)).filter("code = 0")


def _get_latest_bodies(responses: DataFrame) -> DataFrame:
    return get_latest_by(
        responses.select(*PAGE_KEY, *ARRIVAL_ORDER, "body"), PAGE_KEY, ARRIVAL_ORDER
    )


def get_successful_responses(
    responses: DataFrame, cell_type: str = "string"
) -> DataFrame:
    """Return all distinct decoded responses with code 0, including superseded ones."""
    return decode(responses.dropDuplicates(["response_id"]), cell_type).filter(
        "code = 0"
    )


def get_response_metadata(responses: DataFrame) -> DataFrame:
    """Return the status and row count of each response, without its body."""
    failure_message = when(expr("code IS DISTINCT FROM 0"), error_message()).alias(
        "error_message"
    )
    return decode_status(responses).select(
        *PAGE_KEY,
        *ARRIVAL_ORDER,
        "api_name",
        "page_limit",
        "code",
        "n_rows",
        "has_more",
        failure_message,
    )


def get_page_metadata(responses: DataFrame) -> DataFrame:
    """Return the metadata of each page's latest response, without shuffling the bodies."""
    return get_latest_by(get_response_metadata(responses), PAGE_KEY, ARRIVAL_ORDER)


def summarise_chunks(
    page_metadata: DataFrame, end_condition: str = CONCURRENT_END_CONDITION
) -> DataFrame:
    """Aggregate each chunk's pages, in offset order, up to and including its end-of-data page.

    One row per chunk: `first_offset`, `end_offset` (null if no end was found), `n_pages`, `n_rows`,
    `misaligned` (a gap or overlap between consecutive pages) and `failure` (the offset, code and
    message of the first failed page, else null).
    """
    spans = page_metadata.selectExpr(
        "chunk_id",
        "page_offset AS first_offset",
        "page_offset + n_rows AS next_offset",
        "n_rows <=> 0 AS starts_empty",
        "n_rows <=> 0 AS ends_empty",
        f"CASE WHEN code = 0 AND ({end_condition}) THEN page_offset END AS end_offset",
        "1L AS n_pages",
        "nvl(n_rows, 0L) AS n_rows",
        "false AS misaligned",
        """CASE WHEN code IS DISTINCT FROM 0
           THEN struct(page_offset, code, error_message AS message) END AS failure""",
    )
    blocks = _merge_spans(
        spans.withColumn("block", id_block("first_offset")), ["chunk_id", "block"]
    )
    return _merge_spans(blocks, ["chunk_id"]).select(
        "chunk_id",
        "first_offset",
        "end_offset",
        "n_pages",
        "n_rows",
        "misaligned",
        "failure",
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's consecutive page spans into one, stopping at the end of the data.

    A span has the same schema whether it covers one page or many, so a large chunk can be
    pre-aggregated by block and no single task processes all of its pages.
    """
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("first_offset")
    # `cut` truncates a span to its first page if that is the second consecutive empty page.
    boundary_flags = {
        "cut": col("starts_empty") & lag("ends_empty", 1, False).over(offset_window),
        "askew": lag("next_offset").over(offset_window) != col("first_offset"),
    }
    aggregations = [
        "min(first_offset) AS first_offset",
        "max_by(next_offset, first_offset) AS next_offset",
        "min_by(starts_empty, first_offset) AS starts_empty",
        "max_by(ends_empty, first_offset) AS ends_empty",
        "min(group_end) AS end_offset",
        "sum(IF(cut, 1, n_pages)) AS n_pages",
        "sum(IF(cut, 0, n_rows)) AS n_rows",
        "bool_or(askew IS TRUE OR misaligned AND NOT cut) AS misaligned",
        "min(IF(cut, NULL, failure)) AS failure",
    ]
    return (
        spans.withColumns(boundary_flags)
        .withColumn(
            "group_end",
            expr("min(IF(cut, first_offset, end_offset))").over(group_window),
        )
        .filter("group_end IS NULL OR first_offset <= group_end")
        .groupBy(*keys)
        .agg(*map(expr, aggregations))
    )


def is_within_data_range() -> Column:
    """Check whether a page, joined to its chunk's summary, is at or before the end of the data."""
    return expr("end_offset IS NULL OR page_offset <= end_offset")


def flag_overfetched_pages(page_metadata: DataFrame) -> DataFrame:
    """Add `is_end` and `kept`, which is false for pages fetched beyond the end of the data."""
    page_metadata = stage(page_metadata, "pages")
    end_offsets = summarise_chunks(page_metadata).select("chunk_id", "end_offset")
    return (
        join_summary(page_metadata, end_offsets, ["chunk_id"])
        .withColumns(
            {
                "is_end": expr("page_offset <=> end_offset"),
                "kept": is_within_data_range(),
            }
        )
        .drop("end_offset")
    )


def failed_chunks(summary: DataFrame) -> DataFrame:
    """Return the `page_offset`, `code` and `message` of each failed chunk's first failed page."""
    return summary.filter("failure IS NOT NULL").select("chunk_id", "failure.*")


def assign_page_positions(
    responses: DataFrame, page_metadata: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return the non-empty pages of `chunks` up to `end_offset`, with `body` and `first_position`.

    Positions are computed from the metadata alone. The result includes the columns of `chunks`.
    `page_metadata` and `chunks` are both read twice, so pass materialized tables.
    """
    non_empty = page_metadata.filter("n_rows > 0").select(*PAGE_KEY, "n_rows")
    in_range = non_empty.join(chunks, "chunk_id").filter(is_within_data_range())
    row_count = col("n_rows")
    block = id_block("page_offset")
    positioned = with_prefix_sum(
        in_range, ["chunk_id"], ["page_offset"], "first_position", row_count, block
    )
    return with_bodies(positioned, responses)


def with_bodies(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the `body` of each page's latest response."""
    return _get_latest_bodies(responses).join(pages, PAGE_KEY)


def assemble_chunks(
    responses: DataFrame, schema: Schema, continue_on_error: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Assemble recorded responses into rows with `chunk_id` and `position`, and list the failures.

    A chunk with a failed page produces no rows. Unless `continue_on_error` is set, the first such
    chunk raises `ServiceError`.
    """
    page_metadata = stage(get_page_metadata(responses), "pages")
    summary = stage(summarise_chunks(page_metadata), "chunks")
    failures = failed_chunks(summary)
    if not continue_on_error and (
        first_failure := failures.orderBy("chunk_id").first()
    ):
        raise ServiceError(*first_failure)
    successful_chunks = summary.filter("failure IS NULL").select(
        "chunk_id", "end_offset"
    )
    pages = decode_valid_pages(
        assign_page_positions(responses, page_metadata, successful_chunks)
    )
    return to_rows(pages, schema, ["chunk_id", row_position()]), failures


def assign_run_positions(
    responses: DataFrame, chunks: DataFrame, schema: Schema
) -> DataFrame:
    """Number each run's rows by chunk, page offset and item index, regardless of arrival order.

    Rows get `run_id`, `position` (without gaps), `chunk_index` and their `source_offset`.
    """
    page_sizes = (
        get_page_metadata(responses)
        .filter("n_rows > 0")
        .join(chunks.select("chunk_id", "run_id", "chunk_index"), "chunk_id")
        .select("run_id", "chunk_index", *PAGE_KEY, "n_rows")
    )
    order_cols = ["chunk_index", "page_offset", "chunk_id"]
    positioned = with_prefix_sum(
        page_sizes, ["run_id"], order_cols, "first_position", col("n_rows")
    )
    source_offset = expr("page_offset + item_index AS source_offset")
    pages = decode_valid_pages(with_bodies(positioned, responses))
    return to_rows(
        pages, schema, ["run_id", row_position(), "chunk_index", source_offset]
    )


def count_chunk_rows(chunks: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `n_pages` and `n_rows`, counting each chunk's successful pages and their items."""
    counts = (
        get_page_metadata(responses)
        .filter("code = 0")
        .groupBy("chunk_id")
        .agg(count("*").alias("n_pages"), F.sum("n_rows").alias("n_rows"))
    )
    return chunks.join(counts, "chunk_id", "left").fillna(0, ["n_pages", "n_rows"])
