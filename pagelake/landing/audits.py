"""Completeness audits that detect skipped offsets, duplicate rows and broken page chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from pagelake.catalog import BAR_KEY, BAR_KEY_SCHEMA
from pagelake.functions.params import parse_row_count_param, start_offset
from pagelake.landing.items import project_key_fields, to_rows
from pagelake.landing.pages import (
    CONCURRENT_END_CONDITION,
    PAGE_KEY,
    SERIAL_STOP_REASON,
    get_successful_pages,
)
from pagelake.operators.groups import with_running_aggs, id_block, with_prefix_sum
from pagelake.storage.paths import stage

# From each possible entry point into a block, follow the links until the chain stops or exits it.
_TRAVERSE_LINKS_SQL = """
    transform(
        filter(links, (link, place) -> place = 0 OR array_contains(entries, link.start)),
        entry -> aggregate(links, entry, (walk, link) ->
            CASE WHEN walk.stop_reason IS NULL AND link.start = walk.next
                 THEN named_struct('start', walk.start,
                                   'next', link.next,
                                   'stop_reason', link.stop_reason,
                                   'n_pages', walk.n_pages + link.n_pages,
                                   'n_rows', walk.n_rows + link.n_rows)
                 ELSE walk END))
"""

# Chains are compressed within blocks of 2**14 offsets, then 2**28, and finally across all offsets.
_CHAIN_BLOCK_BITS = (14, 28)


def find_gaps_and_overlaps(page_metadata: DataFrame) -> DataFrame:
    """Find each chunk's maximal offset ranges covered by no page (`gap`) or several (`overlap`)."""
    boundaries = expr("""inline(array(named_struct('offset', page_offset, 'change', 1),
                        named_struct('offset', page_offset + n_rows, 'change', -1)))""")
    # Deltas cancel out between adjacent pages, so a contiguous chunk reduces to two rows.
    deltas = stage(
        page_metadata.filter("n_rows > 0")
        .select("chunk_id", boundaries)
        .groupBy("chunk_id", "offset")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0"),
        "coverage",
    )
    group_cols = ["chunk_id"]
    order_cols = ["offset"]
    block = id_block("offset")
    depths = with_prefix_sum(
        deltas, group_cols, order_cols, "depth", col("change"), block
    )
    transitions = depths.filter("least(depth, 2) != least(depth + change, 2)")
    return (
        with_running_aggs(
            transitions,
            group_cols,
            order_cols,
            {"first_offset": (F.max, col("offset"))},
            block,
        )
        .filter("first_offset IS NOT NULL AND depth != 1")
        .selectExpr(
            "chunk_id",
            "first_offset",
            "offset - first_offset AS n_offsets",
            "IF(depth = 0, 'gap', 'overlap') AS kind",
        )
    )


def traverse_page_chains(page_metadata: DataFrame) -> DataFrame:
    """Traverse each chunk's pages from its lowest offset, as serial pagination would.

    Returns one row per chunk with the stop reason, successful page and row counts, and the
    `resume_offset` if the chain stops at a failed or missing page. Unreachable pages are ignored.
    """
    links = page_metadata.selectExpr(
        "chunk_id",
        "page_offset AS start",
        "page_offset + nvl(n_rows, 0) AS next",
        f"{SERIAL_STOP_REASON} AS stop_reason",
        "IF(code = 0, 1L, 0L) AS n_pages",
        "nvl(n_rows, 0L) AS n_rows",
    )
    for bits in _CHAIN_BLOCK_BITS:
        links = _compress_links(
            links, f"shiftright(start, {bits})", f"shiftright(next, {bits})"
        )
    return _compress_links(links, "0", "0").selectExpr(
        "chunk_id",
        "nvl(stop_reason, 'no_page') AS stop_reason",
        "n_pages",
        "n_rows",
        "IF(nvl(stop_reason, 'failed') = 'failed', next, NULL) AS resume_offset",
    )


def _compress_links(links: DataFrame, start_block: str, next_block: str) -> DataFrame:
    """Collapse the links in each block into one link per entry point."""
    block_rows = expr(f"""stack(2,
            {start_block}, struct(start, next, stop_reason, n_pages, n_rows), NULL,
            {next_block}, NULL, IF(stop_reason IS NULL AND {next_block} != {start_block}, next, NULL)
        ) AS (block, link, entry)""")
    return (
        links.select("chunk_id", block_rows)
        .filter("link IS NOT NULL OR entry IS NOT NULL")
        .groupBy("chunk_id", "block")
        .agg(
            sort_array(collect_list("link")).alias("links"),
            collect_set("entry").alias("entries"),
        )
        .select("chunk_id", inline(expr(_TRAVERSE_LINKS_SQL)))
    )


def find_truncated_chunks(chunks: DataFrame, page_metadata: DataFrame) -> DataFrame:
    """Find chunks that have no failed or final page but still have rows to fetch.

    Their highest-offset page reports `has_more`, and their limit isn't reached. The `reason` is
    `unpaged` if that page was requested without a page size, `max_pages` if the run's page limit
    was hit, and `stopped` otherwise. `resume_offset` is the first offset that no page covers.
    `chunks` must already be joined to their runs.
    """
    start = start_offset(col("params"))
    pages = stage(
        page_metadata.join(chunks.select("chunk_id", start.alias("start")), "chunk_id"),
        "pages",
    )
    running_aggs = {
        "reach": (F.max, expr("page_offset + n_rows")),
        "previous": (F.max, struct("page_offset", "n_rows")),
    }
    pages_with_aggs = with_running_aggs(
        pages, ["chunk_id"], ["page_offset"], running_aggs, id_block("page_offset")
    )
    is_terminal = f"code IS DISTINCT FROM 0 OR {CONCURRENT_END_CONDITION} OR n_rows + previous.n_rows = 0"
    first_gap = "min(greatest(reach, start)) FILTER (WHERE page_offset > greatest(reach, start))"
    summaries = pages_with_aggs.groupBy("chunk_id").agg(
        expr(f"count_if({is_terminal}) = 0 AS is_open"),
        count("*").alias("n_pages"),
        F.max(struct("page_offset", "page_limit", "n_rows", "has_more")).alias("page"),
        expr(
            f"nvl({first_gap}, max(greatest(page_offset + n_rows, start))) AS resume_offset"
        ),
    )
    reason = """
        CASE WHEN NOT auto_paging OR limit_per_request = 0 OR page.page_limit IS NULL THEN 'unpaged'
             WHEN n_pages >= max_pages THEN 'max_pages'
             ELSE 'stopped'
        END
    """
    return (
        chunks.join(summaries.filter("is_open AND page.has_more"), "chunk_id")
        .withColumn("stop", start + parse_row_count_param(col("params"), "limit"))
        .filter("stop IS NULL OR page.page_offset + page.n_rows < stop")
        .select("chunk_id", "run_id", expr(reason).alias("reason"), "resume_offset")
    )


def find_cross_page_duplicates(responses: DataFrame) -> DataFrame:
    """Find bars on multiple pages of a chunk, a sign that the source changed during pagination."""
    return (
        to_rows(
            get_successful_pages(responses), f"{BAR_KEY_SCHEMA}, close double", PAGE_KEY
        )
        .dropna(subset=BAR_KEY)
        .groupBy("chunk_id", *BAR_KEY)
        .agg(
            count_distinct("page_offset").alias("n_pages"),
            count("*").alias("n_items"),
            F.min("page_offset").alias("first_page_offset"),
            F.max("page_offset").alias("last_page_offset"),
            expr("(min(close) != max(close)) IS TRUE AS close_differs"),
        )
        .filter("n_pages > 1")
    )


def reconcile_bar_counts(
    chunks: DataFrame, expected: DataFrame, responses: DataFrame, snapshot_end: str
) -> DataFrame:
    """Count the distinct expected, received, missing and unexpected bars per chunk.

    `expected` has `chunk_id` and the bar key. Bars dated after `snapshot_end` could not have been
    expected, so they count as `n_newer` rather than `n_unexpected`.
    """
    received = to_rows(
        get_successful_pages(project_key_fields(responses, BAR_KEY)),
        BAR_KEY_SCHEMA,
        ["chunk_id"],
    )
    is_after_snapshot = col("trade_date") > snapshot_end
    count_conditions = {
        "n_expected": col("expected"),
        "n_received": col("received"),
        "n_missing": ~col("received"),
        "n_newer": ~col("expected") & is_after_snapshot,
        "n_unexpected": ~col("expected") & ~is_after_snapshot,
    }
    counts = (
        expected.select("chunk_id", *BAR_KEY, lit(True).alias("asked"))
        .unionByName(received.withColumn("asked", lit(False)))
        .dropna(subset=BAR_KEY)
        .groupBy("chunk_id", *BAR_KEY)
        .agg(expr("bool_or(asked) AS expected"), expr("bool_or(NOT asked) AS received"))
        .groupBy("chunk_id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    return (
        chunks.select("chunk_id")
        .join(counts, "chunk_id", "left")
        .fillna(0, list(count_conditions))
    )
