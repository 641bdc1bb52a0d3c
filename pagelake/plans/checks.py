"""Detect invalid, duplicate and completed chunks, and name collisions, before sending requests.

Functions without a `runs_df` argument expect chunks already joined to their runs by `join_runs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    col,
    count,
    count_distinct,
    expr,
    lit,
    map_keys,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from pagelake.catalog import FILE_FORMATS
from pagelake.functions.dates import parse_date
from pagelake.functions.params import (
    default_file_name,
    get_nonempty_param,
    request_fingerprint,
    parse_row_count_param,
)
from pagelake.operators.groups import join_summary
from pagelake.plans.chunks import join_runs
from pagelake.storage.tables import save_split_tables

# Pull options. If passed as request parameters, these would be sent to the API and have no effect.
OPTION_NAMES = [
    "api_name",
    "fields",
    "auto_paging",
    "concurrent",
    "max_pages",
    "limit_per_request",
    "detect_limit",
    "return_type",
]


def with_validation_problems(chunks_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Join chunks to their runs and add `problems`, an array that is empty for a valid chunk."""
    params = col("params")

    def is_malformed(key: str, parsed_value: Column) -> Column:
        return get_nonempty_param(params, key).isNotNull() & parsed_value.isNull()

    start, end, trade_date = (
        parse_date(params[key]) for key in ("start_date", "end_date", "trade_date")
    )
    offset, limit = (parse_row_count_param(params, key) for key in ("offset", "limit"))
    checks = {
        "bad_format": ~col("file_format").isin(*FILE_FORMATS),
        "option_as_param": arrays_overlap(map_keys(params), lit(OPTION_NAMES)),
        "bad_number": is_malformed("offset", offset) | is_malformed("limit", limit),
        "bad_date": is_malformed("start_date", start)
        | is_malformed("end_date", end)
        | is_malformed("trade_date", trade_date),
        "reversed_range": start > end,
    }
    failed_checks = array_compact(
        array(*[when(cond, name) for name, cond in checks.items()])
    )
    problems = when(col("api_name").isNull(), lit(["no_run"])).otherwise(failed_checks)
    return join_runs(chunks_df, runs_df, "left").withColumn("problems", problems)


def quarantine_invalid_chunks(
    chunks_df: DataFrame, runs_df: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write valid chunks to the `ready` table and invalid ones to `quarantine`, and return both."""
    target_table = when(size("problems") == 0, "ready").otherwise("quarantine")
    return save_split_tables(
        with_validation_problems(chunks_df, runs_df),
        output_dir,
        target_table,
        ["ready", "quarantine"],
    )


def mark_duplicate_chunks(chunks_df: DataFrame) -> DataFrame:
    """Map each chunk to the earliest chunk with the same request, so duplicates are not fetched."""
    fingerprints_df = chunks_df.select(
        "chunk_id", "queued_at", request_fingerprint().alias("fingerprint")
    )
    groups_df = fingerprints_df.groupBy("fingerprint").agg(
        min_by("chunk_id", struct("queued_at", "chunk_id")).alias("fetch_chunk_id"),
        count("*").alias("n_identical"),
    )
    return join_summary(fingerprints_df, groups_df, ["fingerprint"]).select(
        "chunk_id", "fetch_chunk_id", "n_identical", "fingerprint"
    )


def with_default_names(chunks_df: DataFrame) -> DataFrame:
    """Add `partition_name`, derived from each chunk's parameters and its run's file format."""
    name = default_file_name(col("chunk_index"), col("params"), col("file_format"))
    return chunks_df.withColumn("partition_name", name)


def find_name_collisions(chunks_df: DataFrame) -> DataFrame:
    """Return the default names shared by different requests within an output directory."""
    return (
        with_default_names(chunks_df)
        .groupBy("output_dir", "partition_name")
        .agg(
            count_distinct(request_fingerprint()).alias("n_requests"),
            count("*").alias("n_chunks"),
            F.min("chunk_id").alias("first_chunk_id"),
        )
        .filter("n_requests > 1")
    )


def with_progress(chunks_df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Add `last_stage` and `n_starts` from the journal, or nulls for chunks with no entries."""
    progress_df = (
        journal_df.distinct()
        .groupBy("chunk_id")
        .agg(
            max_by("stage", struct("logged_at", "entry_id")).alias("last_stage"),
            expr("count_if(stage = 'started') AS n_starts"),
        )
    )
    return chunks_df.join(progress_df, "chunk_id", "left")


def get_pending_chunks(chunks_df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Return the chunks a restarted download must still fetch, with `reason` and `n_starts`."""
    reason = """
        CASE WHEN n_starts IS NULL THEN 'new'
             WHEN last_stage = 'done' THEN 'overwrite'
             WHEN last_stage = 'failed' THEN 'failed'
             ELSE 'interrupted'
        END
    """
    return (
        with_progress(chunks_df, journal_df)
        .filter("NOT (skip_existing AND last_stage <=> 'done')")
        .withColumn("reason", expr(reason))
        .fillna(0, ["n_starts"])
        .drop("last_stage")
    )
