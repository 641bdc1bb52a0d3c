"""Process download runs from recorded responses: write outputs and report chunk and run status.

`chunks` are queued chunks joined to their runs, as returned by `pagelake.plans.chunks.join_runs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when
from pyspark.sql.types import StructType

from pagelake.functions.params import fingerprint, request_fingerprint
from pagelake.landing.decode import decode_valid_pages
from pagelake.landing.items import row_position, to_rows
from pagelake.landing.pages import (
    get_page_metadata,
    assign_page_positions,
    summarise_chunks,
)
from pagelake.operators.groups import join_summary, with_prefix_sum
from pagelake.plans.checks import with_progress
from pagelake.sinks.download import NamingRule, OutputFolder
from pagelake.sinks.store import ChunkStore
from pagelake.storage.paths import stage
from pagelake.storage.tables import Table

RUN_MANIFEST_SCHEMA = (
    "chunk_id bigint, run_id bigint, chunk_index int, status string, n_rows bigint, "
    "list_position bigint, error_code int, error_message string"
)
# Endpoint-agnostic row schema: each item is stored with its page's field names.
RAW_ROW_SCHEMA = "fields array<string>, item array<string>"

_STATUS_SQL = """
    CASE WHEN skip_existing AND last_stage = 'done' THEN 'skipped'
         WHEN n_pages IS NULL THEN 'missing'
         WHEN failure IS NOT NULL THEN 'failed'
         WHEN n_rows = 0 THEN 'empty'
         ELSE 'written'
    END
"""
_STATE_SQL = """
    CASE WHEN NOT continue_on_error AND turn > first_failure.turn THEN 'not_reached'
         WHEN failed THEN 'failed'
         ELSE 'finished'
    END
"""
_OUTCOME_SQL = """
    CASE WHEN n_failed = 0 THEN 'complete' WHEN continue_on_error THEN 'partial' ELSE 'stopped' END
"""


def build_manifest_entries(
    chunks: DataFrame, journal: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build a run manifest entry with the status of each chunk in an error-tolerant download.

    `list_position` is the chunk's index in its run's output list, which excludes failed chunks.
    """
    statuses = (
        with_progress(chunks, journal)
        .join(summarise_chunks(get_page_metadata(responses)), "chunk_id", "left")
        .withColumn("status", expr(_STATUS_SQL))
        .selectExpr(
            "chunk_id",
            "run_id",
            "chunk_index",
            "status",
            "IF(status IN ('written', 'empty'), n_rows, NULL) AS n_rows",
            "IF(status = 'failed', failure.code, NULL) AS error_code",
            "IF(status = 'failed', failure.message, NULL) AS error_message",
        )
    )
    is_listed = col("status").isin("skipped", "written", "empty")
    ranked = with_prefix_sum(
        statuses, ["run_id"], ["chunk_index", "chunk_id"], "before", is_listed
    )
    return ranked.withColumn("list_position", when(is_listed, col("before"))).drop(
        "before"
    )


def append_to_manifest(manifest: Table, entries: DataFrame) -> None:
    """Append entries for chunks that are not already in the manifest."""
    manifest.append(entries.join(manifest.read(), "chunk_id", "left_anti"))


def apply_in_order(
    chunks: DataFrame, responses: DataFrame, store: ChunkStore
) -> DataFrame:
    """Upsert successful chunks into the store in run order and return a summary per output.

    Outputs are keyed by directory, format, field list and parameters. The first chunk creates the
    output unless it is already stored; a later chunk overwrites it unless its run sets
    `skip_existing`. Only the last writer's rows are decoded and written.
    """
    page_metadata = stage(get_page_metadata(responses), "pages")
    output_id = fingerprint(col("params"), "output_dir", "file_format", "fields")
    order = "struct(started_at, run_id, chunk_index, chunk_id, end_offset, n_rows, skip_existing)"
    output_stats = (
        chunks.join(
            summarise_chunks(page_metadata).filter("failure IS NULL"), "chunk_id"
        )
        .groupBy(output_id.alias("output_id"), "output_dir")
        .agg(
            expr(f"min({order}) AS first"),
            expr(f"max({order}) FILTER (WHERE NOT skip_existing) AS last_forced"),
            expr("count_if(NOT skip_existing) AS n_forced"),
            expr("count_if(skip_existing) AS n_polite"),
        )
    )
    existing_outputs = store.manifest.read().selectExpr(
        "output_id", "chunk_id AS stored_chunk_id"
    )
    outputs = stage(
        output_stats.join(existing_outputs, "output_id", "left")
        .withColumn("creator", expr("IF(stored_chunk_id IS NULL, first, NULL)"))
        .selectExpr(
            "output_id",
            "output_dir",
            "nvl(creator.chunk_id, stored_chunk_id) AS first_chunk_id",
            "coalesce(last_forced.chunk_id, creator.chunk_id, stored_chunk_id) AS final_chunk_id",
            "nvl(last_forced, creator) AS writer",
            "n_forced - int(creator.skip_existing IS FALSE) AS n_replaced",
            "n_polite - int(creator.skip_existing IS TRUE) AS n_skipped",
        ),
        "outputs",
    )
    writers = outputs.filter("writer IS NOT NULL").select("output_id", "writer.*")
    pages = assign_page_positions(
        responses, page_metadata, writers.select("chunk_id", "end_offset")
    )
    store.write(
        writers,
        to_rows(decode_valid_pages(pages), store.schema, ["chunk_id", row_position()]),
    )
    return outputs.drop("writer")


def store_until_error(
    runs: DataFrame, chunks: DataFrame, responses: DataFrame, store: ChunkStore
) -> DataFrame:
    """Process each run's chunks in order, store the finished ones and return a report per run.

    Unless `continue_on_error` is set, a run stops at its first failed chunk and later chunks are
    marked `not_reached`. The store must use `RAW_ROW_SCHEMA`.
    """
    page_metadata = stage(get_page_metadata(responses), "pages")
    states = _compute_chunk_states(chunks, page_metadata)
    finished = states.filter("state = 'finished'")
    pages = assign_page_positions(
        responses, page_metadata, finished.select("chunk_id", "end_offset")
    )
    raw_columns = ["chunk_id", row_position(), "fields", "item"]
    store.write(finished, to_rows(decode_valid_pages(pages), StructType(), raw_columns))
    return _build_run_report(runs, states)


def _compute_chunk_states(chunks: DataFrame, page_metadata: DataFrame) -> DataFrame:
    """Mark each chunk `finished`, `failed` or `not_reached` and attach its run's first failure."""
    chunk_results = stage(
        chunks.join(summarise_chunks(page_metadata), "chunk_id", "left").selectExpr(
            "run_id",
            "chunk_id",
            "continue_on_error",
            "end_offset",
            "n_rows",
            "struct(chunk_index, chunk_id) AS turn",
            "n_pages IS NULL OR failure IS NOT NULL AS failed",
            "failure.code",
            "IF(n_pages IS NULL, 'no response', failure.message) AS message",
        ),
        "chunks",
    )
    first_failure = expr("min(struct(turn, code, message)) AS first_failure")
    run_failures = chunk_results.filter("failed").groupBy("run_id").agg(first_failure)
    states = join_summary(chunk_results, run_failures, ["run_id"], "left").withColumn(
        "state", expr(_STATE_SQL)
    )
    return stage(states, "states")


def _build_run_report(runs: DataFrame, states: DataFrame) -> DataFrame:
    count_columns = {
        f"n_{state}": state for state in ("finished", "failed", "not_reached")
    }
    run_stats = states.groupBy("run_id").agg(
        *[
            count_if(col("state") == state).alias(name)
            for name, state in count_columns.items()
        ],
        expr("sum(n_rows) FILTER (WHERE state = 'finished') AS n_rows"),
        F.min("first_failure").alias("first_failure"),
    )
    return (
        runs.join(run_stats, "run_id", "left")
        .fillna(0, [*count_columns, "n_rows"])
        .selectExpr(
            "run_id",
            *count_columns,
            "n_rows",
            "first_failure.turn.chunk_index AS first_failed_index",
            f"{_OUTCOME_SQL} AS outcome",
            "first_failure.code AS error_code",
            "first_failure.message AS error_message",
        )
    )


def write_run_folders(
    chunks: DataFrame,
    responses: DataFrame,
    folder: OutputFolder,
    naming_rule: NamingRule,
) -> DataFrame:
    """Write each successful chunk to `run-<run_id>/<name>`, using `naming_rule` for the name.

    If names collide within a run, every chunk but the first gets its own subfolder. Returns the
    successful chunks with their base `name` and full `partition_name`.
    """
    named_chunks = chunks.withColumn(
        "name", naming_rule(col("chunk_index"), col("params"))
    )
    name_owners = named_chunks.groupBy("run_id", "name").agg(
        F.min("chunk_id").alias("owner")
    )
    subfolder = "IF(chunk_id = owner, '', concat('chunk-', chunk_id, '/'))"
    responses = responses.join(chunks, "chunk_id", "left_semi")
    page_metadata = stage(get_page_metadata(responses), "pages")
    outputs = stage(
        join_summary(named_chunks, name_owners, ["run_id", "name"], "left")
        .join(summarise_chunks(page_metadata).filter("failure IS NULL"), "chunk_id")
        .select(
            "chunk_id",
            "run_id",
            "name",
            expr(f"concat('run-', run_id, '/', {subfolder}, name) AS partition_name"),
            request_fingerprint().alias("fingerprint"),
            "end_offset",
            "n_rows",
        ),
        "outputs",
    )
    end_offsets = outputs.select("chunk_id", "end_offset", "partition_name")
    folder.write(
        outputs,
        assign_page_positions(responses, page_metadata, end_offsets),
        folder.schema,
    )
    return outputs.select("chunk_id", "run_id", "name", "partition_name")
