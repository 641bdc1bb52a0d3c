"""Run a paginated fetch for each chunk and persist the raw responses before they are read.

A chunk table has `chunk_id` (unique, of any orderable type), `api_name`, `fields` and `params`.
`params` is a map of strings, or of variants when numbers and booleans must keep their types. Other
columns are passed through to the responses, unless they collide with a response column. The
`offset` and `limit` parameters count rows across all pages of a chunk. Because responses are
persisted first, reading a result never sends a request.

Fetching runs in rounds ("legs"), each one Spark job. A worker defers the page sequences ("lanes")
that are too large for it or exceed its time budget, and the next round redistributes them.
"""

from __future__ import annotations

import logging
import time
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pagelake.catalog import Schema
from pagelake.landing.decode import decode_valid_pages, error_message
from pagelake.landing.fields import infer_types, build_inferred_schema
from pagelake.landing.items import row_position, to_rows
from pagelake.operators.groups import get_earliest_by, join_summary
from pagelake.plans.chunks import with_text_params
from pagelake.protocol import Service, ServiceError
from pagelake.sources.fetch import CALL_SCHEMA, Fetcher
from pagelake.sources.lanes import partition_lanes, init_lanes, resume_deferred_lanes
from pagelake.sources.options import ScanOptions
from pagelake.sources.signals import StopSignals
from pagelake.storage.paths import (
    escape_glob,
    scratch_path,
    stage,
    stage_and_tally,
    write_new,
)

_log = logging.getLogger(__name__)

# A single row can be megabytes in size. Small row groups bound writer and reader memory, and allow
# decoding with much higher parallelism than fetching.
_LANDING_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.enable.dictionary#body": False,
}
_ROUND_METRICS = [
    "count_if(outcome != 'deferred') AS n_calls",
    "count_if(outcome = 'failed') AS n_failed",
    "count_if(outcome = 'deferred') AS n_deferred",
    "count_if(_lane.n_lanes > 1) AS n_split",
    "nvl(max(response_id), 0) AS last_id",
    # After two more request slots per task, a quota can be reallocated without being exceeded.
    """nvl(max(unix_micros(received_at) + ceil({window} * least(_lane.share, 2) / _lane.share)), 0)
       AS quotas_free_at""",
]
# Other workers only see a failure when their round ends. In fail-fast mode, rounds start with this
# time budget, which then grows no larger than the elapsed time of the scan.
_FIRST_LEG_SECONDS = 20.0

# Rows may remain if a chunk's final page has `has_more` set, or if the stop offset was hit first.
_RESUME_OFFSET_SQL = """
    CASE WHEN _stop IS NOT NULL THEN NULL
         WHEN _end.has_more THEN _end.page_offset + _end.n_rows
         WHEN _end IS NULL THEN greatest(_lane.start, _lane.stop)
    END
"""


@dataclass(frozen=True)
class Scan:
    """The persisted result of a scan.

    Attributes:
        chunks: The requested chunks.
        responses: Every call, including retries, with its raw body and its chunk's columns.
        pages: Responses with rows, excluding incomplete chunks and pages past the end of the data.
        incomplete: Chunks whose `status` is `failed` or `unfinished`, with the `page_offset`,
            `code` and `message` at which they stopped.
        any_call_failed: Whether any request failed permanently, even one past the end of the data.
        options: The options used for the scan.
    """

    chunks: DataFrame
    responses: DataFrame
    pages: DataFrame
    incomplete: DataFrame
    any_call_failed: bool
    options: ScanOptions

    @property
    def failures(self) -> DataFrame:
        """`chunk_id`, `page_offset`, `code` and `message` of each failed chunk."""
        return self.incomplete.where("status = 'failed'").drop("status")

    def raise_first_failure(self) -> None:
        """Raise `ServiceError` for the first failed chunk, if there is one."""
        if self.any_call_failed and (
            failure := self.failures.orderBy("chunk_id").first()
        ):
            raise ServiceError(*failure)

    def infer_schema(self) -> StructType:
        """Infer a single schema that fits the values in all valid responses."""
        types = infer_types(self.responses.withColumn("api_name", lit("all")))
        return build_inferred_schema(types, "all")

    def rows(
        self,
        schema: Schema | None = None,
        extra_cols: Sequence[Column | str] = ("params",),
    ) -> DataFrame:
        """Return the fetched rows: `chunk_id`, `position` in the chunk, `extra_cols`, typed fields.

        `extra_cols` may name any chunk or response column. If no schema is given, it is inferred,
        which costs an extra pass over the landed pages.
        """
        metadata_cols = ["chunk_id", row_position(), *extra_cols]
        return to_rows(
            decode_valid_pages(self.pages), schema or self.infer_schema(), metadata_cols
        )

    def row_counts(self) -> DataFrame:
        """Return the completed chunks with their row counts in `n_rows`."""
        counts = self.pages.groupBy("chunk_id").agg(F.sum("n_rows").alias("_rows"))
        completed = self.chunks.join(self.incomplete, "chunk_id", "left_anti")
        with_counts = completed.join(counts, "chunk_id", "left")
        return with_counts.withColumn("n_rows", expr("nvl(_rows, 0)")).drop("_rows")

    def outcomes(self) -> DataFrame:
        """Return each chunk with its status and fetch metrics.

        - `status` is `ok`, `failed` or `unfinished`. `n_rows` is only set for `ok` chunks.
        - `n_requests` counts all calls, and `n_past_end` those sent past the end of the data.
        - `truncated` marks an `ok` chunk that stopped before its limit and the end of the data,
          e.g. due to `max_pages` or single-page mode. The remaining rows start at `resume_offset`.
        - `error_code` and `error_message` describe the failure, if any.
        """
        end_sql = "min(struct(page_offset, n_rows, has_more)) FILTER (WHERE outcome = 'end') AS _end"
        end_pages = self.responses.groupBy("chunk_id").agg(expr(end_sql))
        calls = join_summary(self.responses, end_pages, ["chunk_id"]).selectExpr(
            "chunk_id",
            "_end",
            "page_offset > _end.page_offset AS past_end",
            "1L AS n_requests",
        )
        page_row_counts = self.pages.select("chunk_id", "n_rows")
        totals = (
            calls.unionByName(page_row_counts, allowMissingColumns=True)
            .groupBy("chunk_id")
            .agg(
                F.min("_end").alias("_end"),
                count_if("past_end").alias("_past_end"),
                F.sum("n_requests").alias("_requests"),
                F.sum("n_rows").alias("_rows"),
            )
        )
        stops = self.incomplete.selectExpr(
            "chunk_id", "struct(status, code, message) AS _stop"
        )
        column_exprs = {
            "status": "nvl(_stop.status, 'ok')",
            "n_requests": "nvl(_requests, 0)",
            "n_past_end": "nvl(_past_end, 0)",
            "n_rows": "IF(_stop IS NULL, nvl(_rows, 0), NULL)",
            "resume_offset": "IF(_resume - _lane.start >= _lane.limit, NULL, _resume)",
            "error_code": "_stop.code",
            "error_message": "_stop.message",
        }
        return (
            init_lanes(self.chunks, self.options)
            .join(totals, "chunk_id", "left")
            .join(stops, "chunk_id", "left")
            .withColumn("_resume", expr(_RESUME_OFFSET_SQL))
            .withColumns({name: expr(sql) for name, sql in column_exprs.items()})
            .withColumn("truncated", isnotnull("resume_offset"))
            .drop(*totals.columns[1:], "_lane", "_quota", "_stop", "_resume")
        )

    def warn_if_truncated(self) -> None:
        """Issue a warning that names the first truncated chunk, if there is one."""
        truncated = self.outcomes().where("truncated").orderBy("chunk_id")
        if first := truncated.select("chunk_id", "resume_offset").first():
            message = "chunk {} was cut short; rows may remain from offset {}".format(
                *first
            )
            warnings.warn(message, stacklevel=3)


def scan(
    chunks: DataFrame,
    service: Service,
    options: ScanOptions = ScanOptions(),
    landing_dir: str | None = None,
) -> Scan:
    """Eagerly fetch every chunk from `service`, writing the responses to a new landing directory.

    Unless `continue_on_error` is set, a failed chunk stops the scan and raises `ServiceError`.
    """
    result = _ScanExecution(
        chunks, service, options, _TimingState(), landing_dir
    ).finish()
    if not options.continue_on_error:
        result.raise_first_failure()
    return result


def scan_in_waves(
    chunks: DataFrame,
    service: Service,
    options: ScanOptions = ScanOptions(),
    filter_pending: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[Scan]:
    """Fetch the chunks in batches ("waves") so that the caller can commit incrementally.

    A wave completes the chunks started in its first round. The rest are marked `unfinished` and
    carry over to the next wave if they pass `filter_pending` at that point. A fatal failure is
    raised only after its wave has been yielded.

    Chunks that share a `stop_group`, such as a run, are started in `chunk_index` order. Once one
    fails, no worker starts a later chunk in that group. All other chunks continue.
    """
    timing = _TimingState()
    has_groups = "stop_group" in chunks.columns
    while True:
        execution = _ScanExecution(
            chunks, service, options, timing, signalling=has_groups
        )
        execution.postpone_unbegun()
        wave = execution.finish()
        yield wave
        if not options.continue_on_error:
            wave.raise_first_failure()
        if execution.postponed is None:
            return
        pending = _drop_stopped_chunks(chunks, wave.failures) if has_groups else chunks
        pending = pending.join(execution.postponed, "chunk_id", "left_semi")
        pending = filter_pending(pending) if filter_pending else pending
        chunks, metrics = stage_and_tally(pending, "postponed", n_chunks=count("*"))
        if not metrics["n_chunks"]:
            return


def _drop_stopped_chunks(chunks: DataFrame, failures: DataFrame) -> DataFrame:
    failed = chunks.join(failures, "chunk_id", "left_semi")
    cutoffs = failed.groupBy("stop_group").agg(
        F.min("chunk_index").alias("_stopped_at")
    )
    with_cutoffs = join_summary(chunks, cutoffs, ["stop_group"], "left")
    return with_cutoffs.where("(chunk_index > _stopped_at) IS NOT TRUE").drop(
        "_stopped_at"
    )


@dataclass
class _TimingState:
    """Timing state shared across rounds and waves."""

    began: float = field(default_factory=time.monotonic)
    quotas_free_at: int = 0

    def next_leg_seconds(self, options: ScanOptions) -> float:
        """Return the next round's time budget, after which workers commit and report."""
        if options.continue_on_error:
            return options.leg_seconds
        return min(
            options.leg_seconds, max(_FIRST_LEG_SECONDS, time.monotonic() - self.began)
        )


class _ScanExecution:
    """An in-progress scan. The constructor runs the first round."""

    def __init__(
        self,
        chunks: DataFrame,
        service: Service,
        options: ScanOptions,
        timing: _TimingState,
        landing_dir: str | None = None,
        signalling: bool = False,
    ):
        chunks = with_text_params(chunks)
        self._chunks = chunks
        self._service = service
        self._options = options
        self._timing = timing
        self._folder = landing_dir or scratch_path(chunks.sparkSession, "landing")
        self._legs: list[str] = []
        self._schema = StructType()
        self._next_id = 0
        self._any_failed = self._any_split = False
        self._deferred: DataFrame | None = None
        self.postponed: DataFrame | None = None
        signals = StopSignals(f"{self._folder}/_stops") if signalling else None
        self._fetch_leg(init_lanes(chunks.drop(*CALL_SCHEMA.names), options), signals)

    def postpone_unbegun(self) -> None:
        """Exclude chunks with no requests sent yet from the remaining rounds."""
        if self._deferred is None:
            return
        started = self._calls().select("chunk_id").distinct()
        not_started = self._deferred.join(started, "chunk_id", "left_anti")
        if not not_started.isEmpty():
            self.postponed = not_started
            self._deferred = self._deferred.join(started, "chunk_id", "left_semi")

    def finish(self) -> Scan:
        """Run rounds until no lanes remain or, in fail-fast mode, until a chunk fails."""
        while self._deferred is not None:
            if self._any_failed and not self._options.continue_on_error:
                partial_result = self._settle()
                if not partial_result.failures.isEmpty():
                    return partial_result
            lanes = resume_deferred_lanes(self._deferred, self._options)
            self._fetch_leg(lanes.drop("response_id", *CALL_SCHEMA.names))
        return self._settle()

    def _fetch_leg(self, lanes: DataFrame, signals: StopSignals | None = None) -> None:
        service = self._service
        options = self._options
        timing = self._timing
        seconds = timing.next_leg_seconds(options)
        not_before = timing.quotas_free_at
        metric_exprs = [
            sql.format(window=f"{options.window_micros}L") for sql in _ROUND_METRICS
        ]

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from Fetcher(service, options, seconds, not_before, signals).land(
                batches
            )

        observation = Observation()
        calls = (
            partition_lanes(lanes, options.workers)
            .mapInArrow(
                fetch, StructType([*lanes.schema, *from_arrow_schema(CALL_SCHEMA)])
            )
            .withColumn("response_id", monotonically_increasing_id() + self._next_id)
            .observe(observation, *map(expr, metric_exprs))
        )
        self._legs.append(f"{self._folder}/leg-{len(self._legs):05d}")
        landed = write_new(calls, self._legs[-1], **_LANDING_WRITE_OPTIONS)
        metrics = observation.get
        _log.info("landed %s: %s", self._legs[-1], metrics)
        self._schema = calls.schema
        self._next_id = metrics["last_id"] + 1
        timing.quotas_free_at = max(not_before, metrics["quotas_free_at"])
        self._any_failed |= metrics["n_failed"] > 0
        self._any_split |= metrics["n_split"] > 0
        self._deferred = (
            landed.where("outcome = 'deferred'") if metrics["n_deferred"] else None
        )

    def _calls(self) -> DataFrame:
        reader = self._chunks.sparkSession.read.schema(self._schema)
        return reader.parquet(*map(escape_glob, self._legs)).where(
            "outcome != 'deferred'"
        )

    def _settle(self) -> Scan:
        """Build the result, taking each chunk's status from its lowest-offset lane stop."""
        calls = self._calls()
        first_position = expr("page_offset - _lane.start")
        responses = calls.withColumn("first_position", first_position).drop(
            "_lane", "_quota"
        )
        pages = responses.where("n_rows > 0")

        stops = calls.where("outcome IN ('end', 'failed')")
        all_ok = not self._any_failed
        for pending in (self._deferred, self.postponed):
            if pending is not None:
                stops, all_ok = stops.unionByName(pending), False
        status = expr("IF(outcome = 'deferred', 'unfinished', outcome) AS status")
        message = error_message().alias("message")
        stops = stops.select("chunk_id", "page_offset", "code", message, status)

        # If every chunk has a single lane and all of them completed, no pages need filtering.
        if self._any_split or not all_ok:
            stops = stage(
                get_earliest_by(stops, ["chunk_id"], ["page_offset"]), "stops"
            )
            cutoffs = stops.selectExpr(
                "chunk_id", "IF(status = 'end', page_offset, -1) AS _cutoff"
            )
            pages = pages.join(cutoffs, "chunk_id", "left")
            pages = pages.where("_cutoff IS NULL OR page_offset <= _cutoff").drop(
                "_cutoff"
            )
        incomplete = stops.limit(0) if all_ok else stops.where("status != 'end'")
        return Scan(
            self._chunks, responses, pages, incomplete, self._any_failed, self._options
        )
