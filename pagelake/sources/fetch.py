"""Executor-side scan logic: send each lane's requests and record the responses.

Response bodies are passed through unchanged; their values are decoded later, in the JVM.
"""

from __future__ import annotations

import heapq
import math
import re
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from pagelake.functions.dates import MICROS_PER_SECOND
from pagelake.functions.params import deserialize_params
from pagelake.protocol import OK, Request, Service, send
from pagelake.sources.options import ScanOptions
from pagelake.sources.pacing import RateLimiter
from pagelake.sources.signals import StopSignals

# One row per call, with outcome `retried`, `page`, `end` (the final page) or `failed`.
# A `deferred` row is a checkpoint rather than a call: it holds the offset where the lane resumes,
# plus a `page_limit` if a lane with no configured page size has inferred one.
CALL_SCHEMA = pa.schema(
    {
        "page_offset": pa.int64(),
        "page_limit": pa.int64(),
        "attempt": pa.int32(),
        "sent_at": pa.timestamp("us", "UTC"),
        "received_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
        "error_text": pa.string(),
        "code": pa.int32(),
        "msg": pa.string(),
        "n_rows": pa.int32(),
        "has_more": pa.bool_(),
        "outcome": pa.string(),
    }
)

_MAX_BATCH_CHARS = 1 << 21
_MAX_BATCH_CALLS = 2000
# Maximum number of lane batches a worker can have in progress at once.
_MAX_OPEN_BATCHES = 8
# Number of lanes to deserialize at a time, which is faster than doing so one by one between calls.
_MAX_UNPACKED_LANES = 64
_OFFSET_IGNORED_MESSAGE = (
    "the same short page came for two offsets; use serial or single paging"
)


@dataclass(frozen=True)
class Lane:
    """The pages of a chunk assigned to one worker: every `n_lanes`-th page, starting at `offset`.

    Attributes:
        literals: Parameters to send as JSON numbers or booleans rather than strings.
        start: The chunk-level offset; `limit` is the chunk-level limit.
        stop: Exclusive upper bound on the chunk's offsets.
        origin: The offset from which page boundaries are fixed. None while a single lane reads
            sequentially from the end of its previous response.
        split_at: The offset at which the lane is deferred so it can be split across more workers.
        share: The calls per quota window that this task may send for the chunk's account.
        turn: The chunk's group and index within it, if an earlier chunk's failure should stop it.
    """

    api_name: str
    fields: str
    params: list[tuple[str, str | None]]
    literals: list[str]
    account_id: int | None
    share: int | None
    turn: list[int] | None
    paging: str
    size: int
    start: int
    limit: int | None
    stop: int | None
    offset: int
    origin: int | None
    n_lanes: int
    split_at: int | None

    @property
    def quota_key(self) -> tuple | None:
        """The key of the quota this lane uses, or None if it isn't rate limited."""
        return _quota_key(self.account_id, self.api_name, self.share)

    @cached_property
    def n_characters(self) -> int:
        """The total length of the parameters, which are repeated in each call's output row."""
        return sum(len(name) + len(value or "") for name, value in self.params or ())

    def page_at(self, offset: int) -> tuple[dict, int | None]:
        """Return the request parameters and the limit for the page at `offset`."""
        params = deserialize_params(self.params, self.literals)
        if self.paging == "single" or (self.size == 0 and offset == self.start):
            # Send the chunk-level offset and limit as numbers, without adding pagination.
            chunk_bounds = {"offset": self.start, "limit": self.limit}
            return (
                params | {key: value for key, value in chunk_bounds.items() if value},
                self.limit,
            )
        bounds = [] if self.stop is None else [self.stop - offset]
        if self.size:
            offset_in_page = (
                0 if self.origin is None else (offset - self.origin) % self.size
            )
            bounds.append(self.size - offset_in_page)
        limit_param = {"limit": min(bounds)} if bounds else {}
        return {**params, "offset": offset, **limit_param}, limit_param.get("limit")

    def offset_after(self, offset: int, limit: int | None, n_rows: int) -> int:
        """Advance by the rows received, skipping other lanes' pages once a fixed page completes."""
        if self.origin is None or 0 < n_rows < limit:
            return offset + n_rows
        return offset + limit + self.size * (self.n_lanes - 1)


def _quota_key(
    account_id: int | None, api_name: str, quota_share: int | None
) -> tuple | None:
    return (account_id, api_name) if quota_share else None


class _QueuedLane(NamedTuple):
    """A pending lane, kept in its Arrow batch because Python objects use far more memory."""

    number: int
    place: int
    lanes: pa.StructArray
    quota_key: tuple | None
    share: int | None

    def unpack(self) -> tuple[int, int, Lane]:
        """Return the batch ID, the row index within the batch and the deserialized lane."""
        return self.number, self.place, Lane(**self.lanes[self.place].as_py())


class _LaneScheduler:
    """Schedules a worker's lanes using one queue per quota.

    Ready queues are prioritised by oldest batch, then by the most quota windows needed. Other
    queues run while one is throttled, so a small quota never blocks the rest. Only as many chunks
    are in progress as are needed to keep the worker busy.
    """

    def __init__(
        self, fetch_lane: Callable[[Lane], Iterator[dict]], rate_limiter: RateLimiter
    ):
        self.lanes_left: dict[int, int] = {}
        self._walk = fetch_lane
        self._pacer = rate_limiter
        self._ranks = count()
        self._queues: dict[tuple | None, deque[_QueuedLane]] = defaultdict(deque)
        self._waiting: list[tuple] = []
        self._due: list[tuple] = []

    def add(self, batch_id: int, lanes: pa.StructArray) -> None:
        """Append each lane in the batch to the queue for its quota."""
        new_queues = []
        quotas = (
            lanes.field(name).to_pylist()
            for name in ("account_id", "api_name", "share")
        )
        for row_index, (account_id, api_name, quota_share) in enumerate(zip(*quotas)):
            quota_key = _quota_key(account_id, api_name, quota_share)
            if not (queue := self._queues[quota_key]):
                new_queues.append(queue)
            queue.append(
                _QueuedLane(batch_id, row_index, lanes, quota_key, quota_share)
            )
            self.lanes_left[batch_id] = row_index + 1
        for queue in new_queues:
            self._wait(next(self._ranks), queue, self._work_through(queue))

    def any_due(self, now: int) -> bool:
        """Return whether any quota allows a call without waiting."""
        while self._waiting and self._waiting[0][0] <= now:
            self._call_up()
        return bool(self._due)

    def take(self) -> tuple[int, int, dict, int] | None:
        """Advance the next queue and return (batch ID, row index, call, size), or None if done."""
        if not self._due:
            self._call_up()
        *_, rank, queue, calls = heapq.heappop(self._due)
        if result := next(calls, None):
            self._wait(rank, queue, calls)
        return result

    def _wait(self, rank: int, queue: deque, calls: Iterator) -> None:
        due_at = self._pacer.next_turn(queue[0].quota_key, queue[0].share)
        heapq.heappush(self._waiting, (due_at, rank, queue, calls))

    def _call_up(self) -> None:
        _, rank, queue, calls = heapq.heappop(self._waiting)
        n_windows = len(queue) / (queue[0].share or math.inf)
        heapq.heappush(self._due, (queue[0].number, -n_windows, rank, queue, calls))

    def _work_through(self, queue: deque) -> Iterator[tuple[int, int, dict, int]]:
        while queue:
            for batch_id, row_index, lane in list(
                map(_QueuedLane.unpack, islice(queue, _MAX_UNPACKED_LANES))
            ):
                for call in self._walk(lane):
                    yield batch_id, row_index, call, lane.n_characters + len(
                        call.get("body") or ""
                    )
                queue.popleft()
                self.lanes_left[batch_id] -= 1
                if not self.lanes_left[batch_id]:
                    del self.lanes_left[batch_id]
        del self._queues[lane.quota_key]


class Fetcher:
    """Fetches a task's lanes with a time budget of `seconds`, rate limiting from `not_before`."""

    def __init__(
        self,
        service: Service,
        options: ScanOptions,
        seconds: float,
        not_before: int,
        signals: StopSignals | None = None,
    ):
        self._service = service
        self._options = options
        self._signals = signals
        self._pacer = RateLimiter(options.clock, options.window_micros, not_before)
        self._deadline = time.monotonic() + seconds
        self._leg_over = False

    def land(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each call joined to its lane's columns, in batches of bounded size.

        The next batch of lanes starts as soon as all open batches are throttled, so their
        rate limit waits overlap instead of adding up.
        """
        scheduler, batch_iter, open_batches = (
            _LaneScheduler(self._walk, self._pacer),
            enumerate(batches),
            {},
        )
        calls, buffered_chars = [], 0
        while True:
            is_idle = not scheduler.any_due(self._options.clock.now())
            has_capacity = len(scheduler.lanes_left) < _MAX_OPEN_BATCHES
            batch_id, lanes = (
                next(batch_iter, (None, None))
                if is_idle and has_capacity
                else (None, None)
            )
            is_full = (
                buffered_chars >= _MAX_BATCH_CHARS or len(calls) >= _MAX_BATCH_CALLS
            )
            if is_full or lanes is not None or not scheduler.lanes_left:
                yield from _join_calls_to_lanes(open_batches, calls)
                open_batches = {
                    open_id: open_batches[open_id] for open_id in scheduler.lanes_left
                }
                calls, buffered_chars = [], 0
                # Arrow's pool retains freed memory, and workers are reused across tasks.
                pa.default_memory_pool().release_unused()
            if lanes is not None and self._leg_over:
                yield _defer_all_lanes(lanes)
            elif lanes is not None:
                open_batches[batch_id] = lanes
                scheduler.add(batch_id, lanes["_lane"])
            elif not scheduler.lanes_left:
                return
            elif result := scheduler.take():
                calls.append(result[:-1])
                buffered_chars += result[-1]

    def _walk(self, lane: Lane) -> Iterator[dict]:
        offset, previous = lane.offset, None
        for n_pages in count():
            if lane.stop is not None and offset >= lane.stop:
                return
            if deferred := self._hand_back(lane, offset, n_pages, previous):
                yield deferred
                return
            params, limit = lane.page_at(offset)
            *retried, call = self._send(lane, params, offset, limit)
            call.update(self._verdict(lane, call, previous))
            if call["outcome"] == "failed" and self._signals and lane.turn:
                self._signals.send(*lane.turn)
            yield from (*retried, call)

            should_abort = (
                call["outcome"] == "failed" and not self._options.continue_on_error
            )
            self._leg_over |= should_abort or time.monotonic() >= self._deadline
            if call["outcome"] != "page":
                return
            offset = lane.offset_after(offset, limit, call["n_rows"])
            previous = call

    def _hand_back(
        self, lane: Lane, offset: int, n_pages: int, previous: dict | None
    ) -> dict | None:
        """Return a `deferred` row if the lane must not start, needs splitting or is out of time."""
        deferred = {"page_offset": offset, "outcome": "deferred"}
        if (
            not n_pages
            and self._signals
            and lane.turn
            and self._signals.came_before(*lane.turn)
        ):
            return deferred
        if lane.paging == "parallel" and _may_be_last_page(previous):
            return None
        if (
            lane.size == 0
            and lane.paging != "serial"
            and n_pages >= self._options.split_after
        ):
            return deferred | {"page_limit": previous["n_rows"]}
        should_split = lane.split_at is not None and offset >= lane.split_at
        return deferred if should_split or self._leg_over else None

    def _send(
        self, lane: Lane, params: dict, offset: int, limit: int | None
    ) -> Iterator[dict]:
        """Send a request, retrying as the retry policy allows, and yield every attempt."""
        retry = self._options.retry
        clock = self._options.clock
        timeout = self._options.timeout
        request = Request(lane.api_name, params, lane.fields, timeout, lane.account_id)
        for attempt in count():
            sent_at = self._pacer.take_turn(lane.quota_key, lane.share)
            response = send(self._service, request)
            yield dict(
                vars(response),
                page_offset=offset,
                page_limit=limit,
                attempt=attempt,
                sent_at=sent_at,
                received_at=self._pacer.end_turn(lane.quota_key, lane.share),
                outcome="retried",
            )
            if response.code == OK or not retry.allows_retry(response.code, attempt):
                return
            clock.wait(round(retry.pause_after(attempt) * MICROS_PER_SECOND))

    def _verdict(self, lane: Lane, call: dict, previous: dict | None) -> dict:
        if call["code"] != OK:
            pattern = self._options.past_end_pattern
            past_end = pattern and re.search(pattern, call["msg"] or "")
            return {"outcome": "end" if past_end else "failed"}
        if _is_end_of_data(lane.paging, call, previous):
            return {"outcome": "end"}
        # Paginating past short pages would loop forever if the service ignores the offset.
        if _may_be_last_page(previous) and call["body"] == previous["body"]:
            return {"outcome": "failed", "msg": _OFFSET_IGNORED_MESSAGE}
        return {"outcome": "page"}


def _is_end_of_data(paging: str, call: dict, previous: dict | None) -> bool:
    if paging == "single" or call["has_more"] is False:
        return True
    if paging == "parallel":
        # A short page may be a server-side cap and an empty one transient, so check two in a row.
        return call["n_rows"] == 0 and _may_be_last_page(previous)
    return call["n_rows"] == 0 if paging == "adaptive" else _may_be_last_page(call)


def _may_be_last_page(call: dict | None) -> bool:
    """Return whether a page is empty, or is short and does not report `has_more`."""
    if call is None:
        return False
    is_short = call["page_limit"] is None or call["n_rows"] < call["page_limit"]
    return call["n_rows"] == 0 or (is_short and not call["has_more"])


def _join_calls_to_lanes(
    batches: dict[int, pa.RecordBatch], calls: list[tuple[int, int, dict]]
) -> Iterator[pa.RecordBatch]:
    for batch_id, lanes in batches.items():
        if batch_calls := [call for call in calls if call[0] == batch_id]:
            _, row_indices, responses = map(list, zip(*batch_calls))
            rows = pa.RecordBatch.from_pylist(responses, CALL_SCHEMA)
            yield _concat_columns(lanes.take(row_indices), rows.columns)


def _defer_all_lanes(lanes: pa.RecordBatch) -> pa.RecordBatch:
    """Defer every lane in the batch that has pages remaining, without deserializing any."""
    offsets, stops = (
        pc.struct_field(lanes["_lane"], name) for name in ("offset", "stop")
    )
    columns = {field.name: pa.nulls(len(lanes), field.type) for field in CALL_SCHEMA}
    columns |= {
        "page_offset": offsets.cast(pa.int64()),
        "outcome": pa.repeat("deferred", len(lanes)),
    }
    return _concat_columns(lanes, list(columns.values())).filter(
        pc.less(offsets, stops).fill_null(True)
    )


def _concat_columns(lanes: pa.RecordBatch, calls: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        lanes.columns + calls, lanes.schema.names + CALL_SCHEMA.names
    )
