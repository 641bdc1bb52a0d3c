"""Tests that a worker serving many quotas interleaves chunks only as rate-limit waits require."""

from datetime import timedelta
from itertools import accumulate

import pytest

from pagelake import ScanOptions, scan
from pagelake.sources.lanes import init_lanes, resume_deferred_lanes
from pagelake.sources.pacing import Clock
from tests.support import FastForwardClock, counting_service, collect_sorted_tuples

CHUNKS_SCHEMA = "chunk_id long, account_id long, api_name string, fields string, params map<string,string>"


class TickingClock(Clock):
    """Fake clock that advances by one second on every read."""

    def __init__(self) -> None:
        self._micros = 0

    def now(self) -> int:
        self.wait(1_000_000)
        return self._micros

    def wait(self, micros: int) -> None:
        self._micros += micros


def test_in_flight_chunks_stay_bounded_with_many_rate_limited_accounts(spark):
    chunks_df = spark.createDataFrame(
        [(n, n, "numbers", "", {"n": "3"}) for n in range(200)], CHUNKS_SCHEMA
    )
    options = ScanOptions(page_size=1, quota=6, workers=1, clock=TickingClock())
    calls = collect_sorted_tuples(
        scan(chunks_df, counting_service, options).responses,
        "response_id",
        "page_offset",
    )
    in_flight_counts = accumulate(
        {0: 1, 1: 0, 2: -1}[offset] for _, offset in sorted(calls)
    )
    assert len(calls) == 600
    assert 1 < max(in_flight_counts) <= 10


def test_rate_limit_waits_overlap_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    chunks_df = spark.createDataFrame(
        [(n, n, "numbers", "", {"n": "10"}) for n in range(12)], CHUNKS_SCHEMA
    )
    options = ScanOptions(page_size=1, quota=1, workers=1, clock=FastForwardClock())
    calls = collect_sorted_tuples(
        scan(chunks_df, counting_service, options).responses, "sent_at", "account_id"
    )
    assert len(calls) == 120
    assert calls[-1][0] - calls[0][0] < timedelta(minutes=10)


@pytest.mark.parametrize("leg_seconds", [0, 600])
def test_returns_all_rows_and_respects_quotas_across_arrow_batches(
    spark, settings, leg_seconds
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    limits = [2, 0, 1, 0, 2] * (6 if leg_seconds else 1)
    chunk_rows = [
        (n, n % 2, "numbers", "", {"n": "9", "limit": str(limit)})
        for n, limit in enumerate(limits)
    ]
    options = ScanOptions(
        page_size=1,
        quota=1,
        workers=1,
        leg_seconds=leg_seconds,
        clock=FastForwardClock(),
    )
    result = scan(
        spark.createDataFrame(chunk_rows, CHUNKS_SCHEMA), counting_service, options
    )
    expected = [(n, value) for n, limit in enumerate(limits) for value in range(limit)]
    assert (
        collect_sorted_tuples(result.rows("value int"), "chunk_id", "value") == expected
    )
    calls = collect_sorted_tuples(result.responses, "account_id", "sent_at")
    intervals = [
        current[1] - previous[1]
        for previous, current in zip(calls, calls[1:])
        if previous[0] == current[0]
    ]
    assert len(calls) == len(expected) and min(intervals) >= timedelta(minutes=1)


def test_lane_count_does_not_exceed_remaining_pages(spark):
    options = ScanOptions("parallel", page_size=10, max_pages=3, workers=12)
    lanes_df = init_lanes(
        spark.createDataFrame([(0, 0, "numbers", "", {})], CHUNKS_SCHEMA), options
    )
    deferred_df = lanes_df.selectExpr(
        "*", "10L AS page_offset", "bigint(NULL) AS page_limit"
    )
    assert collect_sorted_tuples(
        resume_deferred_lanes(deferred_df, options), "_lane.offset"
    ) == [(10,), (20,)]
