"""Tests that rate limiting keeps concurrent workers within a shared quota."""

import pickle
import random
import time
from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from pagelake import ScanOptions, scan
from pagelake.plans.chunks import create_chunks
from pagelake.sources.pacing import RateLimiter
from tests.support import FastForwardClock, counting_service

MINUTE = timedelta(seconds=60)


def max_calls_in_window(timestamps, window):
    return max(
        sum(start <= ts < start + window for ts in timestamps) for start in timestamps
    )


@pytest.mark.parametrize("paging", ["serial", "parallel"])
def test_enforces_per_account_quota_across_workers(spark, paging):
    quotas = [1, 2, 7, 30, 0]
    param_sets = [{"n": 12, "quota": quota} for quota in quotas for _ in range(20)]
    chunks_df = create_chunks(spark, "numbers", param_sets).withColumns(
        {
            "quota": expr("bigint(params.quota)"),
            "account_id": expr("bigint(params.quota)"),
        }
    )
    options = ScanOptions(paging, page_size=2, workers=4, clock=FastForwardClock())
    timestamps = defaultdict(list)
    for call in (
        scan(chunks_df, counting_service, options)
        .responses.filter("quota > 0")
        .collect()
    ):
        timestamps[call.quota].append(call.sent_at)
    assert [
        max_calls_in_window(timestamps[quota], MINUTE) for quota in quotas if quota
    ] == quotas[:-1]


def test_zero_quota_disables_rate_limiting(spark):
    options = ScanOptions("parallel", page_size=1, quota=0, clock=FastForwardClock())
    calls_df = scan(
        create_chunks(spark, "numbers", [{"n": 120}]), counting_service, options
    ).responses
    timestamps = [call.sent_at for call in calls_df.collect()]
    assert max_calls_in_window(timestamps, MINUTE) == len(timestamps)


def test_enforces_quota_with_real_clock_and_variable_latency(spark, tmp_path):
    def variable_latency_service(request):
        time.sleep(random.choice([0, 0, 0.06]))
        with open(tmp_path / "arrivals", "a") as arrival_log:
            arrival_log.write(f"{time.time()}\n")
        return counting_service(request)

    options = ScanOptions(
        "parallel", page_size=1, workers=3, quota=7, window_seconds=0.2
    )
    scan(
        create_chunks(spark, "numbers", [{"n": 4}] * 12),
        variable_latency_service,
        options,
    )
    arrival_times = list(map(float, (tmp_path / "arrivals").read_text().split()))
    assert len(arrival_times) >= 48 and max_calls_in_window(arrival_times, 0.2) <= 7


def test_single_chunk_uses_full_quota(spark):
    options = ScanOptions("serial", page_size=1, quota=10, clock=FastForwardClock())
    calls_df = scan(
        create_chunks(spark, "numbers", [{"n": 25}]), counting_service, options
    ).responses
    assert (
        max_calls_in_window([call.sent_at for call in calls_df.collect()], MINUTE) == 10
    )


def test_enforces_quota_when_large_chunk_is_split(spark):
    options = ScanOptions(
        page_size=1, split_after=12, quota=10, clock=FastForwardClock()
    )
    calls_df = scan(
        create_chunks(spark, "numbers", [{"n": 60}]), counting_service, options
    ).responses
    assert (
        max_calls_in_window([call.sent_at for call in calls_df.collect()], MINUTE) == 10
    )


@given(
    st.integers(1, 9),
    st.lists(st.tuples(st.booleans(), st.integers(0, 70)), min_size=1),
)
def test_enforces_task_quota_across_restarts(task_quota, steps):
    clock = FastForwardClock()
    limiter = RateLimiter(clock, 60_000_000)
    timestamps = []
    for should_restart, idle_seconds in steps:
        limiter = RateLimiter(clock, 60_000_000) if should_restart else limiter
        timestamps.append(limiter.take_turn("daily", task_quota))
        clock.wait(idle_seconds * 1_000_000)
    assert max_calls_in_window(timestamps, 60_000_000) <= task_quota


def test_rate_limiter_evicts_idle_keys_and_retains_active_key():
    limiter = RateLimiter(FastForwardClock(), 60_000_000)
    active_timestamps = []
    for account_id in range(3000):
        active_timestamps.append(limiter.take_turn("busy", 5))
        limiter.end_turn("busy", 5)
        limiter.take_turn(account_id, 1)
        limiter.end_turn(account_id, 1)
    assert all(
        later - earlier >= 60_000_000
        for earlier, later in zip(active_timestamps, active_timestamps[5:])
    )
    assert len(pickle.dumps(limiter)) < 2000
