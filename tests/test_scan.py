"""Tests for scan pagination, retries and failure handling."""

import itertools
import os
from importlib import import_module

import pytest
from pyspark.sql.functions import expr, shiftright

from pagelake import RetryPolicy, ScanOptions, ServiceError, scan
from pagelake.landing.pages import assemble_chunks
from pagelake.plans.chunks import create_chunks
from pagelake.sources import lanes
from pagelake.sources.options import PAGING_MODES
from pagelake.sources.scan import scan_in_waves
from tests.support import (
    NO_DELAY_RETRY,
    FastForwardClock,
    RecordingService,
    counting_service,
    make_error_body,
    make_page_body,
    collect_sorted_tuples,
)

VALUE_SCHEMA = "value long"
PAGINATING_MODES = ["adaptive", "parallel"]


def run_scan(spark, service, param_sets, **options):
    chunks_df = create_chunks(spark, "numbers", param_sets, "value")
    return scan(
        chunks_df,
        service,
        ScanOptions(**{"page_size": 2, "retry": NO_DELAY_RETRY, **options}),
    )


def values(result):
    return [
        value
        for _, _, value in collect_sorted_tuples(
            result.rows(VALUE_SCHEMA), "chunk_id", "position", "value"
        )
    ]


def get_requested_pages(service):
    return sorted(
        (request.params.get("offset"), request.params.get("limit"))
        for request in service.take()
    )


def make_flaky_service(offset, body):
    """Build a service that returns `body` at `offset` for chunks with a `flaky` parameter."""

    def service(request):
        inject_fault = (
            "flaky" in request.params and request.params.get("offset", 0) == offset
        )
        return body if inject_fault else counting_service(request)

    return service


@pytest.mark.parametrize("paging", ["serial", "strided", "adaptive", "parallel"])
@pytest.mark.parametrize("workers", [1, 3])
def test_returns_all_requested_rows_in_order(spark, paging, workers):
    grid = itertools.product(
        [0, 1, 8, 23], [0, 1, 4, 30], [3, 99], [0, 5], [None, 0, 7, 8], [0, 1]
    )
    # Modes that treat a short page as the last page do not support an unreported page size cap.
    cases = [
        case
        for case in grid
        if not case[5] or case[2] == 99 or paging in PAGINATING_MODES
    ]
    param_sets = [
        {"n": n, "size": size, "cap": cap, "offset": offset}
        | ({} if limit is None else {"limit": limit})
        | ({"quiet": 1} if omit_has_more else {})
        for n, size, cap, offset, limit, omit_has_more in cases
    ]
    chunks_df = create_chunks(spark, "numbers", param_sets).withColumn(
        "page_size", expr("params.size")
    )
    result = scan(
        chunks_df, counting_service, ScanOptions(paging, split_after=2, workers=workers)
    )
    expected = [
        (chunk_id, position, value)
        for chunk_id, (n, _, _, offset, limit, _) in enumerate(cases)
        for position, value in enumerate(range(offset, n)[:limit])
    ]
    assert (
        collect_sorted_tuples(
            result.rows(VALUE_SCHEMA), "chunk_id", "position", "value"
        )
        == expected
    )
    assert result.outcomes().filter("truncated").isEmpty()


@pytest.mark.parametrize("paging", ["serial", "parallel"])
def test_requests_stay_within_offset_and_limit(spark, tmp_path, paging):
    service = RecordingService(counting_service, tmp_path)
    result = run_scan(
        spark, service, [{"n": 10, "offset": 3, "limit": 5}], paging=paging
    )
    assert values(result) == [3, 4, 5, 6, 7]
    assert get_requested_pages(service) == [(3, 2), (5, 2), (7, 1)]


def test_zero_limit_sends_no_requests_and_preserves_schema(spark, tmp_path):
    service = RecordingService(counting_service, tmp_path)
    result = run_scan(spark, service, [{"limit": 0}])
    assert (
        result.rows(VALUE_SCHEMA).isEmpty()
        and "value" in result.rows(VALUE_SCHEMA).columns
    )
    assert collect_sorted_tuples(
        result.outcomes(), "status", "n_requests", "n_rows"
    ) == [("ok", 0, 0)]
    assert service.take() == []


def test_empty_input_returns_no_rows(spark):
    assert values(run_scan(spark, counting_service, [])) == []


@pytest.mark.parametrize(
    ("paging", "n_requests"), [("serial", 3), ("strided", 3), ("adaptive", 4)]
)
def test_short_page_without_has_more_ends_paging_or_triggers_confirmation(
    spark, paging, n_requests
):
    result = run_scan(
        spark,
        counting_service,
        [{"n": n, "quiet": 1} for n in (0, 4, 5)],
        paging=paging,
    )
    assert collect_sorted_tuples(result.outcomes(), "n_rows", "n_requests") == [
        (0, 1),
        (4, 3),
        (5, n_requests),
    ]


def test_ignored_offset_without_has_more_raises_instead_of_looping(spark):
    with pytest.raises(ServiceError, match="same short page"):
        run_scan(spark, lambda _: make_page_body(["value"], [[1]]), [{}])


def test_single_page_chunk_sends_one_request_in_every_mode(spark):
    param_sets = [{"n": 3, "paging": mode} for mode in PAGING_MODES]
    chunks_df = create_chunks(spark, "numbers", param_sets).withColumn(
        "paging", expr("params.paging")
    )
    result = scan(chunks_df, counting_service, ScanOptions(workers=8))
    assert collect_sorted_tuples(result.outcomes(), "n_requests", "n_rows") == [
        (1, 3)
    ] * len(PAGING_MODES)


@pytest.mark.parametrize("paging", ["adaptive", "parallel", "single"])
def test_numeric_offsets_allow_64_bits_and_string_offsets_nine_digits(spark, paging):
    large_offset_params = {"n": 2**40 + 3, "offset": 2**40, "limit": 10**12}
    result = run_scan(
        spark,
        counting_service,
        [large_offset_params, {"n": 2, "limit": "1000000000"}],
        paging=paging,
    )
    assert values(result) == [2**40, 2**40 + 1, 2**40 + 2, 0, 1]
    lanes_df = lanes.init_lanes(
        create_chunks(spark, "numbers", [{"offset": "1000000000"}]), ScanOptions()
    )
    assert lanes_df.first()["_lane"].start == 0


def test_rereading_result_sends_no_requests(spark, tmp_path):
    service = RecordingService(counting_service, tmp_path)
    result = run_scan(spark, service, [{"n": 5}])
    assert {
        (request.api_name, request.fields, request.timeout)
        for request in service.take()
    } == {("numbers", "value", 60)}
    assert values(result) == values(result) == [0, 1, 2, 3, 4]
    assert result.rows(VALUE_SCHEMA).first().params == {"n": "5"}
    assert service.take() == []


def test_single_paging_sends_one_request_with_unchanged_params(spark, tmp_path):
    service = RecordingService(counting_service, tmp_path)
    result = run_scan(
        spark, service, [{"n": 5, "cap": 2, "note": None}], paging="single"
    )
    assert collect_sorted_tuples(
        result.rows(VALUE_SCHEMA, ["has_more"]), "value", "has_more"
    ) == [(0, True), (1, True)]
    assert [request.params for request in service.take()] == [
        {"n": 5, "cap": 2, "note": None}
    ]
    assert collect_sorted_tuples(result.outcomes(), "truncated", "resume_offset") == [
        (True, 2)
    ]


def test_parallel_paging_has_no_page_count_limit_and_stops_at_end_of_data(spark):
    result = run_scan(
        spark, counting_service, [{"n": 1001}], paging="parallel", page_size=1
    )
    assert values(result) == list(range(1001))
    assert result.responses.count() <= 1001 + 4


@pytest.mark.parametrize("paging", ["serial", "parallel"])
def test_max_pages_limits_chunk_and_reports_truncation(spark, paging):
    param_sets = [{"n": 50, "offset": 1}, {"n": 6}, {"n": 50, "limit": 6}]
    result = run_scan(spark, counting_service, param_sets, paging=paging, max_pages=3)
    assert values(result) == [*range(1, 7), *range(6), *range(6)]
    outcomes = collect_sorted_tuples(
        result.outcomes(), "chunk_id", "truncated", "resume_offset"
    )
    assert outcomes == [(0, True, 7), (1, False, None), (2, False, None)]


@pytest.mark.parametrize(("paging", "page_size"), [("strided", 2), ("adaptive", 0)])
def test_large_chunk_is_distributed_across_tasks(spark, paging, page_size):
    options = {"paging": paging, "page_size": page_size, "workers": 4, "split_after": 4}
    result = run_scan(
        spark, counting_service, [{"n": 401, "cap": 2, "quiet": 1}], **options
    )
    assert values(result) == list(range(401))
    task_counts_df = result.responses.groupBy(shiftright("response_id", 33)).count()
    assert max(collect_sorted_tuples(task_counts_df, "count")) < (60,)
    ((n_requests, n_past_end),) = collect_sorted_tuples(
        result.outcomes(), "n_requests", "n_past_end"
    )
    assert (n_requests - n_past_end, n_past_end) == (201 + (paging == "adaptive"), 3)


def test_adaptive_paging_splits_only_large_chunks(spark):
    result = run_scan(spark, counting_service, [{"n": 400}, {"n": 9}], workers=4)
    task_counts_df = result.responses.groupBy(
        "chunk_id", shiftright("response_id", 33)
    ).count()
    large_chunk_counts, small_chunk_counts = (
        collect_sorted_tuples(task_counts_df.filter(f"chunk_id = {i}"), "count")
        for i in (0, 1)
    )
    assert small_chunk_counts == [(5,)]
    assert max(large_chunk_counts) < (70,)
    assert values(result) == [*range(400), *range(9)]


@pytest.mark.parametrize("paging", ["adaptive", "parallel"])
def test_lane_fan_out_is_bounded_by_chunk_size(spark, monkeypatch, paging):
    monkeypatch.setattr(lanes, "MAX_FAN_OUT", 2)
    chunk_sizes = [0, 7, 30, 31, 500]
    param_sets = [{"n": n, "cap": cap} for n in chunk_sizes for cap in (2, 3)]
    options = {"paging": paging, "page_size": 3, "split_after": 2, "workers": 11}
    result = run_scan(spark, counting_service, param_sets, **options)
    assert values(result) == [
        value for params in param_sets for value in range(params["n"])
    ]
    empty_page_counts = dict(
        collect_sorted_tuples(
            result.responses.filter("n_rows = 0").groupBy("chunk_id").count()
        )
    )
    assert empty_page_counts[3] == 1 and empty_page_counts[9] == 15


def test_one_empty_page_does_not_end_parallel_paging(spark):
    service = make_flaky_service(2, make_page_body(["value"], []))
    param_sets = [{"n": 8, "quiet": 1, "flaky": 1}]
    for workers in (1, 3):
        result = run_scan(
            spark, service, param_sets, paging="parallel", workers=workers
        )
        assert values(result) == [0, 1, 4, 5, 6, 7]
    assert values(run_scan(spark, service, param_sets, paging="serial")) == [0, 1]


def test_responses_past_end_of_data_are_ignored(spark):
    for body in (make_error_body(40001), make_page_body(["value"], [[99]], False)):
        result = run_scan(
            spark,
            make_flaky_service(6, body),
            [{"n": 4, "flaky": 1}],
            paging="parallel",
        )
        assert values(result) == [0, 1, 2, 3]
        assert result.failures.isEmpty()


def test_offset_error_marks_end_of_data_only_with_past_end_pattern(spark):
    service = make_flaky_service(4, make_error_body(40001, "offset out of range"))
    param_sets = [{"n": 4, "quiet": 1, "flaky": 1}]
    assert values(
        run_scan(spark, service, param_sets, past_end_pattern="out of range")
    ) == [0, 1, 2, 3]
    with pytest.raises(ServiceError):
        run_scan(spark, service, param_sets)


@pytest.mark.parametrize("paging", ["serial", "parallel"])
def test_fatal_error_fails_fast_with_code_and_message(spark, tmp_path, paging):
    service = RecordingService(
        make_flaky_service(2, make_error_body(40001, "bad parameter")), tmp_path
    )
    with pytest.raises(
        ServiceError, match="offset 2 with code 40001: bad parameter"
    ) as exc_info:
        run_scan(spark, service, [{"flaky": 1}], paging=paging)
    assert (exc_info.value.code, exc_info.value.message) == (40001, "bad parameter")
    assert get_requested_pages(service).count((2, 2)) == 1


@pytest.mark.parametrize("code", [-1, 40203, 500, 503])
def test_persistent_retryable_error_fails_only_its_chunk_after_four_attempts(
    spark, code
):
    service = make_flaky_service(2, make_error_body(code, "busy"))
    result = run_scan(spark, service, [{"flaky": 1}, {"n": 3}], continue_on_error=True)
    assert values(result) == [0, 1, 2]
    assert collect_sorted_tuples(result.failures) == [(0, 2, code, "busy")]
    outcomes_df = result.outcomes()
    assert collect_sorted_tuples(
        outcomes_df, "chunk_id", "status", "n_requests", "n_rows", "error_code"
    ) == [
        (0, "failed", 5, None, code),
        (1, "ok", 2, 3, None),
    ]


def test_transient_errors_are_retried_with_backoff_without_duplicate_rows(spark):
    faults = [TimeoutError("slow"), '{"code": 0, "data": {"fie', make_error_body(40203)]

    def service(request):
        assert request.timeout == 12
        response = faults.pop(0) if faults else counting_service(request)
        if isinstance(response, Exception):
            raise response
        return response

    options = {"retry": RetryPolicy(), "clock": FastForwardClock(), "timeout": 12}
    result = run_scan(spark, service, [{"n": 2}], **options)
    attempts = result.responses.orderBy("attempt").collect()
    assert values(result) == [0, 1]
    assert [attempt.code for attempt in attempts] == [None, None, 40203, 0]
    assert attempts[0].error_text == "TimeoutError: slow"
    for expected_delay, (previous, current) in zip(
        [1, 2, 4], itertools.pairwise(attempts)
    ):
        assert (
            expected_delay
            <= (current.sent_at - previous.received_at).total_seconds()
            < expected_delay * 1.1 + 0.5
        )


def test_backoff_is_capped():
    assert 60 <= RetryPolicy().pause_after(10) <= 66
    assert RetryPolicy(max_delay=None, jitter=0).pause_after(10) == 1024


def test_aborted_scan_distinguishes_finished_and_unfinished_chunks(spark):
    chunks_df = create_chunks(spark, "numbers", [{"n": 1}, {"flaky": 1}, {"n": 1}])
    service = make_flaky_service(0, make_error_body(40001))
    waves = scan_in_waves(chunks_df, service, ScanOptions(workers=1))
    statuses = collect_sorted_tuples(next(waves).outcomes(), "chunk_id", "status")
    assert statuses == [(0, "ok"), (1, "failed"), (2, "unfinished")]
    with pytest.raises(ServiceError):
        next(waves)


def test_fatal_error_stops_other_workers_promptly(spark, monkeypatch):
    monkeypatch.setattr(
        import_module("pagelake.sources.scan"), "_FIRST_LEG_SECONDS", 0.2
    )
    long_running_params = [{"n": 10**12, "copy": copy} for copy in range(4)]
    with pytest.raises(ServiceError):
        run_scan(
            spark,
            make_flaky_service(0, make_error_body(40001)),
            [{"flaky": 1}, *long_running_params],
            paging="serial",
        )


def test_non_retryable_exception_aborts_scan(spark):
    def service(_):
        raise LookupError("there is no token")

    with pytest.raises(Exception, match="there is no token"):
        run_scan(spark, service, [{}], continue_on_error=True)


def test_worker_crash_does_not_lose_or_duplicate_rows(spark, tmp_path):
    crash_marker = tmp_path / "died"

    def service(request):
        if request.params["offset"] == 4 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return counting_service(request)

    assert values(run_scan(spark, service, [{"n": 9}])) == list(range(9))
    assert crash_marker.exists()


@pytest.mark.parametrize("paging", ["serial", "parallel"])
def test_zero_leg_seconds_does_not_change_rows(spark, tmp_path, paging):
    chunks_df = create_chunks(
        spark, "numbers", [{"n": 7, "quiet": 1}, {"n": 3, "cap": 1}]
    )
    options = ScanOptions(paging, page_size=2, workers=2, leg_seconds=0)
    result = scan(chunks_df, counting_service, options, str(tmp_path / "landing"))
    assert values(result) == [*range(7), *range(3)]
    assert len(os.listdir(tmp_path / "landing")) > 2
    assert (
        result.responses.select("response_id").distinct().count()
        == result.responses.count()
    )


def test_scan_responses_are_compatible_with_assemble_chunks(spark):
    result = run_scan(spark, counting_service, [{"n": 7}], paging="parallel")
    rows_df, _ = assemble_chunks(result.responses, VALUE_SCHEMA)
    assert collect_sorted_tuples(rows_df, "position", "value") == [
        (value, value) for value in range(7)
    ]


@pytest.mark.parametrize("bad", [{"paging": "fast"}, {"page_size": -1}, {"workers": 0}])
def test_invalid_options_are_rejected(bad):
    with pytest.raises(ValueError):
        ScanOptions(**bad)
