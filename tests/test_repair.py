"""Tests that a repaired scan returns the same rows as a scan that never failed."""

import pytest

from pagelake import ScanOptions, scan
from pagelake.catalog import TABLE_SCHEMAS, to_struct_type
from pagelake.landing.pages import assemble_chunks
from pagelake.plans.chunks import create_chunks
from pagelake.plans.requests import pages_to_chunks, find_pages_to_replay
from pagelake.sources.repair import fetch_missing_pages, compute_repair_outcomes
from tests.support import (
    NO_DELAY_RETRY,
    RecordingService,
    counting_service,
    make_error_body,
    make_page_body,
    make_response_rows,
    responses,
    table,
    collect_sorted_tuples,
)


def numbers(start, stop, has_more=True):
    return make_page_body(
        ["value"], [[value] for value in range(start, stop)], has_more
    )


@pytest.mark.parametrize(
    ("paging", "asked"), [("parallel", [2, 6]), ("serial", [2, 4, 6, 8])]
)
def test_repaired_scan_matches_successful_scan(spark, tmp_path, paging, asked):
    def flaky_service(request):
        should_fail = "code" in request.params and request.params["offset"] in (2, 6)
        return (
            make_error_body(request.params["code"])
            if should_fail
            else counting_service(request)
        )

    param_sets = [{"n": 9, "code": 503}, {"n": 9}, {"n": 9, "code": 40001}]
    chunks_df = create_chunks(spark, "numbers", param_sets)
    options = ScanOptions(
        paging, page_size=2, continue_on_error=True, retry=NO_DELAY_RETRY
    )
    columns = to_struct_type(TABLE_SCHEMAS["responses"]).names
    landed_df = scan(chunks_df, flaky_service, options).responses.select(columns)

    service = RecordingService(counting_service, tmp_path)
    fetched_df = fetch_missing_pages(chunks_df, landed_df, service, options)
    assert sorted(request.params["offset"] for request in service.take()) == asked
    assert collect_sorted_tuples(
        compute_repair_outcomes(chunks_df, landed_df, fetched_df)
    ) == [(0, len(asked), True, 9)]
    assert fetched_df.join(landed_df, "response_id").isEmpty()
    rows_df, _ = assemble_chunks(
        landed_df.union(fetched_df), "value int", continue_on_error=True
    )
    assert collect_sorted_tuples(rows_df) == [
        (chunk_id, n, n) for chunk_id in (0, 1) for n in range(9)
    ]


def test_repairs_gaps_overlaps_and_missing_first_page_up_to_limit(spark, tmp_path):
    chunks_df = create_chunks(spark, "numbers", [{"n": 99, "offset": 1, "limit": 19}])
    pages = [
        (3, numbers(3, 5)),
        (7, numbers(7, 12)),
        (10, numbers(10, 13)),
        (13, make_error_body(503)),
    ]
    landed_df = responses(spark, [(0, *page) for page in pages])
    service = RecordingService(counting_service, tmp_path)
    fetched_df = fetch_missing_pages(chunks_df, landed_df, service)
    requested_pages = sorted(
        (request.params["offset"], request.params["limit"])
        for request in service.take()
    )
    assert requested_pages == [(1, 2), (5, 2), (7, 3), (13, 7)]
    rows_df, _ = assemble_chunks(landed_df.union(fetched_df), "value int")
    assert collect_sorted_tuples(rows_df, "position", "value") == [
        (n, n + 1) for n in range(19)
    ]


def test_chunk_is_repaired_only_if_pages_are_complete_and_contiguous(spark):
    pages_by_chunk = {
        0: (2, numbers(2, 3, False)),
        1: (2, numbers(2, 4)),
        2: (3, numbers(3, 4, False)),
        3: (2, make_error_body(503)),
    }
    chunks_df = create_chunks(spark, "numbers", [{}] * len(pages_by_chunk))
    landed_df = responses(
        spark, [(chunk_id, 0, numbers(0, 2)) for chunk_id in pages_by_chunk]
    )
    fetched_df = table(
        spark,
        "responses",
        make_response_rows([(n, *page) for n, page in pages_by_chunk.items()], 10),
    )
    outcomes = collect_sorted_tuples(
        compute_repair_outcomes(chunks_df, landed_df, fetched_df),
        "chunk_id",
        "repaired",
        "n_rows",
    )
    assert outcomes == [
        (0, True, 3),
        (1, False, None),
        (2, False, None),
        (3, False, None),
    ]


def test_replay_preserves_large_page_offset(spark):
    landed_df = responses(spark, [(0, 10**9, make_error_body(503))], page_limit=1)
    chunks_df = create_chunks(spark, "numbers", [{"n": 2 * 10**9}])
    replay_result = scan(
        pages_to_chunks(find_pages_to_replay(landed_df), chunks_df), counting_service
    )
    assert collect_sorted_tuples(
        replay_result.rows("value long", ["page_offset"]), "page_offset", "value"
    ) == [(10**9, 10**9)]
