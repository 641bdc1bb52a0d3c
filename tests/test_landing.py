"""Tests for page auditing, chunk assembly and loading responses into tables."""

import random

import pytest

from pagelake import ServiceError
from pagelake.catalog import BAR_FIELDS, BAR_SCHEMA
from pagelake.landing import audits, bars, pages
from pagelake.landing.routing import route_responses
from pagelake.storage.tables import Table
from tests.support import (
    make_error_body,
    make_page_body,
    responses,
    make_sized_page_body,
    collect_sorted_tuples,
)


def build_page_facts(spark, response_rows, **common_fields):
    return pages.get_page_metadata(responses(spark, response_rows, **common_fields))


def bar(close, code="A", day="20200102"):
    return [code, day, 1, 1, 1, close, 1]


@pytest.mark.parametrize("stride", [2, 2**15, 2**40])
def test_chunk_ends_after_two_consecutive_empty_pages(spark, stride):
    response_rows = [
        (1, index * stride, make_sized_page_body(n))
        for index, n in enumerate([2, 0, 2, 0, 0, 2])
    ]
    flagged_pages = collect_sorted_tuples(
        pages.flag_overfetched_pages(build_page_facts(spark, response_rows)),
        "page_offset",
        "is_end",
        "kept",
    )
    assert [row[1:] for row in flagged_pages] == [
        *[(False, True)] * 4,
        (True, True),
        (False, False),
    ]


def test_failed_chunk_is_dropped_and_reported_or_raises(spark):
    responses_df = responses(
        spark,
        [
            (1, 0, make_sized_page_body(2)),
            (1, 2, make_error_body(40001, "offset too large")),
            (1, 4, make_error_body(503)),
            (2, 0, make_error_body(503)),
            (2, 0, make_sized_page_body(1, has_more=False)),
            (2, 2, make_error_body(40001)),
        ],
    )
    rows_df, failures_df = pages.assemble_chunks(
        responses_df, "value int", continue_on_error=True
    )
    assert collect_sorted_tuples(rows_df) == [(2, 0, 0)]
    assert collect_sorted_tuples(failures_df) == [(1, 2, 40001, "offset too large")]
    with pytest.raises(ServiceError, match="offset too large"):
        pages.assemble_chunks(responses_df, "value int")


def test_adjacent_overlaps_merge_into_one_range(spark):
    response_rows = [
        (1, offset, make_sized_page_body(n))
        for offset, n in [(0, 5), (2, 5), (5, 3), (3, 1), (12, 1)]
    ]
    issues_df = audits.find_gaps_and_overlaps(build_page_facts(spark, response_rows))
    assert collect_sorted_tuples(issues_df) == [(1, 2, 5, "overlap"), (1, 8, 4, "gap")]


def test_long_chains_with_unreachable_pages_match_sequential_traversal(spark):
    rng = random.Random(3)
    page_sizes = {}
    expected = []
    for chunk_id, max_half_size in enumerate([3, 6000, 2**27]):
        offset = start = rng.randrange(10**6)
        for _ in range(3000):
            page_sizes[chunk_id, offset] = size = 2 * rng.randint(1, max_half_size)
            page_sizes[chunk_id, offset + 1] = rng.choice([size - 1, size])
            offset += size
        expected.append((chunk_id, "no_page", 3000, offset - start, offset))
    metadata_df = spark.createDataFrame(
        [(*page_key, size) for page_key, size in page_sizes.items()],
        "chunk_id long, page_offset long, n_rows int",
    ).selectExpr("*", "0 AS code", "true AS has_more", "bigint(NULL) AS page_limit")
    assert collect_sorted_tuples(audits.traverse_page_chains(metadata_df)) == expected


def test_routing_preserves_dead_letter_bodies_and_uses_custom_retryable_codes(
    spark, tmp_path
):
    bodies = [
        make_sized_page_body(1),
        make_error_body(7),
        make_error_body(503, "gone"),
        None,
    ]
    responses_df = responses(spark, [(1, 0, body) for body in bodies])
    route_responses(
        responses_df.union(responses_df), str(tmp_path), retryable_codes=[7]
    )
    schema = "response_id long, code int, msg string, body string"
    good_rows, replay_rows, dead_letter_rows = (
        collect_sorted_tuples(Table(spark, f"{tmp_path}/{name}", schema).read())
        for name in ("good", "replay", "dead_letter")
    )
    assert [[row[0] for row in rows] for rows in (good_rows, replay_rows)] == [
        [0],
        [1, 3],
    ]
    assert dead_letter_rows == [(2, 503, "gone", bodies[2])]


def test_ingest_bars_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    items = [bar(2), bar("--"), bar(2, code=""), bar(2, day="20200230"), bar(2)[:3]]
    responses_df = responses(
        spark,
        [(1, 0, make_page_body(BAR_FIELDS, items)), (1, 5, make_error_body(503, "x"))],
    )
    bars.ingest_bars(responses_df, str(tmp_path))
    result = bars.ingest_bars(responses_df, str(tmp_path))
    assert Table(spark, f"{tmp_path}/bars", result.bars.schema).read().count() == 1
    quarantined_rows = collect_sorted_tuples(
        result.quarantine, "item_index", "verdict", "raw_item"
    )
    assert [row[1] for row in quarantined_rows] == [
        "bad_number",
        "no_code",
        "bad_date",
        "ragged",
    ]
    assert quarantined_rows[-1][2] == ["A", "20200102", "1"]
    assert collect_sorted_tuples(result.failed_pages) == [(1, 5, 1, 503, "x")]


def test_upsert_bars_is_idempotent(spark, tmp_path):
    table = bars.get_bar_table(spark, str(tmp_path))
    existing_rows = [(code, "20200102", 1.0, 1.0, 1.0, 1.0, 1.0) for code in "ABC"]
    table.replace(spark.createDataFrame(existing_rows, BAR_SCHEMA))
    items = [bar(5), bar(None), bar(1, "B"), bar(4, "D"), bar(9, "C")[:-1]]
    source_df = bars.extract_latest_bars(
        responses(spark, [(1, 0, make_page_body(BAR_FIELDS, items))])
    )
    upserted_df = bars.upsert_bars(table, source_df)
    assert collect_sorted_tuples(upserted_df, "ts_code", "outcome") == [
        ("A", "updated"),
        ("D", "inserted"),
    ]
    assert bars.upsert_bars(table, source_df).isEmpty()
    assert collect_sorted_tuples(table.read(), "ts_code", "close") == list(
        zip("ABCD", [None, 1, 1, 4])
    )
