"""Tests for building chunk plans as scan input and detecting exact duplicate chunks."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from pagelake import scan
from pagelake.functions.params import default_file_name
from pagelake.plans import jobs, requests
from pagelake.plans.checks import quarantine_invalid_chunks
from pagelake.plans.chunks import filter_listed_stocks, create_chunks
from tests.support import (
    RecordingService,
    counting_service,
    make_error_body,
    read_rows,
    responses,
    table,
    collect_sorted_tuples,
)


def test_default_file_names(spark):
    cases = [
        ({"k": "a b/c"}, "k=a_b_c.csv"),
        ({"k": "..x__"}, "k=x.csv"),
        ({"k": "银行", "B": "", "a": None}, "B=empty__a=None__k=empty.csv"),
        ({}, "part-000003.csv"),
    ]
    name_col = default_file_name(col("chunk_index"), col("params"), lit("csv")).alias(
        "name"
    )
    names_df = create_chunks(spark, "daily", [params for params, _ in cases]).select(
        "chunk_id", name_col
    )
    assert [name for _, name in collect_sorted_tuples(names_df)] == [
        name for _, name in cases
    ]


def test_batches_keys_with_configurable_batch_size(spark):
    keys_df = spark.createDataFrame([(key,) for key in "e𠮷aｚB"], "key string")
    assert collect_sorted_tuples(filter_listed_stocks(keys_df, "key", 2)) == [
        (0, "B,a", 2),
        (1, "e,ｚ", 2),
        (2, "𠮷", 1),
    ]
    assert filter_listed_stocks(keys_df.limit(0), "key", 2).isEmpty()
    with pytest.raises(ValueError):
        filter_listed_stocks(keys_df, "key", 0)


def test_identical_chunks_match_brute_force_grouping(spark, data_dir):
    runs_by_id = {run["run_id"]: run for run in read_rows(data_dir, "pull_runs")}
    chunks_by_request = defaultdict(list)
    for chunk in read_rows(data_dir, "chunks"):
        if run := runs_by_id.get(chunk["run_id"]):
            params = frozenset(dict(run["base_params"] + chunk["params"]).items())
            chunks_by_request[run["api_name"], run["fields"], params].append(
                (chunk["queued_at"], chunk["chunk_id"])
            )
    expected = [
        (chunk_id, min(group)[1], len(group))
        for group in chunks_by_request.values()
        for _, chunk_id in group
    ]

    actual = collect_sorted_tuples(jobs.identical_chunks(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(expected)
    assert (
        len({row[3] for row in actual})
        == len({row[1::2] for row in actual})
        == len(chunks_by_request)
    )
    assert actual == collect_sorted_tuples(jobs.identical_chunks(spark, data_dir))


def test_replay_requests_only_failed_pages(spark, tmp_path):
    responses_df = responses(
        spark, [(0, 2, make_error_body(503)), (0, 4, None)], page_limit=2
    )
    chunks_df = create_chunks(spark, "daily", [{"n": 9, "limit": 100}], "value")
    service = RecordingService(counting_service, tmp_path)
    scan_result = scan(
        requests.pages_to_chunks(
            requests.find_pages_to_replay(responses_df), chunks_df
        ),
        service,
    )
    assert len(service.take()) == 2
    replayed_df = scan_result.rows("value int", ["source_chunk_id", "page_offset"])
    assert collect_sorted_tuples(
        replayed_df, "source_chunk_id", "page_offset", "value"
    ) == [
        (0, 2, 2),
        (0, 2, 3),
        (0, 4, 4),
        (0, 4, 5),
    ]


def test_quarantines_invalid_chunks_and_scans_valid_chunks(spark, tmp_path):
    run = {
        "run_id": 1,
        "api_name": "x",
        "fields": "",
        "base_params": {"n": "2"},
        "file_format": "csv",
    }
    chunk_rows = [
        {"chunk_id": 1, "run_id": 1, "params": {}},
        {"chunk_id": 2, "run_id": 1, "params": {"limit": "x", "trade_date": "1"}},
        {"chunk_id": 3, "run_id": 9, "params": {"kept": "yes"}},
    ]
    tables = quarantine_invalid_chunks(
        table(spark, "chunks", chunk_rows),
        table(spark, "pull_runs", [run]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        tables["quarantine"], "chunk_id", "problems", "params.kept"
    ) == [
        (2, ["bad_number", "bad_date"], None),
        (3, ["no_run"], "yes"),
    ]
    assert scan(tables["ready"], counting_service).rows("value int").count() == 2
