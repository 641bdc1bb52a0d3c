"""Test the client's end-to-end fetches, limit detection, and downloads from plain Python inputs."""

import csv
import itertools
import json
from dataclasses import replace
from decimal import Decimal

import pytest

from pagelake import Client, ScanOptions, ServiceError
from tests.support import (
    NO_DELAY_RETRY,
    FastForwardClock,
    RecordingService,
    counting_service,
    make_error_body,
    make_page_body,
    collect_sorted_tuples,
)


def make_client(spark, service, **overrides):
    options = ScanOptions(retry=NO_DELAY_RETRY, clock=FastForwardClock())
    return Client(spark, service, options, **{"detect_quota": False, **overrides})


def capped_at_four(request):
    return counting_service(
        type(request)(request.api_name, {"n": 10, "cap": 4, **request.params})
    )


def collect_column(df, name="value"):
    return [row[name] for row in df.collect()]


@pytest.mark.parametrize("paging", ["serial", "parallel"])
def test_get_returns_rows_in_source_order(spark, paging):
    df = make_client(spark, counting_service).get(
        "numbers",
        "value",
        {"n": 60, "limit": 50},
        paging=paging,
        page_size=2,
        workers=3,
    )
    assert df.dtypes == [("value", "bigint")]
    assert collect_column(df) == list(range(50))


def test_get_infers_types_regardless_of_field_names(spark):
    fields = ["position", "a.b", "code", "flag", "mixed", "nothing"]
    body = make_page_body(
        fields, [[1, 1, "000001", True, 1, None], [2, 1.5, "2", False, "x", None]]
    )
    df = make_client(spark, lambda _: body).get("odd", paging="single")
    expected_types = ["bigint", "double", "string", "boolean", "string", "string"]
    assert df.dtypes == list(zip(fields, expected_types))
    assert tuple(df.first()) == (1, 1.0, "000001", True, "1", None)


def test_empty_result_preserves_columns(spark):
    df = make_client(spark, counting_service).get(
        "numbers", params={"n": 0}, page_size=2
    )
    assert (df.columns, df.count()) == (["value"], 0)


def test_get_raw_preserves_fields_and_items(spark):
    pages_df = make_client(spark, counting_service).get_raw(
        "numbers", params={"n": 3}, page_size=2
    )
    raw_pages = pages_df.selectExpr("fields", "to_json(items)").collect()
    assert [tuple(page) for page in raw_pages] == [
        (["value"], "[[0],[1]]"),
        (["value"], "[[2]]"),
    ]


def test_page_size_limit_is_probed_once_and_persisted_across_clients(spark, tmp_path):
    service = RecordingService(capped_at_four, tmp_path)
    path = str(tmp_path / "limits")
    assert collect_column(
        make_client(spark, service, limits_path=path).get("numbers")
    ) == list(range(10))
    assert sorted(request.params.get("limit", 0) for request in service.take()) == [
        0,
        4,
        4,
        4,
    ]

    second_client = make_client(spark, service, limits_path=path)
    assert collect_column(second_client.get("numbers")) == list(range(10))
    assert [request.params["limit"] for request in service.take()] == [4, 4, 4]
    assert collect_sorted_tuples(
        second_client.store.read(), "api_name", "limit_per_request", "rate_limit"
    ) == [("numbers", 4, None)]

    assert second_client.redetect_limits("numbers").page_size == 4
    assert [request.params for request in service.take()] == [{}]


def test_skips_probe_when_page_size_is_set_or_detection_is_disabled(spark, tmp_path):
    service = RecordingService(counting_service, tmp_path)
    make_client(spark, service).get("numbers", page_size=7)
    make_client(spark, service, detect_cap=False).get("numbers")
    assert sorted(request.params["limit"] for request in service.take()) == [7, 5000]


def test_probe_params_apply_only_to_probe_request(spark, tmp_path):
    service = RecordingService(capped_at_four, tmp_path)
    make_client(spark, service, probe_params={"numbers": {"cap": 3}}).get(
        "numbers", params={"n": 2}
    )
    sent_params = sorted((request.params for request in service.take()), key=len)
    assert sent_params == [{"cap": 3}, {"n": 2, "offset": 0, "limit": 3}]


@pytest.mark.parametrize(
    ("largest_limit", "has_more", "page_size"),
    [(100_000, False, 100_000), (200_000, True, 2), (0, False, 5000)],
)
def test_rejected_probe_falls_back_to_smaller_limits(
    spark, largest_limit, has_more, page_size
):
    def service(request):
        if int(request.params.get("limit", 10**9)) > largest_limit:
            return make_error_body(50101)
        return make_page_body(["value"], [[1], [2]], has_more)

    assert make_client(spark, service).limits("numbers").page_size == page_size


def test_quota_is_probed_until_throttled_and_then_enforced(spark):
    calls = []

    def service(request):
        calls.append(request)
        is_probe = request.params.get("limit") == 100
        return (
            make_error_body(40203)
            if is_probe and len(calls) > 3
            else counting_service(request)
        )

    client = make_client(spark, service, detect_cap=False, detect_quota=True)
    assert tuple(client.limits("numbers")) == (5000, 3)
    first, second = collect_sorted_tuples(
        client.scan("numbers", [{"n": 2}], page_size=1).responses, "sent_at"
    )
    assert (second[0] - first[0]).total_seconds() >= 20


@pytest.mark.parametrize(
    ("pattern", "quota", "stored"), [("minute", 1, [(1,)]), (None, 60, [])]
)
def test_quota_is_persisted_only_for_known_throttling_errors(
    spark, pattern, quota, stored
):
    options = ScanOptions(throttle_pattern=pattern, clock=FastForwardClock())
    client = Client(
        spark, lambda _: make_error_body(9, "2 per minute"), options, detect_cap=False
    )
    assert client.limits("numbers").quota == quota
    assert collect_sorted_tuples(client.store.read(), "rate_limit") == stored


def test_unthrottled_endpoint_has_no_quota_and_is_probed_once(spark, tmp_path):
    service = RecordingService(counting_service, tmp_path)
    client = Client(spark, service, ScanOptions(window_seconds=0.02), detect_cap=False)
    assert client.limits("numbers").quota == 0 and service.take()
    assert client.limits("numbers").quota == 0 and not service.take()
    assert client.store.read().isEmpty()


@pytest.mark.parametrize("lasting", [False, True])
def test_failed_first_probe_loses_no_rows_when_pages_are_silently_truncated(
    spark, tmp_path, lasting
):
    def service(request):
        if "limit" not in request.params and (
            lasting or not (tmp_path / "failed").exists()
        ):
            (tmp_path / "failed").touch()
            raise TimeoutError("slow")
        capped_params = {"n": 7000, "cap": 2000, "quiet": 1, **request.params}
        return counting_service(replace(request, params=capped_params))

    client = make_client(spark, service)
    assert collect_column(
        client.get("numbers", schema="value int", paging="serial")
    ) == list(range(7000))
    assert collect_sorted_tuples(client.store.read(), "limit_per_request") == [(2000,)]


def test_get_starts_at_any_offset_and_warns_on_truncation(spark):
    client = make_client(spark, counting_service, detect_cap=False)
    params = {"n": 2 * 10**9, "offset": 10**9, "limit": 3}
    assert collect_column(client.get("numbers", params=params)) == [
        10**9,
        10**9 + 1,
        10**9 + 2,
    ]
    with pytest.warns(UserWarning, match="from offset 1000000002"):
        client.get(
            "numbers", params=params, schema="value long", page_size=2, max_pages=1
        )


def test_typed_base_and_chunk_params_serialize_identically(spark, tmp_path):
    service = RecordingService(counting_service, tmp_path)
    typed_params = {
        "flag": True,
        "count": 7,
        "ratio": Decimal("0.5"),
        "code": "007",
        "none": None,
    }
    client = make_client(spark, service)
    client.scan(
        "numbers", [{"x": "1"}], base_params=typed_params | {"x": 2}, paging="single"
    )
    client.scan(
        "numbers",
        [typed_params],
        base_params={"x": "1", "code": 0, "none": 1},
        paging="single",
    )
    expected = json.dumps(typed_params | {"ratio": 0.5, "x": "1"}, sort_keys=True)
    variant_map_expr = f"CAST(parse_json('{expected}') AS map<string,variant>)"
    client.scan(
        "numbers",
        spark.sql(f"SELECT 0 chunk_id, {variant_map_expr} params"),
        paging="single",
    )
    assert [
        json.dumps(request.params, sort_keys=True) for request in service.take()
    ] == [expected] * 3


def test_iterate_consumes_infinite_input_lazily(spark, tmp_path):
    service = RecordingService(counting_service, tmp_path)
    counter = itertools.count()
    chunks = make_client(spark, service, detect_cap=False).iterate(
        "numbers", ({"n": n} for n in counter), base_params={"a": "b"}, read_ahead=2
    )
    assert service.take() == []
    results = [
        (params, collect_column(df), n) for params, df, n in itertools.islice(chunks, 3)
    ]
    assert results == [({"a": "b", "n": n}, list(range(n)), n) for n in range(3)]
    assert len(service.take()) == next(counter) == 4


@pytest.mark.parametrize("ordered", [True, False])
def test_iterate_yields_each_chunk_with_only_its_rows(spark, ordered):
    client = make_client(spark, counting_service)
    sizes = [30, 0, 7]
    param_sets = [{"n": n} for n in sizes]
    paging_options = {"paging": "parallel", "page_size": 2}
    chunks = client.iterate(
        "numbers", param_sets, "", None, "value int", 2, ordered, **paging_options
    )
    values = [
        collect_column(df) if ordered else sorted(collect_column(df))
        for _, df, _ in chunks
    ]
    assert values == [list(range(n)) for n in sizes]


def test_iterate_raises_or_yields_failed_chunk_in_order(spark):
    def service(request):
        return (
            make_error_body(40001)
            if "bad" in request.params
            else counting_service(request)
        )

    client = make_client(spark, service, detect_cap=False)
    param_sets = [{}, {"bad": 1}, {}]
    strict_chunks = client.iterate("numbers", param_sets, schema="value int")
    assert next(strict_chunks).n_rows == 6
    with pytest.raises(ServiceError, match="chunk 1 failed"):
        next(strict_chunks)
    permissive_chunks = client.iterate(
        "numbers", param_sets, schema="value int", continue_on_error=True
    )
    assert [chunk.rows is None for chunk in permissive_chunks] == [False, True, False]


def test_chunk_params_override_base_params(spark):
    scan_result = make_client(spark, counting_service).scan(
        "numbers",
        [{"day": "1"}, {"day": "2", "limit": 1}],
        base_params={"limit": 2},
        page_size=2,
    )
    df = scan_result.rows().selectExpr("params.day", "params.limit", "value")
    assert collect_sorted_tuples(df) == [("1", "2", 0), ("1", "2", 1), ("2", "1", 0)]


def test_download_names_outputs_after_their_parameters(spark, tmp_path):
    param_sets = [{"trade_date": "20260101"}, {"trade_date": "20260102"}]
    report = make_client(spark, counting_service).download(
        "numbers", param_sets, str(tmp_path / "new"), "value", {"limit": 2}, page_size=2
    )
    expected_names = [
        "limit=2__trade_date=20260101.csv",
        "limit=2__trade_date=20260102.csv",
    ]
    assert collect_column(report, "path") == [
        f"file:{tmp_path}/new/{name}" for name in expected_names
    ]
    (part_file,) = (tmp_path / "new" / expected_names[0]).iterdir()
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["value"],
        ["0"],
        ["1"],
    ]


def test_completed_download_without_schema_is_skipped(spark, tmp_path):
    service = RecordingService(capped_at_four, tmp_path)
    client = make_client(spark, service)
    client.download("numbers", [{}], str(tmp_path / "out"))
    service.take()
    report = client.download("numbers", [{}], str(tmp_path / "out"))
    assert collect_sorted_tuples(report, "partition_name", "status", "n_rows") == [
        ("part-000000.csv", "skipped", 10)
    ]
    assert service.take() == []


def test_unknown_format_is_rejected_before_any_request(spark, tmp_path):
    service = RecordingService(counting_service, tmp_path)
    with pytest.raises(ValueError, match="file_format"):
        make_client(spark, service).download(
            "numbers", [{}], str(tmp_path), file_format="xml"
        )
    assert service.take() == []
