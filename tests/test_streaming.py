"""Tests for streaming jobs: late data, duplicates across micro-batches, restarts and batch replay."""

import uuid
from collections import Counter
from functools import partial
from posixpath import dirname

import pyarrow.parquet as pq
import pytest

from pagelake import ChunkStore, ScanOptions
from pagelake.catalog import TABLE_SCHEMAS
from pagelake.storage import tables
from pagelake.storage.paths import glob, scratch_path
from pagelake.streaming import calls, history, responses
from pagelake.streaming.downloads import download_stream
from pagelake.streaming.folders import read_folder_stream, run_available_now
from tests.support import (
    START_TIME,
    RecordingService,
    create_arrow_table,
    make_request_log_rows,
    counting_service,
    make_error_body,
    make_response_rows,
    make_sized_page_body,
    table,
    collect_sorted_tuples,
)


class StreamingJobRunner:
    """Feed rows to a streaming job one file at a time, restarting the query for each file."""

    def __init__(self, spark, base_dir, table_name, job):
        self.inbox = base_dir / "inbox"
        self.path = base_dir / "out"
        self.table_name = table_name
        self.inbox.mkdir()
        self.writer = job(
            read_folder_stream(spark, str(self.inbox), TABLE_SCHEMAS[table_name]),
            str(self.path),
        )

    def deliver(self, rows):
        pq.write_table(
            create_arrow_table(self.table_name, rows),
            self.inbox / f"{uuid.uuid4()}.parquet",
        )
        run_available_now(self.writer)

    def replay_last_batch(self):
        """Replay the last micro-batch, simulating a crash between its writes and its commit."""
        commits_dir = self.path / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            file.unlink()
        run_available_now(self.writer)


def seconds(column):
    return f"unix_seconds({column}) - {int(START_TIME.timestamp())}"


def test_replayed_batch_does_not_refetch_completed_chunks(spark, tmp_path):
    service = RecordingService(
        lambda request: (
            make_error_body(7)
            if request.params["n"] == "bad"
            else counting_service(request)
        ),
        tmp_path,
    )

    def build_writer(queue_df, path):
        chunks_df = queue_df.selectExpr("*", "'numbers' AS api_name", "'' AS fields")
        options = ScanOptions(continue_on_error=True)
        return download_stream(chunks_df, service, path, "value int", options)

    runner = StreamingJobRunner(spark, tmp_path, "chunks", build_writer)
    first_chunk, second_chunk = (
        {"chunk_id": n, "params": {"n": str(n)}} for n in (1, 2)
    )
    scratch_dir = dirname(scratch_path(spark, "any"))
    existing_scratch_paths = glob(spark, scratch_dir, "*")
    runner.deliver([first_chunk, first_chunk])
    runner.deliver([first_chunk, second_chunk])
    runner.replay_last_batch()
    assert sorted(request.params["n"] for request in service.take()) == ["1", "2"]
    runner.deliver([{"chunk_id": 3, "params": {"n": "bad"}}])
    store = ChunkStore(spark, str(runner.path), "value int")
    assert collect_sorted_tuples(store.read(), "chunk_id", "value") == [
        (1, 0),
        (2, 0),
        (2, 1),
    ]
    assert collect_sorted_tuples(store.failures.read(), "chunk_id", "code") == [(3, 7)]
    assert glob(spark, scratch_dir, "*") == existing_scratch_paths


def test_batches_and_reads_do_not_scan_commit_history(spark, tmp_path, monkeypatch):
    n_batches = 17
    options = ScanOptions(workers=1)
    fs_calls = []

    def spy_on(name):
        original = getattr(tables, name)

        def record_call(session, path, *args):
            fs_calls.append((name, path))
            return original(session, path, *args)

        monkeypatch.setattr(tables, name, record_call)

    def build_writer(queue_df, path):
        chunks_df = queue_df.selectExpr("*", "'numbers' AS api_name", "'' AS fields")
        return download_stream(
            chunks_df, counting_service, path, "value int", options, fan_in=3
        )

    for name in ("glob", "exists", "read_text"):
        spy_on(name)
    runner = StreamingJobRunner(spark, tmp_path, "chunks", build_writer)
    call_counts = []
    for n in range(n_batches):
        runner.deliver(
            [{"chunk_id": chunk_id, "params": {"n": "2"}} for chunk_id in (0, n)]
        )
        call_counts.append(Counter(name for name, _ in fs_calls))
        fs_calls.clear()
    # Every third batch consolidates directories. The rest make as many filesystem calls as the second.
    assert all(
        counts == call_counts[1] for n, counts in enumerate(call_counts[1:], 2) if n % 3
    )
    assert not any(counts["glob"] for counts in call_counts[1:])

    rows_df = ChunkStore(spark, str(runner.path), "value int").read()
    assert len(fs_calls) < 12 and "glob" not in dict(fs_calls)
    # The data and the manifest each span five directories, holding 9, 3, 3, 1 and 1 batches.
    assert len({dirname(file) for file in rows_df.inputFiles()}) == 2 * 5
    assert collect_sorted_tuples(rows_df, "chunk_id", "value") == [
        (n, v) for n in range(n_batches) for v in (0, 1)
    ]


@pytest.mark.parametrize("max_lateness", [None, "3 days"])
def test_each_response_is_routed_exactly_once(spark, tmp_path, max_lateness):
    bodies = [make_sized_page_body(2), make_error_body(503), make_error_body(40001)]
    successful, retryable, fatal = make_response_rows([(1, 0, body) for body in bodies])
    job = partial(responses.route_stream, max_lateness=max_lateness)
    runner = StreamingJobRunner(spark, tmp_path, "responses", job)
    runner.deliver([fatal, retryable, retryable])
    runner.deliver([successful, fatal])
    runner.replay_last_batch()
    for route, body in zip(["good", "replay", "dead_letter"], bodies):
        assert collect_sorted_tuples(
            responses.read_routed(spark, str(runner.path), route), "body"
        ) == [(body,)]


def test_chunk_status_updates_as_pages_arrive(spark, tmp_path):
    full_body = make_sized_page_body(2, has_more=True)
    last_body = make_sized_page_body(1, has_more=False)
    first_page, failed_page, retried_page, last_page = make_response_rows(
        [(1, 0, full_body), (1, 2, None), (1, 2, full_body), (1, 4, last_body)]
    )
    runner = StreamingJobRunner(
        spark, tmp_path, "responses", responses.track_completion
    )
    steps = [
        (first_page, "open"),
        (last_page, "misaligned"),
        (failed_page, "failed"),
        (retried_page, "complete"),
        (failed_page, "complete"),
    ]
    for response, expected_status in steps:
        runner.deliver([response])
        assert (
            responses.get_chunk_status_table(spark, str(runner.path))
            .read()
            .first()
            .status
            == expected_status
        )
    runner.replay_last_batch()
    assert collect_sorted_tuples(
        responses.get_chunk_status_table(spark, str(runner.path)).read()
    ) == [(1, 3, 5, 4, "complete")]


@pytest.mark.parametrize("max_lateness", [None, "3 days"])
def test_alerts_count_late_calls_and_ignore_duplicates(spark, tmp_path, max_lateness):
    limits_df = table(
        spark, "api_limits", [{"account_id": 1, "api_name": "daily", "rate_limit": 2}]
    )
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        "request_log",
        lambda log_df, path: calls.watch_quotas(log_df, limits_df, path, max_lateness),
    )
    a, b, c, next_day = make_request_log_rows(
        [{"t": 0}, {"t": 31}, {"t": 59, "code": 40203}, {"t": 90_000}]
    )
    alerts_table = calls.get_quota_alerts_table(spark, str(runner.path))
    runner.deliver([a, b, next_day])
    assert alerts_table.read().isEmpty()
    runner.deliver([a, c])
    runner.replay_last_batch()
    result_df = alerts_table.read().selectExpr(
        seconds("window_start"), "n_calls", "n_throttled"
    )
    assert collect_sorted_tuples(result_df) == [(0, 3, 1)]


def test_late_event_updates_page_cap_change_time(spark, tmp_path):
    observations = [(0, 5000), (30, 2000), (20, 2000), (25, 5000)]
    expected = [(5000, None, 0), (2000, 5000, 30), (2000, 5000, 20), (2000, 5000, 30)]
    runner = StreamingJobRunner(
        spark, tmp_path, "request_log", partial(calls.watch_caps, bucket_seconds=10)
    )
    for call, expected_state in zip(
        make_request_log_rows([{"t": t, "n_rows": cap} for t, cap in observations]),
        expected,
    ):
        runner.deliver([call])
        caps_df = calls.get_page_caps_table(spark, str(runner.path)).read()
        assert collect_sorted_tuples(
            caps_df.selectExpr("page_cap", "previous_cap", seconds("since_at"))
        ) == [expected_state]


@pytest.mark.parametrize("table_name", ["responses", "request_log"])
def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, table_name
):
    original_read = history.BucketedHistory.read
    file_counts = []

    def read_and_count_files(self, buckets):
        history_df = original_read(self, buckets)
        file_counts.append(len(history_df.inputFiles()))
        return history_df

    monkeypatch.setattr(history, "MAX_WRITES", 2)
    monkeypatch.setattr(history.BucketedHistory, "read", read_and_count_files)
    if table_name == "responses":
        job = partial(responses.track_completion, bucket_bits=2)
        input_rows = make_response_rows(
            [(n, 0, make_sized_page_body(1, has_more=False)) for n in range(9)]
        )
    else:
        job = partial(calls.watch_caps, bucket_seconds=4)
        input_rows = make_request_log_rows(
            [{"t": n, "n_rows": 1000 if n else 2000} for n in range(9)]
        )
    runner = StreamingJobRunner(spark, tmp_path, table_name, job)
    for row in input_rows:
        runner.deliver([row])
    assert file_counts == [1, 2, 1, 2, 1, 2, 1, 2, 1]
    if table_name == "responses":
        assert (
            responses.get_chunk_status_table(spark, str(runner.path)).read().count()
            == 9
        )
    else:
        caps_df = calls.get_page_caps_table(spark, str(runner.path)).read()
        assert collect_sorted_tuples(
            caps_df.selectExpr("previous_cap", seconds("since_at"))
        ) == [(2000, 1)]


def test_alerts_span_midnight_without_a_state_store(spark, tmp_path):
    limits_df = table(
        spark, "api_limits", [{"account_id": 1, "api_name": "daily", "rate_limit": 1}]
    )
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        "request_log",
        lambda log_df, path: calls.watch_quotas(log_df, limits_df, path),
    )
    a, b, c, d = make_request_log_rows([{"t": 86_400 + t} for t in (-40, -10, 10, 40)])
    runner.deliver([a, b, d])
    runner.deliver([c])
    runner.deliver([a])
    alerts_df = calls.get_quota_alerts_table(spark, str(runner.path)).read()
    result_df = alerts_df.selectExpr(seconds("window_start"), "n_calls")
    assert collect_sorted_tuples(result_df) == [(86_340, 2), (86_370, 2), (86_400, 2)]
    assert not (runner.path / "checkpoint" / "state").exists()
