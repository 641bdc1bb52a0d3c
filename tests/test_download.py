"""Tests for resume, overwrite and failure recovery in named outputs and the chunk store."""

import pyarrow.parquet as pq
import pytest

from pagelake import ChunkStore, ScanOptions
from pagelake.plans.chunks import create_chunks
from pagelake.storage.tables import KeyedTable
from tests.support import (
    NO_DELAY_RETRY,
    RecordingService,
    counting_service,
    make_page_body,
    collect_sorted_tuples,
)

VALUE_SCHEMA = "value long"
OPTIONS = ScanOptions(page_size=2, retry=NO_DELAY_RETRY, workers=1)


def make_static_service(*values):
    return lambda _: make_page_body(["value"], [[value] for value in values], False)


def collect_statuses(report_df):
    return [(row.status, row.n_rows) for row in report_df.collect()]


def fail_before_last_commit(monkeypatch):
    original_merge = KeyedTable.merge

    def failing_merge(table, changes, delete_if=None):
        if changes.filter("n_rows IS NULL").isEmpty():
            raise InterruptedError
        return original_merge(table, changes, delete_if)

    monkeypatch.setattr(KeyedTable, "merge", failing_merge)


def test_store_reads_only_committed_rows_and_skips_completed_chunks(
    spark, tmp_path, monkeypatch
):
    service = RecordingService(counting_service, tmp_path)
    store = ChunkStore(spark, str(tmp_path / "store"), VALUE_SCHEMA)
    chunks_df = create_chunks(spark, "numbers", [{"n": 2}, {"n": 0}])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_last_commit(patch)
        store.download(chunks_df, service)
    assert store.read().isEmpty()

    store.download(chunks_df, service)
    service.take()
    store.download(chunks_df, service)
    store.download(chunks_df.filter("false"), service)
    assert service.take() == []
    assert collect_sorted_tuples(store.read()) == [(0, 0, 0), (0, 1, 1)]
    store.compact()
    assert collect_sorted_tuples(store.read()) == [(0, 0, 0), (0, 1, 1)]
    assert collect_sorted_tuples(store.manifest.read(), "chunk_id", "n_rows") == [
        (0, 2),
        (1, 0),
    ]
