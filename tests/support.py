"""Test helpers: table builders, fake services, and assertions against cross-check SQL."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pagelake.catalog import TABLE_SCHEMAS, to_struct_type
from pagelake.crosscheck import load_job_sql
from pagelake.protocol import Request, RetryPolicy, Service
from pagelake.sources.pacing import Clock

START_TIME = datetime(2021, 5, 3, tzinfo=UTC)
NO_DELAY_RETRY = RetryPolicy(delay=0)
# Disable AQE and auto-broadcast so small test tables are planned as if too large to broadcast.
NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class FastForwardClock(Clock):
    """Clock that advances its time instead of sleeping, to keep tests fast."""

    def __init__(self) -> None:
        self._skipped = 0

    def now(self) -> int:
        return super().now() + self._skipped

    def wait(self, micros: int) -> None:
        self._skipped += micros


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(to_struct_type(TABLE_SCHEMAS[name]))
    )


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a catalog table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given catalog tables as Parquet files and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def collect_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Execute the query and return the given Spark metric for each shuffle. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def make_page_body(fields: list[str], items: list[list], has_more=None) -> str:
    pagination = {} if has_more is None else {"has_more": has_more}
    return json.dumps(
        {"code": 0, "msg": "", "data": {"fields": fields, "items": items, **pagination}}
    )


def make_sized_page_body(n_items: int, has_more=None) -> str:
    return make_page_body(["value"], [[value] for value in range(n_items)], has_more)


def make_error_body(code: int, msg: str = "made-up failure") -> str:
    return json.dumps({"code": code, "msg": msg})


def make_response_rows(
    pages: list[tuple], first_id: int = 0, **overrides
) -> list[dict]:
    """Build response rows from (chunk_id, page_offset, body) tuples, timestamped in input order."""
    return [
        {
            "response_id": response_id,
            "chunk_id": chunk_id,
            "api_name": "daily",
            "page_offset": offset,
            "attempt": 0,
            "received_at": timestamp_at(response_id),
            "body": body,
            **overrides,
        }
        for response_id, (chunk_id, offset, body) in enumerate(pages, first_id)
    ]


def responses(spark, pages: list[tuple], **overrides) -> DataFrame:
    return table(spark, "responses", make_response_rows(pages, **overrides))


def make_run_rows(*runs: dict) -> list[dict]:
    """Build run rows with IDs from 0. By default, each run paginates daily bars for one account."""
    flags = {"auto_paging": True, "detect_limit": True, "skip_existing": True}
    flags |= {"concurrent": False, "continue_on_error": False}
    request_defaults = {
        "account_id": 1,
        "api_name": "daily",
        "fields": "",
        "base_params": {},
    }
    defaults = {**flags, **request_defaults, "output_dir": "out", "file_format": "csv"}
    return [
        {"run_id": n, "started_at": timestamp_at(n), **defaults, **run}
        for n, run in enumerate(runs)
    ]


def make_chunk_rows(*chunks: tuple[int, dict]) -> list[dict]:
    """Build chunk rows from (run_id, params) tuples, assigning IDs and indices in input order."""
    return [
        {
            "chunk_id": n,
            "chunk_index": n,
            "run_id": run_id,
            "params": params,
            "queued_at": timestamp_at(n),
        }
        for n, (run_id, params) in enumerate(chunks)
    ]


def make_request_log_rows(calls: list[dict], first_id: int = 0) -> list[dict]:
    """Build request log rows for one account and endpoint. A call's `t` is seconds since `START_TIME`."""
    defaults = {
        "account_id": 1,
        "api_name": "daily",
        "purpose": "data",
        "attempt": 0,
        "code": 0,
    }
    return [
        {
            "call_id": call_id,
            "request_id": call_id,
            "sent_at": timestamp_at(call["t"]),
            **defaults,
            **call,
        }
        for call_id, call in enumerate(calls, first_id)
    ]


def counting_service(request: Request) -> str:
    """Return a page of the integers below request parameter `n`, in a `value` field.

    The `cap` parameter limits the page size, and `quiet` omits `has_more` from the response.
    """
    params = request.params
    n = int(params.get("n", 6))
    offset = int(params.get("offset", 0))
    end = min(n, offset + min(int(params.get("limit", n)), int(params.get("cap", n))))
    has_more = None if "quiet" in params else end < n
    return make_page_body(
        ["value"], [[value] for value in range(offset, end)], has_more
    )


def make_table_service(max_page_size: int = 10**9, **endpoints: list[dict]) -> Service:
    """Create a fake service that serves rows filtered by string fields, `start_date` and `end_date`."""

    def matches_filter(row: dict, name: str, value: str) -> bool:
        if name in ("start_date", "end_date") and "trade_date" in row:
            trade_date = row["trade_date"]
            return trade_date is not None and (
                trade_date >= value if name == "start_date" else trade_date <= value
            )
        return name not in row or row[name] in value.split(",")

    def handle_request(request: Request) -> str:
        if request.api_name not in endpoints:
            return make_error_body(40101, "no such endpoint")
        rows, params = endpoints[request.api_name], request.params
        available_fields = [name for name in rows[0] if name != "row_id"]
        fields = [
            name for name in request.fields.split(",") if name in available_fields
        ] or available_fields
        filters = [param for param in params.items() if param[1]]
        rows = [
            row
            for row in rows
            if all(matches_filter(row, *condition) for condition in filters)
        ]
        offset = int(params.get("offset", 0))
        end = offset + min(int(params.get("limit", max_page_size)), max_page_size)
        items = [[row[name] for name in fields] for row in rows[offset:end]]
        return make_page_body(fields, items, end < len(rows))

    return handle_request


class RecordingService:
    """Service wrapper that records requests to files, so calls from any process are captured."""

    def __init__(self, service: Service, base_dir: Path):
        self.service = service
        self.folder = base_dir / f"requests-{uuid.uuid4().hex}"
        self.folder.mkdir()
        self._taken: set[Path] = set()

    def __call__(self, request: Request) -> str:
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(asdict(request)))
        return self.service(request)

    def take(self) -> list[Request]:
        """Return the requests recorded since the last call to this method, in no particular order."""
        new_files = set(self.folder.iterdir()) - self._taken
        self._taken |= new_files
        return [Request(**json.loads(file.read_text())) for file in new_files]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return pa.table(connection.sql(sql))


def assert_matches_sql(spark, job, data_dir: str) -> None:
    """Assert that the job and its cross-check SQL return the same schema and multiset of rows."""
    assert_same_rows(
        job(spark, data_dir).toArrow(), run_sql(load_job_sql(job), data_dir)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    tz_naive_types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in actual.schema.types
    ]
    assert (actual.schema.names, tz_naive_types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_counts, expected_counts = (
        Counter(zip(*arrow_table.to_pydict().values()))
        for arrow_table in (actual.cast(expected.schema), expected)
    )
    assert (
        list(expected_counts - actual_counts)[:5],
        list(actual_counts - expected_counts)[:5],
    ) == ([], [])
