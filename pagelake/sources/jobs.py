"""Jobs that fetch market data from a `service`, building their requests from the input tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from pagelake.catalog import (
    BAR_FIELDS,
    BAR_SCHEMA,
    BAR_CLOSE_SCHEMA,
    INDEX_WEIGHT_SCHEMA,
    ACCOUNT_API_KEY,
    load,
)
from pagelake.client import PREFETCH_SIZE, Client
from pagelake.functions.dates import parse_date
from pagelake.functions.params import is_valid_filter_key
from pagelake.functions.replies import is_throttled
from pagelake.limits.quota import audit_calls, over_quota, with_quota
from pagelake.limits.store import load_api_limits, open_store, resolve_paging
from pagelake.operators.groups import join_summary
from pagelake.plans.chunks import (
    to_chunks,
    filter_listed_stocks,
    create_chunks,
    format_field_list,
    load_queued_chunks,
    stringify_params,
    join_runs,
)
from pagelake.protocol import Service
from pagelake.sources.market import (
    pull_history,
    pull_listed_codes,
    load_queued_bar_chunks,
)
from pagelake.sources.options import DEFAULT_WORKERS, ScanOptions
from pagelake.sources.probe import quota_probes, with_page_sizes, with_quotas
from pagelake.sources.repair import fetch_missing_pages, compute_repair_outcomes
from pagelake.sources.scan import scan
from pagelake.sources.sync import sync_bars, synced_bars
from pagelake.storage.paths import scratch_path, stage
from pagelake.storage.tables import save_as_table

YEAR_2020 = ("20200101", "20201231")
FIRST_QUARTER_2021 = ("20210101", "20210331")
SYNC_DATES = ("20201231", "20210331", "20210430")

# Non-concurrent runs use an unverified page size from the limits store or the user, so they
# must also keep paging after a partial page.
_PAGING_MODE_SQL = """
    CASE WHEN NOT auto_paging THEN 'single' WHEN concurrent THEN 'parallel' ELSE 'adaptive' END
"""


def scan_until_exhausted(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    page_size: int = 100,
    paging: str = "serial",
) -> DataFrame:
    """Paginate through each index's members on a service that doesn't return `has_more`.

    Paging stops at an index's first partial page. Indexes are fetched in parallel. `strided`
    paging also splits a very large index across workers, at the cost of one extra request each.
    """
    indexes = stringify_params(load(spark, data_dir, "index_weight"), "index_code")
    chunks = to_chunks(
        indexes, "index_code", "index_weight", {"index_code": col("index_code")}
    )
    options = ScanOptions.for_service(service, paging=paging, page_size=page_size)
    result = scan(chunks, service, options)
    return result.rows(INDEX_WEIGHT_SCHEMA, ["page_offset"]).select(
        "index_code", "position", "page_offset", "con_code", "trade_date", "weight"
    )


def scan_parallel_pages(
    spark: SparkSession, data_dir: str, service: Service, workers: int = DEFAULT_WORKERS
) -> DataFrame:
    """Fetch all bars concurrently, without losing rows if the page cap is below the page size."""
    options = ScanOptions(paging="parallel", workers=workers)
    page_index = expr(f"page_offset DIV {options.page_size} AS page_index")
    result = scan(create_chunks(spark, "daily"), service, options)
    return result.rows(BAR_SCHEMA, [page_index]).drop("chunk_id")


def scan_unpaged(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Send one request per stock, and return its bars with the `has_more` truncation flag."""
    codes = stringify_params(load(spark, data_dir, "stock_basic"), "ts_code")
    params = {"ts_code": col("ts_code")}
    chunks = to_chunks(
        codes, "ts_code", "daily", params, format_field_list(BAR_CLOSE_SCHEMA)
    )
    result = scan(chunks, service, ScanOptions.for_service(service, paging="single"))
    return result.rows(BAR_CLOSE_SCHEMA, ["has_more"]).select(
        "ts_code", "position", "trade_date", "close", "vol", "has_more"
    )


def offset_limit(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    offset: int = 123,
    limit: int = 240_000,
    paging: str = "parallel",
) -> DataFrame:
    """Paginate through `limit` bars starting at `offset`, requesting no rows outside that range."""
    request = create_chunks(spark, "daily", [{"offset": offset, "limit": limit}])
    result = scan(request, service, ScanOptions.for_service(service, paging=paging))
    return result.rows(BAR_SCHEMA, ["page_offset"]).select(
        (col("position") + offset).alias("position"), "page_offset", *BAR_FIELDS
    )


def scan_with_detected_cap(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    output_dir: str | None = None,
    account_id: int = 0,
    paging: str = "serial",
) -> DataFrame:
    """Fetch each market endpoint in full, probing its page cap unless cached in `output_dir`.

    `n_requests` excludes the probe. `strided` paging splits a large endpoint across all workers,
    and each may send one request past the end of the data.
    """
    requests = [
        create_chunks(spark, name) for name in ("stock_basic", "daily", "index_weight")
    ]
    chunks = reduce(DataFrame.union, requests).withColumns(
        {"chunk_id": col("api_name"), "account_id": lit(account_id).cast("long")}
    )
    store = open_store(spark, output_dir or scratch_path(spark, "limits"))
    options = ScanOptions.for_service(service, paging=paging)
    result = scan(with_page_sizes(chunks, service, store, options), service, options)
    return result.outcomes().selectExpr(
        "api_name", "page_size AS page_cap", "n_requests", "n_rows"
    )


def scan_chunks(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Fetch every queued bar chunk, and return the rows tagged with their source chunk."""
    result = scan(
        load_queued_bar_chunks(spark, data_dir),
        service,
        ScanOptions.for_service(service),
    )
    return result.rows(BAR_SCHEMA, ["run_id", "chunk_index"])


def scan_runs_as_configured(
    spark: SparkSession, data_dir: str, service: Service, output_dir: str | None = None
) -> DataFrame:
    """Fetch every queued bar chunk using its run's fields, paging mode, page size and quota.

    A page size that is neither configured nor stored is probed once per account and cached in
    `output_dir`. If rows remain because the run reached `max_pages` or has paging disabled, the
    chunk is marked `truncated` and has a `resume_offset`.
    """
    api_limits = load_api_limits(spark, data_dir)
    runs = resolve_paging(
        load(spark, data_dir, "pull_runs").filter("api_name = 'daily'"), api_limits
    )
    configured_runs = with_quota(runs, api_limits).withColumns(
        {
            "paging": expr(_PAGING_MODE_SQL),
            "page_size": expr("IF(auto_paging, page_size, 0)"),
        }
    )
    store = open_store(spark, output_dir or scratch_path(spark, "limits"))
    options = ScanOptions.for_service(service)
    sized_runs = with_page_sizes(
        stage(configured_runs, "runs"), service, store, options
    )
    chunks = stage(join_runs(load(spark, data_dir, "chunks"), sized_runs), "chunks")
    config_cols = ["chunk_id", "run_id", "paging", "size_source", "page_size", "quota"]
    outcomes = scan(chunks, service, options).outcomes()
    return outcomes.select(*config_cols, "n_rows", "truncated", "resume_offset")


def scan_with_inferred_schema(
    spark: SparkSession, data_dir: str, service: Service, api_name: str = "daily"
) -> DataFrame:
    """Fetch an endpoint by name, probing its page cap and inferring its schema."""
    client = Client(
        spark, service, ScanOptions.for_service(service), detect_quota=False
    )
    return client.get(api_name, paging="parallel")


def pull_queue(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    output_dir: str | None = None,
    paced: bool = True,
) -> DataFrame:
    """Fetch every queued chunk from a provider, persist the responses, and report each outcome.

    Each chunk uses its run's endpoint and fields. Failed chunks are reported without stopping
    the rest. Requests are rate limited to their account's stored quota; set `paced=False` for a
    provider without quotas.
    """
    chunks = _load_queued_requests(spark, data_dir)
    if paced:
        chunks = stage(with_quota(chunks, load_api_limits(spark, data_dir)), "chunks")
    options = ScanOptions.for_service(service, continue_on_error=True)
    result = scan(chunks, service, options, output_dir)
    return result.outcomes().select(
        "chunk_id", "run_id", "api_name", "status", "n_requests", "n_rows", "error_code"
    )


def scan_under_shared_quota(
    spark: SparkSession, data_dir: str, service: Service
) -> DataFrame:
    """Fetch every queued bar chunk within its account's quota, and audit the requests sent.

    Returns one row per account with its `quota`, `n_requests`, `n_rows` and `n_over_quota`, the
    number of requests that were throttled or whose timestamps show they exceeded the quota.
    """
    chunks = with_quota(
        load_queued_bar_chunks(spark, data_dir), load_api_limits(spark, data_dir)
    )
    options = ScanOptions.for_service(service)
    responses = scan(chunks, service, options).responses
    calls = responses.select(
        "response_id", *ACCOUNT_API_KEY, "quota", "sent_at", "code", "n_rows"
    )
    return (
        audit_calls(calls, options.window_seconds)
        .groupBy(*ACCOUNT_API_KEY, "quota")
        .agg(
            count("*").alias("n_requests"),
            F.sum("n_rows").alias("n_rows"),
            count_if(over_quota() | is_throttled(col("code"))).alias("n_over_quota"),
        )
    )


def probe_quota_live(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    output_dir: str | None = None,
    probe_calls: int | None = None,
) -> DataFrame:
    """Probe the quota of each account and endpoint in use, and fetch its queued chunks within it.

    Returns one row per account and endpoint with the probe result and the scan's `n_rows`,
    `n_throttled`, `n_requests` and `n_windows` (quota windows elapsed since the probe started).
    Writes two tables to `output_dir`: `limits`, which lets later runs skip the probes, and
    `pages`, which holds the fetched pages.
    """
    base_dir = output_dir or scratch_path(spark, "probed")
    store = open_store(spark, f"{base_dir}/limits")
    options = ScanOptions.for_service(service, probe_calls=probe_calls)
    quota_keys = load(spark, data_dir, "pull_runs").select(ACCOUNT_API_KEY).distinct()
    quotas = with_quotas(quota_keys, service, store, options)
    probes = stage(
        quotas.join(quota_probes(store).read(), ACCOUNT_API_KEY, "left"), "pairs"
    )

    allowed = probes.filter("status IS DISTINCT FROM 'refused'").select(
        *ACCOUNT_API_KEY, "quota"
    )
    result = scan(
        _load_queued_requests(spark, data_dir).join(allowed, ACCOUNT_API_KEY),
        service,
        options,
    )
    pages = save_as_table(result.pages, f"{base_dir}/pages")
    row_counts = pages.groupBy(ACCOUNT_API_KEY).agg(F.sum("n_rows").alias("n_rows"))
    call_stats = result.responses.groupBy(ACCOUNT_API_KEY).agg(
        count("*").alias("n_requests"),
        count_if(is_throttled(col("code"))).alias("n_throttled"),
        F.max("sent_at").alias("last_call"),
    )
    elapsed_micros = "unix_micros(last_call) - unix_micros(probed_at)"
    return (
        probes.join(row_counts, ACCOUNT_API_KEY, "left")
        .join(call_stats, ACCOUNT_API_KEY, "left")
        .selectExpr(
            *ACCOUNT_API_KEY,
            "status",
            "rate_limit",
            "n_probe_calls",
            "IF(status = 'refused', NULL, nvl(n_rows, 0)) AS n_rows",
            "nvl(n_throttled, 0) AS n_throttled",
            "nvl(n_requests, 0) AS n_requests",
            f"nvl(({elapsed_micros}) DIV {options.window_micros}, 0) AS n_windows",
        )
    )


def repair_failed_chunks(
    spark: SparkSession, data_dir: str, service: Service, output_dir: str | None = None
) -> DataFrame:
    """Backfill the missing pages of failed bar chunks, and report which chunks are now complete.

    New responses are saved as a table at `output_dir`, with the same schema as `responses`.
    """
    chunks = with_quota(
        load_queued_chunks(spark, data_dir, "daily"), load_api_limits(spark, data_dir)
    )
    responses = load(spark, data_dir, "responses").filter("api_name = 'daily'")
    fetched = fetch_missing_pages(
        chunks, responses, service, ScanOptions.for_service(service)
    )
    new_responses = save_as_table(
        fetched, output_dir or scratch_path(spark, "replayed")
    )
    return compute_repair_outcomes(
        load_queued_chunks(spark, data_dir, "daily"), responses, new_responses
    )


def sync_new_bars(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    output_dir: str | None = None,
    end_dates: Sequence[str] = SYNC_DATES,
) -> DataFrame:
    """Incrementally sync the bars at `output_dir` up to each end date, fetching only new days."""
    table = synced_bars(spark, output_dir or scratch_path(spark, "bars"))
    for sync_index, end_date in enumerate(end_dates):
        sync_bars(
            table, service, end_date, sync_index, ScanOptions.for_service(service)
        )
    return table.read()


def iterate_chunks_lazily(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    last_day: date = date(2021, 4, 30),
    read_ahead: int = PREFETCH_SIZE,
) -> DataFrame:
    """Lazily fetch bars by month, newest first, stopping after two consecutive empty months.

    Returns one row per month with its `n_rows`, `n_codes` and `n_taken`, the number of months
    consumed from the generator at that point.
    """
    month_starts: list[date] = []

    def iter_months() -> Iterator[dict[str, str]]:
        while True:
            month_end = (
                month_starts[-1] - timedelta(days=1) if month_starts else last_day
            )
            month_starts.append(month_end.replace(day=1))
            yield {
                "start_date": f"{month_starts[-1]:%Y%m%d}",
                "end_date": f"{month_end:%Y%m%d}",
            }

    options = ScanOptions.for_service(service)
    client = Client(spark, service, options, detect_cap=False, detect_quota=False)
    fields = format_field_list(BAR_CLOSE_SCHEMA)
    chunks = client.iterate(
        "daily",
        iter_months(),
        fields,
        schema=BAR_CLOSE_SCHEMA,
        read_ahead=read_ahead,
        ordered=False,
    )
    stats, code_dfs, n_empty = [], [], 0
    for index, (params, chunk_df, n_rows) in enumerate(chunks):
        stats.append(
            (index, params["start_date"], params["end_date"], n_rows, len(month_starts))
        )
        code_dfs.append(chunk_df.select(lit(index).alias("chunk_index"), "ts_code"))
        n_empty = 0 if n_rows else n_empty + 1
        if n_empty == 2:
            break

    schema = (
        "chunk_index int, start_date string, end_date string, n_rows long, n_taken int"
    )
    n_codes = count_distinct("ts_code").alias("n_codes")
    code_counts = reduce(DataFrame.union, code_dfs).groupBy("chunk_index").agg(n_codes)
    report = spark.createDataFrame(stats, schema).join(
        code_counts, "chunk_index", "left"
    )
    return report.selectExpr(
        "* EXCEPT (n_codes, n_taken)", "nvl(n_codes, 0) AS n_codes", "n_taken"
    )


def fetch_for_keys(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    period: tuple[str, str] = YEAR_2020,
) -> DataFrame:
    """Fetch the listed stocks from one endpoint, then their bars for `period` from another."""
    result = pull_history(
        pull_listed_codes(spark, service), "ts_code", "ts_code", service, period
    )
    return result.rows(BAR_SCHEMA).select("ts_code", "position", *BAR_FIELDS[1:])


def batched_history_counts(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    output_dir: str | None = None,
    period: tuple[str, str] = FIRST_QUARTER_2021,
    batch_size: int = 3,
) -> DataFrame:
    """Fetch the listed codes, fetch their bars for `period` in batches, and count bars per code.

    Each batch's codes, request count and row count are saved to the `batches` table in `output_dir`.
    """
    batches = stage(
        filter_listed_stocks(pull_listed_codes(spark, service), "ts_code", batch_size),
        "batches",
    )
    result = pull_history(batches, "batch_index", "keys", service, period)
    report = result.outcomes().select("batch_index", "keys", "n_requests", "n_rows")
    save_as_table(report, f"{output_dir or scratch_path(spark, 'history')}/batches")
    return (
        result.rows("ts_code string", ["batch_index"])
        .groupBy("ts_code", "batch_index")
        .count()
    )


def index_member_history(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    output_dir: str | None = None,
    period: tuple[str, str] = YEAR_2020,
) -> DataFrame:
    """Summarise the bars in `period` for each index's latest members.

    Stocks are deduplicated across indexes, so each is fetched once. The fetched rows are saved to
    the `bars` table in `output_dir`.
    """
    result = scan(
        create_chunks(spark, "index_weight"), service, ScanOptions.for_service(service)
    )
    members = stage(_get_latest_members(result.rows(INDEX_WEIGHT_SCHEMA)), "members")
    codes = members.select("con_code").distinct()
    bars = save_as_table(
        pull_history(codes, "con_code", "con_code", service, period).rows(
            BAR_SCHEMA, []
        ),
        f"{output_dir or scratch_path(spark, 'members')}/bars",
    )
    bar_stats = bars.groupBy(col("ts_code").alias("con_code")).agg(
        count("*").alias("n_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return join_summary(members, bar_stats, ["con_code"], "left").selectExpr(
        "index_code",
        "con_code",
        "as_of",
        "nvl(n_bars, 0) AS n_bars",
        "first_date",
        "last_date",
    )


def _get_latest_members(weights: DataFrame) -> DataFrame:
    snapshots = weights.filter(parse_date(col("trade_date")).isNotNull()).selectExpr(
        "index_code", "con_code", "trade_date AS as_of"
    )
    latest_dates = snapshots.groupBy("index_code").agg(F.max("as_of").alias("as_of"))
    members = snapshots.filter(is_valid_filter_key(col("con_code"))).distinct()
    return join_summary(members, latest_dates, ["index_code", "as_of"])


def _load_queued_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request columns of every queued chunk, without its run's options."""
    return load_queued_chunks(spark, data_dir).select(
        "chunk_id", "run_id", *ACCOUNT_API_KEY, "fields", "params"
    )
