"""Endpoint volume, latency, throughput and duplication metrics, built on mergeable aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    percentile_approx,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from pagelake.calls import deduplicate_calls
from pagelake.catalog import ACCOUNT_API_KEY
from pagelake.functions.dates import MICROS_PER_SECOND, time_bucket, to_utc_date
from pagelake.functions.replies import is_throttled, reply_class
from pagelake.landing.items import to_rows
from pagelake.landing.pages import (
    ARRIVAL_ORDER,
    PAGE_KEY,
    get_successful_responses,
    get_response_metadata,
)
from pagelake.protocol import DEFAULT_PAGE_SIZE

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2**14 buckets, for a standard error under 1 percent.
_SKETCH_BITS = 14


def compute_daily_health(request_log: DataFrame) -> DataFrame:
    """Count calls by outcome, accounts and rows per endpoint and UTC day.

    `peak_minute_calls` is the highest per-minute call count of any single account.
    """
    code = col("code")
    outcome = when(is_throttled(code), "throttled").otherwise(reply_class(code))
    outcomes = dict(
        n_ok="ok", n_throttled="throttled", n_transient="retryable", n_fatal="fatal"
    )
    per_minute = (
        deduplicate_calls(request_log, *ACCOUNT_API_KEY, "sent_at", "code", "n_rows")
        .groupBy(
            *ACCOUNT_API_KEY,
            to_utc_date("sent_at").alias("call_date"),
            time_bucket("sent_at", 60),
        )
        .agg(
            count("*").alias("n_calls"),
            *[
                count_if(outcome == value).alias(name)
                for name, value in outcomes.items()
            ],
            expr("sum(IF(code = 0, nvl(n_rows, 0), 0)) AS n_rows"),
        )
    )
    return per_minute.groupBy("api_name", "call_date").agg(
        *[F.sum(name).alias(name) for name in ("n_calls", *outcomes)],
        count_distinct("account_id").alias("n_accounts"),
        F.sum("n_rows").alias("n_rows"),
        F.max("n_calls").alias("peak_minute_calls"),
    )


def estimate_latency_percentiles(
    request_log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return approximate percentile and exact maximum latency of successful calls per endpoint."""
    timed_calls = request_log.filter("code = 0 AND latency_ms IS NOT NULL")
    fractions = [p / 100 for p in percentiles]
    estimates = percentile_approx("latency_ms", fractions, _QUANTILE_ACCURACY)
    return (
        deduplicate_calls(timed_calls, "api_name", "latency_ms")
        .groupBy("api_name")
        .agg(
            count("*").alias("n_calls"),
            *[estimates[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)],
            F.max("latency_ms").alias("max_ms"),
        )
    )


def fit_latency(
    request_log: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Fit `latency_ms = base_ms + ms_per_row * n_rows` per endpoint by least squares.

    `full_page_ms` is the predicted latency for a page of `page_size` rows.
    """
    timed_calls = request_log.filter(
        "code = 0 AND n_rows IS NOT NULL AND latency_ms IS NOT NULL"
    )
    moments = [
        "count(*) AS n_calls",
        "avg(n_rows) AS mean_rows",
        "avg(latency_ms) AS mean_ms",
        "var_pop(latency_ms) AS variance",
        "covar_pop(n_rows, latency_ms) AS covariance",
        "IF(min(n_rows) < max(n_rows), regr_slope(latency_ms, n_rows), 0) AS ms_per_row",
    ]
    return (
        deduplicate_calls(timed_calls, "api_name", "n_rows", "latency_ms")
        .groupBy("api_name")
        .agg(*map(expr, moments))
        .selectExpr(
            "api_name",
            "n_calls",
            "mean_ms - ms_per_row * mean_rows AS base_ms",
            "ms_per_row",
            "sqrt(greatest(variance - ms_per_row * covariance, 0)) AS rmse_ms",
            f"mean_ms + ms_per_row * ({page_size:d} - mean_rows) AS full_page_ms",
        )
    )


def compute_throughput(
    runs: DataFrame, chunks: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return response, failure and row counts and rows per second for each run.

    Elapsed time is measured from the start of the run to its last response.
    """
    last_received_at = F.max("received_at").alias("received_at")
    per_page = (
        get_response_metadata(responses)
        .select(*PAGE_KEY, *ARRIVAL_ORDER, "n_rows")
        .distinct()
        .groupBy(PAGE_KEY)
        .agg(
            count("*").alias("n_responses"),
            expr("count_if(n_rows IS NULL) AS n_failed"),
            coalesce(max_by("n_rows", struct(*ARRIVAL_ORDER)), lit(0)).alias("n_rows"),
            last_received_at,
        )
    )
    count_cols = ["n_responses", "n_failed", "n_rows"]
    aggs = [*[F.sum(name).alias(name) for name in count_cols], last_received_at]
    per_chunk = per_page.groupBy("chunk_id").agg(*aggs)
    per_run = per_chunk.join(chunks, "chunk_id").groupBy("run_id").agg(*aggs)
    elapsed = (
        unix_micros("received_at") - unix_micros("started_at")
    ) / MICROS_PER_SECOND
    return (
        runs.join(per_run, "run_id")
        .select(
            "run_id", "api_name", "concurrent", *count_cols, elapsed.alias("elapsed_s")
        )
        .withColumn("rows_per_s", expr("IF(elapsed_s > 0, n_rows / elapsed_s, 0)"))
    )


def estimate_daily_distinct_keys(
    responses: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Count the items received per UTC day and estimate daily and cumulative distinct keys."""
    received_date = to_utc_date("received_at").alias("received_date")
    schema = ", ".join(f"`{name}` string" for name in key_cols)
    sketches = (
        to_rows(get_successful_responses(responses), schema, [received_date])
        .dropna(subset=list(key_cols))
        .groupBy("received_date")
        .agg(
            count("*").alias("n_items"),
            hll_sketch_agg(xxhash64(*key_cols), _SKETCH_BITS).alias("sketch"),
        )
    )
    # A single-partition window is safe here because there is only one row per day.
    running_window = Window.partitionBy(lit(0)).orderBy("received_date")
    return sketches.select(
        "received_date",
        "n_items",
        hll_sketch_estimate("sketch").alias("n_keys"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "n_keys_to_date"
        ),
    )
