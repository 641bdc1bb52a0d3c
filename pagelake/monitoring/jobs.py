"""Jobs that report on the API traffic of past pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.catalog import BAR_KEY, load
from pagelake.monitoring import retries, traffic
from pagelake.protocol import RetryPolicy


def retry_outcomes(
    spark: SparkSession, data_dir: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Report each data request's final outcome and the number of calls beyond the retry policy."""
    return retries.compute_request_outcomes(
        load(spark, data_dir, "request_log"), policy
    )


def backoff_audit(
    spark: SparkSession, data_dir: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Check that each logged retry waited for the required exponential backoff delay."""
    return retries.audit_backoff(load(spark, data_dir, "request_log"), policy)


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily endpoint health: calls by outcome, rows returned and peak calls per minute."""
    return traffic.compute_daily_health(load(spark, data_dir, "request_log"))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's median and tail latency, to choose request timeouts."""
    return traffic.estimate_latency_percentiles(load(spark, data_dir, "request_log"))


def latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each endpoint's per-call and per-row latency, to tune page sizes against the timeout."""
    return traffic.fit_latency(load(spark, data_dir, "request_log"))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's requests, rows and throughput, to compare serial and concurrent pulls."""
    tables = [
        load(spark, data_dir, name) for name in ("pull_runs", "chunks", "responses")
    ]
    return traffic.compute_throughput(*tables)


def distinct_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct bars received per day, to measure the quota spent on duplicates."""
    responses = load(spark, data_dir, "responses").filter("api_name = 'daily'")
    return traffic.estimate_daily_distinct_keys(responses, BAR_KEY)
