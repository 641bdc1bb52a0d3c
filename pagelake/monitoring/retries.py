"""Audit the logged attempts of each data request against the retry policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from pagelake.calls import deduplicate_calls
from pagelake.functions.dates import MICROS_PER_SECOND
from pagelake.functions.replies import backoff_seconds, reply_class
from pagelake.operators.filters import head
from pagelake.operators.groups import with_running_aggs, is_hot_key, join_summary
from pagelake.protocol import RetryPolicy

_ATTEMPT_ORDER = ["attempt", "call_id"]
_CALL_COLUMNS = ["request_id", "attempt", "code", "sent_at"]
_REQUEST_AGGS = {
    "n_calls": "count(*)",
    "first_sent": "min(sent_at)",
    "last_sent": "max(sent_at)",
}


def compute_request_outcomes(
    request_log: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Classify each request's `outcome` as `ok`, `fatal`, `exhausted` or `abandoned`.

    The outcome comes from the terminal call: the one at which the policy stops, or the last call
    if the client gave up earlier. `n_surplus` counts later calls, which the policy doesn't allow.
    """
    data_calls = request_log.filter("purpose = 'data'").filter("request_id IS NOT NULL")
    is_hot = is_hot_key(data_calls, ["request_id"])
    max_attempts = policy.max_retries + 1
    regular_calls = _get_first_calls(data_calls.filter(~is_hot), max_attempts)
    skewed_calls = _get_first_calls_skewed(data_calls.filter(is_hot), max_attempts)
    return _classify_outcomes(regular_calls, policy).union(
        _classify_outcomes(skewed_calls, policy)
    )


def _get_first_calls(df: DataFrame, n: int) -> DataFrame:
    """Return each request's first `n` calls and its aggregates, using one shuffle and one sort."""
    window = Window.partitionBy("request_id")
    calls = deduplicate_calls(
        df, *_CALL_COLUMNS, along=window.orderBy(*_ATTEMPT_ORDER, "code", "sent_at")
    )
    aggs = {name: F.expr(expr).over(window) for name, expr in _REQUEST_AGGS.items()}
    return head(calls.withColumns(aggs), _ATTEMPT_ORDER, n, "place", ["request_id"])


def _get_first_calls_skewed(df: DataFrame, n: int) -> DataFrame:
    """Return the same result as `_get_first_calls` for skewed request ids.

    Uses three shuffles, none of which sends all of a request's calls to a single task.
    """
    calls = deduplicate_calls(df, *_CALL_COLUMNS)
    aggs = [F.expr(expr).alias(name) for name, expr in _REQUEST_AGGS.items()]
    first_calls = head(calls, _ATTEMPT_ORDER, n, "place", ["request_id"])
    return first_calls.join(calls.groupBy("request_id").agg(*aggs), "request_id")


def _classify_outcomes(allowed_calls: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Determine each request's outcome from the calls within the policy's attempt limit."""
    classified = allowed_calls.withColumn(
        "kind", reply_class(col("code"), policy.retryable_codes)
    )
    window = Window.partitionBy("request_id")
    first_non_retryable = F.min(when(col("kind") != "retryable", col("place"))).over(
        window
    )
    terminal_index = coalesce(first_non_retryable, F.max("place").over(window))
    terminal_calls = classified.withColumn("stop", terminal_index).filter(
        "place = stop"
    )
    return terminal_calls.selectExpr(
        "request_id",
        "n_calls",
        "code AS final_code",
        f"""CASE WHEN kind != 'retryable' THEN kind
                 WHEN place = {policy.max_retries:d} THEN 'exhausted'
                 ELSE 'abandoned' END AS outcome""",
        "n_calls - place - 1 AS n_surplus",
        "unix_micros(last_sent) - unix_micros(first_sent) AS span_us",
    )


def audit_backoff(
    request_log: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Compare each retry's delay since the previous response with the expected backoff.

    The `verdict` is `early`, `on_time` (within the jitter), `late`, or `unknown` if the previous
    call's latency wasn't logged.
    """
    data_calls = request_log.filter("purpose = 'data'")
    # Most requests have a single call, so filter those out before sorting.
    requests = data_calls.groupBy("request_id").agg(
        F.expr("min(call_id) < max(call_id) AS retried")
    )
    attempts = join_summary(
        data_calls, requests.filter("retried"), ["request_id"], "left_semi"
    )
    calls = deduplicate_calls(
        attempts, "request_id", "attempt", "sent_at", "latency_ms"
    )
    ended_us = F.expr("unix_micros(sent_at) + latency_ms * 1000L AS ended_us")
    aggs = {
        "retry_no": (F.sum, lit(1)),
        "previous": (F.max, struct(*_ATTEMPT_ORDER, ended_us)),
    }
    backoff_us = F.round(
        backoff_seconds(col("retry_no"), policy) * MICROS_PER_SECOND
    ).cast("long")
    actual_delay_us = col("pause_us")
    expected_delay_us = col("due_us")
    verdict = (
        when(actual_delay_us.isNull(), "unknown")
        .when(actual_delay_us < expected_delay_us, "early")
        .when(
            actual_delay_us
            > expected_delay_us + F.round(expected_delay_us * policy.jitter),
            "late",
        )
        .otherwise("on_time")
    )
    return (
        with_running_aggs(calls, ["request_id"], _ATTEMPT_ORDER, aggs)
        .filter("retry_no IS NOT NULL")
        .select(
            "call_id",
            "request_id",
            col("retry_no").cast("int"),
            backoff_us.alias("due_us"),
            F.expr("unix_micros(sent_at) - previous.ended_us AS pause_us"),
        )
        .withColumn("verdict", verdict)
    )
