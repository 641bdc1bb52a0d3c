"""Monitor the call log to alert on exceeded quotas and keep page caps up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from pagelake.catalog import ACCOUNT_API_KEY
from pagelake.functions.dates import SECONDS_PER_DAY, time_bucket
from pagelake.functions.replies import is_throttled
from pagelake.limits.caps import (
    OBSERVATION_SCHEMA,
    detect_cap_changes,
    extract_cap_observations,
)
from pagelake.limits.quota import with_quota
from pagelake.protocol import QUOTA_WINDOW_SECONDS
from pagelake.storage.tables import KeyedTable
from pagelake.streaming.folders import for_each_batch
from pagelake.streaming.history import BucketedHistory

_ALERT_SCHEMA = (
    "account_id bigint, api_name string, window_start timestamp, "
    "quota bigint, n_calls bigint, n_throttled bigint"
)
_CAP_SCHEMA = (
    "account_id bigint, api_name string, page_cap bigint, previous_cap bigint, since_at timestamp, "
    "witnesses array<struct<sent_at: timestamp, call_id: bigint, cap: bigint>>"
)
_CALL_SCHEMA = "call_id bigint, account_id bigint, api_name string, sent_at timestamp, code int, bucket bigint"
_SLIDE_SECONDS = QUOTA_WINDOW_SECONDS // 2
_SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def get_quota_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alerts table maintained by `watch_quotas`."""
    return KeyedTable(
        spark, f"{path}/alerts", _ALERT_SCHEMA, [*ACCOUNT_API_KEY, "window_start"]
    )


def watch_quotas(
    log: DataFrame, quotas: DataFrame, path: str, max_lateness: str | None = None
) -> DataStreamWriter:
    """Alert when an account/API pair exceeds its quota in a one-minute window sliding every 30s.

    By default, rows are counted however late they arrive: all calls are stored in daily tables, and
    each batch recomputes the days it affects. With `max_lateness`, such as "3 days", Spark's state
    store retains only that period instead, and rows older than the watermark are dropped.
    """
    calls = log.select("call_id", *ACCOUNT_API_KEY, "sent_at", "code")

    def upsert_alerts(usage: DataFrame) -> None:
        alerts = get_quota_alerts_table(usage.sparkSession, path)
        exceeded = with_quota(usage, quotas).filter("quota > 0 AND n_calls > quota")
        existing = alerts.read()
        alerts.append(exceeded.join(existing, existing.columns, "left_anti"))

    def recompute_usage(batch: DataFrame) -> None:
        history = BucketedHistory(
            batch.sparkSession, f"{path}/calls", _CALL_SCHEMA, col("bucket")
        )
        if updated_days := history.extend(_with_buckets(batch)):
            # A single shuffle co-locates both duplicate calls and calls from the same burst.
            minute = time_bucket("sent_at", QUOTA_WINDOW_SECONDS)
            stored_calls = (
                history.read(updated_days)
                .withColumn("minute", minute)
                .repartition(*ACCOUNT_API_KEY, "minute")
            )
            usage = _aggregate_quota_usage(
                stored_calls.dropDuplicates(
                    [*ACCOUNT_API_KEY, "minute", "call_id", "sent_at"]
                )
            )
            upsert_alerts(
                usage.filter(
                    time_bucket("window_start", SECONDS_PER_DAY).isin(updated_days)
                )
            )

    if max_lateness is None:
        return for_each_batch(calls, path, recompute_usage)
    recent = calls.withWatermark("sent_at", max_lateness).dropDuplicates(
        ["call_id", "sent_at"]
    )
    return for_each_batch(
        _aggregate_quota_usage(recent), path, upsert_alerts
    ).outputMode("update")


def _with_buckets(calls: DataFrame) -> DataFrame:
    """Assign each call to the `bucket` of every day on which one of its two windows starts."""
    shifted_time = col("sent_at") - expr(f"INTERVAL {_SLIDE_SECONDS} SECONDS")
    days = array(
        *[time_bucket(time_col, SECONDS_PER_DAY) for time_col in ("earlier", "sent_at")]
    )
    valid_calls = calls.dropna(subset="sent_at").withColumn("earlier", shifted_time)
    return valid_calls.withColumn("bucket", explode(array_distinct(days)))


def _aggregate_quota_usage(calls: DataFrame) -> DataFrame:
    duration = f"{QUOTA_WINDOW_SECONDS} seconds"
    slide = f"{_SLIDE_SECONDS} seconds"
    return (
        calls.groupBy(*ACCOUNT_API_KEY, window("sent_at", duration, slide))
        .agg(
            count("*").alias("n_calls"),
            count_if(is_throttled(col("code"))).alias("n_throttled"),
        )
        .withColumn("window_start", col("window.start"))
    )


def get_page_caps_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the page caps table maintained by `watch_caps`."""
    return KeyedTable(spark, f"{path}/caps", _CAP_SCHEMA, ACCOUNT_API_KEY)


def watch_caps(
    log: DataFrame, path: str, bucket_seconds: int = _SECONDS_PER_WEEK
) -> DataStreamWriter:
    """Track each account/API pair's current page cap, previous cap and time of change.

    Only truncated responses are used. A late one can shift the time of a change, so all are stored
    in time buckets. A batch reads history only from its own oldest bucket onward; the `witnesses`
    stored with each pair's cap summarize all earlier observations.
    """

    def update_caps(batch: DataFrame) -> None:
        spark = batch.sparkSession
        bucket = time_bucket("sent_at", bucket_seconds)
        history = BucketedHistory(
            spark, f"{path}/observations", OBSERVATION_SCHEMA, bucket
        )
        if updated_buckets := history.extend(batch):
            recent = history.read(
                b for b in history.buckets() if b >= updated_buckets[0]
            )
            caps = get_page_caps_table(spark, path)
            existing = caps.read().join(
                recent.select(ACCOUNT_API_KEY).distinct(), ACCOUNT_API_KEY, "left_semi"
            )
            prior_observations = existing.select(*ACCOUNT_API_KEY, inline("witnesses"))
            caps.append(detect_cap_changes(recent.unionByName(prior_observations)))

    return for_each_batch(
        extract_cap_observations(log).filter("cap > 0"), path, update_caps
    )
