"""Infer page caps from logged requests. A cap of 0 means unlimited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    max_by,
    row_number,
    struct,
    when,
)

from pagelake.calls import CALL_ORDER, deduplicate_calls
from pagelake.catalog import ACCOUNT_API_KEY
from pagelake.functions.replies import detect_page_cap
from pagelake.operators.groups import join_summary
from pagelake.protocol import DEFAULT_PAGE_SIZE

OBSERVATION_SCHEMA = (
    "account_id bigint, api_name string, sent_at timestamp, call_id bigint, cap bigint"
)


def extract_cap_observations(request_log: DataFrame) -> DataFrame:
    """Return the observed `cap` for each successful call without a limit. Duplicates are kept."""
    cap = detect_page_cap(col("n_rows"), col("has_more")).alias("cap")
    calls_without_limit = request_log.filter(
        "code = 0 AND page_limit IS NULL AND n_rows IS NOT NULL"
    )
    return calls_without_limit.select(*ACCOUNT_API_KEY, *CALL_ORDER, cap)


def build_cap_profile(request_log: DataFrame) -> DataFrame:
    """Return the latest and maximum observed cap per account and endpoint.

    The maximum shows when the latest result was too small to reach an existing cap.
    """
    return (
        extract_cap_observations(request_log)
        .distinct()
        .groupBy(ACCOUNT_API_KEY)
        .agg(
            max_by("cap", struct(*CALL_ORDER)).alias("page_cap"),
            F.max("sent_at").alias("observed_at"),
            count("*").alias("n_observations"),
            F.max("cap").alias("max_cap"),
        )
    )


def detect_cap_changes(observations: DataFrame) -> DataFrame:
    """Return the latest `page_cap` per account and endpoint, and the `previous_cap` if it changed.

    `since_at` is when the latest cap was first observed after the last change. `witnesses` holds
    the observations (at most three) that determine these values, and can replace the full history
    in incremental updates that add later observations.
    """
    newest_first = Window.partitionBy(ACCOUNT_API_KEY).orderBy(desc("last_seen"))
    observation = struct(*CALL_ORDER, "cap")
    caps = (
        observations.groupBy(*ACCOUNT_API_KEY, col("cap").alias("value"))
        .agg(F.max(observation).alias("last_seen"))
        .withColumn("age", row_number().over(newest_first))
        .filter("age <= 2")
        .groupBy(ACCOUNT_API_KEY)
        .agg(
            F.max("last_seen").alias("newest"),
            expr("max(last_seen) FILTER (WHERE age = 2) AS previous"),
        )
    )
    return (
        join_summary(observations, caps, ACCOUNT_API_KEY)
        .filter(isnull("previous") | (observation > col("previous")))
        .groupBy(*ACCOUNT_API_KEY, "newest", "previous")
        .agg(F.min(observation).alias("since"))
        .selectExpr(
            *ACCOUNT_API_KEY,
            "newest.cap AS page_cap",
            "previous.cap AS previous_cap",
            "since.sent_at AS since_at",
            "array_compact(array(previous, since, newest)) AS witnesses",
        )
    )


def resolve_probe_results(request_log: DataFrame) -> DataFrame:
    """Resolve the page size for each logged size probe, recording the method in `decided_by`.

    A probe that fell back to an explicit limit uses that limit as the cap. It is `overstated` if
    the service then returned fewer rows with `has_more` set.
    """
    probe_calls = deduplicate_calls(
        request_log.filter("purpose = 'size_probe'"),
        *ACCOUNT_API_KEY,
        "request_id",
        "attempt",
        "code",
        "page_limit",
        expr("nvl(n_rows, 0) AS n_rows"),
        "has_more",
    )
    first_success = "min(struct(attempt, call_id, page_limit, n_rows, has_more)) FILTER (WHERE code = 0)"
    probes = (
        probe_calls.groupBy(*ACCOUNT_API_KEY, "request_id")
        .agg(expr(first_success).alias("decider"), count("*").alias("n_calls"))
        .select(*ACCOUNT_API_KEY, "request_id", "n_calls", "decider.*")
    )
    all_failed = col("call_id").isNull()
    is_direct = col("page_limit").isNull()
    cap = detect_page_cap(col("n_rows"), col("has_more"))
    decided_by = (
        when(all_failed, "default").when(is_direct, "direct").otherwise("fallback")
    )
    page_size = (
        when(all_failed, DEFAULT_PAGE_SIZE)
        .when(is_direct, cap)
        .otherwise(col("page_limit"))
    )
    return probes.select(
        *ACCOUNT_API_KEY,
        "request_id",
        decided_by.alias("decided_by"),
        page_size.alias("page_size"),
        "n_calls",
        expr("(has_more AND n_rows < page_limit) IS TRUE AS overstated"),
    )
