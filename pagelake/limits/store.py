"""Store API limits: rows per page and calls per minute for each account and endpoint.

For both limits, 0 means unlimited and null means unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, expr

from pagelake.catalog import ACCOUNT_API_KEY, load
from pagelake.functions.dates import format_utc_timestamp
from pagelake.limits.caps import build_cap_profile
from pagelake.limits.quota import probed_quotas
from pagelake.operators.groups import get_earliest_by, join_summary, get_latest_by
from pagelake.protocol import DEFAULT_PAGE_SIZE
from pagelake.storage.tables import KeyedTable

LIMITS_SCHEMA = (
    "account_id bigint, api_name string, "
    "limit_per_request bigint, rate_limit bigint, last_updated string"
)

_PAGE_SIZE_SQL = """
    CASE WHEN NOT auto_paging THEN ('off' AS source, NULL AS rows)
         WHEN limit_per_request IS NOT NULL THEN ('given' AS source, limit_per_request AS rows)
         WHEN NOT detect_limit THEN ('default' AS source, {default} AS rows)
         WHEN stored_size IS NOT NULL THEN ('stored' AS source, stored_size AS rows)
         ELSE ('probe' AS source, NULL AS rows)
    END
"""
_PAGING_MODE_SQL = """
    CASE WHEN NOT auto_paging OR size.rows = 0 THEN 'single'
         WHEN concurrent THEN 'parallel'
         ELSE 'serial'
    END
"""


def load_api_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `api_limits` and deduplicate by account and endpoint, keeping the first row."""
    return get_earliest_by(
        load(spark, data_dir, "api_limits"), ACCOUNT_API_KEY, ["line_id"]
    ).drop("line_id")


def open_store(
    spark: SparkSession, path: str, initial_limits: DataFrame | None = None
) -> KeyedTable:
    """Open the limits store at `path`, seeding it from `initial_limits` if it does not exist."""
    store = KeyedTable(spark, path, LIMITS_SCHEMA, ACCOUNT_API_KEY)
    if initial_limits is not None and not store.exists():
        store.replace(initial_limits)
    return store


def apply_changes(store: KeyedTable, changes: DataFrame) -> None:
    """Merge a change log into the store, applying only the latest `save` or `remove` per key."""
    valid_changes = changes.filter("change_kind IN ('save', 'remove')")
    latest_changes = get_latest_by(
        valid_changes, ACCOUNT_API_KEY, ["changed_at", "change_id"]
    )
    updates = latest_changes.withColumn(
        "last_updated", format_utc_timestamp("changed_at")
    )
    store.merge(updates, delete_if=col("change_kind") == "remove")


def refresh_from_probes(store: KeyedTable, call_log: DataFrame) -> DataFrame:
    """Upsert the latest probe results per key, keeping the stored value of any unprobed limit.

    Returns the upserted rows, each with its `outcome`: `inserted`, `updated` or `unchanged`.
    """
    caps = build_cap_profile(call_log.filter("purpose = 'size_probe'")).select(
        *ACCOUNT_API_KEY, "page_cap"
    )
    stored = store.read().selectExpr(
        *ACCOUNT_API_KEY, "struct(limit_per_request, rate_limit) AS stored"
    )
    outcome = """
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN stored <=> struct(limit_per_request, rate_limit) THEN 'unchanged'
             ELSE 'updated'
        END
    """
    updates = (
        caps.join(probed_quotas(call_log), ACCOUNT_API_KEY, "full")
        .join(stored, ACCOUNT_API_KEY, "left")
        .withColumn(
            "limit_per_request", coalesce("page_cap", "stored.limit_per_request")
        )
        .withColumn("rate_limit", coalesce("quota", "stored.rate_limit"))
        .withColumns(
            {
                "outcome": expr(outcome),
                "last_updated": format_utc_timestamp(current_timestamp()),
            }
        )
    )
    return store.merge(updates.select(*store.schema.names, "outcome"))


def resolve_paging(runs: DataFrame, limits: DataFrame) -> DataFrame:
    """Add each run's `paging` mode, `page_size`, its `size_source`, and the stored `rate_limit`.

    Stored rows are ignored if either limit is null.
    """
    complete_limits = limits.dropna(
        subset=["limit_per_request", "rate_limit"]
    ).selectExpr(*ACCOUNT_API_KEY, "limit_per_request AS stored_size", "rate_limit")
    return (
        join_summary(runs, complete_limits, ACCOUNT_API_KEY, "left")
        .withColumn("size", expr(_PAGE_SIZE_SQL.format(default=DEFAULT_PAGE_SIZE)))
        .selectExpr(
            "* EXCEPT (size, stored_size)",
            "size.source AS size_source",
            "size.rows AS page_size",
            f"{_PAGING_MODE_SQL} AS paging",
        )
    )
