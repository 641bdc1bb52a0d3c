"""Jobs that infer, store and audit limits. Tables go to `output_dir` or a scratch directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pagelake.catalog import ACCOUNT_API_KEY, load
from pagelake.limits import caps, quota, risk, store
from pagelake.limits.store import load_api_limits
from pagelake.storage.paths import scratch_path, stage
from pagelake.storage.tables import KeyedTable, save_as_table


def limits_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log of upserts and deletes to the limits store, and return its contents."""
    limits = _open_store(spark, data_dir, output_dir)
    store.apply_changes(limits, load(spark, data_dir, "limit_changes"))
    return limits.read()


def limits_redetect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the limits store from the latest logged probes, and report each row's `outcome`."""
    limits = _open_store(spark, data_dir, output_dir)
    changes = store.refresh_from_probes(limits, load(spark, data_dir, "request_log"))
    refreshed = limits.read().join(
        changes.select(*ACCOUNT_API_KEY, "outcome"), ACCOUNT_API_KEY, "left"
    )
    return refreshed.drop("last_updated").fillna("unchanged", ["outcome"])


def resolve_run_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's paging mode and page size source (given, stored, default or unknown)."""
    runs = store.resolve_paging(
        load(spark, data_dir, "pull_runs"), load_api_limits(spark, data_dir)
    )
    return runs.select("run_id", "size_source", "page_size", "paging", "rate_limit")


def page_cap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each account and endpoint's page cap from the requests sent without a limit."""
    return caps.build_cap_profile(load(spark, data_dir, "request_log"))


def probe_fallback_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the page size for each size probe, and flag probes that overstate the cap."""
    return caps.resolve_probe_results(load(spark, data_dir, "request_log"))


def observed_quota(
    spark: SparkSession, data_dir: str, throttled: Column | None = None
) -> DataFrame:
    """Infer each account and endpoint's quota from the calls accepted before each throttle."""
    return quota.observe_quotas(load(spark, data_dir, "request_log"), throttled)


def quota_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every logged call against its stored quota, and report the delay needed to comply."""
    return quota.owed_waits(
        load(spark, data_dir, "request_log"), load_api_limits(spark, data_dir)
    )


def paced_send_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest time each first attempt could have been sent within its quota."""
    first_attempts = load(spark, data_dir, "request_log").filter(
        "purpose = 'data' AND attempt = 0"
    )
    return quota.send_schedule(first_attempts, load_api_limits(spark, data_dir))


def throttle_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = datetime(2021, 5, 24, tzinfo=UTC),
) -> DataFrame:
    """Train a throttle risk model on the calls before `train_until`, and score the remaining calls.

    The model is saved as the table `model`, and its ROC AUC and mean squared error as `quality`.
    """
    output_path = output_dir or scratch_path(spark, "risk")
    features = risk.build_call_features(
        load(spark, data_dir, "request_log"), load_api_limits(spark, data_dir)
    )
    examples = stage(features, "features")
    is_training = col("sent_at") < train_until
    model = risk.get_model_table(spark, f"{output_path}/model")
    model.replace(risk.fit_risk_model(examples.filter(is_training)))
    scores = risk.score(examples.filter(~is_training), model.read())
    save_as_table(risk.quality(scores), f"{output_path}/quality")
    return scores


def _open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> KeyedTable:
    path = output_dir or scratch_path(spark, "limits")
    return store.open_store(spark, path, load_api_limits(spark, data_dir))
