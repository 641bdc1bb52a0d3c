"""Tests for quotas, the limits store and the throttle risk model on held-out calls."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from pagelake.catalog import load
from pagelake.limits import jobs, risk, store
from pagelake.storage.tables import Table
from tests.support import (
    assert_matches_sql,
    make_request_log_rows,
    read_rows,
    table,
    collect_sorted_tuples,
)


def create_request_log_df(spark, calls):
    return table(spark, "request_log", make_request_log_rows(calls))


def create_api_limits_df(spark, rate_limit):
    row = {
        "account_id": 1,
        "api_name": "daily",
        "rate_limit": rate_limit,
        "last_updated": "old",
    }
    return table(spark, "api_limits", [row])


@pytest.mark.parametrize(
    "job", [jobs.observed_quota, jobs.quota_audit, jobs.paced_send_schedule]
)
def test_results_match_sql_when_bursts_span_partitions(
    spark, hostile_dir, settings, job
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_matches_sql(spark, job, hostile_dir)


def test_change_log_merge_is_idempotent(spark, hostile_dir, tmp_path):
    first_result = collect_sorted_tuples(
        jobs.limits_store_merge(spark, hostile_dir, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(
            jobs.limits_store_merge(spark, hostile_dir, str(tmp_path))
        )
        == first_result
    )


def test_refresh_updates_timestamp_only_for_probed_rows(spark, tmp_path):
    limits_df = create_api_limits_df(spark, 5)
    limits_table = store.open_store(
        spark, str(tmp_path), limits_df.union(limits_df.replace("daily", "other"))
    )
    store.refresh_from_probes(
        limits_table, create_request_log_df(spark, [{"t": 0, "purpose": "rate_probe"}])
    )
    probed_row, unprobed_row = collect_sorted_tuples(
        limits_table.read(), "api_name", "rate_limit", "last_updated"
    )
    last_updated = datetime.strptime(probed_row[2], "%Y-%m-%d %H:%M:%S").replace(
        tzinfo=UTC
    )
    assert probed_row[1] == 1 and abs(datetime.now(UTC) - last_updated) < timedelta(
        minutes=10
    )
    assert unprobed_row == ("other", 5, "old")


def compute_auc_and_brier_score(labels, scores):
    labels = pd.Series(labels)
    scores = pd.Series(scores)
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    auc = (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
    return auc, ((scores - labels) ** 2).mean()


def baseline_scores(data_dir):
    """Return held-out labels and risk scores based only on throttling in the previous 60 seconds."""
    calls = {row["call_id"]: row for row in read_rows(data_dir, "request_log")}.values()
    throttle_times = defaultdict(list)
    for call in sorted(calls, key=lambda call: call["sent_at"]):
        if call["code"] == 40203:
            throttle_times[call["account_id"], call["api_name"]].append(call["sent_at"])
    rows = []
    for call in calls:
        times = throttle_times[call["account_id"], call["api_name"]]
        sent_at = call["sent_at"]
        recently_throttled = bisect_left(times, sent_at) > bisect_right(
            times, sent_at - timedelta(seconds=60)
        )
        rows.append(
            (
                sent_at >= datetime(2021, 5, 24, tzinfo=UTC),
                recently_throttled,
                call["code"] == 40203,
            )
        )
    pdf = pd.DataFrame(rows, columns=["held_out", "recent", "throttled"])
    throttle_rates = pdf[~pdf.held_out].groupby("recent").throttled.mean()
    return pdf[pdf.held_out].throttled, pdf[pdf.held_out].recent.map(throttle_rates)


def test_model_outperforms_baseline_and_reports_correct_metrics(
    spark, sample_dir, tmp_path
):
    scores_pdf = jobs.throttle_risk_model(spark, sample_dir, str(tmp_path)).toPandas()
    labels, baseline = baseline_scores(sample_dir)
    assert (len(scores_pdf), scores_pdf.throttled.sum()) == (len(labels), labels.sum())
    assert scores_pdf.call_id.is_unique and scores_pdf.risk.between(0, 1).all()
    auc, brier_score = compute_auc_and_brier_score(
        scores_pdf.throttled, scores_pdf.risk
    )
    baseline_auc, baseline_brier_score = compute_auc_and_brier_score(labels, baseline)
    assert auc > baseline_auc and brier_score < baseline_brier_score
    metrics_table = Table(
        spark, f"{tmp_path}/quality", "roc_area double, mean_squared_error double"
    )
    assert collect_sorted_tuples(metrics_table.read()) == [
        pytest.approx((auc, brier_score))
    ]


def test_features_do_not_leak_current_or_future_labels(spark, hostile_dir):
    log_df = load(spark, hostile_dir, "request_log")
    limits_df = store.load_api_limits(spark, hostile_dir)
    cutoff = sorted(row["sent_at"] for row in read_rows(hostile_dir, "request_log"))[
        1000
    ]
    flipped_code = when(col("code") == 40203, 0).otherwise(40203)
    modified_log_df = log_df.withColumn(
        "code", when(col("sent_at") < cutoff, col("code")).otherwise(flipped_code)
    )
    original_features, modified_features = (
        collect_sorted_tuples(
            risk.build_call_features(calls_df, limits_df)
            .where(col("sent_at") <= cutoff)
            .drop("throttled")
        )
        for calls_df in (log_df, modified_log_df)
    )
    assert original_features == modified_features


def test_model_returns_default_score_without_training_data(spark, hostile_dir):
    scores_df = jobs.throttle_risk_model(
        spark, hostile_dir, train_until=datetime(2000, 1, 1, tzinfo=UTC)
    )
    assert collect_sorted_tuples(scores_df.groupBy("risk").count()) == [(0.5, 1500)]
