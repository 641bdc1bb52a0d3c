"""Predict the probability that a call is throttled, since stored quotas are often missing or stale.

Throttling is threshold-based, so the model is a lookup table of throttle rates over a few
low-cardinality features. Features refine the table one at a time, and a cell with few samples is
smoothed toward the rate of its parent cell. Training is a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pagelake.calls import CALL_ORDER
from pagelake.catalog import ACCOUNT_API_KEY
from pagelake.functions.replies import is_ok, is_throttled
from pagelake.operators.groups import with_running_aggs
from pagelake.operators.trailing import with_trailing_counts
from pagelake.protocol import QUOTA_WINDOW_SECONDS
from pagelake.storage.paths import stage
from pagelake.storage.tables import Table

# Number of levels per feature, most predictive first. Their product, 432, is the model's row count.
FEATURE_LEVELS = {
    "just_throttled": 2,
    "against_last_throttle": 6,
    "against_stored_quota": 6,
    "retries": 3,
    "above_proven_load": 2,
}
# Smoothing weight of the parent cell's rate, as a pseudo-count of calls.
_PRIOR_CALLS = 10
_MIN_TIME_SENTINEL = -(2**62)


def build_call_features(call_log: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each call's `throttled` label and features. Features use only strictly earlier calls."""
    calls = call_log.select(*ACCOUNT_API_KEY, *CALL_ORDER, "attempt", "code")
    code = col("code")
    conditions = {"load": is_ok(code), "recent_throttles": is_throttled(code)}
    loads = with_trailing_counts(
        calls, ACCOUNT_API_KEY, "sent_at", QUOTA_WINDOW_SECONDS, conditions
    )
    with_micros = loads.withColumn("micros", unix_micros("sent_at"))
    staged_loads = stage(with_micros.drop("sent_at", "oldest"), "loads")
    # Union each stored quota as a row that sorts before its calls, to avoid shuffling for a join.
    quotas = limits.filter("rate_limit > 0").select(
        *ACCOUNT_API_KEY, "rate_limit", lit(_MIN_TIME_SENTINEL).alias("micros")
    )
    aggs = {
        "last_throttle": (F.max, when(is_throttled(code), struct("micros", "load"))),
        "proven_load": (F.max, when(is_ok(code), col("load"))),
        "rate_limit": (F.max, col("rate_limit")),
    }
    events = staged_loads.unionByName(quotas, allowMissingColumns=True)
    with_history = with_running_aggs(
        events, ACCOUNT_API_KEY, ["micros"], aggs, with_ties=True
    )
    return with_history.filter(col("micros") > _MIN_TIME_SENTINEL).select(
        "call_id",
        timestamp_micros("micros").alias("sent_at"),
        is_throttled(code).alias("throttled"),
        expr("int(recent_throttles > 0) AS just_throttled"),
        _bucketize_load(col("last_throttle.load")).alias("against_last_throttle"),
        _bucketize_load(col("rate_limit")).alias("against_stored_quota"),
        expr("least(greatest(attempt, 0), 2) AS retries"),
        expr("int(load > nvl(proven_load, -1)) AS above_proven_load"),
    )


def _bucketize_load(threshold: Column) -> Column:
    """Map `load - threshold`, clamped to [-2, 2], to buckets 0-4. A null threshold maps to 5."""
    gap = greatest(least(col("load") - threshold, lit(2)), lit(-2))
    return when(threshold.isNull(), 5).otherwise(gap + 2).cast("int")


def fit_risk_model(examples: DataFrame) -> DataFrame:
    """Estimate `risk` for every combination of feature levels, including unseen ones."""
    features = list(FEATURE_LEVELS)
    grid = examples.sparkSession.range(1, numPartitions=1)
    for name, n_levels in FEATURE_LEVELS.items():
        grid = grid.withColumn(name, expr(f"explode(sequence(0, {n_levels - 1}))"))
    cells = (
        examples.select(*features, "throttled")
        .unionByName(grid.select(features), allowMissingColumns=True)
        .groupBy(features)
        .agg(
            count("throttled").alias("n_calls"),
            count_if("throttled").alias("n_throttled"),
        )
        .coalesce(1)
    )
    risk = lit(0.5)
    for depth in range(len(features) + 1):
        cell_window = Window.partitionBy(lit(0), *features[:depth])
        smoothed_count = F.sum("n_calls").over(cell_window) + _PRIOR_CALLS
        risk = (
            F.sum("n_throttled").over(cell_window) + risk * _PRIOR_CALLS
        ) / smoothed_count
    return cells.select(*features, risk.alias("risk"))


def get_model_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores a fitted model."""
    feature_schema = ", ".join(f"{name} int" for name in FEATURE_LEVELS)
    return Table(spark, path, f"{feature_schema}, risk double")


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each call's `call_id`, true label and predicted `risk`."""
    scored = examples.join(broadcast(model), list(FEATURE_LEVELS))
    return scored.select("call_id", "throttled", "risk")


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the exact `roc_area` (AUC) and `mean_squared_error` of the scores."""
    label_counts = scores.groupBy("risk").agg(
        expr("double(count_if(throttled)) AS hits"),
        expr("double(count_if(NOT throttled)) AS passes"),
    )
    # A single partition is safe: there is at most one distinct score per model cell.
    cumulative_window = Window.partitionBy(lit(0)).orderBy("risk")
    negatives_below = F.sum("passes").over(cumulative_window) - col("passes") / 2
    squared_error = "hits * pow(1 - risk, 2) + passes * pow(risk, 2)"
    return (
        label_counts.coalesce(1)
        .withColumn("outranked", negatives_below)
        .selectExpr(
            "try_divide(sum(hits * outranked), sum(hits) * sum(passes)) AS roc_area",
            f"try_divide(sum({squared_error}), sum(hits + passes)) AS mean_squared_error",
        )
    )
