"""Trailing time-window counts that scale to skewed groups and bursts of events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, struct, unix_micros

from pagelake.functions.dates import MICROS_PER_SECOND
from pagelake.operators.groups import with_running_aggs
from pagelake.storage.paths import stage


def with_trailing_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    seconds: float,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """For each condition, count matching rows in the group that are earlier by under `seconds`.

    Only strictly earlier rows count. `oldest` is the earliest timestamp in that window regardless
    of the conditions, or null if it is empty. Input rows are deduplicated. Keys must not be null.

    Counts are running totals of a reverse-chronological sweep that can be split across any number
    of tasks. Rows are first aggregated by timestamp. They are added (step 1) at their expiry time
    and subtracted (step -1) at their own timestamp, which is also where their totals are read.
    """
    window_micros = round(seconds * MICROS_PER_SECOND)
    time_keys = [*keys, "_micros"]
    distinct_df = stage(df.distinct(), "distinct").withColumn(
        "_micros", unix_micros(time_column)
    )
    timestamp_counts = struct(
        *[count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    events_df = (
        distinct_df.groupBy(time_keys)
        .agg(timestamp_counts.alias("_own"))
        .withColumn("_step", explode(lit([-1, 1])))
        .withColumn("_sweep", expr(f"-_micros - IF(_step = 1, {window_micros:d}, 0)"))
        .drop("_micros")
    )
    aggs = {name: (F.sum, col("_own")[name] * col("_step")) for name in conditions}
    # Timestamps dominate the shuffle size, so they are stored only in `_sweep`.
    aggs["_last_start"] = (F.max, expr("IF(_step = 1, _sweep, NULL)"))
    totals_df = (
        with_running_aggs(events_df, keys, ["_sweep", "_step"], aggs)
        .filter("_step = -1")
        .withColumns(
            {"_micros": -col("_sweep"), "_oldest": -col("_last_start") - window_micros}
        )
    )
    counts = [(col(name) - col("_own")[name]).alias(name) for name in conditions]
    oldest = expr("timestamp_micros(IF(_oldest < _micros, _oldest, NULL)) AS oldest")
    joined_df = distinct_df.join(
        totals_df.select(*time_keys, *counts, oldest), time_keys
    )
    return joined_df.select(*df.columns, *conditions, "oldest")
