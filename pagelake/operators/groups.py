"""Group-wise operators that tolerate data skew.

A plain window processes each group in a single task. These operators either pre-aggregate before
the shuffle, or split each group into ordered blocks and exchange one partial aggregate per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from pagelake.storage.paths import stage

# An associative aggregate that can merge its own partial results (sum, min, max), and its input.
AggSpec = tuple[Callable[[Column], Column], Column]

# A block of distinct integers that differ only in this many low bits has at most 2**16 rows.
_BLOCK_BITS = 16
_EXPANSION_STEP = 10_000
_KEY_BUCKETS = 1024


def get_latest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, ordered by `order_by`."""
    return _pick_row(df, keys, order_by, max_by)


def get_earliest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, ordered by `order_by`."""
    return _pick_row(df, keys, order_by, min_by)


def _pick_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_fn(struct(*value_columns), struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_row.*")


def id_block(column: Column | str) -> Column:
    """Map an integer sort key that is unique within its group to a block of bounded size."""
    return shiftright(column, _BLOCK_BITS)


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return whether a row's group may exceed one block, making it too large for a plain window.

    Eagerly scans the keys once and counts rows in a fixed number of hash buckets. A large group
    pushes its bucket above the mean. If there is none, Spark prunes the hot-key branch of the plan.
    """
    bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / _KEY_BUCKETS + 2**_BLOCK_BITS
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def with_running_aggs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, AggSpec],
    block: Column | None = None,
    with_ties: bool = False,
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows of each group.

    The first row of a group gets nulls. `block` must be non-decreasing in `order_by`; a task
    processes one block of a group at a time. By default, blocks come from range partitioning on
    `keys` and `order_by`, which handles any distribution but costs an extra shuffle and a scratch
    table to keep the sampled boundaries stable.

    Use `with_ties` when `order_by` is a single integer column that may contain duplicates. Tied
    rows are excluded from each other's aggregates.
    """
    if block is None:
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        blocks_df = stage(
            partitioned_df.withColumn("_block", spark_partition_id()), "blocks"
        )
    else:
        blocks_df = df.withColumn("_block", block)
    inputs_df = blocks_df.withColumns(
        {name: value for name, (_, value) in aggs.items()}
    )

    def build_window_aggs(window, use_range_frame: bool = False) -> dict[str, Column]:
        frame_between = window.rangeBetween if use_range_frame else window.rowsBetween
        preceding = frame_between(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(col(name)).over(preceding)
            for name, (agg_fn, _) in aggs.items()
        }

    # Prepend one carry row to each block, holding the aggregates of all preceding blocks.
    carry_df = (
        inputs_df.groupBy(*keys, "_block")
        .agg(*[agg_fn(col(name)).alias(name) for name, (agg_fn, _) in aggs.items()])
        .withColumns(build_window_aggs(Window.partitionBy(*keys).orderBy("_block")))
        .dropna(how="all", subset=list(aggs))
    )
    sort_keys = order_by if with_ties else ["_is_row", *order_by]
    return (
        inputs_df.withColumn("_is_row", lit(True))
        .unionByName(carry_df, allowMissingColumns=True)
        .withColumns(
            build_window_aggs(
                Window.partitionBy(*keys, "_block").orderBy(*sort_keys), with_ties
            )
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
    block: Column | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each group, which is 0 for the first row."""
    summed_df = with_running_aggs(
        df, keys, order_by, {name: (F.sum, value.cast("long"))}, block
    )
    return summed_df.withColumn(name, coalesce(name, lit(0)))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, or globally if `keys` is empty."""
    return with_prefix_sum(df, keys, order_by, name, lit(1), block)


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to one aggregated row per key, allowing Spark to apply skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregate on the join keys does not. Rebalancing the summary adds that shuffle; a
    stored table does not need it.
    """
    return df.join(summary_df.hint("rebalance"), list(keys), how)


def repeat_rows(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Repeat each row `count` times, indexed from 0. Large expansions are spread across tasks."""
    start_indices = sequence(lit(0), col("_count") - 1, lit(_EXPANSION_STEP))
    end_index = least(col("_start") + _EXPANSION_STEP, col("_count")) - 1
    return (
        df.withColumn("_count", count.cast("long"))
        .filter("_count > 0")
        .withColumn("_start", explode(start_indices))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(name, explode(sequence("_start", end_index)))
        .drop("_count", "_start")
    )
