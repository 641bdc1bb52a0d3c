"""Tests that operators match window and brute-force references and have skew-safe query plans."""

import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id, struct

from pagelake.catalog import load
from pagelake.operators import filters, groups, jobs
from pagelake.operators.packing import pack_items
from pagelake.operators.trailing import with_trailing_counts
from tests.support import timestamp_at, read_rows, collect_sorted_tuples


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    return spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 50) END AS key",
        "id * 7919 % 6007 * 100 - 300000 AS place",
        "nullif(id % 5, 0) AS value",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("sampled_blocks", [True, False])
def test_running_aggs_match_window_functions(skewed, settings, keys, sampled_blocks):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    aggs = {
        "total": (F.sum, col("value")),
        "previous": (F.max, struct("place", "value")),
    }
    block = None if sampled_blocks else groups.id_block("place")
    window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {name: agg_fn(value).over(window) for name, (agg_fn, value) in aggs.items()}
    )
    assert collect_sorted_tuples(
        groups.with_running_aggs(skewed, keys, ["place"], aggs, block)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("sampled_blocks", [True, False])
def test_row_number_splits_hot_key_across_partitions(skewed, settings, sampled_blocks):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    block = None if sampled_blocks else groups.id_block("place")
    hot_key_df = skewed.filter("key = 'hot'")
    numbered_df = groups.with_row_number(hot_key_df, ["key"], ["place"], "n", block)
    assert (
        len(
            {
                partition_id
                for partition_id, _ in numbered_df.select(
                    spark_partition_id(), "n"
                ).collect()
            }
        )
        > 3
    )


def test_join_summary_supports_aqe_skew_join(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 20 > 0, 0, id) AS key", "id"
    )
    joined_df = groups.join_summary(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_head_limits_each_group_before_shuffle(skewed, capsys):
    head_df = filters.head(skewed, ["place"], 2, "n", ["key"])
    assert "row_number(), 2, Partial" in get_query_plan(head_df, capsys)
    assert head_df.count() == 2 * skewed.select("key").distinct().count()


def test_repeat_rows_indexes_copies_for_small_and_large_counts(spark):
    counts_df = spark.createDataFrame([(-1,), (0,), (1,), (25_000,), (None,)], "n long")
    grouped = groups.repeat_rows(counts_df, col("n"), "i").groupBy("n")
    assert collect_sorted_tuples(
        grouped.agg(count("*"), count_distinct("i"), F.max("i"))
    ) == [
        (1, 1, 1, 0),
        (25_000, 25_000, 25_000, 24_999),
    ]


def test_trailing_counts_match_brute_force(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    events = [
        (n, rng.choice("ab"), rng.randrange(-40, 80) * 15 + rng.choice([0, 0.5]))
        for n in range(400)
    ]
    df = spark.createDataFrame(
        [(n, k, timestamp_at(t)) for n, k, t in events], "n int, k string, t timestamp"
    )
    predicates = {"even": col("n") % 2 == 0}
    counts_df = with_trailing_counts(df.union(df.limit(9)), ["k"], "t", 60, predicates)
    expected = []
    for event_id, key, event_time in events:
        window_events = [
            (n, t) for n, k, t in events if k == key and 0 < event_time - t < 60
        ]
        max_age = max((event_time - t for _, t in window_events), default=None)
        expected.append((event_id, sum(n % 2 == 0 for n, _ in window_events), max_age))
    assert (
        collect_sorted_tuples(
            counts_df.selectExpr("n", "even", "double(t) - double(oldest)")
        )
        == expected
    )


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    params = {"ts_code": "a,b", "start_date": "20200101"}
    bars_df = filters.apply_params(load(spark, sample_dir, "daily"), params)
    plan = get_query_plan(filters.select_fields(bars_df, "close,unknown"), capsys)
    assert (
        "In(ts_code, [a,b])" in plan
        and "GreaterThanOrEqual(trade_date,20200101)" in plan
    )
    assert "ReadSchema: struct<ts_code:string,trade_date:string,close:double>" in plan
    assert filters.select_fields(bars_df, "").columns == bars_df.columns


def test_slice_rows_handles_non_contiguous_ids(spark):
    df = spark.range(0, 100, 10)
    assert collect_sorted_tuples(filters.slice_rows(df, ["id"], 3, 2)) == [
        (30, 3),
        (40, 4),
    ]
    assert filters.slice_rows(df, ["id"], 8).count() == 2


def test_packed_blocks_round_trip(spark, data_dir):
    rows_by_code = defaultdict(list)
    for row in sorted(read_rows(data_dir, "daily"), key=lambda row: row["row_id"]):
        rows_by_code[row["ts_code"]].append(row)
    fields = ["ts_code", "trade_date", "close"]
    expected = []
    for code, rows in rows_by_code.items():
        for start in range(0, len(rows), 100):
            items = [
                [row[name] for name in fields] for row in rows[start : start + 100]
            ]
            payload = {"fields": fields, "items": items}
            expected.append(
                (rows[start]["row_id"], code, start // 100, len(items), payload)
            )
    blocks = collect_sorted_tuples(jobs.rows_to_items(spark, data_dir))
    assert [(*block[:-1], json.loads(block[-1])) for block in blocks] == sorted(
        expected
    )


def test_pack_items_serializes_nan_and_infinity_as_null(spark):
    df = spark.createDataFrame(
        list(enumerate([math.nan, -math.inf, 2.0])), "id long, x double"
    )
    (block,) = pack_items(df, [], "id", ["id", "x"], 10).collect()
    assert json.loads(block.payload)["items"] == [[0, None], [1, None], [2, 2.0]]


def test_running_aggs_exclude_tied_rows(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [(n, rng.choice("ab"), rng.randrange(-20, 20)) for n in range(300)]
    df = spark.createDataFrame(rows, "n long, k string, t long")
    actual_df = groups.with_running_aggs(
        df, ["k"], ["t"], {"sum": (F.sum, col("n"))}, with_ties=True
    )
    preceding_values = [
        [n for n, k, t in rows if k == key and t < time] for _, key, time in rows
    ]
    expected = [sum(values) if values else None for values in preceding_values]
    assert collect_sorted_tuples(actual_df, "n", "sum") == list(enumerate(expected))
