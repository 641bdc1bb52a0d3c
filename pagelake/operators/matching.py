"""Evaluate chunks in bulk against a landed table, with the semantics of `filters.apply_params`.

Comparing every row with every chunk would be quadratic. Each function here aggregates the table
first, then looks up the relevant groups with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from pagelake.functions.params import (
    get_nonempty_param,
    members,
    parse_row_count_param,
    start_offset,
)
from pagelake.operators.filters import count_by_key, get_string_columns
from pagelake.operators.groups import (
    id_block,
    is_hot_key,
    join_summary,
    with_row_number,
    with_prefix_sum,
)
from pagelake.protocol import DATE_FIELD
from pagelake.storage.paths import stage


def match_equalities(chunks_df: DataFrame, table_df: DataFrame, key: str) -> DataFrame:
    """Return `n_rows`, `first_key` and `last_key` of the rows matching each chunk's IN filters.

    Chunks are never joined to individual rows. The table is aggregated once per combination of
    filtered columns, and each chunk looks up the groups that match its first filter.
    """
    string_columns = get_string_columns(table_df)
    in_lists = array(
        *[members(get_nonempty_param(col("params"), name)) for name in string_columns]
    )
    filters_df = chunks_df.select("chunk_id", in_lists.alias("tests"))
    requests_df = (
        filters_df.select("tests")
        .distinct()
        .selectExpr("tests", "transform(tests, test -> test IS NOT NULL) AS tested")
    )
    # There are at most 2**len(string_columns) combinations, regardless of the number of chunks.
    column_masks = [
        row.tested for row in requests_df.select("tested").distinct().collect()
    ]
    groups_df = _aggregate_by_grouping_sets(
        table_df, key, column_masks or [[False] * len(string_columns)]
    )
    first_filter = "nvl(get(array_compact(tests), 0), array(''))"
    filter_results = "zip_with(tests, cells, (test, cell) -> test IS NULL OR array_contains(test, cell))"
    summary_df = (
        requests_df.selectExpr("*", f"explode(array_distinct({first_filter})) AS lead")
        .join(groups_df, ["tested", "lead"])
        .filter(f"forall({filter_results}, passed -> passed IS TRUE)")
        .groupBy("tests")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("least").alias("first_key"),
            F.max("greatest").alias("last_key"),
        )
    )
    return (
        join_summary(filters_df, summary_df, ["tests"], "left")
        .drop("tests")
        .fillna(0, ["n_rows"])
    )


def _aggregate_by_grouping_sets(
    table_df: DataFrame, key: str, column_masks: list[list[bool]]
) -> DataFrame:
    """Aggregate by each set of string columns selected by `column_masks`.

    `tested` holds the mask, `cells` the grouping values, and `lead` the first selected value.
    """
    columns = [col(name) for name in get_string_columns(table_df)]
    grouping_sets = []
    for mask in column_masks:
        values = array(
            *[when(lit(selected), column) for column, selected in zip(columns, mask)]
        )
        join_key = columns[mask.index(True)] if any(mask) else lit("")
        grouping_sets.append(
            struct(
                lit(mask).alias("tested"), values.alias("cells"), join_key.alias("lead")
            )
        )
    return (
        table_df.select(col(key).alias("key"), inline(array(*grouping_sets)))
        .groupBy("tested", "lead", "cells")
        .agg(
            count("*").alias("n"),
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
        )
    )


def match_members(chunks_df: DataFrame, table_df: DataFrame, column: str) -> DataFrame:
    """Return `n_mentions` and `n_rows` for each value in each chunk's IN list for `column`."""
    list_value = explode(array_remove(members(col("params")[column]), "")).alias(column)
    mentions_df = (
        chunks_df.select("chunk_id", list_value)
        .groupBy("chunk_id", column)
        .agg(count("*").alias("n_mentions"))
    )
    counts_df = count_by_key(table_df, column).withColumnRenamed("count", "n_rows")
    return join_summary(mentions_df, counts_df, [column], "left").select(
        "chunk_id", column, "n_mentions", expr("nvl(n_rows, 0) AS n_rows")
    )


def match_date_ranges(
    chunks_df: DataFrame, table_df: DataFrame, date_column: str = DATE_FIELD
) -> DataFrame:
    """Return the chunk count, row count, and first and last matching date per requested range.

    A sweep line avoids a range join: bounds and dates are sorted together, and a range's row count
    is the difference between the running counts at its two bounds. An empty bound means unbounded.
    """
    ranges_df = (
        chunks_df.selectExpr(
            "nvl(params['start_date'], '') AS start_date",
            "nvl(params['end_date'], '') AS end_date",
        )
        .filter("start_date != '' OR end_date != ''")
        .groupBy("start_date", "end_date")
        .agg(count("*").alias("n_chunks"))
    )
    events_df = stage(
        _build_sweep_events(
            ranges_df, count_by_key(table_df, date_column).toDF("date", "count")
        ),
        "dates",
    )
    offsets_df = (
        events_df.filter("side != 0")
        .groupBy("start_date", "end_date", "n_chunks")
        .agg(
            min_by("passed", "side").alias("low"),
            max_by("passed", "side").alias("high"),
        )
    )
    dates_df = events_df.filter("side = 0")
    return (
        offsets_df.join(
            dates_df.selectExpr("passed AS low", "date AS first_date"), "low", "left"
        )
        .join(
            dates_df.selectExpr("passed + count AS high", "date AS last_date"),
            "high",
            "left",
        )
        .selectExpr(
            "start_date",
            "end_date",
            "n_chunks",
            "greatest(high - low, 0) AS n_rows",
            "IF(high > low, first_date, NULL) AS first_date",
            "IF(high > low, last_date, NULL) AS last_date",
        )
    )


def _build_sweep_events(ranges_df: DataFrame, date_counts_df: DataFrame) -> DataFrame:
    """Build sweep-line events for range starts (`side` -1), dates (0) and range ends (1).

    `passed` is the cumulative row count before each event. Events with equal date strings sort as
    start, date, end. Unbounded ends sort last.
    """
    bounds_df = ranges_df.selectExpr(
        "*",
        "stack(2, false, start_date, -1, end_date = '', end_date, 1) AS (open_end, date, side)",
    )
    dates_df = date_counts_df.selectExpr("*", "false AS open_end", "0 AS side")
    events_df = dates_df.unionByName(bounds_df, allowMissingColumns=True)
    return with_prefix_sum(
        events_df, [], ["open_end", "date", "side"], "passed", col("count")
    )


def match_chunks(
    chunks_df: DataFrame,
    table_df: DataFrame,
    key: str,
    order_by: str,
    date_column: str = DATE_FIELD,
) -> DataFrame:
    """Return the non-null `key` and date of the rows that each chunk selects.

    `offset` and `limit` apply in the order of the integer column `order_by`. Each chunk joins to
    the first row of every (key, date) pair for its listed keys or dates, or else for the dates in
    its range. Further rows of a pair are joined only as needed to apply the offset and limit.
    """
    rows_df = table_df.select(key, date_column, order_by).toDF("key", "date", "id")
    matches_df = stage(
        _join_matching_pairs(chunks_df, rows_df, key, date_column), "matches"
    )
    ranked_df = stage(_take_first_rows(matches_df), "counted")
    limited_df = ranked_df.filter("rank >= skip")
    # Without a limit, a pair is selected if it has a row after the last skipped row.
    unlimited_df = matches_df.filter("take IS NULL AND place = 0")
    last_skipped_df = ranked_df.groupBy("chunk_id").agg(
        F.max("id").alias("last_skipped")
    )
    offset_df = join_summary(
        unlimited_df.filter("counts"), last_skipped_df, ["chunk_id"], "left"
    )
    remaining_df = offset_df.filter(
        "last_skipped IS NULL OR nvl(later_id, id) > last_skipped"
    )
    columns = ["chunk_id", col("key").alias(key), col("date").alias(date_column)]
    unpaginated_df = unlimited_df.filter("NOT counts").select(columns)
    return (
        unpaginated_df.union(limited_df.select(columns))
        .union(remaining_df.select(columns))
        .dropna()
    )


def _join_matching_pairs(
    chunks_df: DataFrame, rows_df: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Join each chunk to the first `reach` rows (at least one) of each matching (key, date) pair.

    `reach` is the offset plus the limit, if any. A pair's rows are bucketed into tiers of size 1,
    2, 4 and so on, and a chunk joins only the tiers needed to cover `reach`. `counts` indicates
    whether the `chunk_id` needs rows counted to apply an offset or limit.
    """
    params = col("params")
    parsed_df = chunks_df.select(
        "chunk_id",
        array_distinct(members(get_nonempty_param(params, key))).alias("keys"),
        array_distinct(members(get_nonempty_param(params, date_column))).alias("dates"),
        get_nonempty_param(params, "start_date").alias("first"),
        get_nonempty_param(params, "end_date").alias("last"),
        start_offset(params).alias("skip"),
        parse_row_count_param(params, "limit").alias("take"),
    ).withColumn("reach", expr("skip + nvl(take, 0)"))
    is_paginated = F.max("reach").over(Window.partitionBy("chunk_id")) > 0
    requests_df = stage(parsed_df.withColumn("counts", is_paginated), "requests")
    list_lookups_df = requests_df.selectExpr(
        "*", "int(keys IS NULL) by", "explode(nvl(keys, dates)) value"
    )
    ranges_df = requests_df.filter("keys IS NULL AND dates IS NULL")
    unbounded_df = ranges_df.filter("first IS NULL AND last IS NULL").selectExpr(
        "*", "2 by", "'' value"
    )
    range_lookups_df = _expand_date_ranges(
        ranges_df, rows_df.select("date")
    ).withColumn("by", lit(1))
    lookups_df = list_lookups_df.unionByName(range_lookups_df).unionByName(unbounded_df)

    # Index each row by its key (by = 0), by its date if any chunk requests that date (by = 1),
    # or as having a null date (by = 2). Each entry stores only the `other` half of its pair.
    requested_dates_df = stage(
        lookups_df.filter("by = 1").selectExpr("value AS asked").distinct(), "dates"
    )
    index_entries = (
        "stack(3, 0, key, date, 1, asked, key, 2, IF(date IS NULL, '', NULL), key)"
    )
    index_df = (
        _with_position_in_pair(rows_df)
        .join(requested_dates_df, col("date") == col("asked"), "left")
        .selectExpr(f"{index_entries} AS (by, value, other)", "place", "later_id", "id")
        .selectExpr("length(bin(place + 1)) AS tier", "*")
    )
    # Avoid a broadcast join: requests grow with the data and are far larger than their disk size.
    return (
        lookups_df.withColumn("tier", expr("explode(sequence(1, length(bin(reach))))"))
        .hint("merge")
        .join(index_df, ["value", "by", "tier"])
        .withColumn("key", expr("IF(by = 0, value, other)"))
        .withColumn("date", expr("CASE by WHEN 0 THEN other WHEN 1 THEN value END"))
        .filter("place = 0 OR place < reach")
        .filter("dates IS NULL OR array_contains(dates, date)")
        .filter("first IS NULL OR date >= first")
        .filter("last IS NULL OR date <= last")
        .drop("value", "by", "tier", "other", "keys", "dates", "first", "last")
    )


def _with_position_in_pair(df: DataFrame) -> DataFrame:
    """Add `place`, the zero-based row number within each (key, date) pair, and `later_id`.

    `later_id` is the pair's maximum id, or null if that is the row's own id.
    """
    pair_keys = ["key", "date"]
    is_skewed = is_hot_key(df, pair_keys)
    window = Window.partitionBy(*pair_keys).orderBy("id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_df = df.filter(~is_skewed).withColumns(
        {
            "place": row_number().over(window) - 1,
            "last_id": F.max("id").over(full_window),
        }
    )
    # Use a struct as the join key so that pairs containing a null still match.
    skewed_df = df.filter(is_skewed).withColumn("pair", struct(*pair_keys))
    last_ids_df = skewed_df.groupBy("pair").agg(F.max("id").alias("last_id"))
    numbered_df = with_row_number(skewed_df, ["pair"], ["id"], "place", id_block("id"))
    combined_df = regular_df.unionByName(
        join_summary(numbered_df, last_ids_df, ["pair"]).drop("pair")
    )
    return combined_df.select(
        *df.columns, "place", expr("nullif(last_id, id) AS later_id")
    )


def _expand_date_ranges(requests_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Expand each request to one row per distinct date from `first` to `last`, as `value`."""
    bounds = {"start_date": expr("nvl(first, '')"), "end_date": expr("nvl(last, '')")}
    ranges_df = requests_df.withColumns(bounds)
    distinct_dates_df = dates_df.dropna().distinct().withColumn("count", lit(1))
    events_df = _build_sweep_events(
        ranges_df.select(*bounds).distinct(), distinct_dates_df
    )
    ranks_df = (
        events_df.filter("side != 0")
        .groupBy(*bounds)
        .agg(
            min_by("passed", "side").alias("low"),
            max_by("passed", "side").alias("high"),
        )
        .filter("low < high")
        .select(*bounds, expr("explode(sequence(low, high - 1)) AS passed"))
    )
    days_df = ranks_df.join(
        events_df.filter("side = 0").selectExpr("passed", "date AS value"), "passed"
    )
    return (
        ranges_df.hint("merge")
        .join(days_df, list(bounds))
        .select(*requests_df.columns, "value")
    )


def _take_first_rows(matches_df: DataFrame) -> DataFrame:
    """Return the first `reach` matching rows per chunk, with their `id` and zero-based `rank`."""
    candidates_df = matches_df.filter("reach > 0")
    ranked_df = with_row_number(
        candidates_df, ["chunk_id"], ["id"], "rank", id_block("id")
    )
    return ranked_df.filter("rank < reach").select(
        "chunk_id", "skip", "key", "date", "id", "rank"
    )
