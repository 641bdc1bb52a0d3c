"""Plan inclusive date ranges to fetch. Unlike offsets, they stay stable when the source changes.

Arrays and windows here hold distinct days, so their size is bounded by the calendar rather than
by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from pagelake.functions.dates import format_date, parse_date
from pagelake.functions.params import get_nonempty_param, members
from pagelake.operators.groups import with_row_number
from pagelake.plans.chunks import to_chunks
from pagelake.protocol import DATE_FIELD
from pagelake.storage.paths import stage

# Enough bisections to reduce the full calendar range to single days.
_MAX_BISECTION_DEPTH = 22

# SQL over a range struct `r` of epoch days, where `r.days` lists the days that have rows.
_ROWS_IN_RANGE_SQL = "aggregate(r.days, 0L, (total, d) -> total + d.n_rows)"
_MIDPOINT_SQL = "shiftright(r.first + r.last, 1)"


def split_by_month(df: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Explode each date range into one row per calendar month, with `start_date` and `end_date`."""
    months = expr("sequence(trunc(_first, 'month'), _last, INTERVAL 1 MONTH)")
    bounds = {
        "start_date": format_date(greatest("_month", "_first")),
        "end_date": format_date(least(F.last_day("_month"), "_last")),
    }
    return (
        df.withColumns({"_first": first_day, "_last": last_day})
        .filter("_first <= _last")
        .withColumn("_month", explode(months))
        .withColumns(bounds)
        .drop("_first", "_last", "_month")
    )


def get_history_months(stocks: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Return monthly ranges per stock from `start_date` (or a later listing date) to `end_date`."""
    first_day = greatest(parse_date(col("list_date")), parse_date(lit(start_date)))
    months = split_by_month(stocks, first_day, parse_date(lit(end_date)))
    return months.select("ts_code", "start_date", "end_date")


def find_missing_date_ranges(stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Find each stock's maximal ranges of consecutive market days with no bar since its listing.

    A market day is a valid date on which any stock has a bar, so holidays do not split a gap.
    """
    list_date = when(
        parse_date(col("list_date")).isNotNull(), col("list_date")
    ).otherwise("")
    listings = stocks.select("ts_code", list_date.alias("date"))
    bars = bars.select("ts_code", col("trade_date").alias("date"))
    calendar = _number_market_days(bars, listings)
    market_days = calendar.filter("is_market_day").select("date", "day_no")

    days_present = collect_set("day_no").alias("present")
    days_by_stock = bars.join(market_days, "date").groupBy("ts_code").agg(days_present)
    # Add sentinels before the stock's first expected day and after the last market day, so that
    # leading and trailing gaps are detected.
    padded_days_sql = """
        concat(array(day_no - 1),
               sort_array(filter(nvl(present, array()), day -> day >= day_no)),
               array(n_market_days))
    """
    gap_bounds_sql = """
        zip_with(days, slice(days, 2, size(days)),
                 (day, next) -> named_struct('first', day + 1, 'last', next - 1))
    """
    gaps = (
        listings.join(calendar, "date")
        .join(days_by_stock, "ts_code", "left")
        .selectExpr("ts_code", f"{padded_days_sql} AS days")
        .selectExpr("ts_code", f"inline({gap_bounds_sql})")
        .filter("first <= last")
    )
    return (
        gaps.join(market_days.toDF("start_date", "first"), "first")
        .join(market_days.toDF("end_date", "last"), "last")
        .selectExpr(
            "ts_code", "start_date", "end_date", "int(last - first + 1) AS n_days"
        )
    )


def _number_market_days(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Assign each market or listing date a `day_no`, the count of preceding market days."""
    trade_dates = (
        bars.select("date").distinct().filter(parse_date(col("date")).isNotNull())
    )
    global_window = Window.partitionBy(lit(0))
    preceding_window = global_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return stage(
        trade_dates.withColumn("is_market_day", lit(True))
        .union(listings.select("date", lit(False)))
        .groupBy("date")
        .agg(bool_or("is_market_day").alias("is_market_day"))
        .withColumn("day_no", count_if("is_market_day").over(preceding_window))
        .withColumn("n_market_days", count_if("is_market_day").over(global_window)),
        "calendar",
    )


def merge_ranges(chunks: DataFrame, key: str) -> DataFrame:
    """Merge the chunks' adjacent or overlapping inclusive date ranges for each listed key.

    Only chunks filtered solely by key list and valid dates are included, since a chunk with an
    offset, a limit or a list of days does not cover its full range. `n_requests` is the number of
    chunks merged into a range, and `n_days_saved` is the number of redundant day fetches avoided.
    """
    params = col("params")
    extra_filter = coalesce(
        *[get_nonempty_param(params, name) for name in ("offset", "limit", DATE_FIELD)]
    )
    ranges_by_start = (
        chunks.filter(extra_filter.isNull())
        .select(
            explode(array_distinct(array_remove(members(params[key]), ""))).alias(key),
            parse_date(params["start_date"]).alias("first"),
            parse_date(params["end_date"]).alias("last"),
        )
        .filter("first <= last")
        .groupBy(key, "first")
        .agg(
            F.max("last").alias("last"),
            count("*").alias("n_requests"),
            expr("sum(datediff(last, first) + 1) AS n_days"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("first")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_by_start.withColumn("after_gap", datediff("first", max_previous_end) > 1)
        .withColumn("range_no", count_if("after_gap").over(key_window))
        .groupBy(key, "range_no")
        .agg(
            format_date(F.min("first")).alias("start_date"),
            format_date(F.max("last")).alias("end_date"),
            F.sum("n_requests").alias("n_requests"),
            expr("sum(n_days) - datediff(max(last), min(first)) - 1 AS n_days_saved"),
        )
        .drop("range_no")
    )


def split_to_cap(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Bisect each key's `trade_date` range until every subrange has at most `max_rows` rows.

    A single day cannot be split, so one that exceeds the limit is flagged with `needs_paging`.
    """
    return (
        df.groupBy(key, DATE_FIELD)
        .agg(count("*").alias("n_rows"))
        .withColumn("day", unix_date(parse_date(col(DATE_FIELD))))
        .dropna(subset=[key, "day"])
        .groupBy(key)
        .agg(collect_list(struct("day", "n_rows")).alias("days"))
        .select(key, explode(_bisect_to_cap(max_rows)).alias("r"))
        .select(
            key,
            format_date(date_from_unix_date("r.first")).alias("start_date"),
            format_date(date_from_unix_date("r.last")).alias("end_date"),
            "r.depth",
            expr(_ROWS_IN_RANGE_SQL).alias("n_rows"),
        )
        .withColumn("needs_paging", col("n_rows") > max_rows)
    )


def _bisect_to_cap(max_rows: int) -> Column:
    """Build the array of ranges over `days`, bisecting those above `max_rows` level by level."""

    def build_subrange_sql(first: str, last: str) -> str:
        days = f"filter(r.days, d -> d.day BETWEEN {first} AND {last})"
        return (
            f"struct({first} AS first, {last} AS last, level AS depth, {days} AS days)"
        )

    full_range = "struct(array_min(days.day) AS first, array_max(days.day) AS last, 0 AS depth, days)"
    needs_split = f"r.depth = level - 1 AND r.first < r.last AND {_ROWS_IN_RANGE_SQL} > {max_rows:d}"
    halves = ", ".join(
        [
            build_subrange_sql("r.first", _MIDPOINT_SQL),
            build_subrange_sql(f"{_MIDPOINT_SQL} + 1", "r.last"),
        ]
    )
    next_level = (
        f"flatten(transform(ranges, r -> IF({needs_split}, array({halves}), array(r))))"
    )
    return expr(
        f"aggregate(sequence(1, {_MAX_BISECTION_DEPTH}), array({full_range}), (ranges, level) -> {next_level})"
    )


def ranges_to_chunks(
    ranges: DataFrame, api_name: str, keys: Sequence[str] = (), fields: str = ""
) -> DataFrame:
    """Convert each range to a chunk, indexed from 0 in order of `keys` and then `start_date`."""
    indexed_ranges = with_row_number(ranges, [], [*keys, "start_date"], "chunk_index")
    params = {name: col(name) for name in (*keys, "start_date", "end_date")}
    return to_chunks(indexed_ranges, "chunk_index", api_name, params, fields)
