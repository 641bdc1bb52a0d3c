"""Load landed price bars into tables, with either a validated full load or an upsert by key."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, expr, lit, size, struct
from pyspark.sql.types import DoubleType

from pagelake.catalog import (
    BAR_FIELDS,
    BAR_KEY,
    BAR_NUMERIC_FIELDS,
    BAR_SCHEMA,
    to_struct_type,
)
from pagelake.functions.cells import parse_cell
from pagelake.functions.dates import parse_date
from pagelake.landing.decode import decode
from pagelake.landing.items import explode_items, to_rows
from pagelake.landing.pages import (
    ARRIVAL_ORDER,
    PAGE_KEY,
    get_successful_pages,
    get_page_metadata,
)
from pagelake.operators.groups import get_latest_by
from pagelake.storage.tables import KeyedTable, save_as_table, save_split_tables

_VALIDATION_SQL = """
    CASE WHEN size(item) != size(fields) THEN 'ragged'
         WHEN nvl(ts_code, '') = '' THEN 'no_code'
         WHEN trade_date IS NULL THEN 'bad_date'
         WHEN n_numbers_read < n_numbers_sent THEN 'bad_number'
         ELSE 'ok'
    END
"""


class IngestionResult(NamedTuple):
    """The three tables written by `ingest_bars`, read back from storage."""

    bars: DataFrame
    quarantine: DataFrame
    failed_pages: DataFrame


def validate_bars(responses: DataFrame) -> DataFrame:
    """Parse and validate the items in each page's latest response, adding a `verdict` column.

    Items that aren't `ok` retain their original cells in `raw_item` and their page's field list in
    `raw_fields`.
    """
    items, cells = explode_items(
        get_successful_pages(responses), to_struct_type(BAR_SCHEMA)
    )
    parsed_bars = items.select(
        *PAGE_KEY,
        "item_index",
        "item",
        "fields",
        cells["ts_code"].alias("ts_code"),
        parse_date(cells["trade_date"]).alias("trade_date"),
        *[
            parse_cell(cells[name], DoubleType()).alias(name)
            for name in BAR_NUMERIC_FIELDS
        ],
        _count_non_null([cells[name] for name in BAR_NUMERIC_FIELDS]).alias(
            "n_numbers_sent"
        ),
    )
    return (
        parsed_bars.withColumn(
            "n_numbers_read",
            _count_non_null([col(name) for name in BAR_NUMERIC_FIELDS]),
        )
        .withColumn("verdict", expr(_VALIDATION_SQL))
        .selectExpr(
            *PAGE_KEY,
            "item_index",
            *BAR_FIELDS,
            "verdict",
            "IF(verdict = 'ok', NULL, fields) AS raw_fields",
            "IF(verdict = 'ok', NULL, item) AS raw_item",
        )
    )


def _count_non_null(values: list[Column]) -> Column:
    return sum(value.isNotNull().cast("int") for value in values)


def ingest_bars(responses: DataFrame, output_dir: str) -> IngestionResult:
    """Overwrite the `bars`, `quarantine` and `failed_pages` tables in `output_dir`.

    Each table is rebuilt from all of `responses`, so the load is idempotent.
    """
    target_table = expr("IF(verdict = 'ok', 'bars', 'quarantine')")
    saved_tables = save_split_tables(
        validate_bars(responses), output_dir, target_table, ["bars", "quarantine"]
    )
    failed_metadata = get_page_metadata(responses).filter("code IS DISTINCT FROM 0")
    failed_pages = failed_metadata.select(
        *PAGE_KEY, "response_id", "code", "error_message"
    )
    return IngestionResult(
        saved_tables["bars"].drop("verdict", "raw_fields", "raw_item"),
        saved_tables["quarantine"],
        save_as_table(failed_pages, f"{output_dir}/failed_pages"),
    )


def get_bar_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the bar table at `path`, keyed by stock code and trade date."""
    return KeyedTable(spark, path, BAR_SCHEMA, BAR_KEY)


def deduplicate_bars(bars: DataFrame, order_cols: list[str]) -> DataFrame:
    """Keep the latest bar per key by `order_cols`, dropping bars without a code or a valid date."""
    valid_bars = bars.filter(
        (col("ts_code") != "") & parse_date(col("trade_date")).isNotNull()
    )
    return get_latest_by(valid_bars, BAR_KEY, order_cols).select(BAR_FIELDS)


def extract_latest_bars(responses: DataFrame) -> DataFrame:
    """Return the latest complete version of each bar in the responses.

    Partial bars are excluded because their missing fields would overwrite stored values with nulls.
    """
    has_all_fields = size(array_except(lit(BAR_FIELDS), "fields")) == 0
    pages = decode(responses).filter((col("code") == 0) & has_all_fields)
    order_cols = [*ARRIVAL_ORDER, "item_index"]
    bars = to_rows(
        pages, BAR_SCHEMA, [*order_cols, expr("size(item) = size(fields) AS whole")]
    )
    return deduplicate_bars(bars.filter("whole").drop("whole"), order_cols)


def upsert_bars(table: KeyedTable, bars: DataFrame) -> DataFrame:
    """Upsert `bars`, which must be unique by key, writing only new or changed rows.

    Returns the bars written, each with an `outcome` of `inserted` or `updated`.
    """
    existing_bars = table.read().select(
        *BAR_KEY, struct(*BAR_NUMERIC_FIELDS).alias("stored")
    )
    changes = (
        bars.join(existing_bars, BAR_KEY, "left")
        .filter(~col("stored").eqNullSafe(struct(*BAR_NUMERIC_FIELDS)))
        .selectExpr(*BAR_FIELDS, "IF(stored IS NULL, 'inserted', 'updated') AS outcome")
    )
    return table.merge(changes)
