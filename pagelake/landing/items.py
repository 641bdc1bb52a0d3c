"""Convert the field lists and positional items of decoded pages into named, typed columns.

Cells are looked up by each page's own field names, so a service that reorders, adds or drops fields
between pages cannot move values into the wrong column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    col,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, StringType, StructType

from pagelake.catalog import Schema, to_struct_type
from pagelake.functions.cells import parse_cell
from pagelake.landing.decode import decode, parse_items_lossless

# Matches a double as formatted by the decoder. The first two checks let most cells skip the regex.
_IS_FRACTION_SQL = """
    (contains({cell}, '.') AND right({cell}, 1) <= '9'
     AND {cell} RLIKE '^-?[0-9]+[.][0-9]+(E-?[0-9]+)?$')
"""
# A body that does not match contains no number that the decoder would convert to a double.
_FRACTION_HINT_PATTERN = "[0-9][.eE][-+0-9]"


def to_rows(
    pages: DataFrame, schema: Schema, extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per item, with `extra_cols` followed by the fields of `schema`.

    `extra_cols` may reference the page columns, `item` and the zero-based `item_index`. Missing or
    unparseable cells are null. Decimal and string fields preserve the source precision.
    """
    schema = to_struct_type(schema)
    items, cells = explode_items(pages, schema)
    typed_cols = [
        parse_cell(cells[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return items.select(*extra_cols, *typed_cols)


def explode_items(
    pages: DataFrame, schema: StructType
) -> tuple[DataFrame, dict[str, Column]]:
    """Return one row per item, and a mapping from field name to its string cell expression.

    Decoding converts fractional numbers to doubles. Only pages with such a number in a decimal or
    string field are reparsed from `body` to recover the original digits.
    """
    cells, fraction_checks = {}, ["false"]
    for index, field in enumerate(schema):
        cell = f"get(item, _places[{index}])"
        if isinstance(field.dataType, (DecimalType, StringType)):
            fraction_checks.append(_IS_FRACTION_SQL.format(cell=cell))
            lossless_cell = f"get(get(_digits, item_index), _places[{index}])"
            cell = f"IF(_digits IS NOT NULL AND {fraction_checks[-1]}, {lossless_cell}, {cell})"
        cells[field.name] = expr(cell)

    field_indices = [
        array_position("fields", name).cast("int") - 1 for name in schema.names
    ]
    needs_reparse = expr(f"exists(items, item -> {' OR '.join(fraction_checks)})")
    items = (
        pages.withColumn("_places", array(*field_indices))
        .withColumn("_digits", when(needs_reparse, parse_items_lossless(col("body"))))
        .select("*", posexplode("items").alias("item_index", "item"))
    )
    return items, cells


def project_key_fields(responses: DataFrame, key_fields: Sequence[str]) -> DataFrame:
    """Project each `body` to `key_fields`, as strings, to avoid shuffling the other cells.

    A response that failed or lacks a key field gets a null body. It is retained because it may be
    the latest for its page. One with a fractional key keeps its full body to preserve precision.
    """
    field_indices = [
        array_position("fields", name).cast("int") - 1 for name in key_fields
    ]
    cells = [f"get(item, _places[{index}])" for index in range(len(key_fields))]
    fraction_check = " OR ".join(_IS_FRACTION_SQL.format(cell=cell) for cell in cells)
    items = expr(f"transform(items, item -> array({', '.join(cells)})) AS items")
    data = struct(lit(list(key_fields)).alias("fields"), items).alias("data")
    has_fractional_key = expr(f"exists(items, item -> {fraction_check})")
    body = when(has_fractional_key, col("body")).otherwise(
        to_json(struct("code", data))
    )
    return (
        decode(responses)
        .withColumn("_places", array(*field_indices))
        .withColumn("body", when(array_min("_places") >= 0, body))
        .select(responses.columns)
    )


def with_field_values(
    pages: DataFrame, names: Column, start: Column, stop: Column
) -> DataFrame:
    """Add `columns`, with one array of cells per field in `names` for the items in `[start, stop)`.

    Use this when the fields vary by row. Cells are strings that preserve the source precision. Only
    pages that may contain a fractional number are reparsed.
    """
    cell = "get(items[at], place)"
    is_fraction = _IS_FRACTION_SQL.format(cell=cell)
    lossless_cell = (
        f"IF(_digits IS NOT NULL AND {is_fraction}, get(_digits[at], place), {cell})"
    )
    body = col("body")
    item_indices = transform("items", lambda _, index: index)
    field_indices = transform(
        names, lambda name: array_position("fields", name).cast("int") - 1
    )
    temp_cols = {
        "_places": field_indices,
        "_wanted": F.filter(
            item_indices, lambda index: (index >= start) & (index < stop)
        ),
        "_digits": when(body.rlike(_FRACTION_HINT_PATTERN), parse_items_lossless(body)),
    }
    # Use a generator so that the temporary columns are evaluated once per page, not once per cell.
    generator = inline(
        array(struct(*[value.alias(name) for name, value in temp_cols.items()]))
    )
    columns = expr(
        f"transform(_places, place -> transform(_wanted, at -> {lossless_cell}))"
    )
    return pages.select("*", generator).withColumn("columns", columns).drop(*temp_cols)


def summarize_fields(summary_fn: Callable[[Column], Column]) -> Column:
    """Return an array of (`field_index`, `field_name`, `summary`) for a page's distinct fields."""

    def summarize_field(name: Column, index: Column) -> Column:
        cells = transform("items", lambda item: get(item, index))
        field_summary = struct(
            index.alias("field_index"),
            name.alias("field_name"),
            summary_fn(cells).alias("summary"),
        )
        return when(array_position("fields", name) == index + 1, field_summary)

    return array_compact(transform("fields", summarize_field))


def row_position() -> Column:
    """Return an item's `position`, based on its page's `first_position`, for use with `to_rows`."""
    return expr("first_position + item_index AS position")
