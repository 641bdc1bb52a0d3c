"""Serialize rows to the API's raw format: one field list and positional items per block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
)

from pagelake.functions.cells import finite_or_null
from pagelake.operators.groups import with_row_number


def pack_items(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    fields: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Split each group, ordered by the integer column `order_by`, into JSON blocks.

    A block has its `keys`, `block_index`, `first` value of `order_by`, `n_items`, and the `payload`
    `{"fields": [...], "items": [[...], ...]}`. NaN and infinity are invalid JSON and become null.
    """
    float_columns = {
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    }
    values = [
        finite_or_null(col(name)) if name in float_columns else col(name)
        for name in fields
    ]
    item = to_json(array(*[value.cast("variant") for value in values])).alias("_item")
    items = sort_array(collect_list(struct(order_by, "_item")))["_item"]
    payload = concat(
        lit('{"fields":'),
        to_json(lit(list(fields))),
        lit(',"items":['),
        array_join(items, ","),
        lit("]}"),
    )
    encoded_df = df.select(*keys, order_by, item)
    return (
        with_row_number(encoded_df, keys, [order_by], "_place")
        .groupBy(*keys, expr(f"int(_place DIV {block_size:d}) AS block_index"))
        .agg(
            F.min(order_by).alias("first"),
            count("*").cast("int").alias("n_items"),
            payload.alias("payload"),
        )
    )
