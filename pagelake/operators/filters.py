"""Filter landed tables by request parameters, using the same semantics as the service.

A parameter named after a string column is an IN filter over its comma-separated values.
`start_date` and `end_date` are inclusive bounds, compared as strings. Predicates are combined with
AND and never match nulls. Null, empty and unknown parameters are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from pagelake.operators.groups import with_row_number
from pagelake.protocol import DATE_FIELD


def select_fields(df: DataFrame, fields: str) -> DataFrame:
    """Select the listed columns in order, ignoring unknown names. An empty list selects all."""
    if not fields:
        return df
    names = [name for name in dict.fromkeys(fields.split(",")) if name in df.columns]
    return df.select([df[f"`{name}`"] for name in names])


def apply_params(
    df: DataFrame, params: Mapping[str, str | None], date_col: str = DATE_FIELD
) -> DataFrame:
    """Filter rows by one request's parameters. Predicates are pushed down to the Parquet scan."""
    string_cols = get_string_columns(df)
    for name, value in params.items():
        if not value:
            continue
        if name in string_cols:
            df = df.filter(col(name).isin(value.split(",")))
        elif name == "start_date" and date_col in string_cols:
            df = df.filter(col(date_col) >= value)
        elif name == "end_date" and date_col in string_cols:
            df = df.filter(col(date_col) <= value)
    return df


def slice_rows(
    df: DataFrame, order_by: Sequence[str], offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Apply `offset` and `limit` in `order_by` order, adding each row's `position`."""
    remaining = with_row_number(df, [], order_by, "position").filter(
        col("position") >= offset
    )
    return (
        remaining
        if limit is None
        else remaining.filter(col("position") < offset + limit)
    )


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row `count` for each non-null key."""
    return df.filter(col(key).isNotNull()).groupBy(key).count()


def head(
    df: DataFrame,
    order_by: Sequence[str],
    n: int,
    rank_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each group's first `n` rows by `order_by`, with a zero-based row number in `rank_col`.

    Spark applies limits of up to 1000 before the shuffle, so hot keys add no extra cost.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, rank)
        .filter(col(rank_col) <= n)
        .withColumn(rank_col, col(rank_col) - 1)
    )


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, which request parameters can filter on."""
    return [name for name, data_type in df.dtypes if data_type == "string"]
