"""Helpers for reading the call log, whose rows may be delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import rank, row_number

CALL_ORDER = ["sent_at", "call_id"]


def deduplicate_calls(
    call_log: DataFrame, *columns: Column | str, along: WindowSpec | None = None
) -> DataFrame:
    """Return one row per `call_id` with only `columns`. Duplicates are combined before the shuffle.

    If the calls go through a window anyway, pass it as `along` to deduplicate over it and avoid the
    extra shuffle. The window must be partitioned or ordered by `call_id` and each of the columns.
    """
    calls = call_log.select("call_id", *columns)
    if along is None:
        return calls.distinct()
    is_duplicate = row_number().over(along) > rank().over(along)
    return (
        calls.withColumn("_is_copy", is_duplicate)
        .filter("NOT _is_copy")
        .drop("_is_copy")
    )
