"""Route landed responses to the good, replay or dead-letter table based on the retry policy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

from pagelake.functions.replies import reply_class
from pagelake.landing.decode import decode_status
from pagelake.landing.pages import ARRIVAL_ORDER
from pagelake.protocol import RETRYABLE_CODES
from pagelake.storage.tables import save_split_tables

TABLE_BY_RESPONSE_CLASS = {"ok": "good", "retryable": "replay", "fatal": "dead_letter"}

_FAILURE_CAUSE_SQL = """
    CASE WHEN body IS NULL THEN 'transport'
         WHEN code IS NULL THEN 'decode'
         WHEN code != 0 THEN 'service'
    END
"""


def with_response_class(
    responses: DataFrame, retryable_codes: Sequence[int] = RETRYABLE_CODES
) -> DataFrame:
    """Deduplicate responses and add their status, `reply_class` and `cause`, keeping the raw body.

    Supports both batch and streaming DataFrames.
    """
    return (
        decode_status(responses.dropDuplicates(ARRIVAL_ORDER))
        .drop("fields")
        .withColumn("reply_class", reply_class(col("code"), retryable_codes))
        .withColumn("cause", expr(_FAILURE_CAUSE_SQL))
    )


def destination_table() -> Column:
    """Return the destination table name for a classified response."""
    table_by_class = create_map(
        *[lit(name) for pair in TABLE_BY_RESPONSE_CLASS.items() for name in pair]
    )
    return table_by_class[col("reply_class")]


def route_responses(
    responses: DataFrame,
    output_dir: str,
    retryable_codes: Sequence[int] = RETRYABLE_CODES,
) -> DataFrame:
    """Overwrite the three tables in `output_dir`, and read back their union."""
    classified = with_response_class(responses, retryable_codes)
    tables = save_split_tables(
        classified, output_dir, destination_table(), TABLE_BY_RESPONSE_CLASS.values()
    )
    return reduce(DataFrame.unionByName, tables.values())
