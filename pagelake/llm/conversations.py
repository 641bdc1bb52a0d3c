"""Conversations, stored as one row per turn with `conv_id`, `turn`, `role` and `text`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, transform

from pagelake.llm.frames import sanitize_text

TURN_ORDER = ["turn", "role", "text"]


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select and normalize the four turn columns, ready for sorting by `TURN_ORDER`.

    A null role or text becomes an empty string, and a null `turn` sorts first. Ties on `turn` are
    broken by role and then text, and duplicate rows are kept as repeated turns. Rows with a null
    `conv_id` form one conversation.
    """
    role = sanitize_text("role").alias("role")
    return turns.select(col("conv_id").cast("long"), "turn", role, sanitize_text())


def collect_turns(turns: DataFrame) -> DataFrame:
    """Return one row per `conv_id`, with its `turns` as an ordered array of `role` and `text`."""
    sorted_turns = sort_array(collect_list(struct(*TURN_ORDER)))
    messages = transform(sorted_turns, lambda turn: turn.dropFields("turn"))
    return normalize_turns(turns).groupBy("conv_id").agg(messages.alias("turns"))
