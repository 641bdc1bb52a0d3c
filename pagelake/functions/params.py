"""Expressions over request parameters, stored as `map<string,string>` columns.

Numbers and booleans are stored as JSON text. A chunk table lists their keys in the optional
`literals` column, and their values are sent unquoted.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterable, Mapping
from decimal import Decimal
from numbers import Real

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    create_map,
    format_string,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_keys,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from pagelake.protocol import ROW_COUNT_PATTERN

# Default file name format: characters to replace or trim, placeholders for parts that are null or
# empty after sanitizing, and the stem for a chunk without parameters.
UNSAFE_NAME_CHARACTERS = "[^0-9A-Za-z._=-]+"
TRIMMED_NAME_CHARACTERS = "._"
NULL_NAME_PART = "None"
EMPTY_NAME_PART = "empty"
FALLBACK_NAME_FORMAT = "part-%06d"

_LITERAL_TYPE_PATTERN = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT|BOOLEAN)"


def build_param_map(values: Mapping[str, object]) -> Column:
    """Build a parameter map from columns and Python values."""
    pairs = [
        part for key, value in values.items() for part in (lit(key), _as_text(value))
    ]
    return create_map(*pairs).cast("map<string,string>")


def is_literal(value: object) -> bool:
    """Check whether a Python value is sent as a JSON number or boolean rather than a string."""
    return isinstance(value, (Real, Decimal, np.bool_))


def serialize_param(value: object) -> str | None:
    """Serialize a value for a parameter map. NaN and infinities, invalid in JSON, become null."""
    if isinstance(value, (bool, np.bool_)):
        return json.dumps(bool(value))
    return (
        None
        if value is None or (is_literal(value) and not math.isfinite(value))
        else str(value)
    )


def deserialize_params(
    params: Iterable[tuple[str, str | None]], literals: Collection[str]
) -> dict:
    """Convert parameter map entries to the Python values sent in a request."""
    return {
        key: json.loads(text) if text and key in literals else text
        for key, text in params
    }


def literal_keys(values: Mapping[str, object]) -> Column:
    """Build the `literals` column that accompanies `build_param_map(values)`."""
    keys = [lit(key) for key, value in values.items() if is_literal(value)]
    return array(*keys).cast("array<string>")


def get_chunk_literals(chunks: DataFrame) -> Column:
    """Return the keys of each chunk's numeric and boolean parameters."""
    empty_array = array().cast("array<string>")
    return (
        coalesce("literals", empty_array)
        if "literals" in chunks.columns
        else empty_array
    )


def split_variant_params(variant_params: Column) -> dict[str, Column]:
    """Split a `map<string,variant>` of typed parameters into `params` and `literals` columns."""
    value_types = transform_values(
        variant_params, lambda _, value: schema_of_variant(value)
    )
    literal_types = map_filter(
        value_types, lambda _, dtype: dtype.rlike(_LITERAL_TYPE_PATTERN)
    )
    return {
        "params": variant_params.cast("map<string,string>"),
        "literals": map_keys(literal_types),
    }


def merge_params(base: Column, overrides: Column) -> Column:
    """Merge two parameter maps. A key in `overrides` takes precedence even if its value is null."""
    return map_concat(
        map_filter(base, lambda key, _: ~has_param(overrides, key)), overrides
    )


def has_param(params: Column, key: Column | str) -> Column:
    """Check whether a key is present, regardless of its value."""
    return array_contains(map_keys(params), key)


def get_nonempty_param(params: Column, key: str) -> Column:
    """Return a parameter's value, or null if it is missing, null or empty (all mean no filter)."""
    value = params[key]
    return when(value != "", value)


def parse_row_count_param(
    params: Column, key: str, literals: Column | None = None
) -> Column:
    """Parse `offset` or `limit` from 1-9 ASCII digits or a non-negative long literal, else null."""
    value = params[key]
    is_number = False if literals is None else array_contains(literals, key)
    is_valid = value.rlike(rf"\A{ROW_COUNT_PATTERN}\z") | (
        value.rlike(r"\A[0-9]+\z") & is_number
    )
    return when(is_valid, value.try_cast("long"))


def start_offset(params: Column, literals: Column | None = None) -> Column:
    """Return a request's starting row offset, defaulting to 0."""
    return coalesce(parse_row_count_param(params, "offset", literals), lit(0))


def members(comma_list: Column) -> Column:
    """Split a comma-separated list without trimming or deduplicating its values."""
    return split(comma_list, ",")


def is_valid_filter_key(key: Column) -> Column:
    """Check that a filter key matches only itself: empty matches all, and a comma makes a list."""
    return (key != "") & ~key.contains(",")


def fingerprint(params: Column, *text_cols: Column | str) -> Column:
    """Compute a stable SHA-256 hash of the text columns and parameters, ignoring key order."""
    payload = struct(
        array(*text_cols).alias("texts"),
        sort_array(map_entries(params)).alias("params"),
    )
    return sha2(to_json(payload, {"ignoreNullFields": "false"}), 256)


def request_fingerprint() -> Column:
    """Hash a chunk's `api_name`, `fields` and `params` to identify its request."""
    return fingerprint(col("params"), "api_name", "fields")


def default_file_name(
    chunk_index: Column, params: Column, file_format: Column
) -> Column:
    """Build a safe, readable file name such as `end_date=20200131__ts_code=000001.XA.csv`."""
    pairs = transform(
        sort_array(map_entries(params)),
        lambda entry: concat_ws(
            "=", sanitize_name_part(entry["key"]), sanitize_name_part(entry["value"])
        ),
    )
    fallback_stem = format_string(FALLBACK_NAME_FORMAT, chunk_index)
    stem = when(size(params) > 0, array_join(pairs, "__")).otherwise(fallback_stem)
    return concat_ws(".", stem, file_format)


def sanitize_name_part(text: Column) -> Column:
    """Sanitize text for use in a file name. The result is never empty or dot-prefixed (hidden)."""
    safe = regexp_replace(
        coalesce(text, lit(NULL_NAME_PART)), UNSAFE_NAME_CHARACTERS, "_"
    )
    trimmed = btrim(safe, lit(TRIMMED_NAME_CHARACTERS))
    return regexp_replace(trimmed, r"\A\z", EMPTY_NAME_PART)


def _as_text(value: object) -> Column:
    return lit(value if isinstance(value, Column) else serialize_param(value)).cast(
        "string"
    )
