"""Parse raw response bodies into status and page columns in the JVM, tolerating malformed input.

A valid body is `{"code": 0, "msg": "", "data": {"fields": [...], "items": [[...]], "has_more":
true}}`, where everything but the 32-bit `code` may be absent or null. Any other body decodes to a
null code, even if it starts with valid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    try_parse_json,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Fields are parsed as variants where their JSON type matters; as strings, 5 and "5" are identical.
_WRAPPED_RESPONSE_SCHEMA = """struct<
    replies: array<struct<
        code: int,
        msg: variant,
        data: struct<fields: array<variant>, items: array<array<{cell_type}>>, has_more: variant>
    >>,
    corrupt: string
>"""

_VALIDATED_CODE_SQL = """
    CASE WHEN _parsed.corrupt IS NULL
          AND size(_parsed.replies) = 3
          AND get(_parsed.replies, 0).code = _seal AND get(_parsed.replies, 2).code = _seal
          AND coalesce(schema_of_variant(_reply.msg), 'VOID') IN ('STRING', 'VOID')
          AND forall(_reply.data.fields, name -> schema_of_variant(name) <=> 'STRING') IS NOT FALSE
          AND forall(_reply.data.items, item -> item IS NOT NULL) IS NOT FALSE
    THEN _reply.code END
"""

_RESPONSE_FIELD_EXPRS = {
    "msg": "IF(code IS NULL, NULL, CAST(_reply.msg AS string))",
    "fields": "IF(code = 0, nvl(CAST(_reply.data.fields AS array<string>), array()), NULL)",
    "items": "IF(code = 0, nvl(_reply.data.items, array()), NULL)",
    "n_rows": "IF(code = 0, nvl(array_size(_reply.data.items), 0), NULL)",
    "has_more": """
        IF(code = 0 AND schema_of_variant(_reply.data.has_more) IN ('BOOLEAN', 'BIGINT'),
           CASE try_cast(_reply.data.has_more AS int) WHEN 1 THEN true WHEN 0 THEN false END, NULL)
    """,
}

# Captures the text before the next number outside a string, and then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Captures an object key with its colon, or the opening and closing quotes of a string value.
_KEY_OR_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")'
_STRING_ITEMS_SCHEMA = "data struct<items: array<array<string>>>"


def decode(responses: DataFrame, cell_type: str = "string") -> DataFrame:
    """Add `code`, `msg`, `fields`, `items`, `n_rows` and `has_more`, parsed from `body`.

    The last four are null unless the code is 0. Cells are strings by default. `cell_type="variant"`
    preserves their JSON types, and is also faster when only the counts are used.
    """
    # from_json stops after the first value. Wrap the body between two sentinel elements that it
    # cannot forge to verify that it contains exactly one JSON value.
    hashed = responses.withColumn("_seal", F.hash("body"))
    sentinel = concat(lit('{"code":'), col("_seal").cast("string"), lit("}"))
    elements = concat(sentinel, lit(","), "body", lit(","), sentinel)
    wrapped = concat(lit('{"replies":['), elements, lit("]}"))
    schema, text_schema = (
        _WRAPPED_RESPONSE_SCHEMA.format(cell_type=dtype)
        for dtype in (cell_type, "string")
    )
    parsed = hashed.withColumn(
        "_parsed", _block_pushdown(from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    )
    columns = {name: expr(sql) for name, sql in _RESPONSE_FIELD_EXPRS.items()}
    if schema != text_schema:
        # Variants reject objects with duplicate keys, so validate those pages with string cells.
        as_text = from_json(wrapped, text_schema, _STRICT_JSON_OPTIONS).cast(schema)
        parsed = parsed.withColumn("_as_text", isnotnull("_parsed.corrupt"))
        with_fallback = when(col("_as_text"), as_text).otherwise(col("_parsed"))
        parsed = parsed.withColumn("_parsed", _block_pushdown(with_fallback))
        needs_reparse = col("_as_text") & (columns["n_rows"] > 0)
        columns["items"] = when(
            needs_reparse, _parse_variant_cells(col("body"))
        ).otherwise(columns["items"])
    return (
        parsed.withColumn("_reply", get("_parsed.replies", 1))
        .withColumn("code", expr(_VALIDATED_CODE_SQL))
        .withColumns(columns)
        .drop("_seal", "_parsed", "_as_text", "_reply")
    )


def _parse_variant_cells(body: Column) -> Column:
    """Parse a valid body's items as variants, keeping cells that variants reject as strings.

    A second parse with every string value blanked identifies which cells were JSON strings.
    """

    def to_variant(text: Column, blanked: Column) -> Column:
        return coalesce(when(blanked != "", try_parse_json(text)), text.cast("variant"))

    payloads = (body, regexp_replace(body, _KEY_OR_STRING_PATTERN, "$1$2$3"))
    items, blanked_items = (
        from_json(payload, _STRING_ITEMS_SCHEMA)["data"]["items"]
        for payload in payloads
    )
    return zip_with(
        items, blanked_items, lambda item, blanked: zip_with(item, blanked, to_variant)
    )


def _block_pushdown(value: Column) -> Column:
    """Wrap `value` in a generator so that filter pushdown cannot evaluate it a second time."""
    return explode(array(value))


def decode_status(responses: DataFrame) -> DataFrame:
    """Like `decode`, but without the `items` column."""
    return decode(responses, "variant").drop("items")


def decode_valid_pages(pages: DataFrame) -> DataFrame:
    """Add `fields` and string `items` to validated pages with a known `n_rows`.

    The query fails if the items of a non-empty page cannot be parsed.
    """
    schema = "data struct<fields: array<string>, items: array<array<string>>>"
    empty_or_error = (
        "IF(n_rows = 0, array(), raise_error('a landed page is unreadable'))"
    )
    items = f"IF(_page.items IS NULL, {empty_or_error}, _page.items)"
    return (
        pages.withColumn("_page", _block_pushdown(from_json("body", schema)["data"]))
        .withColumns(
            {"fields": expr("nvl(_page.fields, array())"), "items": expr(items)}
        )
        .drop("_page")
    )


def parse_items_lossless(body: Column) -> Column:
    """Parse a valid body's items, preserving the original text of each number.

    The JSON parser converts fractional numbers to doubles, so numbers are quoted before parsing.
    """
    quoted = regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return from_json(quoted, _STRING_ITEMS_SCHEMA)["data"]["items"]


def error_message() -> Column:
    """Return the best available error message for a failed, decoded response."""
    return expr(
        "coalesce(msg, error_text, CASE WHEN code IS NULL THEN 'unreadable reply' END)"
    )
