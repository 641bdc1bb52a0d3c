"""Tests for decoding response bodies and cell values. The malformed bodies are synthetic."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest

from pagelake.landing import jobs
from pagelake.landing.decode import decode, decode_status
from pagelake.landing.fields import infer_types, build_inferred_schema
from pagelake.landing.items import to_rows
from pagelake.protocol import Reply, read_reply
from tests.hostile import NO_DATA_BODIES, MALFORMED_BODIES
from tests.support import make_page_body, read_rows, responses, collect_sorted_tuples

INVALID_JSON_BODIES = [
    '{"code":0,"data":{"items":[[NaN]]}}',
    '{"code":0,}',
    '{"code":00}',
    '\ufeff{"code":0}',
]


def replies(spark, bodies):
    return responses(spark, [(1, offset, body) for offset, body in enumerate(bodies)])


def decode_column(spark, cells, data_type):
    """Decode JSON-encoded cells as a column of the given type and return its values."""
    items = ",".join(f"[{cell}]" for cell in cells)
    body = f'{{"code":0,"msg":"say \\"1.5\\"","data":{{"fields":["x"],"items":[{items}]}}}}'
    df = to_rows(decode(replies(spark, [body])), f"x {data_type}", ["item_index"])
    return [row.x for row in df.orderBy("item_index").collect()]


def test_malformed_bodies_decode_to_nulls(spark):
    decoded_df = decode(replies(spark, [*MALFORMED_BODIES, *INVALID_JSON_BODIES]))
    assert set(
        collect_sorted_tuples(
            decoded_df, "code", "msg", "fields", "items", "n_rows", "has_more"
        )
    ) == {(None,) * 6}


def test_missing_fields_and_items_default_to_empty_arrays(spark):
    decoded_df = decode(replies(spark, NO_DATA_BODIES))
    assert (
        collect_sorted_tuples(decoded_df, "code", "fields", "items", "n_rows")
        == [(0, [], [], 0)] * 3
    )


def test_spark_decoders_match_python_parser(spark, hostile_dir):
    flags = ["true", "1", "1.0", "1e0", "-0", '"true"', "false", "0", "2", "null", "[]"]
    bodies = [row["body"] for row in read_rows(hostile_dir, "responses")]
    bodies += [
        *MALFORMED_BODIES,
        *INVALID_JSON_BODIES,
        '{"code":1,"code":0}',
        '{"code":5,"msg":"\\ud800"}',
    ]
    bodies += [
        '{"code":0,"data":{"items":[[{"a":1,"a":2}]]}}',
        '{"code":0,"data":{"items":[null]}}',
    ]
    bodies += [f'{{"code":0,"data":{{"has_more":{flag}}}}}' for flag in flags]
    status_columns = ["code", "msg", "n_rows", "has_more"]
    for decoder in (decode, decode_status):
        for row in (
            decoder(replies(spark, bodies)).select("body", *status_columns).collect()
        ):
            assert Reply(**row.asDict()) == read_reply(row.body)


def test_rejects_bodies_that_break_out_of_json_wrapper(spark):
    bodies = [
        '{"code":0},null]} junk',
        '{"code":0},null],"x":[1',
        'null],"replies":[{},{"code":0}',
    ]
    assert (
        collect_sorted_tuples(decode(replies(spark, bodies)), "code") == [(None,)] * 3
    )


def test_duplicate_key_in_cell_does_not_affect_other_column_types(spark):
    items = (
        '[[1, 2.5, {"k":1,"k":2}, "7", true, null], [2, null, "a\\": 1", "", false, 3]]'
    )
    body = f'{{"code":0,"data":{{"fields":["a","b","c","d","e","f"],"items":{items}}}}}'
    types_df = infer_types(replies(spark, [body]))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            types_df, "field_name", "inferred_type", "n_values"
        )
    ] == [
        ("bigint", 2),
        ("double", 1),
        ("string", 2),
        ("string", 2),
        ("boolean", 2),
        ("bigint", 1),
    ]


@pytest.mark.parametrize("job", [jobs.infer_column_types, jobs.select_fields])
def test_cell_counts_do_not_shuffle_response_bodies(spark, sample_dir, capsys, job):
    job(spark, sample_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not re.search(
        r"\b(body|items)#", " ".join(shuffle_inputs)
    )


def test_maps_cells_to_columns_by_per_page_field_names(spark):
    bodies = [
        make_page_body(["a", "b", "c"], [[1, 2, 3]]),
        make_page_body(["b", "a"], [[5, 4, "surplus"], [7]]),
        make_page_body(["a", "a", "A"], [[8, 0, 0]]),
    ]
    df = to_rows(decode(replies(spark, bodies)), "a int, b int, c int")
    assert collect_sorted_tuples(df) == [
        (None, 7, None),
        (1, 2, 3),
        (4, 5, None),
        (8, None, None),
    ]


def test_numeric_cast_requires_strict_json_number_syntax(spark):
    valid = {"1": 1.0, '"-2.5"': -2.5, "1e3": 1000.0, '"1E-2"': 0.01}
    invalid = [
        '" 1"',
        '"1\\n"',
        '"+1"',
        '"01"',
        '"1."',
        '".5"',
        '"1d"',
        '"NaN"',
        '"1,2"',
        "true",
        "[1]",
    ]
    assert decode_column(spark, [*valid, *invalid], "double") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_casts_cells_to_declared_types(spark):
    numbers = ["9223372036854775807", "2.0", "1e3", "2.5", "9223372036854775808"]
    assert decode_column(spark, numbers, "long") == [2**63 - 1, 2, 1000, None, None]
    assert decode_column(spark, ["true", "0", '"yes"'], "boolean") == [
        True,
        False,
        None,
    ]
    dates = ["20200229", '"00010101"', '"20210229"', '"00000101"', '"2020-02-29"']
    assert decode_column(spark, dates, "date") == [
        date(2020, 2, 29),
        date.min,
        None,
        None,
        None,
    ]
    assert decode_column(spark, ["[1, 2]", "7"], "array<int>") == [[1, 2], None]
    strings = ['"007"', '""', "null", "20200101", '{"a": [1.5]}']
    assert decode_column(spark, strings, "string") == [
        "007",
        "",
        None,
        "20200101",
        '{"a":[1.5]}',
    ]


def test_numbers_decoded_as_strings_preserve_formatting(spark):
    cells = [
        "1.50",
        "20200102.0",
        "1e3",
        "-2.5E-7",
        "1.26065934461682442073",
        "7",
        "[1.5]",
    ]
    assert decode_column(spark, cells, "string") == cells


def exact(cell, scale):
    """Parse a cell as decimal(38, scale) in Python, returning None if invalid or out of range."""
    if not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", str(cell)):
        return None
    try:
        return Decimal(cell).quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=38)
        )
    except InvalidOperation:
        return None


def test_decimals_preserve_precision(spark):
    cells = [
        "1.26065934461682442073",
        "0." + "0" * 20 + "5",
        "-0." + "0" * 20 + "4" + "9" * 40,
    ]
    cells += [
        "123456789012345678901234567890e-15",
        "9" * 18 + "." + "9" * 21,
        "1e18",
        "-0",
    ]
    cells += ["1e999999999", "1e-999999999", "0e999", "-2.5E-20"]
    expected = [exact(cell, 20) for cell in cells]
    assert decode_column(spark, cells, "decimal(38,20)") == expected
    assert (
        decode_column(spark, [f'"{cell}"' for cell in cells], "decimal(38,20)")
        == expected
    )


def test_decimal_decoding_handles_very_long_strings(spark):
    body = make_page_body(["note", "nav"], [['\\"9' * 200_000, 1.5], [[2.5], 3]])
    df = to_rows(decode(replies(spark, [body])), "nav decimal(3,1), note string")
    assert collect_sorted_tuples(df) == [
        (Decimal("1.5"), '\\"9' * 200_000),
        (Decimal(3), "[2.5]"),
    ]


def test_fund_nav_decoding_matches_python_reference(spark, data_dir):
    nav_responses = [
        row for row in read_rows(data_dir, "responses") if row["api_name"] == "fund_nav"
    ]
    nav_responses.sort(key=lambda row: (row["received_at"], row["response_id"]))
    latest_bodies = {
        (row["chunk_id"], row["page_offset"]): row["body"] for row in nav_responses
    }
    expected = []
    for page_key, body in sorted(latest_bodies.items()):
        if not read_reply(body).n_rows:
            continue
        data = json.loads(body, parse_float=str, parse_int=str)["data"]
        for index, item in enumerate(data["items"]):
            get_cell = dict(reversed(list(zip(data["fields"], item)))).get
            decimals = exact(get_cell("unit_nav"), 20), exact(get_cell("net_asset"), 2)
            expected.append(
                (*page_key, index, get_cell("ts_code"), get_cell("nav_date"), *decimals)
            )
    assert (
        expected
        and collect_sorted_tuples(jobs.decode_exact_decimals(spark, data_dir))
        == expected
    )


def test_inferred_schema_decodes_source_pages(spark):
    pages = [
        (1, 0, make_page_body(["n", "x", "big"], [[1, 1, 2**63]])),
        (2, 0, make_page_body(["n", "x", "later"], [[2, 1.0, None]])),
    ]
    types_df = infer_types(responses(spark, pages))
    schema = build_inferred_schema(types_df, "daily")
    assert schema.simpleString() == "struct<n:bigint,x:double,big:double,later:string>"
    assert collect_sorted_tuples(
        types_df.filter("n_chunks_differing > 0"), "field_name"
    ) == [("x",)]
    df = to_rows(decode(responses(spark, pages)), schema)
    assert collect_sorted_tuples(df) == [(1, 1.0, 2.0**63, None), (2, 1.0, None, None)]
