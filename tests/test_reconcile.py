"""Tests for chunk matching and reconciliation: results against a Python reference, and shuffle volume."""

from itertools import product

import pytest

from pagelake.landing import audits
from pagelake.operators import groups
from pagelake.operators.matching import match_chunks
from pagelake.storage import paths
from tests.support import (
    NO_BROADCAST_CONF,
    make_chunk_rows,
    make_error_body,
    make_page_body,
    make_response_rows,
    collect_shuffle_metrics,
    table,
    collect_sorted_tuples,
)

KEY_COLUMNS = ["ts_code", "trade_date"]


def selected(spark, chunks, bars):
    daily_df = table(
        spark, "daily", [dict(zip(["row_id", *KEY_COLUMNS], bar)) for bar in bars]
    )
    return match_chunks(table(spark, "chunks", chunks), daily_df, "ts_code", "row_id")


def run_reconcile(spark, expected_keys, response_rows):
    keys_df = spark.createDataFrame(
        expected_keys, "chunk_id long, ts_code string, trade_date string"
    )
    return audits.reconcile_bar_counts(
        keys_df.select("chunk_id"),
        keys_df,
        table(spark, "responses", response_rows),
        "5",
    )


def passes(bar, param_name, param_value):
    if (column_value := bar[1] if param_name == "ts_code" else bar[2]) is None:
        return False
    return (
        column_value >= param_value
        if param_name == "start_date"
        else column_value in param_value.split(",")
    )


@pytest.mark.parametrize("block_bits", [2, 16])
def test_offset_and_limit_count_null_and_duplicate_bars(spark, monkeypatch, block_bits):
    monkeypatch.setattr(groups, "_BLOCK_BITS", block_bits)
    keys = [("A", "1"), (None, None)] * 4 + [
        *product(["A", "B", "", None], ["1", "2", None])
    ]
    bars = [(row_id, *key) for row_id, key in enumerate([*keys, ("C", "3"), *keys])]
    bars = sorted(bars + bars[::7], key=lambda bar: bar[0])
    filter_sets = [
        {},
        {"ts_code": "A,C,,A"},
        {"trade_date": "1,9"},
        {"start_date": "2"},
    ]
    filter_sets.append({"ts_code": "A,B", "trade_date": "2"})
    chunk_specs, expected = [], set()
    for filters, offset, limit in product(
        filter_sets, [0, 3, 12, 40], [None, 0, 1, 4, 9]
    ):
        matching_bars = [
            bar
            for bar in bars
            if all(passes(bar, *condition) for condition in filters.items())
        ]
        expected |= {
            (len(chunk_specs), *bar[1:])
            for bar in matching_bars[offset:][:limit]
            if None not in bar
        }
        chunk_specs.append((0, {**filters, "offset": str(offset), "limit": str(limit)}))
    assert (
        set(collect_sorted_tuples(selected(spark, make_chunk_rows(*chunk_specs), bars)))
        == expected
    )


def test_chunks_with_same_id_share_row_numbering(spark):
    chunk_specs = [
        (0, {"limit": "2"}),
        (0, {"limit": "2"}),
        (1, {"ts_code": "B", "limit": "1"}),
        (1, {}),
    ]
    chunks = [
        {"chunk_id": chunk_id, "params": params} for chunk_id, params in chunk_specs
    ]
    matched_df = selected(spark, chunks, [(0, "A", "1"), (1, "B", "1"), (2, "C", "1")])
    assert collect_sorted_tuples(matched_df, "chunk_id", "ts_code") == [
        (0, "A"),
        (0, "A"),
        (1, "B"),
        (1, "C"),
    ]


def test_empty_bars_or_chunks_match_no_rows(spark):
    assert (
        collect_sorted_tuples(
            selected(spark, make_chunk_rows((0, {}), (0, {"limit": "1"})), [])
        )
        == []
    )
    assert collect_sorted_tuples(selected(spark, [], [(0, "A", "1")])) == []


def test_bars_are_not_reshuffled_for_duplicates_or_unrequested_dates(
    spark, settings, monkeypatch
):
    settings(NO_BROADCAST_CONF)
    shuffle_counts = []
    original_write_new = paths.write_new

    def record_shuffle_and_write(df, path, **options):
        shuffle_counts.extend(collect_shuffle_metrics(df))
        return original_write_new(df, path, **options)

    monkeypatch.setattr(paths, "write_new", record_shuffle_and_write)
    bars = [(n, str(n // 20), str(n % 20)) for n in range(10_000)]
    chunks = make_chunk_rows(
        (0, {"ts_code": "7", "limit": "5"}), (0, {"trade_date": "3"})
    )
    shuffle_counts.extend(collect_shuffle_metrics(selected(spark, chunks, bars)))
    assert sum(shuffle_counts) < 3.5 * len(bars)


def test_non_key_response_fields_are_pruned_before_shuffle(spark, settings):
    settings(NO_BROADCAST_CONF)
    body = make_page_body(["remark", *KEY_COLUMNS], [["x" * 100_000, "A", "1"]])
    result_df = run_reconcile(
        spark, [(0, "A", "1")], make_response_rows([(0, 0, body)])
    )
    assert sum(collect_shuffle_metrics(result_df, "dataSize")) < len(body) / 10
    assert collect_sorted_tuples(result_df) == [(0, 1, 1, 0, 0, 0)]


def test_keys_are_read_verbatim_from_latest_response_only(spark):
    # The edge-case and malformed responses are synthetic.
    valid_body = make_page_body(KEY_COLUMNS, [["A", "1"]])
    special_char_code = '银"\\\n'
    bodies_by_code = {
        "A": make_page_body(
            ["trade_date", "ts_code", "ts_code"], [[1, "A", "B"], ["2"], [None, "A"]]
        ),
        "1.50": valid_body.replace('"A"', "1.50"),
        "[1,true]": make_page_body(KEY_COLUMNS, [[[1, True], "1"]]),
        special_char_code: make_page_body(KEY_COLUMNS, [[special_char_code, "1"]] * 2),
        "": make_page_body(KEY_COLUMNS, [["", "1"]]),
    }
    bodies_without_keys = [
        None,
        valid_body[:-1],
        make_error_body(503),
        make_page_body(KEY_COLUMNS, []),
        make_page_body(KEY_COLUMNS[:1], [["A"]]),
    ]
    cases = list(
        enumerate(
            [*bodies_by_code.items(), *[("A", body) for body in bodies_without_keys]]
        )
    )
    response_rows = make_response_rows(
        [
            (n, 0, body)
            for n, (_, latest_body) in cases
            for body in (valid_body, latest_body)
        ]
    )
    result_df = run_reconcile(
        spark, [(n, code, "1") for n, (code, _) in cases], response_rows * 2
    )
    assert [row[1:] for row in collect_sorted_tuples(result_df)] == [
        (1, 1, 0, 0, 0)
    ] * 5 + [(1, 0, 1, 0, 0)] * 5
