"""Tests for CSV exports, read back with both Spark and independent readers."""

import codecs
import csv
import io
import math
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from pagelake.sinks import export
from pagelake.sinks.export import (
    export_csv,
    finish_export,
    read_export,
    read_export_in_order,
)
from pagelake.sinks.files import read_batches
from tests.support import collect_sorted_tuples

EDGE_CASE_TEXTS = [
    " pad ",
    "007",
    "NA",
    "null",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "x\ny",
    "x\r\ny",
]
EDGE_CASE_TEXTS += [
    "x\ry",
    "#",
    "\t",
    "银行𠮷",
    "\ufeffmark",
    "nul\0byte",
    "long " * 20_000,
]


def parse(file):
    return list(
        csv.reader(io.StringIO(file.read_bytes().decode("utf-8-sig"), newline=""))
    )


def read_first_cells_recursively(directory):
    """Return first-column values from all CSV files under a directory, including hidden files."""
    return [
        int(row[0])
        for file in sorted(directory.rglob("*.csv"))
        for row in parse(file)[1:]
    ]


@pytest.mark.parametrize("bom", [True, False])
def test_strings_round_trip(spark, tmp_path, bom):
    df = spark.createDataFrame(
        list(zip([*EDGE_CASE_TEXTS, "", None], range(99))), "text string, id int"
    )
    export_csv(df.repartition(3), str(tmp_path), bom=bom)
    actual_df = read_export(spark, str(tmp_path), df.schema)
    assert [text for _, text in collect_sorted_tuples(actual_df, "id", "text")] == [
        *EDGE_CASE_TEXTS,
        None,
        None,
    ]

    files = list(tmp_path.glob("*.csv"))
    assert all(
        file.read_bytes().startswith(codecs.BOM_UTF8 * bom + b"text,id\n")
        for file in files
    )
    text_by_id = {
        int(row_id): text for file in files for text, row_id in parse(file)[1:]
    }
    assert [text_by_id[row_id] for row_id in sorted(text_by_id)] == [
        *EDGE_CASE_TEXTS,
        "",
        "",
    ]


def test_non_string_types_round_trip(spark, tmp_path):
    schema = "number double, exact decimal(38,20), day date, flag boolean"
    rows = [
        (number, Decimal("1e-20"), date(1, 1, 1), True)
        for number in (-math.inf, 5e-324, 0.3)
    ]
    export_csv(
        spark.createDataFrame([*rows, (math.nan, None, None, None)], schema),
        str(tmp_path),
    )
    *actual_rows, nan_row = collect_sorted_tuples(
        read_export(spark, str(tmp_path), schema)
    )
    assert actual_rows == rows and math.isnan(nan_row[0])


def test_files_sorted_by_name_preserve_row_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("id * 7 % 500 AS row_id", "id * 7 % 500 AS value")
    export_csv(df, str(tmp_path), ["value"], order_by=["row_id"])
    files = sorted(tmp_path.glob("*.csv"))
    assert len(files) > 1
    assert [int(cell) for file in files for (cell,) in parse(file)[1:]] == list(
        range(500)
    )
    actual_df = read_export_in_order(spark, str(tmp_path), "value long")
    assert collect_sorted_tuples(actual_df) == [(value, value) for value in range(500)]


def test_overwrites_previous_export_and_keeps_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    export_csv(spark.range(100, numPartitions=5), str(tmp_path))
    export_csv(spark.range(2, numPartitions=1), str(tmp_path))
    assert collect_sorted_tuples(read_export(spark, str(tmp_path), "id long")) == [
        (0,),
        (1,),
    ]
    export_csv(spark.range(0), str(tmp_path))
    assert read_export(spark, str(tmp_path), "id long").isEmpty()
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_failed_export_preserves_previous_export(spark, tmp_path):
    failing_df = spark.range(8).selectExpr("IF(id = 7, raise_error('stop'), id) AS id")
    with pytest.raises(Exception, match="stop"):
        export_csv(failing_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path), "id long")
    export_csv(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        export_csv(failing_df, str(tmp_path))
    assert collect_sorted_tuples(read_export(spark, str(tmp_path), "id long")) == [
        (0,),
        (1,),
    ]
    assert read_first_cells_recursively(tmp_path) == [0, 1]
    assert not any(entry.is_dir() for entry in tmp_path.iterdir())


def test_recursive_readers_see_no_stale_rows_after_overwrite(spark, tmp_path):
    export_csv(
        spark.range(10, 15, numPartitions=5).selectExpr("id AS old", "1"), str(tmp_path)
    )
    export_csv(spark.range(2, numPartitions=1), str(tmp_path), bom=True)
    assert read_first_cells_recursively(tmp_path) == [0, 1]
    assert all(
        file.read_bytes().startswith(b"\xef\xbb\xbfid\n")
        for file in tmp_path.glob("*.csv")
    )
    assert duckdb.sql(f"FROM '{tmp_path}/**/*.csv'").fetchall() == [(0,), (1,)]
    recursive_df = spark.read.csv(
        str(tmp_path), "id long", header=True, recursiveFileLookup=True
    )
    assert collect_sorted_tuples(recursive_df) == [(0,), (1,)]
    assert not any(entry.is_dir() for entry in tmp_path.iterdir())


def test_finish_export_completes_interrupted_commit(spark, tmp_path, monkeypatch):
    original_for_each_partition = export.for_each_partition

    def fail_after_one_move(moves_df, action):
        original_for_each_partition(moves_df.filter("number = 1"), action)
        raise InterruptedError

    export_csv(spark.range(10, 15, numPartitions=5), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "for_each_partition", fail_after_one_move)
        export_csv(spark.range(3, numPartitions=3), str(tmp_path))
    with pytest.raises(RuntimeError, match="only partly in place"):
        read_export(spark, str(tmp_path), "id long")
    finish_export(spark, str(tmp_path))
    assert read_first_cells_recursively(tmp_path) == [0, 1, 2]


def test_export_overwrites_own_input_and_preserves_single_column_null(spark, tmp_path):
    export_csv(spark.range(2).selectExpr("nullif(id, 0) AS id"), str(tmp_path))
    export_csv(read_export(spark, str(tmp_path), "id long"), str(tmp_path))
    assert collect_sorted_tuples(read_export(spark, str(tmp_path), "id long")) == [
        (None,),
        (1,),
    ]


def test_read_batches_unions_by_name_and_keeps_duplicates(spark, tmp_path):
    df = spark.createDataFrame(
        [("007", 1.5, 2.5)] * 2, "code string, low double, high double"
    )
    low_export = export_csv(df, f"{tmp_path}/a", ["code", "low"], bom=True)
    high_export = export_csv(df, f"{tmp_path}/b", ["high", "code"])
    df.write.parquet(f"{tmp_path}/c")
    batches = [(low_export, "csv"), (high_export, "csv"), (f"{tmp_path}/c", "parquet")]
    expected = [(0, "007", 1.5, None), (1, "007", None, 2.5), (2, "007", 1.5, 2.5)]
    assert collect_sorted_tuples(read_batches(spark, batches, df.schema)) == sorted(
        expected * 2, key=str
    )
