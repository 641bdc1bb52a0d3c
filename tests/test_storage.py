"""Tests for scratch storage and table commits."""

import pytest
from pyspark.sql.functions import col

from pagelake.storage import tables
from pagelake.storage.paths import (
    CHECKPOINT_SETTING,
    exists,
    qualify_path,
    scratch_path,
    scratch_scope,
    stage,
    get_task_filesystem,
    write_text,
)
from pagelake.storage.tables import KeyedTable, Table, read_table, save_split_tables
from tests.support import collect_sorted_tuples

SCHEMA = "key string, value long"


def rows(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_path(spark, "x")
    second_path = scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(
        qualify_path(spark, checkpoint_dir)
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = stage(spark.range(1))
    with scratch_scope(spark):
        inner_files = stage(outer_df).inputFiles()
    assert not any(exists(spark, file) for file in inner_files)
    assert collect_sorted_tuples(outer_df) == [(0,)]


def test_task_path_resolution_matches_spark(spark, tmp_path):
    assert (
        get_task_filesystem(qualify_path(spark, f"{tmp_path}/a b%20"))[1]
        == f"{tmp_path}/a b%20"
    )


def test_table_supports_append_and_replace(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/odd [name]*", SCHEMA)
    assert not table.exists() and table.read().dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    table.append(rows(spark, a=1))
    table.append(rows(spark, a=2))
    snapshot_df = table.read()
    table.replace(rows(spark, b=3))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1), ("a", 2)], [("b", 3)])


def test_merge_upserts_and_deletes_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table, expected = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]), {}
    for changes in [
        {"a": 1, "b": 2},
        {"a": None, "c": -1},
        {"b": -1},
        {"b": 5, "d": 6},
        {"d": -1},
    ]:
        table.merge(rows(spark, **changes), delete_if=col("value") < 0)
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert list(tmp_path.glob("*-full"))


def test_read_table_infers_schema(spark, tmp_path):
    save_split_tables(rows(spark, a=1, b=2), str(tmp_path), col("key"), ["a", "b", "c"])
    KeyedTable(spark, f"{tmp_path}/b", SCHEMA, ["key"]).merge(rows(spark, b=3))
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/a")) == [("a", 1)]
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/b", ["key"])) == [
        ("b", 3)
    ]
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/c")) == []
    with pytest.raises(ValueError):
        read_table(spark, f"{tmp_path}/b")
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/d")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(rows(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "string(id) key", "IF(id = 7, raise_error('stop'), id) value"
    )
    for write in (table.merge, table.replace):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
        assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.merge(rows(spark, b=2))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_consolidation_preserves_rows_and_does_not_restore_deleted_keys(
    spark, tmp_path
):
    table, expected = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]), {"z": 0}
    table.replace(rows(spark, z=0))
    for n_merges, changes in enumerate(
        [{"a": 1, "z": -1}, {"a": 2}, {"b": 3}, {"a": -1}, {"b": 4}], 1
    ):
        table.merge(rows(spark, **changes), delete_if=col("value") < 0)
        table.consolidate(fan_in=2)
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert dict(collect_sorted_tuples(table.read())) == expected
        assert len(table.versions.live()) == 1 + n_merges.bit_count()


@pytest.mark.parametrize("hint", ["0000000000-added", "00000", ""])
def test_stale_or_truncated_version_hint_does_not_hide_commits(spark, tmp_path, hint):
    table = Table(spark, str(tmp_path), SCHEMA)
    for value in range(3):
        table.append(rows(spark, a=value))
        write_text(spark, f"{tmp_path}/_LAST", hint)
    assert collect_sorted_tuples(table.read(), "value") == [(0,), (1,), (2,)]
