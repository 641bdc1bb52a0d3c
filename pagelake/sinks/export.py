"""Export a full table as a CSV dataset that spreadsheets and other tools can read back intact.

An export consists of `part-0000000.csv`, `part-0000001.csv` and so on under the target path. It is
first written in full to a hidden staging directory, so a failed write leaves the previous export
intact. The staged files then replace the old ones, and surplus old parts are truncated to their
header so that readers see only the new rows. Other files under the path are not modified.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from pagelake.catalog import Schema, to_struct_type
from pagelake.operators.groups import with_row_number
from pagelake.sinks.files import (
    PART_GLOB,
    PART_NAME,
    for_each_partition,
    header,
    create_reader,
)
from pagelake.storage.paths import (
    ScratchDir,
    escape_glob,
    glob,
    qualify_path,
    replaced_file,
    get_task_filesystem,
)

_METADATA_FILE = "_export.json"
_BOM = "\ufeff"
_CSV_WRITE_OPTIONS = {
    "extension": "tmp",
    "maxRecordsPerFile": "0",
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Match how Spark's CSV writer represents NaN and infinity.
_SPECIAL_FLOAT_OPTIONS = {
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


@dataclass(frozen=True)
class _ExportMetadata:
    """The number of part files at an export path, and the staged files (`drafts`) to commit."""

    n_files: int = 0
    drafts: list[str] = field(default_factory=list)
    first_line: str = ""

    @classmethod
    def load(cls, export_dir: str) -> _ExportMetadata:
        filesystem, root = get_task_filesystem(export_dir)
        if not filesystem.get_file_info(f"{root}/{_METADATA_FILE}").is_file:
            return cls()
        with filesystem.open_input_stream(f"{root}/{_METADATA_FILE}") as file:
            return cls(**json.loads(file.read()))

    def save(self, export_dir: str) -> None:
        filesystem, root = get_task_filesystem(export_dir)
        with replaced_file(filesystem, f"{root}/{_METADATA_FILE}") as file:
            file.write(json.dumps(asdict(self)).encode())


def export_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
    bom: bool = False,
) -> str:
    """Write `columns` (all by default) as UTF-8 CSV files with a header, and return `path`.

    With `order_by`, rows are sorted across files in file name order. `bom` starts each file with a
    byte-order mark so that spreadsheets recognise UTF-8. Nulls and empty strings are both written
    as empty cells. An existing export at `path` is overwritten and may also be the input.
    """
    export_df = (df.orderBy(*order_by) if order_by else df).select(*(columns or ["*"]))
    first_column, *other_columns = export_df.columns
    # Quote empty values in single-column output to avoid blank lines, which readers skip.
    empty_value = "" if other_columns else '""'
    if not other_columns:
        export_df = export_df.select(coalesce(export_df[0].cast("string"), lit("")))
    writer = export_df.toDF(_BOM * bom + first_column, *other_columns).write.options(
        **_CSV_WRITE_OPTIONS
    )
    spark = df.sparkSession
    export_dir = qualify_path(df.sparkSession, path)
    with ExitStack() as stack:
        staging_dir = stack.enter_context(
            ScratchDir(spark, "draft", inside=export_dir)
        ).folder
        writer.csv(staging_dir, mode="errorifexists", emptyValue=empty_value)
        file_names = sorted(
            map(basename, glob(spark, staging_dir, "part-*")),
            key=lambda name: (len(name), name),
        )
        staged_files = [f"{basename(staging_dir)}/{name}" for name in file_names]
        header_line = _BOM * bom + header([first_column, *other_columns]).decode()
        _ExportMetadata(
            max(len(staged_files), _ExportMetadata.load(export_dir).n_files),
            staged_files,
            header_line,
        ).save(export_dir)
        # From here on, keep the staging directory on failure so that `finish_export` can resume.
        deferred_cleanup = stack.pop_all()
    finish_export(spark, path)
    deferred_cleanup.close()
    return path


def finish_export(spark: SparkSession, path: str) -> None:
    """Commit a fully staged export to `path`. Call again to resume an interrupted commit."""
    export_dir = qualify_path(spark, path)
    metadata = _ExportMetadata.load(export_dir)
    header_line = metadata.first_line.encode()

    def commit_files(batches: Iterator[pa.RecordBatch]) -> None:
        filesystem, root = get_task_filesystem(export_dir)
        for part, staged_file in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            target = f"{root}/{PART_NAME % part}.csv"
            if staged_file is None:
                with replaced_file(filesystem, target) as file:
                    file.write(header_line)
            elif filesystem.get_file_info(f"{root}/{staged_file}").is_file:
                filesystem.move(f"{root}/{staged_file}", target)

    if metadata.drafts:
        staged_files = metadata.drafts + [None] * (
            metadata.n_files - len(metadata.drafts)
        )
        moves = pa.table({"number": range(metadata.n_files), "draft": staged_files})
        for_each_partition(spark.createDataFrame(moves), commit_files)
        _ExportMetadata(metadata.n_files).save(export_dir)


def read_export(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read an export with the given schema."""
    metadata = _ExportMetadata.load(qualify_path(spark, path))
    if metadata.drafts:
        raise RuntimeError(
            f"the export to {path} is only partly in place; call finish_export"
        )
    if not metadata.n_files:
        raise FileNotFoundError(f"no export to {path} was completed")
    reader = create_reader(spark, "csv").options(
        **_SPECIAL_FLOAT_OPTIONS, pathGlobFilter=f"{PART_GLOB}.csv"
    )
    return reader.schema(schema).load(escape_glob(path))


def read_export_in_order(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read an export and add `position`, the zero-based row index across all files."""
    # A multi-line CSV file is not splittable, so a single task reads it in order.
    df = read_export(spark, path, schema).selectExpr(
        "*", "_metadata.file_name AS _file", "monotonically_increasing_id() AS _line"
    )
    indexed_df = with_row_number(df, [], ["_file", "_line"], "position", col("_file"))
    return indexed_df.select("position", *to_struct_type(schema).names)
