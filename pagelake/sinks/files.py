"""Read and write CSV and Parquet outputs with caller-defined names.

Spark's built-in writer chooses its own directory and file names, and writes nothing for an empty
group. Here an output is a directory of `part-NNNNNNN` files: Spark partitions and sorts the rows,
and each task streams its files out through Arrow. Names are deterministic, so a retried task
overwrites the same file. Overwriting an output truncates and rewrites its part files. Appending
rewrites the last part, retaining a given number of its rows. No path is ever deleted.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, format_string, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagelake.catalog import FILE_FORMATS, Schema, to_struct_type
from pagelake.session import one_task_per_core
from pagelake.storage.paths import (
    escape_glob,
    qualify_path,
    replaced_file,
    get_task_filesystem,
)

PART_NAME = "part-%07d"
PART_GLOB = "part-" + "[0-9]" * 7

# Match the CSV dialect written here: quotes are doubled, nothing is trimmed, cells may span lines.
_CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ROUTING_COLUMNS = ["_output", "_part", "_kept"]
_BATCH_ROWS = 10_000
_BATCHES_PER_ROW_GROUP = 25
_BLOCK_BYTES = 1 << 20
_MISSING_ROWS_MESSAGE = (
    "a part has fewer rows than were committed; download it without skip_existing"
)


class PartFiles:
    """Manages the outputs of a single file format under one root directory.

    `tag` is a file name suffix that lets part files with different schemas be read separately.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str, tag: str = ""):
        check_format(file_format)
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.file_format = file_format
        self.tag = tag

    def tagged(self, tag: str) -> PartFiles:
        """Return a `PartFiles` with the same root and format and the given tag."""
        return PartFiles(self.spark, self.root, self.file_format, tag)

    def reset(self, outputs: DataFrame, schema: StructType) -> None:
        """Truncate the parts beyond each `output`'s first `n_kept` rows, given `rows_per_file`.

        An output flagged `gets_no_rows` is truncated to exactly `n_kept` rows, and has at least one
        part file even when it is empty.
        """
        writer = self._writer(schema)

        def reset_outputs(batches: Iterator[pa.RecordBatch]) -> None:
            for batch in batches:
                for output, n_retained, rows_per_file, has_no_new_rows in zip(
                    *batch.to_pydict().values()
                ):
                    part, n_in_part = divmod(n_retained, rows_per_file)
                    writer.empty_parts(output, part + bool(n_in_part))
                    if has_no_new_rows and (n_in_part or not part):
                        writer.write(output, part, [], n_in_part)

        columns = ["output", "n_kept", "rows_per_file", "gets_no_rows"]
        for_each_partition(outputs.select(columns), reset_outputs)

    def write(self, rows: DataFrame) -> None:
        """Write each row's data columns to the file identified by `_output` and `_part`.

        A part's rows must be contiguous and sorted within a single partition. The optional `_kept`
        column gives the number of existing rows to retain in the part before appending.
        """
        if "_kept" not in rows.columns:
            rows = rows.withColumn("_kept", lit(0))
        writer = self._writer(rows.drop(*_ROUTING_COLUMNS).schema)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
            keyed_slices = (item for batch in batches for item in _split_by_part(batch))
            for (output, part, n_retained), group in groupby(
                keyed_slices, key=lambda item: item[0]
            ):
                writer.write(output, part, (batch for _, batch in group), n_retained)

        for_each_partition(rows, write_partition)

    def read(self, schema: Schema | None) -> DataFrame:
        """Read all rows, adding `_file` (root-relative) and `_place` (zero-based index in file)."""
        reader = create_reader(self.spark, self.file_format).options(
            recursiveFileLookup="true",
            pathGlobFilter=f"{PART_GLOB}{self.tag}.{self.file_format}",
        )
        # Spark would otherwise launch one file listing task per output.
        with one_task_per_core(self.spark, _LISTING_PARALLELISM_KEY):
            df = reader.load(escape_glob(self.root), schema=schema)
        uri_sql = "_metadata.file_path"
        path_sql = f"IF(contains({uri_sql}, '%'), url_decode(replace({uri_sql}, '+', '%2B')), {uri_sql})"
        file_sql = f"substr({path_sql}, {len(self.root) + 2}) AS _file"
        if self.file_format == "parquet":
            return df.selectExpr("*", file_sql, "_metadata.row_index AS _place")
        row_index_udf = arrow_udf(_number_rows_per_file, "long").asNondeterministic()
        return df.selectExpr("*", file_sql).withColumn("_place", row_index_udf("_file"))

    def file_of(self, output: Column | str, part: Column | str) -> Column:
        """Build the `_file` path for the given output and part."""
        return format_string(
            f"%s/{PART_NAME}{self.tag}.{self.file_format}", output, part
        )

    def _writer(self, schema: StructType) -> PartWriter:
        arrow_schema = to_arrow_schema(schema.toNullable())
        return PartWriter(self.root, self.file_format, arrow_schema, self.tag)


def check_format(file_format: str) -> None:
    """Raise `ValueError` if the file format is unsupported."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Create a reader that round-trips written data, except that empty CSV strings become null."""
    check_format(file_format)
    options = _CSV_READ_OPTIONS if file_format == "csv" else {}
    return spark.read.format(file_format).options(**options)


def read_batches(
    spark: SparkSession, batches: Sequence[tuple[str, str]], schema: Schema
) -> DataFrame:
    """Union (path, format) batches, aligning columns by name and adding a `batch_index`.

    Each batch's columns come from its CSV header or Parquet footer, and missing columns are filled
    with nulls. Rows are not deduplicated across batches.
    """
    dfs = []
    for index, (path, file_format) in enumerate(batches):
        batch_df = create_reader(spark, file_format).load(escape_glob(path))
        aligned_columns = [
            (
                batch_df[f"`{field.name}`"]
                if field.name in batch_df.columns
                else lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in to_struct_type(schema)
        ]
        dfs.append(batch_df.select(lit(index).alias("batch_index"), *aligned_columns))
    return reduce(DataFrame.union, dfs)


def count_cells(
    root: str, output: str, part: int, file_format: str
) -> tuple[list[str], int, int]:
    """Return a part's columns, row count and non-null, non-empty cell count. Runs inside a task."""
    filesystem, root_dir = get_task_filesystem(root)
    with filesystem.open_input_file(
        f"{root_dir}/{output}/{PART_NAME % part}.{file_format}"
    ) as file:
        if file_format == "csv":
            csv.field_size_limit(2**31 - 1)
            reader = csv.reader(io.TextIOWrapper(file, "utf-8", newline=""))
            column_names = next(reader)
            nonempty_counts = [len(row) - row.count("") for row in reader]
            return column_names, len(nonempty_counts), sum(nonempty_counts)
        table = pq.ParquetFile(file).read(use_threads=False)
    columns = table.columns
    string_chunks = [
        chunk
        for column in columns
        if column.type == pa.string()
        for chunk in column.chunks
    ]
    lengths = pc.binary_length(pa.chunked_array(string_chunks, pa.string()))
    n_empty = np.count_nonzero(lengths.to_numpy() == 0)
    n_non_null = sum(len(column) - column.null_count for column in columns)
    return table.column_names, table.num_rows, int(n_non_null - n_empty)


@dataclass(frozen=True)
class PartWriter:
    """Writes individual part files from within Spark tasks."""

    root: str
    file_format: str
    schema: pa.Schema
    tag: str = ""

    def write(
        self,
        output: str,
        part: int,
        batches: Iterable[pa.RecordBatch],
        n_retained: int = 0,
    ) -> None:
        """Idempotently rewrite a part as its first `n_retained` rows followed by `batches`."""
        relative_path = f"{output}/{PART_NAME % part}{self.tag}.{self.file_format}"
        self._write_file(relative_path, batches, n_retained)

    def empty_parts(self, output: str, first_part: int = 0) -> None:
        """Truncate an output's parts from `first_part` onwards, and any with a different tag."""
        filesystem, root = get_task_filesystem(self.root)
        selector = FileSelector(f"{root}/{output}", allow_not_found=True)
        for file in filesystem.get_file_info(selector):
            match = re.fullmatch(
                rf"part-(\d{{7}})(-\w+|)\.{self.file_format}", file.base_name
            )
            if match and (int(match[1]) >= first_part or match[2] != self.tag):
                self._write_file(f"{output}/{file.base_name}", [], 0)

    def _write_file(
        self, relative_path: str, batches: Iterable[pa.RecordBatch], n_retained: int
    ) -> None:
        filesystem, root = get_task_filesystem(self.root)
        path = f"{root}/{relative_path}"
        typed_batches = (
            batch if batch.schema == self.schema else batch.cast(self.schema)
            for batch in batches
        )
        source_context = (
            filesystem.open_input_file(path) if n_retained else nullcontext()
        )
        with replaced_file(filesystem, path) as sink, source_context as source:
            if self.file_format == "csv":
                prefix = (
                    _read_first_lines(source, 1 + n_retained)
                    if n_retained
                    else [header(self.schema.names)]
                )
                self._write_csv(sink, prefix, typed_batches)
            else:
                self._write_parquet(
                    sink, chain(_read_first_rows(source, n_retained), typed_batches)
                )

    def _write_parquet(
        self, sink: pa.NativeFile, batches: Iterator[pa.RecordBatch]
    ) -> None:
        with pq.ParquetWriter(sink, self.schema) as writer:
            while row_group := list(islice(batches, _BATCHES_PER_ROW_GROUP)):
                writer.write_table(pa.Table.from_batches(row_group))

    def _write_csv(
        self,
        sink: pa.NativeFile,
        prefix: Iterable[bytes],
        batches: Iterator[pa.RecordBatch],
    ) -> None:
        sink.writelines(prefix)
        for batch in batches:
            if batch.num_columns == 1:
                # A null in single-column output would produce a blank line, which readers skip.
                batch = pa.record_batch(
                    [batch[0].cast(pa.string()).fill_null("")], ["cell"]
                )
            pyarrow.csv.write_csv(
                batch, sink, pyarrow.csv.WriteOptions(include_header=False)
            )


def header(column_names: Sequence[str]) -> bytes:
    """Return the CSV header line as UTF-8 bytes."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(column_names)
    return buffer.getvalue().encode("utf-8")


def _read_first_lines(file: pa.NativeFile, n_lines: int) -> Iterator[bytes]:
    """Yield the bytes of the first `n_lines` CSV records. Quoted newlines do not end a record."""
    n_quotes = 0
    while block := file.read(_BLOCK_BYTES):
        data = np.frombuffer(block, np.uint8)
        quote_offsets, newline_offsets = (
            np.flatnonzero(data == ord(char)) for char in '"\n'
        )
        line_ends = newline_offsets[
            (n_quotes + np.searchsorted(quote_offsets, newline_offsets)) % 2 == 0
        ]
        if len(line_ends) >= n_lines:
            yield block[: line_ends[n_lines - 1] + 1]
            return
        yield block
        n_lines = n_lines - len(line_ends)
        n_quotes = n_quotes + len(quote_offsets)
    raise OSError(_MISSING_ROWS_MESSAGE)


def _read_first_rows(
    file: pa.NativeFile | None, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first `n_rows` rows of a Parquet file as record batches."""
    if not n_rows:
        return
    for batch in pq.ParquetFile(file).iter_batches(_BATCH_ROWS, use_threads=False):
        yield batch[:n_rows]
        if (n_rows := n_rows - len(batch)) <= 0:
            return
    raise OSError(_MISSING_ROWS_MESSAGE)


def _split_by_part(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split a batch at output or part boundaries, yielding (routing key, data slice) pairs."""
    routing_columns = batch.select(_ROUTING_COLUMNS).columns
    boundaries = {
        end
        for column in routing_columns[:2]
        for end in pc.run_end_encode(column).run_ends.to_pylist()
    }
    data, start = batch.drop_columns(_ROUTING_COLUMNS), 0
    for end in sorted(boundaries):
        yield tuple(column[start].as_py() for column in routing_columns), data[
            start:end
        ]
        start = end


def _number_rows_per_file(files: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield per-file row indices. Relies on one task reading each multi-line CSV file in order."""
    current_file, n_seen = None, 0
    for runs in map(pc.run_end_encode, files):
        row_indices, start = np.arange(len(runs)), 0
        for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            n_seen = n_seen if file == current_file else 0
            row_indices[start:end] += n_seen - start
            current_file = file
            n_seen = n_seen + end - start
            start = end
        yield pa.array(row_indices)


def for_each_partition(
    rows: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Run `action` on each partition's Arrow batches for its side effects."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        yield from ()

    rows.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
