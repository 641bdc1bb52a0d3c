"""Shared storage utilities: scratch space, file listing and filesystem access from tasks."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from posixpath import dirname

import pyarrow.fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pagelake.session import with_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet writes each page and header separately. Buffering turns a small file into a single write.
_BUFFER_BYTES = 1 << 16

# Stack of active scratch scope directories, keyed by thread ID.
_scratch_scopes: dict[int, list[str]] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for this application under the cluster's checkpoint directory.

    The checkpoint directory is optional only in local mode.
    """
    if scopes := _scratch_scopes.get(threading.get_ident()):
        return f"{scopes[-1]}/{label}-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return qualify_path(
        spark, f"{root}/pagelake-{sc.applicationId}/{label}-{uuid.uuid4().hex}"
    )


class ScratchDir:
    """A temporary directory for one step's intermediate tables, deleted when its `with` block ends.

    It defaults to scratch space. Pass `inside` to use a hidden subdirectory of the destination that
    its files will be moved to.
    """

    def __init__(self, spark: SparkSession, label: str, inside: str | None = None):
        hidden_dir = inside and f"{inside}/.{label}-{uuid.uuid4().hex}"
        self._spark = spark
        self.folder = hidden_dir or scratch_path(spark, label)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        filesystem, folder = _hadoop_path(self._spark, self.folder)
        filesystem.delete(folder, True)

    def path(self, label: str) -> str:
        """Return a unique path inside the directory."""
        return f"{self.folder}/{label}-{uuid.uuid4().hex}"

    def stage(self, df: DataFrame, label: str = "stage") -> DataFrame:
        """Like `stage`, for a table that is needed only inside the block."""
        return _write_scratch(df, self.path(label))

    def stage_and_tally(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `stage_and_tally`, for a table that is needed only inside the block."""
        return _write_with_metrics(df, self.path("stage"), metrics)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables and landed responses this thread created in the block.

    DataFrames created in the block may depend on those files, so write out any results to keep.
    """
    scopes = _scratch_scopes.setdefault(threading.get_ident(), [])
    with ScratchDir(spark, "scope") as scratch:
        scopes.append(scratch.folder)
        try:
            yield
        finally:
            scopes.pop()


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize `df` to a scratch table that survives executor loss, and read it back."""
    return _write_scratch(df, scratch_path(df.sparkSession, label))


def stage_and_tally(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `stage`, but also return aggregate metrics computed in the same pass."""
    return _write_with_metrics(df, scratch_path(df.sparkSession, label), metrics)


def _write_with_metrics(
    df: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return _write_scratch(df.observe(observation, *metric_cols), path), observation.get


def _write_scratch(df: DataFrame, path: str) -> DataFrame:
    return write_new(df, path, compression="zstd")


def write_new(df: DataFrame, path: str, **options) -> DataFrame:
    """Write `df` as Parquet to a path that must not exist yet, and read it back.

    Upstream shuffle files are never reused, so they are cleaned up immediately to free disk space.
    """
    with with_setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add Spark's default filesystem scheme, so that tasks resolve the path the same way."""
    filesystem, location = _hadoop_path(spark, path)
    return filesystem.makeQualified(location).toString()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a Hadoop glob pattern."""
    filesystem, location = _hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(location) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, location = _hadoop_path(spark, path)
    return filesystem.exists(location)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file."""
    filesystem, location = _hadoop_path(spark, path)
    with closing(filesystem.create(location, True)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    filesystem, location = _hadoop_path(spark, path)
    if not filesystem.exists(location):
        return None
    with closing(filesystem.open(location)) as file:
        return bytes(file.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to a path that must not exist yet."""
    filesystem, target_path = _hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    source_path = _hadoop_path(spark, source)[1]
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def get_task_filesystem(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow filesystem and path, as tasks cannot use the JVM."""
    scheme, _, rest = qualified_path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )


@contextmanager
def replaced_file(
    filesystem: pyarrow.fs.FileSystem, path: str
) -> Iterator[pyarrow.NativeFile]:
    """Write to a hidden temporary file, then rename it, so readers never see a partial write."""
    temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(dirname(path))
    file = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with file:
            yield file
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _hadoop_path(spark: SparkSession, path: str):
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location
