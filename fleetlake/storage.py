"""File system utilities and scratch space on the cluster's shared storage."""

import secrets
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from pathlib import Path
from urllib.parse import unquote
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.errors import SettingError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 128

_scratch_tables: WeakKeyDictionary[DataFrame, "WorkFolder"] = WeakKeyDictionary()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and fully qualified Hadoop `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, normalised URI, so that equivalent paths compare equal."""
    return resolve_hadoop_path(spark, path)[1].toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return `path` as it appears in Spark's file metadata: fully qualified and percent-encoded."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path(qualify_path(spark, path))
        .toUri()
        .toString()
    )


def count_files_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of an existing directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_smaller_than(rows: DataFrame, limit_bytes: int) -> bool:
    """Return whether `rows` has input files and they total less than `limit_bytes`. Stops early at the limit."""
    input_files, total_bytes = rows.inputFiles(), 0
    for file_uri in input_files:
        if total_bytes >= limit_bytes:
            break
        file_system, hadoop_path = resolve_hadoop_path(
            rows.sparkSession, unquote(file_uri)
        )
        total_bytes += file_system.getFileStatus(hadoop_path).getLen()
    return bool(input_files) and total_bytes < limit_bytes


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, creating parent directories as needed."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move the data in `source`, if it exists, into `target`, merging it with the existing contents."""
    file_system, source_path = resolve_hadoop_path(spark, source)

    def merge_dirs(folder, target_dir) -> None:
        for status in file_system.listStatus(folder):
            path = status.getPath()
            if (name := path.getName()).startswith(("_", ".")):
                continue
            new_path = target_dir.suffix(f"/{name}")
            if status.isDirectory() and file_system.exists(new_path):
                merge_dirs(path, new_path)
            elif not file_system.rename(path, new_path):
                raise OSError(f"could not move {path} to {new_path}")

    if file_system.exists(source_path):
        make_folder(spark, target)
        merge_dirs(source_path, resolve_hadoop_path(spark, target)[1])


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


class WorkFolder:
    """A new, uniquely named working directory under `parent`. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._spark = spark
        self._file_system, self._location = resolve_hadoop_path(spark, self.path)
        make_folder(spark, self.path)

    def move_to(self, path: str) -> None:
        """Rename the directory to `path`, which must not exist."""
        if exists(self._spark, path):
            raise FileExistsError(path)
        move(self._spark, self.path, path)
        self.path, self._location = path, resolve_hadoop_path(self._spark, path)[1]

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> str:
        """Mark the directory for deletion on application exit, and return its path."""
        self._file_system.deleteOnExit(self._location)
        return self.path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        WorkFolder(
            spark, Path(tempfile.gettempdir()).as_uri(), "fleetlake"
        ).remove_at_exit()
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory on shared storage that is deleted on application exit."""
    return WorkFolder(spark, get_checkpoint_dir(spark), label).remove_at_exit()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path inside a new scratch directory."""
    return f"{create_scratch_folder(spark, label)}/{label}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark size statistics, so
    the result is broadcast only if it is small.
    """
    spark = rows.sparkSession
    scratch_dir = WorkFolder(spark, get_checkpoint_dir(spark), label)
    path = f"{scratch_dir.remove_at_exit()}/{label}"
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_tables[materialized_df] = scratch_dir
    return materialized_df


def drop_materialized(materialized_df: DataFrame) -> None:
    """Delete a scratch table returned by `materialize`. It must not be read afterwards."""
    _scratch_tables.pop(materialized_df).remove()


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, so long-running jobs don't fill up shared storage."""
    materialized_df = materialize(rows, label)
    try:
        yield materialized_df
    finally:
        drop_materialized(materialized_df)


def materialize_small(rows: DataFrame) -> DataFrame:
    """Collect a bounded-size result once on the driver, so that every plan that broadcasts it sees the same rows."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions in a `with` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure `writer` to append and to commit only its own files.

    Hadoop commits all completed task output under the job's attempt ID, which is 0 for every Spark job. A random
    attempt ID prevents a rerun from also committing files left behind by a killed job.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    )


def unsorted_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that keeps one file open per partition and writes rows without sorting them.

    By default, a task buffers all its rows to sort them by partition. It still falls back to sorting the remaining
    rows once `OPEN_FILES` files are open, or the session's own limit if set. This is best suited to text formats,
    since each open Parquet file buffers rows.

    The writer uses a separate session, because changing the setting would break in-flight writes.
    """
    spark = rows.sparkSession
    view_name = f"unsorted_{uuid.uuid4().hex}"
    writer_session = spark.newSession()
    for key, value in {
        OPEN_FILES_SETTING: str(OPEN_FILES),
        **spark.conf.getAll,
    }.items():
        try:
            if writer_session.conf.get(key, None) != value:
                writer_session.conf.set(key, value)
        except AnalysisException as error:
            # Application-level configs, such as JVM options, apply to every session and can't be modified.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    rows.createGlobalTempView(view_name)
    try:
        return writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).write
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if `path` doesn't exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_frame(spark, schema)
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema)
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )


def local_frame(spark: SparkSession, records: Sequence[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a small set of driver-side records, using Arrow so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
