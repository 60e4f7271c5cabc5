"""Recursive line-by-line reads of text files, including hidden files.

Spark's file sources skip names that start with `_` or `.`. These hidden files are listed separately and streamed on
the executors with PyArrow. All other files are read by Spark in splits.
"""

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetlake import storage
from fleetlake.sources.partitioned import STREAM_LOG
from fleetlake.sources.publishing import JOURNAL

FILES = "uri string, written_at timestamp, bytes bigint"
LINES = f"{FILES}, split bigint, line string"

# By default the text source would also treat a lone CR as a line separator.
TEXT_OPTIONS = {"lineSep": "\n"}

# Non-data files written by Spark, Hadoop and this library: markers, logs, uncommitted writes and checksums.
_METADATA_FILE_PATTERN = re.compile(
    rf"_SUCCESS|_temporary|{STREAM_LOG}|{JOURNAL}|\.spark-staging-.*|\..*\.crc|.*\._COPYING_"
)
_BATCH_BYTES = 8 * 2**20


def list_files(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """List the non-empty files under existing directories without opening them, using the `FILES` schema."""
    if not directories:
        return storage.empty_frame(spark, FILES)
    files_df = _select_file_metadata(
        spark.read.format("binaryFile").load(
            list(directories), recursiveFileLookup=True
        )
    )
    hidden = hidden_files(spark, directories)
    return (
        files_df.union(storage.local_frame(spark, hidden, FILES))
        if hidden
        else files_df
    )


def read_lines(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Read all files under the directories, using the `LINES` schema.

    The `split` column holds the start offset of the file split. Each split is read in order by a single task.
    """
    if not directories:
        return storage.empty_frame(spark, LINES)
    lines_df = to_lines(
        spark.read.text(list(directories), recursiveFileLookup=True, **TEXT_OPTIONS)
    )
    hidden = hidden_files(spark, directories)
    return (
        lines_df.union(read_hidden_files(storage.local_frame(spark, hidden, FILES)))
        if hidden
        else lines_df
    )


def to_lines(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame from Spark's text source to the `LINES` schema."""
    return _select_file_metadata(
        text_df, "_metadata.file_block_start AS split", "value AS line"
    )


def hidden_files(spark: SparkSession, directories: Sequence[str]) -> list[dict]:
    """List the files Spark would skip, as `FILES` records. Flat directories are filtered inside the JVM."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    hidden_filter = hadoop_fs.GlobFilter("[_.]*")

    def walk(file_system, directory, in_hidden_dir: bool) -> Iterator[dict]:
        list_all = (
            in_hidden_dir
            or file_system.getContentSummary(directory).getDirectoryCount() > 1
        )
        for status in (
            file_system.listStatus(directory)
            if list_all
            else file_system.listStatus(directory, hidden_filter)
        ):
            path = status.getPath()
            name = path.getName()
            is_hidden = (
                in_hidden_dir
                or name.startswith(".")
                or (name.startswith("_") and "=" not in name)
            )
            if _METADATA_FILE_PATTERN.fullmatch(name):
                continue
            if status.isDirectory():
                # Spark does traverse directories that are named like Parquet summary files.
                spark_traverses = not in_hidden_dir and name.startswith(
                    ("_metadata", "_common_metadata")
                )
                yield from walk(file_system, path, is_hidden and not spark_traverses)
            elif is_hidden and status.getLen():
                written_at = datetime.fromtimestamp(
                    status.getModificationTime() / 1000, UTC
                )
                yield {
                    "uri": storage.uri(spark, path.toString()),
                    "written_at": written_at,
                    "bytes": status.getLen(),
                }

    return [
        file
        for directory in directories
        for file in walk(*storage.resolve_hadoop_path(spark, directory), False)
    ]


def _select_file_metadata(df: DataFrame, *extra_exprs: str) -> DataFrame:
    metadata_exprs = (
        "file_path AS uri",
        "file_modification_time AS written_at",
        "file_size AS bytes",
    )
    return df.selectExpr(
        *(f"_metadata.{expr}" for expr in metadata_exprs), *extra_exprs
    )


def read_hidden_files(files_df: DataFrame) -> DataFrame:
    """Read the files in a `FILES` DataFrame as `LINES`, regardless of name. Each is one split, read in batches."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, uri in enumerate(batch["uri"].to_pylist()):
                file_system, path = FileSystem.from_uri(
                    quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@")
                )
                with io.BufferedReader(file_system.open_input_stream(path)) as reader:
                    if reader.peek().startswith(BOM_UTF8):
                        reader.read(len(BOM_UTF8))
                    while lines := [
                        line.removesuffix(b"\n")
                        for line in reader.readlines(_BATCH_BYTES)
                    ]:
                        yield batch.take([row_index] * len(lines)).append_column(
                            "line", pa.array(lines, pa.binary())
                        )

    lines_df = files_df.mapInArrow(read_batches, f"{FILES}, line binary")
    return lines_df.select(
        *files_df.columns,
        lit(0).cast("long").alias("split"),
        col("line").cast("string"),
    )
