"""Batch and streaming readers for the inbox, the landing directory for input files.

A record that doesn't match the declared schema fails the read. The schema describes the envelope around the device
payload, so a mismatch indicates a problem in the upstream system that delivers the files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fleetlake import storage
from fleetlake.sources.partitioned import STREAM_LOG
from fleetlake.sources.publishing import JOURNAL


def read_input(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at `path` as a batch DataFrame."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("mode", "FAILFAST")
        .load(path)
    )


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once regardless of age, at most `max_files` per micro-batch."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Read the files that arrive under `path` as a streaming DataFrame.

    Subdirectories can have any name, unless the inbox is a table partitioned by `dt` or another stream's output, in
    which case their names are read as partition values.
    """
    is_table = any(
        name.startswith((STREAM_LOG, JOURNAL, "dt="))
        for name in storage.list_child_names(spark, path)
    )
    reader = file_stream_reader(spark, max_files).format(file_format).schema(schema)
    return reader.options(mode="FAILFAST", recursiveFileLookup=not is_table).load(path)
