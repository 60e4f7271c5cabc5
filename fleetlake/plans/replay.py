"""Helpers that restore exported tables as job inputs: a lake, a summary table or a stream."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from fleetlake import storage
from fleetlake.operators.lines import explode_lines
from fleetlake.sources.inbox import read_inbox
from fleetlake.sources.lake import Lake
from fleetlake.sources.summary import SummaryTable
from fleetlake.streaming.runner import Runner, StreamJob, await_all

# Query defaults: the date range to replay, a date within it, and a current time just after it ends.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 1, 31)
DEFAULT_DAY = date(2024, 1, 15)
DEFAULT_NOW = datetime(2024, 2, 1, 2, tzinfo=UTC)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch space."""
    return Lake(spark, storage.create_scratch_folder(spark, "lake"))


def create_scratch_summary(spark: SparkSession) -> SummaryTable:
    """Return a summary table at a scratch path that doesn't exist yet."""
    return SummaryTable(spark, storage.scratch_path(spark, "summary"))


def restore_lake(files_df: DataFrame) -> Lake:
    """Create a scratch lake populated with the lines of `files_df`."""
    lake = create_scratch_lake(files_df.sparkSession)
    lake.append_lines(explode_lines(files_df))
    return lake


def restore_summary(summary_df: DataFrame) -> SummaryTable:
    """Create a scratch summary table populated with `summary_df`."""
    summary = create_scratch_summary(summary_df.sparkSession)
    summary.replace(summary_df)
    return summary


def replay_in_batches(df: DataFrame, job: StreamJob, num_batches: int = 2) -> None:
    """Replay `df` through a streaming job in batches, stopping and restarting the job between them.

    Rows are assigned to batches by hash, so every batch contains out-of-order data.
    """
    spark = df.sparkSession
    replay_dir = storage.create_scratch_folder(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    inbox_dir = storage.create_scratch_folder(spark, "inbox")
    runner = Runner(
        f"{replay_dir}/checkpoint", partitions=spark.sparkContext.defaultParallelism
    )
    batch_index = pmod(xxhash64(*df.columns), num_batches)
    df.withColumn("instalment", batch_index).write.partitionBy("instalment").parquet(
        staging_dir
    )
    for name in storage.list_child_names(spark, staging_dir):
        if name.startswith("instalment="):
            storage.move(
                spark,
                f"{staging_dir}/{name}",
                f"{inbox_dir}/{name.removeprefix('instalment=')}",
            )
            await_all(job.start(read_inbox(spark, inbox_dir, df.schema), runner))
