"""Helpers for starting streaming queries and awaiting their termination."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlake.errors import SettingError

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries, each with its own checkpoint directory under `checkpoint`.

    With a trigger `interval` such as '1 minute', queries run until stopped. Without one, they process the available
    data and terminate. Restarting with the same `checkpoint` resumes where they left off.

    Spark doesn't coalesce state store partitions, and fixes their number when a query first starts. A session tuned
    for large batch jobs may therefore use too many; set `partitions` to override the number.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def append(
        self,
        name: str,
        df: DataFrame,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append each row to the file sink at `path` exactly once."""
        writer = (
            df.writeStream.format(file_format)
            .partitionBy(*partition_by)
            .option("path", path)
        )
        return self._start(name, writer, df.sparkSession)

    def each_batch(
        self, name: str, df: DataFrame, publish: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call `publish` with the new or updated rows of each micro-batch and a unique batch ID.

        After a failure, the last micro-batch is replayed with the same ID, so `publish` must be idempotent.
        Batch numbers restart with a new checkpoint, so the ID also includes the query ID stored in the checkpoint.
        """

        def publish_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise SettingError(
                    "micro-batches can only be named in PySpark's pinned thread mode, its default"
                )
            publish(batch_df, f"{query_id}-{batch_number}")

        return self._start(
            name,
            df.writeStream.outputMode("update").foreachBatch(publish_with_batch_id),
            df.sparkSession,
        )

    def _start(
        self, name: str, writer: DataStreamWriter, spark: SparkSession
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )
        # A query copies the session config when it starts, so the original value can be restored immediately.
        with _start_lock:
            original_partitions = spark.conf.get(_PARTITIONS_SETTING)
            spark.conf.set(_PARTITIONS_SETTING, self.partitions or original_partitions)
            try:
                return writer.start()
            finally:
                spark.conf.set(_PARTITIONS_SETTING, original_partitions)


class StreamJob(Protocol):
    """A job that consumes one stream."""

    def start(self, df: DataFrame, runner: Runner, /) -> list[StreamingQuery]:
        """Start the job's queries."""


class LiveTable(StreamJob, Protocol):
    """A streaming job that maintains a single output table."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
