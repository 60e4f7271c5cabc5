"""Streaming jobs that ingest and store readings."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from fleetlake import schemas
from fleetlake.jobs.ingest import store_requests
from fleetlake.operators import lines as line_format
from fleetlake.operators import requests as request_ops
from fleetlake.operators.lines import READING_FIELDS
from fleetlake.sources import text_files
from fleetlake.sources.lake import Lake
from fleetlake.sources.partitioned import KeyedTable, day_slot
from fleetlake.sources.publishing import Publisher
from fleetlake.storage import cached, local_frame, read_parquet
from fleetlake.streaming.runner import Runner


@dataclass(frozen=True)
class IngestStream:
    """Streaming version of the batch ingest: writes accepted readings to the lake and receipts to a Parquet table.

    Each micro-batch is parsed once and published once. Readings are published before receipts.
    """

    lake: Lake
    receipts_path: str
    origins_path: str | None = None

    def start(self, requests: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming a stream of requests."""
        self.lake.require_no_commit_log()
        publisher = Publisher(self.lake.spark, self.lake.path, latest_only=True)

        def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
            store_requests(
                batch_df,
                self.lake,
                self.receipts_path,
                self.origins_path,
                publisher,
                batch_id,
            )

        return [runner.each_batch("ingest", requests, publish_batch)]


@dataclass(frozen=True)
class DeduplicatedReadings:
    """A Parquet table of accepted readings, deduplicated no matter how often or how late they are resent.

    Readings are deduplicated against the table itself, which avoids unbounded state on the executors. The table is
    partitioned by measurement day, and each micro-batch is checked only against the time ranges it covers.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> KeyedTable:
        schema = "device_id string, ts timestamp, value double, slot int"
        return KeyedTable(self.spark, self.path, schema, "slot", READING_FIELDS)

    def start(self, requests: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming a stream of requests."""
        readings = request_ops.accepted_readings(request_ops.validate(requests)).select(
            *READING_FIELDS
        )
        return [runner.each_batch("distinct", readings, self._publish)]

    def _publish(self, readings: DataFrame, _batch_id: str) -> None:
        """Append the readings that are not already in the table."""
        self._table.insert_new(
            readings.distinct().withColumn("slot", day_slot("ts")), "ts"
        )

    def read(self) -> DataFrame:
        """Return the readings stored so far."""
        return self._table.read().select(*READING_FIELDS)


@dataclass(frozen=True)
class ColumnarCopy:
    """A typed Parquet copy of the lake, partitioned by `dt`, with a separate quarantine table for bad lines."""

    spark: SparkSession
    path: str
    prefix: str = line_format.DEFAULT_PREFIX

    def start(self, objects: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming whole objects or the lines from `Lake.object_stream`. Non-lake files are ignored."""
        lines = (
            line_format.object_lines(objects)
            if "content" in objects.columns
            else objects
        )
        publish_batch = partial(self._publish, self._publisher(latest_only=True))
        return [
            runner.each_batch(
                "copy", line_format.filter_lake_files(lines, self.prefix), publish_batch
            )
        ]

    def follow(
        self, lake: Lake, runner: Runner, max_files: int | None = None
    ) -> list[StreamingQuery]:
        """Start copying every file in `lake` exactly once, regardless of its name.

        Spark's file streams skip hidden files, so these are listed separately at startup and after each micro-batch.
        """
        publisher = self._publisher(latest_only=True)

        def publish_batch(lines: DataFrame, batch_id: str) -> None:
            self._publish(publisher, lines, batch_id)
            self._copy_hidden(lake)

        self._copy_hidden(lake)
        visible_lines = line_format.filter_lake_files(
            lake.object_stream(max_files, skip_hidden=True), lake.prefix
        )
        return [runner.each_batch("copy", visible_lines, publish_batch)]

    def _copy_hidden(self, lake: Lake) -> None:
        """Copy the hidden files that are not yet recorded in the `hidden_files` tracking table.

        The tracking table is written last, and the batch ID is derived from its row count. A retry after a crash
        therefore reuses the same ID, which completes the interrupted batch before any newer files are processed.
        """
        if not (hidden_files := lake.hidden_files()):
            return
        hidden_files_df = local_frame(self.spark, hidden_files, text_files.FILES)
        while True:
            copied_df = read_parquet(
                self.spark, f"{self.path}/hidden_files", "uri string"
            )
            pending_df = hidden_files_df.join(copied_df, "uri", "left_anti")
            if pending_df.isEmpty():
                return
            self._publish(
                self._publisher(latest_only=False),
                lake.hidden_lines(pending_df),
                f"hidden-{copied_df.count()}",
                pending_df,
            )

    def _publisher(self, *, latest_only: bool) -> Publisher:
        return Publisher(self.spark, f"{self.path}/readings", latest_only=latest_only)

    def _publish(
        self,
        publisher: Publisher,
        lines: DataFrame,
        batch_id: str,
        hidden_files_df: DataFrame | None = None,
    ) -> None:
        bad_line = when(col("is_bad"), col("line"))
        with cached(
            line_format.validate_lines(lines).withColumn("line", bad_line)
        ) as validated_df:
            writers = {
                f"{self.path}/readings": line_format.get_valid_readings(validated_df)
                .write.partitionBy("dt")
                .parquet,
                f"{self.path}/quarantine": line_format.number_bad_lines(
                    validated_df
                ).write.parquet,
            }
            if hidden_files_df is not None:
                # Coalesce to one file so that a single move commits all the URIs.
                writers[f"{self.path}/hidden_files"] = (
                    hidden_files_df.select("uri").coalesce(1).write.parquet
                )
            publisher.publish(batch_id, writers)

    def read(self) -> DataFrame:
        """Return the readings copied so far."""
        return read_parquet(self.spark, f"{self.path}/readings", schemas.RAW)

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined so far, with their source location."""
        return read_parquet(self.spark, f"{self.path}/quarantine", schemas.BAD_LINES)
