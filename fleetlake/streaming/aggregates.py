"""Streaming jobs that keep aggregate tables up to date.

Running aggregates are kept in Spark's state store, which is updated exactly once, after partial aggregation.
Each micro-batch upserts the changed rows. These are totals rather than deltas, so the writes are idempotent.
There is no watermark, because readings must be counted no matter how late they arrive.

The latest-readings table grows with the fleet, so it is instead stored as deltas that are appended exactly once.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, year
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions import times
from fleetlake.operators import merge, request_health, rollup, series
from fleetlake.operators.requests import validate
from fleetlake.sources.partitioned import DeviceChangeLog, KeyedTable
from fleetlake.sources.summary import SummaryTable
from fleetlake.streaming.runner import Runner


@dataclass(frozen=True)
class LiveSummary:
    """Upserts the summary table as readings arrive, instead of in a nightly batch.

    Rows are overwritten with aggregates of only the data this stream has consumed, so start the stream at the
    beginning of a day's input. Readings with a null `device_id` are quarantined to Parquet instead of failing it.
    """

    summary: SummaryTable
    quarantine_path: str

    def start(self, readings_df: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming a stream of raw readings."""
        return [
            runner.each_batch(
                "summary",
                rollup.daily_rollup(rollup.filter_with_device_id(readings_df)),
                self._publish,
            ),
            runner.append(
                "quarantine",
                readings_df.filter(col("device_id").isNull()),
                self.quarantine_path,
            ),
        ]

    def read(self) -> DataFrame:
        """Return the current contents of the summary table."""
        return self.summary.read()

    def _publish(self, updates_df: DataFrame, _batch_name: str) -> None:
        self.summary.upsert(merge.with_processed_at(updates_df, datetime.now(UTC)))


@dataclass(frozen=True)
class LiveAggregate(ABC):
    """Base class for an aggregate table at `path`, unique on `KEY` and partitioned by the key-derived `PARTITION`."""

    SCHEMA: ClassVar[str]
    KEY: ClassVar[str]
    PARTITION: ClassVar[str]

    spark: SparkSession
    path: str

    def start(self, rows: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming the stream."""
        return [runner.each_batch("aggregate", self._aggregate(rows), self._publish)]

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self._table.read().drop(self.PARTITION)

    @abstractmethod
    def _aggregate(self, rows: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def _partition(self) -> Column:
        """Return the expression that computes an aggregated row's partition value."""

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path, self.SCHEMA, self.PARTITION, (self.KEY,)
        )

    def _publish(self, updates_df: DataFrame, _batch_name: str) -> None:
        self._table.upsert(updates_df.withColumn(self.PARTITION, self._partition()))


class IngestHealth(LiveAggregate):
    """Aggregates ingest requests into request counts, rejections and volume per UTC arrival hour."""

    SCHEMA = (
        "hour_start timestamp, requests bigint, accepted bigint, empty bigint, invalid bigint, readings bigint, "
        "largest_batch bigint, body_bytes bigint, year int"
    )
    KEY = "hour_start"
    PARTITION = "year"

    def _aggregate(self, rows: DataFrame) -> DataFrame:
        return request_health.hourly_health(validate(rows))

    def _partition(self) -> Column:
        return year(times.utc_day(self.KEY))


class SlidingFleetStats(LiveAggregate):
    """Computes fleet-wide reading count, negative count, mean and max over a one-hour sliding event-time window."""

    SCHEMA = "window_start timestamp, readings bigint, negative bigint, mean_val double, max_val double, year int"
    KEY = "window_start"
    PARTITION = "year"

    def _aggregate(self, rows: DataFrame) -> DataFrame:
        return series.sliding_fleet_stats(rows)

    def _partition(self) -> Column:
        return year(times.utc_day(self.KEY))


@dataclass(frozen=True)
class LatestReadings:
    """Tracks the latest valid reading per device. Each micro-batch appends rows only for the devices it contains."""

    spark: SparkSession
    path: str

    def start(self, readings_df: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming a stream of raw readings."""
        table = self._table

        def publish_batch(rows: DataFrame, batch_name: str) -> None:
            table.add(series.latest_readings(rows), batch_name)

        return [runner.each_batch("latest", readings_df, publish_batch)]

    def read(self) -> DataFrame:
        """Return the latest reading for each device."""
        return self._table.current()

    @property
    def _table(self) -> DeviceChangeLog:
        schema = "device_id string, last_ts timestamp, last_value double, readings bigint, last_dt date, bucket int"
        return DeviceChangeLog(self.spark, self.path, schema, settle=_combine_latest)


def _combine_latest(rows: DataFrame) -> DataFrame:
    latest_reading = F.max(struct("last_ts", "last_value")).alias("latest")
    totals_df = rows.groupBy("device_id").agg(
        latest_reading,
        F.sum("readings").alias("readings"),
        F.max("last_dt").alias("last_dt"),
    )
    return totals_df.select("device_id", "latest.*", "readings", "last_dt")
