"""Streaming jobs that alert on individual readings and on sequences of log records."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct
from pyspark.sql.streaming import StreamingQuery

from fleetlake import schemas
from fleetlake.operators import records as record_ops
from fleetlake.operators.lookups import look_up
from fleetlake.operators.reading_health import find_out_of_range_readings
from fleetlake.sources.partitioned import (
    DAY_SLOTS,
    DeviceChangeLog,
    KeyedTable,
    day_slot,
)
from fleetlake.sources.publishing import Publisher
from fleetlake.storage import materialize, materialized, read_parquet
from fleetlake.streaming.runner import Runner


@dataclass(frozen=True)
class RangeAlerts:
    """Emits an alert for each valid reading outside its device's range in `ranges` (`device_id`, `low`, `high`).

    A large fleet's ranges are too big to broadcast, and a stream-static join would send all readings from a hot
    device to a single task. Each micro-batch therefore uses a batch join, where the skew can be mitigated.
    """

    spark: SparkSession
    path: str
    ranges: DataFrame

    def start(self, readings_df: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming a stream of raw readings. The ranges are materialized once, not per micro-batch."""
        ranges_df = materialize(self.ranges, "ranges")
        publisher = Publisher(self.spark, self.path, latest_only=True)

        def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
            publisher.publish(
                batch_name,
                {
                    self.path: find_out_of_range_readings(
                        batch_df, ranges_df
                    ).write.parquet
                },
            )

        return [runner.each_batch("alerts", readings_df, publish_batch)]

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return read_parquet(
            self.spark,
            self.path,
            f"{schemas.RAW}, low double, high double, side string",
        )


@dataclass(frozen=True)
class WarningEscalations:
    """Detects warnings that are followed by an error from the same device within a day.

    Events can arrive out of order, and a late error can supersede a warning's previous match. Warnings and errors
    are therefore partitioned by day, and each micro-batch recomputes matches only for the affected devices and days.
    """

    spark: SparkSession
    path: str

    @property
    def _events(self) -> KeyedTable:
        schema = (
            "record_id bigint, device_id string, ts timestamp, status string, slot int"
        )
        return KeyedTable(
            self.spark, f"{self.path}/events", schema, "slot", ("record_id",)
        )

    @property
    def _escalations(self) -> DeviceChangeLog:
        schema = "warn_id bigint, device_id string, warn_ts timestamp, error_id bigint, error_ts timestamp, bucket int"
        return DeviceChangeLog(
            self.spark, f"{self.path}/escalations", schema, settle=_earliest_errors
        )

    def start(self, records_df: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming a stream of gateway log records."""
        events_df = records_df.filter(col("status").isin("warn", "error")).select(
            "record_id", "device_id", "ts", "status"
        )
        publish_batch = partial(self._publish, self._escalations)
        return [
            runner.each_batch(
                "escalations", record_ops.filter_valid_records(events_df), publish_batch
            )
        ]

    def _publish(
        self, escalations_table: DeviceChangeLog, events_df: DataFrame, batch_name: str
    ) -> None:
        """Store the micro-batch's events and append the matches that involve any of them."""
        with materialized(
            events_df.withColumn("slot", day_slot("ts")), "events"
        ) as batch_df:
            batch_slots = self._events.insert_new(batch_df, "ts")
            slots = {
                (int(slot) + offset) % DAY_SLOTS
                for slot in batch_slots
                for offset in (-1, 0, 1)
            }
            candidates_df = look_up(
                self._events.read(slots),
                batch_df.select("device_id").distinct(),
                ["device_id"],
                "left_semi",
            )
            matches = record_ops.find_escalations(candidates_df).withColumn(
                "record_id", explode(array("warn_id", "error_id"))
            )
            escalations_table.add(
                matches.join(batch_df, "record_id", "left_semi"), batch_name
            )

    def read(self) -> DataFrame:
        """Return the current escalations."""
        return self._escalations.current()


def _earliest_errors(matches: DataFrame) -> DataFrame:
    warning_cols = ("warn_id", "device_id", "warn_ts")
    earliest_df = matches.groupBy(*warning_cols).agg(
        F.min(struct("error_ts", "error_id")).alias("error")
    )
    return earliest_df.select(*warning_cols, "error.error_id", "error.error_ts")
