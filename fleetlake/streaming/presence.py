"""Streaming jobs that track device sessions and raise alerts for inactive devices.

A late row can close a gap and retract an earlier result. Spark's session windows can't handle that without a
watermark, so the spans are stored in a table that each micro-batch appends to.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import MICROS_PER_HOUR
from fleetlake.operators import presence
from fleetlake.operators.requests import is_accepted, validate
from fleetlake.operators.rollup import filter_with_device_id, filter_with_device_and_ts
from fleetlake.sources.partitioned import DeviceChangeLog
from fleetlake.storage import cached
from fleetlake.streaming.runner import Runner


@dataclass(frozen=True)
class DeviceSessions:
    """Per-device sessions in which consecutive readings are at most `max_gap` apart.

    Each micro-batch appends its own spans without reading the table. Spans are merged on read and during compaction.
    """

    spark: SparkSession
    path: str
    max_gap: int = 6 * MICROS_PER_HOUR

    @property
    def _table(self) -> DeviceChangeLog:
        schema = "device_id string, start_ts timestamp, end_ts timestamp, events bigint, bucket int"
        return DeviceChangeLog(self.spark, self.path, schema, settle=self._merge)

    def start(self, readings: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming a stream of raw readings."""
        table = self._table

        def publish_batch(rows: DataFrame, batch_id: str) -> None:
            table.add(
                presence.blocks(rows, ["device_id"], "ts", self.max_gap), batch_id
            )

        return [
            runner.each_batch(
                "sessions",
                filter_with_device_and_ts(readings).select("device_id", "ts"),
                publish_batch,
            )
        ]

    def read(self) -> DataFrame:
        """Return the current sessions, with the number of `readings` in each."""
        return self._table.current().withColumnRenamed("events", "readings")

    def _merge(self, spans: DataFrame) -> DataFrame:
        return presence.merge_spans(
            spans, ["device_id"], self.max_gap, F.sum("events").alias("events")
        )


@dataclass(frozen=True)
class SilenceAlerts:
    """Raises an alert whenever a device sends nothing for longer than `max_silence`.

    The table has one row per device and activity session, holding the alert for the gap that follows it. The current
    time comes from the requests, not the wall clock: rows with a null device ID track all requests, even rejected ones.
    Each micro-batch appends a new row `version` only for devices that appear in it or have just become overdue.
    """

    spark: SparkSession
    path: str
    max_silence: int = 72 * MICROS_PER_HOUR

    @property
    def _table(self) -> DeviceChangeLog:
        schema = (
            "device_id string, start_ts timestamp, end_ts timestamp, raised_at timestamp, cleared_at timestamp, "
            "version bigint, bucket int"
        )
        return DeviceChangeLog(self.spark, self.path, schema, settle=_latest_versions)

    def start(self, requests: DataFrame, runner: Runner) -> list[StreamingQuery]:
        """Start consuming a stream of requests."""
        device_ids = when(
            is_accepted(), array_distinct("readings.device_id")
        ).otherwise(array())
        device_id = explode(array_append(device_ids, lit(None).cast("string"))).alias(
            "device_id"
        )
        activity_df = validate(requests).select(device_id, "received_at")
        return [
            runner.each_batch(
                "silences", activity_df, partial(self._publish, self._table)
            )
        ]

    def _publish(
        self, table: DeviceChangeLog, activity_df: DataFrame, batch_id: str
    ) -> None:
        """Merge new activity into the sessions, then raise, clear or retract alerts."""
        stored_spans = table.read()
        end_micros = unix_micros("end_ts")
        with cached(
            presence.blocks(
                activity_df, ["device_id"], "received_at", self.max_silence
            ).drop("events")
        ) as new_spans:
            stored_max_end, batch_max_end = (
                df.agg(F.max(end_micros)).first()[0] for df in (stored_spans, new_spans)
            )
            now = greatest(
                lit(stored_max_end).cast("long"), lit(batch_max_end).cast("long")
            )
            overdue_spans = stored_spans.filter(
                (end_micros + self.max_silence).between(stored_max_end, now - 1)
            )
            affected_devices = new_spans.select(
                col("device_id").alias("touched")
            ).union(overdue_spans.select("device_id"))
            affected_spans = stored_spans.join(
                affected_devices,
                col("device_id").eqNullSafe(col("touched")),
                "left_semi",
            )

            spans = affected_spans.unionByName(
                new_spans.withColumn("version", lit(0).cast("long")),
                allowMissingColumns=True,
            )
            sessions = presence.merge_spans(
                spans,
                ["device_id"],
                self.max_silence,
                F.max("version").alias("version"),
            )
            alerts = presence.with_silence_alerts(
                sessions, self.max_silence, timestamp_micros(now)
            )
            table.add(alerts.withColumn("version", _max_version() + 1), batch_id)

    def read(self) -> DataFrame:
        """Return the current alerts. `cleared_at` is null while the device is still inactive."""
        alerts = filter_with_device_id(self._table.current()).filter(
            col("raised_at").isNotNull()
        )
        return alerts.select(
            "device_id", col("end_ts").alias("last_heard"), "raised_at", "cleared_at"
        )


def _max_version() -> Column:
    return F.max("version").over(Window.partitionBy("device_id"))


def _latest_versions(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("is_last", col("version") == _max_version())
        .filter("is_last")
        .drop("is_last")
    )
