"""Queries that replay a full table through a streaming job in batches, restarting the job between batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.days import day_range
from fleetlake.operators import fleet, rollup
from fleetlake.plans import replay, sql_parts
from fleetlake.plans.replay import FIRST_DAY, LAST_DAY
from fleetlake.plans.sql_parts import (
    IS_VALID_VALUE,
    LINES,
    READINGS,
    RECORDS,
    REQUESTS,
    HAS_DEVICE_AND_TS,
)
from fleetlake.sources.lake import Lake, LakeUnion
from fleetlake.sources.tables import Tables
from fleetlake.storage import scratch_path
from fleetlake.streaming.aggregates import (
    IngestHealth,
    LatestReadings,
    LiveSummary,
    SlidingFleetStats,
)
from fleetlake.streaming.alerts import RangeAlerts, WarningEscalations
from fleetlake.streaming.ingest import ColumnarCopy, DeduplicatedReadings, IngestStream
from fleetlake.streaming.presence import DeviceSessions, SilenceAlerts
from fleetlake.streaming.runner import LiveTable


def _run_stream_and_read(job: LiveTable, input_df: DataFrame) -> DataFrame:
    replay.replay_in_batches(input_df, job)
    return job.read()


def _build_streamed_lake(spark: SparkSession, folder: str, instalments: int) -> Lake:
    job = IngestStream(
        replay.create_scratch_lake(spark), scratch_path(spark, "receipts")
    )
    replay.replay_in_batches(Tables(spark, folder).requests(), job, instalments)
    return job.lake


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the requests into a lake and return its readings."""
    lake = _build_streamed_lake(spark, folder, instalments=3)
    return lake.read(lake.days())


INGEST_STREAM_SQL = f"WITH {REQUESTS} SELECT device_id, ts, value, dt FROM accepted"


def rollup_across_lakes(
    spark: SparkSession, folder: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Roll up the union of the existing file lake and a stream-written lake, skipping malformed lines."""
    lakes = [
        replay.restore_lake(Tables(spark, folder).files()),
        _build_streamed_lake(spark, folder, instalments=1),
    ]
    return rollup.daily_rollup(
        LakeUnion(lakes).read(day_range(first, last), skip_bad_lines=True)
    )


ROLLUP_ACROSS_LAKES_SQL = f"""
WITH {REQUESTS}, {LINES},
both_lakes AS (SELECT device_id, value, dt FROM lines WHERE good UNION ALL SELECT device_id, value, dt FROM accepted)
{sql_parts.rollup("both_lakes", f"dt BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'")}
"""


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Update the summary table incrementally as readings arrive and return its final contents."""
    job = LiveSummary(
        replay.restore_summary(Tables(spark, folder).summary()),
        scratch_path(spark, "quarantine"),
    )
    return _run_stream_and_read(job, Tables(spark, folder).readings())


def stream_ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly ingestion metrics from the request stream: requests, rejections and volume."""
    job = IngestHealth(spark, scratch_path(spark, "health"))
    return _run_stream_and_read(job, Tables(spark, folder).requests())


STREAM_INGEST_HEALTH_SQL = f"""
WITH {REQUESTS}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests, count(*) FILTER (status = 'ok') AS accepted,
       count(*) FILTER (status = 'empty') AS empty, count(*) FILTER (status = 'invalid') AS invalid,
       CAST(sum(count) AS BIGINT) AS readings, max(count) AS largest_batch,
       CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM requests GROUP BY hour_start
"""


def stream_lake_to_columnar(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new lake files into a typed columnar table and return its contents."""
    job = ColumnarCopy(spark, scratch_path(spark, "columnar"))
    return _run_stream_and_read(job, Tables(spark, folder).objects())


STREAM_LAKE_TO_COLUMNAR_SQL = (
    f"WITH {LINES} SELECT device_id, ts, value, dt FROM lines WHERE good"
)


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the request stream, deduplicating readings resent by client retries."""
    job = DeduplicatedReadings(spark, scratch_path(spark, "distinct"))
    return _run_stream_and_read(job, Tables(spark, folder).requests())


STREAM_DEDUP_READINGS_SQL = (
    f"WITH {REQUESTS} SELECT DISTINCT device_id, ts, value FROM accepted"
)


def stream_device_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live table of each device's latest valid reading."""
    job = LatestReadings(spark, scratch_path(spark, "latest"))
    return _run_stream_and_read(job, Tables(spark, folder).readings())


STREAM_DEVICE_LATEST_SQL = f"""
WITH {READINGS}
SELECT device_id, max(ts) AS last_ts, last(value ORDER BY ts, value) AS last_value, count(*) AS readings,
       max(dt) AS last_dt
FROM readings WHERE {HAS_DEVICE_AND_TS} AND {IS_VALID_VALUE} AND CAST(ts AS DATE) <= dt GROUP BY device_id
"""


def stream_device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each device's readings, merging sessions when late readings fill the gap between them."""
    job = DeviceSessions(spark, scratch_path(spark, "sessions"))
    return _run_stream_and_read(job, Tables(spark, folder).readings())


STREAM_DEVICE_SESSIONS_SQL = f"""
WITH {READINGS},
gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 6 HOURS AS opens
    FROM readings WHERE {HAS_DEVICE_AND_TS}
),
sessions AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY ts) AS session_no FROM gaps)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings
FROM sessions GROUP BY device_id, session_no
"""


def stream_sliding_fleet_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet-wide reading count, negative count, mean and max over a one-hour sliding event-time window."""
    job = SlidingFleetStats(spark, scratch_path(spark, "windows"))
    return _run_stream_and_read(job, Tables(spark, folder).readings())


STREAM_SLIDING_FLEET_STATS_SQL = f"""
WITH {READINGS},
windows AS (
    SELECT value, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM readings WHERE ts IS NOT NULL
)
SELECT window_start, count(*) AS readings, count(*) FILTER (value < 0) AS negative,
       avg(value) FILTER (value BETWEEN 0 AND 1e6) AS mean_val, max(value) FILTER (value BETWEEN 0 AND 1e6) AS max_val
FROM windows GROUP BY window_start
"""


def stream_range_alerts(
    spark: SparkSession, folder: str, history_before: date = FIRST_DAY
) -> DataFrame:
    """Emit alerts for streamed readings that fall outside their device's historical range."""
    ranges_df = fleet.compute_historical_ranges(
        Tables(spark, folder).summary(), history_before
    )
    job = RangeAlerts(spark, scratch_path(spark, "alerts"), ranges_df)
    return _run_stream_and_read(job, Tables(spark, folder).readings())


STREAM_RANGE_ALERTS_SQL = f"""
WITH {READINGS},
ranges AS (
    SELECT device_id, min(min_val) AS low, max(max_val) AS high FROM daily_summary
    WHERE dt < '{FIRST_DAY}' AND min_val BETWEEN 0 AND 1e6 AND max_val BETWEEN 0 AND 1e6
    GROUP BY device_id HAVING count(*) >= 7
)
SELECT *, if(value < low, 'low', 'high') AS side
FROM readings JOIN ranges USING (device_id) WHERE {IS_VALID_VALUE} AND (value < low OR value > high)
"""


def stream_warning_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Detect streamed warnings that are followed by an error from the same device within 24 hours."""
    job = WarningEscalations(spark, scratch_path(spark, "escalations"))
    return _run_stream_and_read(job, Tables(spark, folder).records())


STREAM_WARNING_ESCALATIONS_SQL = f"""
WITH {RECORDS},
warnings AS (SELECT record_id AS warn_id, device_id, ts AS warn_ts FROM records WHERE status = 'warn'),
errors AS (SELECT device_id, record_id AS error_id, ts AS error_ts FROM records WHERE status = 'error')
SELECT * FROM warnings JOIN errors USING (device_id)
WHERE error_ts > warn_ts AND error_ts <= warn_ts + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY warn_id ORDER BY error_ts, error_id) = 1
"""


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert when a device has been inactive for three days, and clear it when the device reports again."""
    job = SilenceAlerts(spark, scratch_path(spark, "silences"))
    return _run_stream_and_read(job, Tables(spark, folder).requests())


STREAM_SILENCE_ALERTS_SQL = f"""
WITH {REQUESTS}
SELECT device_id, received_at AS last_heard, received_at + INTERVAL 72 HOURS AS raised_at,
       lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS cleared_at
FROM (SELECT DISTINCT device_id, received_at FROM accepted)
QUALIFY coalesce(cleared_at, (SELECT max(received_at) FROM documents)) > raised_at
"""
