"""Query plans for the daily job's run modes and individual steps."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetlake.days import PLACEHOLDER_DAY
from fleetlake.errors import RunFailedError
from fleetlake.functions.values import rounded_mean
from fleetlake.jobs.daily import DailyJob
from fleetlake.jobs.environment import Environment
from fleetlake.operators import fleet, merge, rollup, run_reports
from fleetlake.operators.lines import explode_lines
from fleetlake.plans import replay, sql_parts
from fleetlake.plans.replay import DEFAULT_NOW, DEFAULT_DAY, FIRST_DAY, LAST_DAY
from fleetlake.plans.sql_parts import (
    IS_VALID_VALUE,
    LAUNCHES,
    LINES,
    READINGS,
    REQUESTS,
    SUMMARY,
)
from fleetlake.sources.raw import RawSource, RawTable
from fleetlake.sources.summary import SummaryTable
from fleetlake.sources.tables import Tables
from fleetlake.storage import materialize, create_scratch_folder, scratch_path

log = logging.getLogger(__name__)

NIGHT = datetime(2024, 1, 25, 2, tzinfo=UTC)
RERUN_CLOCKS = (
    datetime(2024, 1, 15, 12, tzinfo=UTC),
    datetime(2024, 1, 16, 2, tzinfo=UTC),
    DEFAULT_NOW,
)


def _create_job(source: RawSource, summary: SummaryTable, now: datetime) -> DailyJob:
    return DailyJob(source, summary, scratch_path(summary.spark, "reports"), now=now)


def _try_run_day(job: DailyJob, day: date | None) -> DataFrame:
    """Run the job for one day and return the stored summary, even if the run fails."""
    try:
        job.run(day)
    except RunFailedError as exc:
        log.warning("%s", exc)
    return job.summary.read()


def _valid_days_rollup_sql(
    source: str, row_filter: str, now: datetime, bad_row_filter: str = "false"
) -> str:
    """Build SQL that rolls up the rows matching `row_filter`, excludes failed days and adds `processed_at`."""
    failed_days_sql = f"SELECT dt FROM {source} WHERE ({row_filter}) AND ({bad_row_filter} OR (device_id IS NULL AND {IS_VALID_VALUE}))"
    rollup_sql = sql_parts.rollup(
        source, f"({row_filter}) AND dt NOT IN ({failed_days_sql})"
    )
    return f"SELECT *, {_timestamp_literal(now)} AS processed_at FROM ({rollup_sql})"


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP '{timestamp:%Y-%m-%d %H:%M:%S}'"


_MERGED = "SELECT * FROM source UNION ALL SELECT * FROM summary ANTI JOIN source USING (dt, device_id)"


def daily_device_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, minimum and maximum of valid readings per device and arrival day."""
    return rollup.daily_rollup(Tables(spark, folder).readings())


DAILY_DEVICE_ROLLUP_SQL = sql_parts.rollup("raw_readings")


def daily_etl(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_DAY,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Roll up the given arrival day, upsert it into the summary, and return the full summary."""
    tables = Tables(spark, folder)
    return _try_run_day(
        _create_job(
            RawTable(tables.readings()), replay.restore_summary(tables.summary()), now
        ),
        day,
    )


DAILY_ETL_SQL = f"""WITH {SUMMARY}, source AS ({_valid_days_rollup_sql("raw_readings", f"dt = '{DEFAULT_DAY}'", DEFAULT_NOW)}) {_MERGED}"""


def daily_etl_scheduled(
    spark: SparkSession, folder: str, now: datetime = NIGHT
) -> DataFrame:
    """Run the nightly job without an explicit date, merging the previous day's files as of `now`."""
    tables = Tables(spark, folder)
    lake = replay.restore_lake(tables.files().filter(col("written_at") <= now))
    return _try_run_day(
        _create_job(lake, replay.restore_summary(tables.summary()), now), None
    )


_LAST_NIGHT = (
    f"dt = DATE '{NIGHT.date()}' - 1 AND written_at <= {_timestamp_literal(NIGHT)}"
)

DAILY_ETL_SCHEDULED_SQL = f"""
WITH {SUMMARY}, {LINES}, source AS ({_valid_days_rollup_sql("lines", _LAST_NIGHT, NIGHT, "NOT good")}) {_MERGED}
"""


def daily_etl_backfill(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Backfill a date range in one job and return the full summary. A failed day does not affect the others."""
    tables = Tables(spark, folder)
    job = _create_job(
        RawTable(tables.readings()), replay.restore_summary(tables.summary()), now
    )
    job.backfill(first, last)
    return job.summary.read()


_IN_MONTH = f"dt BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'"

DAILY_ETL_BACKFILL_SQL = f"WITH {SUMMARY}, source AS ({_valid_days_rollup_sql('raw_readings', _IN_MONTH, DEFAULT_NOW)}) {_MERGED}"


def daily_etl_rerun(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_DAY,
    clocks: Sequence[datetime] = RERUN_CLOCKS,
) -> DataFrame:
    """Rerun one day at each timestamp in `clocks` as new files arrive, and return a summary snapshot per run."""
    lake = replay.create_scratch_lake(spark)
    summary = replay.create_scratch_summary(spark)
    pending_files = Tables(spark, folder).files()
    snapshots = []
    for run_no, now in enumerate(clocks, start=1):
        lake.append_lines(explode_lines(pending_files.filter(col("written_at") <= now)))
        pending_files = pending_files.filter(col("written_at") > now)
        summary_df = _try_run_day(_create_job(lake, summary, now), day)
        snapshots.append(
            materialize(summary_df.select(lit(run_no).alias("run_no"), "*"), "snapshot")
        )
    return reduce(DataFrame.unionByName, snapshots)


def _rerun_sql(run_no: int, now: datetime) -> str:
    """Build SQL for the rows written by one run, repeated for that run number and every later one."""
    rollup_sql = _valid_days_rollup_sql(
        "lines",
        f"dt = '{DEFAULT_DAY}' AND written_at <= {_timestamp_literal(now)}",
        now,
        "NOT good",
    )
    return f"SELECT CAST(unnest(generate_series({run_no}, {len(RERUN_CLOCKS)})) AS INT) AS run_no, * FROM ({rollup_sql})"


DAILY_ETL_RERUN_SQL = f"""
WITH {LINES}
SELECT * FROM ({" UNION ALL ".join(_rerun_sql(*run) for run in enumerate(RERUN_CLOCKS, start=1))})
QUALIFY processed_at = max(processed_at) OVER (PARTITION BY run_no, device_id)
"""


def daily_etl_catch_up(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Merge the days whose summary is missing or older than any of their files, and return the full summary."""
    tables = Tables(spark, folder)
    job = _create_job(
        replay.restore_lake(tables.files()),
        replay.restore_summary(tables.summary()),
        now,
    )
    job.catch_up(tables.files())
    return job.summary.read()


DAILY_ETL_CATCH_UP_SQL = f"""
WITH {SUMMARY}, {LINES},
due AS (
    SELECT dt FROM files LEFT JOIN (SELECT dt, max(processed_at) AS processed_at FROM summary GROUP BY dt) USING (dt)
    WHERE dt <> '{PLACEHOLDER_DAY}' AND (processed_at IS NULL OR written_at > processed_at)
),
source AS ({_valid_days_rollup_sql("lines", "dt IN (SELECT dt FROM due)", DEFAULT_NOW, "NOT good")})
{_MERGED}
"""


def requests_to_summary(
    spark: SparkSession,
    folder: str,
    env: str = run_reports.DEFAULT_ENV,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run the pipeline end to end in one environment: ingest requests, then merge each arrival day into the summary."""
    environment = Environment(spark, create_scratch_folder(spark, "environments"), env)
    tables = Tables(spark, folder)
    environment.summary.replace(tables.summary())
    environment.load(tables.requests(), now)
    return environment.summary.read()


REQUESTS_TO_SUMMARY_SQL = f"WITH {SUMMARY}, {REQUESTS}, source AS ({_valid_days_rollup_sql('accepted', 'true', DEFAULT_NOW)}) {_MERGED}"


def daily_etl_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each launch's process date, labels, status and affected row count."""
    launches = Tables(spark, folder).launches()
    return materialize(
        run_reports.launch_reports(launches, Tables(spark, folder).readings()),
        "launch-reports",
    )


_DAY_FIGURES = f"""
days AS (
    SELECT dt AS process_date, count(*) FILTER (device_id IS NULL AND {IS_VALID_VALUE}) AS without_id,
           count(DISTINCT device_id) FILTER ({IS_VALID_VALUE}) AS devices,
           CAST(sum(coalesce(strlen(device_id), 0) + 8) AS BIGINT) AS bytes
    FROM raw_readings GROUP BY dt
)"""

DAILY_ETL_RUN_REPORTS_SQL = f"""
WITH {LAUNCHES}, {_DAY_FIGURES}
SELECT run_id, process_date, env, if(process_date IS NULL OR without_id > 0, 'failed', 'ok') AS status,
       if(status = 'ok', coalesce(devices, 0), NULL) AS affected_rows,
       '{run_reports.JOB_TYPE}' AS job_type, '{run_reports.COMPONENT}' AS component,
       concat_ws('-', job_type, strftime(started_at, '%Y%m%dT%H%M%SZ'), run_id) AS job_id,
       if(status = 'ok', coalesce(bytes, 0), NULL) AS input_bytes
FROM launches LEFT JOIN days USING (process_date)
"""


def merge_run_report(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Merge a date range into a new summary table and return the job's run reports."""
    source = RawTable(Tables(spark, folder).readings())
    job = replace(
        _create_job(source, replay.create_scratch_summary(spark), now),
        job_id=f"backfill-{first}-{last}",
    )
    job.backfill(first, last)
    return (
        job.reports()
        .withColumns({name: col("labels")[name] for name in run_reports.labels(None)})
        .drop("labels")
    )


MERGE_RUN_REPORT_SQL = f"""
WITH {_DAY_FIGURES}
SELECT process_date, if(without_id > 0, 'failed', 'ok') AS status,
       if(status = 'ok', NULL, 'kept readings without device_id: ' || without_id) AS reason,
       if(status = 'ok', coalesce(devices, 0), NULL) AS affected_rows,
       if(status = 'ok', coalesce(bytes, 0), NULL) AS input_bytes,
       'backfill-{FIRST_DAY}-{LAST_DAY}' AS job_id, {_timestamp_literal(DEFAULT_NOW)} AS processed_at,
       '{run_reports.JOB_TYPE}' AS job_type, 'dev' AS env, '{run_reports.COMPONENT}' AS component
FROM (SELECT DATE '{FIRST_DAY}' + CAST(unnest(range({(LAST_DAY - FIRST_DAY).days + 1})) AS INT) AS process_date)
LEFT JOIN days USING (process_date)
"""


def process_date(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each launch's process date: the given date, the previous day if omitted, or null if invalid."""
    return run_reports.resolve_launches(Tables(spark, folder).launches()).select(
        "run_id", "process_date"
    )


PROCESS_DATE_SQL = f"WITH {LAUNCHES} SELECT run_id, process_date FROM launches"


def filter_day(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Return the raw readings that arrived on `day`."""
    return RawTable(Tables(spark, folder).readings()).read(day)


FILTER_DAY_SQL = f"WITH {READINGS} SELECT * FROM readings WHERE dt = '{DEFAULT_DAY}'"


def filter_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw readings that have a valid value."""
    return rollup.filter_valid_values(Tables(spark, folder).readings())


FILTER_NON_NEGATIVE_SQL = (
    f"WITH {READINGS} SELECT * FROM readings WHERE {IS_VALID_VALUE}"
)


def round_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's exact mean across all days, rounded half up to two decimal places."""
    valid_readings = rollup.filter_valid_values(Tables(spark, folder).readings())
    return valid_readings.groupBy("device_id").agg(
        rounded_mean("value").alias("avg_val")
    )


ROUND_AVERAGE_SQL = f"""
SELECT device_id, {sql_parts.rounded_mean()} AS avg_val FROM raw_readings WHERE {IS_VALID_VALUE} GROUP BY device_id
"""


def processed_at_stamp(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the merge source: the rollup of all readings with a device ID, with `processed_at` set to `now`."""
    return merge.with_processed_at(
        rollup.daily_rollup(
            rollup.filter_with_device_id(Tables(spark, folder).readings())
        ),
        now,
    )


PROCESSED_AT_STAMP_SQL = _valid_days_rollup_sql(
    "raw_readings", "device_id IS NOT NULL", DEFAULT_NOW
)

_SOURCE_AND_SUMMARY = f"WITH {SUMMARY}, source AS ({PROCESSED_AT_STAMP_SQL})"


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of upserting the rollup of all days into the summary, without writing it."""
    return merge.upsert(
        Tables(spark, folder).summary(), processed_at_stamp(spark, folder)
    )


MERGE_UPSERT_SQL = f"{_SOURCE_AND_SUMMARY} {_MERGED}"


def merge_update_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary rows that the merge would update, with their new values."""
    return merge.get_updates(
        Tables(spark, folder).summary(), processed_at_stamp(spark, folder)
    )


MERGE_UPDATE_MATCHED_SQL = f"{_SOURCE_AND_SUMMARY} SELECT * FROM source SEMI JOIN summary USING (dt, device_id)"


def merge_insert_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the merge would insert into the summary."""
    return merge.get_inserts(
        Tables(spark, folder).summary(), processed_at_stamp(spark, folder)
    )


MERGE_INSERT_UNMATCHED_SQL = f"{_SOURCE_AND_SUMMARY} SELECT * FROM source ANTI JOIN summary USING (dt, device_id)"


def merge_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the merge, showing which summary rows would be inserted, updated or left unchanged."""
    tables = Tables(spark, folder)
    return merge.preview_merge(tables.readings(), tables.summary())


MERGE_CHANGE_PREVIEW_SQL = f"""
{_SOURCE_AND_SUMMARY}
SELECT dt, device_id,
       CASE WHEN t.count IS NULL THEN 'insert' WHEN s.count IS NULL THEN 'keep' ELSE 'update' END AS action,
       t.count AS old_count, s.count AS new_count, t.avg_val AS old_avg, s.avg_val AS new_avg,
       s.count IS NOT NULL AND NOT coalesce(
           t.count = s.count AND t.avg_val = s.avg_val AND t.min_val = s.min_val AND t.max_val = s.max_val, false
       ) AS changed
FROM (SELECT * FROM summary WHERE dt IN (SELECT dt FROM raw_readings)) AS t FULL JOIN source AS s USING (dt, device_id)
"""


def summary_enforce_required(spark: SparkSession, folder: str) -> DataFrame:
    """The summary's rows, checked as before every write: a null in a required column fails the query."""
    return merge.require_non_null(
        Tables(spark, folder).summary(), merge.SUMMARY_REQUIRED_COLUMNS
    )


SUMMARY_ENFORCE_REQUIRED_SQL = f"WITH {SUMMARY} SELECT * FROM summary"


def summary_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary partitioned by day and read it back."""
    return replay.restore_summary(Tables(spark, folder).summary()).read()


SUMMARY_SINK_SQL = SUMMARY_ENFORCE_REQUIRED_SQL


def summary_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary and report how well each day's files are clustered by device."""
    return replay.restore_summary(Tables(spark, folder).summary()).clustering()


SUMMARY_CLUSTER_SQL = """
SELECT dt, count(*) AS devices, min(device_id) AS first_device_id, max(device_id) AS last_device_id,
       CAST(0 AS BIGINT) AS overlapping_files
FROM daily_summary GROUP BY dt
"""


def summary_device_lookup(
    spark: SparkSession, folder: str, devices: int = 10
) -> DataFrame:
    """Write the summary, then look up the history of the top `devices` devices by reading count."""
    summary_df = Tables(spark, folder).summary()
    return replay.restore_summary(summary_df).lookup(
        fleet.get_busiest_devices(summary_df, devices)
    )


SUMMARY_DEVICE_LOOKUP_SQL = f"""
WITH {SUMMARY}
SELECT * FROM summary
WHERE device_id IN (SELECT device_id FROM summary GROUP BY device_id ORDER BY sum(count) DESC, device_id LIMIT 10)
"""
