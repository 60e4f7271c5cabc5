"""Query plans for fleet reports built from the daily summary and the gateway log."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import fleet, records
from fleetlake.plans.sql_parts import (
    IS_VALID_VALUE,
    READINGS,
    RECORDS,
    HAS_DEVICE_AND_TS,
)
from fleetlake.sources.tables import Tables


def summary_period_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the daily summary into weekly and monthly metrics per device."""
    return fleet.period_rollup(Tables(spark, folder).summary())


SUMMARY_PERIOD_ROLLUP_SQL = """
SELECT grain, CAST(date_trunc(grain, dt) AS DATE) AS period_start, device_id, count(*) AS days,
       CAST(sum(count) AS BIGINT) AS readings, sum(avg_val * weight) / sum(weight) AS mean_val,
       min(min_val) FILTER (NOT isnan(min_val)) AS min_val, max(max_val) FILTER (NOT isnan(max_val)) AS max_val
FROM (
    SELECT *, unnest(['week', 'month']) AS grain, if(count > 0 AND NOT isnan(avg_val), count, NULL) AS weight
    FROM daily_summary
)
GROUP BY grain, period_start, device_id
"""


def fleet_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's readings and its new, continuing, returning and dropped devices."""
    return fleet.daily_overview(Tables(spark, folder).summary())


FLEET_DAILY_OVERVIEW_SQL = """
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY dt) AS day_no FROM daily_summary),
gaps AS (SELECT *, day_no - lag(day_no) OVER (PARTITION BY device_id ORDER BY dt) AS gap FROM numbered)
SELECT dt, count(*) AS devices, CAST(sum(count) AS BIGINT) AS readings, count(*) FILTER (gap IS NULL) AS new_devices,
       count(*) FILTER (gap = 1) AS continuing, count(*) FILTER (gap > 1) AS returned,
       lag(count(*), 1, 0) OVER (ORDER BY dt) - continuing AS dropped
FROM gaps GROUP BY dt
"""


def top_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten devices by average value, with their rank on the previous day."""
    return fleet.top_devices(Tables(spark, folder).summary())


TOP_DEVICES_PER_DAY_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY avg_val DESC, device_id) AS place
    FROM daily_summary WHERE NOT isnan(avg_val)
)
SELECT dt, place, device_id, avg_val, count, previous_place
FROM placed LEFT JOIN (SELECT dt + 1 AS dt, device_id, place AS previous_place FROM placed) USING (dt, device_id)
WHERE place <= 10
"""


def summary_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's seven-day moving average and day-over-day change."""
    return fleet.moving_average(Tables(spark, folder).summary())


SUMMARY_MOVING_AVERAGE_SQL = """
SELECT device_id, dt, avg_val, count(*) OVER week AS days_7d,
       sum(avg_val * count) OVER week / sum(count) OVER week AS mean_7d,
       avg_val - max(avg_val) OVER day_before AS day_change
FROM daily_summary WHERE count > 0 AND avg_val BETWEEN 0 AND 1e6
WINDOW history AS (PARTITION BY device_id ORDER BY dt),
       week AS (history RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       day_before AS (history RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def device_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of two or more consecutive days in which a previously seen device is missing from the summary."""
    return fleet.find_outages(Tables(spark, folder).summary())


DEVICE_OUTAGES_SQL = """
WITH calendar AS (SELECT dt, row_number() OVER (ORDER BY dt) AS day_no FROM (SELECT DISTINCT dt FROM daily_summary)),
expected AS (
    SELECT device_id, dt, day_no
    FROM (SELECT device_id, min(dt) AS since FROM daily_summary GROUP BY device_id) JOIN calendar ON dt > since
),
missed AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY device_id ORDER BY dt) AS island
    FROM expected ANTI JOIN daily_summary USING (device_id, dt)
)
SELECT device_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS missed_days,
       max(dt) = (SELECT max(dt) FROM calendar) AS ongoing
FROM missed GROUP BY device_id, island HAVING count(*) >= 2
"""


def location_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the gateway log by location and status, with subtotals."""
    return records.location_status_totals(Tables(spark, folder).records())


LOCATION_STATUS_TOTALS_SQL = f"""
SELECT ['both', 'location', 'status', 'total'][grouping(location, status) + 1] AS level, location, status,
       count(*) AS records, count(DISTINCT device_id) AS devices, count(*) FILTER ({IS_VALID_VALUE}) AS kept,
       avg(value) FILTER ({IS_VALID_VALUE}) AS mean_val
FROM client_records GROUP BY CUBE (location, status)
"""


def device_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each device's location history as validity intervals (SCD Type 2)."""
    return records.location_history(Tables(spark, folder).records())


DEVICE_LOCATION_HISTORY_SQL = f"""
WITH {RECORDS},
moves AS (
    SELECT *, location IS DISTINCT FROM lag(location) OVER (PARTITION BY device_id ORDER BY ts, record_id) AS moved
    FROM records WHERE {HAS_DEVICE_AND_TS} AND location IS NOT NULL
),
stays AS (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY device_id ORDER BY ts, record_id) AS stay_no FROM moves)
SELECT device_id, stay_no, location, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY device_id ORDER BY stay_no) AS valid_to, count(*) AS records
FROM stays GROUP BY device_id, stay_no, location
"""


def last_reading_before_error(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each logged error to the device's latest valid reading in the preceding 24 hours."""
    tables = Tables(spark, folder)
    return records.last_reading_before_error(tables.records(), tables.readings())


LAST_READING_BEFORE_ERROR_SQL = f"""
WITH {RECORDS}, {READINGS},
errors AS (SELECT record_id, device_id, ts AS error_ts FROM records WHERE {HAS_DEVICE_AND_TS} AND status = 'error'),
candidates AS (SELECT device_id, ts, max(value) AS value FROM readings WHERE {HAS_DEVICE_AND_TS} AND {IS_VALID_VALUE} GROUP BY ALL),
nearest AS (
    SELECT errors.*, ts, value, ts >= error_ts - INTERVAL 24 HOURS AS near
    FROM errors ASOF LEFT JOIN candidates ON errors.device_id = candidates.device_id AND error_ts > ts
)
SELECT record_id, device_id, error_ts, if(near, ts, NULL) AS reading_ts, if(near, value, NULL) AS reading_value
FROM nearest
"""


def device_neighbour_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each device with the other devices at its location to detect inconsistent sensors."""
    tables = Tables(spark, folder)
    return fleet.compute_neighbour_correlation(
        tables.summary(), records.most_frequent_locations(tables.records())
    )


DEVICE_NEIGHBOUR_AGREEMENT_SQL = """
WITH homes AS (
    SELECT device_id, location FROM client_records WHERE location IS NOT NULL GROUP BY device_id, location
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, location) = 1
),
compared AS (
    SELECT location, device_id, avg_val AS own, round(avg(avg_val) OVER neighbours, 9) AS rest
    FROM daily_summary JOIN homes USING (device_id) WHERE avg_val BETWEEN 0 AND 1e6
    WINDOW neighbours AS (
        PARTITION BY location, dt ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT location, device_id, count(*) AS days, corr(own, rest) AS correlation, avg(own - rest) AS bias
FROM compared WHERE rest IS NOT NULL
GROUP BY location, device_id HAVING count(*) >= 14 AND min(own) < max(own) AND min(rest) < max(rest)
"""
