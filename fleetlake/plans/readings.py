"""Queries over the raw readings: alternative rollups, data quality, time series, sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import estimates, reading_health, rollup, series
from fleetlake.plans import sql_parts
from fleetlake.plans.sql_parts import (
    IS_VALID_VALUE,
    MEASURES,
    READINGS,
    HAS_DEVICE_AND_TS,
)
from fleetlake.sources.sketches import SketchTable
from fleetlake.sources.tables import Tables
from fleetlake.storage import scratch_path


def rollup_by_event_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily rollup by event date instead of arrival date, with counts of late-arriving readings."""
    return rollup.rollup_by_event_day(Tables(spark, folder).readings())


ROLLUP_BY_EVENT_DAY_SQL = f"""
WITH {READINGS}
SELECT device_id, event_day, {MEASURES}, count(*) FILTER (dt > event_day) AS late_count,
       count(*) FILTER (dt < event_day) AS early_count, max(dt) AS last_dt
FROM (SELECT *, CAST(ts AS DATE) AS event_day FROM readings WHERE {HAS_DEVICE_AND_TS} AND {IS_VALID_VALUE})
GROUP BY device_id, event_day
"""


def rollup_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily rollup after deduplicating resent readings, including those resent on a later day."""
    return rollup.deduplicated_rollup(Tables(spark, folder).readings())


ROLLUP_WITHOUT_REPEATS_SQL = f"""
WITH firsts AS (
    SELECT * FROM raw_readings WHERE device_id IS NOT NULL
    QUALIFY ts IS NULL OR row_number() OVER (PARTITION BY device_id, ts, value ORDER BY dt) = 1
)
{sql_parts.rollup("firsts")}
"""


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per day, the readings and entire devices dropped by the cleaning rule."""
    return reading_health.cleaning_drop_counts(Tables(spark, folder).readings())


CLEANING_LOSS_REPORT_SQL = f"""
SELECT dt, count(*) AS readings, count(*) FILTER ({IS_VALID_VALUE}) AS kept, count(*) FILTER (value < 0) AS negative,
       count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (isnan(value)) AS nan_values,
       count(*) FILTER (device_id IS NULL AND {IS_VALID_VALUE}) AS kept_without_id, count(DISTINCT device_id) AS devices,
       count(DISTINCT device_id) - count(DISTINCT device_id) FILTER ({IS_VALID_VALUE}) AS devices_lost
FROM raw_readings GROUP BY dt
"""


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of arrival lag per arrival date, including future-dated readings."""
    return reading_health.arrival_lags(Tables(spark, folder).readings())


ARRIVAL_LAG_PROFILE_SQL = f"""
WITH {READINGS}
SELECT dt, CAST(dt - CAST(ts AS DATE) AS INT) AS lag_days, count(*) AS readings, count(DISTINCT device_id) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM readings GROUP BY dt, lag_days
"""


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the timestamps for which a device reported more than one distinct value."""
    return reading_health.find_conflicting_readings(Tables(spark, folder).readings())


CONFLICTING_READINGS_SQL = f"""
WITH {READINGS}
SELECT device_id, ts, count(*) AS readings, count(DISTINCT value) AS distinct_values, min(value) AS min_val,
       max(value) AS max_val, min(dt) AS first_dt, max(dt) AS last_dt
FROM readings WHERE {HAS_DEVICE_AND_TS} AND NOT isnan(value)
GROUP BY device_id, ts HAVING min(value) < max(value)
"""


def device_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find device IDs that differ only in case or surrounding spaces, and so split one device's summary."""
    return reading_health.find_id_variants(Tables(spark, folder).readings())


DEVICE_ID_VARIANTS_SQL = """
WITH spellings AS (
    SELECT device_id, count(*) AS readings, count(DISTINCT dt) AS days,
           translate(trim(device_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal_id
    FROM raw_readings WHERE device_id IS NOT NULL GROUP BY device_id
)
SELECT device_id, normal_id,
       first(device_id) OVER (PARTITION BY normal_id ORDER BY readings DESC, device_id) AS main_id,
       readings, days
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal_id) > 1
"""


def hourly_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample readings to hourly aggregates per device, including each hour's first and last value."""
    return series.hourly_downsample(Tables(spark, folder).readings())


HOURLY_DOWNSAMPLE_SQL = f"""
WITH {READINGS}
SELECT device_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings, avg(value) AS mean_val,
       min(value) AS min_val, max(value) AS max_val, first(value ORDER BY ts, value) AS first_val,
       last(value ORDER BY ts, value) AS last_val
FROM readings WHERE {HAS_DEVICE_AND_TS} AND {IS_VALID_VALUE} GROUP BY device_id, hour_start
"""

_STEPS = f"""
points AS (
    SELECT device_id, epoch_us(ts) AS t, avg(value) AS value
    FROM raw_readings WHERE {HAS_DEVICE_AND_TS} AND value BETWEEN 0 AND 1e6 GROUP BY device_id, t
),
steps AS (
    SELECT *, lead(t) OVER device AS next_t, lead(value) OVER device AS next_value
    FROM points WINDOW device AS (PARTITION BY device_id ORDER BY t)
)"""


def hourly_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each device's readings to an hourly grid, linearly interpolating gaps of up to six hours."""
    return series.hourly_interpolation(Tables(spark, folder).readings())


HOURLY_INTERPOLATION_SQL = f"""
WITH {_STEPS},
hours AS (SELECT *, epoch_us(date_trunc('hour', make_timestamp(t))) + 3600000000 * unnest(range(7)) AS h FROM steps)
SELECT device_id, make_timestamp(h) AS hour_ts,
       if(h = t, value, value + (next_value - value) * (h - t) / (next_t - t)) AS value, h > t AS interpolated
FROM hours WHERE h = t OR (h > t AND h < next_t AND next_t - t <= 21600000000)
"""


def time_weighted_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-weighted mean and the duration covered for each device and day."""
    return series.time_weighted_daily_mean(Tables(spark, folder).readings())


TIME_WEIGHTED_DAILY_MEAN_SQL = f"""
WITH {_STEPS},
spans AS (
    SELECT *, least(next_t, t + 21600000000) AS until, CAST(make_timestamp(t) AS DATE) + unnest([0, 1]) AS event_day
    FROM steps
),
parts AS (SELECT *, least(until, epoch_us(event_day + 1)) - greatest(t, epoch_us(event_day)) AS held FROM spans)
SELECT device_id, event_day, sum(held) / 1e6 AS covered_seconds, sum(value * held) / sum(held) AS weighted_mean
FROM parts WHERE held > 0 GROUP BY device_id, event_day
"""


def daily_device_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles per device and arrival date."""
    return series.daily_percentiles(Tables(spark, folder).readings())


DAILY_DEVICE_PERCENTILES_SQL = f"""
SELECT device_id, dt, n AS readings, sorted[(5 * n + 99) // 100] AS p05, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(95 * n + 99) // 100] AS p95
FROM (
    SELECT device_id, dt, count(*) AS n, list(value ORDER BY value) AS sorted
    FROM raw_readings WHERE device_id IS NOT NULL AND value >= 0 AND isfinite(value) GROUP BY device_id, dt
)
"""


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of at least five consecutive readings in which a sensor reports exactly the same value."""
    return series.find_stuck_runs(Tables(spark, folder).readings())


STUCK_SENSOR_RUNS_SQL = f"""
WITH {READINGS},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, value)
              - row_number() OVER (PARTITION BY device_id, value ORDER BY ts) AS island
    FROM (SELECT DISTINCT device_id, ts, value FROM readings WHERE {HAS_DEVICE_AND_TS} AND {IS_VALID_VALUE})
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, value, count(*) AS readings
FROM islands GROUP BY device_id, value, island HAVING count(*) >= 5
"""


def negative_value_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive negative readings, which the rollup drops, into fault episodes with recovery times."""
    return series.find_negative_episodes(Tables(spark, folder).readings())


NEGATIVE_VALUE_EPISODES_SQL = f"""
WITH {READINGS},
points AS (SELECT device_id, ts, min(value) AS value FROM readings WHERE {HAS_DEVICE_AND_TS} AND NOT isnan(value) GROUP BY ALL),
islands AS (
    SELECT *, count(*) FILTER (value >= 0) OVER device AS island, lead(ts) OVER device AS next_ts
    FROM points WINDOW device AS (PARTITION BY device_id ORDER BY ts)
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points, min(value) AS min_val,
       last(next_ts ORDER BY ts) AS recovered_ts
FROM islands WHERE value < 0 GROUP BY device_id, island
"""


def reading_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings more than four standard deviations from the mean of the device's previous 20 readings."""
    return series.detect_spikes(Tables(spark, folder).readings())


READING_SPIKES_SQL = f"""
WITH {READINGS},
baselines AS (
    SELECT *, list(value) OVER (
        PARTITION BY device_id ORDER BY ts, value ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    ) AS recent
    FROM (SELECT DISTINCT device_id, ts, value FROM readings WHERE {HAS_DEVICE_AND_TS} AND value BETWEEN 0 AND 1e6)
)
SELECT device_id, ts, value, list_avg(recent) AS baseline_mean, list_stddev_samp(recent) AS baseline_sd,
       (value - baseline_mean) / baseline_sd AS z
FROM baselines WHERE len(recent) = 20 AND list_min(recent) < list_max(recent) AND abs(z) > 4
"""


def approx_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Store one sketch per day and estimate daily, weekly and cumulative active devices from the sketches alone."""
    sketch_table = SketchTable(spark, scratch_path(spark, "sketches"))
    sketch_table.update(Tables(spark, folder).readings())
    return estimates.estimate_active_devices(sketch_table.read())


def approx_daily_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fleet-wide 50th, 90th and 99th percentiles per arrival date."""
    return estimates.estimate_daily_quantiles(Tables(spark, folder).readings())


def approx_heavy_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters: devices that account for at least 1% of a day's readings."""
    return estimates.find_heavy_hitters(Tables(spark, folder).readings())


APPROX_HEAVY_DEVICES_SQL = """
SELECT dt, device_id, count(*) AS est_readings, CAST(sum(count(*)) OVER (PARTITION BY dt) AS BIGINT) AS day_readings
FROM raw_readings WHERE device_id IS NOT NULL GROUP BY dt, device_id
QUALIFY 100 * est_readings >= day_readings
"""


def sample_readings_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of 20 readings per device, each with its sampling weight."""
    return estimates.sample_per_device(Tables(spark, folder).readings())
