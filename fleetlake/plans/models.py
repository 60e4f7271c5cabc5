"""Query plans for models fitted to the readings, the daily summary and the gateway log."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.models import (
    anomalies,
    baselines,
    cycles,
    forecast,
    levels,
    profiles,
    status,
)
from fleetlake.plans.replay import FIRST_DAY
from fleetlake.sources.tables import Tables
from fleetlake.storage import create_scratch_folder

log = logging.getLogger(__name__)


def sigma_clipped_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's baseline level and spread, removing outliers by iterative sigma clipping."""
    return baselines.sigma_clipped_baselines(Tables(spark, folder).readings())


def level_shift_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each device's daily time series at sustained level shifts (change points)."""
    return levels.level_segments(Tables(spark, folder).summary())


def smoothed_device_level(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each device's daily averages with Holt's linear trend method."""
    return levels.smoothed_levels(Tables(spark, folder).summary())


SMOOTHED_DEVICE_LEVEL_SQL = """
WITH RECURSIVE steps AS (
    SELECT device_id, dt, avg_val, row_number() OVER (PARTITION BY device_id ORDER BY dt) AS step
    FROM daily_summary WHERE avg_val BETWEEN 0 AND 1e6
),
smoothed AS (
    SELECT device_id, dt, step, avg_val AS level, 0e0 AS trend FROM steps WHERE step = 1
    UNION ALL
    SELECT s.device_id, s.dt, s.step, 0.3 * s.avg_val + 0.7 * (p.level + p.trend) AS new_level,
           0.1 * (new_level - p.level) + 0.9 * p.trend
    FROM smoothed AS p JOIN steps AS s ON s.device_id = p.device_id AND s.step = p.step + 1
)
SELECT device_id, dt, level, level + trend AS projected FROM smoothed
"""


def device_cycle_model(
    spark: SparkSession, folder: str, month: date = FIRST_DAY
) -> DataFrame:
    """Fit a per-device model on one month of readings to separate sensor drift from the daily cycle."""
    return cycles.fit_daily_cycle_models(Tables(spark, folder).readings(), month)


def device_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster devices by the shape of their daily cycle."""
    return profiles.cluster_profiles(Tables(spark, folder).readings())


def status_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the status classifier, and return its predictions on a 20% holdout of the gateway log."""
    model = status.StatusModel(spark, create_scratch_folder(spark, "status-model"))
    predictions = status.held_out_predictions(Tables(spark, folder).records(), model)
    return predictions.drop("device_id", "ts", "value")


def next_day_forecast(
    spark: SparkSession, folder: str, first_test_day: date = FIRST_DAY
) -> DataFrame:
    """Train on the days before `first_test_day`, forecast the rest, and log the error against the baseline."""
    forecasts = forecast.backtest(Tables(spark, folder).summary(), first_test_day)
    log.info("forecast backtest: %s", forecast.error_report(forecasts).first().asDict())
    return forecasts


def device_day_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score device-days for multivariate anomalies in reading volume, level and spread."""
    return anomalies.anomaly_scores(Tables(spark, folder).summary())
