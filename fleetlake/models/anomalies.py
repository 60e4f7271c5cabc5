"""Multivariate anomaly detection on each device's daily volume, level and spread, using Mahalanobis distance."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, covar_samp, log

from fleetlake.functions.values import is_plausible
from fleetlake.operators.fleet import filter_plausible_days
from fleetlake.storage import empty_frame, materialize

FEATURES = ("volume", "level", "spread")

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
SCORE_THRESHOLD = 16.27


def compute_feature_deviations(summary_df: DataFrame, min_days: int = 14) -> DataFrame:
    """Return each row's log count, average and range, mean-centred per device.

    Devices with fewer than `min_days` valid rows are excluded.
    """
    device_window = Window.partitionBy("device_id")
    features = (log("count"), col("avg_val"), col("max_val") - col("min_val"))
    centred_features = [
        feature - avg(feature).over(device_window) for feature in features
    ]
    return (
        filter_plausible_days(summary_df)
        .filter((col("count") > 0) & is_plausible("min_val") & is_plausible("max_val"))
        .select(
            "device_id",
            "dt",
            count("*").over(device_window).alias("days"),
            *(
                feature.alias(name)
                for name, feature in zip(FEATURES, centred_features, strict=True)
            ),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def _is_singular(covariance: np.ndarray) -> bool:
    """Check whether any feature is constant or linearly dependent on the others, within numerical tolerance."""
    std_devs = np.sqrt(np.diag(covariance))
    if not np.all(std_devs > 1e-9):
        return True
    return np.linalg.eigvalsh(covariance / np.outer(std_devs, std_devs))[0] < 1e-12


def anomaly_scores(
    summary_df: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return the device-days whose squared Mahalanobis distance exceeds `threshold`.

    Distances use a single fleet-wide covariance matrix. If it is singular, they are undefined and the result is empty.
    """
    deviations_df = materialize(compute_feature_deviations(summary_df), "departures")
    covariance_entries = deviations_df.agg(
        *(covar_samp(a, b) for a in FEATURES for b in FEATURES)
    ).first()
    covariance = np.array(covariance_entries, dtype=float).reshape(len(FEATURES), -1)
    if _is_singular(covariance):
        return empty_frame(
            summary_df.sparkSession, "device_id string, dt date, score double"
        )
    inverse_cov = np.linalg.inv(covariance).tolist()
    score = sum(
        inverse_cov[i][j] * col(a) * col(b)
        for i, a in enumerate(FEATURES)
        for j, b in enumerate(FEATURES)
    )
    return deviations_df.select("device_id", "dt", score.alias("score")).filter(
        col("score") > threshold
    )
