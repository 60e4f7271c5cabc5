"""Per-device harmonic regression that separates sensor drift from the daily cycle."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement
from math import tau

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    hypot,
    lit,
    sin,
    sqrt,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from fleetlake.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from fleetlake.functions.values import is_plausible
from fleetlake.operators.rollup import filter_with_device_and_ts

_TERMS = ("day", "cos", "sin")
_VARIABLES = (*_TERMS, "value")


def _covariance_name(first: str, second: str) -> str:
    return "_".join(("cov", *sorted((first, second))))


def _covariance(first: str, second: str) -> Column:
    return col(_covariance_name(first, second))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 matrix of covariances between `_TERMS` and `columns`."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(term, column) for column in columns] for term in _TERMS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _count_distinct_small_ints(column: Column) -> Column:
    """Count distinct integers in [0, 32), using a bitmask aggregate to avoid the shuffle of `count_distinct`."""
    return bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("long"), column.cast("int")))
    )


def _compute_moments(readings: DataFrame, month: date) -> DataFrame:
    """Compute each device's means and covariances of `_VARIABLES` for the month, plus reading, hour and day counts."""
    first_day = lit(month.replace(day=1))
    start, end = (
        unix_date(day).cast("long") * MICROS_PER_DAY
        for day in (first_day, add_months(first_day, 1))
    )
    in_month = (col("ts") >= timestamp_micros(start)) & (
        col("ts") < timestamp_micros(end)
    )
    elapsed = unix_micros("ts") - start
    angle = elapsed % MICROS_PER_DAY / MICROS_PER_DAY * tau
    pairs = combinations_with_replacement(_VARIABLES, 2)
    return (
        filter_with_device_and_ts(readings)
        .filter(is_plausible("value") & in_month)
        .withColumns(
            {"day": elapsed / MICROS_PER_DAY, "cos": cos(angle), "sin": sin(angle)}
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            _count_distinct_small_ints(
                elapsed % MICROS_PER_DAY / MICROS_PER_HOUR
            ).alias("hours"),
            _count_distinct_small_ints(col("day")).alias("days"),
            *(avg(name).alias(f"mean_{name}") for name in _VARIABLES),
            *(covar_pop(*pair).alias(_covariance_name(*pair)) for pair in pairs),
        )
    )


def fit_daily_cycle_models(
    readings: DataFrame,
    month: date,
    min_readings: int = 20,
    min_hours: int = 6,
    min_days: int = 3,
) -> DataFrame:
    """Fit a linear drift plus a 24-hour sinusoid per device over one calendar month, using least squares.

    `intercept` is the level at the start of the month (midnight UTC). A device needs at least `min_readings` plausible
    readings, covering `min_hours` distinct hours of the day and `min_days` distinct days. The fit uses only means and
    covariances, which are partially aggregated before the shuffle, and is solved with Cramer's rule.
    """
    variance = {name: _covariance(name, name) for name in _VARIABLES}
    determinant = _determinant(_TERMS)
    has_coverage = (
        (col("readings") >= min_readings)
        & (col("hours") >= min_hours)
        & (col("days") >= min_days)
    )
    is_nonsingular = (
        determinant > 1e-12 * variance["day"] * variance["cos"] * variance["sin"]
    )

    def solve_coefficient(term: str) -> Column:
        return (
            _determinant(["value" if other == term else other for other in _TERMS])
            / determinant
        )

    explained_variance = sum(col(term) * _covariance(term, "value") for term in _TERMS)
    return (
        _compute_moments(readings, month)
        .filter(has_coverage & (variance["value"] > 0) & is_nonsingular)
        .withColumns({term: solve_coefficient(term) for term in _TERMS})
        .select(
            "device_id",
            "readings",
            (
                col("mean_value")
                - sum(col(term) * col(f"mean_{term}") for term in _TERMS)
            ).alias("intercept"),
            col("day").alias("drift_per_day"),
            hypot("cos", "sin").alias("amplitude"),
            sqrt(greatest(variance["value"] - explained_variance, lit(0.0))).alias(
                "rmse"
            ),
        )
    )
