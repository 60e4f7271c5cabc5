"""One-day-ahead forecasting of each device's daily average."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    get,
    greatest,
    lag,
    lit,
    sort_array,
    sqrt,
    try_divide,
    weekday,
    when,
)

from fleetlake.operators.fleet import filter_plausible_days
from fleetlake.storage import materialize

FEATURES = ("last", "mean_3", "mean_7", "mean_28", "weekday", "bias")


def build_examples(summary: DataFrame) -> DataFrame:
    """Build an example for each row whose device has a row on the previous day, using only earlier rows for features.

    `anchor` is the median of the previous seven averages. The level features are relative to it, so one set of
    weights fits all devices. `weekday` is the device's typical offset from the anchor on that day of the week.
    """
    device_window = Window.partitionBy("device_id").orderBy("dt")
    actual, anchor = col("avg_val"), col("anchor")
    weight = sqrt(greatest("count", lit(1)))

    def trailing_mean(days: int) -> Column:
        frame = device_window.rowsBetween(-days, -1)
        return (
            F.sum(actual * weight).over(frame) / F.sum(weight).over(frame) - anchor
        ).alias(f"mean_{days}")

    weekday_window = (
        Window.partitionBy("device_id", weekday("dt")).orderBy("dt").rowsBetween(-8, -1)
    )
    weekday_offset = F.sum(actual - anchor).over(weekday_window) / (
        count(anchor).over(weekday_window) + 4
    )
    return (
        filter_plausible_days(summary)
        .withColumn(
            "week",
            sort_array(collect_list(actual).over(device_window.rowsBetween(-7, -1))),
        )
        .withColumn("anchor", get("week", (array_size("week") / 2).cast("int")))
        .select(
            "device_id",
            "dt",
            actual.alias("actual"),
            when(
                datediff("dt", lag("dt").over(device_window)) == 1,
                lag(actual).over(device_window),
            ).alias("previous"),
            anchor,
            *(trailing_mean(days) for days in (3, 7, 28)),
            coalesce(weekday_offset, lit(0.0)).alias("weekday"),
        )
        .filter(col("previous").isNotNull())
        .withColumns({"last": col("previous") - anchor, "bias": lit(1.0)})
    )


def predict(weights: dict[str, float]) -> Column:
    """Return the forecast expression for rows produced by `build_examples`."""
    return sum((col(name) * weight for name, weight in weights.items()), col("anchor"))


def fit(training: DataFrame, num_iterations: int = 3) -> dict[str, float]:
    """Fit weights for `FEATURES` to minimise absolute error, using iteratively reweighted least squares (IRLS).

    Ordinary least squares would be dominated by a few outlier days. Each iteration aggregates the normal equations on
    the cluster and collects a single row. With no training rows, the weights are zero and the forecast is the anchor.
    """
    weights = dict.fromkeys(FEATURES, 0.0)
    sum_exprs = [
        f"coalesce(sum(pull * {row} * {column}), 0)"
        for row in FEATURES
        for column in (*FEATURES, "target")
    ]
    for _ in range(num_iterations):
        sample_weight = 1 / (
            F.abs(col("actual") - predict(weights)) + 0.01 * col("anchor") + 0.01
        )
        weighted = training.withColumns(
            {"pull": sample_weight, "target": col("actual") - col("anchor")}
        )
        equations = np.reshape(
            weighted.selectExpr(*sum_exprs).first(), (len(FEATURES), -1)
        )
        solution = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0]
        # Round to six decimal places to mask floating-point differences caused by summation order.
        weights = dict(zip(FEATURES, solution.round(6).tolist(), strict=True))
    return weights


def backtest(summary: DataFrame, first_test_day: date) -> DataFrame:
    """Fit on the days before `first_test_day`, and forecast every example from that day on."""
    examples = materialize(build_examples(summary), "forecast-examples")
    weights = fit(examples.filter(col("dt") < first_test_day))
    test_examples = examples.filter(col("dt") >= first_test_day)
    return test_examples.select(
        "device_id", "dt", "actual", "previous", predict(weights).alias("forecast")
    )


def error_report(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of a backtest and a naive previous-day baseline, and their ratio."""
    return forecasts.agg(
        count("*").alias("forecasts"),
        avg(F.abs(col("actual") - col("forecast"))).alias("forecast_error"),
        avg(F.abs(col("actual") - col("previous"))).alias("baseline_error"),
    ).withColumn("ratio", try_divide("forecast_error", "baseline_error"))
