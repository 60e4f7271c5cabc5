"""Reports built on the summary table.

The summary has one row per device and day, so a window partitioned by device is bounded by the number of days,
regardless of how many readings the device sent. A single day or location can contain most of the fleet, so those
keys are only aggregated over. Unpartitioned windows run over one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    desc,
    inline,
    lag,
    lead,
    lit,
    row_number,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from fleetlake.functions.values import is_number, is_plausible
from fleetlake.operators.lookups import look_up
from fleetlake.storage import materialize


def _device_history_window() -> WindowSpec:
    return Window.partitionBy("device_id").orderBy("dt")


def filter_plausible_days(summary: DataFrame) -> DataFrame:
    """Keep the rows whose average is non-null and does not indicate a sensor fault."""
    return summary.filter(is_plausible("avg_val"))


def get_busiest_devices(summary: DataFrame, top_n: int = 10) -> list[str]:
    """Return the IDs of the `top_n` devices with the most readings, breaking ties by ascending ID."""
    totals = summary.groupBy("device_id").agg(F.sum("count").alias("readings"))
    return [
        row.device_id
        for row in totals.orderBy(desc("readings"), "device_id").take(top_n)
    ]


def compute_historical_ranges(
    summary: DataFrame, before: date, min_days: int = 7
) -> DataFrame:
    """Return each device's `low` and `high` before a date, requiring `min_days` rows with a plausible min and max."""
    return (
        summary.filter(
            (col("dt") < before) & is_plausible("min_val") & is_plausible("max_val")
        )
        .groupBy("device_id")
        .agg(
            F.min("min_val").alias("low"),
            F.max("max_val").alias("high"),
            count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def period_rollup(summary: DataFrame) -> DataFrame:
    """Compute weekly and monthly aggregates per device. The mean is weighted by daily reading count."""
    grains = ("week", "month")
    periods = [
        struct(lit(grain).alias("grain"), trunc("dt", grain).alias("period_start"))
        for grain in grains
    ]
    weight = when(is_number("avg_val") & (col("count") > 0), col("count"))
    return (
        summary.select("*", inline(array(periods)))
        .groupBy("grain", "period_start", "device_id")
        .agg(
            count("*").alias("days"),
            F.sum("count").alias("readings"),
            (F.sum(col("avg_val") * weight) / F.sum(weight)).alias("mean_val"),
            F.min(when(is_number("min_val"), col("min_val"))).alias("min_val"),
            F.max(when(is_number("max_val"), col("max_val"))).alias("max_val"),
        )
    )


def daily_overview(summary: DataFrame) -> DataFrame:
    """Count each day's new, continuing, returned and dropped devices relative to the previous day with data.

    Devices are first aggregated into cohorts by last-seen date, which leaves only a few rows per day to compare
    with the previous date.
    """
    cohorts = (
        summary.withColumn("last_seen", lag("dt").over(_device_history_window()))
        .groupBy("dt", "last_seen")
        .agg(count("*").alias("devices"), F.sum("count").alias("readings"))
    )
    daily_totals = cohorts.groupBy("dt").agg(
        F.sum("devices").alias("devices"),
        F.sum("readings").alias("readings"),
        F.sum(when(col("last_seen").isNull(), col("devices")).otherwise(0)).alias(
            "new_devices"
        ),
        F.max(struct("last_seen", "devices")).alias("latest"),
    )
    date_window = Window.orderBy("dt")
    continuing = when(
        col("latest.last_seen") == lag("dt").over(date_window), col("latest.devices")
    ).otherwise(0)
    return daily_totals.select(
        "dt",
        "devices",
        "readings",
        "new_devices",
        continuing.alias("continuing"),
        (col("devices") - col("new_devices") - continuing).alias("returned"),
        (lag("devices", 1, 0).over(date_window) - continuing).alias("dropped"),
    )


def top_devices(summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` devices by average, with their fleet-wide rank on the previous day.

    Avoids a full sort of each day: every task keeps only its local top `top_n` rows, and the previous rank is
    computed by counting the rows ranked at or above the device.
    """
    averages = summary.filter(is_number("avg_val")).select(
        "dt", "device_id", "avg_val", "count"
    )
    rank = row_number().over(
        Window.partitionBy("dt").orderBy(desc("avg_val"), "device_id")
    )
    top_ranked = materialize(
        averages.withColumn("place", rank).filter(col("place") <= top_n), "leaders"
    )

    previous_day_keys = top_ranked.select(date_sub("dt", 1).alias("dt"), "device_id")
    thresholds = averages.join(
        previous_day_keys, ["dt", "device_id"], "left_semi"
    ).select("dt", col("device_id").alias("leader"), col("avg_val").alias("mark"))
    average = col("avg_val")
    threshold = col("mark")
    ranks_at_or_above = (average > threshold) | (
        (average == threshold) & (col("device_id") <= col("leader"))
    )
    previous_ranks = (
        look_up(averages, materialize(thresholds, "marks"), ["dt"])
        .filter(ranks_at_or_above)
        .groupBy(date_add("dt", 1).alias("dt"), col("leader").alias("device_id"))
        .agg(count("*").alias("previous_place"))
    )
    return top_ranked.join(previous_ranks, ["dt", "device_id"], "left").select(
        "dt",
        col("place").cast("long"),
        "device_id",
        "avg_val",
        "count",
        "previous_place",
    )


def moving_average(summary: DataFrame) -> DataFrame:
    """Compute each device's count-weighted mean over seven calendar days and its average's day-over-day change."""
    device_window = Window.partitionBy("device_id").orderBy("day")
    window_7d = device_window.rangeBetween(-6, 0)
    average = col("avg_val")
    is_consecutive = lag("day").over(device_window) == col("day") - 1
    return (
        filter_plausible_days(summary)
        .filter(col("count") > 0)
        .withColumn("day", unix_date("dt"))
        .select(
            "device_id",
            "dt",
            "avg_val",
            count("*").over(window_7d).alias("days_7d"),
            (
                F.sum(average * col("count")).over(window_7d)
                / F.sum("count").over(window_7d)
            ).alias("mean_7d"),
            when(is_consecutive, average - lag(average).over(device_window)).alias(
                "day_change"
            ),
        )
    )


def find_outages(summary: DataFrame, min_days: int = 2) -> DataFrame:
    """Find gaps of at least `min_days` days in which a previously seen device has no rows.

    Days with no rows for any device indicate a pipeline gap rather than a device outage, and are not counted.
    """
    date_window = Window.orderBy("dt")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = materialize(
        summary.select("dt")
        .distinct()
        .withColumns(
            {
                "days_left": count("*").over(full_window)
                - row_number().over(date_window),
                "day_before": lag("dt").over(date_window),
                "day_after": lead("dt").over(date_window),
                "end": F.max("dt").over(full_window),
            }
        ),
        "calendar",
    )
    next_seen = col("back")
    gaps = summary.select(
        "device_id", "dt", lead("dt").over(_device_history_window()).alias("back")
    ).filter(next_seen.isNull() | (datediff(next_seen, "dt") > min_days))
    return_dates = calendar.select(
        col("dt").alias("back"), col("days_left").alias("left_on_return"), "day_before"
    )
    return (
        look_up(
            look_up(gaps, calendar.drop("day_before"), ["dt"]),
            return_dates,
            ["back"],
            "left",
        )
        .select(
            "device_id",
            col("day_after").alias("first_dt"),
            coalesce("day_before", "end").alias("last_dt"),
            (col("days_left") - coalesce(col("left_on_return") + 1, lit(0))).alias(
                "missed_days"
            ),
            next_seen.isNull().alias("ongoing"),
        )
        .filter(col("missed_days") >= min_days)
    )


def compute_neighbour_correlation(
    summary: DataFrame, locations: DataFrame, min_days: int = 14
) -> DataFrame:
    """Correlate each device's daily average with the mean of the other devices at its location.

    A low `correlation` indicates a sensor that disagrees with its neighbours; `bias` is its mean difference from
    them. The leave-one-out mean is derived by subtracting the device from the location's total, so the cost is
    linear in the number of devices per location, whereas a pairwise comparison would be quadratic.
    """
    decimal_avg = col("avg_val").cast("decimal(18,9)")
    averages = filter_plausible_days(summary).select("device_id", "dt", "avg_val")
    with_location = materialize(averages.join(locations, "device_id"), "placed")
    totals = with_location.groupBy("location", "dt").agg(
        F.sum(decimal_avg).alias("total"), count("*").alias("present")
    )
    multi_device_totals = materialize(
        totals.filter(col("present") > 1), "location-days"
    )
    device_avg = col("avg_val")
    neighbour_avg = col("others")

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    stddev_product = stddev_pop(device_avg) * stddev_pop(neighbour_avg)
    return (
        look_up(with_location, multi_device_totals, ["location", "dt"])
        .withColumn(
            "others",
            ((col("total") - decimal_avg) / (col("present") - 1)).cast("double"),
        )
        .groupBy("location", "device_id")
        .agg(
            count("*").alias("days"),
            when(
                has_variance(device_avg) & has_variance(neighbour_avg),
                try_divide(covar_pop(device_avg, neighbour_avg), stddev_product),
            ).alias("correlation"),
            avg(device_avg - neighbour_avg).alias("bias"),
        )
        .filter((col("days") >= min_days) & col("correlation").isNotNull())
    )
