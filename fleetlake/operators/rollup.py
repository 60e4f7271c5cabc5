"""The daily per-device rollup and its variants.

All of them use partial aggregation before the shuffle, so a hot device shuffles only one row per day and task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    transform,
    when,
)

from fleetlake.functions import json_values, times
from fleetlake.functions.values import is_non_negative, rounded_mean
from fleetlake.operators.requests import is_accepted

MEASURE_COLUMNS = ("count", "avg_val", "min_val", "max_val")


def measure_aggregates(value: Column | str = "value") -> list[Column]:
    """The summary's four aggregates over the non-null values. Only the mean is rounded."""
    aggregates = (count(value), rounded_mean(value), F.min(value), F.max(value))
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, MEASURE_COLUMNS, strict=True)
    ]


def filter_valid_values(readings: DataFrame) -> DataFrame:
    """Drop negative, null and NaN values."""
    return readings.filter(is_non_negative("value"))


def filter_with_device_id(readings: DataFrame) -> DataFrame:
    """Drop readings with a null `device_id`."""
    return readings.filter(col("device_id").isNotNull())


def filter_with_device_and_ts(readings: DataFrame) -> DataFrame:
    """Drop readings with a null `device_id` or `ts`."""
    return filter_with_device_id(readings).filter(col("ts").isNotNull())


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum of valid values per device and arrival day.

    Duplicates are counted, `ts` is never read, and a device with no valid values gets no row.
    """
    return (
        filter_valid_values(readings)
        .groupBy("device_id", "dt")
        .agg(*measure_aggregates())
    )


def rollup_by_event_day(readings: DataFrame) -> DataFrame:
    """Compute the rollup by UTC event day, with counts of the readings that arrived after or before that day."""
    dt, event_day = col("dt"), col("event_day")
    return (
        filter_with_device_and_ts(filter_valid_values(readings))
        .withColumn("event_day", times.utc_day("ts"))
        .groupBy("device_id", "event_day")
        .agg(
            *measure_aggregates(),
            count_if(dt > event_day).alias("late_count"),
            count_if(dt < event_day).alias("early_count"),
            F.max(dt).alias("last_dt"),
        )
    )


def deduplicated_rollup(readings: DataFrame) -> DataFrame:
    """Compute the rollup after deduplicating readings, counting each on its earliest arrival day.

    Readings with a null `ts` can't be identified as duplicates, so they are all counted.
    """
    valid_df = filter_with_device_id(filter_valid_values(readings))
    deduped_df = (
        filter_with_device_and_ts(valid_df)
        .groupBy("device_id", "ts", "value")
        .agg(F.min("dt").alias("dt"))
    )
    null_ts_df = valid_df.filter(col("ts").isNull()).select(deduped_df.columns)
    return daily_rollup(deduped_df.unionByName(null_ts_df))


def error_status_impact(validated_df: DataFrame) -> DataFrame:
    """Compute each device's daily mean with and without the readings flagged `"status": "error"`.

    The flag isn't stored in the lake, so this takes validated requests as input.
    """
    error_flags = transform(
        "all_fields",
        lambda fields: json_values.as_string(fields["status"]).eqNullSafe("error"),
    )
    readings = (
        validated_df.filter(is_accepted())
        .select("dt", inline(arrays_zip("readings", error_flags.alias("is_error"))))
        .select("dt", "readings.device_id", "readings.value", "is_error")
    )
    return (
        filter_valid_values(readings)
        .groupBy("device_id", "dt")
        .agg(
            count("*").alias("count"),
            rounded_mean("value").alias("avg_val"),
            count_if("is_error").alias("error_count"),
            rounded_mean(when(~col("is_error"), col("value"))).alias(
                "avg_without_errors"
            ),
        )
    )
