"""Data quality reports on raw readings, covering issues that make the rollup drop or split data."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    isnan,
    lead,
    struct,
    translate,
    trim,
    when,
)

from fleetlake.functions import times
from fleetlake.functions.values import is_non_negative, is_number
from fleetlake.operators.grouping import split_hot_keys
from fleetlake.operators.lookups import look_up
from fleetlake.operators.rollup import (
    filter_valid_values,
    filter_with_device_id,
    filter_with_device_and_ts,
)


def cleaning_drop_counts(readings_df: DataFrame) -> DataFrame:
    """Count the readings and the entire devices that the cleaning rule drops, per arrival day."""
    value = col("value")
    has_id = col("device_id").isNotNull()
    counts = {
        "readings": F.count("*"),
        "kept": count_if(is_non_negative(value)),
        "negative": count_if(value < 0),
        "null_values": count_if(value.isNull()),
        "nan_values": count_if(isnan(value)),
    }
    per_device_df = readings_df.groupBy("dt", "device_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return per_device_df.groupBy("dt").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.sum(when(has_id, 0).otherwise(col("kept"))).alias("kept_without_id"),
        count_if(has_id).alias("devices"),
        count_if(has_id & (col("kept") == 0)).alias("devices_lost"),
    )


def arrival_lags(readings_df: DataFrame) -> DataFrame:
    """Count readings per arrival day and days of lag since event time. A negative lag means future-dated."""
    lag = datediff("dt", times.utc_day("ts")).alias("lag_days")
    return (
        readings_df.groupBy("dt", lag)
        .agg(
            F.count("*").alias("readings"), count_distinct("device_id").alias("devices")
        )
        .withColumn(
            "share", col("readings") / F.sum("readings").over(Window.partitionBy("dt"))
        )
    )


def find_conflicting_readings(readings_df: DataFrame) -> DataFrame:
    """Find timestamps for which a device reported different values. Exact duplicates alone are not conflicts.

    Nearly every `(device_id, ts)` key has one reading, so readings are shuffled without pre-aggregation and compared
    in sorted order. Only hot keys, such as those caused by a stuck clock, are aggregated across tasks.
    """
    key_split = split_hot_keys(
        filter_with_device_and_ts(readings_df).filter(is_number("value")),
        "device_id",
        "ts",
    )
    hot_stats_df = key_split.crowded.groupBy("device_id", "ts").agg(
        F.count("*").alias("readings"),
        count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_val"),
        F.max("value").alias("max_val"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    return hot_stats_df.unionByName(
        _aggregate_instants_by_sort(key_split.ordinary)
    ).filter(col("distinct_values") > 1)


def _aggregate_instants_by_sort(readings_df: DataFrame) -> DataFrame:
    """Aggregate each `(device_id, ts)` by taking the running aggregates at its largest value.

    This needs one sort instead of four hash tables.
    """
    # Sort on `ts` first because it decides most comparisons, whereas device ids tend to share a prefix.
    value_window = Window.partitionBy("ts", "device_id").orderBy("value")
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_df = readings_df.select(
        "device_id",
        "ts",
        F.count("*").over(running_window).alias("readings"),
        dense_rank().over(running_window).cast("long").alias("distinct_values"),
        F.min("value").over(running_window).alias("min_val"),
        F.max("value").over(running_window).alias("max_val"),
        F.min("dt").over(running_window).alias("first_dt"),
        F.max("dt").over(running_window).alias("last_dt"),
        lead("value").over(value_window).isNull().alias("is_last"),
    )
    return running_df.filter("is_last").drop("is_last")


def find_out_of_range_readings(
    readings_df: DataFrame, ranges_df: DataFrame
) -> DataFrame:
    """Find valid readings outside their device's `low` and `high` bounds in the file-backed `ranges_df`.

    `side` names the violated bound.
    """
    value = col("value")
    side = when(value < col("low"), "low").when(value > col("high"), "high")
    joined_df = look_up(filter_valid_values(readings_df), ranges_df, ["device_id"])
    return joined_df.filter(side.isNotNull()).select(
        *readings_df.columns, "low", "high", side.alias("side")
    )


def find_id_variants(readings_df: DataFrame) -> DataFrame:
    """Find ids that differ only in surrounding spaces or ASCII case, with the most frequent variant as `main_id`."""
    normalized_id = translate(
        trim("device_id"), string.ascii_uppercase, string.ascii_lowercase
    )
    variants_df = (
        filter_with_device_id(readings_df)
        .groupBy("device_id")
        .agg(F.count("*").alias("readings"), count_distinct("dt").alias("days"))
        .withColumn("normal_id", normalized_id)
    )
    collisions_df = (
        variants_df.groupBy("normal_id")
        .agg(
            F.min(struct(-col("readings"), "device_id"))["device_id"].alias("main_id"),
            F.count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    return variants_df.join(collisions_df, "normal_id").select(
        "device_id", "normal_id", "main_id", "readings", "days"
    )
