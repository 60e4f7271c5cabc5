"""Operators on gateway log records, which include the `location` and `status` fields that ingest drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from fleetlake.functions.times import (
    MICROS_PER_DAY,
    micros_to_timestamp,
    parse_iso_micros,
)
from fleetlake.functions.values import is_finite, is_non_negative
from fleetlake.operators.parsing import with_pushdown_barrier
from fleetlake.operators.rollup import filter_valid_values, filter_with_device_and_ts
from fleetlake.operators.sequences import Sequences, asof_join

STORED = "stored"


def with_parsed_timestamp(records_df: DataFrame) -> DataFrame:
    """Parse `ts` into the timestamp column `instant`, which is null if parsing fails."""
    micros_df = records_df.withColumn("instant", parse_iso_micros(col("ts")))
    return with_pushdown_barrier(
        micros_df, "instant", micros_to_timestamp(col("instant"))
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Keep records with a device id and a parseable `ts`, converting `ts` to a timestamp."""
    return filter_with_device_and_ts(
        with_parsed_timestamp(records_df)
        .withColumn("ts", col("instant"))
        .drop("instant")
    )


def with_import_outcome(records_df: DataFrame) -> DataFrame:
    """Add `instant` and `outcome`, which is the record's first validation error, or 'stored' if it has none."""
    outcome = (
        when(col("device_id").isNull(), "bad_device_id")
        .when(col("instant").isNull(), "bad_ts")
        .when(is_finite("value"), STORED)
        .otherwise("bad_value")
    )
    return with_parsed_timestamp(records_df).withColumn("outcome", outcome)


def location_status_totals(records_df: DataFrame) -> DataFrame:
    """Aggregate records, devices and valid values by location and status, with subtotals and a grand total.

    `level` distinguishes a subtotal's null from a null in the data. The log is pre-aggregated per device,
    so only those rows are replicated for the four grouping levels.
    """
    valid_value = when(is_non_negative("value"), col("value"))
    per_device_df = records_df.groupBy("location", "status", "device_id").agg(
        count("*").alias("records"),
        count(valid_value).alias("kept"),
        F.sum(valid_value).alias("kept_sum"),
    )
    aggregates = [
        coalesce(F.sum("records"), lit(0)).alias("records"),
        count_distinct("device_id").alias("devices"),
        coalesce(F.sum("kept"), lit(0)).alias("kept"),
        try_divide(F.sum("kept_sum"), F.sum("kept")).alias("mean_val"),
    ]
    level = (
        when(grouping("status") == 1, "location")
        .when(grouping("location") == 1, "status")
        .otherwise("both")
    )
    grouping_sets = [["location", "status"], ["location"], ["status"]]
    subtotals_df = per_device_df.groupingSets(grouping_sets, "location", "status").agg(
        level.alias("level"), *aggregates
    )
    total_df = per_device_df.agg(lit("total").alias("level"), *aggregates)
    return subtotals_df.unionByName(total_df, allowMissingColumns=True).select(
        "level", "location", "status", "records", "devices", "kept", "mean_val"
    )


def location_history(records_df: DataFrame) -> DataFrame:
    """Build each device's location history as validity intervals (SCD Type 2). Returning to a location starts a new one."""
    located_df = filter_valid_records(
        records_df.filter(col("location").isNotNull())
    ).select("device_id", "ts", "record_id", "location")
    runs_df = Sequences(located_df, ["device_id"], ["ts", "record_id"]).runs("location")
    return runs_df.select(
        "device_id",
        col("run_no").alias("stay_no"),
        "location",
        col("first").alias("valid_from"),
        col("next").alias("valid_to"),
        col("length").alias("records"),
    )


def most_frequent_locations(records_df: DataFrame) -> DataFrame:
    """Return each device's most frequent location, breaking ties by the smallest location."""
    counts_df = (
        records_df.dropna(subset=["device_id", "location"])
        .groupBy("device_id", "location")
        .count()
    )
    return counts_df.groupBy("device_id").agg(
        F.min(struct(-col("count"), "location"))["location"].alias("location")
    )


def last_reading_before_error(
    records_df: DataFrame, readings_df: DataFrame, within_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Match each logged error to the device's latest valid reading in the preceding `within_micros`, if any."""
    ts_micros = unix_micros("ts").alias("at")
    errors_df = filter_valid_records(
        records_df.filter(col("status") == "error")
    ).select("record_id", "device_id", ts_micros)
    candidates_df = filter_with_device_and_ts(filter_valid_values(readings_df)).select(
        "device_id", ts_micros, "value"
    )
    matched_df = asof_join(
        errors_df,
        candidates_df,
        probe_id="record_id",
        key="device_id",
        moment="at",
        payload="value",
        within=within_micros,
    )
    return matched_df.select(
        "record_id",
        "device_id",
        timestamp_micros("at").alias("error_ts"),
        timestamp_micros("match.at").alias("reading_ts"),
        col("match.value").alias("reading_value"),
    )


def find_escalations(
    events_df: DataFrame, within_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Find warnings that are followed by an error from the same device at most `within_micros` later.

    `events_df` is the output of `filter_valid_records`. Each warning is matched to the earliest such error, breaking
    ties by the smallest `record_id`. This is a forward as-of join, implemented as a backward one by applying
    bitwise NOT to timestamps and ids to reverse their order.
    """
    inverted_ts = bitwise_not(unix_micros("ts")).alias("mirrored")
    warnings_df = events_df.filter(col("status") == "warn").select(
        "record_id", "device_id", inverted_ts
    )
    errors_df = events_df.filter(col("status") == "error").select(
        "device_id", inverted_ts, bitwise_not("record_id").alias("mirrored_id")
    )
    matched_df = asof_join(
        warnings_df,
        errors_df,
        probe_id="record_id",
        key="device_id",
        moment="mirrored",
        payload="mirrored_id",
        within=within_micros,
    )
    return matched_df.filter(col("match").isNotNull()).select(
        col("record_id").alias("warn_id"),
        "device_id",
        timestamp_micros(bitwise_not("mirrored")).alias("warn_ts"),
        bitwise_not("match.mirrored_id").alias("error_id"),
        timestamp_micros(bitwise_not("match.mirrored")).alias("error_ts"),
    )
