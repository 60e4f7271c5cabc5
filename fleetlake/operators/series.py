"""Per-device time series operations: resampling, and pattern detection over consecutive readings.

Duplicate rows are merged before sorting, and all ordered operations go through `Sequences`, so neither a hot
device nor a heavily duplicated reading causes task skew.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    least,
    sequence,
    stddev_samp,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from fleetlake.functions import times
from fleetlake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
)
from fleetlake.functions.values import is_finite, is_number, is_plausible
from fleetlake.operators.grouping import split_hot_keys
from fleetlake.operators.rollup import (
    filter_valid_values,
    filter_with_device_id,
    filter_with_device_and_ts,
)
from fleetlake.operators.sequences import Sequences, values_at_ranks

# An hourly partial aggregate is over twice the size of a reading, so it must replace more than two to shrink the shuffle.
_MIN_REDUCTION_RATIO = 2


def hourly_downsample(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings per device and UTC event hour, including each hour's first and last value.

    Shuffles whichever is smaller: each task's partial aggregates or, when devices report infrequently, the raw
    readings. Hot (device, hour) keys are always aggregated before the shuffle.
    """
    valid_df = filter_with_device_and_ts(filter_valid_values(readings))
    if not valid_df.isStreaming:
        key_split = split_hot_keys(valid_df, "device_id", times.hour_start("ts"))
        if key_split.merge_ratio <= _MIN_REDUCTION_RATIO:
            return _aggregate_hourly(key_split.crowded).unionByName(
                _aggregate_hourly(key_split.ordinary)
            )
    return _aggregate_hourly(valid_df)


def _aggregate_hourly(valid_df: DataFrame) -> DataFrame:
    sort_key = struct("ts", "value")
    aggregates = {
        "readings": count("*"),
        "mean_val": avg("value"),
        "min_val": F.min("value"),
        "max_val": F.max("value"),
        "first_val": F.min(sort_key)["value"],
        "last_val": F.max(sort_key)["value"],
    }
    # Structs force sort-based aggregation. Group by hour first: device IDs often share a prefix, which slows the sort.
    return (
        valid_df.groupBy(times.hour_start("ts").alias("hour_start"), "device_id")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select("device_id", "hour_start", *aggregates)
    )


def sliding_fleet_stats(
    readings: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Compute fleet-wide total and negative counts, and the plausible mean and max, per sliding event-time window."""
    plausible_value = when(is_plausible("value"), col("value"))
    return readings.groupBy(
        F.window("ts", length, slide)["start"].alias("window_start")
    ).agg(
        count("*").alias("readings"),
        count_if(col("value") < 0).alias("negative"),
        avg(plausible_value).alias("mean_val"),
        F.max(plausible_value).alias("max_val"),
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading for each device, breaking ties by the greatest value.

    Readings dated after their arrival day are ignored; otherwise a future timestamp from clock skew would mask
    newer readings.
    """
    latest = F.max(struct("ts", "value"))
    return (
        filter_with_device_and_ts(filter_valid_values(readings))
        .filter(times.utc_day("ts") <= col("dt"))
        .groupBy("device_id")
        .agg(
            latest["ts"].alias("last_ts"),
            latest["value"].alias("last_value"),
            count("*").alias("readings"),
            F.max("dt").alias("last_dt"),
        )
    )


def _steps(readings: DataFrame) -> DataFrame:
    """Average plausible readings into one point per device and timestamp, and add the next point's time and value."""
    plausible_df = (
        filter_with_device_and_ts(readings)
        .filter(is_plausible("value"))
        .withColumn("at", unix_micros("ts"))
    )
    return Sequences(
        plausible_df, ["device_id"], ["at"], merge=[avg("value").alias("value")]
    ).with_neighbours(
        lambda window: {
            "next_at": lead("at").over(window),
            "next_value": lead("value").over(window),
        },
        after=1,
    )


def hourly_interpolation(
    readings: DataFrame, max_gap: int = 6 * MICROS_PER_HOUR
) -> DataFrame:
    """Linearly interpolate each device's value at whole UTC hours, between points at most `max_gap` apart.

    Nothing is extrapolated, and longer gaps are not filled.
    """
    ts_micros = col("at")
    next_micros = col("next_at")
    value = col("value")
    first_hour = floor_div(ts_micros + MICROS_PER_HOUR - 1, MICROS_PER_HOUR)
    last_hour = floor_div(
        when(next_micros - ts_micros <= max_gap, next_micros - 1).otherwise(ts_micros),
        MICROS_PER_HOUR,
    )
    hours = when(first_hour <= last_hour, sequence(first_hour, last_hour))
    hour_micros = col("hour") * MICROS_PER_HOUR
    interpolated_value = value + (col("next_value") - value) * (
        hour_micros - ts_micros
    ) / (next_micros - ts_micros)
    return (
        _steps(readings)
        .withColumn("hour", explode(hours))
        .select(
            "device_id",
            timestamp_micros(hour_micros).alias("hour_ts"),
            when(hour_micros > ts_micros, interpolated_value)
            .otherwise(value)
            .alias("value"),
            (hour_micros > ts_micros).alias("interpolated"),
        )
    )


def time_weighted_daily_mean(
    readings: DataFrame, max_hold: int = 6 * MICROS_PER_HOUR
) -> DataFrame:
    """Compute the time-weighted mean and the duration covered per device and UTC day.

    Each value is carried forward until the device's next point, for at most `max_hold`.
    """
    start_micros = col("at")
    end_micros = col("until")
    day = col("day")
    duration = least(end_micros, (day + 1) * MICROS_PER_DAY) - greatest(
        start_micros, day * MICROS_PER_DAY
    )
    return (
        _steps(readings)
        .withColumn("until", least("next_at", start_micros + max_hold))
        .withColumn(
            "day",
            explode(
                sequence(
                    floor_div(start_micros, MICROS_PER_DAY),
                    floor_div(end_micros - 1, MICROS_PER_DAY),
                )
            ),
        )
        .groupBy("device_id", date_from_unix_date(day.cast("int")).alias("event_day"))
        .agg(
            (F.sum(duration) / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(col("value") * duration) / F.sum(duration)).alias("weighted_mean"),
        )
    )


def daily_percentiles(
    readings: DataFrame, percents: tuple[int, ...] = (5, 50, 95)
) -> DataFrame:
    """Compute exact nearest-rank percentiles (`p05` and so on) of finite valid values per device and arrival day."""
    valid_df = filter_with_device_id(filter_valid_values(readings)).filter(
        is_finite("value")
    )

    def nearest_ranks(size: Column) -> dict[str, Column]:
        return {
            f"p{percent:02d}": floor_div(size * percent + 99, 100)
            for percent in percents
        }

    return values_at_ranks(
        valid_df, ["device_id", "dt"], "value", nearest_ranks
    ).withColumnRenamed("size", "readings")


def find_stuck_runs(readings: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of at least `min_length` consecutive valid readings in which a device reports the same value."""
    sequences = Sequences(
        filter_with_device_and_ts(filter_valid_values(readings)),
        ["device_id"],
        ["ts", "value"],
        merge=[],
    )
    return sequences.runs("value", min_length=min_length).select(
        "device_id",
        col("first").alias("start_ts"),
        col("last").alias("end_ts"),
        "value",
        col("length").alias("readings"),
    )


def find_negative_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive timestamps at which a device reported a negative value, and when it recovered."""
    min_value = F.min("value")
    aggregates = [min_value.alias("min_val"), (min_value < 0).alias("negative")]
    sequences = Sequences(
        filter_with_device_and_ts(readings).filter(is_number("value")),
        ["device_id"],
        ["ts"],
        aggregates,
    )
    episodes = sequences.runs("negative", lowest=["min_val"]).filter("negative")
    return episodes.select(
        "device_id",
        col("first").alias("start_ts"),
        col("last").alias("end_ts"),
        col("length").alias("points"),
        "min_val",
        col("next").alias("recovered_ts"),
    )


def detect_spikes(
    readings: DataFrame, baseline: int = 20, max_z: float = 4.0
) -> DataFrame:
    """Find readings more than `max_z` standard deviations from the mean of the preceding `baseline` readings."""
    sequences = Sequences(
        filter_with_device_and_ts(readings).filter(is_plausible("value")),
        ["device_id"],
        ["ts", "value"],
        merge=[],
    )

    def build_baseline_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-baseline, -1)
        return {
            "seen": count("*").over(frame),
            "baseline_mean": avg("value").over(frame),
            "baseline_sd": stddev_samp("value").over(frame),
        }

    return (
        sequences.with_neighbours(build_baseline_stats, before=baseline)
        .withColumn("z", try_divide(col("value") - col("baseline_mean"), "baseline_sd"))
        .filter((col("seen") == baseline) & (F.abs("z") > max_z))
        .drop("seen", "copies")
    )
