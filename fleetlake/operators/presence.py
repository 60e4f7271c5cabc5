"""Sessionization of device activity into time spans, and alerts for the gaps between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetlake.functions import times


def blocks(
    events_df: DataFrame, group_cols: Sequence[str], ts_col: str, max_gap_micros: int
) -> DataFrame:
    """Pre-aggregate events into one span `(start_ts, end_ts, events)` per group and time bucket of `max_gap_micros`.

    A longer gap can't fit inside one bucket, so no gaps are missed, and a high-volume device is reduced to a few
    rows per day before the shuffle.
    """
    return (
        events_df.groupBy(
            *group_cols, times.period_index(ts_col, max_gap_micros).alias("period")
        )
        .agg(
            F.min(ts_col).alias("start_ts"),
            F.max(ts_col).alias("end_ts"),
            count("*").alias("events"),
        )
        .drop("period")
    )


def merge_spans(
    spans_df: DataFrame,
    group_cols: Sequence[str],
    max_gap_micros: int,
    *aggregates: Column
) -> DataFrame:
    """Merge each group's spans that overlap or are at most `max_gap_micros` apart, applying `aggregates` to them."""
    window = Window.partitionBy(*group_cols).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(
        times.micros_between(prev_max_end, "start_ts") > max_gap_micros, lit(True)
    )
    return (
        spans_df.withColumn("opening", when(is_new_span, col("start_ts")))
        .withColumn("opening", F.max("opening").over(window))
        .groupBy(*group_cols, "opening")
        .agg(F.max("end_ts").alias("end_ts"), *aggregates)
        .withColumnRenamed("opening", "start_ts")
    )


def with_silence_alerts(
    spans_df: DataFrame, max_gap_micros: int, now: Column
) -> DataFrame:
    """Add alert timestamps for the inactivity gap after each of a device's merged spans, as of `now`.

    `raised_at` is null until the gap exceeds `max_gap_micros`. `cleared_at` is null until the device reports again.
    """
    next_start = lead("start_ts").over(
        Window.partitionBy("device_id").orderBy("start_ts")
    )
    deadline = timestamp_micros(unix_micros("end_ts") + max_gap_micros)
    return spans_df.withColumns(
        {"raised_at": when(now > deadline, deadline), "cleared_at": next_start}
    )
