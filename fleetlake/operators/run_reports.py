"""Daily run reports: whether a day can be merged, how many bytes it reads and how many rows it writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    format_string,
    lit,
    lower,
    octet_length,
    when,
)

from fleetlake.functions import times
from fleetlake.functions.values import is_non_negative
from fleetlake.operators.rollup import MEASURE_COLUMNS, measure_aggregates

OK, FAILED = "ok", "failed"

# Labels attached to every run, and the environment used when none is specified.
JOB_TYPE = "etl_daily"
COMPONENT = "etl_cleaner"
DEFAULT_ENV = "dev"


def labels(env: str | None) -> dict[str, str]:
    """Return a run's cost attribution labels."""
    return {
        "job_type": JOB_TYPE,
        "env": DEFAULT_ENV if env is None else env.lower(),
        "component": COMPONENT,
    }


def to_scan_format(readings: DataFrame) -> DataFrame:
    """Convert typed readings to the scan schema. `bytes` is the size of the two columns that the rollup reads."""
    row_bytes = coalesce(octet_length("device_id"), lit(0)) + 8
    return readings.select(
        "dt", "device_id", "value", lit(False).alias("is_bad"), row_bytes.alias("bytes")
    )


def aggregate_scan(scan_df: DataFrame) -> DataFrame:
    """Compute the rollup and the run report metrics per day and device in a single pass over the input."""
    return scan_df.groupBy("dt", "device_id").agg(
        *measure_aggregates(when(is_non_negative("value"), col("value"))),
        count_if("is_bad").alias("bad_lines"),
        F.sum("bytes").alias("bytes"),
    )


def rollup_rows(scan_stats: DataFrame) -> DataFrame:
    """Return the rollup rows to merge, skipping devices with no valid readings."""
    return scan_stats.filter(col("count") > 0).select(
        "device_id", "dt", *MEASURE_COLUMNS
    )


def day_outcomes(scan_stats: DataFrame) -> DataFrame:
    """For each day with input, return either its failure `reason` or its `affected_rows` and `input_bytes`.

    The update is unconditional, so a row counts as affected even if its values don't change.
    """
    bad_lines = F.sum("bad_lines")
    missing_id_count = F.sum(when(col("device_id").isNull(), col("count")))
    reason = when(bad_lines > 0, format_string("bad lines: %d", bad_lines)).when(
        missing_id_count > 0,
        format_string("kept readings without device_id: %d", missing_id_count),
    )
    return scan_stats.groupBy("dt").agg(
        reason.alias("reason"),
        when(reason.isNull(), count_if(col("count") > 0)).alias("affected_rows"),
        when(reason.isNull(), F.sum("bytes")).alias("input_bytes"),
    )


def resolve_launches(launches: DataFrame) -> DataFrame:
    """Parse each launch's settings. A missing date defaults to yesterday in UTC; an invalid date becomes null."""
    raw_date = col("process_date")
    yesterday = date_sub(times.utc_day("started_at"), 1)
    process_date = when(raw_date.isNull() | (raw_date == ""), yesterday).otherwise(
        times.parse_date(raw_date)
    )
    return launches.withColumns(
        {"process_date": process_date, "env": lower(coalesce("env", lit(DEFAULT_ENV)))}
    )


def launch_reports(launches: DataFrame, readings: DataFrame) -> DataFrame:
    """Build a report per launch. Only the requested days are read, once each even if several launches share one."""
    resolved_df = resolve_launches(launches).withColumnRenamed("process_date", "dt")
    days = [
        day
        for (day,) in resolved_df.select(col("dt").cast("string"))
        .dropna()
        .distinct()
        .collect()
    ]
    outcomes_df = day_outcomes(
        aggregate_scan(to_scan_format(readings.filter(col("dt").isin(days))))
    )
    is_ok = col("dt").isNotNull() & col("reason").isNull()
    return resolved_df.join(outcomes_df, "dt", "left").select(
        "run_id",
        col("dt").alias("process_date"),
        "env",
        when(is_ok, OK).otherwise(FAILED).alias("status"),
        when(is_ok, coalesce("affected_rows", lit(0))).alias("affected_rows"),
        lit(JOB_TYPE).alias("job_type"),
        lit(COMPONENT).alias("component"),
        format_string(
            "%s-%s-%d",
            lit(JOB_TYPE),
            times.format_compact_timestamp("started_at"),
            "run_id",
        ).alias("job_id"),
        when(is_ok, coalesce("input_bytes", lit(0))).alias("input_bytes"),
    )
