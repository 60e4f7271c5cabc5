"""Per-device baseline mean and standard deviation, computed by iterative outlier removal (sigma clipping)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    explode,
    first,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from fleetlake.functions.values import is_plausible
from fleetlake.operators.lookups import look_up
from fleetlake.operators.rollup import filter_with_device_id
from fleetlake.storage import materialize

MAX_COPIES = 10_000


def sigma_clipped_baselines(
    readings: DataFrame, num_sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Return each device's count, mean and sample standard deviation of plausible values after sigma clipping.

    Each pass permanently removes values more than `num_sigmas` standard deviations from the mean of the remaining
    values. Values exactly at the threshold are kept. The `passes` column counts passes that removed at least one value.

    The readings are scanned once and reduced to value counts per device. Each pass aggregates those counts for the
    devices that have not converged yet, so a device's values are never collected into a single task.
    """
    values = filter_with_device_id(readings).filter(is_plausible("value"))
    value_counts = materialize(_count_values(values), "levels")
    active = materialize(_initial_clip_state(value_counts), "clipping")
    converged = []
    for pass_index in range(max_passes + 1):
        state = materialize(
            _run_clip_pass(look_up(value_counts, active, ["device_id"]), num_sigmas),
            "clipping",
        )
        active = state.filter(col("passes") == pass_index)
        converged.append(state.filter(col("passes") < pass_index))
        if active.isEmpty():
            break
    return reduce(DataFrame.union, converged, active).drop("low", "high")


def _count_values(values: DataFrame) -> DataFrame:
    """Count each device's distinct values as `copies`, splitting counts above `MAX_COPIES` across multiple rows."""
    counts = values.groupBy("device_id", "value").count()
    chunks = counts.withColumn(
        "count", explode(sequence("count", lit(1), lit(-MAX_COPIES)))
    )
    return chunks.select(
        "device_id",
        "value",
        least("count", lit(MAX_COPIES)).cast("int").alias("copies"),
    )


def _initial_clip_state(value_counts: DataFrame) -> DataFrame:
    """Build the initial state. `sd_val` is null, so the first pass only computes statistics and removes nothing."""
    value = col("value")
    total_count = F.sum("copies")
    return value_counts.groupBy("device_id").agg(
        total_count.alias("readings"),
        total_count.alias("kept"),
        lit(0).alias("passes"),
        (F.sum(value * col("copies")) / total_count).alias("mean_val"),
        lit(None).cast("double").alias("sd_val"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )


def _run_clip_pass(counts_with_state: DataFrame, num_sigmas: float) -> DataFrame:
    value = col("value")
    copies = col("copies")
    kept_count = F.sum("copies")
    sd = col("sd_val")
    # Exceeds the floating-point error accumulated in any row order, so rounding never decides a tie at the threshold.
    tolerance = least(1e-13 * col("high"), 1e-6 * sd)
    is_inlier = sd.isNull() | (
        F.abs(value - col("mean_val")) <= num_sigmas * sd + tolerance
    )
    inliers = counts_with_state.filter(
        value.between(col("low"), col("high")) & is_inlier
    )
    # Expand the counts to use Spark's online stddev, which avoids the catastrophic cancellation of a sum of squares.
    exploded = inliers.withColumn("copies", explode(array_repeat(lit(1), copies)))
    return exploded.groupBy("device_id", "readings").agg(
        kept_count.alias("kept"),
        (first("passes") + (kept_count < first("kept")).cast("int")).alias("passes"),
        when(F.min(value) == F.max(value), F.min(value))
        .otherwise(avg(value))
        .alias("mean_val"),
        stddev_samp(value).alias("sd_val"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
