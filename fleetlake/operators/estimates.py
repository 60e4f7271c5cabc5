"""Sketches and samples of the raw readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    sequence,
    unix_date,
    xxhash64,
)

from fleetlake.functions.values import is_finite, uniform_hash
from fleetlake.operators.rollup import filter_valid_values, filter_with_device_id

# 2**14 registers: at most 16 KB per day, with a standard error under 1%.
HLL_LG_CONFIG_K = 14


def build_device_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` per arrival day of the devices with a valid reading.

    Device IDs are hashed first because the sketch ignores empty strings.
    """
    sketch = hll_sketch_agg(xxhash64("device_id"), HLL_LG_CONFIG_K)
    return (
        filter_with_device_id(filter_valid_values(readings))
        .groupBy("dt")
        .agg(sketch.alias("sketch"))
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative active devices. The unpartitioned window has one row per day."""
    date_window = Window.orderBy(unix_date("dt"))

    def estimate_since(offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(offset, 0))
        )

    return sketches.select(
        "dt",
        hll_sketch_estimate("sketch").alias("devices_1d"),
        estimate_since(-6).alias("devices_7d"),
        estimate_since(Window.unboundedPreceding).alias("devices_total"),
    )


def estimate_daily_quantiles(readings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the fleet-wide p50, p90 and p99 per arrival day, with a relative rank error of about 1/`accuracy`."""
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    )
    return (
        filter_valid_values(readings)
        .filter(is_finite("value"))
        .groupBy("dt")
        .agg(count("*").alias("readings"), *quantile_cols)
    )


def find_heavy_hitters(readings: DataFrame, k: int = 100) -> DataFrame:
    """Return the devices that sent at least 1/`k` of a day's readings.

    The counts are exact. At most `k` devices can qualify per day, so each task emits only its top `k` for each day.
    """
    counts = (
        filter_with_device_id(readings)
        .groupBy("dt", "device_id")
        .agg(count("*").alias("est_readings"))
    )
    totals = counts.groupBy("dt").agg(F.sum("est_readings").alias("day_readings"))
    rank = row_number().over(
        Window.partitionBy("dt").orderBy(desc("est_readings"), "device_id")
    )
    candidates = (
        counts.withColumn("place", rank).filter(col("place") <= k).drop("place")
    )
    return candidates.join(totals, "dt").filter(
        col("est_readings") * k >= col("day_readings")
    )


def sample_per_device(readings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to `size` rows per device, uniformly without replacement, and add each row's sampling `weight`.

    Each row gets a pseudorandom sort key from a hash of its contents, and the rows with the smallest keys are
    selected, so the sample doesn't depend on the table's file layout. Duplicate rows need distinct keys: the smallest
    `size` keys of n duplicates are generated directly, as cumulative sums of exponential spacings (Rényi's
    representation).
    """
    with_device_id = filter_with_device_id(readings)
    copies = col("copies")
    # The hash skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr
        for name in with_device_id.columns
        for expr in (col(name), col(name).isNull())
    ]

    def exponential_spacing(copy_index: Column) -> Column:
        return -log(uniform_hash(lit(seed), *hash_inputs, copy_index)) / (
            copies - copy_index + 1
        )

    sort_key = aggregate(
        sequence(lit(1), "copy"), lit(0.0), lambda acc, i: acc + exponential_spacing(i)
    )
    sampled = (
        with_device_id.groupBy(*with_device_id.columns)
        .agg(count("*").alias("copies"))
        .withColumn("copy", explode(sequence(lit(1), least(copies, lit(size)))))
        .withColumn("lot", sort_key)
        .withColumn(
            "place", row_number().over(Window.partitionBy("device_id").orderBy("lot"))
        )
        .filter(col("place") <= size)
    )
    weights = with_device_id.groupBy("device_id").agg(
        greatest(count("*") / size, lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "device_id").select(*with_device_id.columns, "weight")
