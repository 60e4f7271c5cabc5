"""Exponential smoothing and change point detection for each device's daily averages.

Both methods are recursive, so they process a device's history as a single array. The array has one element per
day, regardless of how many readings the device sent.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    element_at,
    explode,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

from fleetlake.operators.fleet import filter_plausible_days


def _collect_histories(summary: DataFrame) -> DataFrame:
    history = sort_array(collect_list(struct("dt", "avg_val")))
    return (
        filter_plausible_days(summary)
        .groupBy("device_id")
        .agg(history.alias("history"))
    )


def smoothed_levels(
    summary: DataFrame, alpha: float = 0.3, beta: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing per device, returning the `level` and the one-step-ahead forecast `projected`.

    `alpha` and `beta` are the smoothing factors for the level and the trend. Each step is vectorised across all
    devices in a batch, so the cost is linear in their number of days.
    """

    @arrow_udf("array<struct<level: double, projected: double>>")
    def smooth(histories: pa.Array) -> pa.Array:
        lengths = histories.value_lengths().to_numpy()
        offsets = np.r_[0, lengths.cumsum()]
        levels = histories.flatten().to_numpy().copy()
        trends = np.zeros_like(levels)
        for step in range(1, lengths.max(initial=0)):
            idx = offsets[:-1][lengths > step] + step
            levels[idx] = alpha * levels[idx] + (1 - alpha) * (
                levels[idx - 1] + trends[idx - 1]
            )
            trends[idx] = (
                beta * (levels[idx] - levels[idx - 1]) + (1 - beta) * trends[idx - 1]
            )
        states = pa.StructArray.from_arrays(
            [levels, levels + trends], ["level", "projected"]
        )
        return pa.ListArray.from_arrays(offsets, states)

    smoothed = _collect_histories(summary).select(
        "device_id", "history.dt", smooth("history.avg_val").alias("state")
    )
    return smoothed.select("device_id", inline(arrays_zip("dt", "state"))).select(
        "device_id", "dt", "state.*"
    )


def _segment_bounds(averages: Column, min_days: int, min_gain: float) -> Column:
    """Return the start index of each segment in the array, followed by the array's length.

    The helpers are nested so that they are serialised with the UDF and executors only need NumPy to run them.
    """
    # Gains within this tolerance are treated as equal, to allow for floating-point error.
    tolerance = 1e-12

    def find_best_split(values: np.ndarray) -> int | None:
        size = len(values)
        if size < 2 * min_days or values.min() == values.max():
            return None
        deviations = values - values.mean()
        splits = np.arange(min_days, size - min_days + 1)
        gains = (
            np.cumsum(deviations)[splits - 1] ** 2
            * size
            / (splits * (size - splits))
            / (deviations @ deviations)
        )
        max_gain = gains.max()
        return (
            int(splits[np.argmax(gains >= max_gain - tolerance)])
            if max_gain > min_gain + tolerance
            else None
        )

    def find_bounds(values: np.ndarray) -> list[int]:
        bounds, pending_ends = [0], [len(values)]
        while pending_ends:
            split = find_best_split(values[bounds[-1] : pending_ends[-1]])
            if split is None:
                bounds.append(pending_ends.pop())
            else:
                pending_ends.append(bounds[-1] + split)
        return bounds

    @pandas_udf("array<int>")
    def segment_bounds(histories: pd.Series) -> pd.Series:
        return histories.map(find_bounds)

    return segment_bounds(averages)


def level_segments(
    summary: DataFrame, min_days: int = 7, min_gain: float = 0.5
) -> DataFrame:
    """Split each device's history at level shifts using binary segmentation.

    A segment is split at the point that minimises the sum of squared deviations from the segment means, provided
    that both sides have at least `min_days` rows and the sum drops by more than the fraction `min_gain`.
    """
    bounds = col("bounds")
    segment = col("segment")
    segments = transform(
        F.slice(bounds, 2, array_size(bounds)),
        lambda end, i: F.slice("history", bounds[i] + 1, end - bounds[i]),
    )
    num_days = array_size(segment).cast("long")
    return (
        _collect_histories(summary)
        .withColumn(
            "bounds", _segment_bounds(col("history.avg_val"), min_days, min_gain)
        )
        .select("device_id", explode(segments).alias("segment"))
        .select(
            "device_id",
            segment[0]["dt"].alias("first_dt"),
            element_at(segment, -1)["dt"].alias("last_dt"),
            num_days.alias("days"),
            (
                aggregate(segment, lit(0.0), lambda acc, day: acc + day["avg_val"])
                / num_days
            ).alias("mean_val"),
        )
    )
