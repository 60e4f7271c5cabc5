"""Skew-aware grouping for high-cardinality keys.

Spark partially aggregates each group before the shuffle. When most groups have a single row, that saves nothing: a
task buffers its whole input split and then shuffles rows that are wider than those it read. It is cheaper to
repartition such rows without aggregating them. Only hot keys, whose groups are too large for one task, still need
partial aggregation. The estimates in this module affect only how the work is partitioned, never the result.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    desc,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetlake.functions.values import uniform_hash
from fleetlake.settings import SLICE_ROWS, TASK_ROWS

# Only this many of the largest groups are treated as hot keys, so the list stays bounded as the data grows.
MAX_CROWDS = 10_000

# Expected number of rows sampled from the smallest hot key, enough to estimate its size to within about 10%.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into regular and hot-key rows, with each group entirely on one side.

    `ordinary` is repartitioned by key to at most about `TASK_ROWS` rows per task, so grouping needs no further shuffle.
    `crowded` holds the hot keys (about `SLICE_ROWS` rows or more), unshuffled. If there are none, it scans nothing.
    `merge_ratio` is the estimated factor by which partial aggregation would reduce the row count of `ordinary`.
    """

    ordinary: DataFrame
    crowded: DataFrame
    merge_ratio: float


def split_hot_keys(df: DataFrame, *key_cols: Column | str) -> SkewSplit:
    """Separate the rows with hot keys and repartition the rest by key. Estimating the group sizes takes one scan."""
    spark = df.sparkSession
    key_hash = xxhash64(*key_cols)
    hot_keys = {
        row.group: row
        for row in _estimate_hot_key_sizes(df.select(key_hash.alias("group")))
    }
    total = hot_keys.pop(None, Row(size=0, parts=0))
    num_regular_rows = total.size - sum(hot_key.size for hot_key in hot_keys.values())
    # Partition by row count: Spark sizes tasks by compressed bytes, and readings take many times that space once sorted.
    num_partitions = max(
        math.ceil(num_regular_rows / TASK_ROWS.get(spark)),
        spark.sparkContext.defaultParallelism,
    )
    is_hot = key_hash.isin(list(hot_keys))
    return SkewSplit(
        df.filter(~is_hot).repartition(num_partitions, *key_cols),
        df.filter(is_hot),
        num_regular_rows / max(total.parts, 1),
    )


def _estimate_hot_key_sizes(key_hashes: DataFrame) -> list[Row]:
    """Estimate `size` and `parts` for each hot key, plus a grand total row whose `group` is null.

    `parts` counts distinct (group, input partition) pairs. They are sampled by hash to avoid a bias towards large ones.
    """
    hot_key_threshold = SLICE_ROWS.get(key_hashes.sparkSession)
    sample_rate = min(_SAMPLES_PER_HOT_KEY / hot_key_threshold, 1.0)
    is_row_sampled = col("row_lot") < sample_rate
    is_part_sampled = col("part_lot") < sample_rate
    return (
        key_hashes.withColumns(
            {
                "row_lot": rand(seed=0),
                "part_lot": uniform_hash("group", spark_partition_id()),
            }
        )
        .filter(is_row_sampled | is_part_sampled)
        .rollup("group")
        .agg(
            (count_if(is_row_sampled) / sample_rate).alias("size"),
            (
                approx_count_distinct(when(is_part_sampled, col("part_lot")))
                / sample_rate
            ).alias("parts"),
        )
        .filter(col("group").isNull() | (col("size") >= hot_key_threshold))
        .orderBy(desc("size"))
        .limit(MAX_CROWDS + 1)
        .collect()
    )
