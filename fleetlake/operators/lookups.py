"""Lookup joins for heavily skewed data, where a third of the rows may share one join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fleetlake import settings, storage
from fleetlake.functions.columns import hashable_columns, unique_column_name

# Limits on the number of salted keys, which bounds the size of their broadcast, and on the tasks per key.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 10_000


def look_up(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a file-backed `table` with few rows per key. Supports inner, left, left semi and left anti joins.

    The table is broadcast if its files are small. Otherwise both sides are shuffled, and hot keys are salted
    to spread their rows across several tasks.
    """
    if storage.is_smaller_than(
        table, settings.MAX_BROADCAST_BYTES.get(table.sparkSession)
    ):
        return rows.join(broadcast(table), list(key), how)
    return salted_join(rows, table, list(key), how)


def salted_join(
    rows: DataFrame, table: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join like `look_up`, salting hot keys, but never hint a broadcast of `table`. Use when it grows with `rows`."""
    hash_col, num_salts_col, salt_col = (
        unique_column_name(base_name, rows, table)
        for base_name in ("hash", "salts", "salt")
    )
    # Count keys by their hash, which has a fixed size and also covers null keys.
    key_hash, count = xxhash64(*key), col("count")
    rows_per_task = max(settings.SLICE_ROWS.get(table.sparkSession), 1)
    hot_counts_df = (
        rows.groupBy(key_hash.alias(hash_col))
        .count()
        .filter(count > rows_per_task)
        .orderBy(count.desc())
    )
    # Use twice the minimum number of salts, since some of them hash to the same partition.
    salts_needed = least(ceil(2 * count / rows_per_task), lit(MAX_SALTS))
    hot_keys_df = broadcast(
        storage.materialize_small(
            hot_counts_df.limit(MAX_HOT_KEYS).select(
                hash_col, salts_needed.alias(num_salts_col)
            )
        )
    )
    num_salts = coalesce(num_salts_col, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn(hash_col, key_hash).join(
            hot_keys_df, hash_col, "left"
        )
        return joined_df.withColumn(salt_col, salt).drop(hash_col, num_salts_col)

    # Adding the partition id spreads duplicate rows across salts, round-robin by partition. Unlike a random salt,
    # this one is deterministic when a task is retried.
    salted_df = add_salt(
        rows,
        pmod(
            F.hash(*hashable_columns(rows)).cast("long") + spark_partition_id(),
            num_salts,
        ),
    )
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*key, salt_col], how).drop(salt_col)
