"""DataFrame helpers for adding result columns without affecting other columns, and for sizing tasks."""

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fleetlake.functions.columns import unique_column_name
from fleetlake.operators.lookups import look_up
from fleetlake.storage import materialize

# Ids with up to this many rows can be handled by a single task without salting.
MAX_ROWS_PER_ID = 256


def with_struct_fields(df: DataFrame, value: Column) -> DataFrame:
    """Add a column for each field of the struct `value`."""
    struct_column = unique_column_name("fields", df)
    return _flatten_struct(df.withColumn(struct_column, value), struct_column)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    join: Callable[..., DataFrame] = look_up,
) -> DataFrame:
    """Left join `lookup_df` where its unique `key` column equals `key`, adding its other columns to `df`."""
    key_name = unique_column_name("key", df)
    value_name = unique_column_name("found", df)
    value = struct(*lookup_df.drop("key").columns)
    packed = lookup_df.select(col("key").alias(key_name), value.alias(value_name))
    return _flatten_struct(
        join(df.withColumn(key_name, key), packed, [key_name], "left").drop(key_name),
        value_name,
    )


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_hot_id_salt(df: DataFrame, id_column: str, salt_column: str) -> DataFrame:
    """Add a unique salt to each row whose id (including null) has over `MAX_ROWS_PER_ID` rows; other rows get null.

    A content hash cannot spread identical rows across tasks unless it includes this salt. The salted rows are
    materialized, so salts are stable across task retries. If there are no hot ids, only the id column is read.
    """
    key = unique_column_name("id_hash", df)
    keyed = df.withColumn(key, xxhash64(id_column))
    hot_ids = materialize(
        keyed.groupBy(key).count().filter(col("count") > MAX_ROWS_PER_ID).select(key),
        "crowded-ids",
    )
    null_salt = lit(None).cast("long")
    if hot_ids.isEmpty():
        return df.withColumn(salt_column, null_salt)
    hot_rows, other_rows = (
        look_up(keyed, hot_ids, [key], how).drop(key)
        for how in ("left_semi", "left_anti")
    )
    salted = materialize(
        hot_rows.withColumn(salt_column, monotonically_increasing_id()), "repeats"
    )
    return other_rows.withColumn(salt_column, null_salt).union(salted)


def uniform(namespace: str, *columns: str | Column) -> Column:
    """Hash the arguments to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(namespace), *columns), 11) / float(2**53)


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks needed for `size_bytes`, at `spark.sql.files.maxPartitionBytes` per task."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting).groups()
    return max(
        1, math.ceil(size_bytes / (int(number) * 1024 ** "bkmgtp".index(unit or "b")))
    )
