"""Upsert operators: source rows replace target rows with the same key or are inserted. Rows are never deleted.

Keys are unique on both sides, so these joins can't be skewed.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    raise_error,
    struct,
    when,
)

from fleetlake.operators.lookups import look_up
from fleetlake.operators.rollup import (
    MEASURE_COLUMNS,
    daily_rollup,
    filter_with_device_id,
)
from fleetlake.storage import materialize

SUMMARY_KEY = ("dt", "device_id")
SUMMARY_REQUIRED_COLUMNS = ("device_id", "dt", "count", "processed_at")


def with_processed_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add a constant `processed_at` column, set to `now` if given and to the query start time otherwise."""
    return df.withColumn(
        "processed_at", current_timestamp() if now is None else lit(now)
    )


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail the query if any of `columns` contains a null. Parquet itself doesn't enforce NOT NULL."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"required column {name} is null"))
            for name in columns
        }
    )


def get_updates(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str] = SUMMARY_KEY
) -> DataFrame:
    """Return the source rows whose key already exists in the target."""
    return source_df.join(target_df, list(key), "left_semi").select(target_df.columns)


def get_inserts(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str] = SUMMARY_KEY
) -> DataFrame:
    """Return the source rows whose key does not exist in the target."""
    return source_df.join(target_df, list(key), "left_anti").select(target_df.columns)


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str] = SUMMARY_KEY
) -> DataFrame:
    """Return the target with the source merged in. Entire rows are replaced, so a source null overwrites a value."""
    value_cols = [name for name in target_df.columns if name not in key]
    old_df, new_df = (
        df.select(*key, struct(*value_cols).alias(name))
        for df, name in ((target_df, "_old"), (source_df, "_new"))
    )
    merged_df = old_df.join(new_df, list(key), "full").select(
        *key, coalesce("_new", "_old").alias("_row")
    )
    return merged_df.select(*key, "_row.*").select(target_df.columns)


def preview_merge(readings_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Dry-run the merge for all days in `readings_df`, reporting the effect on each summary row of those days."""
    days_df = materialize(readings_df.select("dt").distinct(), "days")
    old_df = look_up(summary_df, days_df, ["dt"], "left_semi").select(
        *SUMMARY_KEY, struct(*MEASURE_COLUMNS).alias("old")
    )
    new_df = daily_rollup(filter_with_device_id(readings_df)).select(
        *SUMMARY_KEY, struct(*MEASURE_COLUMNS).alias("new")
    )
    before, after = col("old"), col("new")
    return old_df.join(new_df, list(SUMMARY_KEY), "full").select(
        *SUMMARY_KEY,
        when(before.isNull(), "insert")
        .when(after.isNull(), "keep")
        .otherwise("update")
        .alias("action"),
        before["count"].alias("old_count"),
        after["count"].alias("new_count"),
        before["avg_val"].alias("old_avg"),
        after["avg_val"].alias("new_avg"),
        (after.isNotNull() & ~after.eqNullSafe(before)).alias("changed"),
    )
