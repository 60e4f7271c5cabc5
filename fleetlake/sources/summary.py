"""The summary table, with one row per arrival date and device."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, input_file_name

from fleetlake import schemas
from fleetlake.operators.merge import SUMMARY_REQUIRED_COLUMNS
from fleetlake.sources.partitioned import KeyedTable


@dataclass(frozen=True)
class SummaryTable(KeyedTable):
    """A Parquet table partitioned by `dt` and clustered by `device_id`."""

    schema: str = schemas.SUMMARY
    partition: str = "dt"
    key: tuple[str, ...] = ("device_id",)
    required: tuple[str, ...] = SUMMARY_REQUIRED_COLUMNS

    def lookup(
        self, device_ids: Iterable[str], days: Iterable[date] | None = None
    ) -> DataFrame:
        """Return the history of a small set of devices. Predicate pushdown skips other devices' Parquet pages."""
        return self.read(days).filter(col("device_id").isin(list(device_ids)))

    def clustering(self) -> DataFrame:
        """Return each day's device count, ID range and number of files whose range overlaps a preceding file's.

        Without overlaps, a lookup finds a device's row in a single file. Only external writers can cause overlaps.
        """
        by_file = (
            self.read().withColumn("file", input_file_name()).groupBy("dt", "file")
        )
        file_stats_df = by_file.agg(
            count("*").alias("rows"),
            F.min("device_id").alias("low"),
            F.max("device_id").alias("high"),
        )
        preceding_window = (
            Window.partitionBy("dt")
            .orderBy("low", "high")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            file_stats_df.withColumn(
                "overlaps", col("low") <= F.max("high").over(preceding_window)
            )
            .groupBy("dt")
            .agg(
                F.sum("rows").alias("devices"),
                F.min("low").alias("first_device_id"),
                F.max("high").alias("last_device_id"),
                count_if("overlaps").alias("overlapping_files"),
            )
        )
