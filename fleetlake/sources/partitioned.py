"""Hive-partitioned storage: partition-pruned reads and keyed Parquet tables with upsert support."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, unix_micros
from pyspark.sql.types import StructType

from fleetlake import storage
from fleetlake.functions import times
from fleetlake.operators import merge
from fleetlake.settings import SPARE_FILES
from fleetlake.sources.publishing import Publisher

# The commit log that a streaming file sink keeps in its output directory.
STREAM_LOG = "_spark_metadata"

DEVICE_BUCKETS = 8
DAY_SLOTS = 512
SMALL_FILE_BYTES = 4 * 2**20


def device_bucket() -> Column:
    """Return the hash bucket that partitions tables keyed only by device. A bucket can span any number of files."""
    return pmod(F.hash("device_id"), DEVICE_BUCKETS)


def day_slot(timestamp_col: str) -> Column:
    """Return the partition value for tables organised by event time: the UTC day index modulo `DAY_SLOTS`.

    Nearby days get separate partitions, while the modulo bounds the partition count if a device clock is faulty.
    """
    return pmod(
        times.period_index(timestamp_col, times.MICROS_PER_DAY), DAY_SLOTS
    ).cast("int")


def in_partitions(column: str, values: Iterable) -> Column:
    """Return a predicate matching `column` against `values`, given as typed values or partition path strings."""
    return col(column).isin([str(value) for value in values])


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, values: Iterable | None
) -> DataFrame:
    """Read the partitions of a Parquet table where `column` is in `values`, or all partitions if `values` is None.

    Only the requested directories are listed, because a filter alone would first list every file in the table.
    Missing partitions are ignored.
    """
    struct_type = StructType.fromDDL(schema)
    partition_dirs = {
        name
        for name in storage.list_child_names(spark, path)
        if name.startswith(f"{column}=")
    }
    if values is not None:
        partition_dirs &= {f"{column}={value}" for value in values}
    if not partition_dirs:
        return storage.empty_frame(spark, schema)
    paths = (
        [path]
        if values is None
        else [f"{path}/{name}" for name in sorted(partition_dirs)]
    )
    return (
        spark.read.schema(struct_type)
        .option("basePath", path)
        .parquet(*paths)
        .select(struct_type.names)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned Parquet table that is unique on, and sorted by, the partition column and `key`.

    A write overwrites whole partitions on job commit and leaves other partitions untouched. A write that fails
    validation leaves the table unchanged. Parquet has no transactions, so concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions, or the whole table. Return an empty DataFrame if the table doesn't exist."""
        return read_partitions(
            self.spark, self.path, self.schema, self.partition, partitions
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`, formatted as in the partition directory names."""
        partitions_df = df.select(self.partition).distinct()
        return [
            value
            for (value,) in partitions_df.select(
                col(self.partition).cast("string")
            ).collect()
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be derived from this table."""
        self._finish_interrupted_rewrite()
        self._overwrite(self._checked(df))

    def rewrite(
        self, partitions: Iterable | None, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite partitions with the result of `transform` on their rows. Those with no output are unchanged.

        Spark commits a partition by deleting the old directory and moving the new one in, so a crash in between
        would lose data. The new rows are therefore written to a journal first, which the next write replays if
        this one is interrupted.
        """
        self._finish_interrupted_rewrite()
        entry = storage.WorkFolder(self.spark, self._journal, "rewrite")
        try:
            self._checked(transform(self.read(partitions))).write.parquet(
                f"{entry.path}/rows"
            )
        except Exception:
            entry.remove()
            raise
        storage.make_folder(self.spark, f"{entry.path}/ready")
        self._apply(entry.path)
        entry.remove()

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`: replace existing rows with matching keys and insert the rest."""
        with storage.cached(df):
            self.upsert_within(df, self.partitions_of(df))

    def upsert_within(self, df: DataFrame, partitions: list) -> None:
        """Upsert rows that are known to belong to the given partitions.

        If all partitions are new, as in a typical nightly run, no data is at risk and the journal is skipped.
        """
        self._finish_interrupted_rewrite()
        if set(map(str, partitions)) & set(self._stored_partitions()):
            self.rewrite(
                partitions,
                lambda existing_df: merge.upsert(existing_df, df, self._full_key),
            )
        elif partitions:
            self.replace(df)

    def insert_new(self, df: DataFrame, timestamp_col: str) -> list[str]:
        """Append the rows of `df` whose key is not in the table, and return all partition values in `df`.

        Rows with the same key must have the same `timestamp_col`. The lookup can then be limited to the time range
        that `df` covers in each partition, and Parquet statistics skip files appended for other time ranges.
        """
        self._finish_interrupted_rewrite()
        with storage.cached(df):
            micros = unix_micros(timestamp_col)
            bounds = (
                df.groupBy(col(self.partition).cast("string"))
                .agg(F.min(micros), F.max(micros))
                .collect()
            )
            partitions = [partition for partition, _, _ in bounds]
            filters = (
                f"{timestamp_col} BETWEEN timestamp_micros({lo}) AND timestamp_micros({hi})"
                for _, lo, hi in bounds
            )
            candidates_df = self.read(partitions).filter(
                " OR ".join(filters) or "false"
            )
            # The semi join lets Spark broadcast a small batch, which avoids shuffling the existing rows.
            matched_df = candidates_df.join(df, list(self._full_key), "left_semi")
            inserts_df = merge.get_inserts(matched_df, df, self._full_key)
            storage.configure_append(self._writer(self._checked(inserts_df))).parquet(
                self.path
            )
        return partitions

    def _stored_partitions(self) -> list[str]:
        names = storage.list_child_names(self.spark, self.path)
        prefix = f"{self.partition}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    @property
    def _full_key(self) -> tuple[str, ...]:
        return (self.partition, *self.key)

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal"

    def _finish_interrupted_rewrite(self) -> None:
        for name in storage.list_child_names(self.spark, self._journal):
            entry_path = f"{self._journal}/{name}"
            if storage.list_child_names(self.spark, entry_path) == ["ready", "rows"]:
                self._apply(entry_path)

    def _apply(self, entry_path: str) -> None:
        self._overwrite(
            self.spark.read.schema(self.schema).parquet(f"{entry_path}/rows")
        )
        storage.make_folder(self.spark, f"{entry_path}/applied")

    def _checked(self, df: DataFrame) -> DataFrame:
        return merge.require_non_null(
            df.select(StructType.fromDDL(self.schema).names), self.required
        )

    def _overwrite(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Range partitioning spreads a large partition over many tasks and gives its files disjoint key ranges,
        # so key lookups can skip most files using Parquet statistics.
        clustered_df = df.repartitionByRange(*self._full_key).sortWithinPartitions(
            *self._full_key
        )
        return clustered_df.write.partitionBy(self.partition)


@dataclass(frozen=True)
class DeviceChangeLog(KeyedTable):
    """A merge-on-read table bucketed by device. A stream only appends changes, so write cost scales with batch size.

    `settle` merges the change rows of a set of devices into their current state, preserving the schema. It is
    applied on read, and to compact a bucket that has accumulated too many small files.
    """

    partition: str = "bucket"
    key: tuple[str, ...] = ("device_id",)
    settle: Callable[[DataFrame], DataFrame] = field(kw_only=True)

    def current(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.settle(self.read().drop("bucket"))

    def add(self, changes_df: DataFrame, batch_name: str) -> None:
        """Append a micro-batch's changes, idempotently per `batch_name`, and compact buckets as needed."""
        self._finish_interrupted_rewrite()
        bucketed_df = self._checked(
            changes_df.withColumn("bucket", device_bucket())
        ).hint("rebalance", "bucket")
        self._publisher.publish(
            batch_name, {self.path: bucketed_df.write.partitionBy("bucket").parquet}
        )
        if to_compact := [
            bucket for bucket in self._stored_partitions() if self._is_crowded(bucket)
        ]:
            self.rewrite(
                to_compact,
                lambda df: self.settle(df.drop("bucket")).withColumn(
                    "bucket", device_bucket()
                ),
            )

    @cached_property
    def _publisher(self) -> Publisher:
        return Publisher(self.spark, self.path, latest_only=True)

    def _is_crowded(self, bucket: str) -> bool:
        file_count, total_bytes = storage.count_files_and_bytes(
            self.spark, f"{self.path}/bucket={bucket}"
        )
        return (
            file_count > SPARE_FILES.get(self.spark) + total_bytes // SMALL_FILE_BYTES
        )
