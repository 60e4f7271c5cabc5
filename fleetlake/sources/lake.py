"""The raw data lake: JSON Lines files under `<root>/<prefix>/dt=YYYY-MM-DD/`, partitioned by arrival date."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    left,
    length,
    lit,
    octet_length,
    replace,
    substr,
    substring,
    url_decode,
    when,
)

from fleetlake import storage
from fleetlake.days import require_days, try_parse_day
from fleetlake.errors import SettingError
from fleetlake.operators import lines as line_format
from fleetlake.sources import text_files
from fleetlake.sources.inbox import file_stream_reader
from fleetlake.sources.partitioned import STREAM_LOG, in_partitions
from fleetlake.sources.publishing import JOURNAL

Days = date | Iterable[date] | None


@dataclass(frozen=True)
class Lake:
    """A date-partitioned lake. Reads require a partition filter and open only the matching partitions' files.

    Every file under a partition directory belongs to that partition, regardless of its name or depth.
    """

    spark: SparkSession
    root: str
    prefix: str = line_format.DEFAULT_PREFIX

    @property
    def path(self) -> str:
        """The base directory that contains the partition directories."""
        return f"{self.root.rstrip('/')}/{self.prefix}"

    def days(self) -> list[date]:
        """List the dates that have a partition directory."""
        names = storage.list_child_names(self.spark, self.path)
        days = (
            try_parse_day(name.removeprefix("dt="))
            for name in names
            if name.startswith("dt=")
        )
        return [day for day in days if day is not None]

    def has_commit_log(self) -> bool:
        """Return whether the lake has a streaming file sink commit log, in which case only logged files are read."""
        return storage.exists(self.spark, f"{self.path}/{STREAM_LOG}")

    def require_no_commit_log(self) -> None:
        """Raise `SettingError` if the lake has a commit log, since readers would ignore files added outside it."""
        if self.has_commit_log():
            raise SettingError(
                f"{self.path} has a stream's commit log, so readers would miss files that others add"
            )

    def objects(self) -> DataFrame:
        """Return `object_key` and non-blank `line_count` for files under the root, even those outside a partition."""
        lines_df = text_files.read_lines(
            self.spark, [self.root] if storage.exists(self.spark, self.root) else []
        )
        non_blank_count = count_if(
            line_format.is_filled(_strip_carriage_return(col("line")))
        )
        return self._keyed(
            lines_df.groupBy("uri").agg(non_blank_count.alias("line_count"))
        )

    def files(self, days: Days) -> DataFrame:
        """List the `object_key`, `written_at`, `bytes` and `dt` of the files for `days`, without opening them."""
        return self._keyed(
            self._dated(text_files.list_files(self.spark, self._folders(days)))
        )

    def object_lines(self, days: Days) -> DataFrame:
        """Read every `line` for `days`, including blank ones, with the `files` columns and its file `split`."""
        requested_days = require_days(days)
        if not self.has_commit_log():
            lines_df = text_files.read_lines(self.spark, self._folders(requested_days))
        elif (
            "dt"
            in (
                committed_df := self.spark.read.text(
                    self.path, **text_files.TEXT_OPTIONS
                )
            ).columns
        ):
            lines_df = text_files.to_lines(
                committed_df.filter(in_partitions("dt", requested_days))
            )
        else:
            lines_df = text_files.read_lines(self.spark, [])
        return self._keyed_lines(self._dated(lines_df))

    def object_stream(
        self, max_files: int | None = None, *, skip_hidden: bool = False
    ) -> DataFrame:
        """Stream the lines of existing and newly arriving objects under the prefix, reading each object once.

        Spark can't stream `hidden_files`, so this raises `SettingError` if there are any, unless the caller sets
        `skip_hidden` and handles them separately.
        """
        if not skip_hidden and (hidden_files := self.hidden_files()):
            raise SettingError(
                f"a stream would miss {hidden_files[0]['uri']}; rename it, or follow a compacted copy"
            )
        reader = file_stream_reader(self.spark, max_files).options(
            recursiveFileLookup=True, **text_files.TEXT_OPTIONS
        )
        return self._keyed_lines(text_files.to_lines(reader.text(self.path)))

    def hidden_files(self) -> list[dict]:
        """List the files in any partition that Spark ignores for a `_` or `.` prefix, as `text_files.FILES` records."""
        return text_files.hidden_files(self.spark, self._folders(self.days()))

    def hidden_lines(self, files_df: DataFrame) -> DataFrame:
        """Read the lines of the given `hidden_files`, with the same schema as `object_lines`."""
        return self._keyed_lines(self._dated(text_files.read_hidden_files(files_df)))

    def lines(self, days: Days) -> DataFrame:
        """Read the non-blank lines for `days` as `(dt, line)` rows."""
        return (
            self.object_lines(days)
            .select("dt", "line")
            .filter(line_format.is_filled(col("line")))
        )

    def read(self, days: Days, *, skip_bad_lines: bool = False) -> DataFrame:
        """Read the raw table for `days`. A malformed line fails the query unless `skip_bad_lines` is set."""
        parsed_df = line_format.parse_lines(self.lines(days))
        return (
            line_format.get_valid_readings(parsed_df)
            if skip_bad_lines
            else line_format.get_readings_strict(parsed_df)
        )

    def scan(self, days: Days) -> DataFrame:
        """Read the daily job's input; see `RawSource`."""
        return line_format.parse_lines(self.lines(days)).select(
            "dt",
            "reading.device_id",
            "reading.value",
            (~line_format.is_valid_line()).alias("is_bad"),
            (octet_length("line") + 1).alias("bytes"),
        )

    def append(self, readings_df: DataFrame) -> None:
        """Store `(device_id, ts, value, dt)` rows in new files, one per task and day, without a shuffle."""
        storage.configure_append(self.reading_writer(readings_df)).save(self.path)

    def reading_writer(self, readings_df: DataFrame) -> DataFrameWriter:
        """Return a writer for `(device_id, ts, value, dt)` rows that uses the lake's format and partitioning."""
        return self._writer(
            readings_df.select(*line_format.stored_fields(), "dt")
        ).format("json")

    def append_lines(self, lines_df: DataFrame) -> None:
        """Append `(dt, line)` rows verbatim, in new files."""
        storage.configure_append(self._line_writer(lines_df)).text(self.path)

    def add_days(self, lines_df: DataFrame) -> None:
        """Write `(dt, line)` rows as complete partitions, skipping partitions that already exist.

        Each partition is fully staged and then published with a single move, so retrying after an interruption is
        idempotent. Each gets as few files as `spark.sql.adaptive.advisoryPartitionSizeInBytes` allows.
        """
        new_lines_df = lines_df.select("dt", "line").filter(
            ~in_partitions("dt", self.days())
        )
        writer = self._line_writer(new_lines_df.hint("rebalance", "dt"))
        staging_dir = storage.WorkFolder(self.spark, f"{self.root}/{JOURNAL}", "days")
        try:
            staging_lake = Lake(self.spark, staging_dir.path)
            writer.text(staging_lake.path)
            for day in staging_lake.days():
                storage.move(
                    self.spark, f"{staging_lake.path}/dt={day}", f"{self.path}/dt={day}"
                )
        finally:
            staging_dir.remove()

    def _folders(self, days: Days) -> list[str]:
        return [
            f"{self.path}/dt={day}"
            for day in sorted(set(require_days(days)) & set(self.days()))
        ]

    def _dated(self, df: DataFrame) -> DataFrame:
        partition_prefix = f"{storage.uri(self.spark, self.path)}/dt="
        return df.withColumn(
            "dt",
            substring("uri", len(partition_prefix) + 1, len("YYYY-MM-DD")).cast("date"),
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        encoded_key = substr(
            "uri", lit(len(storage.uri(self.spark, self.root).rstrip("/")) + 2)
        )
        object_key = url_decode(replace(encoded_key, lit("+"), lit("%2B")))
        return df.withColumn("uri", object_key).withColumnRenamed("uri", "object_key")

    def _keyed_lines(self, lines_df: DataFrame) -> DataFrame:
        return self._keyed(lines_df).withColumn(
            "line", _strip_carriage_return(col("line"))
        )

    def _line_writer(self, lines_df: DataFrame) -> DataFrameWriter:
        # Reads strip a byte order mark (BOM) at the start of a file and a CR before the LF. So that lines round-trip,
        # write a blank line before any that starts with a BOM, and CRLF after any that ends with a CR.
        line = col("line")
        prefix = when(line.startswith("\ufeff"), "\n")
        suffix = when(line.endswith("\r"), "\r")
        return self._writer(
            lines_df.select(concat_ws("", prefix, line, suffix).alias("line"), "dt")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self.require_no_commit_log()
        return storage.unsorted_writer(df).partitionBy("dt")


@dataclass(frozen=True)
class LakeUnion:
    """A union view over several lakes, such as a batch-written lake plus one per ingest stream."""

    lakes: Sequence[Lake]

    def read(self, days: Days, *, skip_bad_lines: bool = False) -> DataFrame:
        """Read the raw table for `days`. Readings are not deduplicated across lakes."""
        requested_days = require_days(days)
        return _union(
            lake.read(requested_days, skip_bad_lines=skip_bad_lines)
            for lake in self.lakes
        )

    def scan(self, days: Days) -> DataFrame:
        """Read the daily job's input; see `RawSource`."""
        requested_days = require_days(days)
        return _union(lake.scan(requested_days) for lake in self.lakes)

    def files(self) -> DataFrame:
        """List the files in every partition of every lake."""
        return _union(lake.files(lake.days()) for lake in self.lakes)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
