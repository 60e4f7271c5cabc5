"""The daily job's interface for raw reading sources, and an implementation backed by a typed table."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlake.days import require_days
from fleetlake.operators.run_reports import to_scan_format
from fleetlake.sources.lake import Days


class RawSource(Protocol):
    """A source of raw readings, queried by arrival date."""

    def scan(self, days: Days) -> DataFrame:
        """Return one `(dt, device_id, value, is_bad, bytes)` row per record stored for the given days.

        Malformed records are flagged with `is_bad` instead of failing the query, so that only the affected
        day fails.
        """


@dataclass(frozen=True)
class RawTable:
    """A source of raw readings that are already typed, such as a Parquet copy of the lake."""

    rows: DataFrame

    def read(self, days: Days) -> DataFrame:
        """Return the readings that arrived on the given days. The filter prunes partitions or row groups."""
        return self.rows.filter(col("dt").isin(require_days(days)))

    def scan(self, days: Days) -> DataFrame:
        """Return the readings in the daily job's input format; see `RawSource`."""
        return to_scan_format(self.read(days))
