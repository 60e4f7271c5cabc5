"""Readers for a directory of exported tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlake import schemas
from fleetlake.operators.lines import filter_lake_files


@dataclass(frozen=True)
class Tables:
    """The tables of one export, each read with its declared schema."""

    spark: SparkSession
    folder: str

    def readings(self) -> DataFrame:
        """Read the lake's raw readings as typed rows."""
        return self._read("raw_readings", schemas.RAW)

    def summary(self) -> DataFrame:
        """Read the daily summary written by previous runs."""
        return self._read("daily_summary", schemas.SUMMARY)

    def records(self) -> DataFrame:
        """Read the gateway log records."""
        return self._read("client_records", schemas.CLIENT_RECORDS)

    def launches(self) -> DataFrame:
        """Read the launch settings for each run of the daily job."""
        return self._read("run_launches", schemas.LAUNCHES)

    def requests(self) -> DataFrame:
        """Read the ingest requests posted by gateways."""
        return self._read("ingest_requests", schemas.REQUESTS)

    def objects(self) -> DataFrame:
        """Read the contents of the object store, one row per file."""
        return self._read("lake_objects", schemas.OBJECTS)

    def files(self) -> DataFrame:
        """Return the objects that are lake files, with their partition date."""
        return filter_lake_files(self.objects())

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
