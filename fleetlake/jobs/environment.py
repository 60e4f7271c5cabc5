"""Deployment environments and the end-to-end pipeline from requests to the summary table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.errors import SettingError
from fleetlake.jobs.daily import DailyJob, DayReport
from fleetlake.jobs.ingest import ingest
from fleetlake.operators.requests import arrival_day
from fleetlake.operators.run_reports import DEFAULT_ENV
from fleetlake.sources.lake import Lake
from fleetlake.sources.summary import SummaryTable

ENVIRONMENTS = ("dev", "staging", "prod")


@dataclass(frozen=True)
class Environment:
    """A deployment environment with its own lake, summary table, receipts and run reports under `<root>/<name>/`."""

    spark: SparkSession
    root: str
    name: str = DEFAULT_ENV

    def __post_init__(self) -> None:
        if self.name not in ENVIRONMENTS:
            raise SettingError(
                f"the environment must be one of {', '.join(ENVIRONMENTS)}, not {self.name!r}"
            )

    def path(self, folder: str) -> str:
        """Return the path of `folder` within this environment."""
        return f"{self.root.rstrip('/')}/{self.name}/{folder}"

    @property
    def lake(self) -> Lake:
        """The environment's raw lake."""
        return Lake(self.spark, self.path("lake"))

    @property
    def summary(self) -> SummaryTable:
        """The environment's summary table."""
        return SummaryTable(self.spark, self.path("summary"))

    def load(self, requests: DataFrame, now: datetime) -> list[DayReport]:
        """Ingest the requests, then merge each of their arrival days from the lake into the summary."""
        ingest(requests, self.lake, self.path("receipts"))
        days = sorted(
            day for (day,) in requests.select(arrival_day()).distinct().collect()
        )
        return DailyJob(
            self.lake, self.summary, self.path("reports"), self.name, now
        ).run_days(days)
