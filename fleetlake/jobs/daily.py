"""Daily job that rolls up readings by arrival day and upserts them into the summary table."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from fleetlake import schemas, storage
from fleetlake.days import PLACEHOLDER_DAY, day_range, resolve_day
from fleetlake.errors import RunFailedError
from fleetlake.operators import lake_health, merge, run_reports
from fleetlake.sources.partitioned import in_partitions
from fleetlake.sources.raw import RawSource
from fleetlake.sources.summary import SummaryTable

MAX_REASON_LENGTH = 500

_EMPTY_INPUT_STATS = {"reason": None, "affected_rows": 0, "input_bytes": 0}


@dataclass(frozen=True)
class DayReport:
    """The result of processing one day. A failed day has a `reason` and no metrics."""

    process_date: date
    status: str
    reason: str | None
    affected_rows: int | None
    input_bytes: int | None
    job_id: str
    labels: dict[str, str]
    processed_at: datetime


def raise_if_failed(reports: Sequence[DayReport]) -> None:
    """Raise `RunFailedError` if any of the days failed."""
    failed = [report for report in reports if report.status == run_reports.FAILED]
    if failed:
        raise RunFailedError(
            "not merged: "
            + ", ".join(f"{day.process_date} ({day.reason})" for day in failed)
        )


@dataclass(frozen=True)
class DailyJob:
    """A single run of the daily job, using `now` as the current time.

    A day fails and is left unchanged if it has an invalid line or a retained reading without a `device_id`.
    Merging is idempotent apart from `processed_at`, so any run is safe to retry. A report for each day is appended
    to the Parquet table at `reports_path`, even if an error such as a failed write aborts the run.
    """

    source: RawSource
    summary: SummaryTable
    reports_path: str
    env: str | None = None
    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    job_id: str = field(
        default_factory=lambda: f"{run_reports.JOB_TYPE}-{uuid.uuid4().hex}"
    )
    days_per_commit: int = 31

    def run(self, process_date: str | date | None = None) -> DayReport:
        """Merge one day, by default yesterday in UTC. Raise `RunFailedError` if it fails."""
        reports = self.run_days([resolve_day(process_date, self.now)])
        raise_if_failed(reports)
        return reports[0]

    def backfill(self, start_date: date, end_date: date) -> list[DayReport]:
        """Merge a range of days, skipping those already merged under the same `job_id`."""
        ok_reports = self.reports().filter(
            (col("job_id") == self.job_id) & (col("status") == run_reports.OK)
        )
        merged_days = {
            day for (day,) in ok_reports.select("process_date").distinct().collect()
        }
        return self.run_days(
            [day for day in day_range(start_date, end_date) if day not in merged_days]
        )

    def catch_up(
        self, files: DataFrame, commit_delay: timedelta = timedelta(0)
    ) -> list[DayReport]:
        """Merge the days whose summary rows are older than any of their lake `files` (`dt`, `written_at`).

        A batch job writes a file before the commit that makes it visible, so a run in between misses it.
        `commit_delay` is the maximum lag between the write and the commit.
        """
        visible_at = timestamp_micros(
            unix_micros("written_at") + commit_delay // timedelta(microseconds=1)
        )
        freshness = lake_health.check_freshness(
            files.withColumn("written_at", visible_at), self.summary.read()
        )
        stale_days = freshness.filter(
            (col("pending_files") > 0) & (col("dt") != PLACEHOLDER_DAY)
        )
        return self.run_days(
            sorted(day for (day,) in stale_days.select("dt").collect())
        )

    def run_days(self, days: Sequence[date]) -> list[DayReport]:
        """Merge the days in batches of `days_per_commit`. A failed day does not block the others."""
        reports = []
        for start in range(0, len(days), self.days_per_commit):
            reports += self._commit(days[start : start + self.days_per_commit])
        return reports

    def reports(self) -> DataFrame:
        """Read the stored reports of all runs."""
        return storage.read_parquet(
            self.summary.spark, self.reports_path, schemas.DAY_REPORTS
        )

    def _commit(self, days: Sequence[date]) -> list[DayReport]:
        try:
            outcomes = self._merge(days)
        except Exception as error:
            reason = f"{type(error).__name__}: {error}"[:MAX_REASON_LENGTH]
            failure = {"reason": reason, "affected_rows": None, "input_bytes": None}
            try:
                self._store([self._report(day, failure) for day in days])
            except Exception as report_error:
                error.add_note(
                    f"The reports could not be stored either: {report_error}"
                )
            raise
        return self._store(
            [self._report(day, outcomes.get(day, _EMPTY_INPUT_STATS)) for day in days]
        )

    def _merge(self, days: Sequence[date]) -> dict[date, dict]:
        # Read the input once, so that validation and the merge use the same materialized aggregates.
        with storage.materialized(
            run_reports.aggregate_scan(self.source.scan(days)), "tallies"
        ) as aggregates:
            outcomes = {
                row.dt: row.asDict()
                for row in run_reports.day_outcomes(aggregates).collect()
            }
            changed_days = [
                day for day, outcome in outcomes.items() if outcome["affected_rows"]
            ]
            rollup = run_reports.rollup_rows(aggregates).filter(
                in_partitions("dt", changed_days)
            )
            self.summary.upsert_within(
                merge.with_processed_at(rollup, self.now), changed_days
            )
        return outcomes

    def _store(self, reports: list[DayReport]) -> list[DayReport]:
        df = storage.local_frame(
            self.summary.spark,
            [asdict(report) for report in reports],
            schemas.DAY_REPORTS,
        )
        storage.configure_append(df.coalesce(1).write).parquet(self.reports_path)
        return reports

    def _report(self, day: date, outcome: dict) -> DayReport:
        return DayReport(
            process_date=day,
            status=run_reports.FAILED if outcome["reason"] else run_reports.OK,
            reason=outcome["reason"],
            affected_rows=outcome["affected_rows"],
            input_bytes=outcome["input_bytes"],
            job_id=self.job_id,
            labels=run_reports.labels(self.env),
            processed_at=self.now.astimezone(UTC),
        )
