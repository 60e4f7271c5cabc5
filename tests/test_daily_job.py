import json
import os
import shutil
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fleetlake import schemas
from fleetlake.days import resolve_day
from fleetlake.errors import RunFailedError, SettingError
from fleetlake.jobs.daily import DailyJob
from fleetlake.jobs.environment import Environment
from fleetlake.plans import daily as queries
from fleetlake.sources.lake import Lake, LakeUnion
from fleetlake.sources.summary import SummaryTable
from tests.support import (
    assert_rows,
    naive_utc,
    body,
    aware_utc,
    data_files,
    make_df,
    jan,
    put,
    table,
)

EARLIER = "2024-01-15 09:00"
NOW = "2024-01-16 00:00"
EXISTING_SUMMARY_ROWS = [
    ("a", jan(14), 5, 1.0, 1.0, 1.0, naive_utc(EARLIER)),
    ("a", jan(15), 1, 9.0, None, 9.0, naive_utc(EARLIER)),
    ("z", jan(15), 9, None, None, None, naive_utc(EARLIER)),
]


@pytest.fixture
def job(spark, tmp_path):
    summary = SummaryTable(spark, str(tmp_path / "summary"))
    return DailyJob(
        Lake(spark, str(tmp_path / "lake")),
        summary,
        str(tmp_path / "reports"),
        "PROD",
        aware_utc(NOW),
    )


@pytest.fixture
def seeded(spark, job):
    job.summary.replace(make_df(spark, schemas.SUMMARY, EXISTING_SUMMARY_ROWS))
    return job


@pytest.fixture
def land(tmp_path):
    def write_readings(day, *readings, name="file"):
        path = tmp_path / f"lake/raw/dt={day}/{name}.jsonl"
        put(
            path,
            "".join(
                json.dumps({"device_id": device, "value": value}) + "\n"
                for device, value in readings
            ),
        )
        return path

    return write_readings


def test_resolve_day_defaults_to_yesterday_in_utc():
    for setting in (None, ""):
        assert resolve_day(setting, aware_utc(NOW)) == jan(15)
    assert resolve_day(
        None, datetime(2024, 1, 16, 7, tzinfo=timezone(timedelta(hours=8)))
    ) == jan(14)
    assert resolve_day("2024-01-03", aware_utc(NOW)) == jan(3)


@pytest.mark.parametrize(
    "text", [" ", "yesterday", "20240115", "2024-1-5", "2024-02-31", "2024-01-15\n"]
)
def test_resolve_day_rejects_invalid_dates(text):
    with pytest.raises(SettingError):
        resolve_day(text, aware_utc(NOW))


def test_run_upserts_without_deleting_rows(seeded, land):
    input_bytes = (
        land(
            jan(15),
            ("a", 1),
            ("a", 2),
            ("a", 6),
            ("a", -1),
            ("b", 0),
            ("z", -1),
            (None, -1),
        )
        .stat()
        .st_size
    )
    land(jan(14), ("a", 100))
    other_partition_files = data_files(f"{seeded.summary.path}/dt=2024-01-14")

    report = seeded.run()

    upserted = [
        ("a", jan(15), 3, 3.0, 1.0, 6.0, naive_utc(NOW)),
        ("b", jan(15), 1, 0.0, 0.0, 0.0, naive_utc(NOW)),
    ]
    assert_rows(
        seeded.summary.read(),
        [EXISTING_SUMMARY_ROWS[0], EXISTING_SUMMARY_ROWS[2], *upserted],
    )
    assert data_files(f"{seeded.summary.path}/dt=2024-01-14") == other_partition_files
    labels = {"job_type": "etl_daily", "env": "prod", "component": "etl_cleaner"}
    assert (
        report.process_date,
        report.affected_rows,
        report.input_bytes,
        report.labels,
    ) == (jan(15), 2, input_bytes, labels)
    assert_rows(
        seeded.reports(),
        [(jan(15), "ok", None, 2, input_bytes, seeded.job_id, labels, naive_utc(NOW))],
    )


def test_rerun_updates_only_timestamp_until_new_files_arrive(job, land):
    land(jan(15), ("a", 1))
    assert job.run().affected_rows == 1
    later_job = replace(job, now=aware_utc("2024-02-01 02:00"))
    assert later_job.run("2024-01-15").affected_rows == 1
    assert_rows(
        job.summary.read(),
        [("a", jan(15), 1, 1.0, 1.0, 1.0, naive_utc("2024-02-01 02:00"))],
    )
    land(jan(15), ("a", 2), name="late")
    later_job.run(jan(15))
    assert_rows(
        job.summary.read(),
        [("a", jan(15), 2, 1.5, 1.0, 2.0, naive_utc("2024-02-01 02:00"))],
    )


def test_day_without_valid_readings_leaves_summary_unchanged(seeded, land):
    land(jan(14), ("a", -1))
    before = data_files(seeded.summary.path)
    assert [report.affected_rows for report in seeded.backfill(jan(14), jan(15))] == [
        0,
        0,
    ]
    assert data_files(seeded.summary.path) == before


@pytest.mark.parametrize(
    ("reading", "reason"), [((None, 0), "without device_id"), ((7, 1), "bad lines")]
)
def test_invalid_input_fails_run_and_leaves_summary_unchanged(
    seeded, land, reading, reason
):
    land(jan(15), ("a", 1), reading)
    before = data_files(seeded.summary.path)
    with pytest.raises(RunFailedError, match=reason):
        seeded.run()
    assert data_files(seeded.summary.path) == before
    assert_rows(seeded.reports().select("status", "affected_rows"), [("failed", None)])


def test_write_failure_is_reported(job, land, tmp_path):
    land(jan(15), ("a", 1))
    put(tmp_path / "summary", "a file where the summary's folder should be")
    with pytest.raises((Py4JJavaError, PySparkException)):
        job.run()
    assert_rows(
        job.reports().select("process_date", "status", "affected_rows"),
        [(jan(15), "failed", None)],
    )


def test_interrupted_backfill_resumes_from_last_commit(job, land):
    class SourceFailingOnThirdDay:
        def scan(self, days):
            if jan(3) in days:
                raise InterruptedError
            return job.source.scan(days)

    for day, device in enumerate(["a", None, "c", "d"], start=1):
        land(jan(day), (device, day))
    with pytest.raises(InterruptedError):
        replace(job, source=SourceFailingOnThirdDay(), days_per_commit=2).backfill(
            jan(1), jan(4)
        )
    committed_files = data_files(job.summary.path)

    reports = job.backfill(jan(1), jan(4))

    assert [(report.process_date.day, report.status) for report in reports] == [
        (2, "failed"),
        (3, "ok"),
        (4, "ok"),
    ]
    assert committed_files.items() < data_files(job.summary.path).items()
    assert_rows(
        job.summary.read().select("device_id", "dt"),
        [("a", jan(1)), ("c", jan(3)), ("d", jan(4))],
    )


def test_catch_up_merges_only_missing_and_stale_days(seeded, land):
    arrival_times = {
        "1970-01-01": EARLIER,
        jan(13): "2024-01-13 12:00",
        jan(14): EARLIER,
        jan(15): "2024-01-15 09:00:01",
    }
    for day, arrived_at in arrival_times.items():
        os.utime(land(day, ("a", 2)), (aware_utc(arrived_at).timestamp(),) * 2)
    files = LakeUnion([seeded.source]).files()
    assert [report.process_date for report in seeded.catch_up(files)] == [
        jan(13),
        jan(15),
    ]
    assert seeded.catch_up(files) == []
    assert [
        report.process_date for report in seeded.catch_up(files, timedelta(minutes=5))
    ] == [jan(14)]


@pytest.mark.parametrize("column", [0, 1, 2, 6])
def test_null_in_required_column_leaves_summary_unchanged(spark, seeded, column):
    row = [
        *EXISTING_SUMMARY_ROWS[1][:column],
        None,
        *EXISTING_SUMMARY_ROWS[1][column + 1 :],
    ]
    before = data_files(seeded.summary.path)
    with pytest.raises(PySparkException, match="required column"):
        seeded.summary.upsert(
            make_df(spark, schemas.SUMMARY, [EXISTING_SUMMARY_ROWS[2], row])
        )
    assert data_files(seeded.summary.path) == before


def test_next_run_recovers_rows_lost_in_interrupted_commit(seeded, land, monkeypatch):
    def drop_partition_and_crash(summary, df):
        shutil.rmtree(f"{summary.path}/dt=2024-01-15")
        raise InterruptedError

    land(jan(15), ("a", 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SummaryTable, "_overwrite", drop_partition_and_crash)
        seeded.run()
    for value in (2, 6):
        land(jan(15), ("a", value), name=f"late{value}")
        seeded.run()
    assert_rows(
        seeded.summary.read(),
        [
            EXISTING_SUMMARY_ROWS[0],
            EXISTING_SUMMARY_ROWS[2],
            ("a", jan(15), 3, 3.0, 1.0, 6.0, naive_utc(NOW)),
        ],
    )
    land(jan(16), ("b", 1))
    seeded.run(jan(16))
    assert_rows(seeded.summary.lookup(["a"], [jan(15)]).select("count"), [(3,)])


def test_large_partition_is_split_into_sorted_non_overlapping_files(
    spark, job, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffled_ids = [f"d{i * 7919 % 1000:03}" for i in range(1000)]
    rows = [
        (device, jan(day), 1, 1.0, 1.0, 1.0, naive_utc(NOW))
        for device in shuffled_ids
        for day in (1, 2)
    ]
    job.summary.replace(make_df(spark, schemas.SUMMARY, rows))
    paths = data_files(f"{job.summary.path}/dt=2024-01-01")
    ids_per_file = [
        pq.ParquetFile(path).read()["device_id"].to_pylist() for path in paths
    ]
    assert len(ids_per_file) > 1
    assert [device for ids in sorted(ids_per_file) for device in ids] == [
        f"d{i:03}" for i in range(1000)
    ]
    assert_rows(
        job.summary.lookup(["d007", "nobody"], [jan(2)]).select("device_id", "dt"),
        [("d007", jan(2))],
    )

    external_writer_df = make_df(spark, schemas.SUMMARY, [("d0005", *rows[0][1:])])
    external_writer_df.write.mode("append").partitionBy("dt").parquet(job.summary.path)
    assert_rows(
        job.summary.clustering(),
        [(jan(1), 1001, "d000", "d999", 1), (jan(2), 1000, "d000", "d999", 0)],
    )


def test_environments_are_isolated(spark, tmp_path):
    dev, prod = (Environment(spark, str(tmp_path), name) for name in ("dev", "prod"))
    requests = make_df(
        spark,
        schemas.REQUESTS,
        [("b1", naive_utc("2024-01-15 23:59:59"), body(("a", 0, 1), ("a", 0, 2)))],
    )
    (report,) = prod.load(requests, aware_utc(NOW))
    assert (report.process_date, report.affected_rows, report.labels["env"]) == (
        jan(15),
        1,
        "prod",
    )
    assert_rows(prod.summary.read(), [("a", jan(15), 2, 1.5, 1.0, 2.0, naive_utc(NOW))])
    assert (dev.lake.days(), dev.summary.read().count()) == ([], 0)
    with pytest.raises(SettingError):
        Environment(spark, str(tmp_path), "../prod")


def test_stored_reports_cover_every_day_in_range(spark, awkward_tables):
    devices_by_day = {jan(day): set() for day in range(1, 32)}
    for row in table(awkward_tables, "raw_readings"):
        if (
            row["value"] is not None
            and row["value"] >= 0
            and row["dt"] in devices_by_day
        ):
            devices_by_day[row["dt"]].add(row["device_id"])
    expected = [
        (day, "failed", None) if None in ids else (day, "ok", len(ids))
        for day, ids in devices_by_day.items()
    ]
    reports = queries.merge_run_report(spark, awkward_tables)
    assert_rows(reports.select("process_date", "status", "affected_rows"), expected)
