"""Tests for streaming output between incremental runs, restart recovery and micro-batch replay."""

from datetime import timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from fleetlake import schemas, storage
from fleetlake.errors import SettingError
from fleetlake.plans import daily, streams
from fleetlake.settings import SPARE_FILES
from fleetlake.sources.inbox import read_inbox
from fleetlake.sources.lake import Lake, LakeUnion
from fleetlake.sources.partitioned import DAY_SLOTS, DEVICE_BUCKETS
from fleetlake.sources.summary import SummaryTable
from fleetlake.streaming.aggregates import (
    LatestReadings,
    LiveSummary,
    SlidingFleetStats,
)
from fleetlake.streaming.alerts import RangeAlerts, WarningEscalations
from fleetlake.streaming.ingest import ColumnarCopy, DeduplicatedReadings, IngestStream
from fleetlake.streaming.presence import DeviceSessions, SilenceAlerts
from fleetlake.streaming.runner import Runner, await_all
from tests.support import assert_rows, naive_utc, body, data_files, make_df, jan, put

EPOCH = naive_utc("1970-01-01")


class CrashingRunner(Runner):
    """Runner that fails after a micro-batch is published but before Spark commits it to the checkpoint."""

    def each_batch(self, name, df, publish):
        def publish_and_crash(batch_df, batch_name):
            publish(batch_df, batch_name)
            raise RuntimeError("crash made up for the test")

        return super().each_batch(name, df, publish_and_crash)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to an inbox and runs a job until it has processed them."""
    batch_ids = count()
    inbox = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "checkpoint")

    def write_and_process(job, schema, rows, crash_first=False):
        make_df(spark, schema, rows).write.parquet(f"{inbox}/{next(batch_ids)}")
        if crash_first:
            with pytest.raises(StreamingQueryException, match="crash made up"):
                await_all(
                    job.start(
                        read_inbox(spark, inbox, schema), CrashingRunner(checkpoint)
                    )
                )
        await_all(job.start(read_inbox(spark, inbox, schema), Runner(checkpoint)))

    return write_and_process


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_shuffle_partitions_can_be_set_per_stream(spark, output, tmp_path):
    make_df(spark, schemas.RAW, [("a", EPOCH, 1.0, jan(1))]).write.parquet(
        str(tmp_path / "inbox")
    )
    readings_df = read_inbox(spark, str(tmp_path / "inbox"), schemas.RAW)
    await_all(
        SlidingFleetStats(spark, output).start(
            readings_df, Runner(str(tmp_path / "checkpoint"), partitions=2)
        )
    )
    assert sorted(
        path.name for path in tmp_path.glob("checkpoint/*/state/0/[0-9]*")
    ) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_query_failure_stops_sibling_queries(spark, output, tmp_path):
    make_df(spark, schemas.RAW, [("a", EPOCH, 1.0, jan(1))]).write.parquet(
        str(tmp_path / "inbox")
    )
    job = LiveSummary(SummaryTable(spark, output), str(tmp_path / "quarantine"))
    interval_runner = CrashingRunner(str(tmp_path / "checkpoint"), interval="1 second")
    queries = job.start(
        read_inbox(spark, str(tmp_path / "inbox"), schemas.RAW), interval_runner
    )
    with pytest.raises(StreamingQueryException):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_ingest_resumes_from_checkpoint_and_output_unions_with_other_lakes(
    spark, deliver, output, tmp_path
):
    job = IngestStream(Lake(spark, output), str(tmp_path / "receipts"))
    deliver(job, schemas.REQUESTS, [("b0", naive_utc("2024-01-16"), "{bad")])
    assert job.lake.read(jan(16)).count() == 0
    deliver(job, schemas.REQUESTS, [("b1", naive_utc("2024-01-16"), body(("a", 0, 1)))])
    deliver(
        job,
        schemas.REQUESTS,
        [("b2", naive_utc("2024-01-02"), body(("a", 0, 1)))],
        crash_first=True,
    )
    assert job.lake.read(jan(2)).count() == 1
    receipts_df = spark.read.parquet(job.receipts_path).select("batch_id", "count")
    assert_rows(receipts_df, [("b0", 0), ("b1", 1), ("b2", 1)])

    put(
        Path(
            job.lake.path,
            "_incoming/staging-1/0/dt=2024-01-16/left-by-a-lost-task.json",
        ),
        '{"device_id":"a","ts":',
    )
    other = Lake(spark, str(tmp_path / "other"))
    other.append(make_df(spark, schemas.RAW, [("b", EPOCH, 2.0, jan(16))]))
    assert_rows(
        LakeUnion([job.lake, other]).read(jan(16)),
        [("a", EPOCH, 1.0, jan(16)), ("b", EPOCH, 2.0, jan(16))],
    )


def test_lake_with_commit_log_ignores_uncommitted_files_and_rejects_other_writers(
    spark, deliver, output, tmp_path
):
    lake = Lake(spark, output)
    file_sink = SimpleNamespace(
        start=lambda df, runner: [runner.append("lake", df, lake.path, "json", ["dt"])]
    )
    deliver(
        file_sink, schemas.RAW, [("a", None, 1.0, jan(16)), ("b", None, 1.0, jan(17))]
    )
    put(
        Path(lake.path, "dt=2024-01-16/left-by-a-lost-task.json"),
        '{"device_id":"a","ts":',
    )
    assert_rows(lake.read(jan(16)), [("a", None, 1.0, jan(16))])
    with pytest.raises(SettingError):
        lake.append(make_df(spark, schemas.RAW, []))
    with pytest.raises(SettingError):
        deliver(IngestStream(lake, str(tmp_path / "receipts")), schemas.REQUESTS, [])


def test_failed_lake_write_produces_no_receipt(spark, deliver, output, tmp_path):
    job = IngestStream(Lake(spark, output), str(tmp_path / "receipts"))
    put(Path(job.lake.path, "dt=2024-01-16"), "a file where the day's folder should be")
    with pytest.raises(StreamingQueryException):
        deliver(
            job, schemas.REQUESTS, [("b1", naive_utc("2024-01-16"), body(("a", 0, 1)))]
        )
    assert not data_files(job.receipts_path)


def range_alerts(spark, path):
    ranges_df = make_df(
        spark, "device_id string, low double, high double", [("a", 0, 1), ("b", 0, 1)]
    )
    return RangeAlerts(spark, path, ranges_df)


@pytest.mark.parametrize("make_job", [DeviceSessions, LatestReadings, range_alerts])
def test_replay_is_idempotent_and_new_checkpoint_loses_no_data(
    spark, deliver, output, tmp_path, make_job
):
    job = make_job(spark, output)
    deliver(job, schemas.RAW, [("a", EPOCH, 5.0, jan(1))], crash_first=True)
    make_df(spark, schemas.RAW, [("b", EPOCH, 5.0, jan(1))]).write.parquet(
        str(tmp_path / "second inbox")
    )
    readings_df = read_inbox(spark, str(tmp_path / "second inbox"), schemas.RAW)
    await_all(job.start(readings_df, Runner(str(tmp_path / "second checkpoint"))))
    assert_rows(
        [(row.device_id, getattr(row, "readings", 1)) for row in job.read().collect()],
        [("a", 1), ("b", 1)],
    )


@pytest.mark.parametrize("job_class", [DeviceSessions, LatestReadings, SilenceAlerts])
def test_small_batch_is_append_only_and_compaction_preserves_results(
    spark, deliver, output, setting, job_class
):
    def send_readings(devices, day):
        ts = naive_utc(f"{jan(day)} 12:00")
        if job_class is SilenceAlerts:
            deliver(
                job,
                schemas.REQUESTS,
                [(device, ts, body((device, 0, 1))) for device in devices],
            )
        else:
            deliver(
                job, schemas.RAW, [(device, ts, 1.0, jan(day)) for device in devices]
            )

    job = job_class(spark, output)
    send_readings([f"d{i}" for i in range(40)], 1)
    files_before = data_files(output)
    send_readings(["d0"], 2)
    assert files_before.items() < data_files(output).items()
    assert (
        spark.read.parquet(*data_files(output).keys() - files_before.keys()).count()
        <= 2
    )

    send_readings(["d0"], 9)
    uncompacted_rows = job.read().collect()
    setting(SPARE_FILES.key, 1)
    send_readings([], 9)
    assert len(data_files(output)) <= DEVICE_BUCKETS
    assert len(uncompacted_rows) >= 40
    assert_rows(job.read(), uncompacted_rows)


def test_columnar_copy_processes_each_landing_file_once(spark, output, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    job = ColumnarCopy(spark, output)
    for day, content in (
        (16, '{"device_id":"a","value":1}\n[]\n'),
        (2, '{"device_id":"a","value":1}'),
    ):
        put(Path(lake.path, f"dt={jan(day)}/file.jsonl"), content)
        await_all(job.start(lake.object_stream(), Runner(str(tmp_path / "checkpoint"))))
    assert_rows(job.read(), [("a", None, 1.0, jan(16)), ("a", None, 1.0, jan(2))])
    assert_rows(job.quarantine(), [("raw/dt=2024-01-16/file.jsonl", 2, jan(16), "[]")])


def test_columnar_copy_processes_hidden_files_added_while_running(
    spark, output, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    job = ColumnarCopy(spark, output)
    put(Path(lake.path, "dt=2024-01-16/_early.jsonl"), '{"device_id":"a"}\r\n\n[]\n')
    (query,) = job.follow(
        lake, Runner(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    )
    try:
        put(Path(lake.path, "dt=2024-01-02/.late.jsonl"), '{"device_id":"b"}')
        lake.append(make_df(spark, schemas.RAW, [("c", None, None, jan(3))]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.read().select("device_id", "dt"),
        [("a", jan(16)), ("b", jan(2)), ("c", jan(3))],
    )
    assert_rows(
        job.quarantine(), [("raw/dt=2024-01-16/_early.jsonl", 3, jan(16), "[]")]
    )


def test_hidden_files_are_copied_exactly_once_after_crash(
    spark, output, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))
    job = ColumnarCopy(spark, output)
    original_move = storage.move_contents
    runner = Runner(str(tmp_path / "checkpoint"))

    def crash_before_commit(session, source, target):
        if target.endswith("hidden_files"):
            raise InterruptedError
        original_move(session, source, target)

    put(Path(lake.path, "dt=2024-01-16/_first.jsonl"), '{"device_id":"a"}')
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move_contents", crash_before_commit)
        job.follow(lake, runner)
    put(Path(lake.path, "dt=2024-01-16/_second.jsonl"), '{"device_id":"b"}')
    await_all(job.follow(lake, runner))
    assert_rows(job.read().select("device_id"), [("a",), ("b",)])


def test_live_summary_overwrites_stale_aggregates_and_quarantines_null_device_ids(
    spark, deliver, output, tmp_path
):
    job = LiveSummary(SummaryTable(spark, output), str(tmp_path / "quarantine"))
    job.summary.replace(
        make_df(
            spark,
            schemas.SUMMARY,
            [(device, jan(1), 9, 9.0, 9.0, 9.0, EPOCH) for device in "az"],
        )
    )
    deliver(job, schemas.RAW, [("a", None, 1.0, jan(1)), (None, None, 5.0, jan(1))])
    deliver(job, schemas.RAW, [("a", None, 1.01, jan(1))], crash_first=True)
    assert_rows(
        job.read().drop("processed_at"),
        [("a", jan(1), 2, 1.01, 1.0, 1.01), ("z", jan(1), 9, 9.0, 9.0, 9.0)],
    )
    assert {
        row.device_id: row.processed_at > EPOCH for row in job.read().collect()
    } == {"a": True, "z": False}
    assert_rows(spark.read.parquet(job.quarantine_path), [(None, None, 5.0, jan(1))])


def test_live_summary_matches_batch_upsert(spark, awkward_tables):
    expected = daily.merge_upsert(spark, awkward_tables).drop("processed_at").collect()
    assert_rows(
        streams.stream_daily_summary(spark, awkward_tables).drop("processed_at"),
        expected,
        tolerance=1e-12,
    )


def test_out_of_order_reading_is_counted_but_does_not_replace_latest(
    spark, deliver, output
):
    job = LatestReadings(spark, output)
    deliver(
        job,
        schemas.RAW,
        [
            ("a", naive_utc("2024-01-05 12:00"), 1.0, jan(5)),
            ("a", naive_utc("2025-01-05"), 7.0, jan(5)),
        ],
    )
    deliver(
        job,
        schemas.RAW,
        [("a", naive_utc("2024-01-01 12:00"), 2.0, jan(6))],
        crash_first=True,
    )
    assert_rows(job.read(), [("a", naive_utc("2024-01-05 12:00"), 1.0, 2, jan(6))])


def test_sliding_windows_handle_minimum_timestamp(spark, deliver, output):
    job = SlidingFleetStats(spark, output)
    for value in (1.0, -1.0):
        deliver(
            job,
            schemas.RAW,
            [("a", naive_utc("0001-01-01"), value, jan(1)), ("a", None, value, jan(1))],
        )
    assert_rows(job.read().drop("window_start"), [(2, 1, 1.0, 1.0)] * 4)


def test_resent_readings_are_deduplicated_across_restarts(spark, deliver, output):
    job = DeduplicatedReadings(spark, output)
    invalid_body = body(("a", 0, 2), ("a", 0, None))
    deliver(
        job,
        schemas.REQUESTS,
        [
            ("b1", EPOCH, body(("a", 0, 1.5), ("a", 0, "1.50"))),
            ("b2", EPOCH, invalid_body),
        ],
    )
    assert_rows(job.read(), [("a", EPOCH, 1.5)])
    resent_body = body(("a", "1970-01-01T01:00:00+01:00", 1.5), ("a", 0, 2))
    deliver(
        job,
        schemas.REQUESTS,
        [("b3", naive_utc("2030-01-01"), resent_body)],
        crash_first=True,
    )
    assert_rows(job.read(), [("a", EPOCH, 1.5), ("a", EPOCH, 2.0)])


def test_late_reading_merges_two_sessions(spark, deliver, output):
    job = DeviceSessions(spark, output)
    evening = naive_utc("2024-01-01 20:00")
    night = naive_utc("2024-01-02 02:00")
    morning = naive_utc("2024-01-02 08:00")
    deliver(
        job,
        schemas.RAW,
        [("a", ts, None, jan(2)) for ts in (evening, morning, morning)],
    )
    assert_rows(job.read(), [("a", evening, evening, 1), ("a", morning, morning, 2)])
    deliver(job, schemas.RAW, [("a", night, None, jan(9))], crash_first=True)
    assert_rows(job.read(), [("a", evening, morning, 4)])


def test_silence_alert_is_raised_cleared_and_retracted(spark, deliver, output):
    job = SilenceAlerts(spark, output)
    valid_body = body(("a", 0, 1))
    deliver(job, schemas.REQUESTS, [("b1", naive_utc("2024-01-05"), None)])
    deliver(job, schemas.REQUESTS, [("b2", naive_utc("2024-01-01"), valid_body)])
    assert_rows(
        job.read(), [("a", naive_utc("2024-01-01"), naive_utc("2024-01-04"), None)]
    )
    deliver(
        job,
        schemas.REQUESTS,
        [("b3", naive_utc("2024-01-07"), valid_body)],
        crash_first=True,
    )
    assert_rows(
        job.read(),
        [
            (
                "a",
                naive_utc("2024-01-01"),
                naive_utc("2024-01-04"),
                naive_utc("2024-01-07"),
            )
        ],
    )
    deliver(job, schemas.REQUESTS, [("b4", naive_utc("2024-01-04"), valid_body)])
    assert_rows(job.read(), [])


def test_late_error_updates_warning_match(spark, deliver, output):
    def make_rows(record_id, ts, status):
        return [(record_id, "a", ts, 1.0, None, status)]

    job = WarningEscalations(spark, output)
    warn_ts = naive_utc("2024-01-01 23:00")
    deliver(job, schemas.CLIENT_RECORDS, make_rows(1, "2024-01-02 23:00:00", "error"))
    deliver(job, schemas.CLIENT_RECORDS, make_rows(2, "2024-01-01 23:00:00", "warn"))
    assert_rows(job.read(), [(2, "a", warn_ts, 1, naive_utc("2024-01-02 23:00"))])
    deliver(
        job,
        schemas.CLIENT_RECORDS,
        make_rows(3, "2024-01-02 01:00:00", "error"),
        crash_first=True,
    )
    assert_rows(job.read(), [(2, "a", warn_ts, 3, naive_utc("2024-01-02 01:00"))])
    assert not [
        name
        for name in storage.list_child_names(spark, storage.get_checkpoint_dir(spark))
        if name.startswith("events-")
    ]


def test_escalations_are_matched_across_day_slot_wraparound(spark, deliver, output):
    job = WarningEscalations(spark, output)
    warn_ts = EPOCH - timedelta(hours=1)
    slot_cycle = timedelta(days=DAY_SLOTS)
    warnings = [
        (1, "a", str(warn_ts), 1.0, None, "warn"),
        (2, "a", str(warn_ts + slot_cycle), 1.0, None, "warn"),
    ]
    deliver(
        job,
        schemas.CLIENT_RECORDS,
        [*warnings, (3, "a", str(EPOCH + slot_cycle), 1.0, None, "error")],
    )
    deliver(job, schemas.CLIENT_RECORDS, [(4, "a", str(EPOCH), 1.0, None, "error")])
    assert_rows(job.read().select("warn_id", "error_id"), [(1, 4), (2, 3)])
