"""Tests for lake reads and maintenance using files on disk. The corrupt lines are synthetic."""

import os
import time
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from fleetlake import schemas
from fleetlake.days import PLACEHOLDER_DAY, day_range
from fleetlake.errors import SettingError, UnboundedReadError, VerificationError
from fleetlake.jobs import maintenance
from fleetlake.jobs.daily import DailyJob
from fleetlake.operators import lake_health
from fleetlake.operators.lines import parse_lines
from fleetlake.sources.lake import Lake, LakeUnion
from fleetlake.sources.raw import RawTable
from fleetlake.sources.summary import SummaryTable
from fleetlake.sources.views import register_tables
from fleetlake.streaming.ingest import ColumnarCopy
from fleetlake.streaming.runner import Runner, await_all
from tests.support import (
    assert_rows,
    naive_utc,
    aware_utc,
    data_files,
    make_df,
    jan,
    put,
)

VALID_LINE = '{"device_id":"a","ts":"2024-01-15T10:00:00+00:00","value":1.5}'
TEN_AM = naive_utc("2024-01-15 10:00")

GOOD_LINES = {
    VALID_LINE: ("a", TEN_AM, 1.5),
    f" {VALID_LINE}\t": ("a", TEN_AM, 1.5),
    VALID_LINE.replace('"a"', '"+00:00,:}{é"'): ("+00:00,:}{é", TEN_AM, 1.5),
    VALID_LINE.replace('"a"', r'"\"A"'): ('"A', TEN_AM, 1.5),
    VALID_LINE.replace('"a"', '""').replace("1.5", "-2E+3"): ("", TEN_AM, -2000.0),
    VALID_LINE.replace("00+", "00.1234569+"): (
        "a",
        naive_utc("2024-01-15 10:00:00.123456"),
        1.5,
    ),
    '{"value": 7, "ts": "2024-01-15 11:00:00+01:00", "Value": "x", "dt": 1}': (
        None,
        TEN_AM,
        7.0,
    ),
    '{"device_id":null,"ts":null,"value":null}': (None, None, None),
    '{"value":"x","value":2,"other":{"a":1,"a":2}}': (None, None, 2.0),
    "{}": (None, None, None),
}

# Intentionally malformed test data.
BAD_LINES = [
    *(
        VALID_LINE[:-1],
        VALID_LINE * 2,
        f"[{VALID_LINE}]",
        f"{VALID_LINE},",
        VALID_LINE.replace('"', "'"),
        "null",
        "device_id,ts,value",
    ),
    *(VALID_LINE.replace('"a"', text) for text in ("7", "{}", '"a\tb"', '"a"b"')),
    *(
        VALID_LINE.replace("1.5", text)
        for text in ('"1.5"', '"NaN"', "NaN", "true", "01", "1.")
    ),
    *(
        VALID_LINE.replace("2024-01-15T10", text)
        for text in ("2024-02-30T10", "2024-01-15T24", "0000-01-15T10")
    ),
    *(VALID_LINE.replace("10:00:00", "23:59:60"), '{"ts":1705312800}'),
]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "my lake"))


@pytest.fixture
def copy(spark, tmp_path):
    return Lake(spark, str(tmp_path / "copy"))


@pytest.fixture
def store(tmp_path):
    return lambda key, content: put(tmp_path / "my lake" / key, content)


def test_parse_lines_parses_valid_lines_and_returns_null_for_bad_lines(spark):
    parsed = parse_lines(
        make_df(spark, "line string", [(line,) for line in [*GOOD_LINES, *BAD_LINES]])
    )
    actual = {row.line: row.reading and tuple(row.reading) for row in parsed.collect()}
    assert actual == GOOD_LINES | dict.fromkeys(BAD_LINES)


def test_unknown_fields_of_any_size_do_not_affect_parsing(spark):
    nested_json = '[{"value":' * 20_000 + '"]:["' + "}]" * 20_000
    long_key = f'"{"k" * 60_000}"'
    expected_by_line = {
        line: reading
        for line, reading in (GOOD_LINES | dict.fromkeys(BAD_LINES)).items()
        if line != "{}"
    }
    large_fields = (
        f'"extra" : {nested_json}',
        f"{long_key}:{{{long_key}:1}}",
        f'"extra":{"9" * 5000}',
    )
    cases = [
        (line.replace("{", f"{{{field},", 1), reading)
        for line, reading in expected_by_line.items()
        for field in large_fields
    ]
    cases.append(
        (
            VALID_LINE.replace("{", f'{{"extra":"{"x" * 21_000_000}",'),
            expected_by_line[VALID_LINE],
        )
    )
    # Intentionally malformed test data.
    cases += [
        (VALID_LINE.replace("1.5", text), None)
        for text in (
            nested_json,
            f'1,"x":{nested_json[:-1]}',
            f'"\\q,"ts":{"[" * 50_000}"',
        )
    ]
    lines = make_df(
        spark,
        "number int, line string",
        [(i, line) for i, (line, _) in enumerate(cases)],
    )
    parsed = sorted(parse_lines(lines).select("number", "reading").collect())
    assert [row.reading for row in parsed] == [reading for _, reading in cases]


def test_schema_inference_handles_deeply_nested_json(spark):
    lines = make_df(
        spark,
        "dt date, line string",
        [(jan(15), f'{{"value":1,"extra":{"[" * 1100}{"]" * 1100}}}')],
    )
    assert_rows(
        lake_health.infer_schema(lines),
        [("value", "bigint"), ("extra", "array"), ("dt", "date")],
    )


def test_empty_lake_has_full_schema(spark, lake, store):
    expected = make_df(spark, schemas.RAW, []).dtypes
    assert (lake.read(jan(15)).dtypes, lake.read(jan(15)).count()) == (expected, 0)
    store("raw/dt=2024-01-14/empty.jsonl", "")
    store(
        "raw/dt=1970-01-01/placeholder.jsonl",
        '{"device_id":"placeholder","value":0.0}\n',
    )
    month_df = lake.read(day_range(jan(1), jan(31)))
    assert (month_df.dtypes, month_df.count()) == (expected, 0)
    assert_rows(
        lake.read(PLACEHOLDER_DAY), [("placeholder", None, 0.0, PLACEHOLDER_DAY)]
    )


def test_readings_round_trip(spark, lake):
    rows = [
        ('x"\\/=\n\r 🌡', naive_utc("2024-01-01 00:00:07.179575"), 0.1 + 0.2, jan(1)),
        (" ", naive_utc("2024-01-01"), -3.4e38, jan(1)),
        (None, None, None, jan(2)),
    ]
    lake.append(make_df(spark, schemas.RAW, rows))
    assert_rows(lake.read(lake.days()), rows)


def test_append_does_not_commit_temporary_files_from_killed_job(spark, lake, store):
    store(
        "raw/_temporary/0/task_202401150000_0001_m_000000/dt=2024-01-15/part-00000.json",
        f"{VALID_LINE}\n",
    )
    lake.append(make_df(spark, schemas.RAW, [("a", TEN_AM, 1.5, jan(15))]))
    assert lake.read(jan(15)).count() == 1


def test_lines_round_trip(spark, lake):
    rows = [
        (jan(1), "\ufeffbegins with a byte order mark"),
        (jan(2), "ends in return\r"),
        (jan(2), "\x00\u2028\x85"),
    ]
    lake.append_lines(make_df(spark, "dt date, line string", rows))
    assert_rows(lake.lines(lake.days()), rows)


def test_read_is_unaffected_by_file_names_line_endings_and_invalid_partitions(
    lake, store
):
    store("raw/dt=2024-01-15/one.json", f"{VALID_LINE}\r\n\r\n \t\n{VALID_LINE}")
    store("raw/dt=2024-01-15/deeper/two", f"{VALID_LINE}\n")
    store("raw/dt=latest/stray.jsonl", f"{VALID_LINE}\n")
    store("raw/dt=2024-02-30/stray.jsonl", f"{VALID_LINE}\n")
    assert lake.days() == [jan(15)]
    assert_rows(lake.read(jan(15)), [("a", TEN_AM, 1.5, jan(15))] * 3)


def test_jobs_read_hidden_and_nested_files_but_skip_metadata_and_temp_files(
    spark, lake, copy, store, tmp_path
):
    names = [
        "a.jsonl",
        "_b.jsonl",
        ".c é+%20.jsonl",
        "hour=01/e.jsonl",
        "hour=01/_f",
        "_late/g",
        "_h=1",
        "i é+%20",
    ]
    for name in names:
        store(f"raw/dt=2024-01-15/{name}", f"\ufeff{VALID_LINE}\r\n\n{VALID_LINE}")
    for name in (
        "_SUCCESS",
        "_temporary/0/part",
        ".spark-staging-1/part",
        ".gone.jsonl.crc",
        "_j._COPYING_",
    ):
        store(f"raw/dt=2024-01-15/{name}", "not data")
    line_count = 2 * len(names)

    assert_rows(lake.read(jan(15)), [("a", TEN_AM, 1.5, jan(15))] * line_count)
    assert_rows(
        lake.files(jan(15)).select("object_key"),
        [(f"raw/dt=2024-01-15/{name}",) for name in names],
    )
    assert maintenance.compact(lake.lines(jan(15)), copy) == {jan(15): line_count}
    job = DailyJob(
        lake, SummaryTable(spark, str(tmp_path / "summary")), str(tmp_path / "reports")
    )
    job.run(jan(15))
    assert job.summary.read().first()["count"] == line_count

    store("raw/dt=2024-01-15/_later.jsonl", VALID_LINE)
    job.catch_up(lake.files(lake.days()))
    register_tables(lake=lake, days=jan(15), summary=job.summary)
    assert_rows(
        spark.sql("SELECT count, (SELECT count(*) FROM raw) FROM summary"),
        [(line_count + 1, line_count + 1)],
    )
    with pytest.raises(SettingError, match="would miss"):
        lake.object_stream()


def test_lake_tools_read_large_file_in_splits(
    spark, lake, copy, store, setting, tmp_path
):
    setting("spark.sql.sources.binaryFile.maxLength", 100)
    setting("spark.sql.files.maxPartitionBytes", 1000)
    key = "raw/dt=2024-01-15/large.jsonl"
    content = f"{VALID_LINE}\n" * 50 + "\n[]\n" + f"{VALID_LINE}\r\n" * 50 + "{cut"
    store(key, content)
    lines = lake.object_lines(jan(15))
    expected_bad_lines = [(key, 52, jan(15), "[]"), (key, 103, jan(15), "{cut")]

    assert lines.select("split").distinct().count() > 5
    assert lake_health.partition_inventory(lines).first()[:7] == (
        jan(15),
        1,
        0,
        len(content),
        len(content),
        100,
        2,
    )
    assert_rows(lake_health.audit_objects(lake.objects()), [(key, "foreign_name", 102)])
    assert_rows(
        maintenance.quarantine_bad_lines(
            lines, copy, str(tmp_path / "quarantine")
        ).read(),
        expected_bad_lines,
    )
    columnar = ColumnarCopy(spark, str(tmp_path / "columnar"))
    await_all(
        columnar.start(lake.object_stream(), Runner(str(tmp_path / "checkpoint")))
    )
    assert columnar.read().count() == 100
    assert_rows(columnar.quarantine(), expected_bad_lines)


def test_bad_line_fails_only_reads_of_its_partition(lake, store):
    store("raw/dt=2024-01-15/good.jsonl", f"{VALID_LINE}\n")
    store("raw/dt=2024-01-16/bad.jsonl", f"{VALID_LINE}\n{VALID_LINE}\r{VALID_LINE}\n")
    assert lake.read(jan(15)).count() == 1
    assert lake.read([jan(15), jan(16)], skip_bad_lines=True).count() == 2
    for action in (
        lambda df: df.count(),
        lambda df: df.filter("value >= 0").select("dt").collect(),
    ):
        with pytest.raises(PySparkException, match="bad line in dt=2024-01-16"):
            action(lake.read([jan(15), jan(16)]))


def test_read_lists_only_requested_partitions(lake, store):
    for day in (14, 15, 16):
        store(f"raw/dt=2024-01-{day}/file.jsonl", f"{VALID_LINE}\n")
    assert [path.split("/")[-2] for path in lake.read(jan(15)).inputFiles()] == [
        "dt=2024-01-15"
    ]


def test_unbounded_reads_are_rejected(spark, lake):
    for source in (lake, LakeUnion([lake]), RawTable(make_df(spark, schemas.RAW, []))):
        for read in (source.read, source.scan):
            with pytest.raises(UnboundedReadError):
                read(None)
    with pytest.raises(UnboundedReadError):
        day_range(jan(1), None)
    with pytest.raises(SettingError):
        day_range(jan(2), jan(1))


def test_objects_are_listed_with_key_and_modification_time(lake, store):
    store("raw/dt=2024-01-15/a file.jsonl", "é\n")
    store("old/stray", "x")
    mtime = aware_utc("2024-01-17 03:00").timestamp()
    os.utime(f"{lake.path}/dt=2024-01-15/a file.jsonl", (mtime, mtime))
    assert_rows(
        lake.files(jan(15)),
        [("raw/dt=2024-01-15/a file.jsonl", naive_utc("2024-01-17 03:00"), 3, jan(15))],
    )
    assert_rows(
        lake_health.audit_objects(lake.objects()),
        [
            ("raw/dt=2024-01-15/a file.jsonl", "foreign_name", 1),
            ("old/stray", "outside_prefix", 1),
        ],
    )


def test_compaction_is_lossless_and_idempotent(lake, copy, store):
    for i in range(20):
        store(f"raw/dt=2024-01-15/{i}.jsonl", VALID_LINE)
    store(
        "raw/dt=2024-01-16/odd.jsonl",
        " not json \r\n\nlone\rreturn\nends in return\r\r\n",
    )
    before = data_files(lake.root)
    for _ in range(2):
        assert maintenance.compact(lake.lines(day_range(jan(1), jan(31))), copy) == {
            jan(15): 20,
            jan(16): 3,
        }
    malformed_rows = [
        (jan(16), line) for line in (" not json ", "lone\rreturn", "ends in return\r")
    ]
    assert_rows(copy.lines(copy.days()), [(jan(15), VALID_LINE)] * 20 + malformed_rows)
    assert len(data_files(copy.root)) == 2
    assert data_files(lake.root) == before


def test_compaction_detects_mismatched_target_without_overwriting_it(
    lake, copy, store, tmp_path
):
    store("raw/dt=2024-01-15/file.jsonl", VALID_LINE)
    store("raw/dt=2024-01-16/file.jsonl", f"{VALID_LINE}\n{VALID_LINE}")
    put(tmp_path / "copy/raw/dt=2024-01-16/earlier.jsonl", VALID_LINE)
    before = data_files(copy.root)
    with pytest.raises(VerificationError, match="on 2024-01-16$"):
        maintenance.compact(lake.lines([jan(15), jan(16)]), copy)
    assert before.items() < data_files(copy.root).items()


def test_same_source_and_target_lake_is_rejected(spark, lake):
    with pytest.raises(SettingError):
        maintenance.require_separate_lakes(lake, Lake(spark, f"{lake.root}/./"))


def test_every_line_is_copied_or_quarantined(lake, copy, store, tmp_path):
    store("raw/dt=2024-01-15/file.jsonl", f" {VALID_LINE}\r\n\r\n[]\r\n{{cut")
    for _ in range(2):
        quarantine = maintenance.quarantine_bad_lines(
            lake.object_lines(jan(15)), copy, str(tmp_path / "quarantine")
        )
    assert_rows(copy.lines(jan(15)), [(jan(15), f" {VALID_LINE}")])
    key = "raw/dt=2024-01-15/file.jsonl"
    assert_rows(quarantine.read(), [(key, 3, jan(15), "[]"), (key, 4, jan(15), "{cut")])


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ([VALID_LINE], {"device_id": "string", "ts": "timestamp", "value": "double"}),
        (
            [VALID_LINE.replace("1.5", "2"), VALID_LINE.replace("1.5", "2.5x")],
            {"device_id": "string", "ts": "timestamp", "value": "bigint"},
        ),
        (
            [VALID_LINE.replace('"a"', '"2024-01-15 10:00:00"')],
            {"device_id": "timestamp", "ts": "timestamp", "value": "double"},
        ),
        (
            [
                '{"a":1,"A":true,"b":1.0,"c":9223372036854775808,"d":1,"e":null}',
                '{"a":null,"b":1,"d":"1","dt":"x"}',
            ],
            {
                "a": "bigint",
                "A": "boolean",
                "b": "double",
                "c": "double",
                "d": "string",
                "e": "string",
            },
        ),
        (
            [
                '{"a":[],"b":{},"c":"2024-01-15","d":"2024-01-15T10:00:00Z","e":1e3}',
                '{"a":[1],"d":"soon"}',
            ],
            {"a": "array", "b": "struct", "c": "string", "d": "string", "e": "double"},
        ),
    ],
)
def test_schema_inference(spark, lines, expected):
    df = make_df(
        spark, "dt date, line string", [(date(2024, 1, 15), line) for line in lines]
    )
    assert dict(lake_health.infer_schema(df).collect()) == expected | {"dt": "date"}


@pytest.mark.parametrize("append", [Lake.append, Lake.append_lines])
def test_append_writes_rows_incrementally_without_buffering(spark, tmp_path, append):
    def yield_then_wait_for_partition_files(batches):
        yield from batches
        deadline = time.monotonic() + 15
        while sum(path.stat().st_size > 0 for path in tmp_path.rglob("part-*")) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("the task is holding its rows")
            time.sleep(0.05)

    reading_cols = {
        "device_id": lit("a"),
        "ts": lit(TEN_AM),
        "value": lit(1.5),
        "line": lit(VALID_LINE),
    }
    dt_col = when(col("id") % 2 == 0, jan(15)).otherwise(jan(16))
    df = spark.range(50_000, numPartitions=1).withColumns(
        {**reading_cols, "dt": dt_col}
    )
    lake = Lake(spark, str(tmp_path))

    append(lake, df.mapInArrow(yield_then_wait_for_partition_files, df.schema))

    assert len(data_files(lake.path)) == 2
    stored_df = lake.read(lake.days())
    assert_rows(
        stored_df.groupBy(stored_df.columns).count(),
        [("a", TEN_AM, 1.5, jan(n), 25_000) for n in (15, 16)],
    )


def test_append_writes_all_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetlake.storage.OPEN_FILES", 3)
    rows = [("a", TEN_AM, float(i), jan(1 + i % 10)) for i in range(50)]
    lake = Lake(spark, str(tmp_path))
    lake.append(make_df(spark, schemas.RAW, rows).coalesce(1))
    assert_rows(lake.read(lake.days()), rows)
