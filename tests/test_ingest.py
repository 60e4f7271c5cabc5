"""Tests for request validation and batch ingestion. All request bodies, valid or invalid, are synthetic."""

import json
import random
import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, get, length

from fleetlake import schemas, storage
from fleetlake.jobs import ingest as jobs
from fleetlake.operators import lake_health, lines, request_health, requests
from fleetlake.operators.parsing import with_json_fields
from fleetlake.plans import ingest as queries
from fleetlake.sources.lake import Lake
from tests.support import (
    NAN,
    assert_rows,
    naive_utc,
    body,
    data_files,
    make_df,
    jan,
    put,
)

RECEIVED_AT = naive_utc("2024-01-16 00:00:05")


def body_with_overrides(**overrides):
    """Build a valid single-reading body, then override its fields with raw JSON text. None omits a field."""
    reading = {
        "device_id": '"a"',
        "ts": '"2024-01-15T10:00:00Z"',
        "value": "1.5",
        **overrides,
    }
    return '{"metrics":[{%s}]}' % ",".join(
        f'"{name}":{text}' for name, text in reading.items() if text is not None
    )


def expected_line(device_id='"a"', ts="2024-01-15T10:00:00", value="1.5"):
    return f'{{"device_id":{device_id},"ts":"{ts}+00:00","value":{value}}}'


VALID_BODY = body_with_overrides()

ACCEPTED_BODIES = {
    VALID_BODY: expected_line(),
    f" \n{VALID_BODY}\r\n\t": expected_line(),
    body_with_overrides(
        status='"error"', Value="9", prev='{"value":null}'
    ): expected_line(),
    body_with_overrides(ts='"2024-01-15T10:00:00"'): expected_line(),
    body_with_overrides(ts="1705312800"): expected_line(),
    body_with_overrides(ts="1705312800000"): expected_line(),
    body_with_overrides(ts="1.7053128e9"): expected_line(),
    body_with_overrides(ts='"1705312800"'): expected_line(),
    body_with_overrides(ts="1705312800.07"): expected_line(
        ts="2024-01-15T10:00:00.070000"
    ),
    body_with_overrides(ts="-0.5"): expected_line(ts="1969-12-31T23:59:59.500000"),
    body_with_overrides(ts="20000000000"): expected_line(ts="2603-10-11T11:33:20"),
    body_with_overrides(ts="20000000001"): expected_line(
        ts="1970-08-20T11:33:20.001000"
    ),
    body_with_overrides(ts="-62135596800000"): expected_line(ts="0001-01-01T00:00:00"),
    body_with_overrides(ts='"2024-01-15T01:30:00+08:00"'): expected_line(
        ts="2024-01-14T17:30:00"
    ),
    body_with_overrides(value='"1.50"'): expected_line(),
    body_with_overrides(value='"15e-1"'): expected_line(),
    body_with_overrides(value="-3"): expected_line(value="-3.0"),
    body_with_overrides(value="100.0"): expected_line(value="100.0"),
    body_with_overrides(value="1" + "0" * 40): expected_line(value="1.0E40"),
    body_with_overrides(device_id='""'): expected_line('""'),
    body_with_overrides(device_id='"7"'): expected_line('"7"'),
    body_with_overrides(device_id=r'" é\n\"\\🌡"'): expected_line(r'" é\n\"\\🌡"'),
}

# Intentionally malformed test data.
INVALID_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        "[]",
        "{bad",
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
    ),
    *(
        VALID_BODY[:-1],
        VALID_BODY * 2,
        f"{VALID_BODY} x",
        f"{VALID_BODY}]",
        f"{VALID_BODY},0]",
        f"{VALID_BODY},{VALID_BODY}",
        VALID_BODY.replace('"', "'"),
    ),
    *(
        '{"metrics":null}',
        '{"metrics":{}}',
        '{"metrics":"[]"}',
        '{"metrics":[null]}',
        '{"metrics":[[]]}',
    ),
    *(
        VALID_BODY.replace("metrics", "Metrics"),
        VALID_BODY.replace("value", "Value"),
        VALID_BODY.replace("}]", "},]"),
    ),
    *(
        body_with_overrides(device_id=text)
        for text in (None, "null", "7", "true", "{}", '["a"]')
    ),
    *(
        body_with_overrides(ts=text)
        for text in (
            None,
            "null",
            "true",
            '""',
            '"T10:00:00"',
            '"2024-02-30T00:00:00Z"',
            "[0]",
        )
    ),
    *(
        body_with_overrides(ts=text)
        for text in (
            "253402300800000",
            "-62135596800001",
            "1705312800000000000",
            "1e400",
            '"1e999"',
        )
    ),
    *(
        body_with_overrides(value=text)
        for text in (
            None,
            "null",
            "NaN",
            '"NaN"',
            '"Infinity"',
            "1e400",
            '"1e400"',
            "[1]",
            "01",
        )
    ),
    *(
        body_with_overrides(value=f'"{text}"')
        for text in ("", "abc", "18,25", "1.5 C", "1.5d", " 1.5", r"1.5\n", "0x10")
    ),
    body(("a", 0, 1), ("a", 0, "abc")),
    VALID_BODY.replace("{", '{"metrics":7,', 1),
]


def make_requests_df(spark, bodies):
    return make_df(
        spark,
        schemas.REQUESTS,
        [(f"b{i}", RECEIVED_AT, text) for i, text in enumerate(bodies)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validate_assigns_status_to_each_body(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    expected = [(text, "ok", 1) for text in ACCEPTED_BODIES] + [
        (text, "invalid", 0) for text in INVALID_BODIES
    ]
    expected.append(('{"metrics": [], "seq": 1}', "empty", 0))
    validated = requests.validate(
        make_requests_df(spark, [text for text, _, _ in expected])
    )
    assert_rows(validated.select("body", "status", "count"), expected)


def test_accepted_readings_are_normalized(spark):
    readings = requests.accepted_readings(
        requests.validate(make_requests_df(spark, ACCEPTED_BODIES))
    )
    expected = [
        (f"b{i}", line, jan(16)) for i, line in enumerate(ACCEPTED_BODIES.values())
    ]
    assert_rows(readings.select("batch_id", lines.encode_line(), "dt"), expected)


@pytest.mark.parametrize("in_full", [False, True])
def test_duplicate_json_keys_use_last_value_at_any_body_size(spark, in_full):
    expected_by_body = {
        body_with_overrides(value='7,"value":1.5'): expected_line(),
        body_with_overrides(value='{"value":[]},"\\u0076alue":1.50'): expected_line(),
        body_with_overrides(
            device_id='"b","device_id":"a"', extra='{"x":1,"x":2},"extra":null'
        ): expected_line(),
        VALID_BODY.replace("{", '{"metrics":[{}],', 1): expected_line(),
        body_with_overrides(value='1.5,"value":null'): None,
        body_with_overrides(device_id='"a","device_id":7'): None,
        VALID_BODY.replace("]}", '],"metrics":[]}'): None,
    }
    paddings = ("0", f'"{"x" * 50_000}"', "[" * 1100 + "]" * 1100)
    cases = [
        (text.replace("{", f'{{"pad":{pad},', 1), line)
        for text, line in expected_by_body.items()
        for pad in paddings
    ]
    validated = requests.validate(
        make_requests_df(spark, [text for text, _ in cases]), in_full=in_full
    )
    expected = [(f"b{i}", line) for i, (_, line) in enumerate(cases) if line]
    assert_rows(
        requests.accepted_readings(validated).select("batch_id", lines.encode_line()),
        expected,
    )


def test_only_strict_json_objects_are_decoded(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(3)
    original = '{"metrics": [{"id": "x\\n", "v": -1.5e3}, [true, null]], "zz": {}}'
    fuzzed_bodies = []
    for _ in range(3000):
        pos = rng.randrange(len(original) + 1)
        fuzzed_bodies.append(
            original[:pos]
            + rng.choice(["", *"{}[],:\"'\\ \t0.e-/"])
            + original[pos + rng.randrange(2) :]
        )
    decoded = requests.decode(make_requests_df(spark, fuzzed_bodies))
    expected = [(text, is_json_object(text)) for text in fuzzed_bodies]
    assert_rows(decoded.select("body", "is_object"), expected)
    parsed = with_json_fields(
        make_requests_df(spark, fuzzed_bodies), "body", "view", "zz: variant"
    )
    assert_rows(parsed.select("body", col("view").isNotNull()), expected)


def test_rejected_requests_match_invalid_bodies_and_list_faults(spark):
    rejected = request_health.get_rejected_requests(
        requests.validate(make_requests_df(spark, [*ACCEPTED_BODIES, *INVALID_BODIES]))
    ).collect()
    assert_rows(
        [(row.body, len(row.faults) > 0) for row in rejected],
        [(text, True) for text in INVALID_BODIES],
    )


def test_ingest_partitions_lines_by_arrival_day_and_writes_receipts(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), "landing/v1")
    receipts_path = str(tmp_path / "receipts")
    put(
        tmp_path / "lake/landing/v1/dt=2024-01-16/old.jsonl",
        expected_line('"old"') + "\n",
    )
    before = data_files(lake.path)
    body_with_late_reading = body(
        ("a", "2024-01-15T10:00:00Z", 1.5), ("b", "2024-01-08T10:00:00Z", -3)
    )

    jobs.ingest(
        make_requests_df(
            spark,
            [body_with_late_reading, VALID_BODY, VALID_BODY, '{"metrics":[]}', "{bad"],
        ),
        lake,
        receipts_path,
    )

    after = data_files(lake.path)
    assert before.items() < after.items()
    assert {Path(path).parent.name for path in after} == {"dt=2024-01-16"}
    written = [
        line
        for path in after.keys() - before.keys()
        for line in Path(path).read_text().splitlines()
    ]
    assert sorted(written) == [expected_line()] * 3 + [
        expected_line('"b"', "2024-01-08T10:00:00", "-3.0")
    ]

    receipts = spark.read.parquet(receipts_path).orderBy("batch_id").collect()
    outcomes = [(row.status, row["count"]) for row in receipts]
    assert outcomes == [("ok", 2), ("ok", 1), ("ok", 1), ("empty", 0), ("invalid", 0)]
    keys = {row.key for row in receipts[:3]}
    assert len(keys) == 3 and receipts[3].key is None and receipts[4].key is None
    for key in keys:
        assert re.fullmatch(
            r"landing/v1/dt=2024-01-16/metrics-20240116T000005Z-[0-9a-f]{8}\.jsonl", key
        )


def test_storage_error_fails_ingest_before_writing_receipts(spark, tmp_path):
    put(tmp_path / "lake", "a file where the lake's folder should be")
    with pytest.raises(Py4JJavaError):
        jobs.ingest(
            make_requests_df(spark, [VALID_BODY]),
            Lake(spark, str(tmp_path / "lake")),
            str(tmp_path / "receipts"),
        )
    assert not (tmp_path / "receipts").exists()


def test_ingest_is_idempotent_after_crash_between_writes(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path / "lake"))
    receipts_path = str(tmp_path / "receipts")
    original_move = storage.move_contents

    def crash_before_receipts(session, source, target):
        if target == receipts_path:
            raise InterruptedError
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move_contents", crash_before_receipts)
        jobs.ingest(
            make_requests_df(spark, [VALID_BODY, VALID_BODY]), lake, receipts_path
        )
    for _ in range(2):
        jobs.ingest(
            make_requests_df(spark, [VALID_BODY, VALID_BODY]), lake, receipts_path
        )
    assert (lake.lines(jan(16)).count(), spark.read.parquet(receipts_path).count()) == (
        2,
        2,
    )

    jobs.ingest(
        make_df(
            spark, schemas.REQUESTS, [("resent", naive_utc("2024-01-16"), VALID_BODY)]
        ),
        lake,
        receipts_path,
    )
    assert (lake.lines(jan(16)).count(), spark.read.parquet(receipts_path).count()) == (
        3,
        3,
    )


def test_ingest_output_is_compatible_with_lake_health_checks(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    origins_path = str(tmp_path / "origins")
    bodies = [
        body(*((device, 0, 1) for device in devices))
        for devices in ("ab", "bc", "x", "y")
    ]
    jobs.ingest(
        make_requests_df(spark, bodies).coalesce(1),
        lake,
        str(tmp_path / "receipts"),
        origins_path,
    )
    assert lake_health.audit_objects(lake.objects(), own_names=True).collect() == []
    assert_rows(
        lake_health.find_gateway_groups(spark.read.parquet(origins_path), "batch_id"),
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("x", "x", 1), ("y", "y", 1)],
    )


def test_unknown_fields_of_any_size_are_accepted_if_valid_json(spark):
    nested_json = '[{"value":' * 3000 + "1" + "}]" * 3000
    valid_extras = [
        f'"{"x" * 21_000_000}"',
        nested_json,
        "9" * 5000,
        f'{{"{"k" * 60_000}": 1}}',
        f'1, "{"k" * 60_000}": []',
    ]
    # Intentionally malformed test data.
    invalid_extras = [
        nested_json.replace("1", text) for text in ("01", "1,", "", '"\\q"', "NaN")
    ] + [nested_json[:-1], nested_json + "}]} {"]
    device = "d" * 2000
    readings = [
        f'{{"device_id":"{device}","ts":0,"value":1.5,"extra":{extra}}}'
        for extra in valid_extras + invalid_extras
    ]
    bodies = [f'{{"metrics":[{reading}]}} ' for reading in readings]
    actual = (
        requests.validate(make_requests_df(spark, bodies))
        .select(length("body"), "status", get("readings", 0))
        .collect()
    )
    outcomes = [("ok", (device, naive_utc("1970-01-01"), 1.5))] * len(valid_extras) + [
        ("invalid", None)
    ] * len(invalid_extras)
    assert sorted(actual) == sorted(
        (len(text), *outcome) for text, outcome in zip(bodies, outcomes)
    )


def test_salvage_writes_valid_readings_from_rejected_requests(spark, tmp_path):
    salvage_lake = Lake(spark, str(tmp_path / "side"))
    partially_valid_body = body(("a", 0, "abc"), ("b", 0, -2))
    jobs.salvage_valid_readings(
        make_requests_df(
            spark, [partially_valid_body, VALID_BODY, partially_valid_body[:-1]]
        ),
        salvage_lake,
        str(tmp_path / "origins"),
    )
    assert_rows(
        salvage_lake.read(jan(16)), [("b", naive_utc("1970-01-01"), -2.0, jan(16))]
    )


def test_import_validates_log_records_individually(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    quarantine_path = str(tmp_path / "quarantine")
    ts = "2024-01-15 10:00:00.1234567+01:00"
    readings = [
        ("", ts, -1.0),
        (None, "never", NAN),
        ("a", "never", NAN),
        ("a", ts, NAN),
        ("a", ts, None),
    ]
    records = make_df(
        spark,
        schemas.CLIENT_RECORDS,
        [(i, *reading, "Hill", "ok") for i, reading in enumerate(readings)],
    )
    jobs.import_records(records, lake, jan(31), quarantine_path)
    assert_rows(
        lake.lines(lake.days()),
        [(jan(31), expected_line('""', "2024-01-15T09:00:00.123456", "-1.0"))],
    )
    assert_rows(
        spark.read.parquet(quarantine_path).select("record_id", "outcome"),
        [(1, "bad_device_id"), (2, "bad_ts"), (3, "bad_value"), (4, "bad_value")],
    )


def test_jsonl_encoding_round_trips_readings(spark, small_tables):
    def decode_row(row):
        device_id, ts, value = json.loads(row.line).values()
        return (
            row.batch_id,
            row.pos,
            device_id,
            naive_utc(ts.removesuffix("+00:00")),
            value,
        )

    encoded = queries.jsonl_encode(spark, small_tables).collect()
    assert_rows(
        queries.batch_flatten(spark, small_tables).drop("dt"), map(decode_row, encoded)
    )
