"""Small synthetic test tables with many edge cases that are rare in real traffic.

The data is skewed: one device accounts for a third of it. Timestamps lie on a coarse grid, so ties and gaps of exactly
6, 24 and 72 hours are common. Values repeat, and include nulls, NaN, infinities and signed zeros.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

START = datetime(2024, 1, 8, tzinfo=UTC)
DEVICES = [
    "",
    " ",
    "a",
    "A",
    " a ",
    "a\t",
    "7",
    "é",
    "É",
    "～",
    "\U0001f321",
    'x"\\/=y',
    "long" * 75,
]
DEVICES += [f"d{index}" for index in range(8)]
EDGE_CASE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -999.0,
    1e6,
    1e6 + 1,
    2.5e19,
    3.4e38,
    1.005,
    4294967295.0,
]

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
NUMBER = pa.float64()
COUNT = pa.int64()
DATE = pa.date32()
SCHEMAS = {
    "raw_readings": {"device_id": TEXT, "ts": TIMESTAMP, "value": NUMBER, "dt": DATE},
    "ingest_requests": {"batch_id": TEXT, "received_at": TIMESTAMP, "body": TEXT},
    "lake_objects": {"object_key": TEXT, "written_at": TIMESTAMP, "content": TEXT},
    "daily_summary": {
        "device_id": TEXT,
        "dt": DATE,
        "count": COUNT,
        "avg_val": NUMBER,
        "min_val": NUMBER,
        "max_val": NUMBER,
        "processed_at": TIMESTAMP,
    },
    "client_records": {
        "record_id": COUNT,
        "device_id": TEXT,
        "ts": TEXT,
        "value": NUMBER,
        "location": TEXT,
        "status": TEXT,
    },
    "run_launches": {
        "run_id": COUNT,
        "started_at": TIMESTAMP,
        "process_date": TEXT,
        "env": TEXT,
    },
}


class RandomDataGenerator(random.Random):
    def rarely(self, rare_values, default, probability=0.05):
        return self.choice(rare_values) if self.random() < probability else default

    def device(self):
        return self.rarely(["hot"], self.choice(DEVICES), 1 / 3)

    def instant(self):
        grid_ts = START + timedelta(hours=3 * self.randrange(150))
        jittered_ts = grid_ts + self.rarely(
            [timedelta(microseconds=1), timedelta(minutes=-47)], timedelta(), 0.3
        )
        return self.rarely(
            [jittered_ts.replace(year=year) for year in (1, 1969)], jittered_ts, 0.004
        )

    def value(self):
        return self.rarely(
            [-1.0, 1.01, 300.0, round(self.uniform(-5, 50), 2)], 1.0, 0.35
        )

    def time_text(self):
        ts = self.instant()
        local_ts = ts.astimezone(
            timezone(timedelta(minutes=self.choice([330, -300, 0, 1200])))
        )
        naive_ts = ts.replace(tzinfo=None)
        return self.choice(
            [
                local_ts.isoformat(),
                naive_ts.isoformat(" "),
                f"{naive_ts.isoformat(timespec='microseconds')}999Z",
            ]
        )


def _generate_raw_readings(rng):
    rows = []
    for _ in range(3000):
        ts = rng.instant()
        dt = max(ts.date(), START.date()) + timedelta(days=rng.rarely([-1, 1, 5], 0))
        device_id = rng.rarely([None], rng.device(), 0.003)
        rows.append(
            (
                device_id,
                rng.rarely([None], ts),
                rng.rarely(EDGE_CASE_VALUES, rng.value()),
                dt,
            )
        )
    return rows + rng.choices(rows, k=200) + [("hot", START, 2.0, START.date())] * 500


def _generate_reading(rng):
    ts = rng.instant()
    reading = {
        "device_id": rng.device(),
        "ts": rng.rarely(
            [int(ts.timestamp()), ts.timestamp() + 0.25, 1705312800123],
            rng.time_text(),
            0.3,
        ),
        "value": rng.rarely([str(rng.value()), 0, -0.0, 1e30, "1e2"], rng.value(), 0.2),
        rng.choice(["status", "Status", "Value", "a.b"]): rng.choice(
            ["error", "ok", None, 1, True, [], {"ts": 1}]
        ),
    }
    field = rng.choice(["device_id", "ts", "value"])
    malformed = [
        None,
        7,
        [],
        {**reading, field: None},
        {**reading, field: {}},
        {**reading, "value": "NaN"},
    ]
    malformed += [
        {name: value for name, value in reading.items() if name != field},
        {**reading, "device_id": 7},
    ]
    return rng.rarely(malformed, reading)


def _generate_ingest_requests(rng):
    bodies = [
        json.dumps(
            {"metrics": [_generate_reading(rng) for _ in range(rng.randrange(4))]}
        )
        for _ in range(150)
    ]
    valid_body = json.dumps({"metrics": [{"device_id": "hot", "ts": 0, "value": 1}]})
    bodies += [
        None,
        "",
        "{}",
        "[]",
        "null",
        '{"metrics":null}',
        '{"metrics":{}}',
        valid_body[:-1],
        valid_body * 2,
        f"{valid_body}]",
    ]
    bodies += rng.choices(bodies, k=20) + [valid_body] * 80
    return [
        (f"b{index}", max(rng.instant(), START), body)
        for index, body in enumerate(bodies)
    ]


def _generate_line(rng):
    reading = {
        "device_id": rng.device(),
        "ts": rng.instant().isoformat(),
        "value": rng.value(),
    }
    extra_fields = [
        {"n": 1},
        {"N": []},
        {"mix": 1},
        {"mix": 1.0},
        {"any": "x"},
        {"any": 2},
        {"no": None},
        {"dt": 3},
    ]
    overrides = [rng.choice(extra_fields), {"ts": rng.time_text()}, {"value": None}]
    nonstandard = [{"device_id": "a"}, *(reading | override for override in overrides)]
    return rng.rarely(
        ["", " \t"],
        json.dumps(rng.rarely(nonstandard, reading, 0.3), separators=(",", ":")),
    )


def _generate_lake_objects(rng):
    bad_lines = [
        "{",
        "[]",
        "\ufeffx",
        "{}{}",
        '{"device_id":7}',
        '{"value":"1"}',
        '{"ts":"2024-02-30T00:00:00Z"}',
    ]
    rows = []
    for index in range(150):
        file_ts = max(rng.instant(), START)
        lines = [_generate_line(rng) for _ in range(rng.randrange(5))]
        if file_ts.day in (9, 18):
            lines.insert(1, rng.choice(bad_lines))
        line_ending = rng.rarely(["\r\n"], "\n", 0.2)
        name = f"metrics-{file_ts:%Y%m%dT%H%M%SZ}-{index:08x}.jsonl"
        name = rng.rarely(
            [f"sub/{name}", f"_{index}", name.replace("2024", "2023", 1)], name, 0.1
        )
        partition_dir = f"raw/dt={file_ts.date()}"
        partition_dir = rng.rarely(
            [
                f"old/{partition_dir}",
                partition_dir.upper(),
                "raw/dt=2024-02-30",
                f"{partition_dir}x",
            ],
            partition_dir,
        )
        written_at = file_ts + rng.rarely([timedelta(days=3)], timedelta(), 0.2)
        rows.append(
            (
                f"{partition_dir}/{name}",
                written_at,
                line_ending.join(lines) + rng.choice([line_ending, ""]),
            )
        )
    return rows


def _generate_daily_summary(rng):
    rows = []
    for offset in set(range(50)) - {10, 11, 30}:
        dt = date(2023, 12, 1) + timedelta(days=offset)
        processed_at = datetime(dt.year, dt.month, dt.day, tzinfo=UTC) + timedelta(
            hours=rng.choice([21, 27])
        )
        for index, device_id in enumerate(["hot", *DEVICES]):
            if rng.random() < (0.5 if index % 3 == 2 else 0.95):
                avg_val = (
                    1.0
                    if index == 1
                    else index // 2 + 20.0 * (offset > 2 * index) + rng.randrange(3)
                )
                base_stats = (avg_val, avg_val / 2, avg_val + rng.random())
                stats = (
                    rng.rarely([None, NAN, 3.4e38, -1.0], value) for value in base_stats
                )
                rows.append(
                    (
                        device_id,
                        dt,
                        rng.rarely([0], rng.randrange(1, 30)),
                        *stats,
                        processed_at,
                    )
                )
    return rows


def _generate_client_records(rng):
    def generate_record(record_id):
        device_id = rng.device()
        return (
            record_id,
            rng.rarely([None], device_id),
            rng.rarely(
                [None, "", "T10:00:00", "2024-01-32T00:00:00Z", "2024-01-15T24:00:00"],
                rng.time_text(),
            ),
            rng.rarely(EDGE_CASE_VALUES, rng.value()),
            rng.rarely(
                [None, "", "Port", "port"], "Hill" if device_id < "d" else "Vale", 0.2
            ),
            rng.choice(["ok", "ok", "warn", "error", "OK", None]),
        )

    return [
        generate_record(record_id) for record_id in rng.sample(range(-100, 5000), 1200)
    ]


def _generate_run_launches(rng):
    process_dates = [
        None,
        "",
        " ",
        "2024-01-15",
        "2024-01-12",
        "2024-02-30",
        "2024-1-5",
        "20240115",
        "2030-01-01",
    ]
    environments = [None, "", "PROD", "dev"]
    return [
        (
            run_id,
            max(rng.instant(), START),
            rng.choice(process_dates),
            rng.choice(environments),
        )
        for run_id in range(40)
    ]


def tables(seed=1):
    """Generate the rows of every table, keyed by table name."""
    rng = RandomDataGenerator(seed)
    return {
        "raw_readings": _generate_raw_readings(rng),
        "ingest_requests": _generate_ingest_requests(rng),
        "lake_objects": _generate_lake_objects(rng),
        "daily_summary": _generate_daily_summary(rng),
        "client_records": _generate_client_records(rng),
        "run_launches": _generate_run_launches(rng),
    }


def write_tables(output_dir, rows_by_table):
    """Write every table to `output_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
