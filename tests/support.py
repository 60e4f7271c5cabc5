"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from fleetlake.storage import local_frame

NAN, INF = math.nan, math.inf


def naive_utc(text):
    """Parse a UTC timestamp as a naive datetime, matching what Spark returns."""
    return datetime.fromisoformat(text)


def aware_utc(text):
    """Parse a UTC timestamp as a timezone-aware datetime, for use as an argument."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def jan(day):
    return date(2024, 1, day)


def body(*readings):
    """A request body from `(device_id, ts, value)` tuples."""
    return json.dumps(
        {
            "metrics": [
                dict(zip(("device_id", "ts", "value"), reading)) for reading in readings
            ]
        }
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, spread across several partitions."""
    columns = StructType.fromDDL(schema).names
    return local_frame(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    ).repartition(3)


def table(tables_dir, name):
    """Read an exported Parquet table as a list of dictionaries."""
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def put(path, content):
    """Write text to a file without newline translation, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def data_files(directory):
    """Map each non-hidden file under a directory to its modification time in nanoseconds."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    visible_paths = (
        path
        for path in paths
        if not any(part[0] in "._" for part in path.relative_to(directory).parts)
    )
    return {str(path): path.stat().st_mtime_ns for path in visible_paths}


def _sort_rows(rows):
    def sort_key(row):
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [
            (value != value, value if value == value else 0)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def assert_rows(actual, expected, tolerance=0.0):
    """Assert that a DataFrame or list contains exactly the expected rows, ignoring order."""
    actual = _sort_rows(actual if isinstance(actual, list) else actual.collect())
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
