from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetlake.functions import times
from tests.support import assert_rows, naive_utc, make_df

VALID_TIMESTAMPS = {
    "2024-01-15T10:00:00Z": "2024-01-15T10:00:00+00:00",
    "2024-01-15 10:00:00": "2024-01-15T10:00:00+00:00",
    "2024-01-15T01:30:00+08:00": "2024-01-14T17:30:00+00:00",
    "2024-01-15T00:00:00-00:30": "2024-01-15T00:30:00+00:00",
    "2024-01-15T23:59:00+23:59": "2024-01-15T00:00:00+00:00",
    "2024-01-15T10:00:00.120Z": "2024-01-15T10:00:00.120000+00:00",
    "2024-01-15T10:00:00.999999999999": "2024-01-15T10:00:00.999999+00:00",
    "2024-01-15T10:00:00.0000009Z": "2024-01-15T10:00:00+00:00",
    "2024-02-29T00:00:00Z": "2024-02-29T00:00:00+00:00",
    "2024-03-10T02:30:00": "2024-03-10T02:30:00+00:00",
    "2024-11-03T09:30:00": "2024-11-03T09:30:00+00:00",
    "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59.500000+00:00",
    "1582-10-10T00:00:00Z": "1582-10-10T00:00:00+00:00",
    "0001-01-01T00:00:00Z": "0001-01-01T00:00:00+00:00",
    "9999-12-31T23:59:59.999999Z": "9999-12-31T23:59:59.999999+00:00",
}

# Intentionally malformed test inputs.
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2024",
    "2024-01-15",
    "T10:00:00",
    " 2024-01-15T10:00:00Z",
    "2024-01-15T10:00:00Z\n",
    "2024-01-15T10:00:00.Z",
    "2024-01-15T10:00:00 Europe/Paris",
    "2023-02-29T00:00:00Z",
    "2024-01-15T24:00:00Z",
    "2024-01-15T23:59:60Z",
    "2024-01-15T10:00:00+24:00",
    "２０２４-01-15T10:00:00Z",
    "0000-06-01T00:00:00Z",
    "0001-01-01T00:00:00+00:01",
    "9999-12-31T23:59:59-00:01",
]


def normalize_timestamps(spark, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return df.select(
        "text",
        times.format_iso_timestamp(
            times.micros_to_timestamp(times.parse_iso_micros(col("text")))
        ),
    )


def test_valid_timestamps_are_normalized_to_utc(spark):
    assert_rows(normalize_timestamps(spark, VALID_TIMESTAMPS), VALID_TIMESTAMPS.items())


def test_invalid_timestamps_parse_to_null(spark):
    assert_rows(
        normalize_timestamps(spark, INVALID_TIMESTAMPS),
        [(text, None) for text in INVALID_TIMESTAMPS],
    )


ZONES = st.integers(-1439, 1439).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1), timezones=ZONES),
        min_size=30,
        max_size=60,
    )
)
def test_normalization_matches_python_datetime(spark, timestamps):
    expected = [
        (ts.isoformat(), ts.astimezone(timezone.utc).isoformat()) for ts in timestamps
    ]
    assert_rows(normalize_timestamps(spark, [text for text, _ in expected]), expected)


def test_day_hour_and_compact_format_use_utc(spark):
    df = make_df(
        spark,
        "ts timestamp",
        [
            (naive_utc("2024-02-01 00:00:00"),),
            (naive_utc("1969-12-31 23:59:59.999999"),),
        ],
    )
    assert_rows(
        df.select(
            times.utc_day("ts"),
            times.hour_start("ts"),
            times.format_compact_timestamp("ts"),
        ),
        [
            (date(2024, 2, 1), naive_utc("2024-02-01 00:00"), "20240201T000000Z"),
            (date(1969, 12, 31), naive_utc("1969-12-31 23:00"), "19691231T235959Z"),
        ],
    )
