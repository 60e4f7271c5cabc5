"""Tests for hot-key splitting and operators that shuffle on high-cardinality keys. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from fleetlake import schemas
from fleetlake.operators import reading_health, series
from fleetlake.operators.grouping import split_hot_keys
from fleetlake.settings import SLICE_ROWS, TASK_ROWS
from tests.support import INF, NAN, assert_rows, naive_utc, make_df, jan

NOON = naive_utc("2024-01-01 12:00")
LATER = naive_utc("2024-01-01 12:30")


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("size", [50_000, 200_000])
def test_partition_size_is_bounded_regardless_of_row_count_and_skew(
    spark, setting, size
):
    setting(SLICE_ROWS.key, 1_000)
    setting(TASK_ROWS.key, 4_000)
    df = spark.range(size).select(when(col("id") % 5 != 0, col("id")).alias("key"))
    groups = split_hot_keys(df, "key")
    assert_rows(groups.crowded.groupBy("key").count(), [(None, size // 5)])
    assert groups.ordinary.count() == size - size // 5
    assert max_partition_size(groups.ordinary) < 4_500


def test_only_hottest_keys_are_split_and_no_rows_are_lost(spark, monkeypatch):
    monkeypatch.setattr("fleetlake.operators.grouping.MAX_CROWDS", 2)
    groups = split_hot_keys(
        make_df(
            spark, "key int", [(size,) for size in (1, 50, 60, 70) for _ in range(size)]
        ),
        "key",
    )
    assert_rows(groups.crowded.groupBy("key").count(), [(60, 60), (70, 70)])
    assert_rows(groups.ordinary.groupBy("key").count(), [(1, 1), (50, 50)])


@pytest.mark.parametrize("crowd_size", [1, 4, 1_000])
def test_conflicting_readings_are_independent_of_hot_key_threshold(
    spark, setting, crowd_size
):
    setting(SLICE_ROWS.key, crowd_size)
    rows = [
        ("a", NOON, value, jan(day))
        for day, value in enumerate([None, 2.0, 0.0, -1.0, -0.0, 2.0, NAN], 1)
    ]
    rows += [("a", LATER, value, jan(1)) for value in (0.0, -0.0, 0.0, 0.0, NAN, None)]
    rows += [("A", NOON, 9.0, jan(1)), ("", NOON, INF, None), ("", NOON, -INF, jan(3))]
    rows += [
        (*key, value, jan(1))
        for key in ((None, NOON), ("a", None))
        for value in (1.0, 2.0)
    ]
    expected = [
        ("a", NOON, 5, 3, -1.0, 2.0, jan(2), jan(6)),
        ("", NOON, 2, 2, -INF, INF, jan(3), jan(3)),
    ]
    assert_rows(
        reading_health.find_conflicting_readings(make_df(spark, schemas.RAW, rows)),
        expected,
    )
    assert_rows(
        reading_health.find_conflicting_readings(make_df(spark, schemas.RAW, [])), []
    )


@pytest.mark.parametrize(
    ("crowd_size", "copies"), [(1, 1), (4, 1), (1_000, 1), (100, 10)]
)
def test_hourly_aggregates_are_independent_of_shuffle_strategy(
    spark, setting, crowd_size, copies
):
    setting(SLICE_ROWS.key, crowd_size)
    points = [("a", NOON, value) for value in (4.0, 2.0, -1.0, NAN, None)] + [
        ("a", LATER, 0.0),
        ("a", LATER, 3.0),
    ]
    points += [
        ("A", LATER, INF),
        ("", naive_utc("1969-12-31 23:59:59"), 1.0),
        (None, NOON, 1.0),
        ("a", None, 1.0),
    ]
    expected = [
        ("a", NOON, 4 * copies, 2.25, 0.0, 4.0, 2.0, 3.0),
        ("A", NOON, copies, *[INF] * 5),
        ("", naive_utc("1969-12-31 23:00"), copies, *[1.0] * 5),
    ]
    rows = [(*point, jan(1)) for point in points] * copies
    assert_rows(series.hourly_downsample(make_df(spark, schemas.RAW, rows)), expected)
    assert_rows(series.hourly_downsample(make_df(spark, schemas.RAW, [])), [])


def test_hourly_downsample_supports_streaming_input(spark, tmp_path):
    assert series.hourly_downsample(
        spark.readStream.schema(schemas.RAW).parquet(str(tmp_path))
    ).isStreaming
