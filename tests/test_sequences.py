"""Compare sliced window operations with plain Python, from one slice per key down to one slice per row."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    first,
    floor,
    lead,
    lit,
    spark_partition_id,
)

from fleetlake.operators import sequences
from fleetlake.operators.sequences import Sequences, asof_join, values_at_ranks
from fleetlake.settings import SLICE_ROWS, TASK_ROWS
from tests.support import assert_rows, make_df

RNG = random.Random(5)
SERIES = {
    "hot": [RNG.choice([1, 1, 1, 1, 2, 3]) for _ in range(300)],
    "constant": [4] * 60,
    "": [2, 1, 1],
    "single": [7],
}


@pytest.fixture(params=[1, 12, 100, 10**9])
def rows(request, spark, setting):
    setting(SLICE_ROWS.key, request.param)
    records = [
        (key, time, value)
        for key, values in SERIES.items()
        for time, value in enumerate(values)
    ]
    return make_df(spark, "key string, time long, value long", records)


def test_window_functions_see_neighbouring_rows(rows):
    def build_columns(window):
        return {
            "around": F.sum("value").over(window.rowsBetween(-4, 2)),
            "next": lead("value").over(window),
        }

    expected = [
        (
            key,
            time,
            value,
            sum(values[max(time - 4, 0) : time + 3]),
            [*values, None][time + 1],
        )
        for key, values in SERIES.items()
        for time, value in enumerate(values)
    ]
    assert_rows(
        Sequences(rows, ["key"], ["time"]).with_neighbours(
            build_columns, before=4, after=2
        ),
        expected,
    )


def test_running_sums(rows):
    summed_df = Sequences(rows, ["key"], ["time"]).with_running_sum(
        col("value"), "so_far", "total"
    )
    expected = [
        (key, time, running_sum, sum(values))
        for key, values in SERIES.items()
        for time, running_sum in enumerate(accumulate(values))
    ]
    assert_rows(summed_df.drop("value"), expected)


@pytest.mark.parametrize("min_length", [1, 5])
def test_runs_group_consecutive_equal_values(rows, min_length):
    expected = []
    for key, values in SERIES.items():
        for run_no, (value, run) in enumerate(
            groupby(range(len(values)), values.__getitem__), start=1
        ):
            run = list(run)
            next_start = run[-1] + 1 if run[-1] + 1 < len(values) else None
            if len(run) >= min_length:
                expected.append(
                    (key, run_no, value, run[0], run[-1], next_start, len(run))
                )
    assert_rows(
        Sequences(rows, ["key"], ["time"]).runs("value", min_length=min_length),
        expected,
    )


def test_values_at_ranks(rows):
    scaled_df = rows.withColumn("value", col("value") * (col("time") % 17))
    result_df = values_at_ranks(
        scaled_df,
        ["key"],
        "value",
        lambda size: {"third": ceil(size / 3), "last": size},
    )
    ordered = {
        key: sorted(value * (time % 17) for time, value in enumerate(values))
        for key, values in SERIES.items()
    }
    assert_rows(
        result_df,
        [(key, len(v), v[(len(v) - 1) // 3], v[-1]) for key, v in ordered.items()],
    )


def test_asof_join_matches_latest_earlier_event(rows):
    def match(values, probe_time):
        events = [(time // 2, value) for time, value in enumerate(values) if value > 1]
        return max(
            (event for event in events if 0 < probe_time - event[0] <= 3),
            default=(None, None),
        )

    probe_df = rows.withColumn("moment", floor(col("time") / 2))
    joined_df = asof_join(
        probe_df,
        probe_df.filter("value > 1"),
        probe_id="time",
        key="key",
        moment="moment",
        payload="value",
        within=3,
    )
    expected = [
        (key, time, *match(values, time // 2))
        for key, values in SERIES.items()
        for time in range(len(values))
    ]
    assert_rows(joined_df.select("key", "time", "match.*"), expected)


def slice_sizes(df):
    sliced_df = Sequences(df, ["key"], ["id"]).with_neighbours(
        lambda window: {"start": first("id").over(window)}
    )
    return [row["count"] for row in sliced_df.groupBy("start").count().collect()]


def test_hot_key_is_split_into_small_window_partitions(spark, setting):
    setting(SLICE_ROWS.key, 200)
    assert max(slice_sizes(spark.range(50_000).withColumn("key", lit("hot")))) < 2_500


def test_slice_boundary_count_is_capped(spark, setting, monkeypatch):
    setting(SLICE_ROWS.key, 1)
    monkeypatch.setattr(sequences, "MAX_CUTS", 7)
    sizes = slice_sizes(spark.range(5_000).withColumn("key", lit("hot")))
    assert (len(sizes), sum(sizes)) == (8, 5_000)


@pytest.mark.parametrize(
    ("size", "keys", "max_cuts"),
    [
        (20_000, 1, 10**5),
        (80_000, 1, 10**5),
        (80_000, 40_000, 10**5),
        (80_000, 800, 200),
    ],
)
def test_partition_size_stays_bounded_as_input_grows(
    spark, setting, monkeypatch, size, keys, max_cuts
):
    setting(SLICE_ROWS.key, 200)
    setting(TASK_ROWS.key, 2_000)
    monkeypatch.setattr(sequences, "MAX_CUTS", max_cuts)
    df = spark.range(size).withColumn("key", col("id") % keys)
    summed_df = Sequences(df, ["key"], ["id"], merge=[]).with_running_sum(
        col("copies"), "so_far", "total"
    )
    sizes = [
        row["count"]
        for row in summed_df.filter("so_far > 0")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == size
    assert max(sizes) < 5_000


@pytest.mark.parametrize("slice_rows", [1, 200, 10**9])
def test_duplicates_are_merged_regardless_of_frequency(spark, setting, slice_rows):
    setting(SLICE_ROWS.key, slice_rows)
    groups = {
        ("a", 1): [1.0, 2.0],
        ("a", 2): [1.0, 1.0, 4.0] * 1_000,
        ("a", 3): [5.0],
        ("b", 2): [7.0] * 3,
    }
    records = [
        (*group_key, value) for group_key, values in groups.items() for value in values
    ]
    df = make_df(spark, "key string, time long, value double", records)
    merged = Sequences(df, ["key"], ["time"], merge=[avg("value").alias("value")])
    assert_rows(
        merged.with_running_sum(col("copies"), "so_far", "total").drop("total"),
        [
            ("a", 1, 2, 1.5, 2),
            ("a", 2, 3_000, 2.0, 3_002),
            ("a", 3, 1, 5.0, 3_003),
            ("b", 2, 3, 7.0, 3),
        ],
    )


@pytest.mark.parametrize("copies", [1, 500])
def test_positive_and_negative_zero_are_same_sort_key(spark, copies):
    df = make_df(
        spark,
        "key string, value double",
        [("a", 0.0)] * copies + [("a", -0.0), ("a", 1.0)],
    )
    summed_df = Sequences(df, ["key"], ["value"], merge=[]).with_running_sum(
        col("copies"), "so_far", "total"
    )
    assert_rows(summed_df.select("value", "copies"), [(0.0, copies + 1), (1.0, 1)])
