import random
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake import schemas
from fleetlake.operators.rollup import daily_rollup, deduplicated_rollup
from fleetlake.sources.tables import Tables
from tests.support import INF, NAN, assert_rows, naive_utc, make_df, jan


def run_rollup(spark, values_by_device):
    rows = [
        (device, None, value, jan(15))
        for device, values in values_by_device.items()
        for value in values
    ]
    return daily_rollup(make_df(spark, schemas.RAW, rows)).drop("dt")


def test_invalid_values_are_filtered_before_aggregation(spark):
    values = {
        "a": [10.0, 20.0, 20.0, -5.0],
        "b": [0.0, None],
        "c": [-0.01],
        "e": [NAN, 3.0],
        None: [1.0, 2.0],
    }
    assert_rows(
        run_rollup(spark, values),
        [
            ("a", 3, 16.67, 10.0, 20.0),
            ("b", 1, 0.0, 0.0, 0.0),
            ("e", 1, 3.0, 3.0, 3.0),
            (None, 2, 1.5, 1.0, 2.0),
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_mean_uses_exact_decimal_arithmetic(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    cases = {
        "tie": ([1.0, 1.01], 1.01),
        "just below a tie": ([1.0049999999999997], 1.0),
        "eighteen places": ([0.004999999999999999], 0.0),
        "tie of long fractions": ([1.0000001, 1.0099999], 1.01),
        "tie of large values": ([4294967295.0, 0.01], 2147483647.51),
        "only the mean is rounded": ([0.123, 0.456], 0.29),
        "sum beyond decimals": ([8e18] * 20, 8e18),
        "huge": ([1e30, 1.0], 5e29),
        "sum beyond doubles": ([1.5e308, 1.5e308], 1.5e308),
        "tiny": ([5e-324], 0.0),
        "infinite": ([INF, 1.0], INF),
    }
    means_df = run_rollup(
        spark, {name: values for name, (values, _) in cases.items()}
    ).select("device_id", "avg_val")
    assert_rows(means_df, [(name, mean) for name, (_, mean) in cases.items()])


def test_mean_of_large_values_is_independent_of_row_order(spark):
    rng = random.Random(0)
    groups = [[1e19] + [10001.0] * 999]
    groups += [
        [10 ** rng.uniform(exp - span, exp) for _ in range(200)]
        for exp in (20, 308)
        for span in (3, 90)
    ]
    orderings = [
        (sorted(values), sorted(values, reverse=True), rng.sample(values, len(values)))
        for values in groups
    ]
    rows = [
        (str(i), None, value, jan(day))
        for i, group_orderings in enumerate(orderings)
        for day, values in enumerate(group_orderings, start=1)
        for value in values
    ]
    means_df = (
        daily_rollup(spark.createDataFrame(rows, schemas.RAW))
        .select("device_id", "avg_val")
        .distinct()
    )
    exact_means = [
        float(sum(Fraction(repr(value)) for value in values) / len(values))
        for values in groups
    ]
    assert_rows(
        means_df,
        [(str(i), mean) for i, mean in enumerate(exact_means)],
        tolerance=5e-16,
    )


VALUES = st.builds(
    lambda unscaled, scale: unscaled / 10**scale,
    st.integers(0, 10**7),
    st.integers(0, 6),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(VALUES, min_size=1, max_size=4), min_size=40, max_size=80))
def test_mean_matches_rational_arithmetic(spark, groups):
    def mean(values):
        return (
            floor(
                sum(Fraction(repr(value)) for value in values) / len(values) * 100
                + Fraction(1, 2)
            )
            / 100
        )

    by_device = {str(i): values for i, values in enumerate(groups)}
    expected = [
        (device, len(values), mean(values), min(values), max(values))
        for device, values in by_device.items()
    ]
    assert_rows(run_rollup(spark, by_device), expected)


def test_rollup_is_independent_of_partitioning(spark, medium_tables):
    readings_df = Tables(spark, medium_tables).readings()
    assert_rows(
        daily_rollup(readings_df.repartition(13)), daily_rollup(readings_df).collect()
    )


def test_duplicate_reading_is_counted_once_on_earliest_day(spark):
    noon = naive_utc("2024-01-15 12:00")
    rows = [
        ("a", noon, 1.0, jan(16)),
        ("a", noon, 1.0, jan(15)),
        ("a", noon, 3.0, jan(15)),
    ]
    rows += [("b", None, 1.0, jan(15))] * 2
    assert_rows(
        deduplicated_rollup(make_df(spark, schemas.RAW, rows)),
        [("a", jan(15), 2, 2.0, 1.0, 3.0), ("b", jan(15), 2, 1.0, 1.0, 1.0)],
    )
