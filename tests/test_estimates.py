from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt

import pytest

from fleetlake import schemas
from fleetlake.operators.estimates import sample_per_device
from fleetlake.plans import readings as queries
from fleetlake.sources.tables import Tables
from tests.support import INF, assert_rows, make_df, jan, table


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def kept(tables_dir):
    return [
        row
        for row in table(tables_dir, "raw_readings")
        if row["value"] is not None and row["value"] >= 0
    ]


def test_approx_active_devices_is_within_tolerance(spark, folder):
    device_days = {
        (row["dt"], row["device_id"])
        for row in kept(folder)
        if row["device_id"] is not None
    }
    actual = queries.approx_active_devices(spark, folder).collect()
    assert sorted(row.dt for row in actual) == sorted({dt for dt, _ in device_days})
    for day, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 7, INF)):
            exact = len(
                {
                    device
                    for dt, device in device_days
                    if 0 <= (day - dt).days < window_days
                }
            )
            assert abs(estimate - exact) <= 0.03 * exact


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    values_by_day = defaultdict(list)
    for row in kept(folder):
        if row["value"] < INF:
            values_by_day[row["dt"]].append(row["value"])
    actual = queries.approx_daily_quantiles(spark, folder).collect()
    assert {row.dt: row.readings for row in actual} == {
        day: len(values) for day, values in values_by_day.items()
    }
    for day, count, *estimates in actual:
        values, tolerance = sorted(values_by_day[day]), 0.002 * count + 1
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= quantile * count
                <= bisect_right(values, estimate) + tolerance
            )


def test_sample_is_deterministic_subset_of_input(spark, folder):
    readings = Tables(spark, folder).readings()
    rows = [row for row in readings.collect() if row.device_id is not None]
    row_counts = Counter(row.device_id for row in rows)
    sample = queries.sample_readings_per_device(spark, folder).collect()

    assert Counter(row.device_id for row in sample) == {
        device: min(count, 20) for device, count in row_counts.items()
    }
    assert all(
        row.weight == row_counts[row.device_id] / min(row_counts[row.device_id], 20)
        for row in sample
    )

    def normalize_row(row):
        return row.device_id, row.ts, repr(0.0 if row.value == 0 else row.value), row.dt

    assert Counter(map(normalize_row, sample)) <= Counter(map(normalize_row, rows))

    expected_per_day = Counter()
    sampled_per_day = Counter(row.dt for row in sample)
    for row in rows:
        expected_per_day[row.dt] += min(1, 20 / row_counts[row.device_id])
    assert all(
        abs(sampled_per_day[day] - mean) <= 4 * sqrt(mean) + 1
        for day, mean in expected_per_day.items()
    )
    assert_rows(sample_per_device(readings.repartition(7)), sample)


def test_duplicates_are_sampled_with_same_probability_as_other_rows(spark):
    values = [0.0] * 30 + [float(i) for i in range(1, 11)]
    rows = [
        (f"d{device}", None, value, jan(1))
        for device in range(1000)
        for value in values
    ]
    sample = sample_per_device(make_df(spark, schemas.RAW, rows), size=4)
    assert sample.filter("value = 0").count() / 4000 == pytest.approx(0.75, abs=0.025)
