"""Boundary-condition tests that check queries on small inputs against hand-computed results.

All rows are synthetic.
"""

import json
from datetime import date, timedelta

import pytest

from fleetlake.plans import daily, fleet, ingest, lake, models, readings, streams
from tests.awkward import write_tables
from tests.support import INF, NAN, assert_rows, naive_utc, body, jan

MICROSECOND = timedelta(microseconds=1)
# EARLY sorts before LATE by code point, but after it by UTF-16 code unit.
EARLY, LATE = "～", "\U0001f321"


def at_hour(hours):
    """Return the timestamp `hours` hours after 2024-01-01 00:00 UTC."""
    return naive_utc("2024-01-01") + timedelta(hours=hours)


def make_hourly_readings(device, values):
    """Build one reading per value, spaced one hour apart."""
    return [(device, at_hour(hour), value, jan(1)) for hour, value in enumerate(values)]


def summary_row(device, day, avg=1.0, count=1):
    return (device, jan(day), count, avg, avg, avg, at_hour(0))


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_rows(
            query(spark, write_tables(tmp_path, tables)), expected, tolerance=1e-12
        )

    return assert_query_result


def test_hourly_downsample_uses_half_open_windows_and_breaks_ties_by_value(expect):
    points = [
        (at_hour(0), 4.0),
        (at_hour(0), 2.0),
        (at_hour(1) - MICROSECOND, 0.0),
        (at_hour(1) - MICROSECOND, 3.0),
    ]
    points += [(at_hour(1), 7.0), (at_hour(1), -1.0)]
    expected = [
        ("a", at_hour(0), 4, 2.25, 0.0, 4.0, 2.0, 3.0),
        ("a", at_hour(1), 1, 7.0, 7.0, 7.0, 7.0, 7.0),
    ]
    expect(
        readings.hourly_downsample,
        expected,
        raw_readings=[("a", *point, jan(1)) for point in points],
    )


def test_interpolation_fills_gap_of_exactly_six_hours(expect):
    points = [
        (at_hour(21), 0.0),
        (at_hour(27), 4.0),
        (at_hour(27), 8.0),
        (at_hour(33) + MICROSECOND, 9.0),
        (at_hour(30), 1e6 + 1),
    ]
    expected = [
        ("a", at_hour(21 + step), float(step), 0 < step < 6) for step in range(7)
    ]
    expect(
        readings.hourly_interpolation,
        expected,
        raw_readings=[("a", *point, jan(1)) for point in points],
    )


def test_time_weighted_mean_splits_at_midnight_and_caps_forward_fill_at_six_hours(
    expect,
):
    rows = [
        ("a", at_hour(22), 10.0, jan(1)),
        ("a", at_hour(25), 20.0, jan(1)),
        ("a", at_hour(42), 0.0, jan(1)),
    ]
    expected = [("a", jan(1), 7200.0, 10.0), ("a", jan(2), 13 * 3600.0, 10.0)]
    expect(readings.time_weighted_daily_mean, expected, raw_readings=rows)


def test_percentiles_use_nearest_rank_rounded_up(expect):
    rows = make_hourly_readings(
        "twenty", [*range(1, 21), INF, -1]
    ) + make_hourly_readings("one more", range(1, 22))
    expected = [
        ("twenty", jan(1), 20, 1.0, 10.0, 19.0),
        ("one more", jan(1), 21, 2.0, 11.0, 20.0),
    ]
    expect(readings.daily_device_percentiles, expected, raw_readings=rows)


def test_spike_requires_twenty_varying_prior_readings_and_z_score_above_four(expect):
    baseline = [15, 5, 13, 7, 12, 8] + [10] * 14
    rows = (
        make_hourly_readings("up", [*baseline, 18.5])
        + make_hourly_readings("down", [*baseline, 1.5])
        + make_hourly_readings("near", [*baseline, 17.99])
    )
    rows += make_hourly_readings("young", [*baseline[1:], 99]) + make_hourly_readings(
        "flat", [10] * 20 + [99]
    )
    expected = [
        ("up", at_hour(20), 18.5, 10.0, 2.0, 4.25),
        ("down", at_hour(20), 1.5, 10.0, 2.0, -4.25),
    ]
    expect(readings.reading_spikes, expected, raw_readings=rows)


def test_stuck_sensor_run_requires_five_equal_readings_excluding_duplicates(expect):
    rows = (
        make_hourly_readings("a", [1, 7, 7, -1, 7, 7, 7, 1])
        + make_hourly_readings("b", [7] * 4)
        + make_hourly_readings("b", [7])
    )
    expect(
        readings.stuck_sensor_runs,
        [("a", at_hour(1), at_hour(6), 7.0, 5)],
        raw_readings=rows,
    )


def test_non_negative_value_ends_episode_unless_timestamp_also_has_negative_value(
    expect,
):
    rows = make_hourly_readings("a", [-1, 5, NAN, 0, -2]) + [
        ("a", at_hour(1), -3.0, jan(2))
    ]
    expected = [
        ("a", at_hour(0), at_hour(1), 2, -3.0, at_hour(3)),
        ("a", at_hour(4), at_hour(4), 1, -2.0, None),
    ]
    expect(readings.negative_value_episodes, expected, raw_readings=rows)


def test_event_day_rolls_over_at_midnight_utc(expect):
    rows = [
        ("a", at_hour(24) - MICROSECOND, 1.0, jan(1)),
        ("a", at_hour(0), 1.01, jan(3)),
        ("a", at_hour(24), 2.0, jan(1)),
    ]
    expected = [
        ("a", jan(1), 2, 1.01, 1.0, 1.01, 1, 0, jan(3)),
        ("a", jan(2), 1, 2.0, 2.0, 2.0, 0, 1, jan(1)),
    ]
    expect(readings.rollup_by_event_day, expected, raw_readings=rows)


def test_each_reading_is_kept_or_dropped_for_exactly_one_reason(expect):
    rows = (
        make_hourly_readings("", [0, -1])
        + make_hourly_readings("lost", [-0.01, None, NAN])
        + make_hourly_readings(None, [3, -3])
    )
    expect(
        readings.cleaning_loss_report,
        [(jan(1), 7, 2, 3, 1, 1, 1, 2, 1)],
        raw_readings=rows,
    )


def test_arrival_lag_can_be_negative_or_null(expect):
    events = [
        ("a", at_hour(24) - MICROSECOND),
        (None, at_hour(0)),
        ("a", at_hour(48)),
        ("a", None),
    ]
    expected = [
        (jan(2), 1, 2, 1, 0.5),
        (jan(2), -1, 1, 1, 0.25),
        (jan(2), None, 1, 1, 0.25),
    ]
    expect(
        readings.arrival_lag_profile,
        expected,
        raw_readings=[(*event, None, jan(2)) for event in events],
    )


def test_conflict_requires_distinct_numeric_values_at_same_timestamp(expect):
    rows = make_hourly_readings("a", [1, 0.0, 5, 5]) * 2 + [
        ("a", at_hour(3) + MICROSECOND, 6.0, jan(1))
    ]
    rows += [
        ("a", at_hour(hour), value, jan(4))
        for hour, value in enumerate([-1.0, -0.0, NAN])
    ]
    expect(
        readings.conflicting_readings,
        [("a", at_hour(0), 3, 2, -1.0, 1.0, jan(1), jan(4))],
        raw_readings=rows,
    )


def test_device_id_variants_differ_only_in_spaces_and_ascii_case(expect):
    rows = [(device, None, None, jan(day)) for device in ("a", "A") for day in (1, 2)]
    rows += [(device, None, None, jan(1)) for device in (" a ", "a\t", "é", "É")]
    expected = [("a", "a", "A", 2, 2), ("A", "a", "A", 2, 2), (" a ", "a", "A", 1, 1)]
    expect(readings.device_id_variants, expected, raw_readings=rows)


def test_device_with_exactly_one_percent_of_readings_is_heavy_hitter(expect):
    devices = ["heavy"] * 3 + [f"d{i}" for i in range(297)] + [None] * 50
    rows = [(device, None, None, jan(1)) for device in devices]
    expect(
        readings.approx_heavy_devices, [(jan(1), "heavy", 3, 300)], raw_readings=rows
    )


def test_ranking_breaks_ties_by_code_point_and_looks_back_one_calendar_day(expect):
    rows = [summary_row(f"d{rank}", 1, 20.0 - rank) for rank in range(1, 10)]
    rows += [summary_row(LATE, 1), summary_row(EARLY, 1), summary_row("nan", 1, NAN)]
    rows += [summary_row(LATE, 2), summary_row(LATE, 4)]
    expected = [
        (jan(1), rank, f"d{rank}", 20.0 - rank, 1, None) for rank in range(1, 10)
    ]
    expected += [
        (jan(1), 10, EARLY, 1.0, 1, None),
        (jan(2), 1, LATE, 1.0, 1, 11),
        (jan(4), 1, LATE, 1.0, 1, None),
    ]
    expect(fleet.top_devices_per_day, expected, daily_summary=rows)


ACTIVE_DAYS = {
    "always": (1, 2, 4, 5, 6),
    "back": (1, 5, 6),
    "gone": (1, 4),
    "new": (5,),
}
ACTIVE_DAY_ROWS = [
    summary_row(device, day, None, 2)
    for device, days in ACTIVE_DAYS.items()
    for day in days
]


def test_outages_exclude_days_with_no_data(expect):
    expected = [("back", jan(2), jan(4), 2, False), ("gone", jan(5), jan(6), 2, True)]
    expect(fleet.device_outages, expected, daily_summary=ACTIVE_DAY_ROWS)


def test_fleet_overview_skips_days_with_no_data(expect):
    expected = [
        (jan(1), 3, 6, 3, 0, 0, 0),
        (jan(2), 1, 2, 0, 1, 0, 2),
        (jan(4), 2, 4, 0, 1, 1, 0),
        (jan(5), 3, 6, 1, 1, 1, 1),
        (jan(6), 2, 4, 0, 2, 0, 1),
    ]
    expect(fleet.fleet_daily_overview, expected, daily_summary=ACTIVE_DAY_ROWS)


def test_moving_average_window_includes_six_preceding_calendar_days(expect):
    rows = [
        summary_row("a", *stats)
        for stats in ((1, 10.0, 3), (6, 5.0, 0), (7, 2.0), (8, 4.0))
    ]
    expected = [
        ("a", jan(1), 10.0, 1, 10.0, None),
        ("a", jan(7), 2.0, 2, 8.0, None),
        ("a", jan(8), 4.0, 2, 3.0, 2.0),
    ]
    expect(fleet.summary_moving_average, expected, daily_summary=rows)


def test_period_rollup_starts_weeks_on_monday_and_ignores_missing_averages(expect):
    rows = [
        summary_row("a", 6, 1.0, 3),
        summary_row("a", 7, 5.0),
        summary_row("a", 8, NAN, 10),
    ]
    expected = [
        ("week", jan(1), "a", 2, 4, 2.0, 1.0, 5.0),
        ("week", jan(8), "a", 1, 10, None, None, None),
        ("month", jan(1), "a", 3, 14, 2.0, 1.0, 5.0),
    ]
    expect(fleet.summary_period_rollup, expected, daily_summary=rows)


def test_smoothing_advances_one_step_per_row_regardless_of_date_gaps(expect):
    rows = [
        summary_row("a", day, avg)
        for day, avg in ((1, 10.0), (2, None), (9, 20.0), (10, 0.0))
    ]
    expected = [
        ("a", jan(1), 10.0, 10.0),
        ("a", jan(9), 13.0, 13.3),
        ("a", jan(10), 9.31, 9.211),
    ]
    expect(models.smoothed_device_level, expected, daily_summary=rows)


def test_neighbour_agreement_requires_fourteen_overlapping_days(expect):
    locations = {"a": "Hill", "b": "Hill", "c": "Dale", "d": "Dale"}
    records = [
        (record_id, device, str(at_hour(0)), 1.0, location, "ok")
        for record_id, (device, location) in enumerate(locations.items())
    ]
    rows = [
        summary_row(device, day, float(day)) for device in "ac" for day in range(1, 15)
    ]
    rows += [
        summary_row(device, day, 20.0 - day) for device in "bd" for day in range(1, 14)
    ]
    rows.append(summary_row("b", 14, 6.0))
    expected = [("Hill", "a", 14, -1.0, -5.0), ("Hill", "b", 14, -1.0, 5.0)]
    expect(
        fleet.device_neighbour_agreement,
        expected,
        daily_summary=rows,
        client_records=records,
    )


def test_merge_preview_distinguishes_no_op_updates_from_changes(expect):
    existing_rows = [
        summary_row("same", 1),
        ("min", jan(1), 1, 1.0, None, 1.0, at_hour(0)),
    ]
    existing_rows += [summary_row("left", 2), summary_row("other day", 3)]
    rows = (
        make_hourly_readings("same", [1])
        + make_hourly_readings("min", [1])
        + make_hourly_readings("new", [2])
        + [(None, None, -1.0, jan(2))]
    )
    expected = [
        (jan(1), "same", "update", 1, 1, 1.0, 1.0, False),
        (jan(1), "min", "update", 1, 1, 1.0, 1.0, True),
        (jan(1), "new", "insert", None, 1, None, 2.0, True),
        (jan(2), "left", "keep", 1, None, 1.0, None, False),
    ]
    expect(
        daily.merge_change_preview,
        expected,
        raw_readings=rows,
        daily_summary=existing_rows,
    )


def test_file_is_pending_only_if_written_strictly_after_last_run(expect):
    files = [
        (f"raw/dt={jan(day)}/f", written_at, "")
        for day, written_at in enumerate(
            [at_hour(0), at_hour(0) + MICROSECOND, at_hour(0)], 1
        )
    ]
    expected = [
        (jan(1), 1, 1, at_hour(0), at_hour(0), 0, "fresh"),
        (jan(2), 1, 1, at_hour(0) + MICROSECOND, at_hour(0), 1, "stale"),
        (jan(3), 1, 0, at_hour(0), None, 1, "missing"),
        (jan(4), 0, 1, None, at_hour(0), 0, "no_files"),
    ]
    existing_rows = [summary_row("a", day) for day in (1, 2, 4)]
    expect(
        lake.summary_freshness,
        expected,
        lake_objects=files,
        daily_summary=existing_rows,
    )


def test_partition_inventory_counts_bytes_and_distinguishes_blank_from_malformed(
    expect,
):
    contents = ["", " \t\r\n", '{"device_id":"é"}\r\n\n[]', "\r"]
    files = [
        (f"raw/dt=2024-01-01/{i}", at_hour(i), content)
        for i, content in enumerate(contents)
    ]
    files.append(("raw/dt=2024-02-30/stray", at_hour(9), "{}"))
    expect(
        lake.lake_partition_inventory,
        [(jan(1), 4, 2, 28, 23, 1, 2, at_hour(3))],
        lake_objects=files,
    )


def test_duplicate_batches_are_ordered_by_time_then_code_point(expect):
    payload = body(("a", 0, 1), ("a", 0, 2))
    end_of_day = at_hour(24) - MICROSECOND
    requests = [
        (LATE, end_of_day, payload),
        (EARLY, end_of_day, payload),
        ("a", at_hour(24), payload),
        ("spaced", end_of_day, f"{payload} "),
    ]
    requests += [("bad 1", end_of_day, "{"), ("bad 2", end_of_day, "{")]
    expected = [(LATE, EARLY, 1, 0.0, False, 2), ("a", EARLY, 2, 1e-6, True, 2)]
    expect(ingest.resent_batches, expected, ingest_requests=requests)


def test_median_clock_offset_averages_middle_two_values_for_even_count(expect):
    payload = body(*(("", seconds, -1) for seconds in (101, 100, 97, 0)))
    requests = [("b", naive_utc("1970-01-01 00:01:40"), payload)]
    expect(
        ingest.device_clock_offset,
        [("", 4, 1, -1.0, 1.5, 100.0)],
        ingest_requests=requests,
    )


def body_with_fields(*overrides):
    """Build a request body with one reading per dictionary of field overrides."""
    return json.dumps(
        {
            "outer": 1,
            "metrics": [
                {"device_id": "a", "ts": 0, "value": 1} | fields for fields in overrides
            ],
        }
    )


def test_unknown_field_stats_count_top_level_reading_fields_in_accepted_requests(
    expect,
):
    requests = [
        (
            "b1",
            at_hour(1),
            body_with_fields({"x": None}, {"x": None, "Value": {"inner": 1}}),
        ),
        ("b2", at_hour(2), body_with_fields({"x": None, "device_id": "A"}, {"x": 1.5})),
        ("rejected", at_hour(3), body_with_fields({"x": None}, {"ts": None})),
    ]
    expected = [
        ("x", "null", 3, 2, 2, at_hour(1), at_hour(2)),
        ("x", "number", 1, 1, 1, at_hour(2), at_hour(2)),
        ("Value", "object", 1, 1, 1, at_hour(1), at_hour(1)),
    ]
    expect(ingest.unknown_field_census, expected, ingest_requests=requests)


def test_error_status_filter_is_case_sensitive(expect):
    overrides = [
        {"status": "error", "value": 7},
        {"status": "ERROR"},
        {"Status": "error", "value": 1.01},
    ]
    overrides += [
        {"status": "error", "value": -1},
        {"status": "error", "device_id": "b"},
    ]
    expected = [("a", jan(1), 3, 3.0, 1, 1.01), ("b", jan(1), 1, 1.0, 1, None)]
    expect(
        ingest.rollup_status_effect,
        expected,
        ingest_requests=[("b1", at_hour(0), body_with_fields(*overrides))],
    )


def test_null_location_is_distinct_from_subtotal(expect):
    records = [
        (1, "a", None, 2.0, None, "ok"),
        (2, None, None, -1.0, "Hill", "ok"),
        (3, "a", None, 4.0, "Hill", "OK"),
    ]
    expected = [
        ("both", None, "ok", 1, 1, 1, 2.0),
        ("both", "Hill", "ok", 1, 0, 0, None),
        ("both", "Hill", "OK", 1, 1, 1, 4.0),
        ("location", None, None, 1, 1, 1, 2.0),
        ("location", "Hill", None, 2, 1, 1, 4.0),
        ("status", None, "ok", 2, 1, 1, 2.0),
        ("status", None, "OK", 1, 1, 1, 4.0),
        ("total", None, None, 3, 1, 2, 3.0),
    ]
    expect(fleet.location_status_totals, expected, client_records=records)


def test_location_history_starts_new_interval_on_return_and_breaks_ties_by_record_id(
    expect,
):
    location_events = [
        (9, 0, "Hill"),
        (2, 1, "Dale"),
        (1, 1, "Hill"),
        (5, 2, None),
        (3, 3, "Hill"),
    ]
    records = [
        (record_id, "a", str(at_hour(hours)), None, location, None)
        for record_id, hours, location in location_events
    ]
    expected = [
        ("a", 1, "Hill", at_hour(0), at_hour(1), 2),
        ("a", 2, "Dale", at_hour(1), at_hour(3), 1),
        ("a", 3, "Hill", at_hour(3), None, 1),
    ]
    expect(fleet.device_location_history, expected, client_records=records)


def test_ingest_health_counts_every_outcome_per_hour(expect):
    payload = body(("a", 0, 1), ("a", 0, 2))
    requests = [
        ("b1", at_hour(0), payload),
        ("b2", at_hour(1) - MICROSECOND, '{"metrics":[]}'),
    ]
    requests += [("b3", at_hour(1), None), ("b4", at_hour(1), "é")]
    expected = [
        (at_hour(0), 2, 1, 1, 0, 2, 2, len(payload) + 14),
        (at_hour(1), 2, 0, 0, 2, 0, 0, 2),
    ]
    expect(streams.stream_ingest_health, expected, ingest_requests=requests)


def test_range_alerts_require_seven_prior_days_and_use_inclusive_bounds(expect):
    days = [date(2023, 12, day) for day in range(25, 32)]
    history = [("a", day, 1, 3.0, 2.0, 4.0, at_hour(0)) for day in days]
    history += [
        ("young", day, 1, 3.0, 2.0, 4.0, at_hour(0)) for day in [*days[1:], jan(1)]
    ]
    rows = make_hourly_readings(
        "a", [2, 4, 1.99, 4.01, -5, NAN]
    ) + make_hourly_readings("young", [99])
    expected = [
        ("a", at_hour(2), 1.99, jan(1), 2.0, 4.0, "low"),
        ("a", at_hour(3), 4.01, jan(1), 2.0, 4.0, "high"),
    ]
    expect(
        streams.stream_range_alerts, expected, raw_readings=rows, daily_summary=history
    )
