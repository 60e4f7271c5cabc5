"""Tests for the physical plan properties that determine how the jobs perform at scale."""

import re

import pytest
from pyspark.sql.functions import col, least, lit

from fleetlake.operators import run_reports, series
from fleetlake.operators.sequences import Sequences
from fleetlake.plans import daily, fleet, ingest, lake, readings, replay
from fleetlake.settings import SLICE_ROWS
from fleetlake.sources.tables import Tables


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_rollup_prunes_columns_pushes_filters_and_preaggregates_before_single_shuffle(
    spark, small_tables, explain
):
    plan = explain(daily.daily_device_rollup(spark, small_tables))
    assert "ReadSchema: struct<device_id:string,value:double,dt:date>" in plan
    assert "GreaterThanOrEqual(value,0.0)" in plan
    assert "partial_count" in plan and "SortAggregate" not in plan
    assert count_shuffles(plan) == 1


def test_day_and_device_filters_are_pushed_down_to_parquet(
    spark, small_tables, explain
):
    assert "EqualTo(dt,2024-01-15)" in explain(daily.filter_day(spark, small_tables))
    assert "PushedFilters: [In(device_id" in explain(
        daily.summary_device_lookup(spark, small_tables)
    )


def test_raw_scan_parses_lines_once_in_jvm(spark, small_tables, explain):
    plan = explain(lake.raw_scan(spark, small_tables))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("query", [ingest.batch_flatten, ingest.batch_reject_empty])
def test_ingest_parses_bodies_once_in_jvm(spark, small_tables, explain, query):
    plan = explain(query(spark, small_tables))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [ingest.unknown_field_census, ingest.rollup_status_effect]
)
def test_bodies_are_parsed_once_and_only_rejected_json_falls_back_to_python(
    spark, small_tables, explain, query
):
    plan = explain(query(spark, small_tables))
    assert (plan.count("parseJson(concat([, body#"), plan.count("parseJson")) == (1, 2)
    (udf_arg,) = re.findall(r"reduce_documents\((.*) THEN", plan)
    assert re.search(
        r"CASE WHEN \(+isnull\(_json#\d+\) AND isnotnull\(body#\d+\)\) AND \(+from_json\(",
        udf_arg,
    )


def test_ingest_does_not_shuffle(spark, small_tables, explain):
    assert count_shuffles(explain(ingest.batch_flatten(spark, small_tables))) == 0


def test_upsert_scans_each_table_once(spark, small_tables, explain):
    assert explain(daily.merge_upsert(spark, small_tables)).count("ReadSchema") == 2


def test_lake_scan_codegen_stays_below_jit_method_size_limit(
    spark, small_tables, explain, setting
):
    source = replay.restore_lake(Tables(spark, small_tables).files())
    setting("spark.sql.adaptive.enabled", "false")
    for df in (
        source.read(replay.DEFAULT_DAY),
        run_reports.aggregate_scan(source.scan(replay.DEFAULT_DAY)),
    ):
        method_sizes = [
            int(size)
            for size in re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        ]
        assert 0 < max(method_sizes) < 8000


@pytest.mark.parametrize(
    "query",
    [
        readings.hourly_interpolation,
        readings.daily_device_percentiles,
        readings.stuck_sensor_runs,
        readings.reading_spikes,
        fleet.device_location_history,
        fleet.last_reading_before_error,
    ],
)
def test_window_queries_are_partitioned_by_slice(spark, small_tables, explain, query):
    plan = explain(query(spark, small_tables))
    assert re.search(
        r"hashpartitioning\(device_id#\d+, (dt#\d+, )?_slice#\d+, 8\)", plan
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_stuck_sensor_runs_do_not_aggregate_or_sort_before_shuffle(
    spark, small_tables, explain, setting
):
    setting(SLICE_ROWS.key, 10**9)
    plan = explain(readings.stuck_sensor_runs(spark, small_tables), "simple")
    after_shuffle, before_shuffle = plan.rsplit("Exchange", 1)
    assert "Window" in after_shuffle
    assert not re.search("Aggregate|Sort", before_shuffle)


def test_only_heavily_duplicated_rows_are_aggregated_before_shuffle(spark, explain):
    df = spark.range(5_000).select(
        (col("id") % 2).alias("key"), least("id", lit(100)).alias("time")
    )
    plan = explain(
        Sequences(df, ["key"], ["time"], merge=[]).with_neighbours(lambda window: {}),
        "simple",
    )
    preaggregated_joins = re.findall(
        r"partial_count.*\n(?:(?!.*Exchange).*\n)*?.*(LeftSemi|LeftAnti)", plan
    )
    assert set(preaggregated_joins) == {"LeftSemi"}


def test_conflicting_readings_do_not_aggregate_or_sort_before_single_shuffle(
    spark, small_tables, explain
):
    plan = explain(readings.conflicting_readings(spark, small_tables), "simple")
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)
    assert "Aggregate" not in plan and "Sort" not in plan.split("Exchange")[1]


@pytest.mark.parametrize(
    ("second", "merged_first"),
    [
        pytest.param("id * 3000", [False], id="seldom"),
        pytest.param("id * 60", [True], id="often"),
        pytest.param("id % 5000 * 3600", [False], id="often but in different splits"),
        pytest.param(
            "if(id % 5 = 0, 0, id * 3000)",
            [True, False],
            id="seldom but for one crowded hour",
        ),
    ],
)
def test_hourly_downsample_preaggregates_only_to_reduce_shuffle_size(
    spark, explain, setting, second, merged_first
):
    setting(SLICE_ROWS.key, 1_000)
    ids_df = spark.range(20_000, numPartitions=4)
    df = ids_df.selectExpr(
        "string(id % 2) AS device_id",
        f"timestamp_seconds({second}) AS ts",
        "id / 4 AS value",
    )
    pre_shuffle_nodes = re.findall(
        r"Exchange.*\n(.*)", explain(series.hourly_downsample(df), "simple")
    )
    assert ["partial_count" in node for node in pre_shuffle_nodes] == merged_first
