import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from fleetlake.operators.lookups import look_up
from fleetlake.settings import MAX_BROADCAST_BYTES, SLICE_ROWS
from fleetlake.storage import materialize
from tests.support import assert_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows are identical and a few have a null join key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 101 > 0, row_id % 997 + 1)
    return spark.range(0, 6000, numPartitions=24).select(
        key.alias("key"), (row_id % 2 * row_id).alias("payload")
    )


@pytest.fixture
def names(spark):
    return materialize(
        spark.range(600).select(
            (col("id") % 500).alias("key"), col("id").alias("name")
        ),
        "names",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_lookup_matches_plain_join(rows, names, setting, how, broadcast_bytes):
    setting(MAX_BROADCAST_BYTES.key, broadcast_bytes)
    assert_rows(
        look_up(rows, names, ["key"], how), rows.join(names, "key", how).collect()
    )


def test_hot_key_is_spread_across_partitions_when_table_is_too_large_to_broadcast(
    rows, names, setting
):
    setting(MAX_BROADCAST_BYTES.key, 0)
    setting(SLICE_ROWS.key, 100)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    joined = look_up(rows, names, ["key"], "left_semi").withColumn(
        "task", spark_partition_id()
    )
    hot_rows_per_task = [
        row["count"]
        for row in joined.groupBy("task", "key").count().collect()
        if row.key == 0
    ]
    assert sum(hot_rows_per_task) == 3000 and max(hot_rows_per_task) <= 1000
