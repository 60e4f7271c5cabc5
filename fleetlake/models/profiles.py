"""K-means clustering of devices by the shape of their daily cycle."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_size,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    pmod,
    sqrt,
    when,
)

from fleetlake.functions import times
from fleetlake.functions.values import is_plausible
from fleetlake.operators.rollup import filter_with_device_and_ts
from fleetlake.storage import materialize

NUM_TIME_BLOCKS = 8
NUM_CLUSTERS = 4


def _elements(array_col: str) -> list[Column]:
    return [col(array_col)[block] for block in range(NUM_TIME_BLOCKS)]


def daily_profiles(readings: DataFrame, min_span: float = 0.001) -> DataFrame:
    """Return each device's mean per three-hour block of the UTC day, centred and normalised to unit length.

    Devices with an empty block, or whose means span less than `min_span`, have no usable profile and are excluded.
    """
    block_means = [
        avg(when(col("block") == block, col("value")))
        for block in range(NUM_TIME_BLOCKS)
    ]
    is_complete = array_size(array_compact("means")) == NUM_TIME_BLOCKS
    return (
        filter_with_device_and_ts(readings)
        .filter(is_plausible("value"))
        .withColumn(
            "block",
            pmod(
                times.period_index("ts", times.MICROS_PER_DAY // NUM_TIME_BLOCKS),
                NUM_TIME_BLOCKS,
            ),
        )
        .groupBy("device_id")
        .agg(count("*").alias("readings"), array(block_means).alias("means"))
        .filter(is_complete & (array_max("means") - array_min("means") >= min_span))
        .withColumn("level", sum(_elements("means")) / NUM_TIME_BLOCKS)
        .withColumn(
            "centred", array([mean - col("level") for mean in _elements("means")])
        )
        .withColumn("length", sqrt(sum(x * x for x in _elements("centred"))))
        .withColumn("profile", array([x / col("length") for x in _elements("centred")]))
        .select("device_id", "readings", "profile")
    )


def _centroid_distances(centroids: list[Row]) -> Column:
    """Return a row's `(distance, cluster)` for each centroid. Uses SQL text because it is rebuilt every iteration."""

    def to_sql(centroid: Row) -> str:
        squares = " + ".join(
            f"pow(profile[{block}] - ({mean!r}D), 2)"
            for block, mean in enumerate(centroid.centre)
        )
        return f"(sqrt({squares}), {centroid.cluster})"

    return expr(f"array({', '.join(map(to_sql, centroids))})").cast(
        "array<struct<distance: double, cluster: int>>"
    )


def _update_centroids(
    profiles: DataFrame, old_cluster: Column, new_cluster: Column
) -> list[Row]:
    """Collect each new cluster's centroid, size and number of devices reassigned from another cluster."""
    centroid = array([avg(x) for x in _elements("profile")]).alias("centre")
    num_reassigned = count_if(col("old") != col("cluster")).alias("moved")
    grouped = profiles.withColumns(
        {"old": old_cluster, "cluster": new_cluster}
    ).groupBy("cluster")
    return grouped.agg(centroid, count("*").alias("size"), num_reassigned).collect()


def cluster_profiles(readings: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Cluster the devices' daily profiles with k-means and return each device's `distance` from its centroid.

    Clusters are initialised by the quarter of the day in which a device peaks, so the result is deterministic and
    never worse than that initial assignment. Iteration stops when at most the fraction `tolerance` of the devices
    would be reassigned. Each iteration is a single aggregation that collects one row per cluster.
    """
    profiles = materialize(daily_profiles(readings), "profiles")
    peak_block = array_position("profile", array_max("profile")) - 1
    cluster = floor(peak_block * NUM_CLUSTERS / NUM_TIME_BLOCKS).cast("int")
    centroids = _update_centroids(profiles, cluster, cluster)
    while True:
        candidates = _centroid_distances(centroids)
        nearest = array_min(candidates)["cluster"]
        centroids = _update_centroids(profiles, cluster, nearest)
        if sum(centroid.moved for centroid in centroids) <= tolerance * sum(
            centroid.size for centroid in centroids
        ):
            break
        cluster = nearest
    assigned = get(
        F.filter(candidates, lambda candidate: candidate["cluster"] == col("cluster")),
        0,
    )
    return (
        profiles.withColumn("cluster", cluster)
        .withColumn("distance", assigned["distance"])
        .drop("profile")
    )
