"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from fleetlake.operators.lookups import look_up
from fleetlake.storage import drop_materialized, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in the two-column `edge_list`. Pass isolated nodes as self-loops.

    Each iteration merges every node into the node with the smallest hash among itself and its neighbours. The
    hash changes between iterations, so a constant fraction of the nodes is expected to be eliminated each time
    and even a long chain takes a logarithmic number of iterations. The graph never grows, the neighbours of
    high-degree nodes are partially aggregated before the shuffle, and each intermediate result is materialised
    to shared storage until it is superseded.
    """
    edges = materialize(edge_list.toDF("a", "b").distinct(), "edges")
    leader_mappings = []
    for iteration in count():
        leader_mappings.append(
            materialize(_choose_leaders(edges, iteration), "leaders")
        )
        previous_edges = edges
        edges = materialize(_contract_edges(edges, leader_mappings[-1]), "edges")
        drop_materialized(previous_edges)
        if edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = look_up(mapping, labels.toDF("leader", "final"), ["leader"], "left")
        relabelled = materialize(
            joined.select("node", coalesce("final", "leader").alias("leader")), "labels"
        )
        drop_materialized(mapping)
        drop_materialized(labels)
        labels = relabelled
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(col_name: str) -> Column:
        return struct(
            xxhash64(lit(iteration), col_name).alias("rank"), col(col_name).alias("id")
        )

    min_endpoint = least(sort_key("a"), sort_key("b")).alias("best")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_src_leader = look_up(edges, leaders.toDF("a", "x"), ["a"])
    contracted = look_up(with_src_leader, leaders.toDF("b", "y"), ["b"]).filter(
        col("x") != col("y")
    )
    return contracted.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()
