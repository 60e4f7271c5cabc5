"""Find all pairs of 64-bit fingerprints within a given Hamming distance, using vantage-point trees.

Each tree node (Yianilos, SODA 1993) partitions fingerprints by their distance from a vantage point. By the triangle
inequality, a query only needs to descend into the subtrees that its search radius overlaps. The top levels of the
tree are built from a sample, and their leaves are shards. Each fingerprint is indexed in one primary shard and
replicated as a query to the shards its search radius overlaps. Each shard's task builds the rest of the tree over its
own indexed fingerprints.

Unrelated fingerprints are all roughly equidistant, so a search radius of 3 descends into both subtrees at half of the
nodes. However, two fingerprints that differ in at most 3 bits differ in at most 1 bit in one of their halves. Two
trees, each searching one half with a radius of 1, therefore find exactly the same pairs, in about n**0.35 steps per
query instead of n**0.63.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake import settings
from fleetlake.llm.frames import uniform
from fleetlake.llm.groups import UnionFind
from fleetlake.llm.workers import prepare_workers

# The sample only affects shard balance. These settings bound its size and the size of the broadcast trees.
SAMPLE_PER_SHARD = 64
MAX_SHARDS = 2**15
MIN_SHARDS = 16

# A subtree is searched by brute force once that takes no more than this many comparisons.
LEAF_COMPARISONS = 2**15


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in `mask`, with `reach` as the search radius."""

    mask: int
    reach: int

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the element-wise distances between unsigned fingerprints."""
        return np.bitwise_count((left ^ right) & np.uint64(self.mask))


class VantageNode(NamedTuple):
    """A tree node. Fingerprints within `radius` of `vantage` go to the inside subtree, and the rest go outside."""

    metric: HammingMetric
    vantage: np.uint64
    radius: int

    def inside(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a mask of the fingerprints that belong to the inside subtree."""
        return self.metric.between(fingerprints, self.vantage) <= self.radius

    def sides_to_search(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the fingerprints that may have a match in the inside and outside subtrees, respectively."""
        distances = self.metric.between(fingerprints, self.vantage)
        return (
            distances <= self.radius + self.metric.reach,
            distances > self.radius - self.metric.reach,
        )


@dataclass(frozen=True)
class VantagePointTree:
    """Finds pairs within the search radius of both `whole` (all bits) and `part` (this tree's subset of the bits)."""

    part: HammingMetric
    whole: HammingMetric

    def split(self, fingerprints: np.ndarray) -> VantageNode:
        """Return the most balanced split of two or more distinct fingerprints, trying a few as vantage points."""
        # Near-duplicates can be identical in this tree's bits, in which case only the other bits separate them.
        metric = (
            self.part
            if self.part.between(fingerprints, fingerprints[0]).any()
            else self.whole
        )
        candidates = fingerprints[:: math.ceil(len(fingerprints) / 3)]
        inside_counts = np.array(
            [
                np.bincount(metric.between(fingerprints, point), minlength=65).cumsum()
                for point in candidates
            ]
        )
        best_index, radius = divmod(
            int(np.abs(2 * inside_counts - len(fingerprints)).argmin()), 65
        )
        return VantageNode(metric, candidates[best_index], radius)

    def top(self, sample: np.ndarray) -> dict[int, tuple[VantageNode, int]]:
        """Build the top levels of the tree from `sample`.

        Returns a mapping from internal node id to the node and its inside child's id. The outside child has the next id.
        """
        nodes, stack = {}, [(0, sample)]
        while stack:
            node_id, fingerprints = stack.pop()
            if len(fingerprints) > 1.5 * SAMPLE_PER_SHARD:
                node = self.split(fingerprints)
                child_id = 2 * len(nodes) + 1
                nodes[node_id] = node, child_id
                is_inside = node.inside(fingerprints)
                stack += [
                    (child_id, fingerprints[is_inside]),
                    (child_id + 1, fingerprints[~is_inside]),
                ]
        return nodes

    def search(
        self, fingerprints: np.ndarray, is_primary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices for matching pairs that include at least one primary row.

        The tree is built lazily over the primary rows as the queries descend it.
        """
        stack = [(np.flatnonzero(is_primary), np.arange(len(fingerprints)))]
        while stack:
            primaries, queries = stack.pop()
            if len(primaries) < 2 or len(primaries) * len(queries) <= LEAF_COMPARISONS:
                is_match = (
                    self.whole.between(
                        fingerprints[primaries, None], fingerprints[queries]
                    )
                    <= self.whole.reach
                )
                rows, columns = np.nonzero(is_match)
                yield primaries[rows], queries[columns]
                continue
            node = self.split(fingerprints[primaries])
            is_inside = node.inside(fingerprints[primaries])
            search_inside, search_outside = node.sides_to_search(fingerprints[queries])
            stack += [
                (primaries[is_inside], queries[search_inside]),
                (primaries[~is_inside], queries[search_outside]),
            ]


def find_spanning_links(
    fingerprints_df: DataFrame, max_distance: int, num_trees: int = 2
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as the graph of all pairs within `max_distance` bits.

    `fingerprints_df` must be materialized, with distinct fingerprints in its `node` column. Each shard emits at most
    one edge per row, so a dense cluster of near-duplicates is never expanded into all its pairs.
    """
    spark = fingerprints_df.sparkSession
    row_count = fingerprints_df.count()
    required_shards = math.ceil(row_count / settings.SLICE_ROWS.get(spark))
    num_shards = min(
        max(required_shards, min(MIN_SHARDS, row_count // (4 * SAMPLE_PER_SHARD))),
        MAX_SHARDS,
    )
    sample_size = SAMPLE_PER_SHARD * num_shards
    sample_key = uniform("vantage points", "node")
    sample = _to_uint64(
        fingerprints_df.filter(sample_key * row_count < sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
        .select("node")
        .toArrow()["node"]
    )

    bit_bounds = [64 * index // num_trees for index in range(num_trees + 1)]
    full_metric = HammingMetric(2**64 - 1, max_distance)
    trees = [
        VantagePointTree(
            HammingMetric(2**high - 2**low, max_distance // num_trees), full_metric
        )
        for low, high in zip(bit_bounds, bit_bounds[1:])
    ]
    routing_trees = spark.sparkContext.broadcast([tree.top(sample) for tree in trees])

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_index, routing_tree in enumerate(routing_trees.value):
                rows, leaf_ids, is_primary = _route_to_leaves(
                    routing_tree, _to_uint64(batch["node"])
                )
                shard_ids = leaf_ids * num_trees + tree_index
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "node": batch["node"].take(rows),
                        "resident": is_primary,
                    }
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        fingerprints = shard["node"].to_numpy()
        components = UnionFind(len(shard))
        tree = trees[shard["shard"][0].as_py() % num_trees]
        for pairs in tree.search(
            fingerprints.view(np.uint64), shard["resident"].to_numpy()
        ):
            components.link(*pairs)
        roots = fingerprints[components.roots()]
        return pa.table({"a": fingerprints, "b": roots}).filter(fingerprints != roots)

    prepare_workers(spark)
    routed_df = fingerprints_df.select("node").mapInArrow(
        route_to_shards, "shard long, node long, resident boolean"
    )
    return routed_df.groupBy("shard").applyInArrow(search_shard, "a long, b long")


def _route_to_leaves(
    routing_tree: dict[int, tuple[VantageNode, int]], fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, their target leaf ids, and whether each is the primary copy or a query-only replica."""
    assignments = []
    stack = [(0, np.arange(len(fingerprints)), np.ones(len(fingerprints), bool))]
    while stack:
        node_id, rows, is_primary = stack.pop()
        if node_id not in routing_tree or not len(rows):
            assignments.append((rows, np.full(len(rows), node_id), is_primary))
            continue
        node, child_id = routing_tree[node_id]
        is_inside = node.inside(fingerprints[rows])
        for subtree_id, in_subtree, should_search in zip(
            (child_id, child_id + 1),
            (is_inside, ~is_inside),
            node.sides_to_search(fingerprints[rows]),
        ):
            stack.append(
                (
                    subtree_id,
                    rows[should_search],
                    (is_primary & in_subtree)[should_search],
                )
            )
    rows, leaf_ids, is_primary = map(np.concatenate, zip(*assignments))
    primary_leaf_ids = np.empty(len(fingerprints), np.int64)
    primary_leaf_ids[rows[is_primary]] = leaf_ids[is_primary]
    # Both members of a pair are routed to each other's primary leaf, so replicating in one direction is enough.
    is_needed = leaf_ids >= primary_leaf_ids[rows]
    return rows[is_needed], leaf_ids[is_needed], is_primary[is_needed]


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
