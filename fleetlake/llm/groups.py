"""Group near duplicates into connected components without materializing every pairwise link."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fleetlake.operators.components import connected_components
from fleetlake.operators.lookups import look_up
from fleetlake.storage import materialize


class UnionFind:
    """Union-find over the rows of one task. Reduces any number of links to one per row, preserving connectivity."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of row indices."""
        while len(left):
            left, right = self._find(left), self._find(right)
            is_disjoint = left != right
            left, right = (
                np.maximum(left, right)[is_disjoint],
                np.minimum(left, right)[is_disjoint],
            )
            np.minimum.at(self._parents, left, right)

    def roots(self) -> np.ndarray:
        """Return each row's root, the smallest row index in its component."""
        return self._find(np.arange(len(self._parents)))

    def _find(self, rows: np.ndarray) -> np.ndarray:
        roots = self._parents[rows]
        while ((parents := self._parents[roots]) != roots).any():
            self._parents[rows] = roots = parents
        return roots


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `is_linked`, `component` and `component_id` to the materialized `nodes` (unique `node`, `first_id`).

    `links` is a two-column edge list. `component` is a representative node of the connected component, and
    `component_id` is the component's smallest `first_id`. Most nodes have no links and are excluded from the iteration.
    """
    labels = connected_components(links)
    min_ids = (
        labels.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    components = materialize(
        look_up(labels, materialize(min_ids, "smallest-ids"), ["component"]),
        "components",
    )
    return nodes.join(components, "node", "left").withColumns(
        {
            "is_linked": col("component").isNotNull(),
            "component": coalesce("component", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )
