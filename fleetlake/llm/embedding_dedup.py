"""Near-duplicate embedding detection: lattice hashing generates candidates, and cosine similarity verifies them.

Exact duplicates are collapsed first. Cells that contain a candidate pair are identified from cell ids alone, and
vectors are shuffled only for those cells. To limit skew, large cells are split into bounded-size tiles that are spread
across tasks. Each task returns a count and one link per vector instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlake.errors import SettingError
from fleetlake.llm.groups import UnionFind, label_components
from fleetlake.llm.lattice import LatticeHash
from fleetlake.llm.workers import as_matrix, apply_batch_udf
from fleetlake.operators.lookups import look_up
from fleetlake.storage import materialize

_TILE_KEY = ["scope", "cell", "resident_part", "query_part"]

# Hash vectors in batches small enough that their distances to all cell boundaries fit in the CPU cache.
HASH_BATCH_ROWS = 512


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    within: str | None = None,
    id_column: str = "vec_id",
    vector: str = "embedding",
    index: LatticeHash = LatticeHash(),
    tile_rows: int = 512,
) -> DataFrame:
    """Group near-duplicate embeddings, returning each row's id, `n_links`, `component_id` and `kept`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is the row's own id.

    Two rows are linked if they collide in a cell of `index` and their double-precision cosine similarity is at least
    `threshold`. The default index has about 99% recall at the threshold, and higher recall for more similar pairs.
    If `within` names a column, rows are compared only if they have the same non-null value in it.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked; neither are vectors
    of different lengths. Each input row produces one output row, and duplicate rows are linked to each other. A row
    with a null id is kept only if its component has no other id. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise SettingError(f"a cosine threshold must be from -1 to 1, not {threshold}")
    label = col(within) if within else lit(0)
    df = vectors.select(
        col(id_column).alias("id"), label.alias("label"), col(vector).alias("vector")
    )
    # A 128-bit hash makes collisions negligible even among trillions of vectors.
    digest = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    keyed = df.withColumn(
        "key",
        when(col("label").isNotNull() & _is_finite_nonzero(col("vector")), digest),
    )

    nodes = materialize(_build_vector_nodes(keyed, index, threshold), "vectors")
    compare = partial(_compare_tiles, index=index, threshold=threshold)
    tiles = _build_tiles(nodes, index, tile_rows)
    matches = materialize(
        tiles.mapInArrow(compare, "node long, root long, links long"), "links"
    )
    links = matches.filter(col("node") != col("root")).select("node", "root")
    labelled = label_components(
        nodes.select("node", "key", "first_id", "copies"), links
    )
    link_counts = labelled.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    duplicates = link_counts.select(
        "key", n_links.alias("n_links"), "component_id"
    ).filter(col("n_links") > 0)

    component_id = coalesce("component_id", "id")
    return look_up(
        keyed.select("id", "key"),
        materialize(duplicates, "linked-vectors"),
        ["key"],
        "left",
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def _build_vector_nodes(
    keyed: DataFrame, index: LatticeHash, threshold: float
) -> DataFrame:
    """Assign a `node` id and `cells` to each distinct label and vector. Cells are shared only within a `scope`."""

    def compute_cells(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        cell_ids = _assign_cells(vectors, scopes.to_numpy(), index, threshold)
        return pa.array(
            [vector_cells.ravel() for vector_cells in cell_ids], pa.list_(pa.int64())
        )

    grouped = keyed.filter(col("key").isNotNull()).groupBy("key", "label", "vector")
    return (
        grouped.agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("scope", xxhash64("label", size("vector")))
        .withColumn(
            "cells",
            apply_batch_udf(
                compute_cells, pa.list_(pa.int64()), col("vector"), col("scope")
            ),
        )
        .withColumn("node", monotonically_increasing_id())
        .drop("label")
    )


def _assign_cells(
    vectors: pa.Array, scopes: np.ndarray, index: LatticeHash, threshold: float
) -> np.ndarray:
    """Apply `index.cells` to vectors of mixed lengths, namespacing the cell ids by each vector's scope."""
    lengths = vectors.value_lengths().to_numpy()
    cell_ids = np.empty((len(vectors), index.tables, 1 + index.probes), np.int64)
    for length in np.unique(lengths):
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.split(
            same_length_rows,
            range(HASH_BATCH_ROWS, len(same_length_rows), HASH_BATCH_ROWS),
        ):
            cell_ids[rows] = index.cells(
                _normalise(as_matrix(vectors.take(rows), length)), threshold
            )
    return cell_ids ^ scopes[:, None, None]


def _build_tiles(nodes: DataFrame, index: LatticeHash, tile_rows: int) -> DataFrame:
    """Build the rows of all tiles, partitioned and sorted by tile key.

    A tile pairs a chunk of a cell's residents with a chunk of its queries. A vector is a resident of the cells it
    hashes to, and a query in both those cells and the ones it probes. In each pair, the vector with the lower `rank`
    acts as the query.
    """
    ranked = nodes.withColumn("rank", col("key.high"))
    entries = ranked.select(
        "node", "rank", posexplode("cells").alias("place", "cell")
    ).select(
        "node", "rank", "cell", (col("place") % (1 + index.probes) == 0).alias("is_own")
    )
    # The leading bits of the rank prune nearly as many cells as the full rank, and add little to the shuffle.
    rank_prefix = shiftrightunsigned("rank", 60)
    cell_stats = entries.groupBy("cell").agg(
        ceil(count_if("is_own") / tile_rows).alias("resident_parts"),
        ceil(count("*") / tile_rows).alias("query_parts"),
        (
            (count("*") > 1)
            & (F.min(rank_prefix) <= F.max(when(col("is_own"), rank_prefix)))
        ).alias("has_pair"),
    )
    candidate_cells = materialize(
        cell_stats.filter("has_pair").drop("has_pair"), "busy-cells"
    )
    candidates = look_up(entries.drop("rank"), candidate_cells, ["cell"]).join(
        ranked, "node"
    )

    def assign_tiles(is_resident: bool) -> Column:
        own_side, other_side = (
            ("resident", "query") if is_resident else ("query", "resident")
        )

        def build_assignment(other_part: Column) -> Column:
            parts = {
                own_side: pmod("rank", f"{own_side}_parts"),
                other_side: other_part,
            }
            part_columns = (
                parts[side].alias(f"{side}_part") for side in ("resident", "query")
            )
            return struct(*part_columns, lit(is_resident).alias("is_resident"))

        return transform(
            sequence(lit(0), col(f"{other_side}_parts") - 1), build_assignment
        )

    tiles = when(
        col("is_own"), concat(assign_tiles(True), assign_tiles(False))
    ).otherwise(assign_tiles(False))
    exploded = candidates.select(
        "scope", "cell", inline(tiles), "node", "rank", "copies", "vector"
    )
    return exploded.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "rank")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], index: LatticeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each batch of tiles, yield every linked `node` with its count of `links` and its local union-find `root`."""
    for tiles, offsets in _rebatch_by_tile(batches):
        nodes, first_rows, node_indices = np.unique(
            tiles["node"].to_numpy(), return_index=True, return_inverse=True
        )
        distinct = tiles.take(first_rows)
        cells = _assign_cells(
            distinct["vector"].combine_chunks(),
            distinct["scope"].to_numpy(),
            index,
            threshold,
        )
        copies = tiles["copies"].to_numpy()
        union_find = UnionFind(len(nodes))
        links = np.zeros(len(nodes), np.int64)
        for queries, residents in _find_new_links(
            tiles, offsets, cells[node_indices], threshold
        ):
            union_find.link(node_indices[queries], node_indices[residents])
            np.add.at(links, node_indices[queries], copies[residents])
            np.add.at(links, node_indices[residents], copies[queries])
        yield pa.record_batch(
            {"node": nodes, "root": nodes[union_find.roots()], "links": links}
        ).filter(links > 0)


def _find_new_links(
    tiles: pa.Table, offsets: np.ndarray, cells: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the linked pairs in each tile.

    Pairs that collide in an earlier hash table are skipped, so each pair is counted once.
    """
    rank, cell, is_resident = (
        tiles[name].to_numpy() for name in ("rank", "cell", "is_resident")
    )
    vectors = tiles["vector"].combine_chunks()
    for start, end in pairwise(offsets):
        unit_vectors = _normalise(as_matrix(vectors[start:end], len(vectors[start])))
        query_rows = np.flatnonzero(~is_resident[start:end])
        resident_rows = np.flatnonzero(is_resident[start:end])
        in_order = rank[start + query_rows, None] < rank[start + resident_rows]
        rows, columns = np.nonzero(
            in_order
            & (unit_vectors[query_rows] @ unit_vectors[resident_rows].T >= threshold)
        )
        if len(rows):
            queries = start + query_rows[rows]
            residents = start + resident_rows[columns]
            current_table = (cells[residents[0], :, 0] == cell[start]).argmax()
            for table in range(current_table):
                no_collision = (
                    cells[queries, table] != cells[residents, table, :1]
                ).all(axis=1)
                queries = queries[no_collision]
                residents = residents[no_collision]
            yield queries, residents


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no tile is split, yielding each table with its tile boundary offsets."""
    pending = None
    for batch in batches:
        rows = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        tile_keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEY])
        starts = np.flatnonzero(
            np.r_[True, (tile_keys[1:] != tile_keys[:-1]).any(axis=1)]
        )
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending = rows[starts[-1] :]
    if pending:
        yield pending, np.array([0, len(pending)])


def _normalise(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
