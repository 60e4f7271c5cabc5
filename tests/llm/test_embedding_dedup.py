import numpy as np
import pytest

from fleetlake.llm.embedding_dedup import find_embedding_duplicates
from fleetlake.llm.lattice import NEIGHBOURS, LatticeHash, nearest_points
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import INF, NAN, assert_rows, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_points(points)
    assert len(NEIGHBOURS) == 240
    assert (
        (decoded.sum(axis=1) % 2 == 0).all()
        and (decoded % 1 == decoded[:, :1] % 1).all()
        and (decoded % 0.5 == 0).all()
    )
    min_neighbour_distance = np.linalg.norm(
        (points - decoded)[:, None] - NEIGHBOURS, axis=2
    ).min(axis=1)
    assert (np.linalg.norm(points - decoded, axis=1) <= min_neighbour_distance).all()


@pytest.mark.parametrize(("size", "threshold"), [(64, 0.98), (384, 0.9)])
def test_pairs_at_threshold_collide_and_multiprobe_improves_recall(size, threshold):
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(1000, size)))
    probe_cells, index_cells = (
        LatticeHash().cells(batch, threshold)
        for batch in (vectors, make_vectors_at_cosine(vectors, threshold, rng))
    )
    collisions = probe_cells == index_cells[:, :, :1]
    assert collisions.any(axis=(1, 2)).mean() > 0.98
    assert collisions.any(axis=2).mean() > 1.5 * collisions[:, :, 0].mean()


def test_unrelated_vectors_rarely_collide():
    cells = LatticeHash().cells(
        normalize_vectors(np.random.default_rng(0).normal(size=(2000, 64))), 0.98
    )
    assert len(np.unique(cells)) > 0.995 * cells.size


def test_cells_are_independent_of_batching():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(300, 96)))
    cells_per_batch = [
        LatticeHash().cells(batch, 0.98) for batch in np.split(vectors, [1, 4, 37])
    ]
    assert (np.concatenate(cells_per_batch) == LatticeHash().cells(vectors, 0.98)).all()


def test_duplicates_approximate_brute_force_result(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(200, 32)))
    dense_cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 150, axis=0), 0.99, rng
    )
    above_threshold = make_vectors_at_cosine(base_vectors[:100], 0.981, rng)
    below_threshold = make_vectors_at_cosine(base_vectors[100:], 0.979, rng)
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            above_threshold,
            below_threshold,
            np.repeat(dense_cluster[:1], 60, axis=0),
            3 * base_vectors[150:160],
        ]
    )
    labels = rng.integers(0, 8, len(vectors)) == 0
    rows = [
        (vec_id, vector.tolist(), int(label))
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    expected_ids = np.array(
        [
            min(component)
            for component in brute_force_components(
                range(len(rows)), lambda *pair: adjacency[pair]
            )
        ]
    )

    result = sorted(
        find_embedding_duplicates(
            make_df(spark, VECTORS_SCHEMA, rows), within="label", tile_rows=16
        ).collect()
    )
    ids, n_links, component_ids, is_kept = map(np.array, zip(*result))
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() > 0.98 * adjacency.sum()
    assert (expected_ids[component_ids] == expected_ids).all() and (
        component_ids == expected_ids
    ).mean() > 0.99
    assert (is_kept == (ids == component_ids)).all()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, -INF]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    rows += [(40, [1.0] * 5000, 1), (41, [2.0] * 5000, 1)]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "id", "vector", "n_links", "kept"
    )
    assert_rows(find_embedding_duplicates(vectors_df, within="label"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_df(spark, VECTORS_SCHEMA, [])).collect() == []
