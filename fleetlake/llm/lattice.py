"""Locality-sensitive hashing of unit vectors using the E8 lattice (Jégou et al., ICASSP 2008).

E8 consists of the 8-dimensional points whose coordinates are all integers or all half-integers and have an even sum.
Its Voronoi cells are more spherical than cubes, so nearby vectors collide more often. Each cell has 240 neighbours,
one for each of the lattice's shortest vectors.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np


def _shortest_vectors() -> np.ndarray:
    candidates = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return candidates[
        ((candidates**2).sum(axis=1) == 2) & (candidates.sum(axis=1) % 2 == 0)
    ]


NEIGHBOURS = _shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row (Conway and Sloane, 1982)."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    is_integer_nearest = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearest[:, None], integers, half_integers)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_columns = np.abs(errors[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_columns] += np.where(
        errors[odd_rows, max_error_columns] < 0, -1, 1
    )
    return rounded


def _quantize(values: np.ndarray, fractional_bits: int) -> np.ndarray:
    return np.rint(values * 2.0**fractional_bits) / 2.0**fractional_bits


def _pop_smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the `count` smallest values in each row, breaking ties by lowest index.

    The selected values are overwritten in place with infinity.
    """
    rows = np.arange(len(values))
    columns = np.empty((len(values), count), np.intp)
    for i in range(count):
        columns[:, i] = values.argmin(axis=1)
        values[rows, columns[:, i]] = np.inf
    return columns


@dataclass(frozen=True)
class LatticeHash:
    """Parameters of a multi-probe LSH index. The index is data-independent and needs no training.

    Each of the `tables` randomly projects a vector onto `blocks` blocks of eight dimensions, and the nearest lattice
    point in every block determines its cell. A query also searches the `probes` neighbouring cells with the closest
    boundaries. `width` is the lattice scale, as a multiple of the maximum distance between vectors that should collide.

    More blocks or a smaller width reduce false positives; more tables or probes increase recall.
    """

    tables: int = 9
    blocks: int = 3
    probes: int = 4
    width: float = 9.0
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return 64-bit cell ids indexed by vector and table: the vector's own cell first, then the cells to probe.

        Operands are quantized so that every matrix product is exact. A vector therefore gets the same cells in any
        batch and on any machine, so cells can be recomputed instead of shuffled.
        """
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        scale = self.width * max(math.sqrt(2 - 2 * threshold), 1e-6)
        vectors = _quantize(unit_vectors, 24)
        return np.stack(
            [self._table(vectors, scale, rng) for _ in range(self.tables)], axis=1
        )

    def _table(
        self, vectors: np.ndarray, scale: float, rng: np.random.Generator
    ) -> np.ndarray:
        num_dims = 8 * self.blocks
        projection = _quantize(rng.normal(size=(vectors.shape[1], num_dims)), 16)
        projected = _quantize(
            vectors @ projection / scale + rng.uniform(0, 2, num_dims), 32
        ).reshape(-1, 8)
        points = nearest_points(projected)
        # A cell id is linear in its doubled coordinates, modulo 2**64, so a neighbour's id takes a single addition.
        coefficients = rng.integers(-(2**63), 2**63, num_dims + 1)
        cell_ids = (2 * points).astype(np.int64).reshape(-1, num_dims) @ coefficients[
            1:
        ] + coefficients[:1]
        offsets = (
            coefficients[1:].reshape(-1, 8) @ (2 * NEIGHBOURS).astype(np.int64).T
        ).ravel()
        distances = ((points - projected) @ NEIGHBOURS.T).reshape(len(vectors), -1)
        return np.column_stack(
            [
                cell_ids,
                cell_ids[:, None]
                + offsets[_pop_smallest_indices(distances, self.probes)],
            ]
        )
