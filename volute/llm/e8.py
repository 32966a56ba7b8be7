"""Locality-sensitive hashing with the E8 lattice (Jegou et al., "Query-adaptative LSH", ICASSP 2008).

E8 is the densest sphere packing in eight dimensions, so its Voronoi cells are nearly spherical and separate fewer
close pairs than grid cells do. Lattice points are scaled by 2 so that their coordinates are integers.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from volute.llm.batches import mix64

# The 240 shortest lattice vectors: the offsets from a cell to the neighbours it shares a face with.
ROOTS = np.array(
    [point for point in product((-2, 0, 2), repeat=8) if np.count_nonzero(point) == 2]
    + [point for point in product((-1, 1), repeat=8) if sum(point) % 4 == 0]
)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row, scaled by 2 (Conway and Sloane, 1982).

    E8 is the union of D8 and its coset D8 + 1/2, so this picks the closer of the two candidates.
    """
    integer = _nearest_in_d8(points)
    half_integer = _nearest_in_d8(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return (2 * np.where(use_integer[:, None], integer, half_integer)).astype(np.int64)


def _nearest_in_d8(points: np.ndarray) -> np.ndarray:
    """Round each row to integers; if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = (points - rounded)[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_dims]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH in which each of the ``tables`` randomly projects a unit vector onto ``lattices`` copies of E8.

    ``spread`` is the typical per-axis distance, in lattice units, between the projections of two vectors at the
    similarity threshold. ``probes`` is the number of neighbouring cells also probed, chosen by nearest face.
    With the defaults, a pair at the threshold collides in at least one table with 99.9% probability. More lattices
    reduce false positives in very large collections, but require more tables.
    """

    tables: int = 12
    lattices: int = 3
    probes: int = 4
    spread: float = 0.1
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. Probe 0 is the vector's own cell."""
        n_vectors, dimensions = unit_vectors.shape
        scale = self.spread / np.sqrt(max(2 - 2 * min_cosine, 1e-12))
        keys = np.empty((n_vectors, self.tables, 1 + self.probes), np.int64)
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, dimensions, table])
            width = 8 * self.lattices
            points = (
                unit_vectors @ rng.normal(0, scale, (dimensions, width))
                + rng.uniform(0, 2, width)
            ).reshape(-1, 8)
            centres = nearest_points(points)
            # Keys are linear in the coordinates, so a neighbour's key is the base key plus a root's key.
            weights = rng.integers(1 << 62, size=(self.lattices, 8))
            base_keys = centres.reshape(n_vectors, -1) @ weights.ravel() + rng.integers(
                1 << 62
            )
            probe_scores = ((points - centres / 2) @ ROOTS.T.astype(float)).reshape(
                n_vectors, -1
            )
            probe_indices = np.argpartition(-probe_scores, self.probes, axis=1)[
                :, : self.probes
            ]
            keys[:, table] = base_keys[:, None] + np.pad(
                (weights @ ROOTS.T).ravel()[probe_indices], ((0, 0), (1, 0))
            )
        return mix64(keys.view(np.uint64)).view(np.int64)
