"""Distance and similarity metrics evaluated within a task, and the per-cell cost bounds used for pruning."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.functions.vectors import to_matrix, normalize_rows

# Costs are rounded to DECIMALS places for comparison and computed in batches of COSTS_PER_BATCH.
DECIMALS = 9
COSTS_PER_BATCH = 2**20


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_dists = left @ (-2 * right.T)
    sq_dists += np.einsum("ij,ij->i", left, left)[:, None]
    sq_dists += np.einsum("ij,ij->i", right, right)
    return np.maximum(sq_dists, 0, out=sq_dists)


def pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the angle in radians between every pair of rows. A zero vector is orthogonal to every vector."""
    return np.arccos((normalize_rows(left) @ normalize_rows(right).T).clip(-1, 1))


def add_tolerance(costs: np.ndarray) -> np.ndarray:
    """Loosen cost bounds so they keep every candidate that could tie after exact recomputation and rounding."""
    return costs + 1e-6 * (1 + np.abs(costs))


class TileCosts(NamedTuple):
    """Cost functions for one tile. `of_rows` computes the costs of a slice of the queries against all items.

    If those costs are approximate, `precise` recomputes them at the given query and item indices. They may also use a
    cheaper, order-preserving scale, in which case `to_cost` and `from_cost` convert to and from true costs.
    """

    of_rows: Callable[[slice], np.ndarray]
    precise: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    to_cost: Callable[[np.ndarray], np.ndarray] = np.asarray
    from_cost: Callable[[np.ndarray], np.ndarray] = np.asarray


class CellBounds(NamedTuple):
    """Each cell's centre, with its items' maximum distance from the centre, norm, and angle to the centre."""

    centres: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray
    apertures: np.ndarray


class CellCosts(NamedTuple):
    """Costs per point and cell: `typical` ranks the cells, and `lowest` is a lower bound on any item's cost."""

    typical: np.ndarray
    lowest: np.ndarray


class Metric:
    """Base class for metrics. A lower cost is a better match; the reported value is `sign` times the cost."""

    sign = 1

    def points(self, table: pa.Table) -> np.ndarray:
        """Return the coordinates used to assign rows to cells."""
        return to_matrix(table["vec"])

    def tile_costs(self, queries: pa.Table, items: pa.Table) -> TileCosts:
        raise NotImplementedError

    def cell_costs(self, points: np.ndarray, cells: CellBounds) -> CellCosts:
        """Rank cells by distance to their centres. The default implementation prunes no cells."""
        sq_dists = squared_distances(points, cells.centres)
        return CellCosts(sq_dists, np.full_like(sq_dists, -np.inf))


class Euclidean(Metric):
    def tile_costs(self, queries, items):
        left = self.points(queries)
        right = self.points(items)
        # Centre the vectors so the squared-distance expansion stays numerically stable far from the origin.
        centre = right.mean(axis=0)
        q_aug, x_aug = left - centre, right - centre
        # Augment with two coordinates for the squared norms, so one matrix product gives signed squared distances.
        q_aug = (
            np.column_stack(
                [-2 * q_aug, np.einsum("ij,ij->i", q_aug, q_aug), np.ones(len(q_aug))]
            )
            * self.sign
        )
        x_aug = np.column_stack(
            [x_aug, np.ones(len(x_aug)), np.einsum("ij,ij->i", x_aug, x_aug)]
        )
        return TileCosts(
            lambda rows: q_aug[rows] @ x_aug.T,
            lambda rows, columns: self.sign
            * np.linalg.norm(left[rows] - right[columns], axis=1),
            lambda sq_dists: self.sign * np.sqrt(np.maximum(self.sign * sq_dists, 0)),
            lambda costs: np.where(
                self.sign * costs < 0, -self.sign * np.inf, self.sign * costs**2
            ),
        )

    def cell_costs(self, points, cells):
        """Bound costs by each cell's radius and by the hyperplane separating it from the point's nearest cell."""
        sq_dists = squared_distances(points, cells.centres)
        centre_dists = np.sqrt(
            squared_distances(cells.centres[sq_dists.argmin(axis=1)], cells.centres)
        )
        plane_dists = (sq_dists - sq_dists.min(axis=1, keepdims=True)) / add_tolerance(
            2 * centre_dists
        )
        return CellCosts(
            sq_dists, np.maximum(np.sqrt(sq_dists) - cells.radii, plane_dists)
        )


class Farthest(Euclidean):
    sign = -1

    def cell_costs(self, points, cells):
        max_dists = np.sqrt(squared_distances(points, cells.centres)) + cells.radii
        return CellCosts(-max_dists, -max_dists)


class InnerProduct(Metric):
    sign = -1

    def tile_costs(self, queries, items):
        left = -self.points(queries)
        right = self.points(items).T
        return TileCosts(lambda rows: left[rows] @ right)

    def cell_costs(self, points, cells):
        """Bound costs by the tighter of each cell's bounding ball and bounding cone."""
        centre_scores = points @ cells.centres.T
        norms = np.linalg.norm(points, axis=1)
        ball_bound = centre_scores + np.outer(norms, cells.radii)
        min_angle = (
            pairwise_angles(points, cells.centres) - add_tolerance(cells.apertures)
        ).clip(0, np.pi / 2)
        cone_bound = np.outer(norms, cells.lengths) * np.cos(min_angle)
        return CellCosts(-centre_scores, -np.minimum(ball_bound, cone_bound))


class Cosine(InnerProduct):
    def points(self, table):
        return normalize_rows(to_matrix(table["vec"]))


METRICS = {
    "l2": Euclidean(),
    "farthest": Farthest(),
    "inner_product": InnerProduct(),
    "cosine": Cosine(),
}
