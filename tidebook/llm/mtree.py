"""An M-tree: a paged index of points that prunes a nearest-neighbour search with the triangle inequality."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

_MAX_SPLIT_FRACTION = 0.9


@dataclass(frozen=True)
class Page:
    """A tree node. Leaf nodes hold the indexed points; internal nodes hold one routing point per child."""

    rows: np.ndarray
    points: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: tuple[Page, ...] = ()


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    diffs = points - point
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


class MTree:
    """An index of Euclidean points, bulk-loaded top-down into pages of at most `page_size` entries."""

    def __init__(self, points: np.ndarray, page_size: int) -> None:
        if page_size < 2:
            raise ValueError("a page needs room for two entries")
        self._points, self._page_size = points, page_size
        self.root, _ = self._load(np.arange(len(points)), routing_row=0)
        self.distances_computed = 0

    def _load(self, rows: np.ndarray, routing_row: int) -> tuple[Page, float]:
        """Build the subtree for `rows`. Return its root page and its covering radius around the routing point."""
        points = self._points[rows]
        routing_point = self._points[routing_row]
        routing_distances = _distances(points, routing_point)
        if len(rows) <= self._page_size:
            return (
                Page(rows, points, routing_distances, np.zeros(len(rows))),
                routing_distances.max(),
            )
        clusters = [rows[members] for members in self._split(points, routing_distances)]
        routing_rows = np.array([self._most_central(cluster) for cluster in clusters])
        children, radii = zip(*map(self._load, clusters, routing_rows), strict=True)
        entries = self._points[routing_rows]
        page = Page(
            routing_rows,
            entries,
            _distances(entries, routing_point),
            np.array(radii),
            children,
        )
        return page, routing_distances.max()

    def _split(
        self, points: np.ndarray, routing_distances: np.ndarray
    ) -> list[np.ndarray]:
        """Cluster points around evenly spaced seeds.

        If the clusters are too skewed, as with duplicate points, split evenly by distance to the routing point.
        """
        fan_out = min(self._page_size, -(-2 * len(points) // self._page_size))
        seeds = points[np.linspace(0, len(points) - 1, fan_out).astype(int)]
        assignments = np.argmin(
            np.einsum("ij,ij->i", seeds, seeds) - 2 * points @ seeds.T, axis=1
        )
        if np.bincount(assignments).max() > _MAX_SPLIT_FRACTION * len(points):
            return np.array_split(np.argsort(routing_distances, kind="stable"), fan_out)
        return [np.flatnonzero(assignments == seed) for seed in np.unique(assignments)]

    def _most_central(self, rows: np.ndarray) -> int:
        points = self._points[rows]
        return rows[np.argmin(_distances(points, points.mean(axis=0)))]

    def nearest(self, query: np.ndarray, k: int, tolerance: float = 0.0) -> np.ndarray:
        """Return the unordered row indices of the k nearest points, plus any within `tolerance` of the k-th distance.

        Uses best-first search: pages are visited by increasing distance lower bound until none can improve the result.
        """
        rows = np.empty(0, dtype=np.int64)
        distances = np.empty(0)
        radius = np.inf
        tiebreaker = count()
        heap = [
            (0.0, next(tiebreaker), self.root, _distances(self._points[:1], query)[0])
        ]
        while heap and heap[0][0] <= radius:
            _, _, page, parent_dist = heapq.heappop(heap)
            # Prune using the stored parent distances, which bound each entry's distance without computing it.
            entries = np.flatnonzero(
                np.abs(parent_dist - page.parent_distances) - page.covering_radii
                <= radius
            )
            entry_dists = _distances(page.points[entries], query)
            self.distances_computed += len(entries)
            bounds = entry_dists - page.covering_radii[entries]
            in_range = np.flatnonzero(bounds <= radius)
            if page.children:
                for i in in_range:
                    heapq.heappush(
                        heap,
                        (
                            float(bounds[i]),
                            next(tiebreaker),
                            page.children[entries[i]],
                            entry_dists[i],
                        ),
                    )
            elif len(in_range):
                rows = np.append(rows, page.rows[entries[in_range]])
                distances = np.append(distances, entry_dists[in_range])
                if len(rows) >= k:
                    radius = np.partition(distances, k - 1)[k - 1] + tolerance
                    rows = rows[distances <= radius]
                    distances = distances[distances <= radius]
        return rows
