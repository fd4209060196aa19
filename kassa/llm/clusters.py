"""Balanced clusters of vectors, and a neighbour graph that finds a vector's nearest clusters."""

from __future__ import annotations

import numpy as np


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 6) -> np.ndarray:
    """At most ``lists`` centroids (a power of two) of clusters with equally many sample vectors.

    The sample is halved again and again: two means show the direction in
    which a part spreads most, and the median along it is the cut. Neighbours
    in the result's order lie near each other.
    """
    rng = np.random.default_rng(7)

    def halve(part: np.ndarray, count: int) -> list[np.ndarray]:
        if count < 2 or len(part) < 2:
            return [part.mean(axis=0)] if len(part) else []
        a, b = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(rounds):
            nearer = ((part - a) ** 2).sum(axis=1) < ((part - b) ** 2).sum(axis=1)
            if nearer.all() or not nearer.any():
                break
            a, b = part[nearer].mean(axis=0), part[~nearer].mean(axis=0)
        order = np.argsort(part @ (b - a), kind="stable")
        middle = len(part) // 2
        return halve(part[order[:middle]], count // 2) + halve(part[order[middle:]], count // 2)

    found = halve(sample.astype(np.float64), 1 << (max(lists, 1).bit_length() - 1))
    _, first = np.unique(np.array(found), axis=0, return_index=True)  # copies of a frequent vector make one cluster
    return np.array(found)[np.sort(first)]


class CentroidGraph:
    """Every centroid is linked to its nearest ones and to those beside it in order, which joins all of them."""

    def __init__(self, centroids: np.ndarray, degree: int = 16):
        self.centroids = centroids
        n, self.squares = len(centroids), (centroids ** 2).sum(axis=1)
        degree = min(degree, n)
        near = [np.argpartition(self.squares - 2 * c @ centroids.T, degree - 1)[:degree] for c in centroids]
        beside = (np.arange(n)[:, None] + [-1, 1]) % n
        links = np.sort(np.hstack([np.array(near), beside]), axis=1)
        again = np.hstack([np.zeros((n, 1), bool), links[:, 1:] == links[:, :-1]])
        self.links = np.where(again, np.arange(n)[:, None], links)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, nearest first, and their distances.

        All vectors walk the graph together: each step follows the links of
        the nearest centroid not yet visited, until all ``width`` are.
        """
        n, rows = len(self.centroids), np.arange(len(vectors))[:, None]
        width, norms = min(width, n), (vectors ** 2).sum(axis=1)[:, None]

        def squared(found: np.ndarray) -> np.ndarray:
            return norms + self.squares[found] - 2 * np.einsum("ij,ikj->ik", vectors, self.centroids[found])

        found = np.tile(np.linspace(0, n - 1, width).astype(int), (len(vectors), 1))
        distances, visited = squared(found), np.zeros((len(vectors), n), bool)
        known = np.zeros((len(vectors), n), bool)
        known[rows, found] = True
        while True:
            open_ = np.where(visited[rows, found], np.inf, distances)
            next_ = open_.argmin(axis=1)
            going = np.isfinite(open_[rows[:, 0], next_])
            if not going.any():
                break
            at = found[rows[:, 0], next_]
            visited[rows[:, 0], at] = True
            links = self.links[at]
            fresh = np.where(known[rows, links] | ~going[:, None], np.inf, squared(links))
            known[rows, links] = True
            both, ids = np.hstack([distances, fresh]), np.hstack([found, links])
            best = np.argpartition(both, width - 1, axis=1)[:, :width]
            distances, found = both[rows, best], ids[rows, best]
        order = np.argsort(distances, axis=1, kind="stable")
        return found[rows, order], np.sqrt(np.maximum(distances[rows, order], 0))

    def within(self, vectors: np.ndarray, factor: float, held: np.ndarray, least: int, width: int = 64) -> list[np.ndarray]:
        """For each vector, all centroids up to ``factor`` times as far as the nearest one, nearest first.

        ``held`` has a number for every centroid; further centroids follow
        until the numbers of those returned add up to ``least``. A walk that
        ends before it has passed both limits is replaced by the distances to
        all centroids, which cost less than a walk to most of them.
        """
        def chosen(found: np.ndarray, distances: np.ndarray) -> np.ndarray:
            before = np.cumsum(held[found], axis=1) - held[found]
            return (distances <= distances[:, :1] * factor) | (before < least)

        found, distances = self.search(vectors, width)
        near = chosen(found, distances)
        out = [f[n] for f, n in zip(found, near)]
        cut = np.flatnonzero(near[:, -1]) if found.shape[1] < len(self.centroids) else []
        for i in cut:
            distances = np.sqrt(((self.centroids - vectors[i]) ** 2).sum(axis=1))
            order = np.argsort(distances, kind="stable")
            out[i] = order[chosen(order[None], distances[order][None])[0]]
        return out
