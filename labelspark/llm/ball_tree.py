"""Search sparse vectors for the largest inner products with a tree of balls.

The vectors are halved again and again. Every node of the tree has the centroid
of its vectors and a radius that reaches all of them, so no inner product in it
exceeds that of the centroid plus the radius times the query's length. Nodes are
opened from the highest such bound on, until no bound reaches the results found.
Bounds are floating-point numbers, rounded up; scores are exact integers.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

#: Share of the squared lengths by which a squared radius is enlarged, and of a bound by which it is raised. Sums of 100,000 terms are off by far less.
SLACK = 1e-9


class Vectors(NamedTuple):
    """Sparse vectors with positive integer values; ``bounds[i]:bounds[i + 1]`` are the entries of vector i, never none."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    ids: np.ndarray

    def take(self, order: np.ndarray) -> Vectors:
        counts = np.diff(self.bounds)[order]
        bounds = np.concatenate(([0], np.cumsum(counts)))
        entries = np.repeat(self.bounds[order] - bounds[:-1], counts) + np.arange(bounds[-1])
        return Vectors(bounds, self.terms[entries], self.values[entries], self.ids[order])


class Best:
    """The highest scores of one query, equal ones by ascending id; scores below 1 don't count."""

    def __init__(self, size: int):
        self.size, self.found, self.least = size, [], 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = scores >= self.least
        if near.any():
            both = self.found + list(zip((-scores[near]).tolist(), ids[near].tolist(), strict=True))
            self.found = heapq.nsmallest(self.size, both)
            if len(self.found) == self.size:
                self.least = -self.found[-1][0]


class BallTree:
    """A balanced tree over the vectors; node 1 is the root and 2i and 2i + 1 are below node i."""

    def __init__(self, vectors: Vectors, n_terms: int, leaf: int = 128):
        count = len(vectors.ids)
        self.depth = max(int(np.ceil(np.log2(max(count, 1) / leaf))), 0)
        self.centroids = np.zeros((2 << self.depth, n_terms))
        self.radii = np.zeros(2 << self.depth)
        first, owner = vectors.bounds[:-1], np.repeat(np.arange(count), np.diff(vectors.bounds))
        values = vectors.values.astype(np.float64)
        squares = np.add.reduceat(values * values, first)
        nodes = np.ones(count, np.int64)
        for level in range(self.depth + 1):
            low, width = 1 << level, 1 << level
            members = np.bincount(nodes - low, minlength=width)
            places = (nodes[owner] - low) * n_terms + vectors.terms
            centers = np.bincount(places, values, width * n_terms).reshape(width, n_terms) / members[:, None]
            self.centroids[low : 2 * low] = centers
            lengths = np.einsum("ij,ij->i", centers, centers)[nodes - low]
            toward = np.add.reduceat(values * centers.ravel()[places], first)
            distances = np.maximum(squares - 2 * toward + lengths, 0) + SLACK * (squares + lengths)
            np.maximum.at(self.radii, nodes, np.sqrt(distances))
            if level == self.depth:
                break
            # Each node is halved along the line from its centroid to its farthest vector.
            order = np.lexsort((distances, nodes))
            begins = np.cumsum(members) - members
            farthest = order[begins + members - 1]
            lines = -centers
            poles = vectors.take(farthest)
            lines[np.repeat(np.arange(width), np.diff(poles.bounds)), poles.terms] += poles.values
            order = np.lexsort((np.add.reduceat(values * lines.ravel()[places], first), nodes))
            rank = np.empty(count, np.int64)
            rank[order] = np.arange(count) - np.repeat(begins, members)
            nodes = 2 * nodes + (2 * rank >= members[nodes - low])
        order = np.argsort(nodes, kind="stable")
        self.vectors = vectors.take(order)
        self.leaves = np.searchsorted(nodes[order], np.arange((1 << self.depth), (2 << self.depth) + 1))

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a number that no inner product in the node exceeds."""
        lengths = np.sqrt((queries * queries).sum(axis=1))
        bounds = queries @ self.centroids.T + lengths[:, None] * self.radii
        return bounds * (1 + SLACK) + 1

    def search(self, query: np.ndarray, bounds: np.ndarray, best: Best) -> int:
        """Add the vectors that belong to ``best``; returns the number of leaves opened."""
        waiting, opened = [(-bounds[1], 1)], 0
        low, (starts, terms, values, ids) = 1 << self.depth, self.vectors
        while waiting and -waiting[0][0] >= best.least:
            _, node = heapq.heappop(waiting)
            if node < low:
                heapq.heappush(waiting, (-bounds[2 * node], 2 * node))
                heapq.heappush(waiting, (-bounds[2 * node + 1], 2 * node + 1))
                continue
            begin, end = self.leaves[node - low], self.leaves[node - low + 1]
            entries = slice(starts[begin], starts[end])
            scores = np.add.reduceat(query[terms[entries]] * values[entries], starts[begin:end] - starts[begin])
            best.add(scores, ids[begin:end])
            opened += 1
        return opened
