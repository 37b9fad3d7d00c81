"""Boxes that cut a set of points into parts of about equal size.

A tree of median cuts, each along the feature that varies most.  The distance
from a query to a box bounds its distance to every point inside, so a search
skips all boxes that lie further away than the neighbours found so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 128
QUERY_BATCH = 10_000
SLACK = 1 + 1e-9  # a box distance is rounded, so boxes at the very limit are searched
NO_ID = np.iinfo(np.int64).max


@dataclass
class Box:
    """A box; a leaf has a number and its points' positions, others have two halves."""
    low: np.ndarray
    high: np.ndarray
    feature: int = -1
    cut: float = 0.0
    halves: tuple = ()
    number: int = -1
    points: np.ndarray | None = None


def build(points: np.ndarray, leaf_points: int = LEAF_POINTS, low: np.ndarray | None = None,
          high: np.ndarray | None = None) -> tuple[Box, int]:
    """The tree over ``points`` and its number of leaves.

    Together they cover the box from ``low`` to ``high``, by default all of space.
    """
    leaves = 0

    def grow(rows, low, high):
        nonlocal leaves
        part = points[rows]
        spread = part.std(axis=0) if len(rows) else np.zeros(points.shape[1])
        feature = int(spread.argmax())
        values = part[:, feature]
        if len(rows) <= leaf_points or values.min() == values.max():
            leaves += 1
            return Box(low, high, number=leaves - 1, points=rows)
        cut = np.median(values)
        if cut == values.max():
            cut = values[values < cut].max()
        below = values <= cut
        upper, lower = low.copy(), high.copy()
        upper[feature] = lower[feature] = cut
        return Box(low, high, feature, cut, (grow(rows[below], low, lower), grow(rows[~below], upper, high)))

    d = points.shape[1]
    low = np.full(d, -np.inf) if low is None else low
    high = np.full(d, np.inf) if high is None else high
    return grow(np.arange(len(points)), low, high), leaves


def leaf_bounds(tree: Box) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Lower and upper corner of every leaf, by its number."""
    if not tree.halves:
        return {tree.number: (tree.low, tree.high)}
    return leaf_bounds(tree.halves[0]) | leaf_bounds(tree.halves[1])


def squared_gap(box: Box, queries: np.ndarray) -> np.ndarray:
    """Squared distance from each query to the box, 0 inside it."""
    gap = np.maximum(0.0, np.maximum(box.low - queries, queries - box.high))
    return (gap * gap).sum(axis=1)


def leaf_numbers(tree: Box, queries: np.ndarray) -> np.ndarray:
    """The number of the leaf that each query lies in."""
    out = np.empty(len(queries), dtype="int64")

    def visit(box, rows):
        if not box.halves:
            out[rows] = box.number
        elif len(rows):
            below = queries[rows, box.feature] <= box.cut
            visit(box.halves[0], rows[below])
            visit(box.halves[1], rows[~below])

    visit(tree, np.arange(len(queries)))
    return out


def leaves_within(tree: Box, queries: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query position, leaf number) for every leaf within the query's squared ``limit``."""
    found = [(np.empty(0, dtype="int64"), np.empty(0, dtype="int64"))]

    def visit(box, rows):
        rows = rows[squared_gap(box, queries[rows]) <= limit[rows] * SLACK]
        if len(rows) and not box.halves:
            found.append((rows, np.full(len(rows), box.number)))
        elif len(rows):
            for half in box.halves:
                visit(half, rows)

    visit(tree, np.arange(len(queries)))
    return tuple(np.concatenate(part) for part in zip(*found))


def squared_distances(q: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Squared distances summed feature by feature, in feature order."""
    acc = np.zeros((q.shape[0], t.shape[0]))
    for j in range(q.shape[1]):
        diff = q[:, j][:, None] - t[:, j][None, :]
        acc += diff * diff
    return acc


def nearest(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int,
            limit: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances and ids of each query's k nearest points, ties by smaller id.

    Points beyond the query's squared ``limit`` may be left out.  Missing places
    hold an infinite distance.
    """
    far = np.full((len(queries), k), np.inf)
    who = np.full((len(queries), k), NO_ID)
    limit = np.full(len(queries), np.inf) if limit is None else limit
    tree, _ = build(points)

    def visit(box, rows):
        reach = np.minimum(limit[rows], far[rows, -1]) * SLACK
        rows = rows[squared_gap(box, queries[rows]) <= reach]
        if not len(rows):
            return
        if box.halves:
            below = queries[rows, box.feature] <= box.cut
            near, other = rows[below], rows[~below]
            visit(box.halves[0], near)
            visit(box.halves[1], other)
            visit(box.halves[1], near)
            visit(box.halves[0], other)
            return
        # a box of equal points can hold many, so they are compared in parts
        for part in np.array_split(box.points, max(1, -(-len(box.points) // LEAF_POINTS))):
            d = squared_distances(queries[rows], points[part])
            closer = (d <= far[rows, -1:]).any(axis=1)
            hit = rows[closer]
            d = np.hstack([far[hit], d[closer]])
            i = np.hstack([who[hit], np.broadcast_to(ids[part], (len(hit), len(part)))])
            best = np.lexsort((i, d), axis=1)[:, :k]
            far[hit] = np.take_along_axis(d, best, 1)
            who[hit] = np.take_along_axis(i, best, 1)

    for start in range(0, len(queries), QUERY_BATCH):
        visit(tree, np.arange(start, min(start + QUERY_BATCH, len(queries))))
    return far, who
