"""Nearest items among boxes or points that fit in one task.

Items are sorted along a curve that keeps close ones together and are wrapped in boxes, these in larger boxes, and so on.
A search goes down from the largest box for many points at once and leaves out every box that lies farther off than the
``k`` nearest rows found so far can.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CHILDREN = 4
# Room for rounding in comparisons of squared distances; whoever needs the exact order compares what is left.
SLACK = 1.0 + 1e-12


class Level(NamedTuple):
    """Boxes of one size: their bounds, the rows in them and where the boxes of the level below begin."""

    x0: np.ndarray
    x1: np.ndarray
    y0: np.ndarray
    y1: np.ndarray
    rows: np.ndarray
    first: np.ndarray


def curve_order(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Positions that bring close points together, however unevenly they are spread."""
    code = np.zeros(len(x), np.uint64)
    for shift, values in enumerate((x, y)):
        v = np.empty(len(x), np.uint64)
        v[np.argsort(values, kind="stable")] = np.arange(len(x), dtype=np.uint64)
        for step, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                           (2, 0x3333333333333333), (1, 0x5555555555555555)):
            v = (v | (v << np.uint64(step))) & np.uint64(mask)
        code |= v << np.uint64(shift)
    return np.argsort(code, kind="stable")


def wrap(x0: np.ndarray, x1: np.ndarray, y0: np.ndarray, y1: np.ndarray, rows: np.ndarray) -> list[Level]:
    """Levels from one box around everything down to the items, which come in ``curve_order``."""
    levels = [Level(x0, x1, y0, y1, rows, np.arange(len(x0) + 1))]
    while (n := len(levels[-1].x0)) > 1:
        below, groups = levels[-1], max(1, n // CHILDREN)
        first = np.arange(groups + 1) * n // groups
        at = first[:-1]
        levels.append(Level(np.minimum.reduceat(below.x0, at), np.maximum.reduceat(below.x1, at), np.minimum.reduceat(below.y0, at),
                            np.maximum.reduceat(below.y1, at), np.add.reduceat(below.rows, at), first))
    return levels[::-1]


def closest(levels: list[Level], x: np.ndarray, y: np.ndarray, k: int, farthest: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (point, item): all items that can hold one of the ``k`` nearest rows of a point, at most ``farthest`` away."""
    reach = np.full(len(x), float(farthest) ** 2)
    point, item = np.arange(len(x)), np.zeros(len(x), np.int64)
    for depth, level in enumerate(levels):
        if depth:
            first = levels[depth - 1].first
            size = first[item + 1] - first[item]
            start = np.repeat(first[item] - (np.cumsum(size) - size), size)
            point, item = np.repeat(point, size), start + np.arange(len(start))
        left, right = level.x0[item] - x[point], x[point] - level.x1[item]
        under, over = level.y0[item] - y[point], y[point] - level.y1[item]
        near = np.maximum(np.maximum(left, right), 0.0) ** 2 + np.maximum(np.maximum(under, over), 0.0) ** 2
        far = np.minimum(left, right) ** 2 + np.minimum(under, over) ** 2
        full = level.rows[item] >= k
        np.minimum.at(reach, point[full], far[full])
        kept = near <= reach[point] * SLACK
        point, item, near = point[kept], item[kept], near[kept]
    if k > 1 and len(point) and levels[-1].rows.max() == 1:  # single rows: the k-th in order of distance sets the reach
        order = np.lexsort((near, point))
        begins = np.flatnonzero(np.append(True, np.diff(point[order]) != 0))
        place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
        last = order[place == k - 1]
        reach[point[last]] = np.minimum(reach[point[last]], near[last])
        kept = near <= reach[point] * SLACK
        point, item = point[kept], item[kept]
    return point, item
