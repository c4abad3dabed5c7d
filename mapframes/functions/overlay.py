"""Ground that two shapes share, measured by a sweep over their pieces in one cell."""

from __future__ import annotations

import numpy as np

from mapframes.functions import geometry as G
from mapframes.functions import predicates as P

_CHUNK = 1 << 20


def _crossings(edges: np.ndarray) -> np.ndarray:
    """The heights at which edges cross each other."""
    i, j = P.overlapping_boxes(edges, edges)
    i, j = i[i < j], j[i < j]
    ax, ay, bx, by = edges[i].T
    cx, cy, dx, dy = edges[j].T
    turn = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    with np.errstate(divide="ignore", invalid="ignore"):
        y = ay + ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / turn * (by - ay)
    return y[np.isfinite(y)]


def shared_area(a: P.Shape, b: P.Shape, box: tuple) -> float:
    """Square metres within a box that both shapes cover, on the sphere, with edges straight in longitude and latitude.

    Ground that several parts of a shape cover counts once. The box is cut into
    strips at every height where an edge ends or crosses another, so that all edges
    of a strip keep their order. In it, they part stretches that each shape covers or not.
    """
    x0, x1, y0, y1 = box
    parts = [*a.polygons, *b.polygons]
    if not a.polygons or not b.polygons:
        return 0.0
    # The left side of the box belongs to no part: it bounds what is covered from there on.
    edges = np.concatenate([*parts, [[x0, y0, x0, y1]]])
    part = np.repeat(np.append(np.arange(len(parts)), -1), [*map(len, parts), 1])
    rising = edges[:, 1] < edges[:, 3]
    level = edges[:, 1] == edges[:, 3]
    edges = np.where(rising[:, None], edges, edges[:, [2, 3, 0, 1]])[~level]
    part = part[~level]
    left, low, right, high = edges.T
    slope = (right - left) / (high - low)
    heights = np.concatenate([low, high, _crossings(np.concatenate([edges, [[x1, y0, x1, y1]]])), [y0, y1]])
    heights = np.unique(heights[(heights >= y0) & (heights <= y1)])
    total = 0.0
    step = max(1, _CHUNK // max(1, len(edges)))
    for lo in range(0, len(heights) - 1, step):
        y = heights[lo : lo + step + 1, None]
        bottom, top = y[:-1], y[1:]
        middle = (bottom + top) / 2
        x = left + (middle - low) * slope
        there = (low <= bottom) & (high >= top)
        # Edges beyond the box count for what lies inside it, but bound it at its sides.
        lean = np.where((x > x0) & (x < x1), slope, 0.0)
        x = np.where(there, np.clip(x, x0, x1), x1)
        order = np.argsort(x, axis=1, kind="stable")
        x, lean, there = (np.take_along_axis(v, order, axis=1) for v in (x, lean, there))
        covered = []
        for numbers in (range(len(a.polygons)), range(len(a.polygons), len(parts))):
            inside = np.zeros((len(x), x.shape[1] - 1), dtype=bool)
            for n in numbers:
                own = (part[order] == n) & there
                inside |= np.cumsum(own[:, ::-1], axis=1)[:, ::-1][:, 1:] % 2 == 1
            covered.append(inside)
        width = np.radians(np.diff(x, axis=1))
        change = np.diff(lean, axis=1)
        half, at = np.radians(top - bottom) / 2, np.radians(middle)
        # The integral of a width that changes evenly, times the cosine of the latitude.
        strip = 2 * width * np.cos(at) * np.sin(half) + 2 * change * np.sin(at) * (half * np.cos(half) - np.sin(half))
        total += float(strip[covered[0] & covered[1]].sum())
    return total * G.EARTH_RADIUS_M**2
