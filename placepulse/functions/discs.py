"""Distances and overlaps of many discs and polygons at once, on numpy arrays.

Polygons come as packed Arrow columns, made from ring arrays (see :mod:`.geometry`, whose formulas these are).  Functions
take pairs: arrays of disc centres, and for each the number of its polygon in the column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Polygon edges that are compared at once; their arrays fit into a processor's cache.
EDGES = 1 << 15


def lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from ``first`` on, ``count`` of them, for one item after another, and where each item starts."""
    start = np.cumsum(count) - count
    return np.arange(count.sum()) + np.repeat(first - start, count), start


def slabs(sizes: np.ndarray, limit: int):
    """Ranges of items whose sizes add up to about ``limit`` at most; a larger item is alone."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield slice(at, end)
        at = end


def _cut(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary column whose items hold the next ``counts`` rows of ``values`` each."""
    ends = np.append(0, np.cumsum(counts)) * (values.nbytes // max(len(values), 1))
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def packed(rings: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Vertices (x, y) and ring sizes of a column of ring arrays as binary columns, which Spark moves as they are."""
    ring, n = rings.flatten(), lengths(rings)
    sizes = lengths(ring)
    first = np.append(0, np.cumsum(sizes))
    at = np.cumsum(n)
    points = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in ring.flatten().flatten()], 1)
    return _cut(points, first[at] - first[at - n]), _cut(sizes, n)


class Polygons:
    """Edges of a packed column of polygons; ring k of a polygon has the edges of its vertices but the last."""

    def __init__(self, points: pa.Array, sizes: pa.Array):
        self.rings = pc.binary_length(sizes).to_numpy(zero_copy_only=False).astype(np.int64) // 8
        self.first_ring = np.cumsum(self.rings) - self.rings
        vertices = np.frombuffer(b"".join(sizes.to_pylist()), np.int64)
        self.ring_edges = np.maximum(vertices - 1, 0)
        self.ring_start = np.cumsum(self.ring_edges) - self.ring_edges
        x, y = np.frombuffer(b"".join(points.to_pylist())).reshape(-1, 2).T
        a, _ = spread(np.cumsum(vertices) - vertices, self.ring_edges)
        self.x1, self.y1 = x[a], y[a]
        self.x2, self.y2 = (x[a + 1], y[a + 1]) if len(a) else (x[a], y[a])
        total = np.append(0, np.cumsum(self.ring_edges))
        self.start = total[self.first_ring]
        self.edges = total[self.first_ring + self.rings] - self.start
        self.dx, self.dy = self.x2 - self.x1, self.y2 - self.y1
        square = self.dx * self.dx + self.dy * self.dy
        self.square = np.where(square == 0, 1, square)
        self.bounds = np.full((4, len(self.edges)), np.nan)
        full = np.flatnonzero(self.edges)
        if len(full):
            for i, (outer, a, b) in enumerate(((np.fmin, self.x1, self.x2), (np.fmin, self.y1, self.y2),
                                               (np.fmax, self.x1, self.x2), (np.fmax, self.y1, self.y2))):
                self.bounds[i, full] = outer.reduceat(outer(a, b), self.start[full])

    def distance(self, px: np.ndarray, py: np.ndarray, polygon: np.ndarray) -> np.ndarray:
        """0 inside or on the boundary, else the least distance to an edge; infinite without edges."""
        out = np.full(len(px), np.inf)
        full = np.flatnonzero(self.edges[polygon])
        for part in slabs(self.edges[polygon[full]], EDGES):
            at = full[part]
            n = self.edges[polygon[at]]
            e, start = spread(self.start[polygon[at]], n)
            dx, dy = self.dx[e], self.dy[e]
            ax, ay = np.repeat(px[at], n), np.repeat(py[at], n)
            ax -= self.x1[e]
            ay -= self.y1[e]
            t = ax * dx
            t += ay * dy
            t /= self.square[e]
            np.maximum(t, 0, out=t)
            np.minimum(t, 1, out=t)
            dx *= t
            dx -= ax
            dy *= t
            dy -= ay
            dx *= dx
            dy *= dy
            dx += dy
            out[at] = np.sqrt(np.minimum.reduceat(dx, start))
        xmin, ymin, xmax, ymax = self.bounds[:, polygon]
        inside = np.flatnonzero((px >= xmin) & (px <= xmax) & (py >= ymin) & (py <= ymax))
        out[inside[self._hold(px[inside], py[inside], polygon[inside])]] = 0
        return out

    def _hold(self, px: np.ndarray, py: np.ndarray, polygon: np.ndarray) -> np.ndarray:
        """Whether the points lie inside the polygons or on their boundary; all polygons have edges."""
        out = np.zeros(len(px), bool)
        for part in slabs(self.edges[polygon], EDGES):
            n = self.edges[polygon[part]]
            e, start = spread(self.start[polygon[part]], n)
            x, y = np.repeat(px[part], n), np.repeat(py[part], n)
            x1, y1, x2, y2, dx, dy = (v[e] for v in (self.x1, self.y1, self.x2, self.y2, self.dx, self.dy))
            straddle = (y1 > y) != (y2 > y)
            crossing = straddle.copy()
            crossing[straddle] = x[straddle] < dx[straddle] * (y - y1)[straddle] / dy[straddle] + x1[straddle]
            on = ((y - y1) * dx - dy * (x - x1) == 0) & (x >= np.minimum(x1, x2)) & (x <= np.maximum(x1, x2)) \
                & (y >= np.minimum(y1, y2)) & (y <= np.maximum(y1, y2))
            out[part] = (np.add.reduceat(crossing.astype(np.int64), start) % 2 == 1) | np.logical_or.reduceat(on, start)
        return out

    def overlap(self, px: np.ndarray, py: np.ndarray, r: np.ndarray, polygon: np.ndarray) -> np.ndarray:
        """Exact area of disc and polygon: triangles and circular sectors of each edge, summed by ring, less the holes."""
        out = np.zeros(len(px))
        for part in slabs(self.edges[polygon], EDGES):
            ring, _ = spread(self.first_ring[polygon[part]], self.rings[polygon[part]])
            pair = np.repeat(np.arange(len(px))[part], self.rings[polygon[part]])
            sign = np.where(ring == self.first_ring[polygon[pair]], 1.0, -1.0)
            n = self.ring_edges[ring]
            e, _ = spread(self.ring_start[ring], n)
            x, y, radius = (np.repeat(v[pair], n) for v in (px, py, r))
            ax, ay, bx, by = self.x1[e] - x, self.y1[e] - y, self.x2[e] - x, self.y2[e] - y
            dx, dy = self.x2[e] - self.x1[e], self.y2[e] - self.y1[e]
            dd, ad = dx * dx + dy * dy, ax * dx + ay * dy
            root = ad * ad - dd * (ax * ax + ay * ay - radius * radius)
            meets = (dd != 0) & (root > 0)
            root, dd = np.sqrt(np.where(meets, root, 0)), np.where(meets, dd, 1)
            t1, t2 = (np.where(meets, np.clip((-ad + s * root) / dd, 0, 1), 0) for s in (-1, 1))
            p1x, p1y, p2x, p2y = ax + t1 * dx, ay + t1 * dy, ax + t2 * dx, ay + t2 * dy

            def sector(ux, uy, vx, vy, radius=radius):
                return radius * radius / 2 * np.arctan2(ux * vy - uy * vx, ux * vx + uy * vy)

            piece = sector(ax, ay, p1x, p1y) + (p1x * p2y - p1y * p2x) / 2 + sector(p2x, p2y, bx, by)
            areas = np.bincount(np.repeat(np.arange(len(ring)), n), piece, len(ring))
            out += np.bincount(pair, sign * np.abs(areas), len(px))
        return out
