"""Douglas-Peucker simplification of whole polygons, one polygon per row.

Simplification is recursive and has no SQL form, so it runs as an Arrow
map over partitions: each row's rings are simplified with numpy inside the
task.  All rings of a polygon are judged together: where simplified edges meet,
or an edge jumps over another ring, some of the vertices come back, until each
ring lies inside or outside the others as it did before.  A valid polygon
therefore stays valid, and its holes stay inside.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

#: Pairs of edges that are compared at once.
PAIRS = 1 << 18


def _farthest(pts: np.ndarray, a: int, b: int) -> tuple[int, float]:
    """The vertex between ``a`` and ``b`` that is farthest from the line through them, and its distance."""
    seg, rel = pts[b] - pts[a], pts[a + 1:b] - pts[a]
    length = np.hypot(*seg)
    d = np.hypot(*rel.T) if length == 0 else np.abs(seg[0] * rel[:, 1] - seg[1] * rel[:, 0]) / length
    i = int(np.argmax(d))
    return a + 1 + i, d[i]


def _douglas_peucker(pts: np.ndarray, keep: np.ndarray, a: int, b: int, tol: float) -> None:
    """Mark the vertices from ``a`` to ``b`` that stay."""
    keep[[a, b]] = True
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        if b > a + 1:
            middle, distance = _farthest(pts, a, b)
            if distance > tol:
                keep[middle] = True
                stack += [(a, middle), (middle, b)]


def close_edges(p: np.ndarray, q: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of edges p-q whose extents overlap, found by a sweep along the axis where fewer edges stand side by side."""
    low, high = np.minimum(p, q), np.maximum(p, q)
    sweeps = []
    for axis in (0, 1):
        order = np.argsort(low[:, axis], kind="stable")
        beside = np.searchsorted(low[order, axis], high[order, axis], "right") - np.arange(len(p)) - 1
        sweeps.append((int(beside.sum()), axis, order, np.maximum(beside, 0)))
    _, axis, order, beside = min(sweeps, key=lambda sweep: sweep[0])
    other, ends, at = 1 - axis, np.append(0, np.cumsum(beside)), 0
    while at < len(p):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + PAIRS, "right")) - 1)
        first = np.repeat(np.arange(at, to), beside[at:to])
        second = first + 1 + np.arange(len(first)) - (ends[first] - ends[at])
        i, j = order[first], order[second]
        near = (low[i, other] <= high[j, other]) & (low[j, other] <= high[i, other])
        yield i[near], j[near]
        at = to


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]


def meeting_edges(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Which edges p-q touch, cross or cover another one; a common end alone does not count."""
    out = np.zeros(len(p), bool)
    for i, j in close_edges(p, q):
        side = lambda a, b, c: np.sign(_cross(b - a, c - a))
        meet = (side(p[i], q[i], p[j]) * side(p[i], q[i], q[j]) <= 0) & (side(p[j], q[j], p[i]) * side(p[j], q[j], q[i]) <= 0)
        same = lambda a, b: (a == b).all(1)
        at_q = same(q[i], p[j]) | same(q[i], q[j])
        common = at_q | same(p[i], p[j]) | same(p[i], q[j])
        end, mine = np.where(at_q[:, None], q[i], p[i]), np.where(at_q[:, None], p[i], q[i])
        theirs = np.where(same(q[j], end)[:, None], p[j], q[j])
        cover = (_cross(mine - end, theirs - end) == 0) & (((mine - end) * (theirs - end)).sum(1) > 0)
        bad = np.where(common, cover, meet)
        out[i[bad]] = out[j[bad]] = True
    return out


def _hit(p: np.ndarray, q: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Which edges p-q a ray from ``point`` to the right crosses."""
    up = p[:, 1] > point[1]
    return (up != (q[:, 1] > point[1])) & ((_cross(q - p, point - p) > 0) == (q[:, 1] > p[:, 1]))


def _jumping_edges(pts: np.ndarray, a: np.ndarray, b: np.ndarray, ring: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which edges from vertex ``a`` to ``b`` leave another ring on their other side than the vertices between did."""
    out = np.zeros(len(a), bool)
    if len(firsts) > 1:
        for number, first in enumerate(firsts):
            before = np.append(0, np.cumsum(_hit(pts[:-1], pts[1:], pts[first])))
            out |= ((before[b] - before[a] + _hit(pts[a], pts[b], pts[first])) % 2 == 1) & (ring != number)
    return out


def simplify_polygon(rings: list, tol: float) -> list:
    """The rings of one polygon with fewer vertices, none farther than ``tol`` from the line that replaces it.

    Rings of fewer than five vertices, and those that would keep fewer than four, stay as they are, as do null rings.
    """
    parts = [np.array([[p["x"], p["y"]] for p in ring or []], float).reshape(-1, 2) for ring in rings]
    pts = np.concatenate([*parts, np.zeros((0, 2))])
    ends = np.cumsum([len(part) for part in parts], dtype=int)
    spans = [(end - len(part), end) for part, end in zip(parts, ends, strict=True)]
    keep = np.zeros(len(pts), bool)
    for a, b in spans:
        if b - a >= 5:
            _douglas_peucker(pts, keep, a, b - 1, tol)
        if keep[a:b].sum() < 4:
            keep[a:b] = True
    filled = [a for a, b in spans if b > a]
    while not keep.all():
        left = np.flatnonzero(keep)
        ring = np.searchsorted(filled, left, "right") - 1
        inner = ring[:-1] == ring[1:]
        a, b, ring = left[:-1][inner], left[1:][inner], ring[:-1][inner]
        bad = (b > a + 1) & (meeting_edges(pts[a], pts[b]) | _jumping_edges(pts, a, b, ring, np.array(filled)))
        if not bad.any():
            break
        keep[[_farthest(pts, *edge)[0] for edge in zip(a[bad], b[bad], strict=True)]] = True
    return [ring and [p for p, k in zip(ring, keep[a:b], strict=True) if k] for ring, (a, b) in zip(rings, spans, strict=True)]


def simplify(df: DataFrame, rings: str = "rings", tolerance: float = 1e-4) -> DataFrame:
    """Replace the ring column by simplified rings (same type); other columns pass through.

    Runs as ``mapInArrow``: nested ring arrays cross to Python as Arrow
    batches and come back as Arrow arrays of the same type.
    """
    import pyarrow as pa

    schema = df.schema
    ring_type = pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))

    def run(batches):
        for batch in batches:
            polys = batch.column(rings).to_pylist()
            out = [None if rs is None else simplify_polygon(rs, tolerance) for rs in polys]
            cols = [pa.array(out, type=ring_type) if name == rings else batch.column(name)
                    for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(cols, names=batch.schema.names)

    return df.mapInArrow(run, schema)
