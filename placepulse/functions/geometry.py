"""Planar polygon expressions over ring arrays.

A polygon is ``ARRAY<ARRAY<STRUCT<x DOUBLE, y DOUBLE>>>``: the first ring is
the outer boundary, further rings are holes; rings are closed (last vertex
equals the first).  Every function here returns a Spark SQL expression built
from higher-order functions (``aggregate``, ``transform``, ``exists``), so
the geometry runs inside the JVM with no Python per row.

Ray casting uses the even-odd rule over *all* rings, which gives holes (and
several parts) without special cases.  Edge tests are exact: a point is on
an edge when its cross product with the edge is zero and it lies within the
edge's bounding box.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edges(ring: str) -> str:
    """Indexes 1..n-1 of a ring's edges (edge i joins vertex i-1 to vertex i); empty for rings under 2 vertices."""
    return f"IF(size({ring}) < 2, array(), sequence(1, size({ring}) - 1))"


def inside_sql(rings: str, px: str, py: str) -> str:
    """Even-odd ray cast to +x: true when the point is inside (boundary points may go either way)."""
    crossing = (
        f"((r[i - 1].y > {py}) != (r[i].y > {py})) AND "
        f"({px} < (r[i].x - r[i - 1].x) * ({py} - r[i - 1].y) / (r[i].y - r[i - 1].y) + r[i - 1].x)"
    )
    ring_parity = f"aggregate({_edges('r')}, false, (a, i) -> a != ({crossing}))"
    return f"aggregate({rings}, false, (acc, r) -> acc != {ring_parity})"


def on_edge_sql(rings: str, px: str, py: str) -> str:
    """True when the point lies exactly on some ring edge (vertices included)."""
    on_seg = (
        f"((r[i].x - r[i - 1].x) * ({py} - r[i - 1].y) - (r[i].y - r[i - 1].y) * ({px} - r[i - 1].x) = 0) AND "
        f"({px} BETWEEN least(r[i - 1].x, r[i].x) AND greatest(r[i - 1].x, r[i].x)) AND "
        f"({py} BETWEEN least(r[i - 1].y, r[i].y) AND greatest(r[i - 1].y, r[i].y))"
    )
    return f"exists({rings}, r -> exists({_edges('r')}, i -> {on_seg}))"


def within(rings: str, px: str, py: str) -> Column:
    """Strictly inside the outer ring and not inside or on a hole; edge points are outside."""
    return F.expr(f"({inside_sql(rings, px, py)}) AND NOT ({on_edge_sql(rings, px, py)})")


def intersects(rings: str, px: str, py: str) -> Column:
    """Inside the polygon or on any of its ring edges."""
    return F.expr(f"({inside_sql(rings, px, py)}) OR ({on_edge_sql(rings, px, py)})")


def edges_sql(rings: str) -> str:
    """All ring edges as ARRAY<STRUCT<x1, y1, x2, y2>> (rings concatenated; even-odd needs no ring boundaries)."""
    return (f"flatten(transform({rings}, r -> transform({_edges('r')}, i -> "
            "named_struct('x1', r[i - 1].x, 'y1', r[i - 1].y, 'x2', r[i].x, 'y2', r[i].y))))")


def inside_edges_sql(edges: str, px: str, py: str) -> str:
    """Even-odd ray cast over an edge list (parity of crossings of the ray to +x)."""
    crossing = (f"((e.y1 > {py}) != (e.y2 > {py})) AND "
                f"({px} < (e.x2 - e.x1) * ({py} - e.y1) / (e.y2 - e.y1) + e.x1)")
    return f"aggregate({edges}, false, (a, e) -> a != ({crossing}))"


def on_edges_sql(edges: str, px: str, py: str) -> str:
    """True when the point lies exactly on an edge of the list."""
    return (f"exists({edges}, e -> ((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1) = 0) AND "
            f"({px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AND "
            f"({py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)))")


def edge_distance_sql(rings: str, px: str, py: str) -> str:
    """Least Euclidean distance from the point to any ring edge."""
    seg = (
        "named_struct('ax', r[i - 1].x - {px}, 'ay', r[i - 1].y - {py}, "
        "'dx', r[i].x - r[i - 1].x, 'dy', r[i].y - r[i - 1].y)"
    ).format(px=px, py=py)
    # t = clamp(-(a.d)/(d.d), 0, 1); distance = |a + t d|
    t = "IF(s.dx * s.dx + s.dy * s.dy = 0, 0D, greatest(0D, least(1D, -(s.ax * s.dx + s.ay * s.dy) / (s.dx * s.dx + s.dy * s.dy))))"
    dist = f"hypot(s.ax + ({t}) * s.dx, s.ay + ({t}) * s.dy)"
    ring_min = f"aggregate(transform({_edges('r')}, i -> {seg}), CAST('Infinity' AS DOUBLE), (m, s) -> least(m, {dist}))"
    return f"aggregate({rings}, CAST('Infinity' AS DOUBLE), (acc, r) -> least(acc, {ring_min}))"


def distance(rings: str, px: str, py: str) -> Column:
    """Point-to-polygon distance: 0 inside or on the boundary, else the least distance to an edge."""
    return F.expr(
        f"IF(({inside_sql(rings, px, py)}) OR ({on_edge_sql(rings, px, py)}), 0D, {edge_distance_sql(rings, px, py)})"
    )


def _ring_signed_area_sql(ring: str, ox: str, oy: str) -> str:
    """Shoelace signed area of one ring with coordinates taken relative to (ox, oy)."""
    cross = (f"(({ring}[i - 1].x - {ox}) * ({ring}[i].y - {oy}) - ({ring}[i].x - {ox}) * ({ring}[i - 1].y - {oy}))")
    return f"aggregate({_edges(ring)}, 0D, (a, i) -> a + {cross}) / 2"


def area_sql(rings: str) -> str:
    """Planar area of the outer ring minus the areas of the holes (orientation-free)."""
    ox, oy = f"{rings}[0][0].x", f"{rings}[0][0].y"
    return (f"abs({_ring_signed_area_sql(f'{rings}[0]', ox, oy)}) - "
            f"aggregate(slice({rings}, 2, greatest(size({rings}) - 1, 0)), 0D, "
            f"(a, h) -> a + abs({_ring_signed_area_sql('h', ox, oy)}))")


def area(rings: str) -> Column:
    return F.expr(area_sql(rings))


def centroid_sql(rings: str) -> str:
    """Area centroid of the polygon (outer ring minus holes) as struct<x, y>."""
    ox, oy = f"{rings}[0][0].x", f"{rings}[0][0].y"

    def moments(ring: str) -> str:
        cross = f"(({ring}[i - 1].x - {ox}) * ({ring}[i].y - {oy}) - ({ring}[i].x - {ox}) * ({ring}[i - 1].y - {oy}))"
        mx = f"(({ring}[i - 1].x - {ox}) + ({ring}[i].x - {ox})) * {cross}"
        my = f"(({ring}[i - 1].y - {oy}) + ({ring}[i].y - {oy})) * {cross}"
        return (f"aggregate({_edges(ring)}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
                f"(s, i) -> named_struct('a', s.a + {cross} / 2, 'mx', s.mx + {mx} / 6, 'my', s.my + {my} / 6))")

    # Each ring's moments are flipped to positive orientation; holes are subtracted.
    ring_terms = (f"transform({rings}, (r, k) -> "
                  f"struct({moments('r')} AS m, IF(k = 0, 1D, -1D) AS w))")
    total = (f"aggregate({ring_terms}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
             "(s, t) -> named_struct('a', s.a + t.w * abs(t.m.a), "
             "'mx', s.mx + t.w * signum(t.m.a) * t.m.mx, 'my', s.my + t.w * signum(t.m.a) * t.m.my))")
    return (f"aggregate(array({total}), CAST(NULL AS STRUCT<x: DOUBLE, y: DOUBLE>), "
            f"(z, c) -> IF(c.a = 0, CAST(NULL AS STRUCT<x: DOUBLE, y: DOUBLE>), "
            f"named_struct('x', {ox} + c.mx / c.a, 'y', {oy} + c.my / c.a)))")


def centroid(rings: str) -> Column:
    return F.expr(centroid_sql(rings))


def disc_overlap_sql(rings: str, px: str, py: str, radius: str) -> str:
    """Exact area of the disc of ``radius`` around (px, py) intersected with the polygon.

    Each edge (a, b), taken relative to the centre, contributes the signed area
    of the disc intersected with triangle (centre, a, b): the part of the edge
    inside the circle adds a triangle, the parts outside add circular sectors.
    Summed over a ring this is the signed area of disc and ring; holes are
    subtracted by absolute value.
    """
    r = radius
    seg = (f"named_struct('ax', h[i - 1].x - {px}, 'ay', h[i - 1].y - {py}, "
           f"'dx', h[i].x - h[i - 1].x, 'dy', h[i].y - h[i - 1].y)")
    # Roots of |a + t d|^2 = r^2, clamped to the segment.
    quad = ("named_struct('ax', s.ax, 'ay', s.ay, 'dx', s.dx, 'dy', s.dy, "
            "'dd', s.dx * s.dx + s.dy * s.dy, 'ad', s.ax * s.dx + s.ay * s.dy, "
            f"'disc', (s.ax * s.dx + s.ay * s.dy) * (s.ax * s.dx + s.ay * s.dy) "
            f"- (s.dx * s.dx + s.dy * s.dy) * (s.ax * s.ax + s.ay * s.ay - {r} * {r}))")
    t1 = "IF(q.dd = 0 OR q.disc <= 0, 0D, greatest(0D, least(1D, (-q.ad - sqrt(q.disc)) / q.dd)))"
    t2 = "IF(q.dd = 0 OR q.disc <= 0, 0D, greatest(0D, least(1D, (-q.ad + sqrt(q.disc)) / q.dd)))"
    pts = ("named_struct('ax', q.ax, 'ay', q.ay, 'bx', q.ax + q.dx, 'by', q.ay + q.dy, "
           f"'p1x', q.ax + ({t1}) * q.dx, 'p1y', q.ay + ({t1}) * q.dy, "
           f"'p2x', q.ax + ({t2}) * q.dx, 'p2y', q.ay + ({t2}) * q.dy)")

    def sector(ux, uy, vx, vy):
        return f"({r} * {r} / 2 * atan2({ux} * {vy} - {uy} * {vx}, {ux} * {vx} + {uy} * {vy}))"

    tri = "((p.p1x * p.p2y - p.p1y * p.p2x) / 2)"
    piece = f"({sector('p.ax', 'p.ay', 'p.p1x', 'p.p1y')} + {tri} + {sector('p.p2x', 'p.p2y', 'p.bx', 'p.by')})"
    ring_area = (f"abs(aggregate(transform(transform(transform({_edges('h')}, i -> {seg}), s -> {quad}), q -> {pts}), "
                 f"0D, (a, p) -> a + {piece}))")
    return (f"IF({r} < 0, 0D, aggregate(transform({rings}, (h, k) -> IF(k = 0, 1D, -1D) * {ring_area}), "
            f"0D, (a, v) -> a + v))")


def disc_overlap(rings: str, px: str, py: str, radius: str) -> Column:
    return F.expr(disc_overlap_sql(rings, px, py, radius))


def bounds(rings: str) -> list[Column]:
    """xmin, ymin, xmax, ymax of all vertices."""
    flat = f"flatten({rings})"
    return [
        F.expr(f"array_min(transform({flat}, p -> p.x))").alias("xmin"),
        F.expr(f"array_min(transform({flat}, p -> p.y))").alias("ymin"),
        F.expr(f"array_max(transform({flat}, p -> p.x))").alias("xmax"),
        F.expr(f"array_max(transform({flat}, p -> p.y))").alias("ymax"),
    ]


def shift_antimeridian(rings: str) -> Column:
    """Move every vertex east of the prime meridian (x > 0) to x - 360, so far-west islands draw next to the mainland."""
    return F.expr(
        f"transform({rings}, r -> transform(r, p -> named_struct('x', IF(p.x > 0, p.x - 360D, p.x), 'y', p.y)))"
    )


class AlbersEqualArea:
    """Ellipsoidal Albers equal-area conic (Snyder 1987, eqs. 14-1 to 14-4, 3-12).

    The defaults are the conterminous-US parameters on GRS80: standard
    parallels 29.5 and 45.5 N, origin 23 N, central meridian 96 W, no false
    easting or northing.
    """

    def __init__(self, lat1=29.5, lat2=45.5, lat0=23.0, lon0=-96.0, a=6378137.0, inv_f=298.257222101):
        f = 1.0 / inv_f
        self.a = a
        self.e2 = 2 * f - f * f
        self.e = math.sqrt(self.e2)
        self.lon0 = lon0

        def q(phi):
            s = math.sin(math.radians(phi))
            e = self.e
            return (1 - self.e2) * (s / (1 - self.e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

        def m(phi):
            s = math.sin(math.radians(phi))
            return math.cos(math.radians(phi)) / math.sqrt(1 - self.e2 * s * s)

        m1, m2 = m(lat1), m(lat2)
        q0, q1, q2 = q(lat0), q(lat1), q(lat2)
        self.n = (m1 * m1 - m2 * m2) / (q2 - q1)
        self.C = m1 * m1 + self.n * q1
        self.rho0 = a * math.sqrt(self.C - self.n * q0) / self.n

    def point_sql(self, lon: str, lat: str) -> str:
        """SQL struct<x, y> in metres for a lon/lat pair in degrees."""
        e, e2 = repr(self.e), repr(self.e2)
        s = f"sin(radians({lat}))"
        q = f"((1 - {e2}) * ({s} / (1 - {e2} * {s} * {s}) - (1 / (2 * {e})) * ln((1 - {e} * {s}) / (1 + {e} * {s}))))"
        rho = f"({self.a!r} * sqrt({self.C!r} - {self.n!r} * {q}) / {self.n!r})"
        theta = f"({self.n!r} * radians({lon} - ({self.lon0!r})))"
        return f"named_struct('x', {rho} * sin({theta}), 'y', {self.rho0!r} - {rho} * cos({theta}))"

    def rings_sql(self, rings: str) -> str:
        return f"transform({rings}, r -> transform(r, p -> {self.point_sql('p.x', 'p.y')}))"

    def area_m2(self, rings: str) -> Column:
        """Equal-area planar area of the polygon in square metres."""
        projected = self.rings_sql(rings)
        return F.expr(f"aggregate(array({projected}), 0D, (z, pr) -> {area_sql('pr')})")
