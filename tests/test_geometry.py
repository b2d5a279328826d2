"""Ring expressions against hand-made polygons and brute-force numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from placepulse.functions import geometry as G

SQUARE_WITH_HOLE = [
    [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
    [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)],
]
TRIANGLE = [[(0.0, 0.0), (2.0, 0.0), (0.0, 2.0), (0.0, 0.0)]]


def poly_df(spark, polys, points):
    rows = []
    for pid, rings in enumerate(polys):
        for qid, (x, y) in enumerate(points):
            rows.append((pid, qid, [[{"x": a, "y": b} for a, b in r] for r in rings], x, y))
    return spark.createDataFrame(rows, "pid int, qid int, rings array<array<struct<x:double,y:double>>>, px double, py double")


def test_within_and_intersects_cases(spark):
    pts = [(3.0, 3.0), (1.5, 1.5), (1.0, 1.5), (0.0, 2.0), (4.0, 4.0), (5.0, 1.0), (2.0, 3.0), (2.0, 1.0)]
    df = poly_df(spark, [SQUARE_WITH_HOLE], pts)
    got = {r.qid: (r.w, r.i) for r in df.select(
        "qid", G.within("rings", "px", "py").alias("w"), G.intersects("rings", "px", "py").alias("i")).collect()}
    assert got[0] == (True, True)      # inside the outer ring
    assert got[1] == (False, False)    # strictly inside the hole
    assert got[2] == (False, True)     # on the hole edge
    assert got[3] == (False, True)     # on the outer edge
    assert got[4] == (False, True)     # on a vertex
    assert got[5] == (False, False)    # outside
    assert got[6] == (True, True)
    assert got[7] == (False, True)     # hole vertex


def _seg_dist(p, a, b):
    a, b, p = np.array(a), np.array(b), np.array(p)
    d = b - a
    t = 0.0 if d @ d == 0 else max(0.0, min(1.0, ((p - a) @ d) / (d @ d)))
    return float(np.linalg.norm(a + t * d - p))


def test_distance_area_centroid(spark):
    pts = [(5.0, 1.0), (-1.0, -1.0), (3.0, 3.0), (1.5, 1.5)]
    df = poly_df(spark, [SQUARE_WITH_HOLE], pts)
    out = {r.qid: r for r in df.select("qid", G.distance("rings", "px", "py").alias("d"),
                                        G.area("rings").alias("a"), G.centroid("rings").alias("c")).collect()}
    assert out[0].d == pytest.approx(1.0)
    assert out[1].d == pytest.approx(math.sqrt(2))
    assert out[2].d == 0.0
    assert out[3].d == pytest.approx(0.5)      # inside the hole: distance to the hole edge
    assert out[0].a == pytest.approx(15.0)
    # centroid of 4x4 square minus unit square at (1.5, 1.5): (16*2 - 1*1.5) / 15
    assert out[0].c.x == pytest.approx((32 - 1.5) / 15)
    assert out[0].c.y == pytest.approx((32 - 1.5) / 15)


def _disc_overlap_grid(rings, cx, cy, r, n=1200):
    xs = np.linspace(cx - r, cx + r, n)
    ys = np.linspace(cy - r, cy + r, n)
    X, Y = np.meshgrid(xs, ys)
    inside_disc = (X - cx) ** 2 + (Y - cy) ** 2 <= r * r
    parity = np.zeros_like(X, dtype=bool)
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            cond = ((y1 > Y) != (y2 > Y))
            with np.errstate(divide="ignore", invalid="ignore"):
                xc = (x2 - x1) * (Y - y1) / (y2 - y1) + x1
            parity ^= cond & (X < xc)
    cell = (xs[1] - xs[0]) * (ys[1] - ys[0])
    return float((inside_disc & parity).sum() * cell)


@pytest.mark.parametrize("cx,cy,r", [(3.0, 3.0, 0.5), (1.5, 1.5, 1.0), (0.0, 0.0, 1.5), (2.0, 2.0, 10.0), (6.0, 6.0, 1.0)])
def test_disc_overlap_matches_grid_count(spark, cx, cy, r):
    df = poly_df(spark, [SQUARE_WITH_HOLE], [(cx, cy)]).withColumn("r", F.lit(r))
    got = df.select(G.disc_overlap("rings", "px", "py", "r").alias("o")).first().o
    want = _disc_overlap_grid(SQUARE_WITH_HOLE, cx, cy, r)
    assert got == pytest.approx(want, rel=0.01, abs=1e-3)


def test_albers_area_matches_numeric_integration(spark):
    proj = G.AlbersEqualArea()
    ring = [(-100.0, 40.0), (-99.0, 40.0), (-99.0, 41.0), (-100.0, 41.0), (-100.0, 40.0)]
    df = poly_df(spark, [[ring]], [(0.0, 0.0)])
    got = df.select(proj.area_m2("rings").alias("a")).first().a
    # Area of a lon/lat box on the GRS80 ellipsoid (authalic latitude formula).
    a, f = 6378137.0, 1 / 298.257222101
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi):
        s = math.sin(math.radians(phi))
        return (1 - e2) * (s / (1 - e2 * s * s) - 1 / (2 * e) * math.log((1 - e * s) / (1 + e * s)))

    want = a * a / 2 * math.radians(1.0) * (q(41.0) - q(40.0))
    # Straight edges in the projection differ slightly from parallels; within 0.1 %.
    assert got == pytest.approx(want, rel=1e-3)


def test_antimeridian_shift(spark):
    df = poly_df(spark, [[[(179.0, 50.0), (-179.0, 50.0), (-179.0, 51.0), (179.0, 50.0)]]], [(0.0, 0.0)])
    r = df.select(G.shift_antimeridian("rings").alias("s")).first().s
    assert [p.x for p in r[0]] == [-181.0, -179.0, -179.0, -181.0]
