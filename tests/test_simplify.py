"""Simplified polygons against brute-force tests of validity."""

import itertools

import numpy as np

from placepulse.operators.simplify import close_edges, simplify, simplify_polygon


def ring(points):
    return [{"x": float(x), "y": float(y)} for x, y in [*points, points[0]]]


def wavy(rng, n, radius, spread, centre=(0.0, 0.0)):
    angle = np.linspace(0, 2 * np.pi, n, endpoint=False)
    r = radius + spread * rng.random(n)
    return list(zip(centre[0] + r * np.cos(angle), centre[1] + r * np.sin(angle), strict=True))


def inside(point, ring):
    odd = False
    for a, b in itertools.pairwise(ring):
        if (a["y"] > point["y"]) != (b["y"] > point["y"]):
            odd ^= point["x"] < a["x"] + (point["y"] - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
    return odd


def crossing(rings):
    side = lambda a, b, c: (b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (c["x"] - a["x"])
    edges = [e for r in rings for e in itertools.pairwise(r)]
    return any(side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
               for (a, b), (c, d) in itertools.combinations(edges, 2))


def test_a_hole_in_a_corner_that_would_be_cut_off_stays_inside():
    outline = ring([(0, 0), (10, 0), (10, 4), (10.9, 5), (10, 6), (10, 10), (0, 10)])
    hole = ring([(10.2, 4.8), (10.5, 5), (10.2, 5.2)])
    alone, = simplify_polygon([outline], 1.0)
    assert len(alone) == 5
    both = simplify_polygon([outline, hole], 1.0)
    assert not crossing(both) and all(inside(p, both[0]) for p in both[1])


def test_polygons_stay_valid():
    rng = np.random.default_rng(1)
    fewer = 0
    for _ in range(60):
        # The hole nearly touches the outline, and a second part lies close to it.
        rings = [ring(wavy(rng, 60, 10, 1)), ring(wavy(rng, 40, 8.8, 1)), ring(wavy(rng, 20, 1, 0.5, (12.6, 0)))]
        out = simplify_polygon(rings, 0.6)
        assert not crossing(out)
        for a, b in itertools.permutations(range(3), 2):
            assert inside(out[a][0], out[b]) == inside(rings[a][0], rings[b])
        assert all(p in r for r, o in zip(rings, out, strict=True) for p in o) and all(o[0] == o[-1] for o in out)
        fewer += sum(map(len, out)) < 0.8 * sum(map(len, rings))
    assert fewer > 50


def test_long_outlines_need_few_comparisons():
    for points in (wavy(np.random.default_rng(2), 10_000, 10, 0.001), [(0, y) for y in range(5000)] + [(1, y) for y in range(5000, 0, -1)]):
        p = np.array(points)
        assert sum(len(i) for i, _ in close_edges(p, np.roll(p, -1, 0))) < 10 * len(p)


def test_odd_rows(spark):
    square = ring([(0, 0), (1, 0), (1, 1), (0, 1)])
    flat = ring([(0, 0), (1, 0), (2, 0), (3, 0), (2, 0), (1, 0)])
    rows = [(1, None), (2, []), (3, [None, square]), (4, [[]]), (5, [square, square]), (6, [flat])]
    df = spark.createDataFrame(rows, "id int, rings array<array<struct<x: double, y: double>>>")
    found = {r.id: r.rings and [x and [p.asDict() for p in x] for x in r.rings] for r in simplify(df, tolerance=0.1).collect()}
    assert found == dict(rows)
