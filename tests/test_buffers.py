"""Error-radius joins against a plain distance test of every post and block."""

import math

import numpy as np
import pyarrow as pa
import pytest

from placepulse.functions.discs import Polygons, packed
from placepulse.operators import buffers as B
from placepulse.operators import spatial
from placepulse.plans import blocks as plans

M = B.METRES_PER_DEGREE
BLOCK = "GEOID20 string, rings array<array<struct<x: double, y: double>>>"


def square(x, y, side):
    return [[(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]]


def box_distance(px, py, x, y, side):
    return math.hypot(max(x - px, 0, px - x - side), max(y - py, 0, py - y - side))


@pytest.fixture(scope="module")
def made_up(spark):
    """Small city blocks of 100 m beside one of 50 km, and posts with radii from nothing to 100 km."""
    side = 100 / M
    squares = [(f"{i:02}{j:02}", -90 + i * side, 40 + j * side, side) for i in range(20) for j in range(20)]
    squares.append(("9999", -89.9, 40.0, 50_000 / M))
    posts = [(str(n), "f", -90 + dx, 40 + dy, r) for n, (dx, dy, r) in enumerate([
        (0.001, 0.001, 0.0), (0.001, 0.001, 30.0), (0.0095, 0.0042, 250.0), (0.05, 0.01, 10_000.0), (0.3, 0.2, 10.0),
        (-0.5, 0.0, 10_000.0), (-0.5, 0.0, 100_000.0), (0.001, 0.001, 30.0), (90.0, 10.0, 5e7)])]
    posts.append(("none", "f", -90.0, 40.0, -1.0))
    return (posts, squares, spark.createDataFrame(
        posts, "message_id string, source_file string, longitude double, latitude double, spatialerror double"),
        spark.createDataFrame([(g, square(x, y, s)) for g, x, y, s in squares], BLOCK))


def test_candidates_equal_brute_force(made_up):
    posts, squares, typed, blocks = made_up
    want = {(p[0], g) for p in posts for g, x, y, s in squares if p[4] >= 0 and box_distance(p[2], p[3], x, y, s) <= p[4] / M}
    rows = B.buffer_candidates(typed, blocks).collect()
    assert {(r.message_id, r.GEOID20) for r in rows if r.GEOID20} == want
    assert len(rows) == len(want) + len({p[0] for p in posts} - {i for i, _ in want})


def test_best_block_per_post(made_up):
    posts, squares, typed, blocks = made_up
    near = {r.message_id: r.GEOID20 for r in B.nearest_centroid(typed, blocks).collect()}
    for i, _, px, py, r in posts:
        inside = [(math.hypot(px - x - s / 2, py - y - s / 2), g) for g, x, y, s in squares
                  if r >= 0 and box_distance(px, py, x, y, s) <= r / M]
        best = min(inside, default=(0, None))
        assert near[i] == best[1] or any(g == near[i] and d - best[0] < 1e-9 for d, g in inside)
    overlap = {r.message_id: r for r in B.best_overlap(typed, blocks).collect()}
    assert overlap["3"].GEOID20 == "9999" or overlap["3"].overlap_deg2 > 0
    assert overlap["4"].GEOID20 == "9999"
    assert overlap["4"].overlap_deg2 == pytest.approx(math.pi * (10 / M) ** 2, rel=1e-6)
    matched = {r.message_id: r.matched for r in B.any_match(typed, blocks).collect()}
    assert matched == {i: near[i] is not None for i in matched}


def test_large_discs_leave_out_small_blocks(spark):
    """Of 10,000 made-up blocks of different sizes, a large disc is compared with few, and the best one is found."""
    side = 100 / M
    squares = [(f"{i:03}{j:03}", -90 + i * side, 40 + j * side, side * (0.5 + (i * 37 + j * 61) % 97 / 200)) for i in range(100) for j in range(100)]
    blocks = spark.createDataFrame([(g, square(x, y, s)) for g, x, y, s in squares], BLOCK)
    posts = [(str(n), "f", -90 + dx * side, 40 + dy * side, r) for n, (dx, dy, r) in enumerate([
        (50, 50, 3000.0), (31.3, 64.2, 1400.0), (-8, 50, 900.0), (99, 3, 2500.0), (70.5, 20.1, 120.0), (-60, -60, 8000.0), (-40, 50, 3500.0)])]
    typed = spark.createDataFrame(posts, "message_id string, source_file string, longitude double, latitude double, spatialerror double")
    found = {r.message_id: r for r in B.best_overlap(typed, blocks).collect()}
    matched = {r.message_id: r.matched for r in B.any_match(typed, blocks).collect()}
    for i, _, px, py, r in posts:
        near = [(s * s, g) for g, x, y, s in squares if box_distance(px, py, x, y, s) <= r / M]
        held = [(-round(s * s, B.AREA_DECIMALS), g) for g, x, y, s in squares
                if math.hypot(max(x + s - px, px - x), max(y + s - py, py - y)) <= r / M]
        assert matched[i] == bool(near)
        assert (found[i].GEOID20 is None) == (not near)
        if held:
            assert -found[i].overlap_deg2 <= min(held)[0] * (1 - 1e-6)
    bounded = spatial.with_bounds(blocks).select("GEOID20", *spatial.BOUNDS, B._area())
    level = spatial.polygon_level()
    finest = bounded.select(level.alias("l")).agg({"l": "max"}).first()[0]
    kept = spatial.listed_levels(bounded, [finest + 5], "GEOID20", "area")
    # Blocks at the rim of the map stay, as a disc may reach them and no others.
    inner = kept.where("substr(GEOID20, 1, 3) between '035' and '064' and substr(GEOID20, 4) between '035' and '064'")
    assert inner.count() < 900 / 4


def test_crowded_cells_are_cut_into_groups(made_up, monkeypatch):
    posts, squares, typed, blocks = made_up
    monkeypatch.setattr(spatial, "GROUP_DISCS", 2)
    monkeypatch.setattr(spatial, "GROUP_POLYGONS", 50)
    groups = B.candidates(typed, blocks.where("GEOID20 < '2'"), "distance").groupBy("px", "py", "spatialerror").count()
    assert groups.agg({"count": "max"}).first()[0] > 1
    test_candidates_equal_brute_force(made_up)


def test_distances_to_polygons_with_holes_and_without_edges():
    hole = square(4, 4, 2)[0]
    polygons = [None, [*square(0, 0, 10), hole], [], square(20, 0, 1)]
    column = pa.array([p and [[{"x": x, "y": y} for x, y in ring] for ring in p] for p in polygons],
                      pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))
    pairs = [(5, 5, 1, 1), (4, 5, 1, 0), (1, 1, 1, 0), (13, 14, 1, 5), (0, 0, 0, math.inf), (0, 0, 2, math.inf), (20.5, 3, 3, 2), (21, 1, 3, 0)]
    px, py, polygon, distance = (np.array(v) for v in zip(*pairs, strict=True))
    assert Polygons(*packed(column)).distance(px.astype(float), py.astype(float), polygon).tolist() == distance.tolist()


def test_posts_are_merged_once(spark, small):
    """The result starts from stored positions, so that posts and scores are not joined again for it."""
    assert not any("geo_posts" in f for f in plans.buffer_candidates(spark, small).inputFiles())
