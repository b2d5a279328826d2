"""The grid-partitioned join against a brute-force ray cast over every block."""

import os

import numpy as np
import pytest

from placepulse.operators import merge as M
from placepulse.operators.blocks import national_blocks
from placepulse.operators.placement import place, place_with_confidence
from placepulse.sources.tables import read_table


def brute_force(points, blocks):
    """For each point, the set of blocks it is strictly within (numpy, all blocks)."""
    out = {}
    for gid, rings in blocks:
        rs = [np.array([[p["x"], p["y"]] for p in r]) for r in rings]
        xs = np.array([p[0] for p in points])
        ys = np.array([p[1] for p in points])
        parity = np.zeros(len(points), dtype=bool)
        edge = np.zeros(len(points), dtype=bool)
        for r in rs:
            for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
                cond = (y1 > ys) != (y2 > ys)
                with np.errstate(divide="ignore", invalid="ignore"):
                    xc = (x2 - x1) * (ys - y1) / (y2 - y1) + x1
                parity ^= cond & (xs < xc)
                cross = (x2 - x1) * (ys - y1) - (y2 - y1) * (xs - x1)
                edge |= ((cross == 0) & (xs >= min(x1, x2)) & (xs <= max(x1, x2))
                         & (ys >= min(y1, y2)) & (ys <= max(y1, y2)))
        for i in np.nonzero(parity & ~edge)[0]:
            out.setdefault(points[i], set()).add(gid)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_within_join_equals_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    blocks = read_table(spark, root, "census_blocks")
    typed = M.type_posts(M.merge_scores(read_table(spark, root, "geo_posts"), read_table(spark, root, "post_scores"),
                                        read_table(spark, root, "rescores")))
    pts = [(r.longitude, r.latitude) for r in typed.select("longitude", "latitude").distinct().collect()]
    want = brute_force(pts, [(r.GEOID20, r.rings) for r in blocks.select("GEOID20", "rings").collect()])
    got = {}
    hits = place(typed.select("longitude", "latitude").distinct(), blocks, block_cols=["GEOID20"])
    for r in hits.collect():
        got.setdefault((r.longitude, r.latitude), set()).add(r.GEOID20)
    assert got == want
    assert len(want) > 0


def test_left_join_keeps_every_post_and_grades(spark, small):
    typed = M.type_posts(M.merge_scores(read_table(spark, small, "geo_posts"), read_table(spark, small, "post_scores"),
                                        read_table(spark, small, "rescores")))
    nat = national_blocks(read_table(spark, small, "census_blocks"))
    left = place_with_confidence(typed, nat, how="left")
    inner = place_with_confidence(typed, nat)
    assert left.count() == typed.count()
    assert left.where("GEOID20 IS NOT NULL").count() == inner.count()
    assert left.where("GEOID20 IS NULL AND confidence IS NOT NULL").count() == 0
    grades = {r.confidence for r in inner.select("confidence").distinct().collect()}
    assert grades <= {1.0, 0.8, 0.5, 0.3, 0.15, 0.05}


def test_plan_has_no_cartesian_product_or_python(spark, small):
    typed = M.type_posts(M.merge_scores(read_table(spark, small, "geo_posts"), read_table(spark, small, "post_scores"),
                                        read_table(spark, small, "rescores")))
    nat = national_blocks(read_table(spark, small, "census_blocks"))
    plan = place_with_confidence(typed, nat)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
