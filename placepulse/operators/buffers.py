"""Error-radius matching: blocks within each post's error circle.

The radius is the post's error in metres turned into degrees
(``/ 111320``); geometry is planar in degrees.  Matching runs on distinct
(position, radius) triples and the posts are joined back, as in the
point-in-polygon join.

A circle in a city may reach thousands of blocks.  So discs and blocks are
compared in groups of neighbours, and where one block per post is wanted, only
the best one of each group is kept; blocks that can't be the best are not
measured exactly.  Where the largest block is wanted, or just any, most small
blocks are left out of the comparison with large circles from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.discs import Polygons, lengths, packed, slabs, spread
from ..session import run_dir
from ..sources.sinks import write_parquet
from .spatial import BOUNDS, near_groups, with_bounds

METRES_PER_DEGREE = 111320.0
_DISC = ["px", "py", "spatialerror"]
#: Pairs whose boxes are compared at once (few enough for a processor's cache), and bytes of the groups that a Python worker gets at once.
PAIRS, BATCH_BYTES = 1 << 16, 16 << 20
#: How many of a group's largest blocks are tried first, as one of them mostly lies inside a large disc.
FIRST_BLOCKS = (16, 64)
#: Decimals of areas in square degrees; smaller differences come from rounding alone.
AREA_DECIMALS = 14


def _back(typed: DataFrame, hits: DataFrame, cols) -> DataFrame:
    """Join disc-level results back to every post row with the same position and radius."""
    hits = hits.withColumnRenamed("spatialerror", "_e")
    cond = ((typed["longitude"] == hits["px"]) & (typed["latitude"] == hits["py"])
            & (typed["spatialerror"] == hits["_e"]))
    return typed.join(hits, cond, "left").select("message_id", "source_file", *cols)


def _best(disc: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each pair, the smallest value of its disc; pairs are ordered by disc."""
    first = np.flatnonzero(np.diff(disc, prepend=-1))
    return np.repeat(np.minimum.reduceat(value, first), np.diff(np.append(first, len(disc)))) if len(disc) else value


def _holds(x, y, r, xmin, ymin, xmax, ymax) -> np.ndarray:
    """Whether a disc holds a whole box."""
    return np.hypot(np.maximum(xmax - x, x - xmin), np.maximum(ymax - y, y - ymin)) <= r * (1 - 1e-9)


def _compare(want: str):
    """Function for ``mapInArrow`` that gives each disc of a group its blocks within reach (``near``: id and value).

    ``want`` is 'distance' (all blocks), 'centroid' or 'overlap' (the best block), or 'any' (one block).
    """
    def compare(batches):
        for batch in batches:
            discs, blocks = batch["discs"], batch["polygons"]
            n_discs, n_blocks = lengths(discs), lengths(blocks)
            cx, cy, size = (batch[c].to_numpy() for c in ("cx", "cy", "size"))
            columns = {f.name: c for f, c in zip(discs.type.value_type, discs.flatten().flatten(), strict=True)}
            px, py, error, r = (columns[c].to_numpy(zero_copy_only=False) for c in (*_DISC, "r"))
            block = {f.name: c for f, c in zip(blocks.type.value_type, blocks.flatten().flatten(), strict=True)}
            xmin, ymin, xmax, ymax, *more = (block[c].to_numpy(zero_copy_only=False) for c in block if c not in ("GEOID20", "points", "sizes"))
            shapes, ids = Polygons(block["points"], block["sizes"]), block["GEOID20"]
            rank = np.argsort(pc.sort_indices(ids).to_numpy())
            left, bottom, right, top = px - r, py - r, px + r, py + r
            first_block = np.cumsum(n_blocks) - n_blocks
            # Every disc of a group with the range of its group's blocks.
            group = np.repeat(np.arange(len(n_discs)), n_discs)
            count, order = n_blocks[group], np.arange(len(ids))
            if want in ("overlap", "any"):
                # From the largest block on, up to the first one that lies inside the disc: later ones can't be better.
                order = np.lexsort((rank, -more[0], np.repeat(np.arange(len(n_blocks)), n_blocks)))
                for tried in FIRST_BLOCKS:
                    many = np.flatnonzero(count > tried)
                    for part in slabs(np.full(len(many), tried), PAIRS):
                        d = many[part]
                        b = order[first_block[group[d]][:, None] + np.arange(tried)]
                        x, y = px[d][:, None], py[d][:, None]
                        inside = _holds(x, y, r[d][:, None], xmin[b], ymin[b], xmax[b], ymax[b]) & (shapes.edges[b] > 0)
                        count[d] = np.where(inside.any(1), inside.argmax(1) + 1, count[d])
            for part in slabs(count, PAIRS):
                b = order[spread(first_block[group[part]], count[part])[0]]
                d = np.repeat(np.arange(len(group))[part], count[part])
                for first, last, low, high in ((left, right, xmin, xmax), (bottom, top, ymin, ymax)):
                    met = np.flatnonzero((last[d] >= low[b]) & (first[d] <= high[b]))
                    d, b = d[met], b[met]
                g = group[d]
                home = ((np.floor(np.maximum(left[d], xmin[b]) / size[g]) == cx[g])
                        & (np.floor(np.maximum(bottom[d], ymin[b]) / size[g]) == cy[g]))
                d, b = d[home], b[home]
                x, y, reach = px[d], py[d], r[d]
                if want == "distance":
                    value = shapes.distance(x, y, b)
                    kept = value <= reach
                else:
                    # A block with its box inside the disc is surely within reach, so others must not be worse.
                    sure = _holds(x, y, reach, xmin[b], ymin[b], xmax[b], ymax[b]) & (shapes.edges[b] > 0)
                    if want == "centroid":
                        value = np.hypot(x - more[0][b], y - more[1][b])
                        value = bound = np.where(np.isnan(value), -np.inf, value)  # a block without area comes first
                    elif want == "overlap":
                        value, bound = -more[0][b], -(xmax[b] - xmin[b]) * (ymax[b] - ymin[b])
                    else:
                        value, bound = np.zeros(len(d)), np.where(sure, 0.0, 1.0)
                    limit = _best(d, np.where(sure, value, np.inf))
                    close = np.flatnonzero(bound <= limit + np.where(np.isfinite(limit), np.abs(limit) * 1e-9, 0))
                    d, b, value, sure, x, y, reach = (v[close] for v in (d, b, value, sure, x, y, reach))
                    kept = sure.copy()
                    kept[~sure] = shapes.distance(x[~sure], y[~sure], b[~sure]) <= reach[~sure]
                    if want == "overlap":
                        part = np.flatnonzero(kept & ~(sure & np.isfinite(value)))  # of the others, the disc covers the whole area
                        value[part] = -np.fmin(shapes.overlap(x[part], y[part], reach[part], b[part]), more[0][b[part]])
                d, b, value = d[kept], b[kept], value[kept]
                if want != "distance":
                    best = np.lexsort((rank[b], value, d))
                    best = best[np.flatnonzero(np.diff(d[best], prepend=-1))]
                    d, b, value = d[best], b[best], value[best]
                first = np.flatnonzero(np.diff(d, prepend=-1))
                near = pa.StructArray.from_arrays([ids.take(pa.array(b)), pa.array(value, mask=np.isinf(value))], ["GEOID20", "value"])
                near = pa.ListArray.from_arrays(pa.array(np.append(first, len(d)), pa.int32()), near)
                yield pa.record_batch([*(pa.array(v[d[first]]) for v in (px, py, error)), near], names=[*_DISC, "near"])
    return compare


def _pack(batches):
    """Function for ``mapInArrow`` that puts packed columns in the place of ``rings``."""
    for batch in batches:
        yield pa.record_batch([*batch.drop_columns("rings").columns, *packed(batch["rings"])],
                              names=[*(c for c in batch.schema.names if c != "rings"), "points", "sizes"])


def candidates(typed: DataFrame, blocks: DataFrame, want: str = "distance", *measures) -> DataFrame:
    """Discs of the posts with arrays ``near`` of the blocks within reach; a disc may have several rows.

    ``measures`` are columns of a block that the comparison needs, worked out once for each block.
    """
    spark = typed.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    discs = (typed.select(F.col("longitude").alias("px"), F.col("latitude").alias("py"), "spatialerror").distinct()
             .withColumn("r", F.col("spatialerror") / F.lit(METRES_PER_DEGREE)))
    shapes = with_bounds(blocks).select("GEOID20", *BOUNDS, *measures, "rings")
    numbers = "".join(f"{c} double, " for c in shapes.columns[1:-1])
    shapes = shapes.mapInArrow(_pack, f"GEOID20 string, {numbers}points binary, sizes binary")
    discs, shapes = write_parquet(discs, run_dir(spark, "discs")), write_parquet(shapes, run_dir(spark, "disc-blocks"))
    largest = ("GEOID20", "area") if want in ("overlap", "any") else None
    return near_groups(discs, shapes, "px", "py", "r", largest).mapInArrow(
        _compare(want), "px double, py double, spatialerror double, near array<struct<GEOID20: string, value: double>>")


def _area():
    return F.round(G.area("rings"), AREA_DECIMALS).alias("area")


def buffer_candidates(typed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every (post row, block) with point-to-block distance <= r; posts without any keep one NULL row."""
    found = _back(typed, candidates(typed, blocks), ["spatialerror", F.explode_outer("near").alias("near")])
    return found.select("message_id", "source_file", "spatialerror", "near.GEOID20", F.col("near.value").alias("distance_deg"))


def _best_block(typed: DataFrame, near: DataFrame, value) -> DataFrame:
    best = near.select(*_DISC, F.col("near")[0].alias("n")).groupBy(*_DISC).agg(F.min(F.struct("n.value", "n.GEOID20")).alias("b"))
    return _back(typed, best, ["b.GEOID20", value])


def best_overlap(typed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per post row: the candidate block with the largest disc overlap (ties: smallest GEOID20)."""
    return _best_block(typed, candidates(typed, blocks, "overlap", _area()), (-F.col("b.value")).alias("overlap_deg2"))


def nearest_centroid(typed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per post row: the candidate block whose area centroid is nearest (ties: smallest GEOID20)."""
    c = G.centroid("rings")
    return _best_block(typed, candidates(typed, blocks, "centroid", c["x"].alias("centroid_x"), c["y"].alias("centroid_y")),
                       F.col("b.value").alias("centroid_distance_deg"))


def any_match(typed: DataFrame, outlines: DataFrame) -> DataFrame:
    """Per post row: whether some (simplified) outline lies within distance r."""
    hit = candidates(typed, outlines, "any", _area()).select(*_DISC).distinct().withColumn("hit", F.lit(True))
    return _back(typed, hit, ["hit"]).select("message_id", "source_file",
                                             F.coalesce("hit", F.lit(False)).alias("matched"))
