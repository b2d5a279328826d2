"""Place typed posts in census blocks and grade each match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.confidence import confidence
from ..functions.typing import decimal_or_null
from .blocks import ID_COLUMNS
from .spatial import index_polygon_edges, match_points

BLOCK_ATTRS = ID_COLUMNS + ["block_area_m2", "block_diameter_m"]

PLACED_COLUMNS = ["message_id", "latitude", "longitude", "sentiment", "date", "year", "month", "gps",
                  "spatialerror", "user_id", "text"] + BLOCK_ATTRS + ["confidence"]

#: Block id as a number; the only block column that the edge index repeats.
BLOCK_KEY = "block"


def with_block_key(blocks: DataFrame) -> DataFrame:
    """Add the numeric key of each block; block ids are digits throughout."""
    return blocks.withColumn(BLOCK_KEY, F.col("GEOID20").cast("long"))


def block_edge_index(blocks: DataFrame) -> DataFrame:
    """Edge index of the blocks for :func:`place`; worth storing when several jobs use it."""
    return index_polygon_edges(with_block_key(blocks), BLOCK_KEY)


def coordinates(posts: DataFrame) -> DataFrame:
    """Distinct usable coordinates (px, py) of raw post rows, whose positions are text."""
    return posts.select(decimal_or_null("longitude").alias("px"), decimal_or_null("latitude").alias("py")).dropna().distinct()


def place(posts: DataFrame, blocks: DataFrame, predicate: str = "within", how: str = "inner",
          block_cols=None, edges: DataFrame | None = None, coords: DataFrame | None = None) -> DataFrame:
    """Join posts to the blocks that contain their point (longitude, latitude).

    Matching runs once per distinct coordinate, on block keys alone; then the
    block's columns are looked up and the posts are joined back on the
    coordinate (adaptive skew handling splits a hot coordinate).  ``coords`` may
    hold the posts' distinct coordinates, and others besides; without it, ``posts``
    is read twice and should be a stored table.
    """
    block_cols = list(block_cols or BLOCK_ATTRS)
    if coords is None:
        coords = posts.select(F.col("longitude").alias("px"), F.col("latitude").alias("py")).distinct()
    hits = match_points(coords, edges if edges is not None else block_edge_index(blocks), BLOCK_KEY, predicate)
    hits = hits.join(with_block_key(blocks).select(BLOCK_KEY, *block_cols), BLOCK_KEY).drop(BLOCK_KEY)
    cond = (posts["longitude"] == hits["px"]) & (posts["latitude"] == hits["py"])
    return posts.join(hits, cond, how).drop("px", "py")


def place_with_confidence(typed: DataFrame, national: DataFrame, how: str = "inner",
                          edges: DataFrame | None = None, coords: DataFrame | None = None) -> DataFrame:
    """Posts within blocks, with the block's ids, area, diameter and a confidence grade.

    ``edges`` is an optional stored edge index of ``national`` (see
    :func:`block_edge_index`) so the block preparation is not redone, ``coords``
    an optional table of coordinates (see :func:`place`).  Post
    columns that ``typed`` lacks are left out of the result.
    """
    placed = place(typed, national, "within", how, edges=edges, coords=coords).withColumnRenamed("score", "sentiment")
    conf = F.when(F.col("GEOID20").isNotNull(), confidence()) if how != "inner" else confidence()
    present = [c for c in PLACED_COLUMNS if c in placed.columns]
    return placed.select(*present, conf.alias("confidence"))
