"""Grid-partitioned point-in-polygon and distance joins.

Spark has no spatial index, so polygons are keyed by the grid cells their
bounding box covers and points by the cell they fall in; the spatial join
becomes an equi-join on the cell followed by an exact test.  Polygon sizes
vary by orders of magnitude (city blocks against rural blocks), so each
polygon is keyed on its own level of a multi-level grid: level k has cells of
``BASE_CELL * 2**k`` degrees and a polygon uses the finest level whose cell is
at least as wide as the polygon, so it covers at most 2 x 2 cells there.  A
point is keyed once per level that holds polygons; the number of levels is
bounded by ``MAX_LEVEL + 1``.

Posts repeat coordinates massively (place centroids, automated accounts), so
matching runs on distinct coordinates and the posts are joined back on the
coordinate afterwards; a hot coordinate is then one matching task plus an
equi-join that adaptive execution splits when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G

BASE_CELL = 2.0 ** -12  # about 27 m of latitude
MAX_LEVEL = 16          # 16 degrees; larger shapes cover more cells at this level
BANDS_PER_CELL = 8
BOUNDS = ["xmin", "ymin", "xmax", "ymax"]
CELL = ["level", "wide", "cx", "cy"]
#: Discs and polygons of a cell that are compared as one group.
GROUP_DISCS, GROUP_POLYGONS = 2048, 256
#: Polygons this many levels below a disc's are listed for it only where they can be its best; see :func:`listed_levels`.
FAR_LEVELS = 4


def _cell(v, size):
    return F.floor(v / size).cast("long")


def _cell_size() -> Column:
    return F.pow(F.lit(2.0), F.col("level")) * F.lit(BASE_CELL)


def grid_level(extent: Column) -> Column:
    """Finest grid level whose cell is at least as wide as ``extent`` degrees."""
    lvl = F.ceil(F.log2(F.greatest(extent, F.lit(BASE_CELL)) / F.lit(BASE_CELL))).cast("int")
    return F.least(F.greatest(lvl, F.lit(0)), F.lit(MAX_LEVEL))


def polygon_level() -> Column:
    return grid_level(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")))


def with_bounds(polys: DataFrame, rings: str = "rings") -> DataFrame:
    return polys if set(BOUNDS) <= set(polys.columns) else polys.select("*", *G.bounds(rings))


def levels_in_use(df: DataFrame) -> list[int]:
    """Distinct values of ``level``; at most MAX_LEVEL + 1 small integers."""
    return sorted(r[0] for r in df.select("level").distinct().collect() if r[0] is not None)


def index_polygon_edges(polys: DataFrame, key: str, rings: str = "rings") -> DataFrame:
    """One row per (polygon edge, grid cell column, horizontal band) for point-in-polygon tests.

    A band is a strip of 1/BANDS_PER_CELL of a cell's height.  A ray cast to
    +x from a point meets only edges whose y-range holds the point and that
    end to the right of it.  So an edge is listed in the bands it touches, from
    the polygon's first cell column to the edge's last one, and a point joined
    on (level, cx, band) meets every edge it needs and few others.  ``key``
    identifies the polygon; no other column of it is repeated per edge.  Built
    with explodes only (no shuffle); it is a one-off preparation of the block
    table and can be stored.
    """
    size = _cell_size()
    band_h = size / F.lit(float(BANDS_PER_CELL))
    e = (with_bounds(polys, rings).withColumn("level", polygon_level())
         .select(key, "xmin", "level", F.explode(F.expr(G.edges_sql(rings))).alias("e"))
         .select(key, "xmin", "level", "e.x1", "e.y1", "e.x2", "e.y2"))
    e = e.withColumn("band", F.explode(F.sequence(
        F.floor(F.least("y1", "y2") / band_h).cast("long"),
        F.floor(F.greatest("y1", "y2") / band_h).cast("long"))))
    e = e.withColumn("cx", F.explode(F.sequence(_cell(F.col("xmin"), size), _cell(F.greatest("x1", "x2"), size))))
    return e.drop("xmin")


def match_points(points: DataFrame, index: DataFrame, key: str, predicate: str = "within",
                 x: str = "px", y: str = "py") -> DataFrame:
    """Pairs (point row, polygon key) where the point is within / intersects the polygon.

    ``points`` must be distinct on (x, y) for the skew argument above to hold;
    ``index`` is a result of :func:`index_polygon_edges`.  The join keeps only
    edges that the point's ray crosses or that it lies on (plain arithmetic in
    generated code), which leaves a row or two per match to count.  They are
    counted by point and polygon, not by the join's own keys, so adaptive
    execution may split the join where a cell is crowded.
    """
    levels = levels_in_use(index) or [0]
    size = _cell_size()
    pts = points.select("*", F.explode(F.array(*[F.lit(k) for k in levels])).alias("level"))
    pts = (pts.withColumn("cx", _cell(F.col(x), size))
              .withColumn("band", F.floor(F.col(y) / (size / F.lit(float(BANDS_PER_CELL)))).cast("long")))
    px, py = F.col(x), F.col(y)
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddle = (y1 > py) != (y2 > py)
    crossing = F.coalesce(straddle & (px < (x2 - x1) * (py - y1) / F.when(straddle, y2 - y1) + x1), F.lit(False))
    on_edge = (((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0)
               & px.between(F.least(x1, x2), F.greatest(x1, x2)) & py.between(F.least(y1, y2), F.greatest(y1, y2)))
    met = pts.join(index, ["level", "cx", "band"]).where(crossing | on_edge).select(
        *points.columns, key, crossing.cast("int").alias("_c"), on_edge.alias("_o"))
    per = met.groupBy(*points.columns, key).agg((F.sum("_c") % 2 == 1).alias("_inside"), F.max("_o").alias("_on"))
    test = (F.col("_inside") & ~F.col("_on")) if predicate == "within" else (F.col("_inside") | F.col("_on"))
    return per.where(test).select(*points.columns, key)


def _covered_cells(df: DataFrame, x0: Column, y0: Column, x1: Column, y1: Column) -> DataFrame:
    """One row per cell of the row's ``level`` that the box touches; boxes are cut at the edges of the map."""
    size = _cell_size()
    lon = lambda v: F.greatest(F.lit(-360.0), F.least(F.lit(360.0), v))
    lat = lambda v: F.greatest(F.lit(-90.0), F.least(F.lit(90.0), v))
    return (df.withColumn("cx", F.explode(F.sequence(_cell(lon(x0), size), _cell(lon(x1), size))))
              .withColumn("cy", F.explode(F.sequence(_cell(lat(y0), size), _cell(lat(y1), size)))))


def _dealt(rows: DataFrame, own: DataFrame, other: DataFrame, mine: str, theirs: str) -> DataFrame:
    """Deal the rows of crowded cells to parts, each of which meets every part of the other side."""
    parts = [F.broadcast(side.withColumnRenamed("parts", name)) for side, name in ((own, "_own"), (other, "_other"))]
    return (rows.join(parts[0], CELL, "left").join(parts[1], CELL, "left")
            .withColumn(mine, F.pmod(F.xxhash64("item"), F.coalesce("_own", F.lit(1))).cast("int"))
            .withColumn(theirs, F.explode(F.sequence(F.lit(0), F.coalesce("_other", F.lit(1)) - 1))))


def disc_level(r: Column) -> Column:
    """Grid level of a disc: its radius is over a quarter of a cell there."""
    return grid_level(r * 2)


def listed_levels(polys: DataFrame, levels: list[int], key: str, size: str) -> DataFrame:
    """For each polygon, those of the disc ``levels`` on which it may be the largest one that a disc reaches.

    Among polygons of equal ``size`` the smallest ``key`` counts as the largest.  A disc holds at least one whole cell
    three levels below its own, at most two cells from any point that it reaches.  So where each cell that near to a
    polygon holds a larger one, every disc that reaches the polygon holds a larger one, too.  What is left for a disc
    is a few polygons per cell, however small and many they are.  Needs only the bounds and measures of ``polys``.
    """
    rank = F.struct((-F.col(size)).alias("size"), F.col(key).alias("key"))  # the largest polygon has the least
    cell = F.pow(F.lit(2.0), F.col("level") - 3) * F.lit(BASE_CELL)
    boxes = polys.select(key, size, rank.alias("rank"), *BOUNDS, polygon_level().alias("own"))
    far = boxes.withColumn("level", F.explode(F.array(*[F.lit(k) for k in levels]).cast("array<int>"))).where(F.col("level") >= F.col("own") + FAR_LEVELS)
    far = far.select(key, size, "rank", "level", *(_cell(F.col(b), cell).alias(c) for b, c in zip(BOUNDS, ("x0", "y0", "x1", "y1"), strict=True)))
    largest = far.where((F.col("x0") == F.col("x1")) & (F.col("y0") == F.col("y1")) & (F.col(size) > 0) & (F.col(size) < float("inf"))) \
        .groupBy("level", "x0", "y0").agg(F.min("rank").alias("rank"))
    near = F.sequence(F.lit(-2), F.lit(2))
    around = largest.withColumn("dx", F.explode(near)).withColumn("dy", F.explode(near)) \
        .groupBy("level", (F.col("x0") + F.col("dx")).alias("x"), (F.col("y0") + F.col("dy")).alias("y")) \
        .agg(F.count(F.lit(1)).alias("cells"), F.max("rank").alias("least")).where("cells = 25").drop("cells")
    covered = far.withColumn("x", F.explode(F.sequence("x0", "x1"))).withColumn("y", F.explode(F.sequence("y0", "y1")))
    return covered.join(around, ["level", "x", "y"], "left").where(F.col("least").isNull() | (F.col("rank") <= F.col("least"))) \
        .groupBy(key).agg(F.collect_set("level").alias("far"))


def near_groups(points: DataFrame, polys: DataFrame, x: str, y: str, r: str, largest: tuple[str, str] | None = None) -> DataFrame:
    """Groups of discs and polygons that may meet: arrays ``discs`` and ``polygons``, with their grid cell.

    A disc and a polygon meet on the coarser of their two grid levels, where
    each covers at most 2 x 2 cells.  So a disc is listed on its own level and
    on the coarser ones that hold polygons, a polygon likewise on the levels
    that hold discs: the rows per disc are bounded whatever its radius.  ``wide``
    keeps apart discs on their own level, which meet polygons of that level and
    finer ones, and smaller discs, which meet polygons of that level only.  So a
    pair is found on one level; of the cells it shares there, it belongs to the one
    with the lower-left corner of the overlap of the two boxes.

    Cells with many discs or polygons are cut into groups of bounded size, and no
    pair of rows leaves the task that compares the group.  Both tables are read
    twice and should be stored; ``polys`` has its bounds, ``points`` are distinct.

    ``largest`` names the key and the size of the polygons if only the largest one within a disc's reach is wanted, by the
    part that the disc covers.  Then polygons that can't be it are left out.
    """
    px, py, pr = F.col(x), F.col(y), F.col(r)
    discs = points.where(pr >= 0).select(F.struct(*points.columns).alias("item"), *points.columns, disc_level(pr).alias("own"))
    boxes = polys.select(F.struct(*polys.columns).alias("item"), *BOUNDS, polygon_level().alias("own"))
    disc_levels, poly_levels = (levels_in_use(df.select(F.col("own").alias("level"))) for df in (discs, boxes))
    if largest and disc_levels:
        key, size = largest
        far = listed_levels(polys.select(*BOUNDS, *largest), disc_levels, *largest)
        boxes = boxes.join(far, F.col("item")[key].eqNullSafe(far[key]), "left").drop(key)

    def on_levels(df, own, others, wide):
        listed = lambda level, wide: F.struct(F.lit(level).cast("int").alias("level") if isinstance(level, int) else level.alias("level"),
                                              F.lit(wide).alias("wide"))
        coarser = F.filter(F.array(*[listed(k, wide) for k in others]), lambda k: k["level"] > F.col("own"))
        if "far" in df.columns:
            coarser = F.filter(coarser, lambda k: (k["level"] < F.col("own") + FAR_LEVELS) | F.coalesce(F.array_contains("far", k["level"]), F.lit(False)))
        own = F.array(*[listed(F.col("own"), w) for w in own])
        if df is discs and poly_levels:  # no polygon is listed below the finest level of polygons
            own = F.filter(own, lambda k: k["level"] >= poly_levels[0])
        return df.withColumn("at", F.explode(F.concat(own, coarser) if others else own)).select("*", "at.*")

    left = _covered_cells(on_levels(discs, [True], poly_levels, False), px - pr, py - pr, px + pr, py + pr).select("item", *CELL)
    right = _covered_cells(on_levels(boxes, [True, False], disc_levels, True), *(F.col(b) for b in BOUNDS)).select("item", *CELL)
    # Only cells with more rows than the limit are listed, so there is at most one for each so many rows.
    crowded = [side.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("parts")).where("parts > 1")
               for side, limit in ((left, GROUP_DISCS), (right, GROUP_POLYGONS))]
    keys = [*CELL, "d", "p"]
    left = _dealt(left, crowded[0], crowded[1], "d", "p").repartition(*keys).groupBy(*keys).agg(F.collect_list("item").alias("discs"))
    right = _dealt(right, crowded[1], crowded[0], "p", "d").repartition(*keys).groupBy(*keys).agg(F.collect_list("item").alias("polygons"))
    return left.join(right, keys).select("cx", "cy", _cell_size().alias("size"), "discs", "polygons")
