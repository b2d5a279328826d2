"""Census block preparation: the national block table and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geometry as G

ID_COLUMNS = ["GEOID20", "STATEFP20", "COUNTYFP20", "TRACTCE20", "BLOCKCE20"]

# Circle constant used for the equivalent diameter of a block (kept as published, not pi).
DIAMETER_PI = 3.14159


def national_blocks(blocks: DataFrame, projection: G.AlbersEqualArea | None = None) -> DataFrame:
    """One row per block with equal-area area (m2), equivalent diameter (m) and degree bounds."""
    proj = projection or G.AlbersEqualArea()
    area = proj.area_m2("rings")
    return blocks.select(
        *ID_COLUMNS,
        area.alias("block_area_m2"),
        (F.lit(2.0) * F.sqrt(area / F.lit(DIAMETER_PI))).alias("block_diameter_m"),
        *G.bounds("rings"),
        "rings",
    )


def summary_by_state(national: DataFrame) -> DataFrame:
    """Blocks, counties, tracts and total area per state, ranked by block count."""
    per_state = national.groupBy("STATEFP20").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.countDistinct("COUNTYFP20").alias("counties"),
        F.countDistinct(F.substring("GEOID20", 1, 11)).alias("tracts"),
        F.sum("block_area_m2").alias("area_m2"),
    )
    # One row per state (at most a few dozen), so a global window is small.
    w = Window.orderBy(F.desc("blocks"), F.asc("STATEFP20"))
    return per_state.withColumn("rank", F.row_number().over(w).cast("int"))
