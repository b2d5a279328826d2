"""Block boundaries from zipped per-state shapefile archives.

Decodes every archive once into Parquet, writes a per-archive report
(blocks read, error of a broken archive) and returns the block rows in the
block table's layout: id columns, land and water area as integers, interior
point, rings, and the archive each block came from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.shapefile import archive_report, read_boundary_archives
from ..sources.sinks import write_csv_report, write_parquet

BLOCK_ROW_COLUMNS = ["GEOID20", "STATEFP20", "COUNTYFP20", "TRACTCE20", "BLOCKCE20", "ALAND20", "AWATER20",
                     "INTPTLAT20", "INTPTLON20", "rings", "archive"]


def ingest_boundaries(spark: SparkSession, archive_dir: str, out_dir: str) -> DataFrame:
    """Block rows of every readable archive under ``archive_dir``; broken archives are reported, not fatal."""
    decoded = write_parquet(read_boundary_archives(spark, archive_dir), os.path.join(out_dir, "decoded"))
    write_csv_report(archive_report(decoded), os.path.join(out_dir, "report"), order_by=["archive"])
    blocks = decoded.where(F.col("error").isNull())
    return blocks.select(
        "GEOID20", "STATEFP20", "COUNTYFP20", "TRACTCE20", "BLOCKCE20",
        F.col("ALAND20").try_cast("bigint").alias("ALAND20"),
        F.col("AWATER20").try_cast("bigint").alias("AWATER20"),
        "INTPTLAT20", "INTPTLON20", "rings",
        F.regexp_extract("archive", r"([^/]+)$", 1).alias("archive"))


def archive_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-archive report of an ingest run."""
    return spark.read.option("header", True).csv(os.path.join(out_dir, "report"))
