"""Block table jobs: national table with equal-area measures, state summary, outline simplification,
and the error-radius matching variants that use block outlines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import blocks as B
from ..operators import buffers as Z
from ..operators.simplify import simplify
from ..sources.sinks import write_parquet
from .study import Study

SIMPLIFY_TOLERANCE = 1e-4


def national_block_table(spark: SparkSession, root: str) -> DataFrame:
    """National block table written twice: with rings and as a geometry-free twin."""
    st = Study(spark, root)
    out = st.out("national_blocks")
    table = write_parquet(st.national, os.path.join(out, "blocks"))
    write_parquet(table.drop("rings"), os.path.join(out, "blocks_attributes"))
    return table


def block_summary_by_state(spark: SparkSession, root: str) -> DataFrame:
    return B.summary_by_state(Study(spark, root).national)


def outlines(blocks: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    return simplify(blocks.select("GEOID20", "rings"), "rings", tolerance)


def block_outline_simplify(spark: SparkSession, root: str, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    """Block outlines simplified with the given tolerance (degrees), with vertex counts before and after."""
    st = Study(spark, root)
    simp = outlines(st.blocks, tolerance)
    j = st.blocks.select("GEOID20", F.size(F.flatten("rings")).alias("vertices_before")).join(simp, "GEOID20")
    return j.select("GEOID20", "rings", "vertices_before", F.size(F.flatten("rings")).alias("vertices_after"))


def discs_of_posts(st: Study) -> DataFrame:
    """Ids, positions and error radii of the typed posts, stored because matching reads them twice."""
    return st.stored(st.typed.select("message_id", "source_file", "longitude", "latitude", "spatialerror"), "post-discs")


def buffer_candidates(spark: SparkSession, root: str) -> DataFrame:
    st = Study(spark, root)
    return Z.buffer_candidates(discs_of_posts(st), st.blocks)


def buffer_best_overlap(spark: SparkSession, root: str) -> DataFrame:
    st = Study(spark, root)
    return Z.best_overlap(discs_of_posts(st), st.blocks)


def buffer_nearest_centroid(spark: SparkSession, root: str) -> DataFrame:
    st = Study(spark, root)
    return Z.nearest_centroid(discs_of_posts(st), st.blocks)


def buffer_simplified_any_match(spark: SparkSession, root: str) -> DataFrame:
    """Whether each post's error circle reaches a block, tested on simplified outlines (stored once)."""
    st = Study(spark, root)
    simp = write_parquet(outlines(st.blocks), st.out("outlines"))
    return Z.any_match(discs_of_posts(st), simp)
