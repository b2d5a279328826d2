"""Coverage and inequality jobs: how well the placed posts represent the population."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import coverage as C
from ..sources.sinks import write_csv_report, write_parquet
from .study import Study


def population(st: Study) -> DataFrame:
    return C.clean_population(st.table("block_population"))


def coverage(st: Study, min_posts: int = C.MIN_POSTS) -> DataFrame:
    return C.coverage_ratio(C.posts_with_population(st.placements, population(st)), min_posts)


def population_by_block(spark: SparkSession, root: str) -> DataFrame:
    """Census population per 15-digit block id, label rows and non-integers dropped."""
    return population(Study(spark, root))


def block_posts_population(spark: SparkSession, root: str) -> DataFrame:
    """Placed posts per block over all years with the block's population, written as Parquet."""
    st = Study(spark, root)
    return write_parquet(C.posts_with_population(st.placements, population(st)), st.out("posts_population"))


def coverage_ratio(spark: SparkSession, root: str, min_posts: int = C.MIN_POSTS) -> DataFrame:
    """Coverage ratio, log2 and low-coverage mask per block, written as Parquet."""
    st = Study(spark, root)
    return write_parquet(coverage(st, min_posts), st.out("coverage"))


def coverage_profile(spark: SparkSession, root: str) -> DataFrame:
    return C.coverage_profile(coverage(Study(spark, root)))


def top_coverage_blocks(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return C.top_coverage(coverage(Study(spark, root)), k)


def reportable_coverage_export(spark: SparkSession, root: str) -> DataFrame:
    """Only reportable blocks (mask 0), the six data columns, written as Parquet."""
    st = Study(spark, root)
    cov = coverage(st)
    return write_parquet(cov.where(cov["mask_low_coverage"] == 0), st.out("coverage_reportable"))


def posts_per_capita(spark: SparkSession, root: str) -> DataFrame:
    st = Study(spark, root)
    return C.per_capita_rank(write_parquet(coverage(st), st.out("coverage")))


def lorenz_curve(spark: SparkSession, root: str) -> DataFrame:
    """Lorenz curve points of posts against population, written as CSV."""
    st = Study(spark, root)
    out = st.out("lorenz")
    curve = C.lorenz_curve(write_parquet(coverage(st), os.path.join(out, "coverage")))
    return write_csv_report(curve, os.path.join(out, "curve"), order_by=["point"], single_file=False)


def inequality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row Gini, covered population share and log2 coverage quantiles, written as a table."""
    st = Study(spark, root)
    out = st.out("inequality")
    cov = write_parquet(coverage(st), os.path.join(out, "coverage"))
    return write_parquet(C.inequality_summary(cov), os.path.join(out, "summary"))


def coverage_map_classes(spark: SparkSession, root: str) -> DataFrame:
    """Block geometry (shifted west of the antimeridian) with coverage and map class, written as Parquet."""
    st = Study(spark, root)
    return write_parquet(C.map_classes(st.blocks, coverage(st)), st.out("coverage_map"))


def coverage_class_frequency(spark: SparkSession, root: str) -> DataFrame:
    st = Study(spark, root)
    return C.class_frequency(C.map_classes(st.blocks, coverage(st)))
