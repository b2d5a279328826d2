"""Tract health indicator releases: typing, profiling and the join to the sentiment panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.typing import zero_fill

TRACT_ID_WIDTH = 11


def release_year(file_col: str = "source_file"):
    """The four digits before '_release' in the file name; NULL when the name has none."""
    y = F.regexp_extract(F.col(file_col), r"([0-9]{4})_release", 1)
    return F.when(y != "", y.cast("int"))


def release_table(health: DataFrame) -> DataFrame:
    """Typed indicator rows with release year and zero-filled tract id; files without a year are dropped."""
    rows = health.select(
        release_year().alias("release_year"),
        zero_fill("TractFIPS", TRACT_ID_WIDTH).alias("GEOID20_tract"),
        "StateAbbr",
        F.col("TotalPopulation").cast("long").alias("pop"),
        F.col("MHLTH_CrudePrev").cast("double").alias("mhlth"),
        F.col("MAMMOUSE_CrudePrev").cast("double").alias("mammouse"))
    return rows.where(F.col("release_year").isNotNull())


def release_profile(health: DataFrame) -> DataFrame:
    """Per release file: rows, distinct tracts, short ids, missing values and repeated rows."""
    cols = health.columns
    # Distinct rows with NULLs compared equal: group on every column first.
    dist = health.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_dist = dist.groupBy("source_file").agg(F.count(F.lit(1)).alias("_distinct"))
    per_file = health.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(zero_fill("TractFIPS", TRACT_ID_WIDTH)).alias("distinct_tracts"),
        F.count(F.when(F.length("TractFIPS") < TRACT_ID_WIDTH, True)).alias("short_ids"),
        F.count(F.when(F.col("TotalPopulation").isNull(), True)).alias("null_pop"),
        F.count(F.when(F.col("MHLTH_CrudePrev").isNull(), True)).alias("null_mhlth"),
        F.count(F.when(F.col("MAMMOUSE_CrudePrev").isNull(), True)).alias("null_mammouse"))
    return per_file.join(per_dist, "source_file").select(
        "source_file", release_year().alias("release_year"), "rows", "distinct_tracts", "short_ids",
        "null_pop", "null_mhlth", "null_mammouse", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"))


PANEL_JOIN_COLUMNS = ["year", "GEOID20_tract", "tweets_year_tract", "sent_mean_year_tract", "mask_low_coverage",
                      "pop", "mhlth", "mammouse", "release_year"]


def join_panel(tracts: DataFrame, releases: DataFrame, years=None) -> DataFrame:
    """Tract-year sentiment joined to the same year's indicators (exact 11-character tract ids)."""
    if years:
        ys = [int(y) for y in years]
        tracts = tracts.where(F.col("year").isin(*ys))
        releases = releases.where(F.col("release_year").isin(*ys))
    j = tracts.join(releases, (tracts["year"] == releases["release_year"])
                    & (tracts["GEOID20_tract"] == releases["GEOID20_tract"]))
    return j.select(tracts["year"], tracts["GEOID20_tract"], "tweets_year_tract", "sent_mean_year_tract",
                    "mask_low_coverage", "pop", "mhlth", "mammouse", "release_year")


def years_overlap(tracts: DataFrame, releases: DataFrame) -> DataFrame:
    """Years present in both tables with distinct tract counts of each and of both."""
    a = tracts.select("year", "GEOID20_tract").distinct()
    b = releases.select(F.col("release_year").alias("year"), "GEOID20_tract").distinct()
    sa = a.groupBy("year").agg(F.count(F.lit(1)).alias("sentiment_tracts"))
    sb = b.groupBy("year").agg(F.count(F.lit(1)).alias("health_tracts"))
    both = a.join(b, ["year", "GEOID20_tract"]).groupBy("year").agg(F.count(F.lit(1)).alias("joined_tracts"))
    years = sa.join(sb, "year")
    return years.join(both, "year", "left").select(
        "year", "sentiment_tracts", "health_tracts",
        F.coalesce("joined_tracts", F.lit(0)).cast("long").alias("joined_tracts"))
