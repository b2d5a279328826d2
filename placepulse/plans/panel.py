"""Tract-year sentiment panel, health releases and their per-year association."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import correlation as R
from ..operators import coverage as C
from ..operators import health as H
from ..operators import rollup as U
from ..sources.sinks import write_csv_report, write_parquet
from .study import Study


def block_years(st: Study, min_posts: int = U.MIN_POSTS) -> DataFrame:
    return U.block_year(U.day_block(st.placements), min_posts)


def tract_years(st: Study) -> DataFrame:
    return U.tract_year(block_years(st))


def releases(st: Study) -> DataFrame:
    return H.release_table(st.table("health_indicators"))


def joined_panel(st: Study, years=None) -> DataFrame:
    return H.join_panel(tract_years(st), releases(st), years)


def correlation_rows(joined: DataFrame) -> DataFrame:
    """Reportable rows with population, poor mental health and sentiment present."""
    return joined.where((F.col("mask_low_coverage") == 0) & F.col("pop").isNotNull()
                        & F.col("mhlth").isNotNull() & F.col("sent_mean_year_tract").isNotNull())


def block_year_sentiment(spark: SparkSession, root: str, min_posts: int = U.MIN_POSTS) -> DataFrame:
    """Block-year posts and post-weighted mean sentiment with the low-coverage mask."""
    return block_years(Study(spark, root), min_posts)


def tract_year_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Tract-year panel written as Parquet."""
    st = Study(spark, root)
    return write_parquet(tract_years(st), st.out("tract_year"))


def tract_year_sentiment_all_masked(spark: SparkSession, root: str, weighted: bool = True) -> DataFrame:
    return U.tract_year_all_masked(block_years(Study(spark, root)), weighted)


def tract_coverage_profile(spark: SparkSession, root: str) -> DataFrame:
    return U.tract_profile(tract_years(Study(spark, root)))


def health_release_table(spark: SparkSession, root: str) -> DataFrame:
    return releases(Study(spark, root))


def health_release_profile(spark: SparkSession, root: str) -> DataFrame:
    return H.release_profile(Study(spark, root).table("health_indicators"))


def tract_health_join(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Tract panel joined to the same year's health release, written as Parquet."""
    st = Study(spark, root)
    return write_parquet(joined_panel(st, years), st.out("tract_health"))


def panel_years_overlap(spark: SparkSession, root: str) -> DataFrame:
    st = Study(spark, root)
    return H.years_overlap(tract_years(st), releases(st))


def correlation_table(joined: DataFrame) -> DataFrame:
    """Per year: the four coefficients for poor mental health and, on rows with it, for the contrast indicator."""
    rows = correlation_rows(joined)
    main = R.correlation_summary(rows, "sent_mean_year_tract", "mhlth", "pop")
    disc = R.correlation_summary(rows.where(F.col("mammouse").isNotNull()), "sent_mean_year_tract", "mammouse", "pop")
    disc = disc.select("year", *[F.col(c).alias(f"{c}_disc") for c in disc.columns if c != "year"])
    return main.join(disc, "year", "left").select(
        "year", "N", "pearson", "pearson_w", "spearman", "spearman_w",
        F.coalesce("N_disc", F.lit(0)).cast("long").alias("N_disc"),
        "pearson_disc", "pearson_w_disc", "spearman_disc", "spearman_w_disc")


def sentiment_health_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per-year correlation summary, written as CSV ordered by year."""
    st = Study(spark, root)
    return write_csv_report(correlation_table(joined_panel(st)), st.out("correlation"), order_by=["year"])


def correlation_significance(spark: SparkSession, root: str) -> DataFrame:
    """Whether tract sentiment and poor mental health are related beyond chance, per year and per year and state."""
    rows = correlation_rows(joined_panel(Study(spark, root))).withColumn("statefp", F.substring("GEOID20_tract", 1, 2))
    tests = R.correlation_tests(rows, "sent_mean_year_tract", "mhlth", "year", "statefp")
    return write_csv_report(tests, Study(spark, root).out("correlation-tests"), order_by=["year", "statefp"])


def decile_curve(spark: SparkSession, root: str, q: int = 10) -> DataFrame:
    rows = correlation_rows(joined_panel(Study(spark, root)))
    return R.quantile_bins(rows, "sent_mean_year_tract", "mhlth", "pop", q).select("year", "bin", "x_med", "y_mean", "n")


def lowess_curve(spark: SparkSession, root: str) -> DataFrame:
    rows = correlation_rows(joined_panel(Study(spark, root)))
    return R.lowess_by(rows, "sent_mean_year_tract", "mhlth")


SAMPLE_COLUMNS = ["year", "GEOID20_tract", "sent_mean_year_tract", "mhlth", "mammouse", "pop"]


def correlation_plot_sample(spark: SparkSession, root: str, n: int = 100000, seed: int = 42) -> DataFrame:
    rows = correlation_rows(joined_panel(Study(spark, root))).select(*SAMPLE_COLUMNS)
    return R.sample_per_group(rows, n, seed)


def state_means(tracts: DataFrame, population: DataFrame) -> DataFrame:
    """Per year and state: mean sentiment of reportable tracts weighted by posts and by residents.

    ``population`` has one row per block; tracts without residents are left out.
    """
    residents = population.groupBy(F.substring("GEOID20", 1, 11).alias("GEOID20_tract")).agg(F.sum("population").alias("people"))
    state = F.substring("GEOID20_tract", 1, 2).alias("STATEFP20")
    everyone = residents.groupBy(state).agg(F.sum("people").alias("everyone"))
    rows = tracts.where("mask_low_coverage = 0 AND sent_mean_year_tract IS NOT NULL") \
        .join(residents.where("people > 0"), "GEOID20_tract")
    mean = lambda weight: F.try_divide(F.sum(F.col("sent_mean_year_tract") * F.col(weight)), F.sum(weight))
    return rows.groupBy("year", state).agg(
        F.count(F.lit(1)).alias("tracts"), F.sum("tweets_year_tract").alias("posts"), mean("tweets_year_tract").alias("post_weighted"),
        mean("people").alias("population_weighted"), F.sum("people").alias("people")).join(everyone, "STATEFP20") \
        .select("year", "STATEFP20", "tracts", "posts", "post_weighted", "population_weighted",
                (F.col("people") / F.col("everyone")).alias("covered_pop_share"))


def population_weighted_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Yearly state sentiment as if every resident counted equally, beside the mean that favours places with many posts."""
    st = Study(spark, root)
    return state_means(tract_years(st), C.clean_population(st.table("block_population")))
