"""Roll sentiment up the time and area hierarchy with post-weighted means.

day x block -> year x block -> year x tract (first 11 characters of the
block id).  Each level is a plain grouped aggregate of the level below, so
partial aggregation keeps the shuffles small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_POSTS = 20


def weighted_mean(weight: str, value: str):
    """sum(w * v) / sum(w) over rows with non-null v; NULL when that weight sum is 0."""
    w, v = F.col(weight), F.col(value)
    return F.try_divide(F.sum(F.when(v.isNotNull(), w * v)),
                        F.sum(F.when(v.isNotNull(), w)).cast("double"))


def day_block(placed: DataFrame) -> DataFrame:
    """Posts and mean sentiment per (day, block), the inputs of the yearly roll-up."""
    return placed.groupBy(F.to_date("date").alias("day_date"), "GEOID20").agg(
        F.count("message_id").alias("tweet_count"), F.avg("sentiment").alias("avg_score"))


def block_year(day_rows: DataFrame, min_posts: int = MIN_POSTS, day: str = "day_date") -> DataFrame:
    """Per (year, block): posts, post-weighted mean of day means, low-coverage mask."""
    agg = day_rows.groupBy(F.year(day).alias("year"), F.col("GEOID20").alias("GEOID20_block")).agg(
        F.sum("tweet_count").cast("long").alias("tweets_year_block"),
        weighted_mean("tweet_count", "avg_score").alias("sent_mean_year_block"))
    return agg.withColumn("mask_lowcov_block",
                          F.when(F.col("tweets_year_block") < min_posts, 1).otherwise(0).cast("int"))


def tract_year(block_rows: DataFrame, min_posts: int = MIN_POSTS) -> DataFrame:
    """Per (year, tract): posts, post-weighted mean of block means, low-coverage mask."""
    agg = block_rows.groupBy("year", F.substring("GEOID20_block", 1, 11).alias("GEOID20_tract")).agg(
        F.sum("tweets_year_block").cast("long").alias("tweets_year_tract"),
        weighted_mean("tweets_year_block", "sent_mean_year_block").alias("sent_mean_year_tract"))
    return agg.withColumn("mask_low_coverage",
                          F.when(F.col("tweets_year_tract") < min_posts, 1).otherwise(0).cast("int"))


def tract_year_all_masked(block_rows: DataFrame, weighted: bool = True) -> DataFrame:
    """Per (year, tract): mean of block means (post-weighted or plain); masked only when every block is."""
    mean = (weighted_mean("tweets_year_block", "sent_mean_year_block") if weighted
            else F.avg("sent_mean_year_block"))
    return block_rows.groupBy("year", F.substring("GEOID20_block", 1, 11).alias("GEOID20_tract")).agg(
        mean.alias("sent_mean"),
        F.sum("tweets_year_block").cast("long").alias("n_tweets"),
        F.count(F.lit(1)).alias("n_blocks"),
        F.min("mask_lowcov_block").cast("int").alias("mask_low_coverage"))


def tract_profile(tracts: DataFrame) -> DataFrame:
    m = F.col("mask_low_coverage")
    return tracts.groupBy("year").agg(
        F.count(F.lit(1)).alias("tracts"),
        F.count(F.when(m == 0, True)).alias("reportable"),
        F.count(F.when(m == 1, True)).alias("masked"),
        F.coalesce(F.sum(F.when(m == 0, F.col("tweets_year_tract"))), F.lit(0)).cast("long").alias("posts_reportable"),
        F.sum("tweets_year_tract").cast("long").alias("posts_total"))
