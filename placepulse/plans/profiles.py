"""Profiles of the raw archive: late posts, the weight of single accounts, and the state of boundary archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.typing import parse_time
from ..sources.shapefile import decode_archives
from .study import Study


def late_posts(posts: DataFrame) -> DataFrame:
    """Per year of the file hour, and over all years (year null), how many posts are older than their file's hour.

    Lags are whole seconds; quantiles are the smallest lag that the given share of late posts don't exceed.  Files
    whose name holds no valid hour are left out.
    """
    hour = F.when(F.col("source_file").rlike(r"^\d{4}_\d{2}_\d{2}_\d{2}"),
                  F.try_to_timestamp(F.substring("source_file", 1, 13), F.lit("yyyy_MM_dd_HH")))
    lags = posts.select(hour.alias("hour"), parse_time("date").alias("time")).where("hour IS NOT NULL") \
        .select(F.year("hour").alias("year"), F.col("time").isNotNull().alias("dated"),
                (F.unix_timestamp("hour") - F.unix_timestamp("time")).alias("lag"))
    late = F.when(F.col("lag") > 0, F.col("lag"))
    quantile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY IF(lag > 0, lag, NULL))").cast("long")
    dated, count = F.count(F.when(F.col("dated"), 1)), F.count(late)
    return lags.rollup("year").agg(
        F.count("*").alias("posts"), F.count(F.when(~F.col("dated"), 1)).alias("undated_posts"), count.alias("late_posts"),
        F.try_divide(100.0 * count, dated).alias("late_pct"), quantile(0.5).alias("lag_p50_s"),
        quantile(0.9).alias("lag_p90_s"), quantile(0.99).alias("lag_p99_s"), F.max(late).alias("lag_max_s"))


def accounts(placed: DataFrame) -> DataFrame:
    """Per account, its posts, places and share of all posts, and its weight in the block where it posts most.

    Posts are counted per account, block and coordinate first, so that an automated account is a few rows only.
    """
    places = placed.groupBy("user_id", "GEOID20", "latitude", "longitude").agg(F.count("*").alias("n"))
    own = places.groupBy("user_id", "GEOID20").agg(F.sum("n").alias("n"))
    whole = own.groupBy("GEOID20").agg(F.sum("n").alias("block_posts"))
    total = own.agg(F.sum("n")).scalar()
    # The most posts win, then the smallest block id.
    most = own.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.sum("n").alias("posts"), F.count("*").alias("blocks"),
        F.min(F.struct((-F.col("n")).alias("less"), "GEOID20")).alias("top"))
    coordinates = places.where("user_id IS NOT NULL").select("user_id", "latitude", "longitude").distinct() \
        .groupBy("user_id").agg(F.count("*").alias("distinct_coordinates"))
    return most.join(coordinates, "user_id").join(whole, F.col("top.GEOID20") == whole["GEOID20"]) \
        .select("user_id", "posts", "distinct_coordinates", "blocks", (F.col("posts") / total).alias("share"),
                F.col("top.GEOID20").alias("top_block"), (-F.col("top.less") / F.col("block_posts")).alias("top_block_share"))


def archive_states(archives: DataFrame) -> DataFrame:
    """Per boundary archive (path, content): could it be read, how many blocks it gave, and what was wrong."""
    decoded = decode_archives(archives).groupBy(F.col("archive").alias("path")).agg(
        F.max("error").alias("error"), F.count(F.when(F.col("error").isNull(), 1)).alias("blocks"),
        F.count(F.when(F.col("error").isNull() & F.col("rings").isNull(), 1)).alias("without_shape"))
    none = F.lit(0).cast("long")  # a sound archive without records gives no rows at all
    return archives.select("path").join(decoded, "path", "left").select(
        "path", F.when(F.col("error").isNull(), "read").otherwise("broken").alias("status"),
        F.coalesce("blocks", none).alias("blocks"), F.coalesce("without_shape", none).alias("without_shape"), "error")


def late_post_profile(spark: SparkSession, root: str) -> DataFrame:
    return late_posts(Study(spark, root).posts)


def bot_account_profile(spark: SparkSession, root: str) -> DataFrame:
    return accounts(Study(spark, root).placements)


def boundary_archive_report(spark: SparkSession, root: str) -> DataFrame:
    return archive_states(Study(spark, root).table("boundary_archives"))
