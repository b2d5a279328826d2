"""Sentiment statistics of placed posts by time grain and block, and confidence reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.typing import pct
from ..operators.sketches import day_sketches, period_quantiles
from ..operators.stats import STAT_COLUMNS, describe_by
from ..sources.sinks import write_parquet
from .study import Study

STAT_INPUTS = ["message_id", "user_id", "sentiment", "date", "GEOID20"]
DEFAULT_THRESHOLDS = (0.05, 0.15, 0.3, 0.5, 0.8, 1.0)


def grain_keys(df: DataFrame, grain: str) -> tuple[DataFrame, list[str]]:
    """Add the key columns of a time grain ('day', 'month' or 'year') and return them."""
    if grain == "day":
        return df.withColumn("day", F.date_format("date", "yyyy-MM-dd")), ["day", "GEOID20"]
    if grain == "month":
        return (df.withColumn("month", F.date_format("date", "yyyy-MM")).withColumn("year", F.year("date")),
                ["year", "month", "GEOID20"])
    if grain == "year":
        return df.withColumn("year", F.year("date")), ["year", "GEOID20"]
    raise ValueError(f"unknown grain {grain!r}")


def stats_by_grain(placed: DataFrame, grain: str) -> DataFrame:
    """Descriptive statistics per (grain, block) from post rows, which should be stored: they are read twice."""
    base, keys = grain_keys(placed.select(*STAT_INPUTS), grain)
    return describe_by(base, keys)


def stored_placements(st: Study) -> DataFrame:
    """The columns of placed posts that statistics need, stored so that placement runs once."""
    return st.stored(st.placements.select(*STAT_INPUTS), "stat-rows")


def write_stats(stats: DataFrame, root: str, grain: str) -> DataFrame:
    """Write statistics as one dataset per year, named by grain (``<root>/<grain>/year=YYYY``)."""
    year = F.substring("day", 1, 4).cast("int") if grain == "day" else F.col("year")
    df = stats.withColumn("stat_year", year)
    written = write_parquet(df, os.path.join(root, grain), partition_by=["stat_year"])
    return written.drop("stat_year")


def block_day_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment statistics per day and block, written per year."""
    st = Study(spark, root)
    return write_stats(stats_by_grain(stored_placements(st), "day"), st.out("stats"), "day")


def block_month_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment statistics per year, month and block, from post rows."""
    st = Study(spark, root)
    return stats_by_grain(stored_placements(st), "month").select("year", "month", "GEOID20", *STAT_COLUMNS)


def block_year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment statistics per year and block, from post rows."""
    st = Study(spark, root)
    return stats_by_grain(stored_placements(st), "year").select("year", "GEOID20", *STAT_COLUMNS)


def with_keyword(posts: DataFrame, pattern: str | None) -> DataFrame:
    """Posts whose text matches ``pattern`` (case-sensitive); all of them without a pattern."""
    return posts if pattern is None else posts.where(F.col("text").rlike(pattern))


def keyword_stats(placed: DataFrame, pattern: str | None) -> DataFrame:
    """Day-block statistics of placed posts that :func:`with_keyword` has chosen; topic = pattern."""
    stats = stats_by_grain(placed, "day")
    return stats.select(F.lit(pattern).cast("string").alias("topic"), *stats.columns)


def keyword_block_stats(spark: SparkSession, root: str, pattern: str | None = "#flu|#heatwave") -> DataFrame:
    """Day-block statistics restricted to a keyword pattern, kept apart from the unfiltered ones."""
    st = Study(spark, root)
    placed = st.place(with_keyword(st.typed, pattern).drop("text"))
    return keyword_stats(st.stored(placed.select(*STAT_INPUTS), "stat-rows"), pattern)


def confidence_weighted(placed: DataFrame) -> DataFrame:
    """Per (year, block): posts, confidence sum, confidence-weighted and plain mean sentiment."""
    rows = placed.where(F.col("sentiment").isNotNull())
    return rows.groupBy("year", "GEOID20").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("confidence").alias("sum_confidence"),
        F.try_divide(F.sum(F.col("sentiment") * F.col("confidence")), F.sum("confidence")).alias("weighted_mean"),
        F.avg("sentiment").alias("plain_mean"),
        F.count(F.when(F.col("confidence") >= 0.8, True)).alias("high_confidence_posts"),
    )


def confidence_weighted_block_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return confidence_weighted(Study(spark, root).placements)


def threshold_sweep(placed: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Posts, share, blocks and mean sentiment that remain at each minimum confidence.

    Two pre-aggregations (per block and confidence, then per block) leave
    one small row per block; a single global aggregate then evaluates every
    threshold at once and the result is unpivoted.  No join is needed.
    """
    ts = [float(t) for t in thresholds]
    per = placed.groupBy("GEOID20", "confidence").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sentiment").alias("s"), F.count("sentiment").alias("ns"))
    c = F.col("confidence")
    blocks = per.groupBy("GEOID20").agg(
        F.sum("n").alias("n_all"), F.max("confidence").alias("mc"),
        *[F.sum(F.when(c >= t, F.col(v))).alias(f"{v}_{i}") for i, t in enumerate(ts) for v in ("n", "s", "ns")])
    mc = F.col("mc")
    glob = blocks.agg(
        F.sum("n_all").alias("total"),
        *[F.sum(f"{v}_{i}").alias(f"{v}_{i}") for i in range(len(ts)) for v in ("n", "s", "ns")],
        *[F.count(F.when(mc >= t, True)).alias(f"b_{i}") for i, t in enumerate(ts)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"n_{i}").alias("n"), F.col(f"s_{i}").alias("s"),
                 F.col(f"ns_{i}").alias("ns"), F.col(f"b_{i}").alias("b"))
        for i, t in enumerate(ts)])).alias("r")
    out = glob.select("total", rows)
    posts = F.coalesce(F.col("r.n"), F.lit(0)).cast("long")
    return out.select(
        F.col("r.threshold").alias("threshold"),
        posts.alias("posts"),
        pct(posts, "total").alias("share_pct"),
        F.col("r.b").cast("long").alias("blocks"),
        F.try_divide(F.col("r.s"), F.col("r.ns")).alias("mean_sentiment"))


def confidence_threshold_sweep(spark: SparkSession, root: str, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    return threshold_sweep(Study(spark, root).placements, thresholds)


def class_counts(placed: DataFrame) -> DataFrame:
    """Posts per confidence value, GPS posts among them and their share of all rows."""
    per = placed.groupBy("confidence").agg(F.count(F.lit(1)).alias("posts"),
                                           F.count(F.when(F.col("gps"), True)).alias("gps_posts"))
    # At most one row per grade remains, so the total is a window over a handful of rows.
    total = F.sum("posts").over(Window.partitionBy())
    return per.select("confidence", "posts", "gps_posts", pct("posts", total).alias("share_pct"))


def confidence_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return class_counts(Study(spark, root).placements)


def top_states(placed: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the most placed posts, ties by state code."""
    per = placed.groupBy("STATEFP20").agg(F.count(F.lit(1)).alias("posts"),
                                          F.countDistinct("GEOID20").alias("distinct_blocks"))
    top = per.orderBy(F.desc("posts"), F.asc("STATEFP20")).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(F.desc("posts"), F.asc("STATEFP20"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "STATEFP20", "posts", "distinct_blocks")


def top_states_by_posts(spark: SparkSession, root: str) -> DataFrame:
    return top_states(Study(spark, root).placements)


def by_year(placed: DataFrame) -> DataFrame:
    return placed.groupBy("year").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("user_id").alias("distinct_users"),
        F.countDistinct("GEOID20").alias("distinct_blocks"),
        F.countDistinct("STATEFP20").alias("distinct_states"),
        F.avg("sentiment").alias("mean_sentiment")).orderBy("year")


def posts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return by_year(Study(spark, root).placements)


def keyword_period_stats(spark: SparkSession, root: str, pattern: str = "#flu|#heatwave") -> DataFrame:
    """Month and year statistics of blocks over the posts that match a pattern, written apart from the unfiltered ones."""
    st = Study(spark, root)
    placed = st.stored(st.place(with_keyword(st.typed, pattern).drop("text")).select(*STAT_INPUTS), "stat-rows")
    periods = F.explode(F.create_map(F.lit("month"), F.date_format("date", "yyyy-MM"),
                                     F.lit("year"), F.date_format("date", "yyyy"))).alias("grain", "period")
    keys = ["grain", "period", "GEOID20"]
    stats = describe_by(placed.select("*", periods), keys)
    return write_parquet(stats.select(F.lit(pattern).alias("topic"), *keys, *STAT_COLUMNS), st.out("keyword-stats"),
                         partition_by=["grain"])


def state_sentiment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate sentiment quantiles of each state by day, month and year.

    Only the sketches of the days are made from posts; they are stored, and the longer periods are merged from them.
    """
    st = Study(spark, root)
    placed = st.placements.select(F.substring("GEOID20", 1, 2).alias("state"), "date", "sentiment")
    days = write_parquet(day_sketches(placed, ["state"], "sentiment"), st.out("score_sketches"))
    return period_quantiles(days, ["state"])
