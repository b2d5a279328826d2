"""Descriptive sentiment statistics per group, with exact nearest-rank quantiles.

Counts, mean, extremes and sample standard deviation come from Spark's
built-in aggregates (partial aggregation on the map side).  Quantiles are
holistic; they are computed from a value histogram: rows are first combined
into (group, value, count), which collapses the repeats of hot groups on the
map side, and a running count over each group's distinct values finds the
value at each target rank.  With non-null values sorted v1..vn, quantile q
is v_k with k = floor((n-1)q + 0.5) + 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def quantile_name(q: float) -> str:
    return f"score_{int(round(q * 100))}q"


def nearest_rank_quantiles(df: DataFrame, keys, value: str, quantiles=QUANTILES, names=None) -> DataFrame:
    """Nearest-rank quantiles of ``value`` per group of ``keys`` (NULL for groups with no value)."""
    keys = list(keys)
    names = list(names or [quantile_name(q) for q in quantiles])
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(*keys, value, F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(by_group).alias("_n"))
    picks = []
    for q, name in zip(quantiles, names):
        k = F.floor((F.col("_n") - 1) * F.lit(q) + F.lit(0.5)) + 1
        picks.append(F.min(F.when(F.col("_cum") >= k, F.col(value))).alias(name))
    return hist.groupBy(*keys).agg(*picks)


STAT_COLUMNS = ["tweet_count", "user_count", "distinct_users", "avg_score", "max_score", "min_score",
                "std_score"] + [quantile_name(q) for q in QUANTILES]


def describe_by(df: DataFrame, keys, value: str = "sentiment", id_col: str = "message_id",
                user_col: str = "user_id") -> DataFrame:
    """Per group: rows, rows with a user, distinct users, mean/max/min/sample std and five quantiles."""
    keys = list(keys)
    basic = df.groupBy(*keys).agg(
        F.count(id_col).alias("tweet_count"),
        F.count(user_col).alias("user_count"),
        F.countDistinct(user_col).alias("distinct_users"),
        F.avg(value).alias("avg_score"),
        F.max(value).alias("max_score"),
        F.min(value).alias("min_score"),
        F.stddev_samp(value).alias("std_score"),
    )
    quants = nearest_rank_quantiles(df, keys, value)
    out = basic.join(quants, keys, "left")
    return out.select(*keys, *STAT_COLUMNS)


def pearson(x: str, y: str):
    """Pearson's correlation; null where x or y doesn't vary (Spark's ``corr`` stops with an error there)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def with_calendar(df: DataFrame, ts: str = "date") -> DataFrame:
    """Add day 'YYYY-MM-DD', month 'YYYY-MM' and year of a UTC timestamp."""
    return df.select("*",
                     F.date_format(ts, "yyyy-MM-dd").alias("day"),
                     F.date_format(ts, "yyyy-MM").alias("month_label"),
                     F.year(ts).alias("year_of_day"))
