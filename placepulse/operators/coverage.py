"""Representativeness of the placed posts against census population.

Coverage ratio (a location quotient: share of posts over share of people),
its log2, a low-coverage mask, the Lorenz curve of posts against population,
the Gini coefficient and the seven-class map legend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from .prefix import exact_quantiles, ranked_running_sums

MIN_POSTS = 20

# Map legend of log2 coverage: right-closed upper bounds and labels, the last class is open.
CLASS_BOUNDS = (-2.0, -1.0, -0.5, 0.5, 1.0, 2.0)
CLASS_LABELS = ("<=0.25x", "0.25-0.5x", "0.5-0.71x", "0.71-1.41x", "1.41-2x", "2-4x", ">4x")


def clean_population(pop: DataFrame) -> DataFrame:
    """One numeric population per 15-digit block id; rows whose count is not an integer are dropped."""
    gid = F.regexp_replace("GEO_ID", r"^.*US", "")
    val = F.trim("P1_001N")
    rows = pop.select(gid.alias("GEOID20"),
                      F.when(val.rlike(r"^[+-]?[0-9]+$"), val.try_cast("long")).alias("population"))
    rows = rows.where(F.col("population").isNotNull() & (F.length("GEOID20") == 15))
    return rows.groupBy("GEOID20").agg(F.sum("population").cast("long").alias("population"))


def posts_with_population(placed: DataFrame, population: DataFrame) -> DataFrame:
    """Posts per block over all years, left-joined to the block's population (aggregated first)."""
    per_block = placed.groupBy("GEOID20").agg(F.count("message_id").alias("tweet_count"))
    return per_block.join(population, "GEOID20", "left").select("GEOID20", "tweet_count", "population")


def _scalar(df: DataFrame):
    """A one-row, one-column aggregate as a scalar subquery column."""
    return df.scalar()


def coverage_ratio(posts_pop: DataFrame, min_posts: int = MIN_POSTS) -> DataFrame:
    """CR = (T_i / T) / (P_i / P), log2CR and the low-coverage mask per block."""
    t_i, p_i = F.col("tweet_count").cast("long"), F.col("population").cast("long")
    tot_t = _scalar(posts_pop.agg(F.sum("tweet_count").cast("double")))
    tot_p = _scalar(posts_pop.agg(F.sum("population").cast("double")))
    cr = F.when(p_i.isNotNull() & (p_i != 0), F.try_divide(t_i / tot_t, p_i / tot_p))
    return posts_pop.select(
        F.col("GEOID20"), t_i.alias("T_i"), p_i.alias("P_i"), cr.alias("CR"),
        F.when(cr > 0, F.log2(cr)).alias("log2CR"),
        F.when((t_i < min_posts) | (p_i <= 0), 1).otherwise(0).cast("int").alias("mask_low_coverage"))


def coverage_profile(cov: DataFrame) -> DataFrame:
    return cov.agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count(F.when(F.col("mask_low_coverage") == 1, True)).alias("low_coverage"),
        F.count(F.when(F.col("mask_low_coverage") == 0, True)).alias("reportable"),
        F.count(F.when(F.col("P_i").isNull(), True)).alias("no_population"),
        F.sum("T_i").cast("long").alias("total_posts"),
        F.sum("P_i").cast("long").alias("total_population"),
        F.min("CR").alias("min_CR"), F.max("CR").alias("max_CR"))


def top_coverage(cov: DataFrame, k: int = 5) -> DataFrame:
    top = cov.where(F.col("CR").isNotNull()).orderBy(F.desc("CR"), F.asc("GEOID20")).limit(k)
    w = Window.orderBy(F.desc("CR"), F.asc("GEOID20"))  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cov.columns)


def per_capita_rank(cov: DataFrame) -> DataFrame:
    """Posts per resident for blocks with population, ranked ascending (ties by GEOID20)."""
    base = cov.where(F.col("P_i") > 0).select(
        "GEOID20", "T_i", "P_i", (F.col("T_i") / F.col("P_i")).alias("posts_per_capita"), "mask_low_coverage")
    ranked = ranked_running_sums(base, ["posts_per_capita", "GEOID20"])
    return ranked.select("GEOID20", "T_i", "P_i", "posts_per_capita", F.col("_rank").alias("rank"),
                         "mask_low_coverage")


def _lorenz_ranked(cov: DataFrame) -> DataFrame:
    base = cov.where((F.col("P_i") > 0) & (F.col("mask_low_coverage") == 0)).select(
        "GEOID20", "T_i", "P_i", (F.col("T_i") / F.col("P_i")).alias("ratio"))
    return ranked_running_sums(base, ["ratio", "GEOID20"], ["P_i", "T_i"])


def lorenz_curve(cov: DataFrame) -> DataFrame:
    """Cumulative population and post shares over reportable blocks ordered by posts per person, from (0, 0)."""
    ranked = _lorenz_ranked(cov)
    tot_p = _scalar(ranked.agg(F.max("cum_P_i")))
    tot_t = _scalar(ranked.agg(F.max("cum_T_i")))
    pts = ranked.select(F.col("_rank").alias("point"), "GEOID20",
                        (F.col("cum_P_i") / tot_p).alias("cum_pop_share"),
                        (F.col("cum_T_i") / tot_t).alias("cum_tweet_share"))
    origin = cov.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("point"), F.lit(None).cast("string").alias("GEOID20"),
        F.lit(0.0).alias("cum_pop_share"), F.lit(0.0).alias("cum_tweet_share"))
    return origin.unionByName(pts)


def inequality_summary(cov: DataFrame) -> DataFrame:
    """Gini of posts against population, covered population share and log2 coverage quantiles."""
    base = cov.where(F.col("P_i") > 0)
    ranked = _lorenz_ranked(cov)
    # sum_k (x_k - x_{k-1}) (y_k + y_{k-1}) = sum_k P_k (2 cumT_k - T_k) / (P T); no lag needed.
    # Products of people and posts outgrow 64-bit integers at archive size, hence doubles.
    people, posts = F.col("P_i").cast("double"), F.col("T_i").cast("double")
    g = ranked.agg((F.lit(1.0) - F.sum(people * (2 * F.col("cum_T_i").cast("double") - posts))
                    / (F.sum(people) * F.sum(posts))).alias("gini"))
    counts = base.agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count(F.when(F.col("mask_low_coverage") == 0, True)).alias("n_reportable"),
        F.try_divide(F.sum(F.when(F.col("mask_low_coverage") == 0, F.col("P_i"))).cast("double"),
                     F.sum("P_i").cast("double")).alias("covered_pop_share"))
    qs = exact_quantiles(base.where(F.col("mask_low_coverage") == 0), "log2CR", (0.1, 0.5, 0.9), tie="GEOID20")
    return counts.select(
        "n_blocks", "n_reportable", g.scalar().alias("gini"), "covered_pop_share",
        qs.select("q0").scalar().alias("p10"), qs.select("q1").scalar().alias("p50"),
        qs.select("q2").scalar().alias("p90"))


def coverage_class(log2cr: str = "log2CR"):
    x = F.col(log2cr)
    expr = None
    for bound, label in zip(CLASS_BOUNDS, CLASS_LABELS):
        expr = F.when(x <= bound, F.lit(label)) if expr is None else expr.when(x <= bound, F.lit(label))
    return expr.otherwise(F.lit(CLASS_LABELS[-1]))


def map_classes(blocks: DataFrame, cov: DataFrame) -> DataFrame:
    """Every block with its coverage, shifted geometry, shown log2CR and map class."""
    j = blocks.select("GEOID20", "rings").join(cov, "GEOID20", "left")
    m = F.col("mask_low_coverage")
    cls = F.when((m == 0) & F.col("log2CR").isNotNull(), coverage_class())
    return j.select("GEOID20", "T_i", "P_i", F.when(m == 0, F.col("log2CR")).alias("log2CR_shown"),
                    cls.alias("class"), m.alias("masked"), G.shift_antimeridian("rings").alias("rings"))


def class_frequency(classes: DataFrame) -> DataFrame:
    label = (F.when(F.col("class").isNotNull(), F.col("class"))
             .when(F.col("masked") == 1, F.lit("masked")).otherwise(F.lit("no data")))
    return classes.groupBy(label.alias("class")).agg(F.count(F.lit(1)).alias("blocks"),
                                                      F.sum("P_i").cast("long").alias("population"))
