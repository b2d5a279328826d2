"""Quality checks of score sets: per-file verification, original versus recomputed comparison,
and the promotion plan for valid recomputed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.typing import pct
from .archive import RESCORE_PATH
from .prefix import ranked_running_sums
from .stats import pearson

TOLERANCE = 0.001
PASS_CORR = 0.99
WARN_CORR = 0.95


def _bad(score: str = "score"):
    return F.col(score).isNull() | F.isnan(score)


def verify_files(rescores: DataFrame, listing: DataFrame) -> DataFrame:
    """Per recomputed score file (listed or holding rows): valid, rows, null scores, mean and spread."""
    good = F.when(~_bad(), F.col("score"))
    per = rescores.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(_bad(), True)).alias("null_scores"),
        F.avg(good).alias("mean_score"),
        F.stddev_samp(good).alias("std_score"))
    listed = (listing.where(F.col("path").rlike(RESCORE_PATH))
              .select(F.regexp_extract("path", RESCORE_PATH, 2).alias("source_file")).distinct())
    files = per.join(listed, "source_file", "full")
    rows = F.coalesce("row_count", F.lit(0)).cast("long")
    return files.select(
        "source_file", F.substring("source_file", 1, 4).try_cast("int").alias("year"),
        (rows > 0).alias("valid"), rows.alias("row_count"),
        F.coalesce("null_scores", F.lit(0)).cast("long").alias("null_scores"), "mean_score", "std_score")


def verification_by_year(report: DataFrame) -> DataFrame:
    """Per year: valid and invalid files, rows and nulls of valid files, row-weighted mean, success rate."""
    v = F.col("valid")
    nonnull = F.col("row_count") - F.col("null_scores")
    return report.groupBy("year").agg(
        F.count(F.when(v, True)).alias("valid_files"),
        F.count(F.when(~v, True)).alias("invalid_files"),
        F.coalesce(F.sum(F.when(v, F.col("row_count"))), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(v, F.col("null_scores"))), F.lit(0)).cast("long").alias("total_null_scores"),
        F.try_divide(F.sum(F.when(v & F.col("mean_score").isNotNull(), F.col("mean_score") * nonnull)),
                     F.sum(F.when(v & F.col("mean_score").isNotNull(), nonnull)).cast("double")).alias("weighted_mean"),
        pct(F.count(F.when(v, True)), F.count(F.lit(1))).alias("success_rate"))


def score_pairs(original: DataFrame, recomputed: DataFrame, *more: str) -> DataFrame:
    """Every (original, recomputed) row pair of a file with exactly equal id and both scores usable.

    ``more`` names further columns of the recomputed rows to keep.
    """
    a = original.where(~_bad()).select("source_file", "message_id", F.col("score").alias("original"))
    b = recomputed.where(~_bad()).select("source_file", "message_id", F.col("score").alias("recomputed"), *more)
    return (a.join(b, ["source_file", "message_id"])
            .withColumn("diff", F.abs(F.col("original") - F.col("recomputed"))))


def verdict(corr, mean_diff):
    return (F.when((corr > PASS_CORR) & (mean_diff < TOLERANCE), F.lit("pass"))
            .when(corr > WARN_CORR, F.lit("warn")).otherwise(F.lit("fail")))


def _diff_stats():
    return [
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("diff").alias("mean_abs_diff"),
        F.max("diff").alias("max_abs_diff"),
        F.count(F.when(F.col("diff") == 0, True)).alias("exact_matches"),
        F.count(F.when(F.col("diff") <= TOLERANCE, True)).alias("within_tolerance"),
        pearson("original", "recomputed").alias("_corr"),
    ]


def compare_by_file(original: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per file present in both sets: pair statistics and a pass / warn / fail verdict."""
    n_a = original.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_original"))
    n_b = recomputed.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_recomputed"))
    pairs = score_pairs(original, recomputed)
    # A file is at most one hourly archive file, so its exact median is a bounded per-file aggregate.
    stats = pairs.groupBy("source_file").agg(*_diff_stats(), F.median("diff").alias("median_abs_diff"))
    j = n_a.join(n_b, "source_file").join(stats, "source_file", "left")
    corr = F.when(~F.isnan("_corr"), F.col("_corr"))
    return j.select(
        "source_file", "n_original", "n_recomputed",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        "mean_abs_diff", "max_abs_diff", "median_abs_diff",
        F.when(F.col("n_pairs") > 0, F.col("exact_matches")).alias("exact_matches"),
        F.when(F.col("n_pairs") > 0, F.col("within_tolerance")).alias("within_tolerance"),
        corr.alias("correlation"),
        verdict(corr, F.col("mean_abs_diff")).alias("verdict"))


def medians(rows: DataFrame, value: str) -> DataFrame:
    """``median`` of the non-null values of each ``group``.

    It comes from counts of different values in a distributed order, so neither a large group nor many equal values fill
    one task.
    """
    values = rows.where(F.col(value).isNotNull()).groupBy("group", value).agg(F.count(F.lit(1)).alias("times"))
    ranked = ranked_running_sums(values, ["group", value], ["times"])
    spans = ranked.groupBy("group").agg(F.min(F.col("cum_times") - F.col("times")).alias("before"), F.sum("times").alias("total"))
    place = F.col("cum_times") - F.col("before")
    value_at = lambda k: F.min(F.when(place >= k, F.col(value)))
    return ranked.join(spans, "group").groupBy("group").agg(
        ((value_at(F.floor((F.col("total") + 1) / 2)) + value_at(F.floor(F.col("total") / 2) + 1)) / 2).alias("median"))


def compare_overall(original: DataFrame, recomputed: DataFrame) -> DataFrame:
    """All pairs pooled: one row of statistics, the verdict and the count of failing files."""
    pairs = score_pairs(original, recomputed)
    by_file = compare_by_file(original, recomputed)
    stats = pairs.agg(
        F.countDistinct("source_file").alias("files_compared"),
        *_diff_stats(),
        F.avg("original").alias("mean_original"), F.stddev_samp("original").alias("std_original"),
        F.avg("recomputed").alias("mean_recomputed"), F.stddev_samp("recomputed").alias("std_recomputed"))
    median = medians(pairs.select(F.lit("all").alias("group"), "diff"), "diff").select("median").scalar()
    failed = by_file.agg(F.count(F.when(F.col("verdict") == "fail", True))).scalar()
    corr = F.when(~F.isnan("_corr"), F.col("_corr"))
    return stats.select(
        "files_compared", "n_pairs", "mean_original", "std_original", "mean_recomputed", "std_recomputed",
        "mean_abs_diff", "max_abs_diff", median.alias("median_abs_diff"), "exact_matches", "within_tolerance",
        corr.alias("correlation"), verdict(corr, F.col("mean_abs_diff")).alias("verdict"),
        failed.alias("files_failed"))


def promotion_plan(report: DataFrame, listing: DataFrame, overwrite: bool = False, year: int | None = None) -> DataFrame:
    """One row per valid recomputed file: source and target paths, whether the target exists, action."""
    valid = report.where(F.col("valid"))
    if year is not None:
        valid = valid.where(F.col("year") == int(year))
    y = F.col("year").cast("string")
    src = F.concat(F.lit("sentiment_recomputed/"), y, F.lit("/score_"), F.col("source_file"), F.lit(".csv.gz"))
    tgt = F.concat(F.lit("sentiment/"), y, F.lit("/score_"), F.col("source_file"), F.lit(".csv.gz"))
    plan = valid.select("source_file", "year", src.alias("source_path"), tgt.alias("target_path"), "row_count")
    listed = listing.select(F.col("path").alias("target_path"), F.lit(True).alias("_listed"))
    plan = plan.join(listed, "target_path", "left")
    exists = F.coalesce("_listed", F.lit(False))
    if overwrite:
        action = F.when(exists, F.lit("overwrite")).otherwise(F.lit("copy"))
    else:
        action = F.when(exists, F.lit("skip")).otherwise(F.lit("copy"))
    return plan.select("source_file", "year", "source_path", "target_path", exists.alias("target_exists"),
                       action.alias("action"), F.col("row_count").cast("long").alias("row_count"))


def drift(original: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per model and year of the files: pairs, both means, and mean, median and maximum percentage difference.

    The percentage is relative to the original score and exists only where that is above 0.
    """
    pct_diff = F.when(F.col("original") > 0, 100 * F.col("diff") / F.col("original"))
    year = F.substring("source_file", 1, 4).try_cast("int")
    pairs = score_pairs(original, recomputed, "model").select("model", year.alias("year"), "original", "recomputed", pct_diff.alias("pct"))
    group = F.to_json(F.struct("model", "year")).alias("group")
    stats = pairs.groupBy("model", "year").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("original").alias("mean_original"), F.avg("recomputed").alias("mean_recomputed"),
        F.count("pct").alias("pct_pairs"), F.avg("pct").alias("mean_pct_diff"), F.max("pct").alias("max_pct_diff"))
    middle = medians(pairs.select(group, "pct"), "pct").withColumnRenamed("median", "median_pct_diff")
    return stats.withColumn("group", group).join(middle, "group", "left").select(
        "model", "year", "pairs", "mean_original", "mean_recomputed", "pct_pairs", "mean_pct_diff", "median_pct_diff", "max_pct_diff")
