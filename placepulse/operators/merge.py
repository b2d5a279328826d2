"""Attach sentiment scores to post lines, file by file, and type the result.

Each hourly post file takes its scores from the original score set when that
set holds any row for the file, else from the recomputed set, else the file
fails.  The choice is made per file with a left-anti join against the
files of the original set, so no driver-side file loop exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import typing as TY
from ..sources.tables import POST_COLUMNS

MERGED_COLUMNS = POST_COLUMNS + ["score", "origin"]


def choose_scores(original: DataFrame, recomputed: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Score rows of the source chosen for each file, tagged with ``origin``."""
    primary_files = original.select(file_col).distinct()
    fallback = recomputed.join(primary_files, file_col, "left_anti")
    return (original.select(file_col, "message_id", "score", F.lit("original").alias("origin"))
            .unionByName(fallback.select(file_col, "message_id", "score", F.lit("recomputed").alias("origin"))))


def merge_scores(posts: DataFrame, original: DataFrame, recomputed: DataFrame,
                 file_col: str = "source_file") -> DataFrame:
    """Every pair of a post row and a chosen score row with the same file and exactly equal id."""
    chosen = choose_scores(original, recomputed, file_col)
    merged = posts.join(chosen, [file_col, "message_id"], "inner")
    return merged.select(*MERGED_COLUMNS)


def merge_status(posts: DataFrame, original: DataFrame, recomputed: DataFrame,
                 file_col: str = "source_file") -> DataFrame:
    """One row per post file: chosen source, post rows, score rows of the source, merged rows."""
    chosen = choose_scores(original, recomputed, file_col)
    post_rows = posts.groupBy(file_col).agg(F.count(F.lit(1)).alias("post_rows"))
    score_rows = chosen.groupBy(file_col).agg(F.count(F.lit(1)).alias("score_rows"), F.first("origin").alias("origin"))
    # Merged rows per file = sum over ids of (post rows with id) * (score rows with id); ids pre-aggregated on both sides.
    p_ids = posts.groupBy(file_col, "message_id").agg(F.count(F.lit(1)).alias("np"))
    s_ids = chosen.groupBy(file_col, "message_id").agg(F.count(F.lit(1)).alias("ns"))
    merged = (p_ids.join(s_ids, [file_col, "message_id"]).groupBy(file_col)
              .agg(F.sum(F.col("np") * F.col("ns")).alias("merged_rows")))
    out = (post_rows.join(score_rows, file_col, "left").join(merged, file_col, "left")
           .select(file_col,
                   F.substring(file_col, 1, 4).try_cast("int").alias("year"),
                   F.coalesce(F.col("origin"), F.lit("failed")).alias("status"),
                   F.col("post_rows"),
                   F.coalesce(F.col("score_rows"), F.lit(0)).cast("long").alias("score_rows"),
                   F.coalesce(F.col("merged_rows"), F.lit(0)).cast("long").alias("merged_rows")))
    return out


def status_by_year(status: DataFrame) -> DataFrame:
    """Post files per (year, status) with row sums."""
    return (status.groupBy("year", "status")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("post_rows").cast("long").alias("post_rows"),
                 F.sum("merged_rows").cast("long").alias("merged_rows")))


TYPED_COLUMNS = ["message_id", "user_id", "date", "year", "month", "text", "latitude", "longitude",
                 "gps", "spatialerror", "score", "source_file", "origin"]


def typed_columns(merged: DataFrame) -> DataFrame:
    """Typed view of merged rows (before dropping rows without position or time)."""
    date = TY.parse_time("date")
    return merged.select(
        "message_id", "user_id", date.alias("date"),
        F.year(date).alias("year"), F.month(date).alias("month"),
        "text",
        TY.decimal_or_null("latitude").alias("latitude"),
        TY.decimal_or_null("longitude").alias("longitude"),
        TY.gps_flag("GPS").alias("gps"),
        TY.error_radius("spatialerror").alias("spatialerror"),
        TY.nan_to_null("score").alias("score"),
        "source_file", "origin",
    )


def type_posts(merged: DataFrame) -> DataFrame:
    """Typed post rows that carry a usable position and time."""
    t = typed_columns(merged)
    return t.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("date").isNotNull())


def quarantine(merged: DataFrame) -> DataFrame:
    """Rows dropped by :func:`type_posts`, in their text form, with the failing column names."""
    t = merged.select("*",
                      TY.decimal_or_null("latitude").alias("_lat"),
                      TY.decimal_or_null("longitude").alias("_lon"),
                      TY.parse_time("date").alias("_date"))
    failed = F.concat_ws(",", F.when(F.col("_lat").isNull(), F.lit("latitude")),
                         F.when(F.col("_lon").isNull(), F.lit("longitude")),
                         F.when(F.col("_date").isNull(), F.lit("date")))
    return (t.where(F.col("_lat").isNull() | F.col("_lon").isNull() | F.col("_date").isNull())
            .select(*merged.columns, failed.alias("failed_columns")))


def one_row_per_post(posts: DataFrame) -> DataFrame:
    """The row of each message id from its first file, with its copies, their files and whether they disagree.

    Within a file the smallest row wins, column by column, nulls first.  Only the smallest row and a digest of the
    others travel, so an id that is repeated very often does no harm.
    """
    rest = F.struct(*[c for c in POST_COLUMNS if c not in ("message_id", "source_file")])
    digest = F.sha2(F.to_json(rest, {"ignoreNullFields": "false"}), 256)
    kept = posts.select("message_id", "source_file", F.struct("source_file", rest.alias("rest")).alias("row"), digest.alias("digest")) \
        .groupBy("message_id").agg(
            F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"),
            (F.min("digest") != F.max("digest")).alias("conflicting"))
    return kept.select("message_id", "row.rest.*", "row.source_file", "copies", "files", "conflicting")
