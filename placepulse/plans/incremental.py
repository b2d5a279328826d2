"""Restartable merge of post files with their scores.

The archive grows hour by hour and a merge over years of files can be
stopped at any point (executor loss, a time limit).  This job keeps a
progress record next to its output and, on every run, merges only the post
files that have no finished record yet:

* ``<out>/rows``: merged rows, partitioned by year and month of the file,
  each row tagged with the ``run_id`` that wrote it;
* ``<out>/progress``: one row per (run, file) with status ``original``,
  ``recomputed`` (the score source used) or ``failed`` (no score source).

Rows are committed before the run's progress rows, and only rows whose
(file, run) appears in the progress record as merged count.  A run that
stops between the two writes leaves rows that nobody counts; its files are
merged again by the next run.  Failed files are retried on every run.
Which files to merge is decided by a left-anti join against the record,
so the file list never passes through the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import merge as M
from ..sources.sinks import write_parquet

PROGRESS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("post_rows", T.LongType()),
    T.StructField("merged_rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("finished", T.TimestampType()),
])

MERGED_STATUSES = ("original", "recomputed")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """All progress rows written so far (empty before the first run)."""
    path = os.path.join(out_dir, "progress")
    if not _exists(spark, path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path)


def finished_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """(source_file, run_id) of every file merged successfully, one run per file."""
    done = progress(spark, out_dir).where(F.col("status").isin(*MERGED_STATUSES))
    return done.groupBy("source_file").agg(F.min("run_id").alias("run_id"))


def merge_new_files(posts: DataFrame, original: DataFrame, recomputed: DataFrame, out_dir: str) -> DataFrame:
    """Merge the post files without a finished record; returns this run's progress rows.

    ``posts`` may hold files merged before; they are skipped.  The rows of
    the run are written by year and month of their file, then the run's
    per-file status is appended to the progress record.
    """
    spark = posts.sparkSession
    run_id = f"{uuid.uuid4().hex}"
    done = finished_files(spark, out_dir).select("source_file")
    todo = posts.join(done, "source_file", "left_anti")
    merged = (M.merge_scores(todo, original, recomputed)
              .withColumn("run_id", F.lit(run_id))
              .withColumn("file_year", F.substring("source_file", 1, 4).try_cast("int"))
              .withColumn("file_month", F.substring("source_file", 6, 2).try_cast("int")))
    merged.hint("rebalance", "file_year", "file_month").write.mode("append") \
        .partitionBy("file_year", "file_month").parquet(os.path.join(out_dir, "rows"))
    status = M.merge_status(todo, original, recomputed).select(
        "source_file", "status", "post_rows", "merged_rows",
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("finished"))
    # One small file per run; the counting before it stays spread over all tasks.
    return write_parquet(status.repartition(1), os.path.join(out_dir, "progress"), mode="append") \
        .where(F.col("run_id") == run_id)


def merged_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every merged row of finished files, each file from the one run that finished it."""
    path = os.path.join(out_dir, "rows")
    if not _exists(spark, path):
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in M.MERGED_COLUMNS[:-2]]
                                                      + [T.StructField("score", T.DoubleType()),
                                                         T.StructField("origin", T.StringType())]))
    rows = spark.read.parquet(path)
    valid = rows.join(finished_files(spark, out_dir), ["source_file", "run_id"], "left_semi")
    return valid.select(*M.MERGED_COLUMNS)
