"""Day-and-block statistics that are kept up to date while post files arrive.

A streaming file source reads each post file once; its checkpoint remembers
which ones.  The posts of a batch are merged with their scores, placed in
blocks, and reduced to statistics that can be merged later: counts, extremes,
mean and sum of squared deviations for each day and block, and which users
posted there.  These are appended to the stored state, whatever day a late post
belongs to; posts themselves are not kept.  Reading the statistics merges what
the batches have left, so the order of files and batches doesn't matter.

A failed batch runs again.  A ledger names the one attempt of each batch that
counts, as a stopped attempt may have written part of its state.  After some
batches their states are merged into one, so that reading doesn't slow down.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.merge import merge_scores, type_posts
from ..sources.sinks import path_exists

LEDGER = "first_batch long, last_batch long, attempt string"
STATS = ("attempt string, day string, GEOID20 string, posts long, with_user long, scores long, mean double, deviation double, "
         "least double, most double")
USERS = "attempt string, day string, GEOID20 string, user_id string"
KEYS = ["day", "GEOID20"]
#: Batches whose states are merged into one.
MERGE_EVERY = 50


def batch_state(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mergeable statistics of placed posts per day and block, and the users who posted there."""
    rows = placed.select(F.date_format("date", "yyyy-MM-dd").alias("day"), "GEOID20", "message_id", "user_id", "sentiment")
    stats = rows.groupBy(*KEYS).agg(
        F.count("message_id").alias("posts"), F.count("user_id").alias("with_user"), F.count("sentiment").alias("scores"),
        F.avg("sentiment").alias("mean"), (F.var_pop("sentiment") * F.count("sentiment")).alias("deviation"),
        F.min("sentiment").alias("least"), F.max("sentiment").alias("most"))
    return stats, rows.where("user_id IS NOT NULL").select(*KEYS, "user_id").distinct()


def merge_states(stats: DataFrame) -> DataFrame:
    """One row of statistics per day and block from any number of them, as if all posts had come at once."""
    group = Window.partitionBy(*KEYS)
    mean = F.try_divide(F.sum(F.col("scores") * F.col("mean")).over(group), F.sum("scores").over(group))
    return stats.withColumn("all", mean).groupBy(*KEYS).agg(
        *(F.sum(c).alias(c) for c in ("posts", "with_user", "scores")), F.first("all").alias("mean"),
        F.sum(F.col("deviation") + F.col("scores") * F.pow(F.col("mean") - F.col("all"), F.lit(2))).alias("deviation"),
        F.min("least").alias("least"), F.max("most").alias("most"))


class DayStatsState:
    """The state under ``path``, written by batches and read as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _table(self, name: str, schema: str) -> DataFrame:
        path = os.path.join(self.path, name)
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _valid(self) -> DataFrame:
        """The attempts that count: the last merged one, and all batches after it."""
        ledger = self._table("ledger", LEDGER)
        merged = ledger.where("first_batch < last_batch").agg(F.max("last_batch")).first()[0]
        merged = -1 if merged is None else merged
        return ledger.where((F.col("first_batch") > merged) | ((F.col("first_batch") < F.col("last_batch")) & (F.col("last_batch") == merged)))

    def _state(self) -> tuple[DataFrame, DataFrame]:
        valid = F.broadcast(self._valid().select("attempt"))  # a row for each batch since the last merge
        return tuple(self._table(name, schema).join(valid, "attempt", "left_semi").drop("attempt") for name, schema in (("stats", STATS), ("users", USERS)))

    def has(self, batch: int) -> bool:
        return not self._table("ledger", LEDGER).where(F.lit(batch).between(F.col("first_batch"), F.col("last_batch"))).isEmpty()

    def add(self, first: int, last: int, stats: DataFrame, users: DataFrame) -> None:
        """Write the state of some batches; it counts once the ledger names it."""
        attempt = uuid.uuid4().hex
        for name, rows in (("stats", stats), ("users", users)):
            rows.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(os.path.join(self.path, name))
        self.spark.createDataFrame([(first, last, attempt)], LEDGER).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "ledger"))

    def merge(self) -> None:
        """Merge the states of all batches into one."""
        stats, users = self._state()
        last = self._valid().agg(F.max("last_batch")).first()[0]
        if last:
            self.add(0, last, merge_states(stats), users.distinct())

    def read(self) -> DataFrame:
        """Statistics per day and block over all posts read so far."""
        stats, users = self._state()
        users = users.groupBy(*KEYS).agg(F.countDistinct("user_id").alias("distinct_users"))
        return merge_states(stats).join(users, KEYS, "left").select(
            *KEYS, F.col("posts").alias("tweet_count"), F.col("with_user").alias("user_count"),
            F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users"), F.col("mean").alias("avg_score"),
            F.col("most").alias("max_score"), F.col("least").alias("min_score"),
            F.when(F.col("scores") > 1, F.sqrt(F.col("deviation") / (F.col("scores") - 1))).alias("std_score"))


def start_day_stats_stream(spark: SparkSession, posts_dir: str, schema, original: DataFrame, recomputed: DataFrame,
                           place: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int = 64, available_now: bool = True) -> StreamingQuery:
    """Start adding the post files under ``posts_dir`` to the statistics in ``out_dir``.

    ``place`` puts typed posts in blocks.  ``available_now`` reads every file present and stops; otherwise the query keeps
    waiting for files.  ``checkpoint_dir`` must stay the same across restarts, like ``out_dir``.
    """
    def add_batch(batch: DataFrame, number: int) -> None:
        state = DayStatsState(batch.sparkSession, out_dir)
        if state.has(number):
            return
        # A batch holds few files, so the scans of the score tables can leave out all others.
        files = F.col("source_file").isin([r[0] for r in batch.select("source_file").distinct().collect()])
        typed = type_posts(merge_scores(batch, original.where(files), recomputed.where(files)))
        rows = place(typed.drop("text")).select("date", "GEOID20", "message_id", "user_id", "sentiment").persist()
        state.add(number, number, *batch_state(rows))
        rows.unpersist()
        if number % MERGE_EVERY == MERGE_EVERY - 1:
            state.merge()

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(posts_dir)
    writer = stream.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
