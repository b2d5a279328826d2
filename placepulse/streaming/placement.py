"""Continuous placement of typed posts as new files arrive.

Typed post files land in a folder over time (one per hourly archive file).
A Structured Streaming file source picks up each new file once; its
checkpoint remembers which files were taken, so a stopped job resumes with
the first file it has not seen.  Each micro-batch is a plain DataFrame and
goes through the same skew-aware placement as the batch job (matching on
distinct coordinates, adaptive execution on the joins), then is written
partitioned by year, month and state.

``foreachBatch`` runs a batch again after a failure, so writes are made
exactly-once by hand: every batch attempt writes its rows with its own
``attempt_id`` and then appends (batch_id, attempt_id) to a ledger; a batch
already in the ledger is skipped, and readers keep only rows of ledger
attempts.  A failed attempt's rows stay on disk but are never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.placement import PLACED_COLUMNS, place_with_confidence
from ..sources.sinks import read_partitioned

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt_id", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("finished", T.TimestampType()),
])

PARTITIONS = ["year", "month", "STATEFP20"]

# Stored row layout; given explicitly so partition values keep their types ('01' stays text).
ROWS_DDL = ("message_id string, latitude double, longitude double, sentiment double, date timestamp, "
            "year int, month int, gps boolean, spatialerror double, user_id string, text string, "
            "GEOID20 string, STATEFP20 string, COUNTYFP20 string, TRACTCE20 string, BLOCKCE20 string, "
            "block_area_m2 double, block_diameter_m double, confidence double, attempt_id string")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """(batch_id, attempt_id, rows, finished) of every committed batch."""
    path = os.path.join(out_dir, "_ledger")
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def batch_writer(national: DataFrame, edges: DataFrame | None, out_dir: str):
    """The foreachBatch function: place one micro-batch and record it in the ledger, at most once per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if ledger(spark, out_dir).where(F.col("batch_id") == batch_id).limit(1).count():
            return
        attempt = uuid.uuid4().hex
        seen = Observation(f"batch-{batch_id}-{attempt}")
        placed = (place_with_confidence(batch, national, edges=edges).select(*PLACED_COLUMNS)
                  .withColumn("attempt_id", F.lit(attempt)))
        placed.observe(seen, F.count(F.lit(1)).alias("rows")).hint("rebalance", *PARTITIONS) \
            .write.mode("append").option("compression", "zstd").partitionBy(*PARTITIONS).parquet(os.path.join(out_dir, "rows"))
        rows = seen.get["rows"]
        entry = spark.createDataFrame([(int(batch_id), attempt, rows)], "batch_id long, attempt_id string, rows long")
        entry.withColumn("finished", F.current_timestamp()).coalesce(1).write.mode("append") \
            .parquet(os.path.join(out_dir, "_ledger"))
    return write


def start_placement_stream(spark: SparkSession, typed_dir: str, schema: T.StructType, national: DataFrame,
                           out_dir: str, checkpoint_dir: str, edges: DataFrame | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start placing typed post files from ``typed_dir`` into ``out_dir``.

    ``available_now`` processes every file present and stops (a scheduled
    run); otherwise the query keeps polling the folder.  ``checkpoint_dir``
    must be on the shared file system and stay the same across restarts.

    A batch takes all new files unless ``max_files_per_trigger`` limits them.
    Each batch shuffles the edges of all blocks once, however few posts it
    has, so a backlog in many small batches would move them again and again.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(typed_dir)
    writer = (stream.writeStream.foreachBatch(batch_writer(national, edges, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def placed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Placed rows of every committed batch (rows of failed attempts left out)."""
    rows = read_partitioned(spark, os.path.join(out_dir, "rows"), T.StructType.fromDDL(ROWS_DDL), PARTITIONS)
    good = ledger(spark, out_dir).select("attempt_id")
    return rows.join(good, "attempt_id", "left_semi").select(*PLACED_COLUMNS)
