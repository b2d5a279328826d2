"""Helpers that several text operators share: table access, stored intermediate results, folds."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table

#: Rows of a record batch that Python workers get at once; texts average a few kilobytes.
BATCH_ROWS = 2000
#: Bytes of such a batch, where the session supports the setting.
BATCH_BYTES = 16 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it again.

    This cuts the lineage: a later loss of an executor repeats no work before it.  The shuffle files that it
    was made from are freed at once; by itself Spark frees them when its driver collects garbage, which may be late.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def others(docs: DataFrame, *added: str) -> list[str]:
    """Columns of ``docs`` that stay beside the ``added`` ones; one of the same name, in whatever case, is replaced."""
    names = {name.lower() for name in added}
    return [c for c in docs.columns if c.lower() not in names]


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key as text, modulo ``folds`` (null keys: fold 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))
