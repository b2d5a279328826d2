"""Writers for results: Parquet datasets (optionally partitioned), CSV reports, gzip TSV score files.

Every writer returns the written data read back with the frame's own schema,
so callers continue from the stored copy (lineage cut, partition columns
keep their types, e.g. zero-padded state codes stay text).
"""

from __future__ import annotations

import os
import re
from itertools import groupby

from pyspark.sql import DataFrame


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system Spark reaches it through."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def matching_paths(spark, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(status.getPath().toString() for status in found or [])


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet dataset; re-writing a partitioned dataset replaces only the partitions written.

    Dynamic partition overwrite stages every partition folder and renames it
    into place at job commit, which costs one rename per folder; it is used
    only when the dataset already exists, since a new one has nothing to keep.
    """
    out = df
    if partition_by:
        # Rebalance on the partition columns: adaptive execution splits a hot
        # partition folder over several tasks and packs small ones together.
        out = df.hint("rebalance", *partition_by)
    writer = out.write.mode(mode)
    if partition_by:
        existing = mode == "overwrite" and path_exists(df.sparkSession, path)
        writer = writer.option("partitionOverwriteMode", "dynamic" if existing else "static").partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df)


def _folder(column: str, value) -> str:
    """Name of a partition folder as Spark writes and reads it."""
    text = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", "" if value is None else str(value))
    return f"{column}={text or '__HIVE_DEFAULT_PARTITION__'}"


def write_parquet_per_key(df: DataFrame, path: str, keys: list[str]) -> int:
    """Write one Parquet file per combination of ``keys``, in folders that Spark reads as partitions; returns their number.

    This is for very many small outputs, where Spark's own partitioned write spends most of its time on committing files.
    A file gets its name when it is complete, so a repeated task leaves no half-written one behind.
    """
    from .tsv import _file_system, _qualified

    target = _qualified(df.sparkSession, path)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        fs, base = _file_system(target)
        attempt = TaskContext.get().taskAttemptId()
        current, writer, tmp, files = None, None, None, 0

        def close():
            if writer is not None:
                writer.close()
                fs.move(tmp, os.path.join(os.path.dirname(tmp), "part.parquet"))

        for batch in batches:
            rows, at = batch.drop_columns(keys), 0
            for key, group in groupby(zip(*(batch[k].to_pylist() for k in keys), strict=True)):
                size = sum(1 for _ in group)
                if key != current:
                    close()
                    folder = os.path.join(base, *map(_folder, keys, key))
                    fs.create_dir(folder, recursive=True)
                    current, tmp, files = key, os.path.join(folder, f".part-{attempt}.tmp"), files + 1
                    writer = pq.ParquetWriter(tmp, rows.schema, filesystem=fs)
                writer.write_batch(rows.slice(at, size))
                at += size
        close()
        yield pa.record_batch([pa.array([files], pa.int64())], names=["files"])

    written = df.repartition(n, *keys).sortWithinPartitions(*keys).mapInArrow(write, "files long")
    return written.agg({"files": "sum"}).first()[0] or 0


def read_back(spark, path: str, like: DataFrame) -> DataFrame:
    """Read a dataset written from ``like`` with its schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def read_partitioned(spark, path: str, schema, keys: list[str]) -> DataFrame:
    """Read a dataset that is stored in folders by ``keys``, with the column types and order of ``schema``.

    Spark starts a job for every folder with many subfolders, which takes longer than reading them.  So the folders above
    the last level are named here, and one job lists them all.
    """
    folders = matching_paths(spark, os.path.join(path, *(f"{key}=*" for key in keys[:-1]))) if len(keys) > 2 else []
    rows = spark.read.schema(schema).option("basePath", path).parquet(*(folders or [path]))
    return rows.select(*schema.fieldNames())


def write_csv_report(df: DataFrame, path: str, order_by=None, single_file: bool = True) -> DataFrame:
    """Write a report as CSV with a header.

    Reports per file, per year or per archive are small, so by default they
    go to one file through one task.  Reports that grow with the data (one
    row per block, such as curve points) pass ``single_file=False``: the
    rows are range-partitioned on ``order_by`` and written by many tasks as
    part files whose name order is the row order.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path).select(*df.columns)


def write_score_files(scores: DataFrame, root: str, log_path: str, file_col: str = "source_file") -> DataFrame:
    """Write one gzip TSV ``score_STEM.csv.gz`` per post file with header ``message_id, score``.

    Rows are routed to their file by a hash partition on the file column;
    each file is written by a single task.  The list of written files
    (file, path, rows) is stored as Parquet at ``log_path`` and returned.
    """
    from .tsv import write_tsv_per_key

    written = write_tsv_per_key(scores.select(file_col, "message_id", "score"), root, file_col,
                                name=lambda key: f"score_{key}.csv.gz", columns=["message_id", "score"])
    return write_parquet(written, log_path, mode="append")

