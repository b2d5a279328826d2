"""Delimited text files: read with columns matched by header name, written one file per key.

Spark's CSV reader takes the columns of all files in one order, while archive
files of different years order and name their columns differently.  It also
looks up each file of a list by itself, which takes longer than reading the
many small files of an archive.  So tasks read files one after another, each by
its own header line.

Spark's CSV writer names files by task, not by key, while score files must be
named after their post file.  Rows are hash-partitioned by key and sorted
within each partition, then every task streams its keys one after another into
``<root>/<name(key)>``.  Each file is first written under a task-attempt name
and renamed when complete, so a retried task never leaves a half-written file
behind.

Tasks open files through Arrow's file systems, so both also work on HDFS and
object stores.
"""

from __future__ import annotations

import csv
import io
import os
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of a text file that are handed on at once.
ROWS = 4096


def _file_system(path: str):
    """Arrow file system of a full path as Hadoop writes it, and the path within it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark reaches it through."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def _names(line: str, sep: str) -> list[str]:
    """Column names of a header line."""
    return [n.strip() for n in next(csv.reader([line], delimiter=sep), [])]


def _inspect(columns: list[str], sep: str):
    """Function for ``mapInArrow`` that says for each file why it can't be read, if so."""
    def inspect(batches):
        import pyarrow as pa

        for batch in batches:
            found = []
            for path in batch["path"].to_pylist():
                fs, inner = _file_system(path)
                line, problem = b"", None
                try:
                    with fs.open_input_stream(inner, compression="detect") as raw:
                        while b"\n" not in line and (more := raw.read(4096)):
                            line += more
                        while raw.read(1 << 20):  # a damaged file shows only at its checksum
                            pass
                    names = _names(line.split(b"\n")[0].decode("utf-8-sig", "replace").rstrip("\r"), sep)
                    if names and (missing := [c for c in columns if c not in names]):
                        problem = f"lacks columns {missing}; has {names}"
                except OSError as error:
                    problem = f"unreadable: {error}"
                if problem:
                    found.append({"path": path, "problem": problem})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("path", pa.string()), ("problem", pa.string())]))
    return inspect


def _parse(columns: list[str], sep: str):
    """Function for ``mapInArrow`` that gives the rows of each file: the named columns as text, empty ones as null."""
    def parse(batches):
        import pyarrow as pa

        csv.field_size_limit(1 << 30)
        schema = pa.schema([(c, pa.string()) for c in (*columns, "file_name")])
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            fs, inner = _file_system(path)
            with fs.open_input_stream(inner, compression="detect") as raw, io.TextIOWrapper(raw, "utf-8-sig", "replace", newline="") as text:
                names = _names(text.readline().rstrip("\r\n"), sep)
                at = [names.index(c) for c in columns] if names else []
                records = (r if len(r) >= len(names) else r + [""] * (len(names) - len(r)) for r in csv.reader(text, delimiter=sep) if r)
                while rows := list(islice(records, ROWS)):
                    values = [pa.array([r[i] or None for r in rows], pa.string()) for i in at]
                    yield pa.record_batch([*values, pa.array([os.path.basename(inner)] * len(rows), pa.string())], schema=schema)
    return parse


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   pattern: str = "*") -> tuple[DataFrame, DataFrame]:
    """Rows of all files under ``path`` whose name matches ``pattern``, and the files that could not be read.

    Rows have the schema's columns and ``file_name``.  Columns are found by header name, whatever their order; others are
    ignored.  Quoted values may hold separators, line breaks and doubled quotes; backslashes are plain text.  Empty
    values, and values that don't fit their column's type, are null.  Empty files have no rows.

    Files that lack a column or are damaged give no rows.  They are listed in the second table (``path``, ``problem``),
    and all others are read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .load(path).select("path"))
    problems = "path string, problem string"
    failed = spark.createDataFrame(files.mapInArrow(_inspect(schema.names, sep), problems).collect(), problems)
    # The list of failed files goes to all tasks; a shuffle of paths would put them all into few tasks.
    rows = files.join(F.broadcast(failed), "path", "left_anti").mapInArrow(
        _parse(schema.names, sep), ", ".join(f"`{c}` string" for c in (*schema.names, "file_name")))
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], "file_name"), failed


def _tsv_field(v) -> str:
    """A value as text that :func:`read_delimited` reads back; null and the empty text are the same."""
    if v is None:
        return ""
    if isinstance(v, float):
        return "NaN" if v != v else repr(v)
    text = str(v)
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in '\t\n\r"') else text


def write_tsv_per_key(df: DataFrame, root: str, key: str, name, columns, journal: str | None = None) -> DataFrame:
    """Write one gzip TSV per distinct ``key``; returns (key, path, rows) per written file.

    A file gets its name when it is complete.  From then on the folder ``journal``, if given, holds a text file with its
    key, so that a later run can tell what a stopped one has finished.
    """
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    parts = df.select(F.col(key).alias("_key"), *columns).repartition(int(n), "_key").sortWithinPartitions("_key")
    header = "\t".join(columns) + "\n"
    target, marks = _qualified(df.sparkSession, root), journal and _qualified(df.sparkSession, journal)

    def write(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else "0-0"
        fs, base = _file_system(target)
        current, out, tmp, rows, done = None, None, None, 0, []

        def close():
            if out is not None:
                out.close()
                final = os.path.join(base, name(current))
                fs.move(tmp, final)
                if marks:
                    folder = _file_system(marks)[1]
                    fs.create_dir(folder, recursive=True)
                    with fs.open_output_stream(os.path.join(folder, os.path.basename(final) + ".txt"), compression=None) as mark:
                        mark.write(str(current).encode())
                done.append((current, final, rows))

        for batch in batches:
            records = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for k, group in groupby(records, key=itemgetter(0)):
                if k != current:
                    close()
                    current, rows = k, 0
                    folder, file = os.path.split(os.path.join(base, name(k)))
                    fs.create_dir(folder, recursive=True)
                    tmp = os.path.join(folder, f".{file}.{attempt}.tmp")
                    out = fs.open_output_stream(tmp, compression="gzip")
                    out.write(header.encode())
                lines = ["\t".join(map(_tsv_field, record[1:])) + "\n" for record in group]
                out.write("".join(lines).encode())
                rows += len(lines)
        close()
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip((key, "path", "rows"), d, strict=True)) for d in done])

    return parts.mapInArrow(write, f"{key} string, path string, rows long")
