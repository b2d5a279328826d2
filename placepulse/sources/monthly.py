"""Datasets stored by year and month, in which single months are replaced in one step.

Each write goes to a folder of its own, ``<path>/run=<id>/year=Y/month=M/...``.  A numbered list beside them names the
folder that holds each month's valid rows, and readers follow the newest list.  So a month is replaced as a whole when the
next list appears: a stopped write changes nothing, a group without rows leaves none behind, and the files of other months
stay as they are.  Of two writers that replace months at the same time, the second one fails.

Folders that no list names any more are kept, so that readers of an older list can finish.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTS = "_valid"


class MonthlyDataset:
    """The dataset under ``path``; its rows have the integer columns ``year`` and ``month``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _file(self, *parts: str):
        path = self._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, *parts))
        return path, path.getFileSystem(self._conf)

    def _names(self, *parts: str) -> list[str]:
        folder, fs = self._file(*parts)
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def _current(self) -> tuple[int, dict]:
        """Number and contents of the newest list; months are named 'Y-M'."""
        lists = [n for n in self._names(LISTS) if n.endswith(".json")]
        if not lists:
            return 0, {"schema": None, "partitions": [], "months": {}}
        newest = self.spark.read.text(os.path.join(self.path, LISTS, lists[-1]), wholetext=True).first()[0]
        return int(lists[-1].split(".")[0]), json.loads(newest)

    def _publish(self, number: int, contents: dict) -> None:
        draft, fs = self._file(LISTS, f"_{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(contents).encode()))
        out.close()
        final, _ = self._file(LISTS, f"{number:010d}.json")
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf)
        none = self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        files.rename(draft, final, none)  # fails if another writer has published this number

    def replace(self, rows: DataFrame, months: list[tuple[int, int]] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
        """Make ``rows`` the valid rows of ``months``, or of the whole dataset; returns the dataset as it is then.

        ``rows`` must hold no other months.  They are written partitioned by year, month and the columns ``by``.
        """
        number, current = self._current()
        run = uuid.uuid4().hex[:12]
        keys = ["year", "month", *by]
        rows.hint("rebalance", *keys).write.option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(os.path.join(self.path, f"run={run}"))
        written = {f"{y.split('=')[1]}-{m.split('=')[1]}": run for y in self._names(f"run={run}") if y.startswith("year=")
                   for m in self._names(f"run={run}", y) if m.startswith("month=")}
        replaced = {f"{y}-{m}" for y, m in months} if months is not None else set(current["months"]) | set(written)
        if not set(written) <= replaced:
            raise ValueError(f"rows of months {sorted(set(written) - replaced)} are not to be replaced")
        kept = {m: r for m, r in current["months"].items() if m not in replaced}
        self._publish(number + 1, {"schema": rows.schema.jsonValue(), "months": kept | written})
        return self.read()

    def read(self, months: list[tuple[int, int]] | None = None) -> DataFrame:
        """All valid rows, or those of some months; no files of other months are opened."""
        _, current = self._current()
        if current["schema"] is None:
            raise ValueError(f"{self.path} has not been written yet")
        schema = T.StructType.fromJson(current["schema"])
        wanted = {f"{y}-{m}" for y, m in months} if months is not None else set(current["months"])
        paths = [os.path.join(self.path, f"run={run}", "year={}".format(m.split("-")[0]), "month={}".format(m.split("-")[1]))
                 for m, run in sorted(current["months"].items()) if m in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.names)

    def fullest_month(self) -> tuple[int, int]:
        """The month with most rows, the earliest of several."""
        row = self.read().groupBy("year", "month").count().orderBy(F.desc("count"), "year", "month").first()
        return row["year"], row["month"]
