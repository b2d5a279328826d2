"""The study's shared inputs and derived tables, built lazily from one input folder.

A :class:`Study` names the input folder once and hands out the lazy
DataFrames every job starts from (merged posts, typed posts, the national
block table, placed posts).  Nothing is computed until a job runs an action;
Catalyst then prunes columns and pushes filters through the whole chain.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import blocks as B
from ..operators import merge as M
from ..operators.placement import block_edge_index, coordinates, place_with_confidence
from ..session import apply_defaults, run_dir, shared_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table


NATIONAL_COLUMNS = ["GEOID20", "STATEFP20", "COUNTYFP20", "TRACTCE20", "BLOCKCE20", "block_area_m2",
                    "block_diameter_m", "xmin", "ymin", "xmax", "ymax", "rings"]

#: Changes with the columns of the prepared block tables, so that older ones in a shared folder are not read.
PREPARED_LAYOUT = "edges by numeric block key"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files under ``path`` (any Hadoop file system).

    An input table is a handful of files, so listing them on the driver is cheap.
    """
    p, fs = _hadoop_fs(spark, path)
    parts = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


class Study:
    """Inputs of one study run, read from ``root`` (a folder of ``<table>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def out(self, name: str) -> str:
        """A fresh output folder for a job of this run."""
        return run_dir(self.spark, name)

    @cached_property
    def posts(self) -> DataFrame:
        return self.table("geo_posts")

    @cached_property
    def original_scores(self) -> DataFrame:
        return self.table("post_scores")

    @cached_property
    def recomputed_scores(self) -> DataFrame:
        return self.table("rescores")

    @cached_property
    def blocks(self) -> DataFrame:
        return self.table("census_blocks")

    @cached_property
    def merged(self) -> DataFrame:
        return M.merge_scores(self.posts, self.original_scores, self.recomputed_scores)

    @cached_property
    def typed(self) -> DataFrame:
        return M.type_posts(self.merged)

    def _prepared_dir(self) -> str:
        """Folder of the prepared block tables for this block input (keyed by path, sizes and times)."""
        src = os.path.join(self.root, "census_blocks.parquet")
        key = hashlib.sha1("|".join((PREPARED_LAYOUT, src, _fingerprint(self.spark, src))).encode()).hexdigest()[:16]
        return os.path.join(shared_dir(self.spark), "prepared_blocks", key)

    def _prepare_blocks(self) -> str:
        """Write the national block table and its edge index once; later jobs reuse them.

        The tables are built in a fresh folder and moved into place in one
        rename, so a concurrent or interrupted run never exposes half a table.
        """
        path = self._prepared_dir()
        final, fs = _hadoop_fs(self.spark, path)
        if fs.exists(final):
            return path
        tmp = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
        nat = write_parquet(B.national_blocks(self.blocks), os.path.join(tmp, "national"))
        write_parquet(block_edge_index(nat), os.path.join(tmp, "edges"))
        staged, _ = _hadoop_fs(self.spark, tmp)
        if not fs.rename(staged, final) and not fs.exists(final):
            raise OSError(f"could not move prepared block tables into {path}")
        return path

    @cached_property
    def national(self) -> DataFrame:
        """The national block table (equal-area area, diameter, bounds, rings), prepared once."""
        path = self._prepare_blocks()
        return self.spark.read.parquet(os.path.join(path, "national")).select(*NATIONAL_COLUMNS)

    @cached_property
    def block_edges(self) -> DataFrame:
        """Edge index of the national blocks keyed by (level, cx, band)."""
        return self.spark.read.parquet(os.path.join(self._prepare_blocks(), "edges"))

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to a fresh folder: for tables that several branches of a job start from."""
        return write_parquet(df, self.out(name))

    def place(self, typed: DataFrame, how: str = "inner", posts: DataFrame | None = None) -> DataFrame:
        """Graded placement of typed posts, made from the raw ``posts`` (all posts, unless given).

        Coordinates are taken from two columns of the raw posts, so that posts are merged and typed only once.
        """
        coords = coordinates(self.posts if posts is None else posts)
        return place_with_confidence(typed, self.national, how, self.block_edges, coords)

    @cached_property
    def placed(self) -> DataFrame:
        """Placed posts with their text."""
        return self.place(self.typed)

    @cached_property
    def placements(self) -> DataFrame:
        """Placed posts without their text, which most statistics don't need and which makes up most of a row."""
        return self.place(self.typed.drop("text"))
