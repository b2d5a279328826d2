"""Readers for the study's input tables.

The archive delivers posts and scores as text; Parquet copies of the inputs
keep that raw form.  Each reader names its columns explicitly, so a scan
reads only what a job later selects (Parquet column pruning) and a missing
column fails early instead of deep inside a plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tsv import read_delimited

# Raw column lists of each input table, in their stored order.
POST_COLUMNS = ["message_id", "user_id", "date", "text", "latitude", "longitude", "GPS", "spatialerror", "source_file"]
SCORE_COLUMNS = ["message_id", "score", "source_file"]
RESCORE_COLUMNS = ["message_id", "score", "source_file", "model"]
BLOCK_COLUMNS = [
    "GEOID20", "STATEFP20", "COUNTYFP20", "TRACTCE20", "BLOCKCE20",
    "ALAND20", "AWATER20", "INTPTLAT20", "INTPTLON20", "rings",
]
POPULATION_COLUMNS = ["GEO_ID", "NAME", "P1_001N"]
HEALTH_COLUMNS = ["source_file", "StateAbbr", "TractFIPS", "TotalPopulation", "MHLTH_CrudePrev", "MAMMOUSE_CrudePrev"]
LISTING_COLUMNS = ["path", "size_bytes", "modified"]

TABLE_COLUMNS = {
    "geo_posts": POST_COLUMNS,
    "post_scores": SCORE_COLUMNS,
    "rescores": RESCORE_COLUMNS,
    "census_blocks": BLOCK_COLUMNS,
    "block_population": POPULATION_COLUMNS,
    "health_indicators": HEALTH_COLUMNS,
    "archive_files": LISTING_COLUMNS,
}

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))

# Schemas of the text archive files (every post column is text as delivered).
POST_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in POST_COLUMNS[:-1]])
SCORE_TEXT_SCHEMA = T.StructType([T.StructField("message_id", T.StringType()), T.StructField("score", T.DoubleType())])
HEALTH_CSV_SCHEMA = T.StructType([
    T.StructField("StateAbbr", T.StringType()),
    T.StructField("TractFIPS", T.StringType()),
    T.StructField("TotalPopulation", T.LongType()),
    T.StructField("MHLTH_CrudePrev", T.DoubleType()),
    T.StructField("MAMMOUSE_CrudePrev", T.DoubleType()),
])


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail with a clear message when an input lacks a needed column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as ``<root>/<name>.parquet`` with its known columns."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    cols = TABLE_COLUMNS.get(name)
    if cols is None:
        return df
    require_columns(df, cols, name)
    return df.select(*cols)


def _stem(prefix: str = ""):
    """Name of the post file that a text file belongs to."""
    return F.regexp_extract("file_name", rf"^{prefix}(.*?)\.csv(\.gz)?$", 1)


def _named(df: DataFrame) -> list:
    """The columns of text rows; ids are never null, as posts and scores meet on them."""
    return [F.coalesce(c, F.lit("")).alias(c) if c == "message_id" else c for c in df.columns if c != "file_name"]


def read_post_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows of hourly gzip TSV post files, and the files that could not be read (see :func:`read_delimited`).

    Every column stays text, the file stem becomes source_file.  Gzip is not splittable, so parallelism is one task per
    hourly file, which is the archive's natural unit.
    """
    df, failed = read_delimited(spark, path, POST_TEXT_SCHEMA, "\t", "*.csv*")
    return df.select(*_named(df), _stem().alias("source_file")), failed


def read_score_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Gzip TSV score files ``score_STEM.csv.gz`` as (message_id, score, source_file), and those that could not be read."""
    df, failed = read_delimited(spark, path, SCORE_TEXT_SCHEMA, "\t", "score_*.csv*")
    return df.select(*_named(df), _stem("score_").alias("source_file")), failed


def read_health_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Tract health CSV releases with the tract id kept as text and the file name, and those that could not be read."""
    df, failed = read_delimited(spark, path, HEALTH_CSV_SCHEMA, pattern="*.csv*")
    return df.select(F.col("file_name").alias("source_file"), *HEALTH_CSV_SCHEMA.fieldNames()), failed


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """List files under ``root`` as (path, size_bytes, modified); file contents are never read."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", pattern).load(root))
    # Spark names files by their full address; what follows the root folder's own path is the relative one.
    prefix = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.abspath(root) if "://" not in root else root)
    rel = F.substring_index(F.col("path"), prefix.toUri().getPath().rstrip("/") + "/", -1)
    return df.select(rel.alias("path"), F.col("length").alias("size_bytes"),
                     F.col("modificationTime").cast("timestamp_ntz").alias("modified"))
