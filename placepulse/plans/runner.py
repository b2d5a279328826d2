"""The whole study as one configured, resumable job.

From the archive listing to the per-year correlation summary, each stage
reads the stored output of the stages before it and writes its own Parquet
dataset under ``output_dir/<stage>``.  After the write commits, the stage's
schema is saved beside the data (``_schema.json``); that file marks the
stage as finished, so a new run with the same output folder reuses it
instead of recomputing, and an interrupted stage is simply run again (its
write replaces the whole folder).

Settings come from a :class:`StudyConfig` (or a JSON file with the same
keys).  The job returns one row per stage: its name, whether it ran or was
reused, its output path and its row count.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import archive as A
from ..operators import coverage as C
from ..operators import health as H
from ..operators import merge as M
from ..operators import rollup as U
from ..operators.placement import PLACED_COLUMNS, place_with_confidence
from ..session import run_dir
from ..sources.sinks import read_partitioned
from .panel import correlation_table
from .statistics import keyword_stats, stats_by_grain, with_keyword
from .study import Study


@dataclass
class StudyConfig:
    """Inputs, output folder and the study's parameters."""
    input_dir: str
    output_dir: str
    min_posts: int = U.MIN_POSTS
    keyword_pattern: str | None = "#flu|#heatwave"
    correlation_years: list[int] | None = None
    stages: list[str] = field(default_factory=lambda: list(STAGE_ORDER))

    @classmethod
    def from_json(cls, path: str) -> "StudyConfig":
        with open(path) as fh:
            return cls(**json.load(fh))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)


STAGE_ORDER = ["archive_coverage", "merged", "typed", "placed", "block_day_stats", "keyword_day_stats",
               "coverage", "inequality", "block_year", "tract_year", "tract_health", "correlation"]

SCHEMA_FILE = "_schema.json"

PARTITIONS = {"merged": ["file_year"], "typed": ["year", "month"], "placed": ["year", "month", "STATEFP20"]}

REPORT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("rows", T.LongType()),
])


class _Run:
    def __init__(self, spark: SparkSession, config: StudyConfig):
        self.spark, self.cfg = spark, config
        self.study = Study(spark, config.input_dir)
        self.schemas: dict[str, T.StructType] = {}

    def path(self, stage: str) -> str:
        return os.path.join(self.cfg.output_dir, stage)

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def finished(self, stage: str) -> bool:
        """The schema file is written after the stage's data commits, so it marks a finished stage."""
        p, fs = self._fs_path(os.path.join(self.path(stage), SCHEMA_FILE))
        return fs.exists(p)

    def save_schema(self, stage: str, schema: T.StructType) -> None:
        """Keep the stage's column types beside its data (partition values would otherwise be re-typed)."""
        p, fs = self._fs_path(os.path.join(self.path(stage), SCHEMA_FILE))
        out = fs.create(p, True)
        out.write(bytearray(schema.json().encode("utf-8")))
        out.close()

    def load_schema(self, stage: str) -> T.StructType:
        p, fs = self._fs_path(os.path.join(self.path(stage), SCHEMA_FILE))
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(fs.open(p), "UTF-8")
        return T.StructType.fromJson(json.loads(text))

    def read(self, stage: str) -> DataFrame:
        """A finished stage's output, with its own column types and order."""
        schema = self.schemas.get(stage)
        if schema is None:
            return self.spark.read.parquet(self.path(stage))
        return read_partitioned(self.spark, self.path(stage), schema, PARTITIONS.get(stage, []))

    def build(self, stage: str) -> DataFrame:
        st, cfg = self.study, self.cfg
        if stage == "archive_coverage":
            return A.coverage_by_year(st.table("archive_files"))
        if stage == "merged":
            return st.merged.withColumn("file_year", F.substring("source_file", 1, 4).try_cast("int"))
        if stage == "typed":
            return M.type_posts(self.read("merged").select(*M.MERGED_COLUMNS)).select(*M.TYPED_COLUMNS)
        if stage == "placed":
            return place_with_confidence(self.read("typed"), st.national, edges=st.block_edges).select(*PLACED_COLUMNS)
        if stage == "block_day_stats":
            return stats_by_grain(self.read("placed"), "day")
        if stage == "keyword_day_stats":
            return keyword_stats(with_keyword(self.read("placed"), cfg.keyword_pattern), cfg.keyword_pattern)
        if stage == "coverage":
            pop = C.clean_population(st.table("block_population"))
            return C.coverage_ratio(C.posts_with_population(self.read("placed"), pop), cfg.min_posts)
        if stage == "inequality":
            return C.inequality_summary(self.read("coverage"))
        if stage == "block_year":
            return U.block_year(U.day_block(self.read("placed")), cfg.min_posts)
        if stage == "tract_year":
            return U.tract_year(self.read("block_year"), cfg.min_posts)
        if stage == "tract_health":
            releases = H.release_table(st.table("health_indicators"))
            return H.join_panel(self.read("tract_year"), releases, cfg.correlation_years)
        if stage == "correlation":
            return correlation_table(self.read("tract_health"))
        raise ValueError(f"unknown stage {stage!r}")

    def run(self, stage: str) -> tuple[str, str, str, int]:
        if self.finished(stage):
            status = "reused"
            self.schemas.setdefault(stage, self.load_schema(stage))
            rows = self.read(stage).count()
        else:
            df = self.build(stage)
            self.schemas[stage] = df.schema
            parts = PARTITIONS.get(stage)
            out = df.hint("rebalance", *parts) if parts else df
            # Rows are counted as they are written, in the last step, where a repeated task counts once.
            written = Observation()
            out = out.observe(written, F.count(F.lit(1)).alias("rows"))
            # Static overwrite replaces the whole stage folder, leftovers of a stopped attempt included.
            writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
            if parts:
                writer = writer.partitionBy(*parts)
            writer.parquet(self.path(stage))
            self.save_schema(stage, df.schema)
            status, rows = "ran", written.get["rows"]
        return stage, status, self.path(stage), rows


def run_study(spark: SparkSession, config: StudyConfig) -> DataFrame:
    """Run (or resume) every configured stage in order; returns the stage report."""
    unknown = [s for s in config.stages if s not in STAGE_ORDER]
    if unknown:
        raise ValueError(f"unknown stages {unknown}; known: {STAGE_ORDER}")
    run = _Run(spark, config)
    wanted = set(config.stages)
    rows = [run.run(s) for s in STAGE_ORDER if s in wanted]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def stage_output(spark: SparkSession, config: StudyConfig, stage: str) -> DataFrame:
    """The stored output of one finished stage, with its own column types."""
    run = _Run(spark, config)
    run.schemas[stage] = run.load_schema(stage)
    return run.read(stage)


def study_entry_point(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole study on the tables in ``root`` into a fresh output folder; returns the stage report."""
    return run_study(spark, StudyConfig(input_dir=root, output_dir=run_dir(spark, "study")))
