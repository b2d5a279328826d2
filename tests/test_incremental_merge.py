"""Restartable merge: finished files are skipped, failed files retried, uncommitted rows ignored."""

import os
import tempfile

from pyspark.sql import functions as F

from placepulse.operators import merge as M
from placepulse.plans import incremental
from placepulse.plans.incremental import merge_new_files, merged_rows, progress
from placepulse.sources.tables import read_table

POST_DDL = ("message_id string, user_id string, date string, text string, latitude string, longitude string, "
            "GPS string, spatialerror string, source_file string")


def posts(spark, rows):
    return spark.createDataFrame([(m, "u", "2015-01-01 00:00:00", "t", "1", "2", "True", "10", f) for m, f in rows],
                                 POST_DDL)


def scores(spark, rows, model=False):
    ddl = "message_id string, score double, source_file string" + (", model string" if model else "")
    return spark.createDataFrame([r + (("m",) if model else ()) for r in rows], ddl)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_skips_finished_and_retries_failed(spark):
    out = tempfile.mkdtemp(prefix="merge-")
    all_posts = posts(spark, [("1", "2015_01_01_00_00"), ("1", "2015_01_01_00_00"), ("2", "2016_01_01_00_00"),
                              ("3", "2017_01_01_00_00")])
    original = scores(spark, [("1", 0.5, "2015_01_01_00_00")])
    recomputed = scores(spark, [("2", 0.7, "2016_01_01_00_00")], model=True)

    first = merge_new_files(all_posts.where(F.col("source_file") < "2016"), original, recomputed, out)
    assert {(r.source_file, r.status) for r in first.collect()} == {("2015_01_01_00_00", "original")}

    second = merge_new_files(all_posts, original, recomputed, out)
    assert {(r.source_file, r.status) for r in second.collect()} == {
        ("2016_01_01_00_00", "recomputed"), ("2017_01_01_00_00", "failed")}

    # Scores for the failed file arrive later; the next run merges it and nothing else.
    recomputed = recomputed.unionByName(scores(spark, [("3", 0.1, "2017_01_01_00_00")], model=True))
    third = merge_new_files(all_posts, original, recomputed, out)
    assert {(r.source_file, r.status) for r in third.collect()} == {("2017_01_01_00_00", "recomputed")}

    assert same(merged_rows(spark, out), M.merge_scores(all_posts, original, recomputed))
    assert progress(spark, out).count() == 4


def test_rows_of_a_run_without_progress_record_are_ignored(spark):
    out = tempfile.mkdtemp(prefix="merge-")
    p = posts(spark, [("1", "2015_01_01_00_00")])
    s = scores(spark, [("1", 0.5, "2015_01_01_00_00")])
    r = scores(spark, [], model=True)
    # Rows committed by a run that stopped before writing its progress record.
    stray = (M.merge_scores(p, s, r).withColumn("run_id", F.lit("stopped-run"))
             .withColumn("file_year", F.lit(2015)).withColumn("file_month", F.lit(1)))
    stray.write.partitionBy("file_year", "file_month").parquet(os.path.join(out, "rows"))
    assert merged_rows(spark, out).count() == 0
    merge_new_files(p, s, r, out)
    assert same(merged_rows(spark, out), M.merge_scores(p, s, r))


def test_status_is_counted_in_all_tasks(spark, small, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(incremental, "write_parquet", lambda df, *a, **k: plans.append(df._jdf.queryExecution().toString()) or df)
    incremental.merge_new_files(*(read_table(spark, small, t) for t in ("geo_posts", "post_scores", "rescores")), str(tmp_path))
    assert "Repartition 1, true" in plans[0] and "Repartition 1, false" not in plans[0]
