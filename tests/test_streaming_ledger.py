"""Exactly-once output of the streaming placement: replayed batches and failed attempts leave no extra rows."""

import os
import tempfile

from pyspark.sql import functions as F

from placepulse.operators import merge as M
from placepulse.operators.placement import PLACED_COLUMNS, place_with_confidence
from placepulse.plans.study import Study
from placepulse.streaming.placement import batch_writer, ledger, placed_rows, start_placement_stream


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replayed_batch_is_written_once(spark, small):
    st = Study(spark, small)
    out = tempfile.mkdtemp(prefix="stream-")
    batch = st.typed.select(*M.TYPED_COLUMNS).where(F.col("year") <= 2015)
    write = batch_writer(st.national, st.block_edges, out)
    write(batch, 0)
    write(batch, 0)  # the same batch offered again after a restart
    expected = place_with_confidence(batch, st.national, edges=st.block_edges).select(*PLACED_COLUMNS)
    assert ledger(spark, out).count() == 1
    assert same(placed_rows(spark, out), expected)


def test_rows_of_unfinished_attempts_are_not_read(spark, small):
    st = Study(spark, small)
    out = tempfile.mkdtemp(prefix="stream-")
    batch = st.typed.select(*M.TYPED_COLUMNS).where(F.col("year") > 2015)
    placed = place_with_confidence(batch, st.national, edges=st.block_edges).select(*PLACED_COLUMNS)
    # Rows of an attempt that stopped before reaching the ledger.
    placed.withColumn("attempt_id", F.lit("stopped")).write.partitionBy("year", "month", "STATEFP20") \
        .parquet(os.path.join(out, "rows"))
    batch_writer(st.national, st.block_edges, out)(batch, 0)
    assert same(placed_rows(spark, out), placed)


def test_stream_resumes_with_new_files_only(spark, small):
    st = Study(spark, small)
    base = tempfile.mkdtemp(prefix="stream-")
    inbox, out, ckpt = (os.path.join(base, d) for d in ("inbox", "out", "ckpt"))
    typed = st.typed.select(*M.TYPED_COLUMNS)
    typed.where(F.col("year") <= 2015).write.parquet(inbox)
    start_placement_stream(spark, inbox, typed.schema, st.national, out, ckpt, edges=st.block_edges).awaitTermination()
    first = ledger(spark, out).count()
    typed.where(F.col("year") > 2015).write.mode("append").parquet(inbox)
    start_placement_stream(spark, inbox, typed.schema, st.national, out, ckpt, edges=st.block_edges).awaitTermination()
    assert ledger(spark, out).count() > first
    assert same(placed_rows(spark, out), st.placed.select(*PLACED_COLUMNS))


def test_backlog_of_many_files_is_one_batch(spark, small):
    st = Study(spark, small)
    base = tempfile.mkdtemp(prefix="stream-")
    inbox, out, ckpt = (os.path.join(base, d) for d in ("inbox", "out", "ckpt"))
    typed = st.typed.select(*M.TYPED_COLUMNS)
    typed.limit(700).repartition(70).write.parquet(inbox)
    assert len([f for f in os.listdir(inbox) if f.endswith(".parquet")]) == 70
    start_placement_stream(spark, inbox, typed.schema, st.national, out, ckpt, edges=st.block_edges).awaitTermination()
    assert ledger(spark, out).count() == 1
    stored = spark.read.schema(typed.schema).parquet(inbox)
    assert same(placed_rows(spark, out), place_with_confidence(stored, st.national, edges=st.block_edges).select(*PLACED_COLUMNS))
