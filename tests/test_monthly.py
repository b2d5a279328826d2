"""Stored months are replaced as a whole, and statistics of arriving posts survive a stop."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from placepulse.operators.quality import compare_overall
from placepulse.operators.scoring import score
from placepulse.sources.monthly import MonthlyDataset
from placepulse.streaming.day_stats import DayStatsState, batch_state

SCHEMA = "id int, year int, month int, state string"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_month_is_replaced_in_one_step(spark, tmp_path):
    data = MonthlyDataset(spark, str(tmp_path / "data"))
    with pytest.raises(ValueError, match="not been written"):
        data.read()
    first = [(1, 2020, 1, "01"), (2, 2020, 1, "02"), (3, 2020, 12, "01"), (4, 2021, 1, "01")]
    assert rows_of(data.replace(spark.createDataFrame(first, SCHEMA), by=("state",))) == first
    assert data.fullest_month() == (2020, 1)
    others = {f: os.stat(f).st_mtime_ns for f in glob.glob(str(tmp_path / "data/run=*/**/*.parquet"), recursive=True)}
    for _ in range(2):  # once more changes nothing
        left = data.replace(spark.createDataFrame([(5, 2020, 1, "02")], SCHEMA), [(2020, 1)], by=("state",))
        assert rows_of(left) == [*first[2:], (5, 2020, 1, "02")]
    assert others == {f: os.stat(f).st_mtime_ns for f in others}
    assert rows_of(data.read([(2020, 1), (1999, 1)])) == [(5, 2020, 1, "02")]
    assert rows_of(data.replace(spark.createDataFrame([], SCHEMA), [(2020, 1)])) == first[2:]
    with pytest.raises(ValueError, match="2021-1"):
        data.replace(spark.createDataFrame(first[3:], SCHEMA), [(2020, 1)])
    assert rows_of(data.read()) == first[2:]
    assert data.replace(spark.createDataFrame([], SCHEMA)).count() == 0


def test_states_of_batches_merge_to_the_whole(spark, tmp_path):
    posts = [(str(i % 40), None if i % 7 == 0 else f"u{i % 5}", None if i % 11 == 0 else (i * 37 % 100) / 100, f"2020-01-0{1 + i % 3} 12:00:00", f"b{i % 2}")
             for i in range(300)] + [("x", "u", 0.3, "2020-02-01 00:00:00", "b")] * 3 + [("y", None, None, "2020-02-02 00:00:00", "b")]
    placed = spark.createDataFrame(posts, "message_id string, user_id string, sentiment double, date string, GEOID20 string") \
        .withColumn("date", F.to_timestamp("date"))
    whole = DayStatsState(spark, str(tmp_path / "whole"))
    whole.add(0, 0, *batch_state(placed))
    parts = DayStatsState(spark, str(tmp_path / "parts"))
    assert parts.read().count() == 0
    slices = [placed.where(F.pmod(F.xxhash64("message_id", "sentiment"), F.lit(4)) == i) for i in range(4)]
    for i, part in enumerate(slices):
        if i == 2:  # an attempt that stopped before the ledger named it
            stats, _ = batch_state(part)
            stats.withColumn("attempt", F.lit("stopped")).write.mode("append").parquet(str(tmp_path / "parts/stats"))
            parts.merge()
        assert not parts.has(i)
        parts.add(i, i, *batch_state(part))
        assert parts.has(i)

    def found():
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in parts.read().collect())

    expected = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in whole.read().collect())
    assert found() == expected
    parts.merge()
    assert found() == expected
    direct = placed.groupBy(F.date_format("date", "yyyy-MM-dd").alias("day"), "GEOID20").agg(
        F.count("message_id"), F.count("user_id"), F.countDistinct("user_id"), F.round(F.avg("sentiment"), 9), F.max("sentiment"), F.min("sentiment"),
        F.round(F.stddev_samp("sentiment"), 9))
    assert sorted(map(tuple, direct.collect())) == expected


def test_scores_that_are_no_numbers_become_null(spark):
    answers = {"a": 0.1234567, "b": float("inf"), "c": float("nan"), "d": "no number", "e": 1e300, "f": None}

    def scorer():
        def run(texts):
            if "g" in texts:
                raise RuntimeError("a text that the model can't take")
            return [answers[t] for t in texts]
        return run

    rows = spark.createDataFrame([(t, t, "f") for t in "abcdefg"], "message_id string, text string, source_file string")
    assert {r.message_id: r.score for r in score(rows, scorer).collect()} == {**dict.fromkeys("bcdfg"), "a": 0.123457, "e": 1e300}


def test_median_difference_of_mostly_equal_scores(spark):
    for extra, median in ((4, 0.0), (13, 0.05)):
        pairs = [("f", str(i), 0.5, 0.5) for i in range(10)] + [("f", f"x{i}", 0.5, 0.6) for i in range(extra - 3)]
        original = spark.createDataFrame([(f, i, a) for f, i, a, _ in pairs], "source_file string, message_id string, score double")
        recomputed = spark.createDataFrame([(f, i, b, "m") for f, i, _, b in pairs], "source_file string, message_id string, score double, model string")
        assert compare_overall(original, recomputed).first().median_abs_diff == pytest.approx(median)
