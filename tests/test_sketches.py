"""Quantiles from merged day sketches against all values."""

import numpy as np
from pyspark.sql import functions as F

from placepulse.operators.sketches import RANK_ERROR, day_sketches, period_quantiles
from placepulse.operators.stats import QUANTILES, quantile_name


def test_merged_sketches_stay_within_the_rank_error(spark, tmp_path):
    rows = spark.range(120_000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("state"),
        F.expr("timestamp'2019-12-20 00:00:00' + make_dt_interval(id % 40)").alias("date"),
        (F.pmod(F.xxhash64("id"), F.lit(100_003)) / 100_003.0).cast("double").alias("score"))
    path = str(tmp_path / "days")
    for part in ("score < 0.4", "score >= 0.4"):  # late files add to days that are stored already
        day_sketches(rows.where(part), ["state"], "score").write.mode("append").parquet(path)
    found = period_quantiles(spark.read.parquet(path), ["state"]).collect()
    values = rows.toPandas()
    assert len(found) == 2 * (40 + 2 + 2)
    errors = []
    for r in found:
        own = np.sort(values.score[(values.state == r.state) & values.date.astype(str).str.startswith(r.period)].to_numpy())
        assert r.scores == len(own)
        errors += [abs(np.searchsorted(own, r[quantile_name(q)]) / len(own) - q) for q in QUANTILES]
    assert np.mean(np.array(errors) <= RANK_ERROR) > 0.95 and max(errors) < 3 * RANK_ERROR


def test_values_that_are_no_numbers_are_left_out(spark):
    rows = spark.createDataFrame([("a", "2020-01-01", 0.5), ("a", "2020-01-01", None), ("a", "2020-01-02", float("nan")), ("a", None, 0.1),
                                  (None, "2020-01-01", 0.7)], "state string, day string, score double")
    found = period_quantiles(day_sketches(rows.withColumn("date", F.to_timestamp("day")), ["state"], "score"), ["state"])
    assert {(r.state, r.period, r.scores, r.score_50q) for r in found.collect()} == {
        (state, period, 1, score) for state, score in (("a", 0.5), (None, 0.7)) for period in ("2020", "2020-01", "2020-01-01")}
    assert period_quantiles(day_sketches(rows.where("false").withColumn("date", F.to_timestamp("day")), ["state"], "score"), ["state"]).count() == 0
