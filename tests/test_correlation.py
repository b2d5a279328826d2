"""Significance of correlations and curves against plain Python."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from placepulse.functions.student import log_gamma, t_test_p_value
from placepulse.operators.correlation import correlation_tests, quantile_bins


def plain_p_value(t, n):
    """Two-sided p-value by the finite series for whole degrees of freedom."""
    angle = math.atan(t / math.sqrt(n))
    s, c = math.sin(angle), math.cos(angle)
    term = total = c if n % 2 else 1.0
    for k in range(3 if n % 2 else 2, n - 1, 2):
        term *= c * c * (k - 1) / k
        total += term
    if n == 1:
        return 1 - 2 / math.pi * angle
    return 1 - (2 / math.pi * (angle + s * total) if n % 2 else s * total)


def test_p_values_of_printed_tables(spark):
    # Critical values of Student's t distribution: (t, degrees of freedom, two-sided p).
    table = [(12.7062, 1, 0.05), (63.6567, 1, 0.01), (4.30265, 2, 0.05), (2.22814, 10, 0.05), (3.16927, 10, 0.01), (2.04227, 30, 0.05),
             (1.95996, 10**9, 0.05), (0.0, 7, 1.0)]
    rows = spark.createDataFrame(table, "t double, n long, p double").select(t_test_p_value(F.col("t"), F.col("n")), "p").collect()
    assert all(math.isclose(a, b, rel_tol=2e-5) for a, b in rows)


def test_p_values_agree_with_finite_series(spark):
    points = [(t, n) for n in (1, 2, 3, 4, 9, 50, 333, 5000, 80001) for t in (1e-6, 0.01, 0.5, 1.0, -1.7, 2.5, 4.0)]
    rows = spark.createDataFrame(points, "t double, n long").select("t", "n", t_test_p_value(F.col("t"), F.col("n")).alias("p")).collect()
    for r in rows:
        assert r.p == pytest.approx(plain_p_value(abs(r.t), r.n), rel=1e-7, abs=1e-10), (r.t, r.n)
    xs = [0.5, 1.0, 2.5, 30.0, 40000.5]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select(log_gamma(F.col("x"))).collect()
    assert [g[0] for g in got] == pytest.approx([math.lgamma(x) for x in xs], rel=1e-13, abs=1e-13)


def test_correlation_tests_per_year_and_state(spark):
    rng = random.Random(4)
    rows = [(2020, rng.choice(["01", "02"]), x := rng.random(), x + rng.random()) for _ in range(60)]
    rows += [(2021, "01", 1.0, y) for y in (1.0, 2.0, 3.0)] + [(2022, "01", 1.0, 2.0), (2022, "01", 2.0, 4.0), (2022, "01", 1.0, 2.0)]
    rows += [(2023, "01", 0.0, 5.0)] + [(2024, "03", float(i), 2.0 * i) for i in range(5)]
    got = {(r.year, r.statefp): r for r in correlation_tests(
        spark.createDataFrame(rows, "year int, statefp string, x double, y double"), "x", "y", "year", "statefp").collect()}
    assert len(got) == 3 + 2 * 4
    for (year, state), r in got.items():
        x, y = zip(*[(a, b) for k, s, a, b in rows if k == year and state in (None, s)])
        assert r.n == len(x)
        if len(set(x)) < 2 or len(set(y)) < 2:
            assert tuple(r)[3:] == (None,) * 5
            continue
        c = statistics.correlation(x, y)
        assert r.pearson == pytest.approx(c)
        if len(set(zip(x, y))) < 3:
            assert tuple(r)[4:] == (None,) * 4
        elif c > 1 - 1e-12:
            assert (r.p_value, r.ci_low, r.ci_high) == pytest.approx((0, 1, 1), abs=1e-6) and r.t_value > 1e6
        else:
            t = c * math.sqrt((len(x) - 2) / (1 - c * c))
            low, high = (math.tanh(math.atanh(c) + s * 1.959964 / math.sqrt(len(x) - 3)) for s in (-1, 1))
            assert (r.t_value, r.ci_low, r.ci_high) == pytest.approx((t, low, high))
            assert r.p_value == pytest.approx(plain_p_value(abs(t), len(x) - 2), rel=1e-6, abs=1e-14)


def test_bins_between_quantile_edges(spark):
    rng = random.Random(5)
    rows = [(2020, float(rng.randrange(12)), rng.random() * 20, rng.randrange(1, 50)) for _ in range(97)] + [(2021, 3.0, 1.0, 0)]
    got = {(r.year, r.bin): r for r in quantile_bins(spark.createDataFrame(rows, "year int, x double, y double, w int"), "x", "y", "w", 10).collect()}
    for year in (2020, 2021):
        part = [r for r in rows if r[0] == year]
        xs = sorted(r[1] for r in part)
        at = [(len(xs) - 1) * i / 10 for i in range(11)]
        edges = sorted({xs[int(p)] + (p - int(p)) * (xs[min(int(p) + 1, len(xs) - 1)] - xs[int(p)]) for p in at})
        bins = {}
        for _, x, y, w in part:
            bins.setdefault(max(1, sum(e < x for e in edges)), []).append((x, y, w))
        assert {b for y, b in got if y == year} == set(bins)
        for b, members in bins.items():
            r, weight = got[year, b], sum(w for *_, w in members)
            assert r.n == len(members) and r.x_med == pytest.approx(statistics.median(x for x, *_ in members))
            assert r.y_mean == (pytest.approx(sum(y * w for _, y, w in members) / weight) if weight else None)
