"""Nearest-rank quantiles, descriptive statistics and distributed ranking against plain Python."""

import math
import random

import numpy as np
import pytest

from placepulse.operators.prefix import exact_quantiles, ranked_running_sums
from placepulse.operators.stats import QUANTILES, describe_by, nearest_rank_quantiles


def nearest_rank(values, q):
    v = sorted(values)
    if not v:
        return None
    return v[int(math.floor((len(v) - 1) * q + 0.5))]


def test_nearest_rank_quantiles_with_ties_nulls_and_single_values(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(12):
        n = [0, 1, 2, 5, 40][g % 5]
        for i in range(n):
            rows.append((g, float(rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9])) if i % 7 else None))
    rows.append((99, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r for r in nearest_rank_quantiles(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals = [v for v in vals if v is not None]
        for q in QUANTILES:
            want = nearest_rank(vals, q)
            name = f"score_{int(round(q * 100))}q"
            have = getattr(got[g], name) if g in got else None
            assert have == want, (g, q)


def test_describe_by_counts_users_and_spread(spark):
    rows = [("a", "u1", 0.5), ("b", "u1", 0.7), ("c", None, None), ("d", "u2", 0.9), ("e", "u2", 0.9)]
    df = spark.createDataFrame([(1, *r) for r in rows], "k int, message_id string, user_id string, sentiment double")
    r = describe_by(df, ["k"]).first()
    assert (r.tweet_count, r.user_count, r.distinct_users) == (5, 4, 2)
    assert r.avg_score == pytest.approx(0.75)
    assert r.std_score == pytest.approx(float(np.std([0.5, 0.7, 0.9, 0.9], ddof=1)))
    assert (r.min_score, r.max_score, r.score_50q) == (0.5, 0.9, 0.9)


def test_ranked_running_sums_match_a_sorted_cumsum(spark):
    rnd = random.Random(3)
    rows = [(f"id{i:04d}", float(rnd.randint(0, 20)), rnd.randint(1, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v double, w long")
    got = sorted((r.id, r._rank, r.cum_w) for r in ranked_running_sums(df, ["v", "id"], ["w"], n_parts=7).collect())
    ordered = sorted(rows, key=lambda t: (t[1], t[0]))
    cum, want = 0, []
    for rank, (i, _, w) in enumerate(ordered, 1):
        cum += w
        want.append((i, rank, float(cum)))
    assert got == sorted(want)


def test_exact_quantiles_match_numpy_linear(spark):
    rnd = random.Random(5)
    vals = [rnd.gauss(0, 1) for _ in range(301)] + [None, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    r = exact_quantiles(df, "v", (0.1, 0.5, 0.9), tie="id").first()
    clean = np.array([v for v in vals if v is not None and v == v])
    for i, q in enumerate((0.1, 0.5, 0.9)):
        assert r[f"q{i}"] == pytest.approx(float(np.quantile(clean, q)))


def test_ranks_survive_a_union_in_front(spark):
    """A union renumbers partitions; ranks and running sums must still follow the global order."""
    from placepulse.operators.prefix import ranked_running_sums

    rows = [(i, float(i % 7), float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v double, w double").repartition(9)
    ranked = ranked_running_sums(df, ["v", "id"], ["w"], n_parts=8)
    head = spark.range(3).selectExpr("id", "-1.0 AS v", "0.0 AS w", "CAST(0 AS BIGINT) AS _rank", "0.0 AS cum_w")
    got = sorted((r._rank, r.id, r.cum_w) for r in head.unionByName(ranked).collect() if r._rank > 0)
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    cum, want = 0.0, []
    for k, (i, _, w) in enumerate(order, start=1):
        cum += w
        want.append((k, i, cum))
    assert got == want
