"""Per-year association between tract sentiment and health indicators.

Pearson and Spearman (average ranks), each with and without population
weights; a quantile-bin curve; a robust LOWESS smooth; a reproducible
sample for scatter plots.  Groups are years, and each year holds at most one
row per census tract (plus repeated indicator rows), so per-year windows and
per-year arrays are bounded by the tract count, not by the post volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.student import t_test_p_value
from ..functions.typing import nan_to_null
from .stats import pearson


def average_rank(value: str, by: str = "year"):
    """Rank within the group where ties share the mean of the ranks they span."""
    w = Window.partitionBy(by).orderBy(value)
    ties = Window.partitionBy(by, value)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def _pearson_parts(df: DataFrame, x: str, y: str, w: str | None, by: str, prefix: str) -> DataFrame:
    """Per group: unweighted corr and the centred weighted correlation (two passes)."""
    means = df.groupBy(by).agg(
        F.count(F.lit(1)).alias(f"{prefix}n"),
        pearson(x, y).alias(f"{prefix}r"),
        *([] if w is None else [
            F.try_divide(F.sum(F.col(w) * F.col(x)), F.sum(w)).alias("_mx"),
            F.try_divide(F.sum(F.col(w) * F.col(y)), F.sum(w)).alias("_my")]))
    if w is None:
        return means
    j = df.join(means.select(by, "_mx", "_my"), by)
    dx, dy = F.col(x) - F.col("_mx"), F.col(y) - F.col("_my")
    wsum = j.groupBy(by).agg(F.try_divide(
        F.sum(F.col(w) * dx * dy),
        F.sqrt(F.sum(F.col(w) * dx * dx) * F.sum(F.col(w) * dy * dy))).alias(f"{prefix}rw"))
    return means.drop("_mx", "_my").join(wsum, by)


def correlation_summary(df: DataFrame, x: str, y: str, w: str, by: str = "year") -> DataFrame:
    """Per group: N, pearson, pearson_w, spearman, spearman_w over rows with x, y and w all present."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(w).isNotNull()).select(
        by, F.col(x).alias("_x"), F.col(y).alias("_y"), F.col(w).cast("double").alias("_w"))
    rows = rows.select("*", average_rank("_x", by).alias("_rx"), average_rank("_y", by).alias("_ry"))
    p = _pearson_parts(rows, "_x", "_y", "_w", by, "p_")
    s = _pearson_parts(rows, "_rx", "_ry", "_w", by, "s_")
    return p.join(s.drop("s_n"), by).select(
        by, F.col("p_n").alias("N"), F.col("p_r").alias("pearson"), nan_to_null(F.col("p_rw")).alias("pearson_w"),
        F.col("s_r").alias("spearman"), nan_to_null(F.col("s_rw")).alias("spearman_w"))


def quantile_bins(df: DataFrame, x: str, y: str, w: str, q: int = 10, by: str = "year") -> DataFrame:
    """Bins between linear quantile edges of x (duplicates dropped, right-closed, first bin closed)."""
    probs = F.array(*[F.lit(i / q) for i in range(q + 1)])
    edges = df.groupBy(by).agg(F.array_distinct(F.percentile(x, probs)).alias("_edges"))
    j = df.join(edges, by)
    bin_no = F.greatest(F.lit(1), F.size(F.filter("_edges", lambda e: e < F.col(x)))).cast("int")
    return j.withColumn("bin", bin_no).groupBy(by, "bin").agg(
        F.median(x).alias("x_med"),
        F.try_divide(F.sum(F.col(w) * F.col(y)), F.sum(F.col(w)).cast("double")).alias("y_mean"),
        F.count(F.lit(1)).alias("n"))


def lowess_fit(x, y, frac: float = 2.0 / 3.0, iterations: int = 3):
    """Robust locally weighted linear regression (Cleveland 1979) at each distinct x.

    Each fit uses the ceil(frac * n) nearest points with tricube weights on
    distance scaled by the largest of them; then ``iterations`` passes
    reweight by the bisquare of residual / (6 * median absolute residual).
    Returns (distinct x, fitted).  numpy only; one call handles one year.
    """
    import numpy as np

    order = np.argsort(x, kind="mergesort")
    x, y = np.asarray(x, float)[order], np.asarray(y, float)[order]
    n = len(x)
    if n == 0:
        return x, x
    k = min(n, max(1, int(math.ceil(frac * n))))
    ux = np.unique(x)
    # Window [lo, lo + k) of the k nearest points to each target: slide while the right end is closer.
    los = np.empty(len(ux), dtype=np.int64)
    lo = 0
    for t, xv in enumerate(ux):
        while lo + k < n and (x[lo + k] - xv) < (xv - x[lo]):
            lo += 1
        los[t] = lo
    robust = np.ones(n)
    fitted_u = np.empty(len(ux))
    point_target = np.searchsorted(ux, x)
    for it in range(iterations + 1):
        for t, xv in enumerate(ux):
            lo = los[t]
            xs, ys, rw = x[lo:lo + k], y[lo:lo + k], robust[lo:lo + k]
            d = np.abs(xs - xv)
            h = d.max()
            if h > 0:
                u = d / h
                wt = np.where(u < 1, (1 - u ** 3) ** 3, 0.0)
            else:
                wt = np.ones_like(d)
            wt = wt * rw
            sw = wt.sum()
            if sw <= 0:
                fitted_u[t] = np.nan
                continue
            mx = (wt * xs).sum() / sw
            my = (wt * ys).sum() / sw
            vx = (wt * (xs - mx) ** 2).sum()
            if vx > 0:
                b = (wt * (xs - mx) * (ys - my)).sum() / vx
                fitted_u[t] = my + b * (xv - mx)
            else:
                fitted_u[t] = my
        if it == iterations:
            break
        resid = y - fitted_u[point_target]
        s = np.median(np.abs(resid))
        if not np.isfinite(s):
            break
        if s == 0:
            robust = np.where(resid == 0, 1.0, 0.0)
        else:
            u = resid / (6 * s)
            robust = np.where(np.abs(u) < 1, (1 - u ** 2) ** 2, 0.0)
    return ux, fitted_u


def lowess_by(df: DataFrame, x: str, y: str, by: str = "year", frac: float = 2.0 / 3.0,
              iterations: int = 3) -> DataFrame:
    """LOWESS of y on x per group; one row per (group, distinct x)."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(by).cast("int").alias(by), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    schema = T.StructType([T.StructField(by, T.IntegerType()), T.StructField("x", T.DoubleType()),
                           T.StructField("fitted", T.DoubleType())])

    def fit(pdf):
        import pandas as pd

        ux, fy = lowess_fit(pdf["x"].to_numpy(), pdf["y"].to_numpy(), frac, iterations)
        return pd.DataFrame({by: pdf[by].iloc[0] if len(pdf) else None, "x": ux, "fitted": fy})

    return rows.groupBy(by).applyInPandas(fit, schema)


def sample_per_group(df: DataFrame, n: int, seed: int, by: str = "year") -> DataFrame:
    """Exactly min(n, rows) rows per group, uniformly without replacement and reproducible by seed."""
    # Computed numbers may differ in their last digits from run to run, so only exact columns are hashed; the number of
    # its occurrence tells a repeated row from the others.
    exact = [f.name for f in df.schema if not isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    copies = Window.partitionBy(*exact).orderBy(*[c for c in df.columns if c not in exact] or exact)
    key = F.xxhash64(F.lit(seed), *exact, "_copy")
    w = Window.partitionBy(by).orderBy(key, *exact, "_copy")
    return (df.withColumn("_copy", F.row_number().over(copies)).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn", "_copy"))


#: Normal quantile of a two-sided 95 per cent interval.
Z95 = 1.959964


def correlation_tests(df: DataFrame, x: str, y: str, by: str, part: str) -> DataFrame:
    """Whether x and y are related beyond chance, per (``by``, ``part``) and per ``by`` over all parts (``part`` null).

    Pearson's r with its t value, two-sided p-value and 95 per cent interval (Fisher's transformation).  r is null if x
    or y doesn't vary.  The test is null without r or with fewer than three different points, as two points always lie
    on a line; the interval also needs four rows.  On an exact line t is infinite and p is 0.
    """
    stats = df.groupingSets([(by,), (by, part)], by, part).agg(
        F.count(F.lit(1)).alias("n"),
        F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson(x, y)))).alias("pearson"),
        F.countDistinct(F.struct(x, y)).alias("points"))
    r, n = F.col("pearson"), F.col("n")
    tested = r.isNotNull() & (F.col("points") >= 3)
    t = F.when(F.abs(r) < 1, r * F.sqrt((n - 2) / (1 - r * r))).otherwise(r * F.lit(math.inf))
    bound = lambda sign: F.when(tested & (n >= 4), F.when(F.abs(r) < 1, F.tanh(F.atanh(r) + F.try_divide(F.lit(sign * Z95), F.sqrt(n - 3)))).otherwise(r))
    return stats.select(
        by, part, "n", "pearson", F.when(tested, t).alias("t_value"),
        F.when(tested, F.when(F.abs(r) < 1, t_test_p_value(t, n - 2)).otherwise(0.0)).alias("p_value"),
        bound(-1).alias("ci_low"), bound(1).alias("ci_high"))
