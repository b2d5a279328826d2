"""Approximate quantiles from sketches that are stored per day and merged into longer periods.

Exact quantiles need all rows again for every period.  A KLL sketch holds a few
kilobytes however many rows it has seen, and sketches can be merged: months and
years come from the stored days, and a late file only appends a further sketch
of its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stats import QUANTILES, quantile_name

#: Size of a sketch.
K = 400
#: Ranks are off by no more than this share of the rows, with a confidence of 99 % for each quantile.
RANK_ERROR = 0.007


def day_sketches(df: DataFrame, keys: Sequence[str], value: str, time: str = "date") -> DataFrame:
    """One sketch of ``value`` per group of ``keys`` and day; nulls, NaN and rows without a time are left out."""
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value) & F.col(time).isNotNull())
    return rows.groupBy(*keys, F.date_format(time, "yyyy-MM-dd").alias("day")) \
        .agg(F.kll_sketch_agg_double(F.col(value).cast("double"), K).alias("sketch"))


def period_quantiles(sketches: DataFrame, keys: Sequence[str], quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Number of values and their quantiles per group and ``period``: each day, month and year, told apart by ``grain``.

    A day may have several sketches, from files that came at different times.
    """
    grains = F.array(*(F.struct(F.lit(grain).alias("grain"), F.substring("day", 1, length).alias("period"))
                       for grain, length in (("day", 10), ("month", 7), ("year", 4))))
    merged = sketches.select(*keys, "sketch", F.inline(grains)).groupBy(*keys, "grain", "period") \
        .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(*keys, "grain", "period", F.kll_sketch_get_n_double("sketch").alias("scores"),
                         *(F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(quantile_name(q)) for q in quantiles))
