"""Confidence grade of a post's block assignment.

A GPS fix, or an error radius under 50 m, is trusted fully; otherwise the
grade falls as the error radius grows relative to the block's equivalent
diameter.  The first true test wins and every comparison is strict.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grades in test order: gps, e < 50 m, e < d/2, e < d, e < 2d, e < 1000 m, otherwise.
GRADES = (1.0, 1.0, 0.8, 0.5, 0.3, 0.15, 0.05)
EXACT_RADIUS_M = 50.0
COARSE_RADIUS_M = 1000.0


def confidence(gps="gps", error="spatialerror", diameter="block_diameter_m") -> Column:
    g, e, d = F.col(gps), F.col(error), F.col(diameter)
    return (F.when(g, F.lit(GRADES[0]))
            .when(e < EXACT_RADIUS_M, F.lit(GRADES[1]))
            .when(e < d / 2, F.lit(GRADES[2]))
            .when(e < d, F.lit(GRADES[3]))
            .when(e < d * 2, F.lit(GRADES[4]))
            .when(e < COARSE_RADIUS_M, F.lit(GRADES[5]))
            .otherwise(F.lit(GRADES[6])))
