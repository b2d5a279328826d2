"""Column expressions that turn archive text into typed values.

All of them are JVM-side expressions (no Python), so they stay inside
whole-stage code generation.  Bad text becomes NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted post time layouts (UTC).
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'")

# Flag texts that mean a GPS fix; anything else (including 'TRUE', '' and null) is false.
GPS_TRUE = ("True", "true")

# Error radius in metres used when a post carries none.
DEFAULT_ERROR_M = 10000.0


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c) -> Column:
    """Trimmed text read as a double; empty, non-numeric and 'NaN' text give NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(c) -> Column:
    """NaN becomes NULL so that aggregates skip it (Spark orders NaN above every number)."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def parse_time(c) -> Column:
    """Post time text as a UTC timestamp, NULL for any other layout or an impossible date."""
    x = col_of(c)
    strict = F.when(x.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                    F.try_to_timestamp(x, F.lit(TIME_FORMATS[0])))
    iso = F.when(x.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
                 F.try_to_timestamp(x, F.lit(TIME_FORMATS[1])))
    return F.coalesce(strict, iso)


def gps_flag(c) -> Column:
    """True exactly for the GPS texts that mean a fix."""
    return F.coalesce(col_of(c).isin(*GPS_TRUE), F.lit(False))


def error_radius(c, default: float = DEFAULT_ERROR_M) -> Column:
    """Error radius in metres; missing or unreadable text gets the default; negatives are kept."""
    return F.coalesce(decimal_or_null(c), F.lit(float(default)))


def zero_fill(c, width: int) -> Column:
    """Left-pad an id with zeros up to ``width``; longer ids are kept whole (plain lpad would cut them)."""
    x = col_of(c)
    return F.when(F.length(x) < width, F.lpad(x, width, "0")).otherwise(x)


def round_half_away(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles does this)."""
    return F.round(col_of(c), digits)


def pct(num, den, digits: int = 2) -> Column:
    """100 * num / den rounded; NULL when den is 0."""
    return F.round(F.try_divide(F.lit(100.0) * col_of(num), col_of(den)), digits)
