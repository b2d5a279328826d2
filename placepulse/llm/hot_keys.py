"""Joins on keys of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that can each hold more than one in so many rows; there are never more such keys than this number.
LARGE_KEYS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row for each key and the number of its rows in column ``size``.

    Keys that hold more than a thousandth of all rows are broadcast, as there can't be more than a thousand of them;
    so their rows stay where they are.  All other rows are shuffled by key.  Both tables are read twice and should be
    stored.  Rows whose key is null or not in ``groups`` are left out.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_KEYS > total
    hot = groups.where(large)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(groups.where(~large).hint("merge"), key))
