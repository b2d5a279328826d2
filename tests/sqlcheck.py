"""Compare a Spark job's rows with rows of the same job stated in SQL (run by DuckDB)."""

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["geo_posts", "post_scores", "rescores", "census_blocks", "block_population",
          "health_indicators", "archive_files"]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def as_multiset(df: pd.DataFrame, columns) -> Counter:
    df = df[list(columns)].astype(object).where(df[list(columns)].notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def diff(spark_df, sql_df: pd.DataFrame):
    """(rows only in Spark, rows only in SQL) as multisets, compared on the Spark job's columns.

    Nested columns (ring arrays, copied unchanged from the input) are left out of the comparison.
    """
    from pyspark.sql import types as T

    cols = [f.name for f in spark_df.schema.fields
            if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    spark_df = spark_df.select(*cols)
    a = as_multiset(spark_df.toPandas(), cols)
    b = as_multiset(sql_df, cols)
    only_a, only_b = a - b, b - a
    if only_a and sum(only_a.values()) == sum(only_b.values()) and _close(only_a, only_b):
        return Counter(), Counter()
    return only_a, only_b


def _close(a: Counter, b: Counter, rel: float = 1e-8) -> bool:
    """Rows left over on both sides pair up once floats may differ in the last digits (summation order)."""
    def key(row):
        return tuple("" if isinstance(v, float) else repr(v) for v in row)

    ra = sorted(a.elements(), key=key)
    rb = sorted(b.elements(), key=key)
    for x, y in zip(ra, rb):
        if key(x) != key(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float) and not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                return False
    return True
