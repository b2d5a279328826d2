"""Global order statistics without a single-partition window.

A window ordered over the whole table (no partition key) runs in one task.
Here rows are range-partitioned on the order key and sorted inside each
partition; one small aggregate gives each partition's row count and sums
(one row per partition, so collecting it is bounded by the partition count),
and the prefix of those totals is the offset every partition adds to its own
running sums.  The ranged data is checkpointed first so both passes see the
same partitions even if an executor is lost and a stage re-runs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir


def ranked_running_sums(df: DataFrame, order_cols, sum_cols=(), n_parts: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based position in the global order) and ``cum_<c>`` running sums.

    Order columns must be non-null and make the order total (add an id column to break ties).
    """
    spark = df.sparkSession
    shared_dir(spark)
    order_cols, sum_cols = list(order_cols), list(sum_cols)
    n = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range partition of each row is stored with the row: a task's own partition number can differ
    # from it once the result is combined with other plans (a union renumbers the partitions).
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    totals = (ranged.groupBy("_part")
              .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("double")).alias(c) for c in sum_cols])
              .collect())
    offsets, run_n, run_s = {}, 0, [0.0] * len(sum_cols)
    for r in sorted(totals, key=lambda r: r["_part"]):
        offsets[r["_part"]] = (run_n, list(run_s))
        run_n += r["n"]
        run_s = [a + (r[c] or 0.0) for a, c in zip(run_s, sum_cols)]
    fields = [f for f in ranged.schema.fields if f.name != "_part"] + [T.StructField("_rank", T.LongType())] + [
        T.StructField(f"cum_{c}", T.DoubleType()) for c in sum_cols]
    schema = T.StructType(fields)
    out_cols = [f.name for f in schema.fields]

    def running(batches):
        import numpy as np

        state = {}
        for pdf in batches:
            k = len(pdf)
            if not k:
                continue
            part = int(pdf["_part"].iloc[0])
            base_n, base_s = state.get(part, offsets[part])
            pdf["_rank"] = np.arange(base_n + 1, base_n + k + 1, dtype="int64")
            base_n += k
            base_s = list(base_s)
            for j, c in enumerate(sum_cols):
                cs = pdf[c].astype("float64").fillna(0.0).cumsum() + base_s[j]
                pdf[f"cum_{c}"] = cs
                base_s[j] = float(cs.iloc[-1])
            state[part] = (base_n, base_s)
            yield pdf[out_cols]

    return ranged.mapInPandas(running, schema)


def exact_quantiles(df: DataFrame, value: str, quantiles, tie: str | None = None) -> DataFrame:
    """Linear-interpolated quantiles (position (n-1)q between order statistics) of non-null ``value``.

    Returns one row with a column ``q<index>`` per quantile (NULL when there
    is no value).  Rows are ranked in a distributed global order and only the
    two order statistics around each position are kept before aggregating.
    """
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    order = [value] + ([tie] if tie else [])
    cnt = rows.count()
    if cnt == 0:
        return df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(f"q{i}")
                                                  for i in range(len(quantiles))])
    ranked = ranked_running_sums(rows.select(*dict.fromkeys(order)), order)
    wanted, cols = set(), []
    for i, q in enumerate(quantiles):
        pos = (cnt - 1) * q
        lo = int(math.floor(pos))
        hi = int(math.ceil(pos))
        wanted |= {lo + 1, hi + 1}
        v_lo = F.max(F.when(F.col("_rank") == lo + 1, F.col(value)))
        v_hi = F.max(F.when(F.col("_rank") == hi + 1, F.col(value)))
        cols.append((v_lo + (v_hi - v_lo) * F.lit(pos - lo)).alias(f"q{i}"))
    return ranked.where(F.col("_rank").isin(*sorted(wanted))).agg(*cols)
