"""Exact, linearly interpolated percentiles per group that scale with skewed groups.

The value at 0-based position ``p·(n − 1)`` of a group's sorted values is found from
a value histogram: rows are first counted per (group, value) — a partial aggregation, so
a hot group is reduced to its distinct values before the shuffle — and cumulative
counts over the sorted distinct values locate the two neighbours to interpolate. No
group's values are ever held in one buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps: dict[str, float]) -> DataFrame:
    """One row per group: ``n``, ``min``, ``max`` and one column per entry of ``ps`` (name -> p)."""
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    ranked = (hist.withColumn("_hi", F.sum("_c").over(w_cum))
                  .withColumn("_n", F.sum("_c").over(w_all))
                  .withColumn("_lo", F.col("_hi") - F.col("_c")))
    aggs = [F.first("_n").alias("n"), F.min(value).alias("min"), F.max(value).alias("max")]
    v = F.col(value).cast("double")
    for name, p in ps.items():
        pos = F.lit(p) * (F.col("_n") - 1).cast("double")
        lo_i, hi_i = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_lo") <= lo_i) & (lo_i < F.col("_hi"))
        at_hi = (F.col("_lo") <= hi_i) & (hi_i < F.col("_hi"))
        ranked = ranked.withColumn(f"_{name}_frac", pos - lo_i)
        aggs += [F.max(F.when(at_lo, v)).alias(f"_{name}_lo"), F.max(F.when(at_hi, v)).alias(f"_{name}_hi"),
                 F.first(f"_{name}_frac").alias(f"_{name}_f")]
    out = ranked.groupBy(*keys).agg(*aggs)
    for name in ps:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out = out.withColumn(name, F.when(f == 0, lo).otherwise(lo + f * (hi - lo)))
    return out.select(*keys, "n", "min", "max", *ps.keys())
