"""As-of join: for each row, the latest earlier row of another table, within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, others: DataFrame, *, key: str, time: str, order: list[str], value: str,
                  within: int, out: str) -> DataFrame:
    """``rows`` with ``out``: ``value`` of the last of ``others`` with the same ``key``, at or before
    the row's ``time`` and at most ``within`` older. NULL if there is none; a NULL key matches nothing.

    ``time`` is a whole number in both tables. ``order`` settles which of ``others`` is last at one
    ``time``. Both tables are cut into spans of ``within``. A match lies in the row's own span or is
    the last of the span before, which is copied over, so a busy key spreads over many tasks.
    """
    span = lambda t: F.floor(F.col(t) / F.lit(within))
    last = F.max(F.struct(F.col(time).alias("time"), *[F.col(c).alias(f"tie_{i}") for i, c in enumerate(order)],
                          F.col(value).alias("value")))
    moments = others.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(time).alias("_time")).agg(last.alias("_last"))
    found = moments.select("_key", "_time", F.struct("_last.time", "_last.value").alias("_last"), span("_time").alias("_span"))
    carried = found.groupBy("_key", (F.col("_span") + 1).alias("_span")).agg(
        F.max("_time").alias("_time"), F.max_by("_last", "_time").alias("_last"))
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), span(time).alias("_span"), F.struct("*").alias("_row"))
    both = asked.unionByName(found, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # at one time, the others come first
    so_far = Window.partitionBy("_key", "_span").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("_last", F.last("_last", ignorenulls=True).over(so_far)).where("_row is not null")
    recent = F.col("_time") - F.col("_last.time") <= F.lit(within)
    return matched.select("_row.*", F.when(recent, F.col("_last.value")).alias(out))
