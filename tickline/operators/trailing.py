"""Trailing windows: pair fixed-grain bars with every trailing window that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timebuckets import MICROS_PER_SECOND, to_micros


def trailing_window_join(bars: DataFrame, windows: DataFrame, ts_col: str, grain_seconds: int,
                         as_of: str) -> DataFrame:
    """Pair each bar with every window (a ``minutes`` column) with ``ts >= as_of − minutes``.

    The range condition is turned into an equi-join. With ``r = as_of mod grain`` a bar's
    age in whole grains is ``j = (as_of − r − ts) / grain``, and a window of ``m`` minutes
    holds the bar exactly when ``j <= J = floor((60·m − r) / grain)``. Since ``J >= −1``
    for every non-negative length, ages below −1 (bars after ``as_of``) are clipped to −1.
    Each window is expanded to the ages −1..J it holds; that side has Σ(J + 2) rows, set
    by the window lengths and not by the data, and the join is a plain hash join on age.
    """
    step_us = grain_seconds * MICROS_PER_SECOND
    as_of_us = to_micros(as_of)
    r = as_of_us % step_us
    aligned = as_of_us - r
    age = F.greatest((F.lit(aligned) - F.unix_micros(ts_col)) / F.lit(step_us), F.lit(-1.0))
    keyed = bars.withColumn("_age", F.floor(age).cast("long"))
    limit = F.floor((F.col("minutes").cast("long") * F.lit(60 * MICROS_PER_SECOND) - F.lit(r))
                    / F.lit(step_us)).cast("long")
    expanded = windows.withColumn("_age", F.explode(F.sequence(F.lit(-1).cast("long"), limit)))
    return keyed.join(expanded, "_age", "inner").drop("_age")
