"""One price line per symbol at every time grain of a metric view, for a grain selector.

The rows of a view are read once and reduced to its finest grain. Coarser grains are merged from
those parts, so their cost follows the number of fine buckets, not of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timebuckets import time_bucket
from .forecast_view import forecast_view
from .intraday import intraday_view
from .lookback import DEFAULT_AS_OF
from .timeline import FORECAST, HISTORY, timeline_view

DAY = 86_400

#: Grains of each kind of view, finest first: name and width in seconds. None keeps the row's time.
CANDLE_GRAINS = {"5m": 300, "10m": 600, "15m": 900, "20m": 1200, "30m": 1800, "1h": 3600, "4h": 14400, "date": DAY}
POINT_GRAINS = {"ts": None, "30m": 1800, "1h": 3600, "4h": 14400, "date": DAY}


@dataclass(frozen=True)
class Mergeable:
    """A measure that coarser grains derive from finer ones: ``start`` aggregates rows (price, time)
    to a part, ``merge`` aggregates parts, ``value`` is the SQL that reads the measure off a part."""
    start: Callable[[Column, Column], Column]
    merge: Callable[[], Column]
    value: str


LAST = Mergeable(lambda price, time: F.max(F.struct(time.alias("time"), price.alias("price"))),
                 lambda: F.max("part"), "part.price")
MEAN = Mergeable(lambda price, time: F.struct(F.sum(price).alias("total"), F.count(price).alias("known")),
                 lambda: F.struct(F.sum("part.total").alias("total"), F.sum("part.known").alias("known")),
                 "try_divide(part.total, part.known)")


def _bucket(time: str, seconds: int | None) -> Column:
    return time_bucket(time, seconds) if seconds else F.col(time)


def price_line(rows: DataFrame, series: Column, time: str, price: str, grains: dict[str, int | None],
               measure: Mergeable) -> DataFrame:
    """``measure`` of ``price`` and the number of rows per series, grain, symbol and bucket.

    Each grain's width must be a multiple of the first one's.
    """
    finest = next(iter(grains.values()))
    parts = rows.groupBy(series.alias("series"), "symbol", _bucket(time, finest).alias("fine")).agg(
        measure.start(F.col(price), F.col(time)).alias("part"), F.count("*").alias("points"))
    at = F.array(*[F.struct(F.lit(name).alias("grain"), _bucket("fine", seconds).alias("bucket_start"))
                   for name, seconds in grains.items()])
    return (parts.select("series", "symbol", "part", "points", F.inline(at))
            .groupBy("series", "grain", "symbol", "bucket_start")
            .agg(measure.merge().alias("part"), F.sum("points").alias("points"))
            .select("series", "grain", "symbol", "bucket_start", F.expr(measure.value).alias("price"), "points"))


def metric_view_grains(candles: DataFrame, forecast: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The price lines of the intraday, forecast and timeline views at all their grains.

    Intraday shows the latest close of a bucket, the others the mean price. The columns carry the
    labels, formats and synonyms of the timeline view as metadata.
    """
    timeline = timeline_view(candles, forecast, as_of)
    lines = {
        "intraday": price_line(intraday_view(candles).rows(), F.lit(HISTORY), "window_start", "close_price", CANDLE_GRAINS, LAST),
        "forecast": price_line(forecast_view(forecast).rows(), F.lit(FORECAST), "ds", "y_forecast", POINT_GRAINS, MEAN),
        "timeline": price_line(timeline.rows(), F.col("series"), "ts", "p", POINT_GRAINS, MEAN),
    }
    out = None
    for view, line in lines.items():
        named = line.select(F.lit(view).alias("view"), "*")
        out = named if out is None else out.unionByName(named)
    return timeline.described(out)
