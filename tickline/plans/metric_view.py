"""Metric views: named dimensions and measures over one source, grouped at query time.

A view is a source DataFrame, a filter that every query applies, named dimensions
(row-level Columns) and named measures (aggregate Columns). ``query`` turns a choice of
measures and dimensions into ``filter -> groupBy -> agg``; Catalyst computes shared
sub-aggregates once, prunes columns and pushes the filters into the scan. Non-additive
measures (ratios, first/last values, deviations) are always recomputed from the source
rows at the requested grain; only :meth:`MetricView.reaggregate` aggregates measures.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    name: str
    expr: Column
    label: str = ""
    comment: str = ""
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Measure:
    """An aggregate expression; ``where`` restricts the rows it aggregates (a filtered measure)."""
    name: str
    expr: Column
    label: str = ""
    comment: str = ""
    fmt: str = ""
    synonyms: tuple[str, ...] = ()


def filtered(agg: Callable[[Column], Column], value: Column, where: Column) -> Column:
    """``agg`` over the rows satisfying ``where`` only (NULL when there are none)."""
    return agg(F.when(where, value))


@dataclass
class MetricView:
    source: DataFrame
    dimensions: Mapping[str, Dimension]
    measures: Mapping[str, Measure]
    filter: Column | None = None
    name: str = ""

    @classmethod
    def of(cls, source: DataFrame, dimensions: Iterable[Dimension], measures: Iterable[Measure],
           filter: Column | None = None, name: str = "") -> "MetricView":
        return cls(source, {d.name: d for d in dimensions}, {m.name: m for m in measures}, filter, name)

    def with_source(self, source: DataFrame) -> "MetricView":
        return MetricView(source, self.dimensions, self.measures, self.filter, self.name)

    def rows(self, by: Iterable[str] = (), where: Column | None = None,
             pre_filter: Column | None = None) -> DataFrame:
        """The filtered source rows with the named dimensions added as columns.

        ``pre_filter`` is applied to the source columns before the dimensions are
        derived, which is where raw time bounds go so that they reach the scan.
        """
        df = self.source
        if self.filter is not None:
            df = df.filter(self.filter)
        if pre_filter is not None:
            df = df.filter(pre_filter)
        names = list(by)
        if where is not None:
            names += [d for d in self.dimensions if d not in names]
        added = {n: self.dimensions[n].expr for n in names if n not in df.columns}
        if added:
            df = df.withColumns(added)
        if where is not None:
            df = df.filter(where)
        return df

    def described(self, df: DataFrame) -> DataFrame:
        """``df`` with the label, comment, format and synonyms of the view's dimensions and measures
        as metadata of the columns that bear their names."""
        def about(name: str) -> dict:
            part = self.measures.get(name) or self.dimensions.get(name)
            facts = {"label": part.label, "comment": part.comment, "format": getattr(part, "fmt", ""),
                     "synonyms": list(part.synonyms)} if part else {}
            return {key: value for key, value in facts.items() if value}
        return df.select(*[F.col(c).alias(c, metadata=about(c)) if about(c) else F.col(c) for c in df.columns])

    def _measure(self, m: str | Column | tuple[str, Column]) -> Column:
        if isinstance(m, str):
            return self.measures[m].expr.alias(m)
        if isinstance(m, tuple):
            return m[1].alias(m[0])
        return m

    def query(self, measures: Iterable[str | Column | tuple[str, Column]], by: Iterable[str] = (),
              where: Column | None = None, pre_filter: Column | None = None,
              having: Column | None = None, derived: Mapping[str, Column] | None = None,
              order_by: Iterable[Column | str] | None = None) -> DataFrame:
        """Evaluate ``measures`` at the grain ``by``.

        ``where`` filters rows on dimensions before aggregation; ``having`` filters on
        measures after it; ``derived`` adds arithmetic over the measures. With no ``by``
        the result is one row, even on empty input. Columns carry the view's labels as metadata.
        """
        by = list(by)
        rows = self.rows(by, where, pre_filter)
        aggs = [self._measure(m) for m in measures]
        out = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
        out = self.described(out)
        if derived:
            out = out.withColumns(dict(derived))
        if having is not None:
            out = out.filter(having)
        if order_by:
            out = out.orderBy(*order_by)
        return out

    def reaggregate(self, inner: Iterable[str | Column | tuple[str, Column]], inner_by: Iterable[str],
                    outer_by: Iterable[str], aggs: Iterable[Column], where: Column | None = None,
                    pre_filter: Column | None = None, order_by: Iterable[Column | str] | None = None,
                    carry: Mapping[str, Column] | None = None) -> DataFrame:
        """Aggregates of measures: measures at ``inner_by``, then ``aggs`` at ``outer_by``.

        ``carry`` adds columns computed on the inner rows (for example the hour of day of
        an hourly bucket) before the outer grouping.
        """
        inner_rows = self.query(inner, inner_by, where=where, pre_filter=pre_filter)
        if carry:
            inner_rows = inner_rows.withColumns(dict(carry))
        outer_by = list(outer_by)
        out = inner_rows.groupBy(*outer_by).agg(*aggs) if outer_by else inner_rows.agg(*aggs)
        if order_by:
            out = out.orderBy(*order_by)
        return out
