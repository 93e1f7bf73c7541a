"""Data-quality rules with the actions drop, warn and fail.

A rule is a named predicate that a valid row satisfies. A NULL outcome counts as a
violation. ``drop`` removes violating rows, ``warn`` keeps them and counts them, and
``fail`` aborts the job at the first violating row, naming the rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP, WARN, FAIL = "drop", "warn", "fail"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    action: str = DROP

    def passes(self) -> Column:
        """True when the row satisfies the rule; NULL outcomes count as violations."""
        return F.coalesce(self.predicate, F.lit(False))

    def with_action(self, action: str) -> "Rule":
        return Rule(self.name, self.predicate, action)


def positive(col: str) -> Column:
    """``col > 0``; NaN fails too (Spark orders NaN above every number)."""
    c = F.col(col)
    return (c > F.lit(0)) & ~F.isnan(c)


def trade_rules() -> list[Rule]:
    """The silver rules: four that drop and one that only warns."""
    return [
        Rule("valid_price", positive("price")),
        Rule("valid_quantity", positive("quantity")),
        Rule("valid_side", F.col("side").isin("BUY", "SELL")),
        Rule("not_null_trade_id", F.col("trade_id").isNotNull()),
        Rule("event_before_or_eq_ingested",
             F.col("trade_time_ms") <= F.col("ingested_at_ms"), WARN),
    ]


def violation_metrics(rules: list[Rule]) -> list[Column]:
    """Aggregate columns counting the rows that violate each rule."""
    return [F.count_if(~r.passes()).alias(f"violations_{r.name}") for r in rules]


def apply_expectations(df: DataFrame, rules: list[Rule],
                       observation: Observation | None = None) -> DataFrame:
    """Enforce ``rules`` on ``df``.

    If ``observation`` is given, it collects ``rows`` and ``violations_<rule>`` for every
    rule (counted before anything is dropped) once an action runs on the result; this
    works on streaming DataFrames too.
    """
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"), *violation_metrics(rules))
    out = df
    for rule in rules:
        if rule.action == FAIL:
            guard = F.when(rule.passes(), F.lit(True)).otherwise(
                F.raise_error(F.lit(f"data-quality rule '{rule.name}' violated")))
            out = out.filter(guard)
    keep = [r.passes() for r in rules if r.action == DROP]
    if keep:
        cond = keep[0]
        for c in keep[1:]:
            cond = cond & c
        out = out.filter(cond)
    return out


def expectation_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Pass and fail counts of each rule: one aggregate, then one row per rule."""
    total = F.count(F.lit(1))
    counts = df.agg(total.alias("_rows"), *violation_metrics(rules))
    entries = [
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 (F.col("_rows") - F.col(f"violations_{r.name}")).alias("passed"),
                 F.col(f"violations_{r.name}").alias("failed"))
        for r in rules
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
