"""Applying an out-of-order change feed: latest state (type 1) and versioned history (type 2).

Changes of a key apply in ``sequence_by`` order whatever order they landed in; of two
different changes at the same sequence value the one with the later ``landed_by`` wins, then the
one with the greatest attributes (NULL lowest), then one that is no delete. Exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_order(landed_by: str, delete_when: Column, attributes: list[str]) -> list[Column]:
    """What decides between changes at one sequence value, the most important first."""
    return [F.col(landed_by), *[F.col(c) for c in attributes], (~F.coalesce(delete_when, F.lit(False))).alias("stays")]


def resolve_changes(changes: DataFrame, keys: list[str], sequence_by: str, landed_by: str, delete_when: Column,
                    attributes: list[str]) -> DataFrame:
    """One change per (key, sequence value): the last landed one (exact repeats collapse)."""
    others = [c for c in changes.columns if c not in keys and c != sequence_by]
    pick = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*change_order(landed_by, delete_when, attributes)))
    out = changes.groupBy(*keys, sequence_by).agg(pick.alias("_c"))
    return out.select(*keys, sequence_by, *[F.col(f"_c.{c}").alias(c) for c in others])


def latest_state(changes: DataFrame, keys: list[str], sequence_by: str, landed_by: str,
                 delete_when, attributes: list[str]) -> DataFrame:
    """Type 1: one row per key whose last change is not a delete, with that change's
    attributes and sequence value. A grouped ``max_by`` keeps it one partial aggregation."""
    order = F.struct(F.col(sequence_by), *change_order(landed_by, delete_when, attributes))
    last = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in attributes + [sequence_by]]), order).alias("_s"),
        F.max_by(delete_when, order).alias("_deleted"))
    return (last.filter(~F.coalesce(F.col("_deleted"), F.lit(False)))
                .select(*keys, *[F.col(f"_s.{c}").alias(c) for c in attributes + [sequence_by]]))


def version_history(changes: DataFrame, keys: list[str], sequence_by: str, landed_by: str,
                    delete_when, attributes: list[str], track: list[str]) -> DataFrame:
    """Type 2: versions with ``valid_from`` and ``valid_to`` (NULL while open).

    An upsert opens a version when none is open or when a tracked attribute differs
    (NULL equals NULL) from the open version; otherwise it updates the open version's
    other attributes in place. A delete closes the open version. Windows run per key in
    sequence order; a key's changes stream through one sorted partition.
    """
    resolved = resolve_changes(changes, keys, sequence_by, landed_by, delete_when, attributes).withColumn("_del", delete_when)
    w = Window.partitionBy(*keys).orderBy(sequence_by)
    prev_del = F.lag("_del").over(w)
    changed = None
    for c in track:
        diff = ~F.lag(c).over(w).eqNullSafe(F.col(c))
        changed = diff if changed is None else (changed | diff)
    opens = (~F.col("_del")) & (prev_del.isNull() | prev_del | changed)
    marked = (resolved.withColumn("_opens", opens)
                      .withColumn("_version", F.sum(F.col("_opens").cast("int")).over(
                          w.rowsBetween(Window.unboundedPreceding, 0)))
                      .withColumn("_next_at", F.lead(sequence_by).over(w)))
    upserts = marked.filter(~F.col("_del") & (F.col("_version") > 0))
    last_order = F.struct(F.col(sequence_by))
    per_version = upserts.groupBy(*keys, "_version").agg(
        F.min(sequence_by).alias("valid_from"),
        F.max_by(F.struct(*[F.col(c) for c in attributes]), last_order).alias("_a"),
        F.max_by(F.col("_next_at"), last_order).alias("valid_to"))
    return per_version.select(*keys, *[F.col(f"_a.{c}").alias(c) for c in attributes], "valid_from", "valid_to")
