"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component_id``.

    ``links`` has two long columns, ``a`` and ``b``; repeated and reversed links are fine.
    Large and small star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond") move every link towards the smallest node around it, until each component is
    a star. Minima are combined before each shuffle, so a node with very many links costs
    no more than as many nodes with one. An empty table gives an empty table.
    """
    edges = scratch.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{name}-0")
    before, step = None, 0
    while (state := _fingerprint(edges)) != before:
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        stars = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        moved = stars.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = scratch.write(moved.union(lowest).distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
