"""Exact nearest neighbours of binary codes in Hamming distance, by multi-index hashing.

A code is cut into segments, and each segment is an index of its own. If two codes differ in
fewer bits than ``segments * (r + 1)``, they differ in at most ``r`` bits of some segment. So the
search looks up all segment values within a radius that grows by one bit at a time, verifies
whole codes, and ends for a query once its k-th neighbour is no farther than the radius
provably covers (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space").
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.scratch import Scratch

def segment_widths(bits: int, rows: int) -> list[int]:
    """Cuts a code into segments with a quarter as many values as there are rows. A value is then shared
    by about four codes: shorter segments find more codes to verify, longer ones need more probes."""
    count = round(bits / min(bits, max(1, rows.bit_length() - 2)))
    return [len(part) for part in np.array_split(np.arange(bits), count)]


def _packed(widths: list[int]):
    bits, starts = sum(widths), np.cumsum([0, *widths[:-1]])
    worth = np.concatenate([1 << np.arange(width - 1, -1, -1, dtype=np.int64) for width in widths])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, codes = [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else ()
                if len(values) == bits:
                    ids.append(vec_id)
                    codes.append(np.add.reduceat((np.asarray(values, dtype=float) > 0) * worth, starts).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(codes, pa.list_(pa.int64()))], ["vec_id", "code"])
    return run


def _flips(width: int, radius: int) -> Column:
    """All patterns with ``radius`` of ``width`` bits set, as a constant array."""
    patterns = (sum(1 << bit for bit in bits) for bits in combinations(range(width), radius))
    return F.split(F.lit(",".join(map(str, patterns))), ",").cast("array<long>")


def nearest_codes(vectors: DataFrame, *, bits: int, k: int, queries: Column) -> DataFrame:
    """The ``k`` nearest other rows of each query row, by the signs of their vectors.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of floats); other columns are
    ignored. ``queries`` says which rows are queries. A value above 0 is a 1 bit; null and NaN
    are 0. ``bits`` is the length of a vector. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``distance``, nearest first and equals by vec_id; fewer than k
    rows if there are fewer others.

    Vectors that are null or of another length are neither queries nor found. A vec_id names
    one vector: of rows that repeat it, the one with the least code counts. An empty table gives an
    empty table.
    """
    widths = segment_widths(bits, vectors.count())
    segments = len(widths)
    with Scratch(vectors.sparkSession, "code-search") as scratch:
        codes = scratch.write(vectors.where("vec_id is not null").selectExpr("cast(vec_id as long) vec_id", "embedding").mapInArrow(
            _packed(widths), "vec_id long, code array<long>").groupBy("vec_id").agg(F.min("code").alias("code")), "codes")
        # of rows with one code, no query needs more than the first k besides itself
        same = Window.partitionBy("code").orderBy("vec_id")
        stored = codes.withColumn("at", F.row_number().over(same)).where(F.col("at") <= k + 1).drop("at")
        index = scratch.write(stored.groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(
            "ids", "code", F.posexplode("code").alias("segment", "value")), "index")
        asked = codes.where(queries).select(F.col("code").alias("query"), F.col("vec_id").alias("query_id"))
        open_codes = scratch.write(asked.select("query").distinct(), "open")
        best = scratch.write(open_codes.limit(0).selectExpr("query", "0 distance", "0L vec_id"), "best")
        done = []
        order = Window.partitionBy("query").orderBy("distance", "vec_id")
        for radius in range(max(widths) + 1):
            flips = F.lit(None).cast("array<long>")
            for width in {w for w in widths if w >= radius}:
                flips = F.when(F.col("segment").isin([i for i, w in enumerate(widths) if w == width]), _flips(width, radius)).otherwise(flips)
            # Spark expects few rows here, but they grow with the radius: never broadcast them
            probes = (open_codes.select("query", F.posexplode("query").alias("segment", "own"))
                      .withColumn("flip", F.explode(flips)).withColumn("value", F.col("own").bitwiseXOR(F.col("flip")))).hint("merge")
            apart = sum((F.bit_count(F.col("query")[i].bitwiseXOR(F.col("code")[i])) for i in range(segments)), F.lit(0))
            found = probes.join(index, ["segment", "value"]).select("query", apart.alias("distance"), "ids").distinct()
            found = best.union(found.select("query", "distance", F.explode("ids"))).distinct()
            best = scratch.write(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1), f"best-{radius}")
            covered = segments * (radius + 1) - 1
            full = best.where((F.col("rank") == k + 1) & (F.col("distance") <= covered)).select("query")
            ended = best.join(full, "query", "left_semi") if radius < max(widths) else best
            done.append(scratch.write(ended, f"done-{radius}"))
            open_codes = scratch.write(open_codes.join(full, "query", "left_anti"), f"open-{radius}")
            if open_codes.isEmpty():
                break
            best = best.join(open_codes, "query", "left_semi").drop("rank")
        found = done[0]
        for part in done[1:]:
            found = found.union(part)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
        return scratch.keep(asked.join(found.drop("rank"), "query").where("vec_id <> query_id").withColumn("rank", rank).where(
            F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance"))
