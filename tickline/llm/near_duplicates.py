"""Near-duplicate documents by Jaccard similarity of their word shingles.

One hash function turns a document's shingles into a set of 64-bit values; the smallest
``SKETCH`` of them are its bottom-k sketch. Inverted lists of the retained values bring
documents together, the sketches rule out most wrong pairs, and every link is confirmed on
the full sets.

Groups of copies never make all their pairs. Equal sets count as one document. In each
list, first only the document with the fewest values of its own (in a group of edited
copies, the original) is compared with the others; what that links needs no more
comparing. Lists that still span several components are then searched exhaustively, by an
exact prefix filter over full sets that skips pairs already joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.components import connected_components
from tickline.llm.scratch import Scratch, broadcast_if_small
from tickline.llm.words import batches, hash_windows, hash_words

#: Values that a sketch retains.
SKETCH = 128

#: Standard deviations that an estimate from sketches may miss the truth by.
CERTAIN = 5.0

#: 64-bit words of the parity signature.
PARITY = 8


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    return np.unique(hash_windows(words, min(size, len(words))).view(np.int64)) if len(words) else words.view(np.int64)


def _sets(rows: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in rows:
        ids = batch.column(0).to_pylist()
        for start, texts in batches(batch.column(1).to_pylist()):
            words, first = hash_words([t.lower() for t in texts])
            yield ids[start:start + len(texts)], [
                shingle_set(words[first[i]:first[i + 1]], size) for i in range(len(texts))]


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*parts, np.zeros(0, np.int64)]))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _sketches(size: int):
    def run(rows):
        for ids, sets in _sets(rows, size):
            yield _batch(doc_id=pa.array(ids, pa.int64()),
                         n_shingles=pa.array([len(s) for s in sets], pa.int64()),
                         total=pa.array([int(s.sum()) for s in sets], pa.int64()),
                         mixed=pa.array([int(np.bitwise_xor.reduce(s * (s >> 32))) for s in sets], pa.int64()),
                         sketch=_lists([s[:SKETCH] for s in sets]))
    return run


def _full_sets(size: int):
    def run(rows):
        for ids, sets in _sets(rows, size):
            odd = [np.packbits(np.bincount(s & (64 * PARITY - 1), minlength=64 * PARITY) & 1).view(np.int64)
                   for s in sets]
            yield _batch(rep=pa.array(ids, pa.int64()), shingles=_lists(sets), parity=_lists(odd))
    return run


def _shared_by(a: Column, b: Column, similarity: float) -> Column:
    """Values that two sets of these sizes share at least, when they are similar enough."""
    return (a + b) * F.lit(similarity / (1 + similarity)) - 1e-6


def _profiles(values: DataFrame, needed: Column) -> DataFrame:
    """Per document: how many of its values no other has (``own``), and its shared values
    from the rarest on, as far as a similar document must have one of them.

    ``values`` has ``rep``, ``n``, ``size`` (values of this document) and ``value``;
    ``needed`` says how many of its values any similar document has.
    """
    common = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    shared = values.join(common, "value").groupBy("rep", "n", "size").agg(
        F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    prefix = (F.col("size") - F.ceil(needed) + 1 - own).cast("int")
    return (shared.select("rep", "n", "size", own.alias("own"),
                          F.slice("shared", 1, F.greatest(prefix, F.lit(0))).getField("value").alias("prefix"))
            .where(F.size("prefix") > 0))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs that are similar on their full sets; an estimate from the union of both
    sketches first spares the long comparison for most others."""
    a, b = (sets.select(F.col("rep").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    kept_a, kept_b = F.slice("set_a", 1, SKETCH), F.slice("set_b", 1, SKETCH)
    union = F.slice(F.array_sort(F.array_union(kept_a, kept_b)), 1, SKETCH)
    matches = F.size(F.array_intersect(F.array_intersect(union, kept_a), kept_b))
    misses = CERTAIN * math.sqrt(similarity * (1 - similarity))
    likely = matches >= F.size(union) * F.lit(similarity) - F.sqrt(F.size(union)) * F.lit(misses)
    sizes = F.size("set_a"), F.size("set_b")
    similar = F.size(F.array_intersect("set_a", "set_b")) >= _shared_by(*sizes, similarity)
    return pairs.join(a, "a").join(b, "b").where(likely).where(similar).select("a", "b")


def _rest(listed: DataFrame, found: DataFrame, sets: DataFrame, scratch: Scratch, similarity: float) -> DataFrame:
    """Confirmed links between components that some inverted list still holds together."""
    rooted = listed.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "rep", "n", "value", F.coalesce("component_id", "rep").alias("root"))
    split = rooted.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_docs = scratch.write(rooted.join(split, "value").select("rep", "n", "root").distinct(), "open")
    members = open_docs.join(sets, "rep")
    values = members.select("rep", "n", F.col("n").alias("size"), F.explode("shingles").alias("value"))
    profiles = _profiles(values, F.col("n") * F.lit(similarity) - 1e-6)
    entries = scratch.write(profiles.join(members.select("rep", "root", "parity"), "rep")
                            .withColumn("value", F.explode("prefix")), "entries")
    x, y = entries.alias("x"), entries.alias("y")
    c = F.col
    shared = _shared_by(c("x.n"), c("y.n"), similarity)
    odd = sum((F.bit_count(c("x.parity")[i].bitwiseXOR(c("y.parity")[i])) for i in range(PARITY)), F.lit(0))
    may_link = ((c("x.value") == c("y.value")) & (c("x.rep") < c("y.rep")) & (c("x.root") != c("y.root"))
                & (F.least(c("x.n") - c("x.own"), c("y.n") - c("y.own")) >= shared)
                & (odd <= c("x.n") + c("y.n") - 2 * shared)
                # a pair is made once: at the first value that both prefixes have
                & (F.array_intersect("x.prefix", "y.prefix")[0] == c("x.value")))
    pairs = scratch.write(x.join(y, may_link).select(c("x.rep").alias("a"), c("y.rep").alias("b")), "rest")
    return _confirmed(pairs, sets, similarity)


def _renamed(members: DataFrame, unnamed: DataFrame) -> DataFrame:
    """``members`` with null for the numbers in ``unnamed``: a group goes by its smallest given doc_id."""
    marked = members.join(broadcast_if_small(unnamed), F.col("doc_id") == F.col("unnamed"), "left")
    given = F.when(F.col("unnamed").isNull(), F.col("doc_id"))
    least = marked.groupBy("component_id").agg(F.min(given).alias("least"))
    kept = F.coalesce(given == F.col("least"), F.isnull("least") & F.col("kept"))
    return marked.join(least, "component_id").select(given.alias("doc_id"), "n_shingles", F.col("least").alias("component_id"),
                                                     kept.alias("kept"))


def similar_documents(docs: DataFrame, *, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. A-Z count as
    a-z; words are runs without ASCII white space. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links, its own
    included) and ``kept`` (doc_id equals component_id).

    A text of fewer than ``size`` words is one shingle. A null text, or one without words,
    has no shingles and links with nothing. A doc_id names one text: rows that
    repeat it are each returned with its component. Rows with a null doc_id link like others and
    come last in a group; a group of such rows alone has a null component_id, and one text of it
    is kept. An empty table gives an empty table. Links are exact: a pair can be missed only if its sketches stray
    ``CERTAIN`` standard deviations from the sets (below one in a million).
    """
    spark = docs.sparkSession
    with Scratch(spark, "near-duplicates") as scratch:
        # rows without a doc_id go by their text while the job runs
        texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc_id"), "text")
        unnamed = scratch.write(docs.where("doc_id is null").select(F.xxhash64("text").alias("unnamed")).distinct(), "unnamed")
        all_docs = scratch.write(
            texts.mapInArrow(_sketches(size), "doc_id long, n_shingles long, total long, mixed long, sketch array<long>"),
            "sketches")
        same = ["n_shingles", "total", "mixed"]
        classes = all_docs.where("n_shingles > 0").groupBy(*same).agg(
            F.min(F.struct("doc_id", "sketch")).alias("first"))
        reps = classes.select(F.col("first.doc_id").alias("rep"), F.col("n_shingles").alias("n"),
                              F.size("first.sketch").alias("size"), F.explode("first.sketch").alias("value"))

        # A similar document retains about this share of the sketch, less what chance takes.
        chance = SKETCH * similarity - CERTAIN * math.sqrt(SKETCH * similarity * (1 - similarity))
        needed = F.least(F.col("n") * F.lit(similarity) - 1e-6, F.lit(chance))
        profiles = scratch.write(_profiles(reps, needed), "profiles")
        listed = profiles.select("rep", "n", "own", F.explode("prefix").alias("value"))
        centres = listed.groupBy("value").agg(F.min(F.struct("own", "rep", "n")).alias("centre"),
                                              F.count("*").alias("members")).where("members > 1")
        pairs = (listed.join(centres, "value").where("rep <> centre.rep")
                 .where(F.least("n", "centre.n") >= F.greatest("n", "centre.n") * F.lit(similarity) - 1e-6)
                 .select(F.least("rep", "centre.rep").alias("a"), F.greatest("rep", "centre.rep").alias("b"))
                 .distinct())
        pairs = scratch.write(pairs, "pairs")

        met = scratch.write(listed.join(centres.select("value"), "value").select("rep").distinct(), "met")
        sets = scratch.write(
            texts.join(broadcast_if_small(met), F.col("doc_id") == F.col("rep"), "left_semi")
            .mapInArrow(_full_sets(size), "rep long, shingles array<long>, parity array<long>"), "sets")
        links = scratch.write(_confirmed(pairs, sets, similarity), "links")
        found = scratch.write(connected_components(links, scratch, "first"), "found")
        more = scratch.write(_rest(listed, found, sets, scratch, similarity), "more")
        groups = connected_components(links.union(more), scratch, "all")

        members = all_docs.select("doc_id", *same).join(
            classes.select(*same, F.col("first.doc_id").alias("node")), same, "left").join(groups, "node", "left")
        component = F.coalesce("component_id", "node", "doc_id")
        members = members.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
        return scratch.keep(members if unnamed.isEmpty() else _renamed(scratch.write(members, "members"), unnamed))
