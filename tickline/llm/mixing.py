"""Mix the sources of a corpus to target weights, with DataFrame functions only.

Every document has a key, a hash of its id. A source fills its budget with the documents
whose keys lie below a threshold, so the same documents are taken again on a rerun, and a
larger budget takes a superset. Thresholds come from sums of words per source and hash
bucket: the bucket in which the budget runs out is split again, and only it, until it holds
one document. Nothing is sorted but those sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.scratch import Scratch, broadcast_if_small

#: Bits of the 63-bit key that one histogram tells apart.
KEY_BITS, LEVEL_BITS = 63, 9


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_key(doc_id: Column) -> Column:
    return F.xxhash64(doc_id, F.lit("mix")).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source should give: ``share`` times all words, split by weight.

    ``sizes`` has one row per source, with ``source`` and ``source_size``. Sources take the
    weights in turn, in code point order with null last. None gives more than ``most``
    times its size; what it can't give goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limited = sizes.withColumns({
        "weight": F.array(*map(F.lit, map(float, weights)))[(F.row_number().over(by_name) - 1) % len(weights)],
        "limit": F.col("source_size") * F.lit(float(most))})
    # Fill sources up in the order in which they reach their limits. The first that the
    # remaining words don't fill sets the words per weight for itself and all after it.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())
    levels = limited.withColumn("level", (wanted - before) / after)
    partly = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    level = F.first(partly, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.coalesce(
        F.least("limit", level * F.col("weight")), "limit").alias("target"))


def source_thresholds(measured: DataFrame, scratch: Scratch, *, weights: Sequence[float] = (5, 2, 1),
                      share: float = 1.5, most: float = 2) -> DataFrame:
    """One row per source: its size and target, how often the mix takes all its documents
    (``rounds``), and the key below which it takes a document once more (``threshold``).

    ``measured`` is a stored table with ``source``, ``size`` (words) and ``key``.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumn(
        "rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = scratch.write(targets, "targets")
    edge = targets.select("source", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"),
                          F.lit(0).cast("long").alias("bucket"))
    for step, bits in enumerate(range(KEY_BITS, 0, -LEVEL_BITS)):
        inside = measured.where("size > 0").join(
            broadcast_if_small(edge.select(F.col("source").alias("of"), "budget", F.col("bucket").alias("at"))),
            F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("key", bits) == F.col("at")))
        sums = inside.groupBy("source", "budget", F.shiftright("key", bits - LEVEL_BITS).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        reached = sums.withColumn("sum", running).withColumn("full", F.col("sum") >= F.col("budget"))
        # the first bucket that fills the budget; the last one if rounding leaves a crumb
        first = Window.partitionBy("source").orderBy(
            F.col("full").desc(), F.when(F.col("full"), F.col("bucket")).otherwise(-F.col("bucket")))
        edge = scratch.write(
            reached.withColumn("rank", F.row_number().over(first)).where("rank = 1").select(
                "source", (F.col("budget") - F.col("sum") + F.col("size")).alias("budget"), "bucket", "size", "low", "high"),
            f"edge-{step}")
        if edge.where("low < high").isEmpty():
            break
    nearest = F.when(2 * F.col("budget") >= F.col("size"), F.col("low") + 1).otherwise(F.col("low"))
    cuts = edge.select(F.col("source").alias("of"), nearest.alias("threshold"))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "threshold", F.coalesce("threshold", F.lit(0)))


def with_repeats(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``, how often the mix takes the document."""
    shares = broadcast_if_small(thresholds.withColumnRenamed("source", "of"))
    again = (F.col("key") < F.col("threshold")).cast("int")
    return measured.join(shares, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "repeats", (F.col("rounds") + again).cast("int")).drop("of", "rounds", "threshold")


def mix_sources(docs: DataFrame, **plan) -> DataFrame:
    """The mix as one row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``source``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. ``plan``
    takes ``weights``, ``share`` and ``most`` of ``source_thresholds``. A source's taken
    words miss its target by half of one document at most. A null source is a source of its
    own. A null or empty text has size 0 and is never taken. Rows that repeat a doc_id are
    taken together. An empty table gives an empty table.
    """
    with Scratch(docs.sparkSession, "mixing") as scratch:
        measured = scratch.write(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                             mixing_key(F.col("doc_id")).alias("key")), "measured")
        mixed = with_repeats(measured, scratch.write(source_thresholds(measured, scratch, **plan), "thresholds"))
        return scratch.keep(mixed.select("doc_id", "size", "source_size", "target",
                                         (F.col("size") * F.col("repeats")).alias("taken"), "source"))


def mixed_documents(docs: DataFrame, **plan) -> DataFrame:
    """The documents that ``mix_sources`` takes, each as often as it takes them.

    Same columns as ``docs``. Only words and keys are gathered for the thresholds; texts
    are filtered where they lie.
    """
    own = docs.columns
    with Scratch(docs.sparkSession, "mixing") as scratch:
        facts = {"size": word_count(F.col("text")), "key": mixing_key(F.col("doc_id"))}
        measured = scratch.write(docs.select("source", *(c.alias(n) for n, c in facts.items())), "measured")
        # only the thresholds are stored; texts are filtered as the result is read
        thresholds = scratch.keep(source_thresholds(measured, scratch, **plan))
        packed = docs.select("source", F.struct(*own).alias("doc"), *(c.alias(n) for n, c in facts.items()))
        taken = with_repeats(packed, thresholds).where("size > 0 and repeats > 0")
        return taken.withColumn("time", F.explode(F.sequence(F.lit(1), "repeats"))).select("doc.*")
