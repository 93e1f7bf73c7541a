"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Each text becomes a few counts. Documents within the fixed limits are compared with others
of their language and source: a vector of transformed shares is an outlier when its
Mahalanobis distance from the group's minimum-covariance-determinant estimate is too large.
The estimate rests on the half of the group that fits best, so junk can't hide itself by
being frequent, as long as it is the smaller part.

A group's mean and covariance are sums over its rows. Spark adds them up before each
shuffle, so a source may hold any share of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.scratch import Scratch, broadcast_if_small
from tickline.llm.words import batches, hash_windows, hash_words

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
CAPITALS = bytes(range(0x41, 0x5B))
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Words in a row whose repetition counts.
WINDOW = 8

#: Counts of a text, in the order of the output columns.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct"]

#: What the outlier vector holds, and the least spread each part is given: smaller
#: differences than this are never unusual, even where a group's documents all agree.
FEATURES = {
    "word_length": ("ln((word_chars + 100) / (n_words + 20))", 0.1),
    "capitals": ("sqrt(n_capitals / (word_chars + 100))", 0.06),
    "marks": ("sqrt(n_marks / (word_chars + 100))", 0.06),
    "symbols": ("sqrt(n_symbols / (word_chars + 100))", 0.06),
    "variety": ("ln((n_distinct + 20) / pow(n_words + 20, 0.8))", 0.15),
}

#: Share of a group that the estimate rests on, and steps that concentrate it.
CORE, STEPS = 0.5, 3

#: Least number of documents that a group is estimated from.
LEAST_ROWS = 200

#: Mahalanobis distance beyond which a document is an outlier.
CUTOFF = 4.0


def _without(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def count_text(texts: list[bytes]) -> dict[str, np.ndarray]:
    """COUNTS of each text."""
    words, first = hash_words(texts)
    n = np.diff(first)
    place = np.repeat(np.arange(len(texts), dtype=np.uint64), n)

    # a window counts if an equal one of the same text exists; its words are then marked
    runs = hash_windows(words, WINDOW) ^ (place[:max(0, len(words) - WINDOW + 1)] * np.uint64(0x9E3779B97F4A7C15))
    whole = np.flatnonzero(place[:len(runs)] == place[WINDOW - 1:])
    order = whole[np.argsort(runs[whole])]
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(order) else order
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edges[:-1]) > 0)))

    own = np.unique(words ^ (place * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    lines = [[line for line in text.split(b"\n") if line.strip(SPACES)] for text in texts]
    return dict(zip(COUNTS, (
        n,
        np.array([len(t) - _without(t, SPACES + CONTINUATION) for t in texts]),
        np.array([_without(t, SYMBOLS) for t in texts]),
        np.array([len(x) - len(set(x)) for x in lines]),
        covered[first[1:]] - covered[first[:-1]],
        np.array([_without(t, CAPITALS) for t in texts]),
        np.array([_without(t, MARKS) for t in texts]),
        np.bincount(place[own].astype(np.int64), minlength=len(texts)))))


def _count_rows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        keys = [batch.column(i) for i in range(3)]
        for start, texts in batches(batch.column(3).to_pylist()):
            counts = count_text(texts)
            yield pa.RecordBatch.from_arrays(
                [*(k.slice(start, len(texts)) for k in keys), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                ["doc_id", "lang", "source", *COUNTS])


def _names() -> list[str]:
    return list(FEATURES)


def _moments() -> Column:
    """Number of rows, sums of the features, and sums of their products, in one array."""
    names = _names()
    return F.array(F.count("*").cast("double"), *(F.sum(x) for x in names),
                   *(F.sum(F.col(x) * F.col(y)) for x in names for y in names))


def _core_moments(near: DataFrame) -> DataFrame:
    """Moments of each group's rows closer than ``cut`` (``inner``) and of those at it (``edge``)."""
    parts = near.where("distance <= cut").groupBy("group", "size", (F.col("distance") == F.col("cut")).alias("at_cut")).agg(
        _moments().alias("moments"))
    return parts.groupBy("group", "size").agg(
        F.first(F.when(~F.col("at_cut"), F.col("moments")), True).alias("inner"),
        F.first(F.when(F.col("at_cut"), F.col("moments")), True).alias("edge"))


def _solve(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean and inverse covariance of each group's core.

    Equal documents are equally far away. Those at the cut count by the fraction that fills
    the core, so that many copies can't enlarge it.
    """
    least = np.diag([spread ** 2 for _, spread in FEATURES.values()])
    for group in groups:
        means, inverses = [], []
        for size, inner, edge in zip(group["size"], group["inner"], group["edge"]):
            edge = np.array(edge)
            inner = np.zeros(len(edge)) if inner is None else np.array(inner)
            moments = inner + edge * np.clip((CORE * size - inner[0]) / edge[0], 0, 1)
            mean = moments[1:len(least) + 1] / moments[0]
            spread = moments[len(least) + 1:].reshape(len(least), -1) / moments[0] - np.outer(mean, mean)
            means.append(mean)
            inverses.append(np.linalg.inv(spread + least).ravel())
        yield pd.DataFrame({"group": group["group"], "mean": means, "inverse": inverses})


def _distance() -> Column:
    names = _names()
    off = [F.col(x) - F.col("mean")[i] for i, x in enumerate(names)]
    return sum((off[i] * off[j] * F.col("inverse")[i * len(names) + j]
                for i in range(len(names)) for j in range(len(names))), F.lit(0.0))


def _pooled(sizes: DataFrame) -> DataFrame:
    """The group that each language and source is judged by (``group``): itself, or with too few
    documents its language, or everything; and all groups that its documents help to estimate
    (``groups``). A group is one text; null and empty names stay apart."""
    part = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("null"))
    by_lang = sizes.groupBy(F.col("lang").alias("of")).agg(F.sum("count").alias("in_lang"), F.min("count").alias("least"))
    rare_langs = not by_lang.where(F.col("in_lang") < LEAST_ROWS).isEmpty()
    own, in_lang = F.concat_ws("\n", part("lang"), part("source")), part("lang")
    large, large_lang = F.col("count") >= LEAST_ROWS, F.col("in_lang") >= LEAST_ROWS
    return sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("of"))).select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"),
        F.when(large, own).when(large_lang, in_lang).otherwise("all").alias("group"),
        F.array_compact(F.array(
            F.when(large, own), F.when(large_lang & (F.col("least") < LEAST_ROWS), in_lang),
            F.lit("all" if rare_langs else None).cast("string"))).alias("groups"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, and whether the quality rules keep it.

    ``docs`` has ``doc_id`` (long), ``lang``, ``source`` and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``; ``n_words``; ``word_chars`` (code
    points in words); ``n_symbols`` (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines
    with a word that equal an earlier one); ``n_repeat_words`` (words in 8-word runs that
    the text holds twice or more); ``n_capitals``, ``n_marks``, ``n_distinct`` (ASCII capitals
    and punctuation, distinct words); ``base_failed`` (fewer than 20 words, or over 30 %
    repeated); ``distance``, from the documents of the same language and source (null if
    base_failed); and ``kept``.

    A null text has no words and fails. A null language or source is a group of its own.
    Groups with fewer than ``LEAST_ROWS`` documents are compared with all documents of their
    language, small languages with the whole table. Repeated rows each count. An empty table gives an empty table.
    """
    with Scratch(docs.sparkSession, "quality") as scratch:
        types = ", ".join(f"{c} long" for c in COUNTS)
        counted = docs.selectExpr("cast(doc_id as long) doc_id", "lang", "source", "text").mapInArrow(
            _count_rows, f"doc_id long, lang string, source string, {types}")
        failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
        counted = scratch.write(counted.withColumn("base_failed", failed), "counted")
        vectors = counted.withColumns({name: F.expr(formula) for name, (formula, _) in FEATURES.items()})
        usable = vectors.where("not base_failed")
        groups = scratch.write(_pooled(scratch.write(usable.groupBy("lang", "source").count(), "sizes")), "groups")
        grouped = lambda df: df.join(
            broadcast_if_small(groups), F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")),
            "left").drop("g_lang", "g_source")
        points = scratch.write(grouped(usable).select("groups", *_names()), "points").select(
            F.explode("groups").alias("group"), *_names())

        # Start from medians and the spread around them, then keep re-estimating from the
        # documents closest to the last estimate.
        middle = points.groupBy("group").agg(F.array(*(F.percentile_approx(x, 0.5) for x in _names())).alias("mean"))
        narrow = [0.0] * len(FEATURES) ** 2
        for i, (_, spread) in enumerate(FEATURES.values()):
            narrow[i * len(FEATURES) + i] = spread ** -2
        fit = scratch.write(middle.withColumn("inverse", F.array(*map(F.lit, narrow))), "fit-0")
        for step in range(1, STEPS + 1):
            near = points.join(broadcast_if_small(fit), "group").withColumn("distance", _distance())
            cut = scratch.write(near.groupBy("group").agg(
                F.percentile_approx("distance", CORE).alias("cut"), F.count("*").alias("size")), f"cut-{step}")
            fit = scratch.write(_core_moments(near.join(broadcast_if_small(cut), "group")).mapInPandas(
                _solve, "group string, mean array<double>, inverse array<double>"), f"fit-{step}")
        near = points.join(broadcast_if_small(fit), "group").withColumn("distance", _distance())
        # the core is tighter than its group; the median distance shows by how much
        scale = near.groupBy("group").agg((F.percentile_approx("distance", 0.5) / _median(len(FEATURES))).alias("scale"))
        fit = scratch.write(fit.join(scale, "group"), "fit")
        judged = grouped(vectors).join(broadcast_if_small(fit), "group", "left")
        distance = F.when(~F.col("base_failed"), F.sqrt(_distance() / F.greatest("scale", F.lit(1.0))))
        return scratch.keep(judged.withColumn("distance", distance).select(
            "doc_id", *COUNTS, "base_failed", "distance",
            (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept")))


def _median(parts: int) -> float:
    """Median of the chi-squared distribution (Wilson and Hilferty's approximation)."""
    return parts * (1 - 2 / (9 * parts)) ** 3
