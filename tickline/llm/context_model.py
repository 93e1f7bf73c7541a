"""Language-model scores by partial matching of byte contexts (PPM).

Training counts which byte follows each context of up to ``ORDER`` bytes: a trie with a
count at every node. To predict a byte, the model looks at the longest context. A byte not
seen there costs an escape, estimated from the number of distinct bytes seen (method C),
and is then looked for in the next shorter context, where the bytes already ruled out no
longer count. Since bytes seen in a context are also seen in every shorter one, what an
escape leaves over depends only on the context that was left. So all of it is computed
once per context, and texts are scored by table look-ups.

Bytes 0xFF, which UTF-8 never has, stand before a text and end it.

A large trie is split into spans of contexts, ordered by their last byte, then the one before
it, and so on. All that predictions after these contexts need, shorter contexts included, lies
together in that order. Texts are scored by one part after another, and the sums are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.scratch import Scratch
from tickline.llm.words import batches, hash_words

#: Bytes of the longest context.
ORDER = 5

#: Nodes that scoring tasks hold at a time, 12 bytes each and 30 more per context.
MAX_NODES = 12_000_000

#: Most frequent words, which scoring tasks look up themselves.
HEAD_WORDS = 1 << 18

END = 0xFF
_8 = np.uint64(8)


def context_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: the byte with its ORDER predecessors, as one
    number; and where each text's keys begin."""
    pad = bytes([END]) * ORDER
    data = np.frombuffer(pad + pad.join(texts) + pad, dtype=np.uint8)
    lengths = np.array([len(t) for t in texts])
    keys = np.zeros(len(data) - ORDER, dtype=np.uint64)
    for i in range(ORDER + 1):
        keys = (keys << _8) | data[i:i + len(keys)]
    wanted = np.ones(len(keys), dtype=bool)
    ends = np.cumsum(lengths + ORDER) - ORDER
    for i in range(1, ORDER):
        wanted[(ends + i)[ends + i < len(keys)]] = False
    return keys[wanted], np.cumsum(lengths + 1) - lengths - 1


def places(keys: np.ndarray) -> np.ndarray:
    """Where the contexts of full-length keys stand: their bytes, last one first, as a number."""
    found = np.zeros(len(keys), dtype=np.uint64)
    for i in range(1, ORDER + 1):
        found = (found << _8) | ((keys >> np.uint64(8 * i)) & np.uint64(0xFF))
    return found


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(p) for p in zip(*parts))
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, weights=counts, minlength=len(found)).astype(np.int64)


def _counted(kind: str):
    """Distinct byte runs (``bytes``) or hashed words (``words``) of a task, with counts."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys, counts):
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

        held, size = [], 0
        for batch in rows:
            for _, texts in batches(batch.column(0).to_pylist()):
                texts = [t.lower() for t in texts]
                keys = context_keys(texts)[0] if kind == "bytes" else hash_words(texts)[0]
                held.append(np.unique(keys, return_counts=True))
                size += len(held[-1][0])
                if size > 4_000_000:
                    held = [_merge(held)]
                    size = len(held[0][0])
                    if size > 2_000_000:
                        yield out(*held[0])
                        held, size = [], 0
        if held:
            yield out(*_merge(held))
    return run


class ContextModel:
    """Tables of one trained model. Each level holds the bytes seen after contexts of that
    length, and the contexts with what they leave over for the next level."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels[k]``: sorted keys of context length k with the byte, and their counts."""
        self.levels = []
        shorter = None
        for k, (keys, counts) in enumerate(levels):
            contexts, first = np.unique(keys >> _8, return_index=True)
            total = np.add.reduceat(counts, first) if len(first) else counts
            distinct = np.diff(np.append(first, len(keys)))
            level = {"keys": keys, "counts": counts.astype(np.float32), "contexts": contexts,
                     "log": np.log10(counts / np.repeat(total + distinct, distinct)).astype(np.float32), "escape": (distinct / (total + distinct)).astype(np.float32)}
            if k:
                mask = np.uint64((1 << 8 * k) - 1)
                below = shorter["counts"][np.searchsorted(shorter["keys"], keys & mask)].astype(np.float64)
                at = np.searchsorted(shorter["contexts"], contexts & (mask >> _8))
                fewer = shorter["distinct"][at] - distinct
                rest = shorter["total"][at] - np.add.reduceat(below, first) + fewer if len(first) else below
                level |= {"rest": rest.astype(np.float32), "fewer": fewer.astype(np.float32)}
            shorter = {"keys": keys, "counts": counts, "contexts": contexts, "total": total, "distinct": distinct}
            self.levels.append(level)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability of each key's last byte after its first ones."""
        result = np.zeros(len(keys))
        todo = np.arange(len(keys))
        # what a byte must be looked for among, and what escaping then costs; 0: no longer context
        among, leave = np.zeros(len(keys), np.float32), np.zeros(len(keys), np.float32)
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            if not len(level["keys"]) or not len(todo):
                continue
            own = keys[todo] & np.uint64((1 << 8 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(level["keys"], own), len(level["keys"]) - 1)
            hit = level["keys"][at] == own
            after_escape = among > 0
            found, at = todo[hit], at[hit]
            result[found] += np.where(after_escape[hit], np.log10(level["counts"][at] / np.maximum(among[hit], 1)),
                                      level["log"][at])
            miss = ~hit
            todo, own, after_escape, among, leave = todo[miss], own[miss] >> _8, after_escape[miss], among[miss], leave[miss]
            context = np.minimum(np.searchsorted(level["contexts"], own), len(level["contexts"]) - 1)
            known = level["contexts"][context] == own
            escape = np.where(after_escape, leave / np.maximum(among, 1), np.where(leave < 0, 1, level["escape"][context]))
            result[todo] += np.log10(np.where(known & (escape > 0), escape, 1))
            if k:
                rest, fewer = level["rest"][context], level["fewer"][context]
                # nothing left in the shorter context: it is passed without an escape
                among = np.where(known, rest, 0)
                leave = np.where(known, np.where(rest > 0, fewer, -1), 0)
        unseen = 256 - (len(self.levels[0]["keys"]) if self.levels else 0)
        result[todo] -= np.log10(max(unseen, 1))
        return result


def _nodes(grams: DataFrame) -> DataFrame:
    """Counts for every context length, from those for the longest."""
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("level"), F.col("key").bitwiseAND(
        F.lit((1 << 8 * (k + 1)) - 1)).alias("key")) for k in range(ORDER + 1))))
    return grams.select(each.alias("node"), "n").groupBy("node.level", "node.key").agg(F.sum("n").alias("n"))


def _placed(nodes: DataFrame) -> DataFrame:
    """Nodes with the places of the longest contexts that end with theirs: from ``place`` up to ``after``."""
    place = sum((F.shiftleft(F.shiftright("key", 8 * i).bitwiseAND(F.lit(0xFF)), 8 * (ORDER - i)) for i in range(1, ORDER + 1)),
                F.lit(0).cast("long"))
    return nodes.withColumn("place", place).withColumn("after", F.expr(f"place + shiftleft(1L, 8 * ({ORDER} - level))"))


def _spans(nodes: DataFrame) -> list[tuple[int, int]]:
    """Spans of places that cover all contexts, with about MAX_NODES nodes each at most."""
    parts = -(-nodes.count() // MAX_NODES)
    cuts = nodes.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] if parts > 1 else []
    edges = sorted({0, *cuts, 1 << 8 * ORDER})
    return list(zip(edges, edges[1:]))


def _part(nodes: DataFrame, span: tuple[int, int]) -> ContextModel:
    """The model for contexts in a span."""
    table = nodes.where((F.col("place") < span[1]) & (F.col("after") > span[0])).select("level", "key", "n").toArrow()
    level, keys, counts = (table.column(c).to_numpy() for c in ("level", "key", "n"))
    found = []
    for k in range(ORDER + 1):
        own = keys[level == k].view(np.uint64)
        order = np.argsort(own)
        found.append((own[order], counts[level == k][order]))
    return ContextModel(found)


def _sums(model: ContextModel, span: tuple[int, int], texts: list[bytes]) -> np.ndarray:
    """Per text: log10 of the probabilities of its bytes whose contexts lie in the span."""
    keys, begin = context_keys(texts)
    if span == (0, 1 << 8 * ORDER):
        return np.add.reduceat(model.log10(keys), begin)
    at = places(keys)
    own = np.flatnonzero((at >= span[0]) & (at < span[1]))
    logs = np.zeros(len(keys))
    logs[own] = model.log10(keys[own])
    return np.add.reduceat(logs, begin)


def _scored_further(model, span):
    """Per text: what one more part of the model adds to its score."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for start, texts in batches(batch.column(1).to_pylist(), 1 << 20):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)),
                    pa.array(_sums(model.value, span, [t.lower() for t in texts]))], ["row", "more"])
    return run


def _scored(model, span, head):
    """Per text: score by the first part of the model, number of words, and from the frequent words the sum of
    log10(count + 0.5); other words are handed on as hashes."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, (known, logs) = model.value, head.value
        for batch in rows:
            about = [batch.column(i) for i in range(3)]
            for start, texts in batches(batch.column(3).to_pylist(), 1 << 20):
                texts = [t.lower() for t in texts]
                words, first = hash_words(texts)
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                hit = known[at] == words if len(known) else np.zeros(len(words), dtype=bool)
                sums = np.concatenate(([0.0], np.cumsum(np.where(hit, logs[at] if len(known) else 0.0, 0.0))))
                rare = np.concatenate(([0], np.cumsum(~hit)))
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(start, len(texts)) for c in about),
                    pa.array(_sums(tables, span, texts)),
                    pa.array(np.diff(first).astype(np.int64)),
                    pa.array((rare[first[1:]] - rare[first[:-1]]).astype(np.int64)),
                    pa.array(sums[first[1:]] - sums[first[:-1]]),
                    pa.ListArray.from_arrays(pa.array(rare[first].astype(np.int32)), pa.array(words[~hit].view(np.int64)))],
                    ["row", "doc_id", "held_out", "score", "words", "n_rare", "head", "rare"])
    return run


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score whole texts under a byte-context model and a word-frequency baseline.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Both models learn
    from all rows where ``held_out`` is false, with A-Z as a-z. Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those met in
    training), ``train_tokens`` (N), ``base_score`` and ``score``. The baseline gives a token
    met c times log10((c + 0.5) / (N + 0.5 * (V + 1))), V being the distinct training tokens;
    ``score`` is the context model's log10 probability of the text, its end included.

    A null text is taken as empty. Repeated rows each count and are each scored. Without
    training rows all bytes are equally likely. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    with Scratch(spark, "context-model") as scratch:
        texts = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
        train = texts.where(~F.col("held_out")).select("text")
        grams = train.mapInArrow(_counted("bytes"), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        nodes = _placed(scratch.write(_nodes(scratch.write(grams, "grams")), "nodes"))
        span, *further = _spans(nodes)

        words = scratch.write(train.mapInArrow(_counted("words"), "key long, n long")
                              .groupBy("key").agg(F.sum("n").alias("n")), "words")
        rows = train.count()
        total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        total, distinct = total + rows, distinct + (rows > 0)
        often = words.orderBy(F.desc("n"), "key").limit(HEAD_WORDS).toArrow()
        keys, counts = often.column("key").to_numpy().view(np.uint64), often.column("n").to_numpy()
        order = np.argsort(keys)
        head = spark.sparkContext.broadcast((keys[order], np.log10(counts[order] + 0.5)))

        texts = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
        if further:
            # each part must meet the same row numbers
            texts = scratch.write(texts, "texts")
        model = spark.sparkContext.broadcast(_part(nodes, span))
        scored = scratch.write(texts.mapInArrow(
            _scored(model, span, head),
            "row long, doc_id long, held_out boolean, score double, words long, n_rare long, head double, rare array<long>"), "scored")
        model.destroy()
        head.destroy()
        sums = []
        for number, span in enumerate(further):
            model = spark.sparkContext.broadcast(_part(nodes, span))
            sums.append(scratch.write(texts.select("row", "text").mapInArrow(
                _scored_further(model, span), "row long, more double"), f"score-{number}"))
            model.destroy()
        score = F.col("score")
        if sums:
            scored = scored.join(reduce(DataFrame.union, sums).groupBy("row").agg(F.sum("more").alias("more")), "row")
            score = score + F.col("more")
        rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key")
                .groupBy("row").agg(F.count("*").alias("met"), F.sum(F.log10(F.col("n") + 0.5)).alias("tail")))
        unseen = F.col("n_rare") - F.coalesce("met", F.lit(0))
        n_tokens = F.col("words") + 1
        logs = (F.col("head") + F.coalesce("tail", F.lit(0.0)) + unseen * F.log10(F.lit(0.5)) + F.log10(F.lit(rows + 0.5)))
        base = logs - n_tokens * F.log10(F.lit(total + 0.5 * (distinct + 1)))
        return scratch.keep(scored.drop("rare").join(rare, "row", "left").select(
            "doc_id", "held_out", n_tokens.alias("n_tokens"),
            (n_tokens - unseen - F.lit(int(rows == 0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
            base.alias("base_score"), score.alias("score")))
