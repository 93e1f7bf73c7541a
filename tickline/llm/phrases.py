"""Phrases whose words occur together more often than apart, per language.

Frequent words are numbered by falling frequency, so pairs of common words have small numbers
and lie close together in the square of all pairs. That square is cut into tiles. In each block
of text, a tile with many pairs is counted by direct address, one cell per pair; the pairs of
sparse tiles are sorted and counted as coordinates. Frequent pairs are then numbered by their own
frequency, and the same counter finds three words (a pair and a word) and four (two pairs).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.scratch import Scratch
from tickline.llm.words import batches

#: The most words and pairs that tasks number. Phrases with others are counted as text.
MAX_WORDS = 1 << 19
MAX_PAIRS = 1 << 21
#: The longest numbered word, in bytes.
MAX_BYTES = 256

#: Numbers up to this many bits fit the right half of a code.
HALF = 22
#: A tile has this many words (as bits) on each side, and is dense from so many pairs in a block.
TILE = 10
DENSE = 1 << 14
#: Words counted at once.
BLOCK = 1 << 19
#: Rows given to Spark at once.
ROWS = 1 << 15
#: Different texts held by a counter before it is emptied.
HELD = 200_000

BREAK, UNKNOWN = -2, -1
#: Lower-cases A-Z and turns every character that ends a piece into a full stop.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop wherever a piece ends."""
    return text.translate(FOLD).replace(b".", b" . ").split()


@dataclass
class Numbers:
    """Ranks of the most frequent words and pairs, and whether they are all frequent ones."""

    langs: list[str]
    #: The language of each word, as an index of ``langs``, and the words, divided by spaces.
    lang: np.ndarray
    words: bytes
    all_words: bool
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    all_pairs: bool = True

    def by_lang(self) -> dict[str, dict[bytes, int]]:
        ranks: list[dict[bytes, int]] = [{b".": BREAK} for _ in self.langs]
        for rank, (lang, word) in enumerate(zip(self.lang.tolist(), self.words.split())):
            ranks[lang][word] = rank
        return dict(zip(self.langs, ranks))

    def pair_ranks(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from the ranks of consecutive words to those of the pairs they begin."""
        order = np.argsort(self.pairs)
        codes = np.append(self.pairs[order], np.iinfo(np.int64).max)
        ranks = np.append(order, UNKNOWN)

        def find(ids: np.ndarray) -> np.ndarray:
            left, right = ids[:-1], ids[1:]
            code = left << HALF | right
            at = np.searchsorted(codes, code)
            return np.where((left >= 0) & (right >= 0) & (codes[at] == code), ranks[at], UNKNOWN)
        return find

    def speller(self) -> Callable[[int, int], tuple[str, bytes]]:
        """A function from a counted code to its language and words."""
        words, low = self.words.split(), (1 << HALF) - 1

        def spell(size: int, code: int) -> tuple[str, bytes]:
            parts = [code >> HALF, code & low]
            if size > 2:
                first, second = int(self.pairs[parts[0]]), int(self.pairs[parts[1]]) if size == 4 else None
                parts = [first >> HALF, first & low, *([second >> HALF, second & low] if size == 4 else parts[1:])]
            return self.langs[self.lang[parts[0]]], b" ".join(words[p] for p in parts)
        return spell


def count_tiles(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each pair of ranks occurs, as codes and counts."""
    width = int(right.max(initial=0) >> TILE) + 1
    tile = (left >> TILE) * width + (right >> TILE)
    sizes, side = np.bincount(tile), (1 << TILE) - 1
    found, counts = [], []
    for i in np.flatnonzero(sizes >= DENSE):
        inside = tile == i
        cells = np.bincount((left[inside] & side) << TILE | (right[inside] & side), minlength=1 << 2 * TILE)
        used = np.flatnonzero(cells)
        row, column = divmod(int(i), width)
        found.append(((row << TILE) + (used >> TILE)) << HALF | ((column << TILE) + (used & side)))
        counts.append(cells[used])
    sparse = sizes[tile] < DENSE
    codes, times = np.unique(left[sparse] << HALF | right[sparse], return_counts=True)
    return np.concatenate([*found, codes]), np.concatenate([*counts, times])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so that Spark holds few rows of it at a time."""
    for start in range(0, batch.num_rows, ROWS):
        yield batch.slice(start, ROWS)


def _word_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter] = {}

    def emptied() -> Iterator[pa.RecordBatch]:
        for lang, counter in held.items():
            counter.pop(b".", None)
            yield from _slices(pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counter), pa.string()), pa.array(list(counter), pa.binary()),
                 pa.array(list(counter.values()), pa.int64())], ["lang", "phrase", "a"]))
        held.clear()

    for batch in rows:
        langs = batch.column(0).to_pylist()
        for start, texts in batches(batch.column(1).to_pylist()):
            for lang, text in zip(langs[start:], texts):
                held.setdefault(lang, Counter()).update(tokens(text))
            if sum(map(len, held.values())) > HELD:
                yield from emptied()
    yield from emptied()


def _blocks(rows: Iterator[pa.RecordBatch], ranks: dict[str, dict[bytes, int]]) -> Iterator[np.ndarray]:
    """The ranks of all words in blocks; texts and pieces are set apart by breaks."""
    held: list[int] = []
    for batch in rows:
        langs = batch.column(0).to_pylist()
        for start, texts in batches(batch.column(1).to_pylist()):
            for lang, text in zip(langs[start:], texts):
                known = ranks.get(lang, {b".": BREAK})
                held += [known.get(word, UNKNOWN) for word in tokens(text)]
                held.append(BREAK)
                if len(held) >= BLOCK:
                    yield np.array(held, dtype=np.int64)
                    held = []
    if held:
        yield np.array(held, dtype=np.int64)


def _code_counts(numbers, longer: bool):
    """Counts of the codes of two words, or of three and four words."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        pairs_of = known.pair_ranks()
        for ids in _blocks(rows, known.by_lang()):
            if longer:
                first = pairs_of(ids)
                trios = (first[:-1] >= 0) & (first[1:] >= 0)
                fours = trios[:-1] & trios[1:]
                found = [(3, first[:-1][trios], ids[2:][trios]), (4, first[:-2][fours], first[2:][fours])]
            else:
                both = (ids[:-1] >= 0) & (ids[1:] >= 0)
                found = [(2, ids[:-1][both], ids[1:][both])]
            for size, left, right in found:
                codes, counts = count_tiles(left, right)
                yield from _slices(pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), size, dtype=np.int32)), pa.array(codes), pa.array(counts.astype(np.int64))],
                    ["size", "code", "a"]))
    return run


def _text_counts(numbers, longer: bool):
    """Counts, as text, of the phrases that have no code since a word or pair in them has no number."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        ranks, pairs_of = known.by_lang(), known.pair_ranks()
        held: Counter = Counter()

        def emptied() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array([size for size, _, _ in held], pa.int32()), pa.array([lang for _, lang, _ in held], pa.string()),
                 pa.array([phrase for _, _, phrase in held], pa.binary()), pa.array(list(held.values()), pa.int64())],
                ["size", "lang", "phrase", "a"])
            held.clear()
            return batch

        for batch in rows:
            langs = batch.column(0).to_pylist()
            for start, texts in batches(batch.column(1).to_pylist()):
                for lang, text in zip(langs[start:], texts):
                    words = tokens(text)
                    ids = np.array([ranks.get(lang, {b".": BREAK}).get(w, UNKNOWN) for w in words] + [BREAK], dtype=np.int64)
                    coded = pairs_of(ids) >= 0 if longer else (ids[:-1] >= 0) & (ids[1:] >= 0)
                    whole = (ids[:-1] != BREAK) & (ids[1:] != BREAK)
                    for size in (3, 4) if longer else (2,):
                        n = len(whole) - size + 2
                        if n <= 0:
                            continue
                        runs = np.lib.stride_tricks.sliding_window_view
                        for i in np.flatnonzero(runs(whole, size - 1).all(axis=1) & ~runs(coded, size - 1).all(axis=1)):
                            held[size, lang, b" ".join(words[i:i + size])] += 1
                        if len(held) > HELD:
                            yield emptied()
        yield emptied()
    return run


def _spelled(numbers):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = numbers.value.speller()
        for batch in rows:
            found = [spell(size, code) for size, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([phrase for _, phrase in found], pa.binary()), batch.column(2)], ["size", "lang", "phrase", "a"])
    return run


def frequent_phrases(scratch: Scratch, texts: DataFrame, least: int, max_words: int = MAX_WORDS,
                     max_pairs: int = MAX_PAIRS) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words with at least ``least`` occurrences, and the words per language.

    ``texts`` has ``lang`` and ``text``. The first table has ``size``, ``lang``, ``phrase`` (text)
    and ``a``, the second ``lang`` and ``n``.
    """
    spark = texts.sparkSession
    all_words = scratch.write(texts.mapInArrow(_word_counts, "lang string, phrase binary, a long").groupBy("lang", "phrase").agg(
        F.sum("a").alias("a")), "words")
    sizes = all_words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = all_words.where(F.col("a") >= least)
    by_rank = [F.desc("a"), "lang", "phrase"]
    ranked = words.where(F.octet_length("phrase") <= MAX_BYTES).orderBy(*by_rank).limit(max_words).toArrow()
    lang = ranked["lang"].combine_chunks().dictionary_encode()
    numbers = Numbers(lang.dictionary.to_pylist(), lang.indices.to_numpy(), b" ".join(ranked["phrase"].to_pylist()),
                      ranked.num_rows == words.count())
    found = [words.select(F.lit(1).alias("size"), "lang", "phrase", "a")]
    for longer in (False, True):
        shared = spark.sparkContext.broadcast(numbers)
        counted = texts.mapInArrow(_code_counts(shared, longer), "size int, code long, a long").groupBy("size", "code").agg(
            F.sum("a").alias("a")).where(F.col("a") >= least)
        coded = scratch.write(counted, f"codes-{longer}")
        parts = coded.mapInArrow(_spelled(shared), "size int, lang string, phrase binary, a long")
        if not (numbers.all_words and numbers.all_pairs):
            parts = parts.union(texts.mapInArrow(_text_counts(shared, longer), parts.schema).groupBy("size", "lang", "phrase").agg(
                F.sum("a").alias("a")).where(F.col("a") >= least))
        found.append(scratch.write(parts, f"phrases-{longer}"))
        if not longer:
            pairs = coded.orderBy(F.desc("a"), "code").limit(max_pairs).select("code").toArrow()["code"].to_numpy()
            numbers = replace(numbers, pairs=pairs.astype(np.int64), all_pairs=len(pairs) == coded.count())
    return found[0].union(found[1]).union(found[2]).withColumn("phrase", F.col("phrase").cast("string")), sizes


def collocations(docs: DataFrame, *, least: int = 30, top: int = 2000, max_words: int = MAX_WORDS,
                 max_pairs: int = MAX_PAIRS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how firmly their words belong together.

    ``docs`` has ``lang`` and ``text``; other columns are ignored. A null language is ``und``, a
    null text is empty. A-Z are lower-cased. Phrases lie within pieces, which end at ``.,;:!?``
    and line breaks; words are divided by spaces and tabs.

    A phrase with ``a`` occurrences, ``least`` or more, can be cut in two parts with ``l`` and
    ``r`` occurrences of their own; its ``score`` is the smallest of ``2000000 * a / (l + r)``,
    rounded down. Phrases that mostly (80 %) occur inside one longer phrase are left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``, ties by falling ``a``, then by the phrase's bytes. Repeated rows count as often as
    they occur. An empty table gives an empty one.

    Tasks hold the ``max_words`` and ``max_pairs`` most frequent words and pairs. If there are more
    frequent ones, phrases with them are counted as text in a second pass; the result is the same.
    """
    with Scratch(docs.sparkSession, "collocations") as scratch:
        texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
        counts, sizes = frequent_phrases(scratch, texts, least, max_words, max_pairs)
        parts = F.split("phrase", " ")
        piece = lambda start, length: F.array_join(F.slice("words", start, length), " ")
        phrases = counts.where("size > 1").withColumn("words", parts)

        inner = phrases.where("size > 2").select("lang", "a", F.explode(F.expr(
            "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1),"
            " i -> array_join(slice(words, i, s), ' '))))")).alias("phrase"))
        longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
        wide = lambda c: F.col(c).cast("decimal(38,0)")
        kept = phrases.join(longest, ["lang", "phrase"], "left").where(
            F.col("within").isNull() | (100 * wide("within") < 80 * wide("a")))

        cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
            "lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("first"),
            piece(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
        of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
        scored = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"]).withColumn(
            "score", F.expr("cast((2000000 * cast(a as decimal(38,0))) div (cast(l as decimal(38,0)) + r) as long)"))
        weakest = scored.groupBy("lang", "phrase", "a").agg(
            F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
        best = weakest.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
        return scratch.keep(best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
