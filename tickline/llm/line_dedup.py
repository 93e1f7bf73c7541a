"""Drop repeated lines across a corpus, small edits included, with DataFrame functions only.

Two lines within ``EDITS`` edits share a segment: cut the shorter one into ``EDITS + 1``
parts, and one of them is left unchanged in the other, moved by a few characters at most.
So each line is indexed under its length and the hash of each part, and looked up under the
lengths and substrings that a similar line could have (Li, Deng, Wang and Feng,
"Pass-Join"). What meets there is compared by edit distance within a band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.scratch import Scratch, broadcast_if_small

#: Character edits that two lines may differ by.
EDITS = 2

#: Shorter lines (in characters) are dropped only if equal to an earlier one: in them, an
#: edit is likely to change what is said.
LEAST_LENGTH = 40

#: Line numbers that are sent to every task, at most 30 bytes each; more are joined by shuffling.
FEW_LINES = 2_000_000

#: Characters whose counts are compared while pairs are searched, before the edit distance.
#: Copies of a long line that differ by a word share segments but seldom all of these counts.
LETTERS = "etaoinsrhldcumpgwybvkfxj"


def _line_key(line: Column) -> Column:
    """Identity of a line, of which two different lines have the same one by no likely chance."""
    return F.struct(F.xxhash64(line).alias("h1"), F.xxhash64(line, F.lit(1)).alias("h2"))


def _places() -> Column:
    """Where to cut a line: the parts under which it is indexed, and those (``wanted``) under
    which it finds the similar lines that are no longer than itself. These are ``shorter`` by
    some characters, and their ``part`` may have moved by ``move`` characters.
    """
    places = [(False, 0, part, 0) for part in range(EDITS + 1)]
    for shorter in range(EDITS + 1):
        for part in range(EDITS + 1):
            # edits before the part move it; so do those after it, counted from the end
            low = max(-part, shorter - (EDITS - part))
            high = min(part, shorter + (EDITS - part))
            places += [(True, shorter, part, move) for move in range(low, high + 1)]
    names = ("wanted", "shorter", "part", "move")
    return F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(place, names))) for place in places))


def _with_segments(lines: DataFrame) -> DataFrame:
    """One row per line and place, with ``segment`` in place of the text: a hash of the piece,
    the number of its part and the length of the line that it is a part of.

    Exploding the places keeps this in compiled code; a function over an array of them isn't.
    """
    place = F.col("place")
    other, part = F.col("length") - place["shorter"], place["part"]
    # the last parts take the characters that are left over
    longer = other % (EDITS + 1)
    least = ((other - longer) / (EDITS + 1)).cast("int")
    before = F.greatest(part - (EDITS + 1) + longer, F.lit(0))
    size = least + (part >= EDITS + 1 - longer).cast("int")
    piece = F.col("line").substr(part * least + before + place["move"] + 1, size)
    return lines.withColumn("place", F.explode(_places())).select(
        *(c for c in lines.columns if c != "line"), place["wanted"].alias("wanted"), F.xxhash64(other, part, piece).alias("segment"))


def _letter_code(text: Column) -> Column:
    """Counts of LETTERS modulo 4, in two bits each that differ by one bit from count to count.

    An edit changes two counts at most, each by one.
    """
    code = F.lit(0).cast("long")
    for letter in LETTERS:
        count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(letter), F.lit("")))
        code = F.shiftleft(code, 2).bitwiseOR(count.bitwiseXOR(F.shiftright(count, 1)).bitwiseAND(3).cast("long"))
    return code


def _alike(letters: str, other: str) -> Column:
    """Whether two lines with these letter codes can be within EDITS edits."""
    return F.bit_count(F.col(letters).bitwiseXOR(F.col(other))) <= 2 * EDITS


def repeated_lines(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Lines to drop, as ``doc_id`` and ``dropped`` (sorted line numbers from 0).

    A line is dropped if an equal one comes earlier, by doc_id and then by line number, or if
    a line within EDITS edits does and both have LEAST_LENGTH characters or more. Lines
    without a word are left alone.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(
        F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    length = F.length("line")
    facts = scratch.write(
        lines.select(_line_key(F.col("line")).alias("key"), F.struct("doc_id", "at").alias("place"),
                     F.when(length >= LEAST_LENGTH, length).alias("length")), "places")
    firsts = scratch.write(facts.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("times"),
                                                    F.first("length").alias("length")), "firsts")

    # one copy of each distinct line goes into the index
    long_lines = lines.where(length >= LEAST_LENGTH).select("doc_id", "at", "line", length.alias("length"))
    repeats = broadcast_if_small(scratch.write(
        facts.where("length is not null").join(firsts.where("times > 1"), "key").where("place <> first")
        .select("place.doc_id", "place.at").distinct(), "repeats"))
    distinct = long_lines.join(repeats, ["doc_id", "at"], "left_anti")
    coded = scratch.write(_with_segments(distinct.select(
        F.xxhash64("doc_id", "at").alias("id"), "line", F.col("length").cast("int").alias("length"),
        _letter_code(F.col("line")).alias("letters"))), "coded")
    a, b = coded.where("not wanted").alias("a"), coded.where("wanted").alias("b")
    c = F.col
    pairs = scratch.write(
        a.join(b, (c("a.segment") == c("b.segment")) & (c("a.id") != c("b.id"))
               # lines of one length find each other both ways
               & ((c("a.length") < c("b.length")) | (c("a.id") < c("b.id")))
               & _alike("a.letters", "b.letters"))
        .select(c("a.id").alias("x"), c("b.id").alias("y")).distinct(), "pairs")
    met = broadcast_if_small(scratch.write(pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct(), "met"))
    texts = scratch.write(long_lines.select(F.xxhash64("doc_id", "at").alias("id"), F.struct("doc_id", "at").alias("place"), "line")
                          .join(met, "id"), "texts")
    x, y = (texts.select(c("id").alias(n), c("place").alias(f"{n}_place"), c("line").alias(f"{n}_line")) for n in "xy")
    # the table of pairs is small on disk, but comparing them isn't quick: spread them over all tasks
    spread = pairs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "x", "y")
    edited = spread.join(x, "x").join(y, "y").where(F.levenshtein("x_line", "y_line", EDITS) >= 0).select(
        F.greatest("x_place", "y_place").alias("first")).distinct()

    # an edited line takes its own copies along; of other lines, the first one stays
    edited = edited.withColumn("edited", F.lit(True))
    doomed = firsts.join(edited, "first", "left").where("times > 1 or edited").select("key", "first", "edited")
    doomed = broadcast_if_small(scratch.write(doomed, "doomed"))
    return (facts.join(doomed, "key").where("edited or place <> first").groupBy("place.doc_id")
            .agg(F.array_sort(F.collect_set("place.at")).alias("dropped")))


def dropped_lines(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines`` (split at newlines), ``n_dropped`` and ``dropped``,
    the numbers of the lines that repeat an earlier line of the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. See ``repeated_lines``
    for what repeats. A null text has no lines. A doc_id names one text: rows that repeat it
    don't count as repeating each other and are returned alike. Rows with a null doc_id are
    returned with nothing dropped. An empty table gives an empty table.
    """
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        dropped = scratch.write(repeated_lines(docs, scratch), "dropped")
        counts = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
        none = F.array().cast("array<int>")
        return scratch.keep(counts.join(dropped, "doc_id", "left").select(
            "doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"), F.coalesce("dropped", none).alias("dropped")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that repeat earlier ones; same columns as ``docs``.

    A document that loses every line with a word is left out. ``n_chars``, if there is such a
    column, is that of the shortened text. Other documents stay as they are.
    """
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        # only the line numbers are stored; texts are shortened as the result is read
        dropped = scratch.keep(repeated_lines(docs, scratch)).withColumnRenamed("doc_id", "of")
        # texts needn't move while the line numbers to drop are few, whatever documents they are in
        few = dropped.select(F.explode("dropped")).limit(FEW_LINES + 1).count() <= FEW_LINES
        dropped = F.broadcast(dropped) if few else dropped
        packed = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("old"), F.struct(*docs.columns).alias("doc"))
        joined = packed.join(dropped, F.col("id") == F.col("of"), "left")
        kept = F.filter(F.split("old", "\n"), lambda line, at: ~F.array_contains("dropped", at))
        text = F.when(F.col("of").isNull(), F.col("old")).otherwise(F.array_join(kept, "\n"))
        columns = {"text": F.col("new"), "n_chars": F.when(F.col("of").isNull(), F.col("doc")["n_chars"]).otherwise(
            F.length("new")) if "n_chars" in docs.columns else None}
        return (joined.withColumn("new", text).where(F.col("of").isNull() | F.col("new").rlike(r"[^\x20\x09-\x0D]"))
                .select(*((columns[c] if c in columns else F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns)))
