"""Quality counts against a plain reading of each text; outliers on made-up junk."""

import random
import re

from tickline.llm.quality import judge_documents

SCHEMA = "doc_id long, lang string, source string, text string, n_words string, `group` string"


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {at + k for places in windows.values() if len(places) > 1 for at in places for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 20 or 100 * len(repeated) > 30 * n)


ODD = [None, "", " \n\t\n", "a", "ä ß\n\nä ß\nä ß \x0b é", "a\n a\na", "# | <b>&amp;</b> $5 *", "x y " * 30, "\x85 \xa0 a",
       "a b c d e f g h a b c d e f g h i", "a " * 8, "a " * 9, "\U0001F600" * 5000 + " é" * 50]


def prose(rng, n):
    """Invented words that vary as in ordinary text."""
    syllables = ["ba", "to", "rin", "el", "mo", "sta", "u", "ne"]
    return " ".join("".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3]))) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


def test_counts_equal_a_plain_reading(spark):
    rng = random.Random(1)
    texts = ODD + [prose(rng, 40) + "\n" + prose(rng, 12) * 3 for _ in range(40)]
    rows = [(i, "en", None, t, None, None) for i, t in enumerate(texts)] * 2
    got = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_junk_is_rejected_and_clean_text_kept(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        text = prose(rng, rng.choice([25, 60, 200, 800]))
        junk = {0: text.upper().replace(" ", "!! "), 1: text.replace(" ", "### ")}.get(i % 9, text)
        rows.append((i, ["en", None][i % 2], ["hot", "hot", "rare" if i < 60 else "hot"][i % 3], junk, None, None))
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: i % 9 > 1 for i in range(900)}


def test_copies_of_one_junk_text_are_rejected_at_a_third_of_a_group(spark):
    """The junk is made up for the test."""
    rng = random.Random(3)
    junk = "".join(f"{w.upper()}!! " for w in prose(rng, 60).split())
    texts = [junk if i % 3 == 0 else prose(rng, rng.choice([25, 60, 200, 800])) for i in range(900)]
    rows = [(i, "en", "a", t, None, None) for i, t in enumerate(texts)]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: i % 3 > 0 for i in range(900)}


def test_rare_sources_are_compared_with_their_language_or_the_whole(spark):
    """The junk is made up for the test."""
    rng = random.Random(4)
    junk = lambda: prose(rng, 100).replace(" ", "### ")
    rows = [(i, "en", "large", prose(rng, rng.choice([25, 60, 200, 800])), None, None) for i in range(600)]
    rows += [(1000, "en", "one", junk(), None, None), (1001, "en", "fine", prose(rng, 100), None, None), (1002, "xx", None, junk(), None, None)]
    rows += [(2000 + i, "en", "all junk", junk(), None, None) for i in range(50)]
    kept = {r.doc_id for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {*range(600), 1001}


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
