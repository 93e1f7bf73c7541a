"""Repeated lines against a comparison of all lines with all earlier ones."""

import random
import re

from tickline.llm.line_dedup import EDITS, LEAST_LENGTH, dropped_lines, without_repeated_lines

SCHEMA = "doc_id long, text string, n_chars long, `at` string, dropped string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(rows):
    earlier, dropped = [], {}
    for doc_id, text in sorted(rows):
        dropped[doc_id] = []
        for at, line in enumerate(text.split("\n") if text is not None else []):
            if not re.search(r"[^\x20\x09-\x0d]", line):
                continue
            if any(line == e or (min(len(line), len(e)) >= LEAST_LENGTH and abs(len(line) - len(e)) <= EDITS
                                 and distance(line, e) <= EDITS) for e in earlier):
                dropped[doc_id].append(at)
            if line not in earlier:
                earlier.append(line)
    return dropped


def made_up():
    """Invented lines, some repeated with up to four edits, some short, some odd."""
    rng = random.Random(8)
    line = lambda n: "".join(rng.choices("abcdefgh  é\U0001F600", k=n))
    pool = [line(n) for n in (5, 20, 39, 40, 41, 42, 43, 60, 61, 62, 120, 300)] * 2

    def edited(text):
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(text))
            text = rng.choice([text[:at] + rng.choice("xyz") + text[at:], text[:at] + text[at + 1:], text[:at] + "q" + text[at + 1:]])
        return text

    texts = ["\n".join(rng.choice([edited(rng.choice(pool)), line(50), "", " \t"]) for _ in range(rng.randint(1, 5))) for _ in range(90)]
    texts += [None, "", "\n\n", "a", "a", texts[0], "x" * 3000, "x" * 3001]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_dropped_lines_equal_a_plain_comparison(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, len(t or ""), "x", None) for i, t in rows], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in dropped_lines(docs).collect()}
    expected = plain(rows)
    assert {i: r.dropped for i, r in got.items()} == expected
    assert {i: r.n_lines for i, r in got.items()} == {i: 0 if t is None else t.count("\n") + 1 for i, t in rows}

    left = without_repeated_lines(docs)
    assert left.columns == docs.columns
    shortened = {}
    for i, text in rows:
        new = text if not expected[i] else "\n".join(x for at, x in enumerate(text.split("\n")) if at not in expected[i])
        if not expected[i] or new.split():
            shortened[i] = (new, len(new or ""))
    assert {r.doc_id: (r.text, r.n_chars) for r in left.collect()} == shortened


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", 3, "", "")] * 2 + [(None, "a b", 3, "", "")], SCHEMA)
    assert [r.n_dropped for r in dropped_lines(docs).collect()] == [0, 0, 0]
    assert without_repeated_lines(docs).count() == 3
    assert dropped_lines(docs.limit(0)).count() == 0 and without_repeated_lines(docs.limit(0)).count() == 0
