"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tickline.llm import phrases
from tickline.llm.phrases import collocations, count_tiles

SCHEMA = "lang string, text string, phrase string, a string"


def brute_force(rows, least, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i:i + size])] += 1
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    hidden = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and 100 * a >= 80 * counts[lang, p[i:j]]}
    found = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in hidden:
            cuts = [(2000000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
            for lang, rows in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


def made_up_texts():
    """Invented texts: common words, fixed phrases, odd separators and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "ß x", "Up", "uP", "x" * 300]
    fixed = ["new york", "as well as", "once upon a time", "on the other hand", "a a a a"]
    rows = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else words[int(rng.random() ** 3 * len(words))] for _ in range(60)]
        text = "".join(p + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]) for p in parts)
        rows.append((rng.choice(["en", "en", "en", "de", None, "und"]), text))
    return rows + [("en", None), ("fr", ""), ("fr", " .,\n"), ("en", "New York " * 500), rows[0], rows[0]]


@pytest.mark.parametrize("limits", [{}, {"max_words": 12}, {"max_pairs": 10}, {"max_words": 1, "max_pairs": 1}])
def test_collocations_equal_a_plain_count(spark, monkeypatch, limits):
    monkeypatch.setattr(phrases, "HELD", 50)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(5)
    got = collocations(docs, least=8, top=40, **limits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 8, 40)


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(2)
    left, right = (rng.geometric(0.002, 200_000) - 1 for _ in "ab")
    left[:100] += 400_000
    codes, counts = count_tiles(left, right)
    want = Counter(zip(left.tolist(), right.tolist()))
    assert {(int(c) >> phrases.HALF, int(c) & (1 << phrases.HALF) - 1): int(n) for c, n in zip(codes, counts)} == want


def test_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([("en", None, "", "")], SCHEMA)).count() == 0
