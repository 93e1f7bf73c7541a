"""Near-duplicate groups against a plain comparison of all pairs."""

import random
import re

import pytest

from tickline.llm.near_duplicates import similar_documents

SCHEMA = "doc_id long, text string, n_shingles string, node string"


def brute_force(rows, size, similarity):
    sets = {}
    for doc_id, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", low) if w]
        k = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            a, b = sets[i], sets[j]
            if i < j and a and b and len(a & b) * 100 >= round(similarity * 100) * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_texts():
    """Invented texts: a large group of edited copies, exact copies, a shared passage, odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage, long_base = text(150), text(30), text(900)
    rows = [" ".join(base)] * 4 + [" ".join(passage + text(40)) for _ in range(30)]
    for source, copies in ((base, 90), (long_base, 12)):
        for _ in range(copies):
            copy = list(source)
            for at in rng.sample(range(len(copy)), rng.choice([1, 2, 3, 4, 6]) * len(copy) // 150):
                copy[at] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "one", "ONE", "one two", "One\ttwo ", "É a b c d", "é a b c d", "x " * 500, "x " * 700]
    rng.shuffle(rows)
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("size, similarity", [(3, 0.85), (5, 0.8)])
def test_groups_equal_a_comparison_of_all_pairs(spark, size, similarity):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(5)
    got = similar_documents(docs, size=size, similarity=similarity)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == brute_force(rows, size, similarity)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c", "", ""), (1, "a b c", "", ""), (None, "a b c", "", "")], SCHEMA)
    got = [tuple(r) for r in similar_documents(docs, size=3).collect()]
    assert sorted(got, key=repr) == [(1, 1, 1, True)] * 2 + [(None, 1, 1, False)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_rows_without_ids_link_like_others(spark):
    """Rows that lose their id keep their links; the rest of the result doesn't change."""
    rows = made_up_texts()
    expected = brute_force([(i if i % 3 else i + 1000, text) for i, text in rows], 5, 0.8)
    docs = spark.createDataFrame([(i if i % 3 else None, text, "", "") for i, text in rows], SCHEMA).repartition(5)
    got = similar_documents(docs).collect()
    shown = lambda i: i if i < 1000 else None
    assert sorted((repr((r.doc_id, r.n_shingles, r.component_id)) for r in got)) == sorted(
        repr((shown(i), n, shown(component))) for i, (n, component, _) in expected.items())
    assert {r.doc_id: r.kept for r in got if r.doc_id} == {i: kept for i, (_, _, kept) in expected.items() if i < 1000}
