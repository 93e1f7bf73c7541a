"""Source mixing: targets against plain resharing, takings near them, odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from tickline.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, source string, text string, size string, key string, budget string"


def reshared(sizes, weights, share, most):
    """Split by weight, stop sources at their limits, split what is left over again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    wanted, target = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in target]
        left = wanted - sum(target.values())
        parts = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if parts[s] > most * sizes[s]]
        if not over:
            return target | parts
        target |= {s: most * sizes[s] for s in over}


def made_up(spark, n=3000):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        source = rng.choice(["hot"] * 6 + ["b", "é", "", None, "z\U0001F600", "c", "d"])
        rows.append((i, source, " ".join(["word"] * rng.choice([0, 1, 5, 30, 200])), "x", "x", "x"))
    rows += [(n, "b", None, None, None, None), (n + 1, "only empty", "\t\n ", None, None, None)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("weights, share, most", [((5, 2, 1), 1.5, 2), ((1,), 0.3, 1), ((1, 7), 5, 2)])
def test_targets_and_takings(spark, weights, share, most):
    rows, docs = made_up(spark)
    got = mix_sources(docs, weights=weights, share=share, most=most).collect()
    sizes = {}
    for _, source, text, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = reshared(sizes, weights, min(share, most), most)
    assert len(got) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken <= most * r.size
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 100.5


def test_reruns_agree_and_documents_repeat(spark):
    _, docs = made_up(spark, 500)
    first = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    assert first == {r.doc_id: r.taken for r in mix_sources(docs.repartition(7)).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.groupBy("doc_id").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()
    assert {r.doc_id: r.n for r in words} == {i: n for i, n in first.items() if n}


def test_empty_table_and_repeated_rows(spark):
    _, docs = made_up(spark, 5)
    assert mix_sources(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, "a", "x y", "", "", "")] * 2, SCHEMA)
    assert [r.taken for r in mix_sources(twice).collect()] in ([2, 2], [4, 4])
