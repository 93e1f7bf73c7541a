"""Nearest codes against a comparison with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickline.llm.binary_search import nearest_codes

SCHEMA = "vec_id long, embedding array<float>, code string, query string"


@pytest.mark.parametrize("bits, k", [(32, 4), (64, 3)])
def test_neighbours_equal_a_full_comparison(spark, bits, k):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, bits))
    vectors = centres[rng.integers(6, size=300)] + rng.normal(size=(300, bits)) * 0.4
    vectors[40:90] = vectors[0]
    odd = [(900, None), (901, [1.0]), (902, [None] * bits), (903, [float("nan")] * bits), (1, vectors[1].tolist())]
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(vectors)] + [(i, v, "x", None) for i, v in odd]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {}
    for r in nearest_codes(docs, bits=bits, k=k, queries=F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    codes = {i: v > 0 for i, v in enumerate(vectors.astype(np.float32))} | {i: np.zeros(bits, bool) for i in (902, 903)}
    assert got == {q: sorted((int((codes[q] != c).sum()), i) for i, c in codes.items() if i != q)[:k] for q in range(0, 300, 20)}


def test_few_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(0, [1.0] * 16, "", ""), (7, [-1.0] * 16, "", "")], SCHEMA)
    search = lambda df: [tuple(r) for r in nearest_codes(df, bits=16, k=5, queries=F.col("vec_id") == 0).collect()]
    assert search(docs) == [(0, 1, 7, 16)]
    assert search(docs.limit(1)) == search(docs.limit(0)) == []
