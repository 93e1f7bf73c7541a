"""Whitened components against a covariance in exact fractions."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tickline.llm.whitening import scatter, whitened_components

SCHEMA = "vec_id long, embedding array<float>, component string, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in vectors], SCHEMA).repartition(4)


def whole(vector):
    return tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector)


def test_components_equal_an_exact_covariance(spark):
    rng = np.random.default_rng(7)
    made = rng.normal(size=(150, 5)) @ rng.normal(size=(5, 5)) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(200 + i, made[0].tolist()) for i in range(80)] + [(0, made[0].tolist()), (None, made[1].tolist())]
    odd = [(1000, None), (1001, []), (1002, [1.0, None, 1.0, 1.0, 1.0]), (1003, [math.nan] * 5), (1004, [math.inf] * 5), (1005, [1.0])]
    got = whitened_components(table(spark, rows + odd), components=3).toPandas()
    assert len(got) == 3 * len(rows) and got.vec_id.isna().sum() == 3

    distinct = sorted({whole(v) for _, v in rows})
    n = len(distinct)
    sums = [sum(x[d] for x in distinct) for d in range(5)]
    exact = [[float(Fraction(sum((n * x[i] - sums[i]) * (n * x[j] - sums[j]) for x in distinct), n ** 3)) for j in range(5)] for i in range(5)]
    values, vectors = np.linalg.eigh(np.array(exact))
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    by_row = {(r.vec_id, r.component): r for r in got.itertuples() if r.vec_id == r.vec_id}
    signs = {}
    for vec_id, vector in rows:
        if vec_id is None:
            continue
        apart = [n * x - s for x, s in zip(whole(vector), sums)]
        for k in (1, 2, 3):
            row = by_row[vec_id, k]
            want = float(np.array(apart) / n @ vectors[:, -k]) / values[-k] ** 0.5
            sign = signs.setdefault(k, 1 if want * row.whitened > 0 else -1)
            assert row.whitened == pytest.approx(sign * want, rel=1e-9, abs=1e-9)
            assert row.deviation == sum(a * a for a in apart)
            assert row.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)


def test_scatter_is_exact_for_large_numbers():
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(-2 ** 55, 2 ** 55, (70, 3)), rng.integers(0, 9, (5, 3))])
    rows = values.tolist()
    sums, products = scatter(values)
    assert sums.tolist() == [sum(r[i] for r in rows) for i in range(3)]
    assert products.tolist() == [[sum(r[i] * r[j] for r in rows) for j in range(3)] for i in range(3)]


def test_vectors_without_variance_and_an_empty_table(spark):
    flat = [(i, [float(i % 2), 5.0, 5.0]) for i in range(10)]
    got = whitened_components(table(spark, flat)).toPandas()
    assert set(got.component) == {1, 2, 3} and set(got.n) == {2}
    assert got[got.component == 1].whitened.abs().round(9).eq(1).all() and got[got.component > 1].whitened.isna().all()
    assert whitened_components(table(spark, [(1, [2.0, 3.0])] * 3)).where("whitened is null and explained = 0").count() == 6
    assert whitened_components(table(spark, [(1, [1e38, 0.0]), (2, [0.0, 1.0]), (3, [9.0, 1.0])])).where("deviation is null").count() > 0
    assert whitened_components(table(spark, [(1, None)])).count() == 0
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
