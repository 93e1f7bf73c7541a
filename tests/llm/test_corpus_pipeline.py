"""The stages together: rows that share a doc_id or have none, other columns, an empty table."""

import hashlib
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_are_dropped_one_by_one(spark, scratch):
    """Texts are made up for the test."""
    rng = random.Random(5)
    text = lambda: " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(60))
    twice, shares = text(), text()
    rows = [(i, text()) for i in range(20)]
    rows += [(100, twice), (100, twice), (101, shares), (101, "too short"), (None, "short"), (None, twice), (None, "x " * 50)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, "").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    kept = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(t for _, t in kept) == sorted([t for _, t in rows[:20]] + [twice, shares])
    assert (101, shares) in kept


def test_all_stages_run_with_other_columns_and_without_rows(spark, scratch):
    """Texts are made up for the test. The columns have names that the stages might use themselves."""
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(60))
    rows = [(i, text(), "en", "ab"[i % 2], 1) for i in range(30)]
    docs = spark.createDataFrame(rows + [(50, rows[3][1], "en", "b", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    for name in ("row_id", "given_id", "shared", "group", "size", "kept", "id", "of", "key", "ids", "_pipeline_row"):
        docs = docs.withColumn(name, F.lit("x"))
    docs.write.parquet(f"{scratch}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    got = corpus_pipeline.run(spark, f"{scratch}/full").collect()
    texts = {hashlib.sha256(t.encode()).hexdigest(): i for i, t, *_ in rows}
    assert got and {texts[r.decoded_sha256] for r in got} == {r.doc_id for r in got} <= set(range(30))
    assert all(len(r.ids) == r.n_tokens for r in got)
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
