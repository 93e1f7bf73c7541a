"""The context model against a plain one with sets, its probabilities, and held-out texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickline.llm import context_model
from tickline.llm.context_model import END, ORDER, ContextModel, _merge, context_keys, score_documents


class PlainModel:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            data = [END] * ORDER + [*text, END]
            for i in range(ORDER, len(data)):
                for k in range(ORDER + 1):
                    self.after[tuple(data[i - k:i])][data[i]] += 1

    def log10(self, context, byte):
        gone, p = set(), 1.0
        for k in range(ORDER, -1, -1):
            seen = {b: n for b, n in self.after.get(tuple(context[len(context) - k:]), {}).items() if b not in gone}
            if seen:
                total = sum(seen.values()) + len(seen)
                if byte in seen:
                    return math.log10(p * seen[byte] / total)
                p *= len(seen) / total
                gone |= set(seen)
        return math.log10(p / (256 - len(gone)))

    def score(self, text):
        data = [END] * ORDER + [*text, END]
        return sum(self.log10(data[i - ORDER:i], data[i]) for i in range(ORDER, len(data)))


def made_up(n, seed=4):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(60)]
    return [" ".join(rng.choices(words, k=rng.randint(0, 25))) for _ in range(n)]


def test_probabilities_equal_the_plain_model_and_sum_to_one():
    train = [t.encode() for t in made_up(80)] + [b""]
    plain = PlainModel(train)
    keys, counts = _merge([np.unique(context_keys(train)[0], return_counts=True)])
    levels = [_merge([(keys & np.uint64((1 << 8 * (k + 1)) - 1), counts)]) for k in range(ORDER + 1)]
    model = ContextModel(levels)
    for context in (b"\xff\xff\xff\xff\xff", b"ab cd", b"zzzzz", b"zz ab", "é é".encode(), b"\xff\xffa b"):
        head = int.from_bytes(context, "big") << 8
        got = model.log10(np.array([head + b for b in range(256)], dtype=np.uint64))
        assert got == pytest.approx([plain.log10(list(context), b) for b in range(256)], abs=1e-4)
        assert (10 ** got).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("max_nodes", [context_model.MAX_NODES, 900])
def test_documents_are_scored_as_stated(spark, monkeypatch, max_nodes):
    """Also where the model is too large for one part."""
    monkeypatch.setattr(context_model, "MAX_NODES", max_nodes)
    texts = [None, "", " ", "A b", "a\tB", "never seen \U0001F600", *made_up(150), *(made_up(5)) * 3]
    schema = "doc_id long, text string, score string, row string"
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], schema).repartition(3)
    got = score_documents(docs, F.col("doc_id") % 5 == 1)
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    low = [(t or "").lower() for t in texts]
    tokens = [[w for w in re.split(r"[\x20\x09-\x0d]+", t) if w] + [None] for t in low]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 5 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    plain = PlainModel([t.encode() for i, t in enumerate(low) if i % 5 != 1])
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 5 == 1, len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert r.score == pytest.approx(plain.score(low[r.doc_id].encode()), rel=1e-4, abs=1e-3)


def test_no_training_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = score_documents(docs, F.lit(True)).first()
    assert row.score == pytest.approx(-3 * math.log10(256)) and row.n_known == 0 and row.train_tokens == 0
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0
