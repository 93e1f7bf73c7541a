"""Unigram token counts against a search over all segmentations of each word."""

import random
from functools import cache

from tickline.llm.token_counts import BYTE_SCORE, MARKER, count_words, unigram_token_counts


def made_up_scores(rng):
    return {piece: -rng.uniform(1, 12) for piece in
            {MARKER, *("".join(rng.choices("abc" + MARKER, k=rng.randint(1, 4))) for _ in range(60))}}


def plain_count(word, scores):
    @cache
    def best(at):
        if at == len(word):
            return 0.0, 0
        width = len(word[at].encode())
        score, pieces = best(at + 1)
        options = [(score + width * BYTE_SCORE, pieces - width)]
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in scores:
                score, pieces = best(end)
                options.append((score + scores[word[at:end]], pieces - 1))
        return max(options)
    return -best(0)[1]


def test_counts_equal_a_full_search():
    rng = random.Random(9)
    scores = made_up_scores(rng)
    words = {MARKER + "".join(rng.choices("abcé\U0001F600", weights=[9, 9, 9, 1, 1], k=rng.randint(0, 12))) for _ in range(800)}
    assert count_words(list(words), scores) == {word: plain_count(word, scores) for word in words}


def test_documents(spark):
    scores = made_up_scores(random.Random(9))
    texts = [None, "", "a b", "a b", "  a\n", "abc " * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_tokens, r.n_words) for r in unigram_token_counts(docs, scores).collect()}
    one = lambda *words: (sum(plain_count(w, scores) for w in words), len(words))
    abc = plain_count(MARKER + "abc", scores)
    assert got == {0: (0, 0), 1: (0, 0), 2: one("▁a", "▁b"), 3: one("▁a", "▁b"), 4: one("▁▁▁a\n"),
                   5: (20000 * abc + plain_count(MARKER, scores), 20001)}
    assert unigram_token_counts(docs.limit(0), scores).count() == 0
