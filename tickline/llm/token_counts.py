"""Token counts under a unigram model, with the work on shared beginnings of words done once.

The best segmentation of a word up to some character depends only on the characters before
it. In a trie of the distinct words, each node is scored once for all words that pass it. The
trie is walked in sorted order, so only the path to the current word is in memory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tickline.llm.words import batches

MARKER = "▁"

#: Distinct words whose counts a task remembers before it starts anew.
TABLE_WORDS = 1 << 19

#: Score of each byte of a character that no piece covers.
BYTE_SCORE = -20.0


def piece_scores(model: bytes) -> dict[str, float]:
    """Unigram log-probabilities of a SentencePiece vocabulary.

    The file lists pieces by frequency; Zipf's law turns the place in that list into a
    probability.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())
             if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    names.sort(key=lambda name: -pieces.get_score(pieces.piece_to_id(name)))
    whole = math.log(sum(1 / rank for rank in range(1, len(names) + 1)))
    return {name: -math.log(rank) - whole for rank, name in enumerate(names, 1)}


def count_words(words: list[str], scores: Mapping[str, float]) -> dict[str, int]:
    """Pieces in the best segmentation of each distinct word; of equals, the one with fewer."""
    longest = max(map(len, scores), default=1)
    # per character of the current path: best score so far, and minus its number of pieces
    path: list[tuple[float, int]] = [(0.0, 0)]
    counts, last = {}, ""
    get = scores.get
    for word in sorted(words):
        shared = 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        del path[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            score, pieces = path[end - 1]
            width = len(word[end - 1].encode("utf-8", "surrogatepass"))
            best = (score + width * BYTE_SCORE, pieces - width)
            for start in range(max(0, end - longest), end):
                gain = get(word[start:end])
                if gain is not None:
                    score, pieces = path[start]
                    if (option := (score + gain, pieces - 1)) > best:
                        best = option
            path.append(best)
        counts[word] = -path[len(word)][1]
        last = word
    return counts


def unigram_token_counts(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Tokens of each whole text: ``doc_id``, ``n_tokens`` and ``n_words`` (marked words).

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Each space and the
    start of a text mark a word; other white space belongs to words. A null or empty text has
    no tokens. Repeated rows are each returned. An empty table gives an empty table.
    """
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, table = re.compile(f"{MARKER}+[^{MARKER}]*"), {}
        for batch in rows:
            for start, held in batches(batch.column(1).to_pylist()):
                texts = [chunks.findall(MARKER + t.decode("utf-8").replace(" ", MARKER)) if t else [] for t in held]
                new = {word for text in texts for word in text if word not in table}
                if len(table) + len(new) > TABLE_WORDS:
                    table, new = {}, {word for text in texts for word in text}
                table |= count_words(list(new), scores)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array([sum(map(table.__getitem__, t)) for t in texts], pa.int64()),
                    pa.array(map(len, texts), pa.int64())], ["doc_id", "n_tokens", "n_words"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_words long")
