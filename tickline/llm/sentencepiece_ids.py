"""SentencePiece ids of whole corpora, and back, through a table of distinct chunks.

A SentencePiece model writes a space as a marker. Where no piece has a marker after
another character, pieces can't cross from one marked word into the next. So a text's ids
are the ids of its marked words in order, and each distinct word is segmented only once in
a task. Ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tickline.llm.scratch import small_batches
from tickline.llm.words import batches

MARKER = "▁"

#: A task's chunk table starts anew beyond this many characters, so its memory is bounded.
TABLE_CHARS = 1 << 21

#: New words that one call of the library segments; a call costs more than a word.
TOGETHER = 100


class ChunkTable:
    """Distinct marked words, each with its ids and its decoded text."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(MARKER in name.lstrip(MARKER) for name in names):
            raise ValueError("pieces of this model cross white space, so words can't be segmented alone")
        if self.pieces.encode("  a") != self.pieces.encode(MARKER * 2 + "a") or self.pieces.encode("")\
                or self.pieces.encode("a")[0] != self.pieces.piece_to_id(MARKER + "a"):
            raise ValueError("only models that mark every space and the start of a text are supported")
        self.chunks = re.compile(f"{MARKER}+[^{MARKER}]*")
        self.anchor = self.pieces.encode("a")
        self.marked = np.array([name.startswith(MARKER) for name in names])
        self.names = [name.replace(MARKER, " ") for name in names]
        p = self.pieces
        # pieces whose text depends on others: bytes of longer characters, and special ones
        self.odd = np.array([p.is_byte(i) or p.is_unknown(i) or p.is_control(i) or p.is_unused(i) for i in range(len(names))])
        for i in range(128):
            byte = p.piece_to_id(f"<0x{i:02X}>")
            if p.is_byte(byte):
                self.names[byte], self.odd[byte] = chr(i), False
        self.clear()

    def clear(self) -> None:
        self.ids: dict[str, bytes] = {}  # as 32-bit numbers
        self.texts: dict[str, str] = {}
        self.chars = 0

    def _add(self, chunks: list[str]) -> None:
        # words after a single marker can be told apart again by their markers
        single = [c for c in chunks if c[1:] and c[1] != MARKER]
        for start in range(0, len(single), TOGETHER):
            self._add_words(single[start:start + TOGETHER])
        self._add_alone([c for c in chunks if not c[1:] or c[1] == MARKER])

    def _add_words(self, chunks: list[str]) -> None:
        ids = np.array(self.pieces.encode("".join(chunks)[1:]), dtype=np.int32)
        starts = np.flatnonzero(self.marked[ids]).tolist()
        if len(starts) != len(chunks):
            return self._add_alone(chunks)
        ends, texts = [*starts[1:], len(ids)], [self.names[i] for i in ids.tolist()]
        raw = ids.tobytes()
        odd = np.logical_or.reduceat(self.odd[ids], starts).tolist()
        for chunk, start, end, look in zip(chunks, starts, ends, odd):
            text = self.pieces.decode(self.anchor + ids[start:end].tolist())[1:] if look else "".join(texts[start:end])
            self._store(chunk, raw[4 * start:4 * end], text)

    def _add_alone(self, chunks: list[str]) -> None:
        # The library marks the start of a text itself, so the first marker is left out. A
        # lone marker would then be an empty text, which has no ids.
        found = self.pieces.encode([chunk[1:] for chunk in chunks], num_threads=1)
        for chunk, ids in zip(chunks, found):
            ids = ids or [self.pieces.piece_to_id(MARKER)]
            self._store(chunk, np.array(ids, dtype=np.int32).tobytes(), self.pieces.decode(self.anchor + ids)[1:])

    def _store(self, chunk: str, ids: bytes, text: str) -> None:
        self.ids[chunk] = ids
        self.texts[chunk] = text
        self.chars += len(chunk)

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """The ids of a whole text, and the text that they decode to."""
        if not text:
            return np.zeros(0, dtype=np.int32), ""
        chunks = self.chunks.findall(MARKER + text.replace(" ", MARKER))
        new = [c for c in dict.fromkeys(chunks) if c not in self.ids]
        if new:
            if self.chars > TABLE_CHARS:
                self.clear()
                new = list(dict.fromkeys(chunks))
            self._add(new)
        # decoding drops the mark at the start of the text
        ids = b"".join([self.ids[c] for c in chunks])
        return np.frombuffer(ids, dtype=np.int32), "".join([self.texts[c] for c in chunks])[1:]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Each text's ids under a SentencePiece model, and the text they decode to.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``ids`` (array<int>, without begin or end ids) and ``decoded``, one row per
    input row, repeated rows and null ids included. Both equal what the library's
    ``encode`` and ``decode`` give for the whole text. A null text is taken as empty and has
    no ids. ``model`` holds the bytes of a model file, up to a few MB.
    """
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        for batch in rows:
            doc_ids = batch.column(0)
            for start, texts in batches(batch.column(1).to_pylist()):
                coded = [table.encode(text.decode("utf-8")) for text in texts]
                ends = np.cumsum([0, *(len(ids) for ids, _ in coded)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(start, len(texts)),
                     pa.ListArray.from_arrays(ends, np.concatenate([ids for ids, _ in coded])),
                     pa.array([text for _, text in coded], pa.string())], ["doc_id", "ids", "decoded"])

    small_batches(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
