"""Chunk-wise SentencePiece ids and texts equal the library's own."""

import os
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tickline.llm.sentencepiece_ids import ChunkTable, encode_documents


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(folder) / "piece_bpe_32k.model").read_bytes()


ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "\n", "a\n b\t c\r\n", "▁", "▁ x", "▁a b▁", "<s> </s> <unk>", "<0x41>",
       "É́ ß x", "\U0001F600 \U0001F468‍\U0001F469", "x" * 5000, "a" + " " * 300 + "b", "\x00 a\x00", "日本語 テスト"]


def test_documents_equal_the_library(spark, model):
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_documents(docs, model).collect()}
    assert got == {i: (whole.encode(t or ""), whole.decode(whole.encode(t or ""))) for i, t in enumerate(ODD)}
    assert encode_documents(docs.limit(0), model).count() == 0


def test_any_text_equals_the_library(model):
    whole, table = sentencepiece.SentencePieceProcessor(model_proto=model), ChunkTable(model)

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from(" ▁\n\tabe.,É<>0x\U0001F600") | st.characters(exclude_categories=["Cs"]), max_size=60))
    def check(text):
        ids, decoded = table.encode(text)
        assert ids.tolist() == whole.encode(text)
        assert decoded == whole.decode(whole.encode(text))

    check()
