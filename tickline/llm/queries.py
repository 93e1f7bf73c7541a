"""Named corpus jobs: each reads its landed table whole and returns one result row per item."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.binary_search import nearest_codes
from tickline.llm.context_model import score_documents
from tickline.llm.licenses import licensed_documents
from tickline.llm.line_dedup import dropped_lines
from tickline.llm.mixing import mix_sources
from tickline.llm.near_duplicates import similar_documents
from tickline.llm.phrases import collocations
from tickline.llm.quality import judge_documents
from tickline.llm.sentencepiece_ids import encode_documents
from tickline.llm.token_counts import piece_scores, unigram_token_counts
from tickline.llm.warc import archived_pages
from tickline.llm.whitening import whitened_components


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix takes that gives sources the weights 5, 2 and 1 in turn."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def context_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document; a fifth of them, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(_table(spark, tables_dir, "documents"), held_out)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's text and whether the quality rules keep it."""
    return judge_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return similar_documents(_table(spark, tables_dir, "documents"), size=3, similarity=0.85)


def sentencepiece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count per document, with digests of its ids and of the text they decode to."""
    coded = encode_documents(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded_digests(coded)


def coded_digests(coded: DataFrame, *more: str) -> DataFrame:
    return coded.select("doc_id", *more, F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each web page is stored after a round trip through WARC files."""
    return archived_pages(_table(spark, tables_dir, "pages"))


def repeated_line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, small edits included."""
    return dropped_lines(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows, by sign bits, of every embedding whose id is divisible by 100."""
    return nearest_codes(_table(spark, tables_dir, "embeddings"), bits=64, k=10, queries=F.col("vec_id") % 100 == 0)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with licence sentences and the licences that these amount to."""
    return licensed_documents(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document under a unigram model of the tokenizer's vocabulary."""
    return unigram_token_counts(_table(spark, tables_dir, "documents"), piece_scores(tokenizer_file("piece_bpe_32k.model")))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most firmly."""
    return collocations(_table(spark, tables_dir, "documents"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened principal components of each embedding."""
    return whitened_components(_table(spark, tables_dir, "embeddings"))
