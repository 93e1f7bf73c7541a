"""The corpus pipeline: from raw documents to token ids for training.

Each stage gets what the one before it kept, as a stored table. All but the last return the
columns of ``documents`` and ``ROW``, which the first stage adds. Later stages name rows by
it, so rows that share a doc_id, or have none, are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.line_dedup import without_repeated_lines
from tickline.llm.mixing import mixed_documents
from tickline.llm.near_duplicates import similar_documents
from tickline.llm.quality import judge_documents
from tickline.llm.queries import coded_digests, tokenizer_file
from tickline.llm.scratch import Scratch, broadcast_if_small
from tickline.llm.sentencepiece_ids import encode_documents
from tickline.session import new_run_dir


#: Names a row from the first stage on, and keeps its doc_id while a stage takes ROW for it. A
#: column of these names in ``documents`` is replaced.
ROW, GIVEN = "_pipeline_row", "_pipeline_doc_id"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """Adds ``ROW``: the doc_id where it names one row, else a new number. The result must be
    stored before it is used twice."""
    with Scratch(docs.sparkSession, "row-ids") as scratch:
        shared = scratch.keep(docs.groupBy(F.col("doc_id").alias(GIVEN)).count().where("count > 1").select(GIVEN))
    new = F.xxhash64(F.monotonically_increasing_id(), F.lit("row"))
    return docs.join(broadcast_if_small(shared), F.col("doc_id") == F.col(GIVEN), "left").select(
        *docs.columns, F.when(F.col("doc_id").isNull() | F.col(GIVEN).isNotNull(), new).otherwise(F.col("doc_id")).alias(ROW))


def _by_row(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of a stage that takes ``ROW`` for the doc_id."""
    named = docs.withColumnsRenamed({"doc_id": GIVEN}).withColumnsRenamed({ROW: "doc_id"})
    return stage(named).withColumnsRenamed({"doc_id": ROW}).withColumnsRenamed({GIVEN: "doc_id"}).select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or are outliers in their language and source."""
    # equal rows are judged alike, so the checksum of what is judged names them well enough
    docs = docs.drop(ROW, GIVEN)
    content = F.xxhash64("text", "lang", "source", F.isnull("text"), F.isnull("lang"))
    named = docs.withColumnsRenamed({"doc_id": GIVEN}).withColumn("doc_id", content)
    kept = _without(named, judge_documents(named).where("not kept"))
    return _with_row_ids(kept.drop("doc_id").withColumnsRenamed({GIVEN: "doc_id"}).select(docs.columns))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of lines that repeat across the corpus."""
    return _by_row(docs, without_repeated_lines)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _by_row(docs, lambda rows: _without(rows, similar_documents(rows).where("not kept")))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for; some come twice."""
    return _by_row(docs, mixed_documents)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, with their number and digests."""
    coded = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded_digests(coded, "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    root = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, tables_dir)
        kept.write.parquet(f"{root}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{root}/{number}")
    return docs
