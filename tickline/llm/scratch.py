"""Intermediate tables of a job, kept in the session's shared folder.

A table that several steps read, or that a loop builds on, is written as Parquet and read
back. That cuts its lineage, survives lost executors and gives later joins its true size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.session import new_run_dir


def small_batches(spark: SparkSession) -> None:
    """Let Python see a thousand texts at a time; ten thousand, Spark's default, can fill its memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


class Scratch:
    """A new folder for one run of a job; its tables go when the ``with`` block ends.

    ``keep`` writes a table that outlives the block: the job's result.
    """

    def __init__(self, spark: SparkSession, job: str):
        small_batches(spark)
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self.written: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        for path in list(self.written):
            self._delete(path)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if path not in self.written:
            self.written.append(path)
        return self._store(df, path)

    def keep(self, df: DataFrame) -> DataFrame:
        return self._store(df, f"{self.root}/result")

    def drop(self, name: str) -> None:
        """Delete a table written in this run before the block ends."""
        self._delete(f"{self.root}/{name}")

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _delete(self, path: str) -> None:
        if path in self.written:
            self.written.remove(path)
            at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast for a stored table of narrow rows, once its rows are counted.

    A larger table is returned as it is and joined by shuffling.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
