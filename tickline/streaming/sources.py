"""Streaming sources over landed Parquet files and idempotent micro-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.storage import _fs, path_exists


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The source needs a folder or a glob; a single landed file is turned into a glob that
    matches exactly that file (its last character as a one-letter class).
    """
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of files added under ``path`` since the last run of the consuming query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def batch_dir(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's output. Writing it in overwrite mode makes a replayed
    batch replace its own earlier attempt, so every batch lands exactly once."""
    return f"{path.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_dir(path, batch_id))


def land_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch once. A replayed batch that had landed whole is left as it is, so that
    streams reading ``path`` don't see its rows again under new file names."""
    if not path_exists(df.sparkSession, f"{batch_dir(path, batch_id)}/_SUCCESS"):
        write_batch(df, path, batch_id)
