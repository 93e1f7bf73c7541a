"""Time-ordered Parquet tables partitioned by date, and small file-system helpers.

Tables are written range-partitioned on (date, time) so that each date is spread over
many tasks and files, and rows inside a file are in time order; Parquet min/max
statistics on the time column then let range reads skip row groups, and the ``date``
partition column lets them skip whole folders. File-system calls go through Hadoop's
``FileSystem`` so the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timebuckets import date_literal, to_utc_datetime, ts_literal, utc_date
from ..schemas import with_date_partition


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names in a small folder; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(p)} if fs.exists(p) else set()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Publish a small text file so that readers see either nothing or the whole file.

    The text goes to a temporary file of this call, which is then renamed into place.
    If another writer published ``path`` first, its file is kept, the temporary file is
    removed, and ``False`` is returned.
    """
    fs, p = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(p) and fs.rename(tmp, p):
        return True
    fs.delete(tmp, False)
    return False


def listing(spark: SparkSession, path: str) -> tuple[str, int]:
    """A digest of the file listing (names, sizes, modification times) under ``path``,
    and the total size in bytes.

    The digest changes when files are added, replaced or removed, and lets a derived
    table be reused for as long as its input is unchanged. Only metadata is read.
    """
    fs, p = _fs(spark, path)
    entries = []
    total = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().toString()
        base = name.rsplit("/", 1)[-1]
        if base.startswith((".", "_")):
            continue
        entries.append(f"{name}|{st.getLen()}|{st.getModificationTime()}")
        total += int(st.getLen())
    digest = hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()
    return digest[:20], total


def files_for(spark: SparkSession, input_bytes: int, bytes_per_file: int = 256 << 20) -> int:
    """Output file count for a table expected to hold about ``input_bytes``: at least the
    session's shuffle partitions, and enough that no file exceeds ``bytes_per_file``."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(base, -(-input_bytes // bytes_per_file))


def write_time_ordered(df: DataFrame, path: str, time_col: str, mode: str = "overwrite",
                       files: int | None = None, partition_col: str = "date",
                       max_records_per_file: int = 5_000_000, layout: str = "range",
                       whole_table: bool = False, add: dict[str, Column] | None = None) -> None:
    """Store ``df`` partitioned by the UTC date of ``time_col``, in time order.

    ``layout='range'`` range-partitions on (date, time) first, so every file holds a
    disjoint time range; it costs a shuffle (and a sampling pass over the input), which
    is cheap for small tables such as candles. ``layout='local'`` only sorts each task's
    rows by (date, time): no shuffle, and every file is still time-ordered inside, so row
    groups carry narrow time statistics. It suits large tables that were just shuffled
    by another key (silver after deduplication). ``mode='overwrite'`` with dynamic
    partition overwrite replaces only the dates present in ``df``; with ``whole_table`` it
    replaces all of them. ``add`` holds columns that are computed only after the shuffle.
    """
    spark = df.sparkSession
    if partition_col not in df.columns:
        df = df.withColumn(partition_col, utc_date(time_col))
    if layout == "range":
        n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, F.col(partition_col), F.col(time_col))
    elif layout != "local":
        raise ValueError(f"unknown layout {layout!r}")
    (df.withColumns(add or {}).sortWithinPartitions(partition_col, time_col).write.mode(mode)
        .option("partitionOverwriteMode", "static" if whole_table else "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_col)
        .parquet(path))


def empty_partitions(spark: SparkSession, path: str, partition_col: str, values, schema: T.StructType) -> None:
    """Overwrite the given partitions of ``path`` with no rows.

    Dynamic partition overwrite replaces only the partitions present in the output; a
    rewritten partition whose rows all went away is emptied this way instead.
    """
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition_col]))
    for v in values:
        text = v.isoformat() if hasattr(v, "isoformat") else str(v)
        empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={text}")


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a landed table with exactly the columns of ``schema`` (streamed tables are
    written one folder per micro-batch; that folder level is not a column)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_time_ordered` (with its ``date`` column)."""
    return spark.read.schema(with_date_partition(schema)).parquet(path)


def read_time_range(spark: SparkSession, path: str, schema: T.StructType, start, end,
                    time_col: str) -> DataFrame:
    """Rows with ``start <= time_col < end``, reading only the dates that can hold them."""
    lo, hi = to_utc_datetime(start), to_utc_datetime(end)
    last_day = (hi - timedelta(microseconds=1)).date()
    df = read_stored(spark, path, schema)
    return df.filter((F.col("date") >= date_literal(lo.date())) & (F.col("date") <= date_literal(last_day))
                     & (F.col(time_col) >= ts_literal(lo)) & (F.col(time_col) < ts_literal(hi)))
