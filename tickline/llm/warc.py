"""Web archives (WARC 1.1): write captures as records, read records, and join them again.

A capture is three records: the request, the response, and metadata. The request and the
metadata name the response in ``WARC-Concurrent-To``; that is all that holds them together,
in whatever file and order they lie. A payload that another capture already stored becomes
a ``revisit`` record, which refers to that capture's response instead of repeating it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.scratch import Scratch, broadcast_if_small

#: Shorter payloads are stored each time, in bytes.
LEAST_SHARED = 100

#: Records in one archive file, which a task reads at once.
FILE_RECORDS = 15_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"

RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
          "fields map<string,string>, payload binary, payload_bytes long, payload_digest string")


def _lines(*lines: Column | str) -> Column:
    """Lines joined by CR LF, without those that are null."""
    return F.concat_ws(CRLF, *(F.lit(line) if isinstance(line, str) else line for line in lines))


def _record(kind: Column, record_id: Column, headers: list[Column], content_type: str, block: Column) -> Column:
    return F.concat(_lines("WARC/1.1", F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
                           *headers, f"Content-Type: {content_type}",
                           F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
                    F.lit(CRLF * 2), block)


def _numbered(rows: DataFrame, key: list[str], repeated: DataFrame) -> DataFrame:
    """``rows`` with ``copy``, which tells rows of equal ``key`` apart: 1, 2, and so on.

    ``repeated`` has the keys of several rows and their number, ``copies``. Such rows are equal, so
    one of each is taken and then repeated; only these rows are shuffled.
    """
    if repeated.isEmpty():
        return rows.withColumn("copy", F.lit(1))
    same = repeated.select(F.struct(*key).alias("same"), "copies")
    counted = rows.join(broadcast_if_small(same), F.struct(*key).eqNullSafe(F.col("same")), "left").drop("same")
    again = counted.where("copies is not null").groupBy(*key).agg(F.min("payload").alias("payload"), F.max("copies").alias("copies"))
    return counted.where("copies is null").drop("copies").withColumn("copy", F.lit(1)).unionByName(
        again.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")))


def write_captures(pages: DataFrame, path: str, scratch: Scratch) -> None:
    """Write one capture per row into gzipped archive files in the new folder ``path``.

    ``pages`` has ``page_id`` (long), ``url`` and ``payload`` (string, stored as UTF-8; null:
    empty). Of captures with equal payloads of LEAST_SHARED bytes or more, the one with the
    smallest page_id stores it, null last; of several, the one with the smallest URL, null first.
    Repeated rows are captures of their own. Control characters and spaces in a URL are written
    as %20; a null URL becomes ``about:blank``.
    """
    payload = F.coalesce("payload", F.lit(""))
    key = ["page_id", "url", "digest"]
    named = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    facts = scratch.write(named.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.octet_length("payload")).alias("size")), "facts")
    stored = facts.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min(F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")).alias("first"),
        F.sum("copies").alias("times")).where("times > 1").drop("times")
    stored = broadcast_if_small(scratch.write(stored, "stored"))
    rows = _numbered(named, key, scratch.write(facts.where("copies > 1").drop("size"), "repeated")).join(stored, "digest", "left")

    def name(page: Column, url: Column, copy: Column, kind: str) -> Column:
        # the URL comes last, as it may hold anything
        capture = F.concat_ws(" ", F.lit(kind), copy.cast("string"), "digest", F.coalesce(page.cast("string"), F.lit("-")),
                              F.coalesce(F.concat(F.lit("="), url), F.lit("-")))
        part = F.regexp_replace(F.md5(capture), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
        return F.concat(F.lit("<urn:uuid:"), part, F.lit(">"))

    own = lambda kind: name(F.col("page_id"), F.col("url"), F.col("copy"), kind)
    original = name(F.col("first.page_id"), F.col("first.url"), F.lit(1), "response")
    again = F.col("first").isNotNull() & (own("response") != original)
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    about = [header("WARC-Target-URI", url), header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    beside = [*about, header("WARC-Concurrent-To", own("response"))]
    http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                           header("Content-Length", F.octet_length("payload").cast("string"))), F.lit(CRLF * 2))
    response = _record(
        F.when(again, "revisit").otherwise("response"), own("response"),
        [*about, header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
         F.when(again, header("WARC-Refers-To", original)), F.when(again, f"WARC-Profile: {REVISIT_PROFILE}")],
        "application/http; msgtype=response", F.when(again, http).otherwise(F.concat(http, "payload")))
    request = _record(F.lit("request"), own("request"), beside, "application/http; msgtype=request",
                      F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{CRLF * 2}")))
    metadata = _record(F.lit("metadata"), own("metadata"), beside, "application/warc-fields",
                       F.concat(_lines(header("page-id", F.col("page_id").cast("string"))), F.lit(CRLF)))
    # a record ends with two empty lines, which is how the text writer can end each row
    rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write.option(
        "maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip", lineSep=CRLF * 2)


def _fields(text: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in text.decode("utf-8", "replace").split(CRLF) if ":" in line)
    return {key.strip().lower(): value.strip() for key, value in pairs}


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive file, gzipped as a whole, by record, or not at all."""
    file = gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        head = []
        while (line := file.readline()).strip():
            head.append(line)
        headers = _fields(b"".join(head))
        length = int(headers["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        kind, payload = headers.get("warc-type"), None
        record = {"record_id": headers.get("warc-record-id"), "record_type": kind, "refers_to": headers.get("warc-refers-to"),
                  "concurrent_to": headers.get("warc-concurrent-to"), "target_uri": headers.get("warc-target-uri")}
        if headers.get("content-type", "").startswith("application/http"):
            top, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(top.partition(b"\r\n")[2])
        else:
            fields = _fields(block) if headers.get("content-type") == "application/warc-fields" else {}
        if kind == "revisit":
            record |= {"payload_bytes": int(fields.get("content-length", 0)),
                       "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:")}
        elif kind == "response" and payload is not None:
            record |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
        yield record | {"fields": list(fields.items())}


def _parsed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text = pa.string()
    schema = pa.schema([("record_id", text), ("record_type", text), ("concurrent_to", text), ("refers_to", text),
                        ("target_uri", text), ("fields", pa.map_(text, text)), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", text)])
    for batch in rows:
        for data in batch.column(0):
            held, size = [], 0
            for record in parse_archive(data.as_py()):
                held.append(record)
                size += len(record.get("payload") or b"") + 500
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files under ``path``, one row each.

    HTTP headers and ``warc-fields`` are in ``fields``, by lower-case name. A response has
    its payload, size and SHA-256 as found in the file; a revisit has size and digest as its
    headers state them. Each file is read whole by one task, so files should be some 100 MB
    at most.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit, with the request and metadata beside it.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``; ``response``
    (fields, payload, payload_bytes, payload_digest); ``request`` and ``metadata``, arrays of
    the fields of each such record, empty if there is none. A record that names no response,
    or one that isn't there, belongs to no capture.
    """
    of = lambda kind: F.array_compact(F.collect_list(F.when(F.col("record_type") == kind, F.col("fields"))))
    beside = records.where("record_type in ('request', 'metadata')").groupBy(F.col("concurrent_to").alias("record_id")).agg(
        of("request").alias("request"), of("metadata").alias("metadata"))
    none = F.array().cast("array<map<string,string>>")
    return records.where("record_type in ('response', 'revisit')").join(beside, "record_id", "left").select(
        "record_id", "record_type", "target_uri", "refers_to",
        F.struct("fields", "payload", "payload_bytes", "payload_digest").alias("response"),
        F.coalesce("request", none).alias("request"), F.coalesce("metadata", none).alias("metadata"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive every page, read the archives back, and say how each capture was stored.

    ``pages`` has ``page_id`` (long), ``url`` and ``html``; other columns are ignored. Returns
    ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256, hexadecimal), ``record_type``
    (response or revisit), ``refers_to`` (page_id of the capture that holds the payload; null
    for a response) and ``target_uri``, one row per input row. Rows with a null or repeated page_id
    are archived like others. An empty table gives an empty table.
    """
    spark = pages.sparkSession
    with Scratch(spark, "archive") as scratch:
        path = f"{scratch.root}/archives"
        scratch.written.append(path)
        write_captures(pages.select("page_id", "url", F.col("html").alias("payload")), path, scratch)
        page_id = F.col("metadata")[0]["page-id"].cast("long")
        captures = scratch.write(assemble_captures(read_records(spark, path)).select(
            "record_id", page_id.alias("page_id"), "response.payload_bytes", "response.payload_digest", "record_type",
            F.col("refers_to").alias("original"), "target_uri"), "captures")
        originals = captures.join(captures.where("original is not null").select(F.col("original").alias("record_id")).distinct(),
                                  "record_id", "left_semi").select(F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"))
        return scratch.keep(captures.join(broadcast_if_small(scratch.write(originals, "originals")), "original", "left").select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"))
