"""Archive round trips, with payloads that look like records themselves."""

import gzip
import hashlib

from tickline.llm.warc import archived_pages, assemble_captures, parse_archive, read_records

SCHEMA = "page_id long, url string, html string, payload string, digest string"
LONG = "<p>é</p>" * 40
PAGES = [(5, "http://a.example/x y\r\nWARC-Type: response", LONG), (3, None, LONG), (9, "", LONG), (1, "u", None), (2, "u", ""),
         (4, "u", "short"), (6, "u", "short"), (7, "u", "x\r\n\r\nWARC/1.1\r\nWARC-Type: request\r\nContent-Length: 5\r\n\r\n" * 9),
         (8, "u", "\r\n\r\n"), (10, "u", "x" * 99), (11, "u", "x" * 99), (12, "u", "y" * 100), (13, "u", "y" * 100),
         (14, "u", "\x00\n" * 70000)]


def test_pages_survive_the_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x", None) for p in PAGES], SCHEMA).repartition(3)
    got = {r.page_id: tuple(r)[1:5] for r in archived_pages(pages).collect()}
    expected = {}
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min(i for i, _, other in PAGES if (other or "") == (html or ""))
        again = len(data) >= 100 and first < page_id
        expected[page_id] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)
    assert got == expected


def test_every_row_is_archived_whatever_its_id(spark):
    rows = [(1, "u", LONG), (1, "u", LONG), (1, "v", LONG), (1, "u", "other"), (1, "u", "other"), (None, "u", LONG), (None, None, LONG),
            (None, "u", LONG), (None, "u", "n" * 200), (None, "u", "n" * 200), (2, "u", LONG), (None, None, None), (None, None, None)]
    pages = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA).repartition(4)
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(pages).collect()]
    size = len(LONG.encode())
    expected = [(1, size, "response", None), (1, size, "revisit", 1), (1, size, "revisit", 1), (2, size, "revisit", 1),
                *[(None, size, "revisit", 1)] * 3, (1, 5, "response", None), (1, 5, "response", None),
                (None, 200, "response", None), (None, 200, "revisit", None), (None, 0, "response", None), (None, 0, "response", None)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert archived_pages(pages.limit(0)).count() == 0


def _record(kind, name, block, *headers, content_type="application/http"):
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Type: {content_type}",
            f"Content-Length: {len(block)}", *headers]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_records_of_other_writers_join_in_any_order(spark, tmp_path):
    """Made-up records: one gzip member each, spread over two files, with a lone request."""
    beside = "WARC-Concurrent-To: <r1>"
    response = b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n\xff\x00payload"
    files = [[_record("metadata", "m1", b"a: 1\r\n", beside, content_type="application/warc-fields"), _record("request", "q2", b"GET / HTTP/1.1\r\n\r\n")],
             [_record("warcinfo", "i", b"software: x\r\n", content_type="application/warc-fields"), _record("response", "r1", response),
              _record("request", "q1", b"GET / HTTP/1.1\r\nHost: h\r\n\r\n", beside), _record("response", "r2", response)]]
    for i, records in enumerate(files):
        (tmp_path / f"{i}.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert len(list(parse_archive(b"".join(files[1])))) == 4
    rows = {r.record_id: r for r in assemble_captures(read_records(spark, str(tmp_path))).collect()}
    assert set(rows) == {"<r1>", "<r2>"} and bytes(rows["<r1>"].response.payload) == b"\xff\x00payload"
    assert rows["<r1>"].request == [{"host": "h"}] and rows["<r1>"].metadata == [{"a": "1"}]
    assert rows["<r2>"].request == [] and rows["<r2>"].metadata == []
