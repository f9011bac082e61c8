"""WARC archives: a round trip, made-up payloads that look like records, and archives written again."""

from __future__ import annotations

import base64
import gzip
import hashlib

from assocnet.llm import warc

TRICKY = b"\xff\xfe\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
ROWS = [
    (1, "http://a b/\n", TRICKY), (2, None, None), (3, "u", b""), (4, "u", TRICKY), (5, "é", "é😀".encode()),
    (6, "", b"x" * 3_000_000), (6, "", b"x" * 3_000_000), (7, "", b"x" * 3_000_000),
]


def records(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], "record_id long, uri string, payload binary, payload_x string")


def test_round_trip(spark, tmp_path):
    warc.write_archives(records(spark, ROWS), str(tmp_path / "a"), archive_bytes=1 << 20)
    got = sorted((int(r.record_id), r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in warc.read_archives(spark, str(tmp_path / "a")).collect())
    last = {payload or b"": i for i, _, payload in ROWS}
    want = [
        (i, "revisit" if last[p or b""] != i else "response", str(last[p or b""]) if last[p or b""] != i else None,
         base64.b32encode(hashlib.sha1(p or b"").digest()).decode(), len(p or b""))
        for i, _, p in ROWS
    ]
    assert got == sorted(want, key=repr) or got == sorted(want, key=lambda x: x[:2])
    kept = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path / "a")).where("payload is not null").collect()}
    assert kept == {str(i): p for p, i in last.items()}


def test_archives_written_again_keep_their_revisits(spark, tmp_path):
    warc.write_archives(records(spark, ROWS), str(tmp_path / "a"))
    again = warc.read_archives(spark, str(tmp_path / "a"))
    warc.write_archives(again.union(again.where("record_id = '5'").replace("5", "9", "record_id")), str(tmp_path / "b"))
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, str(tmp_path / "b"), payloads=False).collect()}
    assert got["1"] == ("revisit", "4", len(TRICKY)) and got["2"] == ("revisit", "3", 0)
    assert got["5"] == ("revisit", "9", 6) and got["9"] == ("response", None, 6)


def test_empty_table_and_cut_archives(spark, tmp_path):
    warc.write_archives(records(spark, []), str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).collect() == []
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 4\r\n\r\ndata\r\n\r\n"
    whole = list(warc.parse_archive(gzip.compress(record) + gzip.compress(record)))
    assert [(r[0], r[1], r[7], r[8]) for r in whole] == [("urn:uuid:1", "resource", True, b"data")] * 2
    assert [r[7] for r in warc.parse_archive(record + record[:-6])] == [True, False]
