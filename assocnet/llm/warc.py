"""Write web records as WARC archives that hold each payload once, and read archives back.

Only headers are shuffled to find equal payloads: all records of a digest meet,
the last one stays the response, and the others become revisit records that
refer to it. Then payloads join their new headers by record, so that a page
copied a million times is no hot key. Spark's text writer stores the archives:
its line separator is the end of a WARC record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.llm.text import read_table, stored
from assocnet.session import checkpoint_dir

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
ARCHIVE_BYTES = 64 << 20  # payloads of one archive file, about
BATCH_BYTES = 16 << 20  # payloads that a reading task passes on at a time

RECORDS = (
    "record_id string, record_type string, uri string, warc_date string, refers_to string, "
    "payload_digest string, payload_bytes long, complete boolean"
)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest of binary data as WARC headers state it: 32 signs, four for each five hexadecimal digits."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    part = lambda k: F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*map(part, range(8))), digits, BASE32)


def resolve_revisits(heads: DataFrame) -> DataFrame:
    """The response that every record repeats: record_id, payload_digest, refers_to and its address as refers_to_uri.

    `heads` has record_id, uri, payload_digest, payload_bytes and has_payload.
    Of the records with a payload of the same digest and length the one with the
    largest id is the response; its refers_to is null. Records without a payload
    are revisits already; if no payload is left for them, they keep no reference.
    Rows that repeat an id and a payload get one result.
    """
    same = ["payload_digest", "payload_bytes"]
    kept = F.max(F.when(F.col("has_payload"), F.struct("record_id", "uri"))).alias("kept")
    originals = heads.groupBy(*same).agg(kept)
    again = ~F.col("has_payload") | (F.col("record_id") != F.col("kept.record_id"))
    return (
        heads.groupBy("record_id", *same).agg(F.max("has_payload").alias("has_payload"))
        .join(originals, same)
        .select(
            "record_id", "payload_digest", (~again).alias("is_response"),
            F.when(again, F.col("kept.record_id")).alias("refers_to"), F.when(again, F.col("kept.uri")).alias("refers_to_uri"),
        )
    )


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a null value has no line."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in fields])


def write_archives(records: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write records to the new folder `path` as gzip WARC 1.1 files in which each payload stands once.

    `records` has record_id, of any type with an order; uri; and payload, text
    or binary. With the columns payload_digest and payload_bytes as well, a null
    payload marks a revisit read from an older archive; without them it is an
    empty payload. Each row makes one record. Blanks and control characters of an
    address are written as %20, and a null address has no header line. Other
    columns are dropped.
    """
    payload = F.col("payload").cast("binary")
    if "payload_digest" in records.columns:
        digest = F.coalesce(F.when(payload.isNotNull(), sha1_base32(payload)), "payload_digest")
        size = F.coalesce(F.octet_length(payload).cast("long"), "payload_bytes")
    else:
        payload = F.coalesce(payload, F.lit("").cast("binary"))
        digest, size = sha1_base32(payload), F.octet_length(payload).cast("long")
    uri = F.regexp_replace(F.col("uri"), r"[\x00-\x20\x7F]", "%20")
    whole = records.select("record_id", uri.alias("uri"), digest.alias("payload_digest"), size.alias("payload_bytes"), payload.alias("payload"))
    heads = stored(whole.withColumn("has_payload", F.col("payload").isNotNull()).drop("payload"), "warc-headers")
    total = heads.agg(F.sum("payload_bytes")).first()[0] or 0

    name = lambda column: F.concat(F.lit("<urn:record:"), F.col(column).cast("string"), F.lit(">"))
    is_response = F.col("is_response")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}"), _lines(("Content-Length", F.col("payload_bytes").cast("string"))), F.lit(END)
    )
    body = F.when(is_response, F.col("payload").cast("string")).otherwise("")
    length = F.octet_length(http) + F.octet_length(body)
    header = _lines(
        ("WARC-Type", F.when(is_response, "response").otherwise("revisit")),
        ("WARC-Record-ID", name("record_id")),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Refers-To", name("refers_to")),
        ("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        ("WARC-Profile", F.when(~is_response, PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", length.cast("string")),
    )
    files = max(1, math.ceil(total / archive_bytes))
    (
        whole.repartition(files, "record_id")
        .join(resolve_revisits(heads), ["record_id", "payload_digest"])
        .select(F.concat(F.lit(f"WARC/1.1{END}"), header, F.lit(END), http, body))
        .write.option("lineSep", END * 2).option("compression", "gzip").text(path)
    )


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive file, plain or gzip, in the order of RECORDS, with the payload at the end."""
    file = io.BytesIO(data)
    file = gzip.GzipFile(fileobj=file) if data[:2] == b"\x1f\x8b" else file
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields.get("content-length", 0))
        block = file.read(size)
        payload, stated = block, None
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            stated = next((int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
        reference = lambda key: (fields.get(key) or "").removeprefix("<").removesuffix(">").removeprefix("urn:record:") or None
        if fields.get("warc-type") == "revisit":
            digest, length, payload = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, stated, None
        else:
            digest, length = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        yield (
            reference("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-date"),
            reference("warc-refers-to"), digest, length, len(block) == size, payload,
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files in a folder, plain or gzip; one task reads a file.

    Returns the columns of RECORDS and, if asked for, payload. Length and digest
    of a response are those of the payload as read; a revisit has those that it
    states, and no payload. complete is false for a record that the file's end
    cuts short.
    """
    schema = RECORDS + ", payload binary" * payloads
    types = [pa.string()] * 6 + [pa.int64(), pa.bool_()] + [pa.binary()] * payloads
    names = [x.split()[0] for x in schema.split(", ")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in parse_archive(content.as_py()):
                    rows.append(record)
                    held += 200 + len(record[-1] or b"") * payloads
                    if held > BATCH_BYTES:
                        yield made()
                        rows, held = [], 0
                if rows:
                    yield made()

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives under the shared checkpoint folder and return what the archives hold of each page."""
    pages = read_table(spark, folder, "pages")
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), path)
    as_id = lambda column: F.col(column).cast(pages.schema["page_id"].dataType)
    return read_archives(spark, path, payloads=False).select(
        as_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", as_id("refers_to").alias("refers_to")
    )
