"""Write page captures as WARC records and assemble them again, one nested row per capture.

A capture is a request, a response (or a revisit, if its payload is already
archived) and a metadata record. Request and metadata name the response they
belong to in WARC-Concurrent-To.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.storage import stored
from fareflow.session import scratch_path
from fareflow.sources.tables import read_table

RECORD = ("record_id string, concurrent_to string, type string, uri string, refers_to string, payload_bytes long,"
          " payload_digest string, payload binary, page_id long")
RECORDS_PER_FILE = 6_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of a string column: 32 digits of 5 bits, 4 to every 5 hexadecimal digits."""
    digits = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(F.substring(F.sha1(data), i * 5 + 1, F.lit(5)), 16, 10).cast("int"))
    letters = F.transform(digits, lambda v: F.concat(*[
        F.substring(F.lit(BASE32), F.shiftright(v, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]))
    return F.array_join(letters, "")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write three WARC records per row of page_id, url and html to gzip files under ``path``.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the smallest
    page_id becomes the response and the others revisits without payload.
    A null html is an empty payload. Rows without a page_id are always responses.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("uri"),
                        payload.alias("payload"), F.octet_length(payload).alias("n"), F.sha1(payload).alias("sha1"))
    rows = rows.withColumn("capture", F.concat_ws(":", F.lit("urn:capture"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
                                                  F.hex(F.xxhash64("uri", "sha1"))))
    first = stored(rows.where(f"page_id IS NOT NULL AND n >= {min_bytes}").groupBy("sha1").agg(
        F.min(F.struct("page_id", "capture")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("sha1", F.col("first.capture").alias("original")), "first-captures")
    rows = rows.join(first, "sha1", "left")
    again = F.col("page_id").isNotNull() & (F.col("n") >= min_bytes) & (F.col("original") != F.col("capture"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n").cast("string"),
                    F.lit("\r\n\r\n"))

    def record(kind: Column, suffix: str, media: str, block: Column, extra: Column) -> Column:
        return F.concat(
            F.lit("WARC/1.0\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <"), F.col("capture"), F.lit(suffix + ">\r\nWARC-Date: "),
            F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\nWARC-Target-URI: "), F.col("uri"), extra,
            F.lit(f"\r\nContent-Type: {media}\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)

    beside = F.concat(F.lit("\r\nWARC-Concurrent-To: <"), F.col("capture"), F.lit(">"))
    digest = F.concat(F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload")))
    revisit = F.concat(digest, F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                                     "\r\nWARC-Refers-To: <"), F.col("original"), F.lit(">"))
    records = F.array(
        record(F.lit("request"), ":request", "application/http; msgtype=request",
               F.concat(F.lit("GET "), F.col("uri"), F.lit(" HTTP/1.1\r\n\r\n")), beside),
        F.when(again, record(F.lit("revisit"), "", "application/http; msgtype=response", http, revisit)).otherwise(
            record(F.lit("response"), "", "application/http; msgtype=response", F.concat(http, F.col("payload")), digest)),
        record(F.lit("metadata"), ":metadata", "application/warc-fields",
               F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")), beside))
    # A record ends with two line ends, so the text writer's separator completes it.
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


class _Unzipped(io.RawIOBase):
    """Reads gzip data of one or more members piece by piece."""

    def __init__(self, data: bytes):
        self.rest, self.zip = memoryview(data), zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        got = b""
        while not got and (len(self.rest) or self.zip.unconsumed_tail):
            piece = self.zip.unconsumed_tail or self.rest[:1 << 16]
            if not self.zip.unconsumed_tail:
                self.rest = self.rest[1 << 16:]
            got = self.zip.decompress(piece, len(out))
            if self.zip.eof:
                self.rest = memoryview(self.zip.unused_data + bytes(self.rest)) if self.zip.unused_data else self.rest
                self.zip = zlib.decompressobj(31)
        out[:len(got)] = got
        return len(got)


def _headers(file) -> dict[str, str]:
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records_of(data: bytes, keep_payload: bool) -> Iterator[dict]:
    """The records of one archive file, plain or gzip."""
    file = io.BufferedReader(_Unzipped(data), 1 << 16) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(file)
        body = io.BytesIO(file.read(int(head.get("content-length", 0))))
        row = {"record_id": head.get("warc-record-id"), "concurrent_to": head.get("warc-concurrent-to"), "type": head.get("warc-type"),
               "uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to")}
        if row["type"] in ("response", "revisit"):
            body.readline()
            http = _headers(body)
            payload = body.read()
            if row["type"] == "response":
                row |= {"payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                        "payload": payload if keep_payload else None}
            else:
                row |= {"payload_bytes": int(http.get("content-length", 0)),
                        "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:")}
        elif row["type"] == "metadata":
            number = _headers(body).get("page-id")
            row["page_id"] = int(number) if number else None
        yield row


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """All records of the archives under ``path``, one row each. Payload size and digest are taken from the payload itself."""
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[part.split()[1]]) for n, part in zip(names, RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for row in records_of(content.as_py(), keep_payload):
                    held.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture: page_id and the structs capture, request and metadata.

    A missing request or metadata record is null. A capture archived several
    times gives as many rows. Records that belong to no response are left out.
    """
    whole = F.struct(*records.columns)
    main = F.col("type").isin("response", "revisit")
    joined = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("id")).agg(
        F.max(F.when(main, whole)).alias("capture"), F.max(F.when(F.col("type") == "request", whole)).alias("request"),
        F.max(F.when(F.col("type") == "metadata", whole)).alias("metadata"), F.count_if(main).alias("copies"))
    return joined.where("copies > 0").select(
        F.col("metadata.page_id").alias("page_id"), "capture", "request", "metadata",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list every capture's payload and record type."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    captures = assemble_captures(read_archives(spark, path, keep_payload=False))
    return captures.select(
        "page_id", "capture.payload_bytes", "capture.payload_digest", F.col("capture.type").alias("record_type"),
        F.expr("try_cast(regexp_extract(capture.refers_to, 'urn:capture:(-?[0-9]+):', 1) AS long)").alias("refers_to"))
