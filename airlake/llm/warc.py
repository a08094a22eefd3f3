"""WARC archives: writing captures, reading records, and joining them into transactions.

A capture is three records: the request, the response (or a revisit, where
another capture holds the same payload) and the metadata.  Request and metadata
name the response in WARC-Concurrent-To, which is what assemble() joins on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.storage import stored

_DIGITS, _BASE32 = "0123456789abcdefghijklmnopqrstuv", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Records in one archive file: three for each capture.
RECORDS_PER_FILE = 1500

RECORD_SCHEMA = "record_id string, record_type string, concurrent_to string, target_uri string, payload_digest string, refers_to string, block binary"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a string or binary column: 40 hex digits in, 32 letters out."""
    digest = F.sha1(data.cast("binary"))
    # Ten hex digits are eight base-32 digits.
    parts = [F.lpad(F.lower(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32)), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _urn(kind: str, *parts: str) -> Column:
    text = F.md5(F.concat_ws("\n", F.lit(kind), *[F.coalesce(F.col(p).cast("string"), F.lit("-")) for p in parts]))
    return F.concat(
        F.lit("<urn:uuid:"), *[x for i, (at, n) in enumerate([(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]) for x in ([F.lit("-")] if i else []) + [F.substring(text, at, n)]], F.lit(">")
    )


def _record(kind: str | Column, headers: list[Column], block: Column) -> Column:
    """One record up to the end of its block; the writer adds the two line ends that close it."""
    head = [F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind), *headers]
    return F.concat(
        F.lit("WARC/1.1\r\n"), F.concat_ws("\r\n", *head, F.concat(F.lit("Content-Length: "), F.octet_length(block))), F.lit("\r\n\r\n"), block
    )


def write_captures(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write every page (page_id, url, html) as a capture, in gzip-compressed archives below path.

    Of pages with equal payloads of at least least_bytes, the one with the
    largest page_id is the response; the others are revisits, which name it and
    hold no payload.  Payloads are the html in UTF-8, null counting as empty.
    Pages without an id are always responses.  A null url is left out; line
    ends in a url become spaces.  Repeated rows give repeated records.
    """
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", " ").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    small = F.octet_length("html") < least_bytes
    holders = stored(
        pages.where(~small).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads"
    )
    revisits = pages.where(~small).select("page_id", "digest").join(holders, "digest").where("page_id < holder")
    # Stored, so that skewed digests are split and the payloads move by page_id alone.
    revisits = stored(revisits.select("page_id", "holder").distinct(), "revisits")
    pages = pages.join(revisits, "page_id", "left")

    capture = _urn("capture", "page_id")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    common = [line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url"))]
    again = F.col("holder").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"),
        F.when(again, F.lit("")).otherwise(F.col("html")),
    )
    response = _record(
        F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        [line("WARC-Record-ID", capture), *common, line("Content-Type", F.lit("application/http; msgtype=response")),
         line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
         F.when(again, line("WARC-Refers-To", _urn("capture", "holder")))],
        http,
    )
    request = _record(
        "request",
        [line("WARC-Record-ID", _urn("request", "page_id")), *common, line("WARC-Concurrent-To", capture), line("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
    )
    metadata = _record(
        "metadata",
        [line("WARC-Record-ID", _urn("metadata", "page_id")), *common, line("WARC-Concurrent-To", capture), line("Content-Type", F.lit("application/warc-fields"))],
        F.concat_ws("", line("page-id", F.col("page_id")), line("\r\nholder-id", F.col("holder")), F.lit("\r\n")),
    )
    records = pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive.  Each block ends where its Content-Length says, whatever it holds."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        head = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:] if ": " in x)
        at = end + 4 + int(head["Content-Length"])
        yield {
            "record_id": head.get("WARC-Record-ID"),
            "record_type": head.get("WARC-Type"),
            "concurrent_to": head.get("WARC-Concurrent-To"),
            "target_uri": head.get("WARC-Target-URI"),
            "payload_digest": (head.get("WARC-Payload-Digest") or "").removeprefix("sha1:") or None,
            "refers_to": head.get("WARC-Refers-To"),
            "block": data[end + 4 : at],
        }
        at += 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below path."""
    kinds = {"block": pa.binary()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = list(parse_records(data.as_py()))
                names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kinds.get(c, pa.string())) for c in names], names)

    files = spark.read.text(path, wholetext=True)
    return files.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: record_id, response, request, metadata.

    The response side holds responses and revisits.  A capture without a request
    or metadata record has null there; of several, the least is taken.  Requests
    and metadata whose response is missing give no row.
    """
    fields = F.struct("record_id", "record_type", "target_uri", "payload_digest", "refers_to", "block")
    answers = records.where(F.col("record_type").isin("response", "revisit")).select("record_id", fields.alias("response"))
    others = records.where(F.col("record_type").isin("request", "metadata")).where("concurrent_to is not null")
    pick = lambda kind: F.min(F.when(F.col("record_type") == kind, F.struct("record_id", "block"))).alias(kind)
    others = others.groupBy(F.col("concurrent_to").alias("record_id")).agg(pick("request"), pick("metadata"))
    return answers.join(others, "record_id", "left")


def http_header(block: Column, name: str) -> Column:
    """A header's value from an HTTP message, looked for in its head only."""
    head = F.substring_index(block.cast("string"), "\r\n\r\n", 1)
    return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}: ([^\r]*)", 1), F.lit(""))


def http_payload(block: Column) -> Column:
    """What follows an HTTP message's head, as binary."""
    head = F.substring_index(block.cast("string"), "\r\n\r\n", 1)
    return F.substring(block, F.octet_length(head) + 5, F.octet_length(block))


def payloads(captures: DataFrame) -> DataFrame:
    """record_id, record_type, target_uri, metadata, payload_bytes and payload_digest of
    every capture, and refers_to_metadata, that of the response a revisit names.

    Sizes and digests are taken from the payloads as they were read.  A revisit
    has those of its response, or null if the archives don't hold it.
    """
    payload = http_payload(F.col("response.block"))
    measured = captures.select("response.*", F.col("metadata.block").alias("metadata"), payload.alias("payload"))
    measured = measured.select(
        "record_id", "record_type", "target_uri", "refers_to", "metadata",
        F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    measured = stored(measured, "captures")
    own = measured.where("record_type = 'response'").withColumn("refers_to_metadata", F.lit(None).cast("binary"))
    held = own.select(F.col("record_id").alias("refers_to"), F.col("metadata").alias("refers_to_metadata"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    again = measured.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(held, "refers_to", "left")
    return own.unionByName(again).drop("refers_to")
