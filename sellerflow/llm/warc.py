"""Web archives with repeated payloads written once.

Only headers (ids, digests, lengths) are shuffled by payload digest to find the
original response of each payload.  Each page then becomes one WARC/1.1 record:
a full response, or a revisit that refers to it and carries no payload.

The archives are written by Spark's text writer, whose line separator is the
blank lines that end a record, so any storage that Spark reaches will do and a
lost executor leaves no half file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
# Readers take an archive as a whole, so none holds more records than this.
ARCHIVE_RECORDS = 10_000


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base32: 160 bits are 4 times 8 digits of 5 bits."""
    digest = F.sha1(payload)
    eights = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*eights), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds refers_to to ``headers(page_id, payload_key, payload_bytes)``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest
    page_id is the response (null) and the others refer to it.  Repeated rows of a
    page become one.  A page without an id refers to the response, or is it if no
    page of the group has an id."""
    originals = (
        headers.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_key")
        .agg(F.max("page_id").alias("refers_to"))
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to"))
    return headers.distinct().join(originals, "payload_key", "left").withColumn("refers_to", refers)


def _header(name: str, value: Column) -> Column:
    """A header line; nothing when the value is null.  Line breaks cannot occur in it."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "), F.lit("\r\n")), F.lit(""))


def warc_records(pages: DataFrame, date: str, min_bytes: int = 0) -> DataFrame:
    """A WARC record, as ``record``, without its end, per row of ``pages(page_id, url, html)``.

    The payload is the html in UTF-8; null counts as empty.  ``date`` is the
    WARC-Date of the fresh headers."""
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select(
        "page_id", "url", payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("payload_key")
    )
    headers = keyed.select("page_id", "payload_key", F.octet_length("payload").cast("long").alias("payload_bytes"))
    resolved = resolve_revisits(headers, min_bytes).withColumnsRenamed({"page_id": "id", "payload_key": "key"})
    joined = keyed.join(
        resolved, keyed["page_id"].eqNullSafe(resolved["id"]) & (keyed["payload_key"] == resolved["key"])
    )
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(END),
    )
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("payload")))
    urn = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    anonymous = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    return joined.select(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            _header("WARC-Type", F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))),
            _header("WARC-Record-ID", F.coalesce(urn(F.col("page_id")), anonymous)),
            _header("WARC-Date", F.lit(date)),
            _header("WARC-Target-URI", F.col("url")),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))),
            _header("WARC-Refers-To", urn(F.col("refers_to"))),
            _header("WARC-Profile", F.when(is_revisit, F.lit(REVISIT_PROFILE))),
            _header("Content-Type", F.lit("application/http; msgtype=response")),
            _header("Content-Length", F.octet_length(block).cast("string")),
            F.lit("\r\n"),
            block,
        ).alias("record")
    )


def write_archives(
    pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", min_bytes: int = 0
) -> None:
    """Writes ``pages(page_id, url, html)`` as gzipped WARC files to the new folder ``path``."""
    writer = warc_records(pages, date, min_bytes).write.option("maxRecordsPerFile", ARCHIVE_RECORDS)
    writer.option("lineSep", END).option("compression", "gzip").text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode().split("\r\n")
        fields = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines[1:])}
        start = head_end + 4
        at = start + int(fields["content-length"])
        yield fields, data[start:at]
        at += len(END)


def _page(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:") : -1]) if urn and urn.startswith("<urn:page:") else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record: page_id, payload_bytes and payload_digest (of the full
    payload, for revisits too), record_type and refers_to (page_id, for revisits).

    A payload that does not match its digest or length raises an error."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_archive(gzip.decompress(content)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "response" and (
                        len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
                    ):
                        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
                    page, refers = _page(fields["warc-record-id"]), _page(fields.get("warc-refers-to"))
                    rows.append((page, size, digest, fields["warc-type"], refers))
                out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(records, RECORDS)
