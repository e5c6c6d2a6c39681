"""WARC archives that hold each payload once: repeats become revisit records.

Which record keeps a payload is decided on headers alone, so pages are shuffled once. Archives
are gzip files that each task writes and reads from start to end, one record in memory at a
time.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, prepare, stored, text_bytes

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"
RECORD_SCHEMA = ("record_id string, record_type string, page_id string, url string, "
                 "refers_to_record string, payload_bytes long, payload_digest string")


def base32(hex_digest: F.Column) -> F.Column:
    """Base32 of a digest in hex whose length is a multiple of 5 digits (SHA-1 has 40)."""
    letters = []
    for start in range(1, 41, 5):
        bits = F.conv(F.substring(hex_digest, start, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            place = F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1
            letters.append(F.substring(F.lit(BASE32), place, F.lit(1)))
    return F.concat(*letters)


def _field(name: str, value: F.Column) -> F.Column:
    """A header line, or null (no line) for a null value."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", "%0A")
    return F.concat(F.lit(f"{name}: "), clean)


def _record_urn(row_id: F.Column, run: str) -> F.Column:
    digest = F.md5(F.concat(F.lit(run), row_id.cast("string")))
    dashed = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), dashed, F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_payload: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Writes one WARC record per row of ``pages`` to new gzip files in folder ``path``.

    Of rows with equal payloads of at least ``min_payload`` bytes, the one with the smallest
    page id (null last; of several, one) is written as a response and the others as revisits of
    it, without the payload. Null html counts as empty. Headers, dates and record ids are new
    in each run; line breaks in urls are percent-encoded.
    """
    prepare(pages.sparkSession)
    run = uuid.uuid4().hex
    rows = pick(pages, page_id=id_col, url=url_col, html=html_col)
    heads = stored(rows.select("row_id", "page_id", "url", F.octet_length(text_bytes("html")).alias("size"),
                               F.sha1(text_bytes("html")).alias("digest"))
                   .where(F.col("size") >= min_payload))
    first = F.min(F.struct(F.col("page_id").isNull().alias("none"), "page_id", "row_id", "url"))
    originals = stored(heads.groupBy("digest").agg(first.alias("first"), F.count("*").alias("times"))
                       .where("times > 1"))
    revisits = (heads.join(originals, "digest").where("row_id <> first.row_id")
                .select("row_id", F.col("first.row_id").alias("original"),
                        F.col("first.url").alias("original_url")))

    html = F.coalesce("html", F.lit(""))
    again = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.octet_length(html).cast("string"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, html))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.when(again, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        _field("WARC-Record-ID", _record_urn(F.col("row_id"), run)),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                          "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.coalesce("url", F.lit("about:blank"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.sha1(text_bytes("html"))))),
        F.when(again, F.lit(f"WARC-Profile: {PROFILE}")),
        _field("WARC-Refers-To", F.when(again, _record_urn(F.col("original"), run))),
        _field("WARC-Refers-To-Target-URI", F.when(again, F.col("original_url"))),
        _field("Page-ID", F.col("page_id")),
        F.lit("Content-Type: application/http; msgtype=response"),
        _field("Content-Length", F.octet_length(block)))
    # A record ends with two line breaks: the writer adds them as its line separator.
    (rows.join(revisits, "row_id", "left").select(F.concat(head, F.lit(END), block))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def records(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record in lines cut at line feeds."""
    for line in lines:
        fields: dict[str, str] = {}
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        for line in lines:
            if line == b"\r":
                break
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        parts, got = [], 0
        while got < length + 2:  # the block and the line break after it
            parts.append(next(lines))
            got += len(parts[-1]) + 1
        next(lines)
        yield fields, b"\n".join(parts)[:length]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip archives in ``path``: :data:`RECORD_SCHEMA`.

    Size and digest are those of the payload as read; a revisit has no payload, so its size is
    null and its digest the one in its header. A file is read by one task, in order.
    """
    def parsed(batches):
        lines = (line.as_py() for batch in batches for line in batch.column(0))
        found = []
        for fields, block in records(lines):
            kind = fields["warc-type"]
            size, digest = None, fields.get("warc-payload-digest", "").removeprefix("sha1:")
            if kind == "response":
                payload = block.partition(b"\r\n\r\n")[2]
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            found.append((fields["warc-record-id"], kind, fields.get("page-id"),
                          fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, digest))
            if len(found) == 1000:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parsed, RECORD_SCHEMA)


def _batch(found: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    kinds = [pa.int64() if name == "payload_bytes" else pa.string() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)


def resolve_revisits(found: DataFrame) -> DataFrame:
    """``found`` (as :func:`read_archives` returns it) with revisits resolved: payload size of
    the response they refer to, and its page id as ``refers_to`` (null for responses)."""
    found = stored(found)
    originals = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("original_bytes"))
    revisits = (found.where("record_type = 'revisit'").join(originals, "refers_to_record", "left")
                .withColumn("payload_bytes", F.col("original_bytes")).drop("original_bytes"))
    responses = found.where("record_type <> 'revisit'").withColumn("refers_to", F.lit(None).cast("string"))
    return responses.unionByName(revisits)
