"""WARC archives of crawled pages, in which a repeated payload is stored once.

Records are UTF-8 text, so Spark's own text writer produces the archives, with the blank lines
that end a record as its separator; any file system that Spark can write is fine. Of the pages
with one payload, the one with the largest page_id is stored as a response and the others as
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from idmend.llm.inputs import read_table
from idmend.session import new_run_dir

#: Records per archive file: bounds what one task holds when an archive is read back.
RECORDS_PER_FILE = 1000
RECORD_ID = "urn:page:"
_CRLF = "\r\n"
_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes: five hex digits make four base32 digits."""
    sha = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(sha, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Pages with ``payload``, ``digest``, and ``refers_to``: the response's page_id, null for responses.

    A null html is an empty payload. Rows that repeat the largest page_id are all responses. A
    null page_id is a response only if the payload has no other.
    """
    headed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    headed = headed.withColumn("digest", payload_digest(F.col("payload")))
    # One row per payload, combined before the shuffle; a payload shared by many pages is a
    # skewed key on the left side only, which adaptive execution splits.
    originals = headed.groupBy("digest").agg(F.max("page_id").alias("original"))
    return (
        headed.join(originals, "digest")
        .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
        .drop("original")
    )


def _record(written_at: str) -> Column:
    """The text of one WARC record, without the blank lines that end it."""

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(_HTTP), line("Content-Length", F.octet_length("payload").cast("string")), F.lit(_CRLF)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    return F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), page, F.lit(">"))),
        line("WARC-Date", F.lit(written_at)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, line("WARC-Profile", F.lit(_PROFILE))).otherwise(""),
        F.coalesce(line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to"), F.lit(">"))), F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_CRLF),
        block,
    )


def write_archives(pages: DataFrame, path: str, written_at: dt.datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under the new folder ``path``."""
    moment = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = resolve_revisits(pages).select(_record(moment).alias("value"))
    writer = records.write.option("lineSep", _CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("compression", "gzip").text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and HTTP body of each record of a gzipped archive, decompressed as it is read."""
    archive = gzip.GzipFile(fileobj=io.BytesIO(content))
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        yield headers, block.partition(b"\r\n\r\n")[2]


def _page_of(uri: str | None) -> int | None:
    page = (uri or "").strip("<>").removeprefix(RECORD_ID)
    return int(page) if page and page != "none" else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for headers, body in parse_archive(content.as_py()):
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                response = headers["warc-type"] == "response"
                if response and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                    raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
                rows.append(
                    {
                        "page_id": _page_of(headers["warc-record-id"]),
                        "payload_bytes": len(body) if response else None,
                        "payload_digest": digest,
                        "record_type": headers["warc-type"],
                        "refers_to": _page_of(headers.get("warc-refers-to")),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    Every stored payload is checked against its digest. A revisit record has no payload of its
    own; its size is that of the response it refers to.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    records = files.select("content").mapInArrow(_read, schema)
    sizes = (
        records.filter("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.max("payload_bytes").alias("original_bytes"))
    )
    return records.join(sizes, "payload_digest").select(
        "page_id",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of the corpus under the shared work folder and read the archives back."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
