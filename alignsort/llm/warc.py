"""Write pages as deduplicated WARC archives, and read such archives.

Pages whose payload digest equals an earlier page's become ``revisit`` records, which
carry headers only and name the original ``response`` record.  Only headers (id, digest,
length) are shuffled by digest to find the originals.  The revisits found are written as a table and
joined to the pages by id, so a page that a third of the crawl repeats gathers no payloads.  Spark's text writer produces the archives:
each row is one record, and the row separator is the blank line that ends a WARC record.
So archives go to any storage that Spark can write, and a lost task is simply redone.

The format is that of the WARC 1.1 specification.  Digests are SHA-1 in base32.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignsort.llm.text import text_of
from alignsort.operators.ordering import pin

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 2_000
FILE_BYTES = 1 << 30  # payload bytes that a file holds at most, unless one record is larger
READ_BYTES = 16 << 20  # payload bytes that a reader hands on at a time
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload_digest string, "
    "refers_to_record string, payload binary"
)


def sha1_base32(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base32, 32 characters without padding.

    ``conv`` writes base 32 with the digits 0-9 and A-V, which are mapped to the base32
    alphabet; 10 hexadecimal digits make exactly 8 of them.
    """
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def record_types(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``payload_digest, payload_bytes, original_id``; the last is null for responses.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    ``page_id`` is the original, and the others revisit it.
    """
    payload = text_of("html").cast("binary")
    known = pages.select(
        "page_id", "url", "html", sha1_base32(payload).alias("payload_digest"), F.octet_length(payload).cast("bigint").alias("payload_bytes")
    )
    key = ["page_id", "payload_digest"]
    headers = known.filter(F.col("payload_bytes") >= least_bytes).select(*key)
    originals = (
        headers.groupBy("payload_digest")
        .agg(F.min("page_id").alias("original_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    revisits = headers.join(originals, "payload_digest").filter("page_id <> original_id").select(*key, "original_id").distinct()
    return known.join(pin(revisits, "revisits"), key, "left")


def _record_id(page_id: Column) -> Column:
    """A UUID in URN form, derived from the page's id so that revisits can name it."""
    digest = F.md5(F.concat(F.lit("page "), page_id.cast("string")).cast("binary"))
    cuts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    a, b, c, d, e = cuts
    return F.concat(F.lit("<urn:uuid:"), a, F.lit("-"), b, F.lit("-3"), c, F.lit("-8"), d, F.lit("-"), e, F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing when the value is null; line breaks in it are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def warc_records(typed: DataFrame, date: Column) -> DataFrame:
    """One column ``value``: each page as a WARC record without its closing blank line."""
    revisit = F.col("original_id").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _field("Content-Length", F.col("payload_bytes")),
        F.lit("\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, text_of("html")))
    fields = [
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("original_id")))),
        _field("X-Page-ID", F.col("page_id")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
    ]
    whole = typed.select(block.alias("block"), F.concat(F.lit("WARC/1.1\r\n"), *fields).alias("fields"))
    return whole.select(
        F.concat("fields", _field("Content-Length", F.octet_length("block")), F.lit("\r\n"), "block").alias("value")
    )


def _size_classes(largest: int, records_per_file: int, file_bytes: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of payload sizes, ``(above, up to, records per file)``, that cover sizes up to ``largest``.

    No file of a range can pass ``file_bytes``, except where one record does so alone.
    """
    above, records = -1, records_per_file
    while above < largest:
        up_to = file_bytes // records if records > 1 else max(largest, file_bytes)
        yield above, up_to, records
        above, records = up_to, max(1, records // 16)


def write_warc(
    pages: DataFrame,
    path: str,
    date: Column | None = None,
    least_bytes: int = 0,
    records_per_file: int = RECORDS_PER_FILE,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files in the new folder ``path``.

    A null ``html`` is an empty payload, and a null ``url`` leaves its header line out.  Rows
    that repeat a ``page_id`` become records with the same id.  ``date`` is every record's
    WARC-Date, by default the current time.  A file holds at most ``records_per_file`` records and
    ``file_bytes`` of payloads, as a packed file must stay below 2 GB to be read.  So large pages go to
    files of their own with fewer records; a page above ``file_bytes`` fills a file alone.  Each file is
    one gzip stream; tools that expect a stream per record need it unpacked first.
    Fails when ``path`` exists.
    """
    date = F.current_timestamp() if date is None else date
    typed = record_types(pages, least_bytes)
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    for above, up_to, records in _size_classes(largest, records_per_file, file_bytes):
        sized = typed.filter((F.col("payload_bytes") > above) & (F.col("payload_bytes") <= up_to))
        warc_records(sized, date).write.mode("errorifexists" if above < 0 else "append").option(
            "lineSep", RECORD_END
        ).option("maxRecordsPerFile", records).text(path, compression="gzip")


def parse_archive(packed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, packed or not, one at a time; blocks are cut by Content-Length."""
    is_gzip = packed.read(2) == b"\x1f\x8b"
    packed.seek(0)
    archive = io.BufferedReader(gzip.GzipFile(fileobj=packed) if is_gzip else packed)
    while archive.readline():  # the version line
        lines = iter(archive.readline, b"\r\n")
        fields = dict(line.decode().removesuffix("\r\n").split(": ", 1) for line in lines)
        yield fields, archive.read(int(fields["Content-Length"]))
        archive.read(len(RECORD_END))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``, with the columns of ``RECORD_SCHEMA``.

    ``payload`` is null for revisits.  One task reads a file, which it unpacks record by record.
    """
    names = ("WARC-Record-ID", "WARC-Type", "X-Page-ID", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Refers-To")

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        record, kind, page, url, digest, refers, payload = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(record, pa.string()),
                pa.array(kind, pa.string()),
                pa.array([p and int(p) for p in page], pa.int64()),
                pa.array(url, pa.string()),
                pa.array([d.removeprefix("sha1:") for d in digest], pa.string()),
                pa.array(refers, pa.string()),
                pa.array(payload, pa.binary()),
            ],
            ["record_id", "record_type", "page_id", "url", "payload_digest", "refers_to_record", "payload"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, block in parse_archive(pa.BufferReader(content.as_buffer())):
                    payload = block[block.index(b"\r\n\r\n") + 4 :] if fields["WARC-Type"] == "response" else None
                    rows.append((*[fields.get(name) for name in names], payload))
                    held += len(block)
                    if held >= READ_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(run, RECORD_SCHEMA)


def resolved_records(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` for every record.

    Revisits are joined to the responses they name, which give their payload's length and
    the original's page id.
    """
    headers = records.withColumn("own_bytes", F.octet_length("payload").cast("bigint")).drop("payload", "url")
    originals = headers.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("original_bytes")
    ).dropDuplicates(["refers_to_record"])
    return headers.join(originals, "refers_to_record", "left").select(
        "page_id",
        F.coalesce("own_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
