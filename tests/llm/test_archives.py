"""Archives with many copies of one page, odd rows, and records larger than what is read at a time.  All pages are made up."""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
import pytest

from alignsort.llm import warc

PAGES = "page_id bigint, url string, html string"


def test_revisits_name_the_smallest_id_of_equal_payloads(spark, work_dir, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 500)
    texts = {k: "common page\r\n\r\n" if k % 3 == 0 else f"page {k % 40} é" * (k % 7) for k in range(5, 300)}
    texts |= {300: None, 301: "", 302: "WARC/1.1\r\nContent-Length: 5\r\n\r\nx\r\n\r\n" * 200}
    rows = [(k, None if k == 7 else f"http://example.org/{k}?a: b", html) for k, html in texts.items()]
    warc.write_warc(spark.createDataFrame(rows, PAGES).repartition(5), f"{work_dir}/w", records_per_file=20)
    archives = warc.read_warc(spark, f"{work_dir}/w")
    first: dict[str, int] = {}
    for k, html in sorted(texts.items()):
        first.setdefault(html or "", k)
    expected = set()
    for k, html in texts.items():
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[html or ""]
        expected.add((k, len(payload), digest, *(("response", None) if original == k else ("revisit", original))))
    assert {tuple(r) for r in warc.resolved_records(archives).collect()} == expected
    kept = {r.page_id: bytes(r.payload).decode() for r in archives.where("record_type = 'response'").collect()}
    assert kept == {k: html for html, k in first.items()}


@pytest.mark.parametrize("rows", [[], [(None, None, "a"), (None, None, "a"), (3, "u", "a"), (3, "u", "a")]])
def test_empty_tables_and_repeated_ids(spark, work_dir, rows):
    warc.write_warc(spark.createDataFrame(rows, PAGES), f"{work_dir}/w")
    found = warc.resolved_records(warc.read_warc(spark, f"{work_dir}/w")).collect()
    assert [r.record_type for r in found] == ["response"] * len(rows)


def test_files_hold_a_bounded_size(spark, work_dir):
    sizes = {k: 5_001 if k == 50 else 90 * (k % 9) for k in range(100)}
    rows = [(k, "u", f"{k:03}" * (n // 3)) for k, n in sizes.items()]
    warc.write_warc(spark.createDataFrame(rows, PAGES).coalesce(1), f"{work_dir}/w", records_per_file=20, file_bytes=2_000)
    files = spark.read.format("binaryFile").load(f"{work_dir}/w").select("content").collect()
    held = [[len(block.split(b"\r\n\r\n", 1)[1]) for _, block in warc.parse_archive(pa.BufferReader(f.content))] for f in files]
    assert all(sum(file) <= 2_000 or len(file) == 1 for file in held)
    assert sorted(n for file in held for n in file if n) == sorted(n for n in sizes.values() if n)
    assert max(map(len, held)) <= 20


def test_unpacked_archives_are_read_too():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
    found = list(warc.parse_archive(pa.BufferReader(record * 2)))
    assert found == [({"WARC-Type": "response", "Content-Length": "6"}, b"a\r\n\r\nb")] * 2
