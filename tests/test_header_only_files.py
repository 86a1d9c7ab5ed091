"""Valid files without records, and contig lengths at the limits, on made-up SAM lines."""

from __future__ import annotations

import pytest

from alignsort.operators import validation
from alignsort.plans import coordinate, reports

RECORD = "r\t0\tchr1\t7\t60\t4M\t*\t0\t0\tACGT\tIIII"


@pytest.fixture(scope="module")
def lines(spark):
    huge = ["@SQ\tSN:c%d\tLN:999999999999999999" % i for i in range(11)]
    files = {
        1: ["@HD\tVN:1.6", "@SQ\tSN:chr1\tLN:100"],
        2: ["@SQ\tSN:chr1\tLN:00000000000000000000100", RECORD],
        3: [*huge, RECORD.replace("chr1", "c0")],
    }
    rows = [(f, i, text) for f, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


def test_header_only_file_keeps_its_header(lines):
    found = coordinate.coordinate_sort_with_header(lines).collect()
    assert sorted((r.file_id, r.seq, r.is_header) for r in found) == [
        (1, 1, True),
        (1, 2, True),
        (2, 1, True),
        (2, 2, False),
    ]


def test_header_only_file_has_its_contigs_counted(lines):
    found = reports.contig_record_counts(lines).collect()
    assert {(r.file_id, r.rname): r.n_records for r in found} == {
        (1, "chr1"): 0,
        (1, "*"): 0,
        (2, "chr1"): 1,
        (2, "*"): 0,
    }


def test_lengths_beyond_64_bits_reject_only_their_own_file(lines):
    assert {r.file_id for r in validation.valid_files(lines).collect()} == {1, 2}
