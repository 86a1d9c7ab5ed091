"""Jobs that take lines as they were landed, with loader copies, on records made up for the test."""

from __future__ import annotations

import pytest

from alignsort.operators import ordering
from alignsort.plans import coordinate, duplicates, position, reads, variants

HEADER = ["@SQ\tSN:c1\tLN:900", "@SQ\tSN:c2\tLN:900"]
RECORDS = [f"r{k}\t0\tc{k % 2 + 1}\t{k % 7 + 250}\t60\t9M\t*\t0\t0\t{'ACGT'[k % 4] * 9}\tIIIIIIIII" for k in range(40)]


@pytest.fixture()
def landed(spark):
    rows = [(1, k, line) for k, line in enumerate([*HEADER, *RECORDS, RECORDS[0]])]
    schema = "file_id bigint, line_no bigint, line string"
    return spark.createDataFrame(rows, schema), spark.createDataFrame(rows + rows[::2] + rows[:9], schema)


@pytest.mark.parametrize(
    "job",
    [coordinate.coordinate_sort_global, coordinate.coordinate_sort_with_header, position.position_sort_builtin,
     variants.find_variant_sites, reads.revert_to_reads],
)
def test_copies_change_nothing(landed, job):
    once, copied = (sorted(map(tuple, job(lines).collect())) for lines in landed)
    assert once and copied == once


def test_marks_ignore_copies(landed, work_dir):
    once, copied = (
        sorted(map(tuple, duplicates.write_marked_records(lines, f"{work_dir}/{k}").collect())) for k, lines in enumerate(landed)
    )
    assert len(once) == 41 and copied == once


def test_running_sums_use_more_ranges_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RANGE_ROWS", 50)
    df = spark.createDataFrame([(k % 2, k, k) for k in range(1000)], "g int, at int, n int")
    found = ordering.running_sum(df, ["g"], "at", "n", "total")
    assert all(r.total == sum(range(r.g, r["at"] + 1, 2)) for r in found.collect())
