"""The coordinate sort end to end on a few hand-written SAM files.

All lines are made up for the test.  File 1 declares its contigs out of name
order and holds a repeated record, ties on the coordinate and an unplaced
record; file 2 uses an undeclared contig; file 3 has a POS that is not a number;
file 4 declares one contig twice.
"""

from __future__ import annotations

import os

import pytest

from alignsort.operators import dictionary, validation
from alignsort.plans import coordinate


def rec(q, rname, pos):
    return f"{q}\t0\t{rname}\t{pos}\t60\t4M\t*\t0\t0\tACGT\tIIII"


FILES = {
    1: [
        "@HD\tVN:1.6\tSO:unsorted",
        "@SQ\tSN:chrB\tLN:100",
        "@SQ\tSN:chrA\tLN:50",
        rec("a", "chrA", 10),
        rec("b", "chrB", 90),
        rec("c", "*", 0),
        rec("b", "chrB", 90),
        rec("d", "chrB", 100),
        rec("e", "chrA", 0),
    ],
    2: ["@SQ\tSN:c1\tLN:10", rec("x", "chrZ", 1)],
    3: ["@SQ\tSN:c1\tLN:10", rec("x", "c1", "7x")],
    4: [
        "@SQ\tSN:x\tLN:10",
        "@SQ\tSN:y\tLN:5",
        "@SQ\tSN:x\tLN:20",
        rec("p", "x", 1),
        rec("q", "y", 1),
        rec("r", "*", 0),
    ],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(fid, i, line) for fid, ls in FILES.items() for i, line in enumerate(ls, start=1)]
    # A loader copy of one row, which must not count twice.
    rows.append(rows[3])
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string").distinct()


def test_offsets_follow_header_order(lines):
    got = {
        (r["file_id"], r["rname"]): r["contig_offset"]
        for r in dictionary.latest_offset_per_contig(lines).collect()
    }
    assert got[(1, "chrB")] == 0 and got[(1, "chrA")] == 100
    assert got[(4, "x")] == 15 and got[(4, "y")] == 10


def test_file_status(lines):
    got = {r["file_id"]: (r["status"], r["reason"]) for r in validation.file_status(lines).collect()}
    assert got == {
        1: ("valid", None),
        2: ("invalid", "unknown_contig"),
        3: ("invalid", "bad_pos"),
        4: ("valid", None),
    }


def test_coordinate_order(lines):
    got = coordinate.coordinate_sort_global(lines, n_partitions=3).collect()
    by_file = {}
    for r in sorted(got, key=lambda r: (r["file_id"], r["seq"])):
        by_file.setdefault(r["file_id"], []).append((r["seq"], r["sort_key"], r["line"].split("\t")[0]))
    assert set(by_file) == {1, 4}
    assert by_file[1] == [
        (1, 90, "b"),
        (2, 90, "b"),
        (3, 100, "d"),
        (4, 100, "e"),
        (5, 110, "a"),
        (6, 150, "c"),
    ]
    assert by_file[4] == [(1, 11, "q"), (2, 16, "p"), (3, 35, "r")]


def test_header_then_records(lines):
    got = sorted(
        (r for r in coordinate.coordinate_sort_with_header(lines).collect() if r["file_id"] == 1),
        key=lambda r: r["seq"],
    )
    assert [r["line"] for r in got[:3]] == FILES[1][:3]
    assert all(r["is_header"] for r in got[:3]) and not any(r["is_header"] for r in got[3:])
    assert len(got) == len(FILES[1])
