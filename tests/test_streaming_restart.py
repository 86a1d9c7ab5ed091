"""Streaming jobs stopped part-way and restarted from their checkpoint.

The lines are made up for the test.  The second landing repeats lines of the
first (loader copies) and brings a late ``@SQ`` line that declares a contig
records of the first landing already used.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from alignsort.streaming import jobs


def rec(q, rname, pos):
    return f"{q}\t0\t{rname}\t{pos}\t60\t4M\t*\t0\t0\tACGT\tIIII"


FIRST = [
    (1, 1, "@SQ\tSN:c1\tLN:100"),
    (1, 2, rec("a", "c1", 5)),
    (1, 3, rec("b", "c2", 7)),
    (1, 4, rec("c", "c1", "x")),
    (2, 1, "@SQ\tSN:z"),
    (2, 2, rec("d", "*", 0)),
]
SECOND = [
    (1, 2, rec("a", "c1", 5)),
    (1, 5, "@SQ\tSN:c2\tLN:50"),
    (1, 6, rec("e", "c3", 1)),
    (2, 2, rec("d", "*", 0)),
    (2, 3, "short\tline"),
]


def land(folder: str, name: str, rows) -> None:
    table = pa.table(
        {
            "file_id": pa.array([r[0] for r in rows], pa.int64()),
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "line": pa.array([r[2] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def run_twice(spark, work_dir, start, **paths):
    src = os.path.join(work_dir, "landing")
    os.makedirs(src)
    checkpoint = os.path.join(work_dir, "checkpoint")
    land(src, "first.parquet", FIRST)
    start(jobs.read_line_stream(spark, src), checkpoint=checkpoint, **paths).awaitTermination()
    land(src, "second.parquet", SECOND)
    start(jobs.read_line_stream(spark, src), checkpoint=checkpoint, **paths).awaitTermination()
    # A third start finds nothing new and must change nothing.
    start(jobs.read_line_stream(spark, src), checkpoint=checkpoint, **paths).awaitTermination()


def test_counts_survive_restart_without_double_counting(spark, work_dir):
    out = os.path.join(work_dir, "counts")
    run_twice(spark, work_dir, jobs.start_records_per_file, out_path=out)
    got = {r["file_id"]: (r["n_lines"], r["n_records"]) for r in spark.read.parquet(out).collect()}
    unique = {(f, n): line for f, n, line in FIRST + SECOND}
    want = {}
    for (f, _), line in unique.items():
        lines, records = want.get(f, (0, 0))
        want[f] = (lines + 1, records + (not line.startswith("@")))
    assert got == want == {1: (6, 4), 2: (3, 2)}


def test_quarantine_survives_restart_and_late_headers(spark, work_dir):
    state = os.path.join(work_dir, "state")
    run_twice(spark, work_dir, jobs.start_line_validation, state_dir=state)
    got = sorted((r["file_id"], r["line_no"], r["reason"]) for r in jobs.quarantined(spark, state).collect())
    assert got == [
        (1, 4, "bad_pos"),
        (1, 6, "unknown_contig"),
        (2, 1, "bad_sq"),
        (2, 3, "short_record"),
    ]
