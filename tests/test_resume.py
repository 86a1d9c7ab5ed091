"""Jobs that resume after a stop: sort requests and the incremental sort of landed files."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from alignsort import queries
from alignsort.plans import coordinate
from alignsort.streaming import jobs


def test_landed_files_are_sorted_exactly_once(spark, data_dir, work_dir):
    src = os.path.join(data_dir, "sf0.001")
    log = pq.read_table(f"{src}/sam_files.parquet")
    ids = sorted(set(log.column("file_id").to_pylist()))
    first_ids, later_ids = set(ids[: len(ids) // 2]), set(ids[len(ids) // 2 :])
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing)
    first = log.filter(pc.is_in(log.column("file_id"), value_set=pa.array(sorted(first_ids), pa.int64())))
    pq.write_table(first, os.path.join(landing, "first.parquet"))
    out, checkpoint = os.path.join(work_dir, "out"), os.path.join(work_dir, "checkpoint")
    lines_path = f"{src}/sam_lines.parquet"
    jobs.start_sort_new_files(jobs.read_delivery_stream(spark, landing), lines_path, out, checkpoint).awaitTermination()
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/sorted/file_id=*/*.parquet")}

    # The second landing repeats every first-landing row (a re-delivery of the same ids).
    pq.write_table(log, os.path.join(landing, "second.parquet"))
    jobs.start_sort_new_files(jobs.read_delivery_stream(spark, landing), lines_path, out, checkpoint).awaitTermination()

    after = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/sorted/file_id=*/*.parquet")}
    assert all(after.get(p) == t for p, t in before.items())
    got = sorted((r["file_id"], r["seq"], r["line"]) for r in jobs.sorted_files(spark, out).collect())
    want = sorted(
        (r["file_id"], r["seq"], r["line"])
        for r in coordinate.coordinate_sort_global(queries.file_lines(spark, src)).collect()
        if r["file_id"] in first_ids | later_ids
    )
    assert got == want
