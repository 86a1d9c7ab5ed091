"""Jobs without an exact statement, checked against plain Python over the collected inputs.

Estimates are held to their stated error; merges and digests are recomputed by
brute force from the parsed records and dictionaries.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from alignsort import queries
from alignsort.operators import buckets
from alignsort.plans.reports import BOUNDARY_ACCURACY


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def keys_by_file(spark, tables):
    out = defaultdict(list)
    for r in queries.genome_coordinates(spark, tables).collect():
        out[r["file_id"]].append(r["sort_key"])
    return {f: sorted(v) for f, v in out.items()}


def test_approx_distinct_sort_keys(spark, tables, keys_by_file):
    got = {r["file_id"]: r for r in queries.approx_distinct_sort_keys(spark, tables).collect()}
    assert set(got) == set(keys_by_file)
    for fid, keys in keys_by_file.items():
        exact = len(set(keys))
        assert got[fid]["n_records"] == len(keys)
        assert abs(got[fid]["n_keys"] - exact) <= max(2, 0.05 * exact)


def test_approx_range_boundaries(spark, tables, keys_by_file):
    cuts = defaultdict(dict)
    for r in queries.approx_range_boundaries(spark, tables).collect():
        cuts[r["file_id"]][r["i"]] = r["sort_key"]
    n = buckets.SAMPLED_COORDINATE_PARTS
    assert set(cuts) == set(keys_by_file)
    for fid, keys in keys_by_file.items():
        mine = [cuts[fid][i] for i in range(1, n)]
        assert mine == sorted(mine)
        assert set(mine) <= set(keys)
        total = len(keys)
        slack = total / BOUNDARY_ACCURACY + 1
        for i, cut in enumerate(mine, start=1):
            below = sum(1 for k in keys if k < cut)
            upto = sum(1 for k in keys if k <= cut)
            target = i * total / n
            assert below - slack <= target <= upto + slack


def test_sampled_partition_balance(spark, tables, keys_by_file):
    got = {r["file_id"]: r for r in queries.sampled_partition_balance(spark, tables).collect()}
    assert set(got) == set(keys_by_file)
    for fid, keys in keys_by_file.items():
        r = got[fid]
        assert r["n_records"] == len(keys)
        assert 1 <= r["n_parts"] <= buckets.SAMPLED_COORDINATE_PARTS
        assert r["smallest"] <= r["mean"] <= r["largest"]
        assert r["skew"] == pytest.approx(r["largest"] / r["mean"])


@pytest.fixture(scope="module")
def dictionaries(spark, tables):
    out = defaultdict(list)
    for r in queries.sequence_dictionary(spark, tables).collect():
        out[r["file_id"]].append((r["ordinal"], r["rname"], r["contig_len"]))
    return {f: tuple(sorted(v)) for f, v in out.items()}


def test_dictionary_fingerprints(spark, tables, dictionaries):
    got = {r["file_id"]: r["dictionary_id"] for r in queries.dictionary_fingerprints(spark, tables).collect()}
    # Files with a dictionary but no @SQ lines have an empty one.
    for fid in got:
        dictionaries.setdefault(fid, ())
    assert set(got) == set(dictionaries)
    for a in got:
        for b in got:
            assert (got[a] == got[b]) == (dictionaries[a] == dictionaries[b])


def test_merge_sample_files_by_coordinate(spark, tables, dictionaries):
    log = spark.read.parquet(f"{tables}/sam_files.parquet").dropDuplicates(["file_id"]).collect()
    latest = {}
    for r in log:
        best = latest.get(r["path"])
        if best is None or (r["landed_at"], r["file_id"]) > (best["landed_at"], best["file_id"]):
            latest[r["path"]] = r
    current = {r["file_id"]: r["sample"] for r in latest.values() if r["sample"] is not None}

    records = defaultdict(list)
    from alignsort.plans.coordinate import coordinate_records

    for r in coordinate_records(queries.file_lines(spark, tables)).collect():
        if r["file_id"] in current:
            group = (current[r["file_id"]], dictionaries.get(r["file_id"], ()))
            records[group].append((r["sort_key"], r["ordinal"], r["line"], r["file_id"], r["line_no"]))
    want = {}
    for group, recs in records.items():
        for seq, rec in enumerate(sorted(recs), start=1):
            want[(group[0], group[1], seq)] = (rec[3], rec[0], rec[2])

    got_rows = queries.merge_sample_files_by_coordinate(spark, tables).collect()
    ids = {}
    got = {}
    for r in got_rows:
        group = (r["sample"], dictionaries.get(r["file_id"], ()))
        # One digest per (sample, dictionary) group.
        assert ids.setdefault(group, r["dictionary_id"]) == r["dictionary_id"]
        got[(group[0], group[1], r["seq"])] = (r["file_id"], r["sort_key"], r["line"])
    assert got == want
