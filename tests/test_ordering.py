"""Places in a total order, checked against a plain Python sort.

One group holds over a third of the rows and many rows share a key, so the
order has to be kept across ranges and ties have to be broken by ``line_no``.
"""

from __future__ import annotations

import random

from alignsort.operators.ordering import range_sorted, sequence_within


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    line_no = 0
    for group, n in [(1, 900), (2, 300), (3, 1), (4, 250), (5, 0)]:
        for _ in range(n):
            line_no += 1
            key = rnd.choice([5, 5, 5, 17]) if group == 1 else rnd.randrange(0, 50)
            rows.append((group, line_no, key, rnd.choice(["a", "b", "b"])))
    return rows


def test_sequence_within_matches_python_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g bigint, line_no bigint, k bigint, line string")
    got = sequence_within(df, ["g"], ["k", "line", "line_no"], n_partitions=7, part_col="part")
    got = {(r["g"], r["line_no"]): (r["seq"], r["part"]) for r in got.collect()}

    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[3], r[1]))
        for i, r in enumerate(ordered, start=1):
            want[(g, r[1])] = i
    assert {key: v[0] for key, v in got.items()} == want

    # The hot group is spread over several ranges, and ranges follow the order.
    hot_parts = {v[1] for (g, _), v in got.items() if g == 1}
    assert len(hot_parts) > 1
    by_seq = sorted((v for (g, _), v in got.items() if g == 1))
    assert [p for _, p in by_seq] == sorted(p for _, p in by_seq)


def test_range_sorted_gives_total_order(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "g bigint, line_no bigint, k bigint, line string")
    parts = range_sorted(df, ["g", "k", "line_no"], 5).rdd.glom().collect()
    flat = [(r["g"], r["k"], r["line_no"]) for part in parts for r in part]
    assert flat == sorted((r[0], r[2], r[1]) for r in rows)
