"""Arithmetic part layouts: every key lands in range, and parts never reverse the order."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alignsort.operators import buckets

BIG = 10**18


def _parts(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_aligned_width_examples(spark):
    rows = [(3_100_000_000, 2700), (1, 2700), (0, 2700), (2_700_000, 2700), (BIG, 2700)]
    got = _parts(spark, rows, "g bigint, n bigint", buckets.aligned_width("g", "n"))
    assert got == [1_149_000, 1000, 1000, 2000, (BIG // 2700 // 1000 + 1) * 1000]


@settings(max_examples=15, deadline=None)
@given(
    genome=st.integers(1, 4 * 10**12),
    n=st.sampled_from([1, 10, 2700, 3000]),
    keys=st.lists(st.integers(0, 5 * 10**12), min_size=1, max_size=40),
)
def test_aligned_buckets_cover_and_keep_order(spark, genome, n, keys):
    rows = [(genome, k) for k in sorted(keys)]
    df = spark.createDataFrame(rows, "g bigint, k bigint").select(
        "k", buckets.aligned_width("g", n).alias("w")
    )
    got = [
        (r["k"], r["w"], r["b"])
        for r in df.select("k", "w", buckets.aligned_bucket("k", "w", n).alias("b")).collect()
    ]
    parts = [b for _, _, b in got]
    assert all(0 <= b < n for b in parts)
    assert parts == sorted(parts)
    w = got[0][1]
    assert w % buckets.ALIGNMENT == 0 and w * n > genome
    for k, _, b in got:
        if k < w * (n - 1):
            assert b == k // w


@settings(max_examples=15, deadline=None)
@given(
    max_pos=st.integers(0, BIG),
    n=st.sampled_from([1, 10, 2700]),
    frac=st.lists(st.floats(0, 1), min_size=1, max_size=40),
)
def test_position_layouts_cover_and_keep_order(spark, max_pos, n, frac):
    poss = sorted({min(max_pos, int(f * max_pos)) for f in frac} | {0, max_pos})
    df = spark.createDataFrame([(p, max_pos) for p in poss], "pos bigint, m bigint").select(
        "pos", "m", buckets.fixed_width("m", n).alias("w")
    )
    out = df.select(
        "pos",
        buckets.fixed_bucket("pos", "w", n).alias("fixed"),
        buckets.two_tier_bucket("pos", "w", n).alias("tier"),
        buckets.proportional_bucket("pos", "m", n).alias("prop"),
    ).orderBy("pos").collect()
    for col, top in [("fixed", n), ("tier", n + buckets.TWO_TIER_SHIFT), ("prop", n)]:
        parts = [r[col] for r in out]
        assert all(0 <= b < top for b in parts), col
        assert parts == sorted(parts), col
    for r in out:
        # Exact integer arithmetic, no overflow even for POS near 10**18.
        assert r["prop"] == min(r["pos"] * n // (max_pos + 1), n - 1)
        assert r["fixed"] == min(r["pos"] // max(max_pos // n, 1), n - 1)


def test_fixed_width_never_zero(spark):
    got = _parts(spark, [(0,), (5,), (100,)], "m bigint", buckets.fixed_width("m", 10))
    assert got == [1, 1, 10]


def test_two_tier_examples(spark):
    # width 10, 10 parts: ranges 0 and 1 merge into part 0; range b > 1 goes to b + 10.
    rows = [(p,) for p in [0, 9, 10, 19, 20, 95, 99, 10**6]]
    got = _parts(spark, rows, "pos bigint", buckets.two_tier_bucket("pos", F.lit(10).cast("bigint"), 10))
    assert got == [0, 0, 0, 0, 12, 19, 19, 19]


def test_sizes_with_empty_lists_every_part(spark):
    bucketed = spark.createDataFrame([(1, 0), (1, 0), (1, 3), (2, 4)], "file_id bigint, bucket int")
    groups = spark.createDataFrame([(1,), (2,), (3,)], "file_id bigint")
    got = {
        (r["file_id"], r["partition_id"]): r["n_records"]
        for r in buckets.sizes_with_empty(bucketed, groups, 5).collect()
    }
    assert len(got) == 15
    assert got[(1, 0)] == 2 and got[(1, 3)] == 1 and got[(2, 4)] == 1
    assert sum(got.values()) == 4 and got[(3, 2)] == 0
