"""SAM field expressions on hand-written lines, malformed ones included.

The lines are made up for the test; they follow SAM's tab-separated layout.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alignsort.functions import sam

T = "\t"

LINES = [
    # (line, rname, pos_text, pos, record_rule)
    (T.join(["r1", "0", "chr1", "100", "60", "4M", "*", "0", "0", "ACGT", "IIII"]), "chr1", "100", 100, None),
    (T.join(["r2", "16", "*", "0", "0", "*", "*", "0", "0", "*", "*"]), "*", "0", 0, None),
    (T.join(["r3", "0", "chr2"]), "chr2", None, None, "short_record"),
    (T.join(["r4", "0", "chr1", "12a", "60"]), "chr1", "12a", None, "bad_pos"),
    (T.join(["r5", "0", "chr1", ""]), "chr1", "", None, "bad_pos"),
    (T.join(["r6", "0", "chr1", "5\r"]), "chr1", "5\r", None, "bad_pos"),
    (T.join(["r7", "0", "chr1", "1" * 19]), "chr1", "1" * 19, None, "bad_pos"),
    (T.join(["r8", "0", "chr1", "-3"]), "chr1", "-3", None, "bad_pos"),
    (T + T.join(["r9", "0", "chr1", "7"]), "0", "chr1", None, "bad_pos"),
    (T.join(["r10", "0", "chr1", "999999999999999999"]), "chr1", "999999999999999999", 999999999999999999, None),
    ("", None, None, None, "short_record"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(LINES)], "i int, line string")
    rows = df.select(
        "i",
        sam.rname().alias("rname"),
        sam.pos_text().alias("pos_text"),
        sam.pos().alias("pos"),
        sam.pos_is_valid().alias("ok"),
        sam.record_rule().alias("rule"),
        sam.is_record().alias("is_record"),
    ).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_record_fields(parsed, i):
    line, rname, pos_text, pos, rule = LINES[i]
    got = parsed[i]
    assert got["rname"] == rname
    assert got["pos_text"] == pos_text
    assert got["pos"] == pos
    assert got["ok"] == (pos is not None)
    assert got["rule"] == rule
    assert got["is_record"]


def test_header_kinds(spark):
    df = spark.createDataFrame(
        [("@HD\tVN:1.6\tSO:coordinate",), ("@SQ\tSN:c1\tLN:9",), ("@sq\tSN:c1\tLN:9",), ("x@SQ",)],
        "line string",
    )
    got = df.select(sam.is_header().alias("h"), sam.is_sequence_header().alias("sq")).collect()
    assert [(r["h"], r["sq"]) for r in got] == [(True, False), (True, True), (True, False), (False, False)]


@pytest.mark.parametrize(
    "line, name, length, bad",
    [
        ("@SQ\tSN:chr1\tLN:248956422", "chr1", 248956422, False),
        ("@SQ\tLN:10\tSN:late", "late", 10, False),
        ("@SQ\tSN:\tLN:10", "", 10, False),
        ("@SQ\tSN:c\tLN:1x", "c", None, True),
        ("@SQ\tSN:c", "c", None, True),
        ("@SQ\tLN:10", None, 10, True),
        ("@SQ\tSN:c\tLN:10\r", "c", None, True),
        ("@SQ\tSN:a\tSN:b\tLN:3\tLN:4", "a", 3, False),
    ],
)
def test_sequence_header_fields(spark, line, name, length, bad):
    r = (
        spark.createDataFrame([(line,)], "line string")
        .select(sam.sq_name().alias("n"), sam.sq_length().alias("l"), sam.sq_is_bad().alias("b"))
        .first()
    )
    assert (r["n"], r["l"], r["b"]) == (name, length, bad)


def test_claimed_sort_order(spark):
    df = spark.createDataFrame(
        [("@HD\tVN:1.6\tSO:coordinate",), ("@HD\tSO:unsorted\tVN:1",), ("@HD\tVN:1.6",)], "line string"
    )
    got = [r[0] for r in df.select(sam.claimed_sort_order()).collect()]
    assert got == ["coordinate", "unsorted", None]


def test_rule_rank_round_trip(spark):
    df = spark.createDataFrame([(r,) for r in [*sam.RULES, None, "other"]], "reason string")
    got = df.select(sam.rule_name(sam.rule_rank("reason")).alias("r")).collect()
    assert [r["r"] for r in got] == [*sam.RULES, None, None]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(LINES[0][0],)], "line string").select(
        sam.pos().alias("p"), sam.rname().alias("n"), F.length("line")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEval" not in plan
