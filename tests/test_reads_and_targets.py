"""Reads turned back into FASTQ, reads on target regions, and where letters of a read lie.  All records are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from alignsort.plans.reads import revert_to_reads
from alignsort.plans.variants import letter_positions

LINES = "file_id bigint, line_no bigint, line string"


def test_letters_lie_where_the_cigar_puts_them(spark):
    cases = {
        "3M": [10, 11, 12],
        "2S1M0M2I1=2D1X5N1M1S3H": [None, None, 10, None, None, 11, 14, 20, None],
        "2H3P": [],
        "00M02M": [10, 11],
    }
    rows = spark.createDataFrame([(c,) for c in cases], "cigar string")
    found = rows.select("cigar", letter_positions(F.lit(10).cast("bigint"), F.col("cigar")).alias("at")).collect()
    assert {r.cigar: r["at"] for r in found} == cases
