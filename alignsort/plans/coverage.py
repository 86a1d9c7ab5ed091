"""Depth of coverage: how much of each contig the reads of a file cover, and how deeply.

A read raises the depth where a covered stretch starts and lowers it where that ends.  The depth at a
position is the running sum of these changes along the contig, so no position is listed that changes nothing,
and a contig's changes are summed in ranges over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators.dictionary import contig_lookup
from alignsort.operators.ordering import pin, running_sum
from alignsort.operators.typed import DUPLICATE, SECONDARY, UNMAPPED
from alignsort.operators.validation import valid_files
from alignsort.plans.coordinate import coordinate_records

FAILED_CHECKS = 512  # FLAG bit
_LEFT_OUT = UNMAPPED | SECONDARY | FAILED_CHECKS | DUPLICATE
_CONTIG = ["file_id", "rname"]


def covering_records(lines: DataFrame, *also: Column) -> DataFrame:
    """Placed records that count towards depth: ``file_id, line_no, rname, pos, contig_len, cigar`` and columns ``also``.

    Unmapped, secondary, failed and duplicate reads do not count, nor do those without a readable FLAG or CIGAR.
    """
    return (
        coordinate_records(lines)
        .where((F.col("rname") != sam.UNPLACED) & (sam.flag().bitwiseAND(F.lit(_LEFT_OUT)) == 0))
        .select("file_id", "line_no", "rname", "pos", "contig_len", sam.cigar().alias("cigar"), *also)
        .where(F.col("cigar").isNotNull())
    )


def covered_stretches(records: DataFrame) -> DataFrame:
    """``file_id, rname, lo, hi``: what each record covers, from ``lo`` to before ``hi``, within its contig."""
    moves = F.regexp_extract_all("cigar", F.lit("([0-9]+[MDN=X])"), F.lit(1))
    steps = records.select("*", F.posexplode(moves).alias("step", "move")).withColumn(
        "n", F.expr("cast(left(move, length(move) - 1) AS bigint)")
    )
    earlier = Window.partitionBy("file_id", "line_no").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("pos") + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    return (
        steps.withColumn("start", start)
        .where(~F.right("move", F.lit(1)).isin("D", "N"))
        .select(
            *_CONTIG,
            F.greatest("start", F.lit(1)).alias("lo"),
            F.least(F.col("start") + F.col("n"), F.col("contig_len") + 1).alias("hi"),
        )
        .where("lo < hi")
    )


def depth_changes(stretches: DataFrame) -> DataFrame:
    """``file_id, rname, at, change, depth``: every position where the depth changes, and the depth from there on."""
    ends = F.explode(F.array(*[F.struct(F.col(c).alias("at"), F.lit(by).alias("by")) for c, by in (("lo", 1), ("hi", -1))]))
    changes = (
        stretches.select(*_CONTIG, ends.alias("end"))
        .groupBy(*_CONTIG, F.col("end.at").alias("at"))
        .agg(F.sum("end.by").alias("change"))
        .where("change <> 0")
    )
    return running_sum(changes, _CONTIG, "at", "change", "depth")


def contig_coverage(lines: DataFrame) -> DataFrame:
    """One row per contig that a valid file declares, contigs without reads too.

    Columns: ``file_id, rname, contig_len, n_records, covered_bases, max_depth, breadth, mean_depth``.
    A name declared twice has its last length.  Positions outside the contig are not counted.
    ``breadth`` and ``mean_depth`` are null for a contig of length 0.
    """
    records = pin(covering_records(lines), "covering-records")
    at = F.col("at").cast("decimal(38,0)")
    before = F.col("depth") - F.col("change")
    covered = F.when(F.col("depth") == 0, at).when(before == 0, -at).otherwise(F.lit(0))
    depths = depth_changes(covered_stretches(records)).groupBy(*_CONTIG).agg(
        F.sum(covered).cast("bigint").alias("covered_bases"),
        F.max("depth").alias("max_depth"),
        F.sum(-F.col("change") * at).cast("bigint").alias("bases"),
    )
    counts = records.groupBy(*_CONTIG).agg(F.count(F.lit(1)).alias("n_records"))
    contigs = contig_lookup(lines).where(F.col("rname") != sam.UNPLACED).join(valid_files(lines), "file_id", "left_semi")

    def known(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint")

    def per_base(name: str):
        return F.when(F.col("contig_len") > 0, known(name) / F.col("contig_len"))

    return contigs.join(counts, _CONTIG, "left").join(depths, _CONTIG, "left").select(
        *_CONTIG,
        "contig_len",
        known("n_records").alias("n_records"),
        known("covered_bases").alias("covered_bases"),
        known("max_depth").alias("max_depth"),
        per_base("covered_bases").alias("breadth"),
        per_base("bases").alias("mean_depth"),
    )
