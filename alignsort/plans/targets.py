"""Reads that overlap a list of target regions, such as the genes of a panel.

A read overlaps as many targets as have begun by its last position, less those that were over before its first.  Both
numbers are running counts along the contig, so neither long reads, wide targets nor many targets at one place
multiply any rows, and the list of targets may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators.ordering import pin, running_sum, sequence_within
from alignsort.plans.coordinate import coordinate_records, with_header
from alignsort.sources.text import write_text

_CONTIG = ["file_id", "rname"]


def _marks(df: DataFrame, side: str, at: Column, line_no: Column, n: int) -> DataFrame:
    # Targets have no line number, and nulls sort first: a read's mark counts the targets at its own position.
    return df.select(*_CONTIG, F.lit(side).alias("side"), F.struct(at.alias("at"), line_no.alias("line_no")).alias("place"), F.lit(n).alias("n"))


def targets_per_record(records: DataFrame, targets: DataFrame) -> DataFrame:
    """``file_id, line_no, n_targets`` of each record that shares a position with a target of its file and contig.

    ``records`` has the columns of :func:`~alignsort.plans.coordinate.coordinate_records`; ``targets`` has ``file_id,
    rname, first, last``, both positions included.  A target listed twice counts twice, and one that ends before it begins
    not at all.  A record without a readable CIGAR, or whose CIGAR passes no position, takes up its POS alone.
    """
    targets = targets.where("first <= last")
    length = F.greatest(F.coalesce(sam.cigar_length(sam.cigar(), "MDN=X"), F.lit(1)), F.lit(1))
    reads = (
        records.where(F.col("rname") != sam.UNPLACED)
        .join(pin(targets.select(*_CONTIG).distinct(), "target-contigs"), _CONTIG, "left_semi")
        .select(*_CONTIG, "line_no", "pos", (F.col("pos") + length - 1).alias("end"))
    )
    nothing = F.lit(None).cast("bigint")
    marks = (
        _marks(targets, "begun", F.col("first"), nothing, 1)
        .unionByName(_marks(targets, "over", F.col("last") + 1, nothing, 1))
        .unionByName(_marks(reads, "begun", F.col("end"), F.col("line_no"), 0))
        .unionByName(_marks(reads, "over", F.col("pos"), F.col("line_no"), 0))
    )
    counted = running_sum(marks, [*_CONTIG, "side"], "place", "n", "so_far").where(F.col("place.line_no").isNotNull())
    n_targets = F.sum(F.when(F.col("side") == "begun", F.col("so_far")).otherwise(-F.col("so_far")))
    return counted.groupBy("file_id", "place.line_no").agg(n_targets.alias("n_targets")).where("n_targets > 0")


def extract_target_reads(lines: DataFrame, targets: DataFrame, path: str) -> DataFrame:
    """The records of valid files on at least one target: ``file_id, seq, n_targets, line``.

    ``seq`` is the record's place in coordinate order among those of its file.  Each valid file is also written as text
    below ``path/file_id=<id>/``, its header first and then these records; fails when ``path`` exists.  ``targets`` as in
    :func:`targets_per_record`.
    """
    records = pin(coordinate_records(lines), "records")
    found = records.join(pin(targets_per_record(records, targets), "records-on-targets"), ["file_id", "line_no"])
    ordered = sequence_within(
        with_header(lines, found, ["n_targets"]),
        ["file_id", "_section"],
        ["_k1", "_k2", "line", "_k3"],
        write=lambda rows: write_text(rows, path, partition_by=["file_id"]),
    )
    return ordered.where(~F.col("is_header")).select("file_id", "seq", "n_targets", "line")
