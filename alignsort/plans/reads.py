"""Reads as they were sequenced, taken back out of their alignments.

An aligner stores a read of the reverse strand reversed and complemented, and may report one read in several
records.  Undoing both gives the reads again, to align them to another genome or to judge the sequencing run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators.ordering import default_partitions, pin
from alignsort.operators.typed import FIRST, SECOND, SECONDARY, SUPPLEMENTARY
from alignsort.plans.duplicates import REVERSE
from alignsort.sources.text import write_text

# Each base code and the one that pairs with it, in both cases.
_BASES, _PAIRED_BASES = "ACGTRYKMBVDHacgtrykmbvdh", "TGCAYRMKVBHDtgcayrmkvbhd"
_NAME = ["file_id", "qname"]


def sequenced_reads(lines: DataFrame) -> DataFrame:
    """``file_id, qname, read_no, bases, quals``: each distinct read of a file once, in the direction of sequencing.

    ``read_no`` is 1 or 2 for the first or second read of a pair, else 0.  Secondary and supplementary records, and
    records that lack a field, a readable FLAG or their bases, give no read.  Repeated rows in ``lines`` do no harm.
    """
    return _turned_reads(lines).distinct()


def _turned_reads(lines: DataFrame) -> DataFrame:
    line = F.when(F.col("line").endswith("\r"), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    flag = sam.flag(line)

    def has(bits: int) -> Column:
        return F.col("flag").bitwiseAND(F.lit(bits)) != 0

    def turned(text: Column, forward: str) -> Column:
        return F.when(has(REVERSE), text).otherwise(F.col(forward))

    records = lines.where(sam.is_record()).select(
        "file_id",
        sam.field(0, line).alias("qname"),
        flag.alias("flag"),
        sam.field(9, line).alias("seq"),
        sam.field(10, line).alias("qual"),
    )
    return (
        records.where(F.col("qual").isNotNull() & (F.col("seq") != "*") & ~has(SECONDARY | SUPPLEMENTARY))
        .select(
            *_NAME,
            F.when(has(FIRST) & ~has(SECOND), 1).when(has(SECOND) & ~has(FIRST), 2).otherwise(0).alias("read_no"),
            turned(F.translate(F.reverse("seq"), _BASES, _PAIRED_BASES), "seq").alias("bases"),
            turned(F.reverse("qual"), "qual").alias("quals"),
        )
    )


def revert_to_reads(lines: DataFrame) -> DataFrame:
    """:func:`sequenced_reads` with ``is_paired``: the read's name has exactly one first and one second read.

    Names are counted with sums that Spark combines before its shuffle, so a name that many reads share is no burden.
    """
    return _with_pairs(lines).distinct()


def _with_pairs(lines: DataFrame) -> DataFrame:
    """The reads of :func:`revert_to_reads`, repeated ones not yet dropped."""
    reads = _turned_reads(lines)
    # Two 64-bit digests tell reads apart here, so that only names and digests are shuffled to count them.
    digests = [F.xxhash64(F.lit(k), "bases", "quals").alias(f"digest_{k}") for k in (1, 2)]
    pairs = (
        reads.where("read_no > 0")
        .select(*_NAME, "read_no", *digests)
        .distinct()
        .groupBy(*_NAME)
        .agg(F.count_if(F.col("read_no") == 1).alias("n_first"), F.count_if(F.col("read_no") == 2).alias("n_second"))
        .where("n_first = 1 AND n_second = 1")
        .select(*_NAME, F.lit(True).alias("named_pair"))
    )
    is_paired = (F.col("read_no") > 0) & F.coalesce("named_pair", F.lit(False))
    return reads.join(pin(pairs, "pairs"), _NAME, "left").select(*reads.columns, is_paired.alias("is_paired"))


def fastq_entry() -> Column:
    """A read's four FASTQ lines.  Qualities that are missing or do not fit the bases are written as 0 (``!``)."""
    fits = (F.length("quals") == F.length("bases")) & (F.col("quals") != "*")
    quals = F.when(fits, F.col("quals")).otherwise(F.expr("repeat('!', length(bases))"))
    return F.concat_ws("\n", F.concat(F.lit("@"), "qname"), "bases", F.lit("+"), quals)


def _in_fastq_order(reads: DataFrame, n: int | None) -> DataFrame:
    kind = F.when(~F.col("is_paired"), "unpaired").when(F.col("read_no") == 1, "first").otherwise("second")
    spread = F.when(~F.col("is_paired"), F.xxhash64("bases", "quals"))
    # Repeated reads meet in one range, where they are dropped without another shuffle.
    return (
        reads.select("*", kind.alias("reads"), spread.alias("spread"))
        .repartitionByRange(n or default_partitions(reads), "file_id", "qname", "spread")
        .distinct()
        .sortWithinPartitions("file_id", "reads", "qname")
    )


def write_reverted_reads(lines: DataFrame, path: str, n: int | None = None) -> DataFrame:
    """Write the reads of :func:`revert_to_reads` as :func:`write_fastq` does, and return them."""
    ordered = _in_fastq_order(_with_pairs(lines), n).persist(StorageLevel.DISK_ONLY)
    try:
        write_text(ordered, path, fastq_entry(), ["file_id", "reads"])
        return pin(ordered.drop("reads", "spread"), "reverted-reads")
    finally:
        ordered.unpersist()


def write_fastq(reads: DataFrame, path: str, n: int | None = None) -> None:
    """Write the result of :func:`revert_to_reads` as FASTQ text; fails when ``path`` exists.

    A file's first and second reads of pairs go to ``path/file_id=<id>/reads=first/`` and ``reads=second/``, all others
    to ``reads=unpaired/``.  One task writes both reads of a pair, in the same order, to part files of the same name:
    the two reads of a pair stand at the same place in their texts.  Unpaired reads of one name may go to several tasks.
    """
    write_text(_in_fastq_order(reads, n), path, fastq_entry(), ["file_id", "reads"])


def cycle_quality_profile(reads: DataFrame) -> DataFrame:
    """Base quality and composition per file, read of the pair and sequencing cycle (place in the read, from 1).

    ``reads`` comes from :func:`sequenced_reads`; those without a quality for every base do not count.  Columns:
    ``file_id, read_no, cycle, n_reads, mean_quality, gc_share, n_share``.  ``gc_share`` is null where no read has an A, C, G or T.
    """
    judged = reads.where((F.length("quals") == F.length("bases")) & (F.col("quals") != "*") & (F.col("bases") != ""))
    places = F.arrays_zip(F.split("bases", "").alias("base"), F.split("quals", "").alias("qual"))
    cycles = judged.select("file_id", "read_no", F.posexplode(places).alias("place", "at"))

    def count(letters: str) -> Column:
        return F.count_if(F.col("at.base").isin(*letters, *letters.lower()))

    return (
        cycles.groupBy("file_id", "read_no", (F.col("place") + 1).alias("cycle"))
        .agg(
            F.count(F.lit(1)).alias("n_reads"),
            F.sum(F.ascii("at.qual") - 33).alias("quality"),
            count("GC").alias("n_gc"),
            count("ACGT").alias("n_known"),
            count("N").alias("n_unknown"),
        )
        .select(
            "file_id",
            "read_no",
            "cycle",
            "n_reads",
            (F.col("quality") / F.col("n_reads")).alias("mean_quality"),
            F.when(F.col("n_known") > 0, F.col("n_gc") / F.col("n_known")).alias("gc_share"),
            (F.col("n_unknown") / F.col("n_reads")).alias("n_share"),
        )
    )
