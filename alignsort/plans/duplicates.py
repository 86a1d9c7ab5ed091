"""Find reads that repeat another read's fragment, and mark them in their FLAG.

Reads of one template share a QNAME.  Two templates come from the same fragment when their reads start at
the same unclipped positions, on the same strands.  Of such templates the one with the best base qualities stays.

A template's ends are reduced to a fixed-size signature by sums that Spark combines before its shuffle, and the
best template of a signature comes from a ``min``.  So neither a name that a third of the records share nor a
fragment that was copied a million times is gathered into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators.ordering import pin, range_sorted
from alignsort.operators.typed import DUPLICATE, SECONDARY, SUPPLEMENTARY, UNMAPPED
from alignsort.plans.coordinate import COORDINATE_ORDER, coordinate_records
from alignsort.sources.text import write_text

REVERSE = 16  # FLAG bit
LEAST_QUALITY = 15
_LEFT_OUT = UNMAPPED | SECONDARY | SUPPLEMENTARY
_TEMPLATE = ["file_id", "qname"]


def unclipped_start(pos: Column, cigar: Column, reverse: Column) -> Column:
    """Where the read's first sequenced base would lie if no clipped base had been left out.

    For a read on the reverse strand that is its right end.
    """
    leading = sam.cigar_length(F.regexp_extract(cigar, r"^([0-9]+[SH])*", 0), "SH")
    trailing = sam.cigar_length(F.regexp_extract(cigar, r"([0-9]+[SH])*\z", 0), "SH")
    return F.when(reverse, pos - 1 + sam.cigar_length(cigar, "MDN=X") + trailing).otherwise(pos - leading)


def quality_score(qualities: Column) -> Column:
    """The sum of the base qualities of ``LEAST_QUALITY`` or more; a quality is its character's code less 33."""

    def add(total: Column, character: Column) -> Column:
        quality = F.ascii(character) - 33
        return total + F.when(quality >= LEAST_QUALITY, quality).otherwise(0)

    return F.aggregate(F.split(qualities, ""), F.lit(0).cast("bigint"), add)


def template_ends(records: DataFrame) -> DataFrame:
    """``file_id, line_no, qname, rname, reverse, start, score``: each record that tells where a fragment ends.

    Records that are unplaced, unmapped, secondary or supplementary, or that lack a field or a readable FLAG or CIGAR, do not.
    Loader copies of a record count once.
    """
    reverse = sam.flag().bitwiseAND(F.lit(REVERSE)) != 0
    placed = records.where(
        (F.col("rname") != sam.UNPLACED)
        & (sam.flag().bitwiseAND(F.lit(_LEFT_OUT)) == 0)
        & sam.field(10).isNotNull()
        & sam.cigar().isNotNull()
    )
    return placed.select(
        "file_id",
        "line_no",
        sam.field(0).alias("qname"),
        "rname",
        reverse.alias("reverse"),
        unclipped_start(F.col("pos"), sam.cigar(), reverse).alias("start"),
        quality_score(sam.field(10)).alias("score"),
    ).distinct()


def duplicate_templates(records: DataFrame) -> DataFrame:
    """``file_id, qname`` of every template in whose place another one stays.

    Of a file's templates with the same ends, the highest score stays, then the name that sorts first.
    """
    end = ["rname", "reverse", "start"]
    ends = template_ends(records).groupBy(*_TEMPLATE, *end).agg(F.sum("score").alias("score"))
    digests = [F.sum(F.xxhash64(F.lit(k), *end).cast("decimal(38,0)")).alias(f"digest_{k}") for k in (1, 2)]
    signature = ["file_id", "n_ends", "digest_1", "digest_2"]
    templates = pin(
        ends.groupBy(*_TEMPLATE).agg(F.count(F.lit(1)).alias("n_ends"), *digests, F.sum("score").alias("score")), "templates"
    )
    best = templates.groupBy(*signature).agg(
        F.min(F.struct((-F.col("score")).alias("score"), "qname")).alias("best"), F.count(F.lit(1)).alias("n")
    )
    repeated = best.where("n > 1").select(*signature, F.col("best.qname").alias("stays"))
    return templates.join(repeated, signature).where("qname <> stays").select(*_TEMPLATE)


def _marked(records: DataFrame) -> DataFrame:
    duplicates = pin(duplicate_templates(records).withColumn("is_duplicate", F.lit(True)), "duplicate-templates")
    named = records.withColumn("qname", sam.field(0)).join(duplicates, _TEMPLATE, "left")
    return named.withColumn("is_duplicate", F.coalesce("is_duplicate", F.lit(False)))


def mark_duplicate_reads(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, is_duplicate`` for every record of a valid file.

    All records of a template share its verdict, those that do not count towards its ends too.
    """
    return _marked(coordinate_records(lines)).select("file_id", "line_no", "is_duplicate")


def with_duplicate_flag(line: Column, is_duplicate: Column) -> Column:
    """The record with FLAG's duplicate bit set or cleared; unchanged if it is right already or FLAG is no number."""
    flag = sam.flag(line)
    parts = F.split(line, "\t", 3)
    wrong = (flag.bitwiseAND(F.lit(DUPLICATE)) != 0) != is_duplicate
    turned = F.concat_ws("\t", parts[0], flag.bitwiseXOR(F.lit(DUPLICATE)).cast("string"), parts[2])
    return F.when(wrong, turned).otherwise(line)


def write_marked_records(lines: DataFrame, path: str, n: int | None = None) -> DataFrame:
    """Write each valid file's records in coordinate order with their duplicates marked, and return the marks.

    Records go to ``path/file_id=<id>/``, loader copies once; fails when ``path`` exists.  Columns as :func:`mark_duplicate_reads`.
    """
    marked = _marked(coordinate_records(lines)).select("file_id", *COORDINATE_ORDER, "is_duplicate")
    ordered = range_sorted(marked, ["file_id", *COORDINATE_ORDER], n, once=True).persist(StorageLevel.DISK_ONLY)
    try:
        write_text(ordered, path, with_duplicate_flag(F.col("line"), F.col("is_duplicate")), ["file_id"])
        return pin(ordered.select("file_id", "line_no", "is_duplicate"), "marks")
    finally:
        ordered.unpersist()
