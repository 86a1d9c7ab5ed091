"""Line-level views of delivered SAM files.

Every function takes ``lines`` (``file_id, line_no, line``, each key once; see
:func:`alignsort.sources.tables.lines_once`) and works for all files at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.functions import sam


def record_lines(lines: DataFrame) -> DataFrame:
    """Alignment records: lines not starting with ``@``, blank and malformed ones included."""
    return lines.where(sam.is_record()).select("file_id", "line_no", "line")


def record_contigs(lines: DataFrame) -> DataFrame:
    """Each record's field 2 (RNAME) as written; null when the line has fewer than three fields."""
    return lines.where(sam.is_record()).select("file_id", "line_no", sam.rname().alias("rname"))


def file_line_stats(lines: DataFrame) -> DataFrame:
    """One row per file with lines: counts by line kind and header checks.

    A single hash-aggregation pass with map-side partial aggregation, so only a
    few numbers per file and task are shuffled, however large a file is.

    Columns: ``file_id, n_lines, n_records, n_header, n_sq, n_rg, n_pg, n_co, n_hd,
    n_bad_sq, genome_len, n_bad_records, claimed_order``.  ``genome_len`` sums the
    lengths of the parsable ``@SQ`` lines; ``n_bad_records`` counts records that
    are short or whose POS is not an integer.
    """
    line = F.col("line")
    hd = line.startswith("@HD")
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(sam.is_record()).alias("n_records"),
        F.count_if(sam.is_header()).alias("n_header"),
        F.count_if(sam.is_sequence_header()).alias("n_sq"),
        F.count_if(line.startswith("@RG")).alias("n_rg"),
        F.count_if(line.startswith("@PG")).alias("n_pg"),
        F.count_if(line.startswith("@CO")).alias("n_co"),
        F.count_if(hd).alias("n_hd"),
        F.count_if(sam.sq_is_bad()).alias("n_bad_sq"),
        F.try_sum(
            F.when(sam.is_sequence_header(), sam.sq_length()).otherwise(F.lit(0).cast("bigint"))
        ).alias("genome_len"),
        F.count_if(sam.is_record() & sam.record_rule().isNotNull()).alias("n_bad_records"),
    )


def claimed_order(lines: DataFrame) -> DataFrame:
    """Per file with an ``@HD`` line: the ``SO:`` value of its first ``@HD`` line (may be null)."""
    first_hd = (
        lines.where(F.col("line").startswith("@HD"))
        .groupBy("file_id")
        .agg(F.min(F.struct("line_no", "line")).alias("_hd"))
    )
    return first_hd.select("file_id", sam.claimed_sort_order(F.col("_hd.line")).alias("claimed_order"))


def header_summary(lines: DataFrame) -> DataFrame:
    """Per file: header line counts by kind and the sort order its first ``@HD`` line claims."""
    stats = file_line_stats(lines).join(claimed_order(lines), "file_id", "left")
    return stats.select(
        "file_id",
        "n_header",
        "n_sq",
        "n_rg",
        "n_pg",
        "n_co",
        (F.col("n_hd") > 0).alias("has_hd"),
        "claimed_order",
    )


def record_count(lines: DataFrame) -> DataFrame:
    """Per file with lines: the number of record lines, malformed ones included."""
    return lines.groupBy("file_id").agg(F.count_if(sam.is_record()).alias("n_records"))


def identical_record_lines(lines: DataFrame) -> DataFrame:
    """Record texts found at two or more line numbers of the same file.

    Columns: ``file_id, line, n_copies, first_line_no``.  Grouping on the text is
    a hash aggregation with map-side combining, so a text repeated many times
    still leaves each task as one partial row.
    """
    return (
        lines.where(sam.is_record())
        .groupBy("file_id", "line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n_copies") >= 2)
    )


def unplaced_share(lines: DataFrame) -> DataFrame:
    """Per file: records with three or more fields, how many are unplaced (``*``), and the share."""
    has_rname = lines.where(sam.is_record()).select("file_id", sam.rname().alias("rname"))
    return (
        has_rname.where(F.col("rname").isNotNull())
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("rname") == sam.UNPLACED).alias("n_unplaced"),
        )
        .withColumn("share", F.col("n_unplaced") / F.col("n_records"))
    )
