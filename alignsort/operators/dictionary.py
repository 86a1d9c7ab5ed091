"""Contig dictionaries: from ``@SQ`` header lines to offsets on one genome-wide axis.

Contig order is header order (``line_no``), never name order.  A contig's offset
is the total length of the contigs declared before it, so ``offset + POS`` puts
every record of a file on one 64-bit axis.  A name declared twice keeps its last
declaration's offset while both lengths count, and the unplaced contig ``*``
follows all declared ones at the total length.

Header lines are a tiny share of any file (one per contig), so windows over a
file's ``@SQ`` lines stay small even for the largest file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators.lines import file_line_stats
from alignsort.sources.tables import header_lines_once


def sequence_header_lines(lines: DataFrame) -> DataFrame:
    """``@SQ`` lines with ``ordinal``, their 0-based place among the file's ``@SQ`` lines."""
    in_file = Window.partitionBy("file_id").orderBy("line_no")
    return lines.where(sam.is_sequence_header()).select(
        "file_id",
        "line_no",
        (F.row_number().over(in_file) - 1).cast("bigint").alias("ordinal"),
        "line",
    )


def parsed_sequence_headers(lines: DataFrame) -> DataFrame:
    """Every ``@SQ`` line parsed: ``file_id, line_no, ordinal, rname, contig_len, contig_offset, line``.

    ``rname`` or ``contig_len`` is null when the tag is missing or malformed.
    ``contig_offset`` sums the lengths of the earlier ``@SQ`` lines.  Loader copies in ``lines`` do no harm.
    """
    in_file = Window.partitionBy("file_id").orderBy("line_no")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    declared = lines.where(sam.is_sequence_header()).select("file_id", "line_no", "line").distinct()
    return declared.select(
        "file_id",
        "line_no",
        (F.row_number().over(in_file) - 1).cast("bigint").alias("ordinal"),
        sam.sq_name().alias("rname"),
        sam.sq_length().alias("contig_len"),
        F.when(F.row_number().over(in_file) == 1, F.lit(0).cast("bigint"))
        .otherwise(F.try_sum(F.coalesce(sam.sq_length(), F.lit(0))).over(earlier))
        .alias("contig_offset"),
        "line",
    )


def bad_sequence_headers(lines: DataFrame) -> DataFrame:
    """``@SQ`` lines without a name or a digit-only length: ``file_id, line_no, line``."""
    return lines.where(sam.sq_is_bad()).select("file_id", "line_no", "line")


def dictionary_files(lines: DataFrame) -> DataFrame:
    """Files with lines whose every ``@SQ`` line has a name and a digit-only length.

    A file whose lengths add up to more than 64 bits hold has no genome axis and is left
    out, so its records count as naming unknown contigs.
    Columns: ``file_id, n_contigs, genome_len``; a file without ``@SQ`` lines has
    zero contigs and length 0.
    """
    return (
        file_line_stats(header_lines_once(lines))
        .where((F.col("n_bad_sq") == 0) & F.col("genome_len").isNotNull())
        .select("file_id", F.col("n_sq").alias("n_contigs"), "genome_len")
    )


def genome_length(lines: DataFrame) -> DataFrame:
    """Per file with a parsable dictionary: contig count and genome length, repeats counted."""
    return dictionary_files(lines)


def sequence_dictionary(lines: DataFrame) -> DataFrame:
    """``file_id, ordinal, rname, contig_len`` for files whose every ``@SQ`` line parses."""
    return parsed_sequence_headers(lines).join(
        dictionary_files(lines).select("file_id"), "file_id", "left_semi"
    ).select("file_id", "ordinal", "rname", "contig_len")


def contig_offsets(lines: DataFrame) -> DataFrame:
    """``file_id, ordinal, rname, contig_len, contig_offset`` in header order; repeats kept."""
    return parsed_sequence_headers(lines).join(
        dictionary_files(lines).select("file_id"), "file_id", "left_semi"
    ).select("file_id", "ordinal", "rname", "contig_len", "contig_offset")


def offsets_with_unplaced(lines: DataFrame) -> DataFrame:
    """Contig offsets plus ``*`` per file, after every declared contig, at the genome length."""
    declared = contig_offsets(lines).select("file_id", "ordinal", "rname", "contig_offset")
    unplaced = dictionary_files(lines).select(
        "file_id",
        F.col("n_contigs").alias("ordinal"),
        F.lit(sam.UNPLACED).alias("rname"),
        F.col("genome_len").alias("contig_offset"),
    )
    return declared.unionByName(unplaced)


def _latest(offsets: DataFrame) -> DataFrame:
    return offsets.groupBy("file_id", "rname").agg(
        F.max("ordinal").alias("ordinal"),
        F.max_by("contig_offset", "ordinal").alias("contig_offset"),
    )


def latest_offset_per_contig(lines: DataFrame) -> DataFrame:
    """One offset per contig name: the one of its last declaration (``*`` included)."""
    return _latest(offsets_with_unplaced(lines)).select(
        "file_id", "rname", "ordinal", "contig_offset"
    )


def contig_lookup(lines: DataFrame) -> DataFrame:
    """Name-to-offset map for every file with lines, used to key records.

    ``file_id, rname, ordinal, contig_offset, contig_len`` for each declared name
    (its last declaration) and ``*``.  Files with a malformed ``@SQ`` line are
    included, so a record can still be judged against the names they declare;
    such files are never sorted, so their offsets are not used.
    """
    named = parsed_sequence_headers(lines).where(F.col("rname").isNotNull()).select(
        "file_id", "rname", "ordinal", "contig_offset", "contig_len"
    )
    unplaced = file_line_stats(header_lines_once(lines)).select(
        "file_id",
        F.lit(sam.UNPLACED).alias("rname"),
        F.col("n_sq").alias("ordinal"),
        F.col("genome_len").alias("contig_offset"),
        F.lit(None).cast("bigint").alias("contig_len"),
    )
    return (
        named.unionByName(unplaced)
        .groupBy("file_id", "rname")
        .agg(
            F.max("ordinal").alias("ordinal"),
            F.max_by(F.struct("contig_offset", "contig_len"), "ordinal").alias("_at"),
        )
        .select("file_id", "rname", "ordinal", "_at.contig_offset", "_at.contig_len")
    )


def repeated_contig_names(lines: DataFrame) -> DataFrame:
    """Names declared by two or more ``@SQ`` lines of a file, with the last declaration's ordinal."""
    return (
        parsed_sequence_headers(lines)
        .where(F.col("rname").isNotNull())
        .groupBy("file_id", "rname")
        .agg(
            F.count(F.lit(1)).alias("n_declarations"),
            F.max("ordinal").alias("last_ordinal"),
        )
        .where(F.col("n_declarations") >= 2)
    )


def dictionary_fingerprint(lines: DataFrame) -> DataFrame:
    """A digest of each parsable dictionary: names and lengths in header order.

    Files with equal fingerprints declare the same contigs in the same order, so
    their genome coordinates are comparable.  Columns: ``file_id, dictionary_id``.
    """
    entries = contig_offsets(lines).select(
        "file_id", F.struct("ordinal", "rname", "contig_len").alias("_e")
    )
    digests = entries.groupBy("file_id").agg(
        F.sha2(
            F.to_json(F.array_sort(F.collect_list("_e"))), 256
        ).alias("dictionary_id")
    )
    empty = dictionary_files(lines).where(F.col("n_contigs") == 0).select(
        "file_id", F.sha2(F.lit("[]"), 256).alias("dictionary_id")
    )
    return digests.unionByName(empty)
