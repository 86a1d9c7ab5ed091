"""Parsing rules the sort needs, checked per line and rolled up per file.

Rules, in reporting order:

1. ``bad_sq``: an ``@SQ`` line lacks ``SN:`` or a digit-only ``LN:``, or its contig would end
   beyond the largest 64-bit coordinate.
2. ``short_record``: a record has fewer than four fields.
3. ``bad_pos``: a record's POS is not 1 to 18 ASCII digits.
4. ``unknown_contig``: a record's RNAME is neither ``*`` nor a name its file declares.

A file breaking any rule is not sorted; its offending lines are set aside with
the rule they break.  A file is *position-valid* when its records pass rules 2
and 3, which is all the POS-only sorts need.

Records meet their file's contig names in one equi-join on ``(file_id, rname)``.
The name table has one row per declared contig and the table of invalid files one per
file.  Both are written first, so Spark knows their sizes and broadcasts them without
shuffling a record; beyond the broadcast threshold they become shuffle joins whose
hot keys (``*`` of a large file) are split by skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators.dictionary import contig_lookup, parsed_sequence_headers
from alignsort.operators.lines import file_line_stats
from alignsort.operators.ordering import pin


def checked_records(lines: DataFrame) -> DataFrame:
    """Records with parsed fields, their contig's place and offset, and the first rule they break.

    Columns: ``file_id, line_no, line, rname, pos, ordinal, contig_offset,
    contig_len, sort_key, local_rule, rule``.  ``sort_key`` is ``contig_offset + pos``
    and is null when either is unknown.
    """
    records = lines.where(sam.is_record()).select(
        "file_id",
        "line_no",
        "line",
        sam.rname().alias("rname"),
        sam.pos().alias("pos"),
        sam.record_rule().alias("local_rule"),
    )
    keyed = records.join(pin(contig_lookup(lines), "contigs"), ["file_id", "rname"], "left")
    rule = F.coalesce(
        F.col("local_rule"),
        F.when(F.col("ordinal").isNull(), F.lit(sam.UNKNOWN_CONTIG)),
    )
    return keyed.select(
        "file_id",
        "line_no",
        "line",
        "rname",
        "pos",
        "ordinal",
        "contig_offset",
        "contig_len",
        F.try_add("contig_offset", "pos").alias("sort_key"),
        "local_rule",
        rule.alias("rule"),
    )


def bad_lines(lines: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Every line that breaks a rule: ``file_id, line_no, reason, line``.

    ``checked`` is the result of :func:`checked_records` where the caller has it already.
    """
    end = F.try_add("contig_offset", "contig_len")
    sq = parsed_sequence_headers(lines).where(F.col("rname").isNull() | end.isNull()).select(
        "file_id", "line_no", F.lit(sam.BAD_SQ).alias("reason"), "line"
    )
    checked = checked_records(lines) if checked is None else checked
    records = checked.where(F.col("rule").isNotNull()).select(
        "file_id", "line_no", F.col("rule").alias("reason"), "line"
    )
    return sq.unionByName(records)


def file_status(lines: DataFrame) -> DataFrame:
    """One row per file with lines: counts, status, the first broken rule and its first line.

    Columns: ``file_id, n_lines, n_records, status, reason, position_valid,
    bad_line_no, bad_line``.  ``reason`` is the earliest rule in reporting order
    that any line breaks; ``bad_line_no`` and ``bad_line`` name the first line (by
    line number) breaking it.
    """
    first_bad = (
        bad_lines(lines)
        .groupBy("file_id")
        .agg(
            F.min(F.struct(sam.rule_rank("reason").alias("r"), "line_no", "line")).alias("_first")
        )
    )
    stats = file_line_stats(lines)
    return stats.join(first_bad, "file_id", "left").select(
        "file_id",
        "n_lines",
        "n_records",
        F.when(F.col("_first").isNull(), F.lit("valid")).otherwise(F.lit("invalid")).alias(
            "status"
        ),
        sam.rule_name(F.col("_first.r")).alias("reason"),
        (F.col("n_bad_records") == 0).alias("position_valid"),
        F.col("_first.line_no").alias("bad_line_no"),
        F.col("_first.line").alias("bad_line"),
    )


def validate_files(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Status of every delivered file, ``empty`` when it has no lines.

    ``deliveries`` holds one row per ``file_id``.  Columns as :func:`file_status`.
    """
    status = file_status(lines)
    return (
        deliveries.select("file_id")
        .join(status, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
            F.coalesce("n_records", F.lit(0).cast("bigint")).alias("n_records"),
            F.coalesce("status", F.lit("empty")).alias("status"),
            "reason",
            F.coalesce("position_valid", F.lit(True)).alias("position_valid"),
            "bad_line_no",
            "bad_line",
        )
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files that are not sorted, with why: ``file_id, reason, line_no, rname, line``.

    The line is the first that breaks the file's first broken rule; ``rname`` is the contig
    it names, null for a header line.
    """
    return file_status(lines).where(F.col("status") == "invalid").select(
        "file_id",
        "reason",
        F.col("bad_line_no").alias("line_no"),
        F.when(sam.is_record("bad_line"), sam.rname("bad_line")).alias("rname"),
        F.col("bad_line").alias("line"),
    )


def invalid_files(lines: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Files with at least one rule-breaking line (``file_id`` once), as a written table."""
    return pin(bad_lines(lines, checked).select("file_id").distinct(), "invalid-files")


def valid_files(lines: DataFrame) -> DataFrame:
    """Files with lines that break no rule (``file_id`` once), those with only a header too."""
    return lines.select("file_id").distinct().join(invalid_files(lines), "file_id", "left_anti")


def valid_records(lines: DataFrame) -> DataFrame:
    """Keyed records (see :func:`checked_records`) of the files that break no rule."""
    checked = checked_records(lines)
    return checked.join(invalid_files(lines, checked), "file_id", "left_anti")


def position_records(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, line, pos`` for the records of position-valid files.

    A file is dropped whole when any record is short or has a non-integer POS.
    """
    records = lines.where(sam.is_record()).select(
        "file_id", "line_no", "line", sam.pos().alias("pos"), sam.record_rule().alias("_rule")
    )
    broken = pin(records.where(F.col("_rule").isNotNull()).select("file_id").distinct(), "broken-files")
    return records.join(broken, "file_id", "left_anti").drop("_rule")


def unknown_contig_records(lines: DataFrame) -> DataFrame:
    """Per file with a parsable dictionary: undeclared RNAME values and how many records use each."""
    ok_files = file_line_stats(lines).where(F.col("n_bad_sq") == 0).select("file_id")
    return (
        checked_records(lines)
        .where(F.col("rname").isNotNull() & F.col("ordinal").isNull())
        .join(ok_files, "file_id", "left_semi")
        .groupBy("file_id", "rname")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
