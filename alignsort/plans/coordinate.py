"""Coordinate sort: every valid file's records in genome order.

A record's genome coordinate (``sort_key``) is its contig's offset plus its POS.
Coordinate order is ``sort_key``, then the contig's header ordinal (so POS 0 on
a contig sorts after the previous contig's last base), then the line by code
point.  ``line_no`` breaks the remaining ties between identical lines, which
makes the order total and lets range partitioning split even a key held by a
third of all records.

All files are sorted in one job.  Range partitioning on ``(file_id, key...)``
gives small files a share of a task and large files many tasks, so no file is
funnelled through a single task.

The sorts take lines as they were landed, loader copies included: copies are alike in every
key, so the sort brings them together and keeps one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators import buckets
from alignsort.operators.dictionary import contig_lookup, dictionary_files
from alignsort.operators.ordering import pin, range_sorted, sequence_within
from alignsort.operators.validation import valid_records, valid_files
from alignsort.sources.text import number_parts, read_parts, write_many_parts, write_text

COORDINATE_ORDER = ["sort_key", "ordinal", "line", "line_no"]


def coordinate_records(lines: DataFrame) -> DataFrame:
    """Records of valid files with ``rname, pos, ordinal, contig_offset, contig_len, sort_key``."""
    return valid_records(lines).select(
        "file_id",
        "line_no",
        "line",
        "rname",
        "pos",
        "ordinal",
        "contig_offset",
        "contig_len",
        "sort_key",
    )


def attach_contig_offsets(lines: DataFrame) -> DataFrame:
    """Each record of a valid file with its contig's header ordinal and start offset."""
    return coordinate_records(lines).select(
        "file_id", "line_no", "rname", "pos", "ordinal", "contig_offset"
    )


def genome_coordinates(lines: DataFrame) -> DataFrame:
    """Each record of a valid file with its 64-bit genome coordinate."""
    return coordinate_records(lines).select("file_id", "line_no", "sort_key")


def binary_payload(lines: DataFrame) -> DataFrame:
    """Keyed records carrying the line as its UTF-8 bytes, unchanged."""
    return coordinate_records(lines).select(
        "file_id", "line_no", "sort_key", F.encode("line", "UTF-8").alias("payload")
    )


def with_aligned_buckets(records: DataFrame, lines: DataFrame, n: int = buckets.ALIGNED_PARTS) -> DataFrame:
    """Add ``width`` and ``bucket`` of the aligned layout over ``n`` parts.

    The width needs only the file's genome length, which comes from the header:
    no pass over the records is needed to size the ranges.
    """
    widths = dictionary_files(lines).select(
        "file_id", buckets.aligned_width("genome_len", n).alias("width")
    )
    return records.join(pin(widths, "widths"), "file_id").withColumn(
        "bucket", buckets.aligned_bucket("sort_key", "width", n)
    )


def aligned_width(lines: DataFrame, n: int = buckets.ALIGNED_PARTS) -> DataFrame:
    """Per file with a parsable dictionary: genome length, part count and aligned width."""
    return dictionary_files(lines).select(
        "file_id",
        "genome_len",
        F.lit(n).cast("int").alias("n_parts"),
        buckets.aligned_width("genome_len", n).alias("width"),
    )


def aligned_buckets(lines: DataFrame, n: int = buckets.ALIGNED_PARTS) -> DataFrame:
    """Each record of a valid file with its coordinate and aligned part."""
    return with_aligned_buckets(coordinate_records(lines), lines, n).select(
        "file_id", "line_no", "sort_key", "bucket"
    )


def coordinate_sort_global(lines: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Every valid file's records with ``seq``, their place in coordinate order.

    Columns: ``file_id, seq, sort_key, ordinal, line``.
    """
    ordered = sequence_within(
        coordinate_records(lines), ["file_id"], COORDINATE_ORDER, n_partitions, once=True
    )
    return ordered.select("file_id", "seq", "sort_key", "ordinal", "line")


def coordinate_sort_aligned(lines: DataFrame, path: str, n: int = buckets.ALIGNED_PARTS) -> DataFrame:
    """Write records in aligned parts below ``path`` and return their order.

    Part ``i`` of a file is ``path/file_id=<id>/bucket=<i>/``.  Empty parts have no folder, and a part too large
    for one task is several files whose names follow the order.  Fails when ``path`` exists.
    Columns: ``file_id, seq, bucket, sort_key, line``.  Parts are monotone in the
    order, so the sequence is the one of :func:`coordinate_sort_global`.
    """
    keyed = with_aligned_buckets(coordinate_records(lines), lines, n)
    ordered = sequence_within(
        keyed.select("file_id", "bucket", *COORDINATE_ORDER),
        ["file_id"],
        ["bucket", *COORDINATE_ORDER],
        write=lambda rows: write_many_parts(rows, path, "line", ["file_id", "bucket"]),
        once=True,
    )
    return ordered.select("file_id", "seq", "bucket", "sort_key", "line")


def write_sorted_records(
    lines: DataFrame,
    path: str,
    n: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write each valid file's records in coordinate order under ``path/file_id=<id>/``.

    ``n`` sampled ranges (the session's shuffle width by default); the part files
    of a folder, concatenated in name order, give the file's coordinate order.
    With ``mode="overwrite"`` only the folders of the files written are replaced,
    wholly, so no line of an earlier run survives in them.
    """
    ordered = range_sorted(coordinate_records(lines), ["file_id", *COORDINATE_ORDER], n, once=True)
    write_text(ordered, path, partition_by=["file_id"], mode=mode)


def read_coordinate_parts(
    spark: SparkSession,
    path: str,
    lines: DataFrame,
    partition_schema: str = "file_id bigint",
    part_cols: Sequence[str] = ("part_file",),
) -> DataFrame:
    """Read written coordinate-sorted parts back with their order and keys.

    ``seq`` is each record's place in its file's written order (parts in
    ``part_cols`` order, lines in order inside a part).  ``sort_key`` is parsed
    again from the line and the file's contig offsets, a join whose build side
    has one row per declared contig.  Columns: the partition columns, ``seq,
    sort_key, line``.
    """
    parts = number_parts(read_parts(spark, path, partition_schema), ["file_id"], part_cols)
    offsets = pin(contig_lookup(lines).select("file_id", "rname", "contig_offset"), "contigs")
    keyed = parts.select("*", sam.rname().alias("rname"), sam.pos().alias("pos")).join(
        offsets, ["file_id", "rname"]
    )
    return keyed.withColumn("sort_key", F.col("contig_offset") + F.col("pos")).drop(
        "rname", "pos", "contig_offset", "part_file", "line_no"
    )


def with_header(lines: DataFrame, records: DataFrame | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Header lines of valid files followed by their records in coordinate order.

    ``records`` may be a part of the valid files' records (all by default).  Columns: ``file_id,
    is_header, line`` plus the ordering columns ``_section, _k1, _k2, _k3`` and the records' columns
    ``also``, null for header lines.
    """
    records = coordinate_records(lines) if records is None else records
    records = records.select(
        *also,
        "file_id",
        F.lit(False).alias("is_header"),
        "line",
        F.lit(1).alias("_section"),
        F.col("sort_key").alias("_k1"),
        F.col("ordinal").alias("_k2"),
        F.col("line_no").alias("_k3"),
    )
    valid = valid_files(lines)
    header = (
        lines.where(sam.is_header())
        .join(valid, "file_id", "left_semi")
        .select(
            "file_id",
            F.lit(True).alias("is_header"),
            "line",
            F.lit(0).alias("_section"),
            F.col("line_no").alias("_k1"),
            F.lit(0).cast("bigint").alias("_k2"),
            F.col("line_no").alias("_k3"),
        )
    )
    return header.unionByName(records, allowMissingColumns=True)


_HEADER_ORDER = ["_section", "_k1", "_k2", "line", "_k3"]


def coordinate_sort_with_header(lines: DataFrame) -> DataFrame:
    """Each valid file as a complete SAM file: header in line order, then sorted records.

    Columns: ``file_id, seq, is_header, line``.
    """
    ordered = sequence_within(with_header(lines), ["file_id"], _HEADER_ORDER, once=True)
    return ordered.select("file_id", "seq", "is_header", "line")


def write_with_header(lines: DataFrame, path: str, n: int | None = None) -> None:
    """Write each valid file to ``path/file_id=<id>/``: header first, then sorted records.

    Fails when ``path`` exists.
    """
    ordered = range_sorted(with_header(lines), ["file_id", *_HEADER_ORDER], n, once=True)
    write_text(ordered, path, partition_by=["file_id"])
