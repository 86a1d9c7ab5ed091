"""POS sorts: records ordered by position alone, contigs interleaved.

These read no header: a file qualifies when every record has at least four
fields and an integer POS.  Position order is POS, then the line by code point;
``line_no`` breaks ties between identical lines.  Layouts differ in how the POS
range is cut into output parts: sampled ranges, fixed-width ranges sized from the
file's largest POS, the two-tier variant, or proportional scaling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators import buckets
from alignsort.operators.ordering import pin, range_sorted, sequence_within
from alignsort.operators.validation import position_records
from alignsort.sources.text import concat_key_line, number_parts, read_parts, write_many_parts, write_text

POSITION_ORDER = ["pos", "line", "line_no"]
KEY_PAYLOAD = "ABCD"  # constant payload that replaces the line in key-only sorts


def record_positions(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, pos`` for each record of a position-valid file."""
    return position_records(lines).select("file_id", "line_no", "pos")


def max_position(lines: DataFrame) -> DataFrame:
    """Largest POS per position-valid file with records, unplaced records included."""
    return position_records(lines).groupBy("file_id").agg(F.max("pos").alias("max_pos"))


def with_max_position(lines: DataFrame) -> DataFrame:
    """Position records with their file's largest POS (``max_pos``), from a per-file aggregate."""
    records = position_records(lines)
    tops = pin(records.groupBy("file_id").agg(F.max("pos").alias("max_pos")), "max-positions")
    return records.join(tops, "file_id")


def position_keys_only(lines: DataFrame) -> DataFrame:
    """POS keys with the line replaced by a constant payload."""
    return record_positions(lines).withColumn("payload", F.lit(KEY_PAYLOAD))


def write_keyed_lines_frame(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, out_line``: POS in decimal, a tab, the line unchanged."""
    return position_records(lines).select(
        "file_id", "line_no", concat_key_line("pos").alias("out_line")
    )


def write_keyed_lines(lines: DataFrame, path: str) -> None:
    """Write each record as POS, tab, line, under ``path/file_id=<id>/`` in file order."""
    keyed = position_records(lines).select(
        "file_id", "line_no", concat_key_line("pos").alias("out_line")
    )
    write_text(range_sorted(keyed, ["file_id", "line_no"]), path, "out_line", ["file_id"])


def strip_header(lines: DataFrame) -> DataFrame:
    """Record lines of position-valid files, unchanged and unsorted."""
    return position_records(lines).select("file_id", "line_no", "line")


def write_stripped(lines: DataFrame, path: str) -> None:
    """Write record lines without the header, in file order, under ``path/file_id=<id>/``."""
    records = position_records(lines)
    write_text(range_sorted(records, ["file_id", "line_no"]), path, partition_by=["file_id"])


def position_sort_builtin(lines: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """POS order with one total sort: ``file_id, seq, pos, line``."""
    return sequence_within(
        position_records(lines), ["file_id"], POSITION_ORDER, n_partitions, once=True
    ).select("file_id", "seq", "pos", "line")


def position_keys_sort(lines: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Key-only POS sort: ``file_id, seq, pos, payload``; equal POS are interchangeable."""
    keys = position_records(lines).select("file_id", "line_no", "pos")
    return sequence_within(keys, ["file_id"], ["pos", "line_no"], n_partitions, once=True).select(
        "file_id", "seq", "pos", F.lit(KEY_PAYLOAD).alias("payload")
    )


def fixed_width_buckets(lines: DataFrame, n: int = buckets.FIXED_PARTS) -> DataFrame:
    """Position records with ``bucket``: ``n`` equal POS ranges, the top key clamped."""
    recs = with_max_position(lines)
    return recs.withColumn(
        "bucket", buckets.fixed_bucket("pos", buckets.fixed_width("max_pos", n), n)
    )


def two_tier_buckets(
    lines: DataFrame, n: int = buckets.TWO_TIER_PARTS, d: int = buckets.TWO_TIER_SHIFT
) -> DataFrame:
    """Position records with the two-tier ``bucket`` over ``n + d`` parts."""
    recs = with_max_position(lines)
    return recs.withColumn(
        "bucket", buckets.two_tier_bucket("pos", buckets.fixed_width("max_pos", n), n, d)
    )


def proportional_buckets(lines: DataFrame, n: int = buckets.PROPORTIONAL_PARTS) -> DataFrame:
    """Position records with ``bucket = (pos * n) div (max_pos + 1)``."""
    recs = with_max_position(lines)
    return recs.withColumn("bucket", buckets.proportional_bucket("pos", "max_pos", n))


def write_bucket_sorted(bucketed: DataFrame, path: str, keyed: bool = False) -> DataFrame:
    """Write records in POS order as one part per bucket, and return that order.

    Bucket ``i`` of a file is ``path/file_id=<id>/bucket=<i>/``; with ``keyed``, each line has its POS and a tab
    in front.  Fails when ``path`` exists.  Columns: ``file_id, seq, bucket, pos, line``.
    """
    text = concat_key_line("pos") if keyed else "line"
    return sequence_within(
        bucketed.select("file_id", "bucket", *POSITION_ORDER),
        ["file_id"],
        ["bucket", *POSITION_ORDER],
        write=lambda rows: write_many_parts(rows, path, text, ["file_id", "bucket"]),
        once=True,
    ).select("file_id", "seq", "bucket", "pos", "line")


def write_position_sorted(lines: DataFrame, path: str, n: int | None = None) -> int:
    """Write records in POS order under ``path/file_id=<id>/`` and return how many were written."""
    ordered = range_sorted(position_records(lines), ["file_id", *POSITION_ORDER], n, once=True)
    write_text(ordered, path, partition_by=["file_id"])
    return lines.sparkSession.read.option("lineSep", "\n").text(path).count()


def read_position_parts(
    spark: SparkSession,
    path: str,
    partition_schema: str = "file_id bigint",
    part_cols: Sequence[str] = ("part_file",),
) -> DataFrame:
    """Read written POS-sorted parts back: the partition columns, ``seq, pos, line``.

    ``seq`` is each record's place in its file's written order.
    """
    parts = number_parts(read_parts(spark, path, partition_schema), ["file_id"], part_cols)
    return parts.select("*", sam.pos().alias("pos")).drop("part_file", "line_no")
