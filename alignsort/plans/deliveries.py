"""Deliveries over time: re-delivered paths, a sorted copy per path, re-runs, sample merges.

A landing path can be delivered again under a new ``file_id``; the later landing
supersedes the earlier one (which is often cut short).  These jobs keep sorted
output in step with the deliveries.  Tables written here are Parquet folders
partitioned by a digest of the landing path, so replacing a path's rows is one
dynamic partition overwrite: the path's folder is swapped as a unit when the
job commits, and a failed job leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from alignsort.functions import sam
from alignsort.operators.dictionary import dictionary_fingerprint
from alignsort.operators.ordering import pin, sequence_within
from alignsort.operators.validation import file_status
from alignsort.plans.coordinate import COORDINATE_ORDER, coordinate_records, write_sorted_records
from alignsort.sources.text import number_parts, read_parts


def latest_delivery_per_path(deliveries: DataFrame) -> DataFrame:
    """Per landing path: the delivery that landed last (ties to the larger ``file_id``).

    ``deliveries`` holds each ``file_id`` once.  Columns: ``path, file_id,
    landed_at, n_deliveries``.
    """
    return deliveries.groupBy("path").agg(
        F.max(F.struct("landed_at", "file_id")).alias("_last"),
        F.count(F.lit(1)).alias("n_deliveries"),
    ).select("path", "_last.file_id", "_last.landed_at", "n_deliveries")


def compare_redeliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Records that a delivery of a path adds or loses against the delivery before it.

    ``deliveries`` and ``lines`` hold each delivery and line once.  Columns: ``path, file_id, previous_file_id, line,
    n_before, n_after``, one row per delivery and distinct record whose number of occurrences changed.  Header lines
    and the order of records do not matter, nor does it whether the files are valid.
    """
    earlier = F.lag("file_id").over(Window.partitionBy("path").orderBy("landed_at", "file_id"))
    compared = deliveries.select("path", "file_id", earlier.alias("previous_file_id")).where("previous_file_id IS NOT NULL")
    compared = pin(compared, "compared-deliveries")
    pair = F.struct(*compared.columns).alias("pair")
    # A delivery in the middle takes part twice: against the one before it and the one after it.
    parts = compared.select(F.col("previous_file_id").alias("file_id"), pair, F.lit(False).alias("is_later")).unionByName(
        compared.select("file_id", pair, F.lit(True).alias("is_later"))
    )
    counts = (
        lines.where(sam.is_record())
        .join(parts, "file_id")
        .groupBy("pair", "line")
        .agg(F.count_if(~F.col("is_later")).alias("n_before"), F.count_if("is_later").alias("n_after"))
    )
    return counts.where("n_before <> n_after").select("pair.*", "line", "n_before", "n_after")


def sorted_by_file(lines: DataFrame) -> DataFrame:
    """Valid files' records in coordinate order: ``file_id, seq, sort_key, line``."""
    ordered = sequence_within(coordinate_records(lines), ["file_id"], COORDINATE_ORDER, once=True)
    return ordered.select("file_id", "seq", "sort_key", "line")


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_sorted_by_path(deliveries: DataFrame, lines: DataFrame, table_path: str) -> int:
    """Merge a batch of deliveries into the per-path sorted table at ``table_path``.

    For each path, the batch's newest valid delivery (by ``landed_at``, then
    ``file_id``) replaces the path's rows when it is newer than the delivery the
    table holds; invalid and empty deliveries change nothing.  The table holds
    ``path, file_id, landed_at, seq, line`` partitioned by ``path_key`` (a SHA-256
    of the path), plus a version row with ``seq`` 0 per path.  Re-running a batch leaves the table unchanged.  Returns the
    number of paths replaced.
    """
    spark = lines.sparkSession
    valid = file_status(lines).where(F.col("status") == "valid").select("file_id")
    candidates = (
        deliveries.join(valid, "file_id", "left_semi")
        .groupBy("path")
        .agg(F.max(F.struct("landed_at", "file_id")).alias("_new"))
    )
    current = _read_table(spark, table_path)
    if current is not None:
        held = current.groupBy("path").agg(
            F.max(F.struct("landed_at", "file_id")).alias("_held")
        )
        candidates = candidates.join(held, "path", "left").where(
            F.col("_held").isNull() | (F.col("_new") > F.col("_held"))
        )
    chosen = pin(candidates.select("path", "_new.file_id", "_new.landed_at"), "chosen-deliveries")
    chosen_lines = lines.join(chosen.select("file_id"), "file_id", "left_semi")
    records = sorted_by_file(chosen_lines).join(chosen, "file_id")
    # One version row (seq 0) per replaced path, so a delivery without records
    # still replaces the path's folder and records which delivery it holds.
    versions = chosen.select(
        "file_id", F.lit(0).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("line"),
        "path", "landed_at",
    )
    rows = records.select("file_id", "seq", "line", "path", "landed_at").unionByName(versions).select(
        "path", "file_id", "landed_at", "seq", "line", F.sha2("path", 256).alias("path_key")
    )
    n_paths = chosen.count()
    if n_paths:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("path_key")
            .parquet(table_path)
        )
    return n_paths


def sorted_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The per-path sorted table: ``path, file_id, seq, line`` (version rows left out)."""
    return (
        spark.read.parquet(table_path)
        .where(F.col("seq") > 0)
        .select("path", "file_id", "seq", "line")
    )


def overwrite_sorted_output(lines: DataFrame, path: str, n: int | None = None) -> None:
    """Coordinate-sort every valid file into ``path/file_id=<id>/``, replacing earlier output.

    The folder of every file in ``lines`` is replaced as a whole, so none of an earlier run's
    lines survive in it: a file that now has only a header, or is no longer valid, has an empty folder afterwards.
    Folders of other files are left alone.
    """
    spark = lines.sparkSession
    held = _files_with_output(spark, path)
    write_sorted_records(lines, path, n=n, mode="overwrite")
    if held is None:
        return
    written = coordinate_records(lines).select("file_id").distinct()
    emptied = held.join(lines.select("file_id").distinct(), "file_id", "left_semi").join(written, "file_id", "left_anti")
    nothing = spark.createDataFrame([], "value string")
    for row in emptied.toLocalIterator():
        nothing.write.mode("overwrite").text(f"{path}/file_id={row.file_id}")


def _files_with_output(spark: SparkSession, path: str) -> DataFrame | None:
    """The files (``file_id``) whose folders below ``path`` hold any text, as a written table; None if there is no such folder."""
    try:
        found = spark.read.format("binaryFile").load(path)
    except AnalysisException:
        return None
    if "file_id" not in found.columns:
        return None
    return pin(found.where("length > 0").select(F.col("file_id").cast("bigint")).distinct(), "held-files")


def read_sorted_output(spark: SparkSession, path: str) -> DataFrame:
    """Read coordinate-sorted folders back: ``file_id, seq, line`` in the order written."""
    parts = read_parts(spark, path, "file_id bigint")
    return number_parts(parts, ["file_id"]).select("file_id", "seq", "line")


def merge_sample_files_by_coordinate(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge each sample's current valid files that share a contig dictionary into one order.

    Current files are the latest delivery of each path.  Files are grouped by
    sample and dictionary digest (same contigs, same order), so their genome
    coordinates share one axis.  Within a group, records follow coordinate order,
    then ``file_id``.  Columns: ``sample, dictionary_id, seq, file_id, sort_key, line``.
    Deliveries without a sample are not merged.
    """
    current = latest_delivery_per_path(deliveries).select("file_id")
    samples = deliveries.where(F.col("sample").isNotNull()).select("file_id", "sample")
    groups = samples.join(current, "file_id", "left_semi").join(
        dictionary_fingerprint(lines), "file_id"
    )
    records = coordinate_records(lines).join(pin(groups, "merge-groups"), "file_id")
    ordered = sequence_within(
        records,
        ["sample", "dictionary_id"],
        ["sort_key", "ordinal", "line", "file_id", "line_no"],
        once=True,
    )
    return ordered.select("sample", "dictionary_id", "seq", "file_id", "sort_key", "line")
