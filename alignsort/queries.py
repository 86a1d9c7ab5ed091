"""Ready-made jobs over a folder of landing tables.

Each function takes a session and the folder holding ``sam_lines.parquet``,
``sam_files.parquet`` and ``sort_requests.parquet``, and returns a DataFrame.
Jobs that write sorted parts write them under a fresh folder in the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  Those with a few parts per
file return what they wrote, read back, so the written output itself is what the
result shows.  The bucket layouts write a folder per file and part, thousands of
folders per file; listing them would cost more than the sort, so those jobs
return the order computed from the same records, which is the order written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignsort.operators import buckets, dictionary, lines as line_ops, typed, validation
from alignsort.operators.ordering import pin
from alignsort.plans import coordinate, coverage, deliveries, duplicates, position, reads, reports, variants
from alignsort.session import new_work_dir
from alignsort.sources import tables
from alignsort.streaming import jobs as streaming

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.lines_once(tables.read_sam_lines(spark, f"{tables_dir}/sam_lines.parquet"))


def _landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines as they were landed, loader copies included, for the sorts, which drop copies themselves."""
    return tables.read_sam_lines(spark, f"{tables_dir}/sam_lines.parquet")


def _all_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the delivered files and of the merged file, loader copies included."""
    return tables.read_sam_lines(spark, f"{tables_dir}/sam_lines.parquet", f"{tables_dir}/merged_sam_lines.parquet")


def _header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.header_lines_once(tables.read_sam_lines(spark, f"{tables_dir}/sam_lines.parquet"))


def _line_starts(spark: SparkSession, tables_dir: str, fields: int) -> DataFrame:
    """Lines cut after their first fields, for jobs that read no more of them."""
    raw = tables.read_sam_lines(spark, f"{tables_dir}/sam_lines.parquet")
    return tables.lines_once(raw, F.substring_index("line", "\t", fields))


def _shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with copies removed, written once as a table in the shared work folder.

    Jobs whose plan reads the lines in several branches (the records, the per-file
    checks, the contig dictionary) scan this table instead of each branch removing
    copies with its own shuffle of every line: one shuffle and one write replace
    several full shuffles.  The written table also cuts the lineage, so a lost
    executor re-reads it rather than recomputing it.
    """
    return pin(_lines(spark, tables_dir), "lines")


def _report_rejected(lines: DataFrame) -> None:
    """Write which files are left out, with the first line or contig at fault, and log where."""
    out = new_work_dir(lines.sparkSession, "rejected-files")
    validation.rejected_files(lines).write.parquet(out)
    log.info("files left out are listed in %s", out)


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.deliveries_once(tables.read_sam_files(spark, f"{tables_dir}/sam_files.parquet"))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.requests_once(
        tables.read_sort_requests(spark, f"{tables_dir}/sort_requests.parquet")
    )


# Lines and header -----------------------------------------------------------


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line once per (file, line number), text unchanged."""
    return _lines(spark, tables_dir)


def record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment record lines of every file, header lines dropped."""
    return line_ops.record_lines(_lines(spark, tables_dir))


def sequence_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``@SQ`` lines with their place among the file's ``@SQ`` lines."""
    return dictionary.sequence_header_lines(_header_lines(spark, tables_dir))


def record_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS of every record of position-valid files."""
    return position.record_positions(_shared_lines(spark, tables_dir))


def record_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RNAME of every record, as written."""
    return line_ops.record_contigs(_line_starts(spark, tables_dir, 3))


def sequence_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered contig names and lengths of each file with a parsable header.

    The ``@SQ`` lines that fail a file are written to a table beside it.
    """
    lines = _header_lines(spark, tables_dir)
    dictionary.bad_sequence_headers(lines).write.parquet(new_work_dir(spark, "bad-headers"))
    return dictionary.sequence_dictionary(lines)


def contig_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start offset of every declared contig on the file's genome axis."""
    return dictionary.contig_offsets(_header_lines(spark, tables_dir))


def offsets_with_unplaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig offsets plus the unplaced contig ``*`` at the genome length."""
    return dictionary.offsets_with_unplaced(_header_lines(spark, tables_dir))


def latest_offset_per_contig(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One offset per contig name, from its last declaration."""
    return dictionary.latest_offset_per_contig(_header_lines(spark, tables_dir))


def genome_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig count and genome length per file."""
    return dictionary.genome_length(_header_lines(spark, tables_dir))


def header_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header line counts by kind and the claimed sort order per file."""
    return line_ops.header_summary(_header_lines(spark, tables_dir))


def dictionary_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A digest per file of its contig names and lengths in header order.

    Files with equal digests put their records on the same genome axis, so their
    coordinate-sorted outputs can be merged.
    """
    return dictionary.dictionary_fingerprint(_header_lines(spark, tables_dir))


def repeated_contig_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig names declared more than once in a header."""
    return dictionary.repeated_contig_names(_header_lines(spark, tables_dir))


# Validation -----------------------------------------------------------------


def validate_sam_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every delivered file; the detailed table (with the offending line) is written too."""
    status = validation.validate_files(_deliveries(spark, tables_dir), _shared_lines(spark, tables_dir))
    out = new_work_dir(spark, "file-status")
    status.write.parquet(out)
    return spark.read.parquet(out).select(
        "file_id", "n_lines", "n_records", "status", "reason", "position_valid"
    )


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that would stop the sort, with the rule it breaks, written to its own table."""
    bad = validation.bad_lines(_shared_lines(spark, tables_dir))
    out = new_work_dir(spark, "quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def unknown_contig_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared contig names used by records, with their record counts."""
    return validation.unknown_contig_records(_shared_lines(spark, tables_dir))


def load_typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records as a written table with a column per field; those that do not parse go to another."""
    lines = _shared_lines(spark, tables_dir)
    typed.untyped_records(lines).write.parquet(new_work_dir(spark, "untyped-records"))
    return pin(typed.typed_records(lines), "typed-records")


def flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's records counted by alignment flag."""
    return typed.flag_summary(_line_starts(spark, tables_dir, 2))


# Keys and layouts -------------------------------------------------------------


def attach_contig_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of a valid file with its contig's ordinal and offset; rejected files are reported."""
    lines = _shared_lines(spark, tables_dir)
    _report_rejected(lines)
    return coordinate.attach_contig_offsets(lines)


def genome_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of a valid file with its genome coordinate."""
    return coordinate.genome_coordinates(_shared_lines(spark, tables_dir))


def position_keys_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS keys with a constant payload instead of the line."""
    return position.position_keys_only(_shared_lines(spark, tables_dir))


def binary_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records with the line carried as UTF-8 bytes."""
    return coordinate.binary_payload(_shared_lines(spark, tables_dir))


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines per file."""
    return line_ops.record_count(_line_starts(spark, tables_dir, 1))


def max_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest POS per position-valid file."""
    return position.max_position(_shared_lines(spark, tables_dir))


def aligned_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned range width per file, from the genome length alone."""
    return coordinate.aligned_width(_header_lines(spark, tables_dir))


def aligned_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned part of every record of a valid file."""
    return coordinate.aligned_buckets(_shared_lines(spark, tables_dir))


def fixed_width_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width POS part of every record of a position-valid file."""
    return position.fixed_width_buckets(_shared_lines(spark, tables_dir)).select(
        "file_id", "line_no", "pos", "bucket"
    )


def two_tier_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-tier POS part of every record of a position-valid file."""
    return position.two_tier_buckets(_shared_lines(spark, tables_dir)).select(
        "file_id", "line_no", "pos", "bucket"
    )


def proportional_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proportional POS part of every record of a position-valid file."""
    return position.proportional_buckets(_shared_lines(spark, tables_dir)).select(
        "file_id", "line_no", "pos", "bucket"
    )


# Reports ----------------------------------------------------------------------


def aligned_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per aligned part, empty parts included."""
    return reports.aligned_partition_sizes(_shared_lines(spark, tables_dir))


def fixed_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per fixed-width POS part, empty parts included."""
    return reports.fixed_partition_sizes(_shared_lines(spark, tables_dir))


def partition_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest part over mean part per file and arithmetic layout."""
    return reports.partition_balance_report(_shared_lines(spark, tables_dir))


def sampled_partition_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part sizes of the sampled coordinate layout per file."""
    return reports.sampled_partition_balance(_shared_lines(spark, tables_dir))


def approx_range_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated cut points of 3,000 near-equal coordinate ranges per file."""
    return reports.approx_range_boundaries(_shared_lines(spark, tables_dir))


def approx_distinct_sort_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct coordinates per file."""
    return reports.approx_distinct_sort_keys(_shared_lines(spark, tables_dir))


def hot_sort_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most shared coordinates per file."""
    return reports.hot_sort_keys(_shared_lines(spark, tables_dir))


def unplaced_share_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of unplaced records per file."""
    return line_ops.unplaced_share(_line_starts(spark, tables_dir, 3))


def contig_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per declared contig and ``*``, empty contigs included."""
    return reports.contig_record_counts(_shared_lines(spark, tables_dir))


def already_sorted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each valid file is already in coordinate order, and whether it claims so."""
    return reports.already_sorted_files(_shared_lines(spark, tables_dir))


def out_of_range_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placed records at POS 0 or beyond their contig's end."""
    return reports.out_of_range_positions(_shared_lines(spark, tables_dir))


def identical_record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts repeated at different line numbers of a file."""
    return line_ops.identical_record_lines(_lines(spark, tables_dir))


def aligned_part_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate range and record count of every non-empty aligned part."""
    return reports.aligned_part_ranges(_shared_lines(spark, tables_dir))


def contig_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each contig the reads of a valid file cover, and how deeply."""
    return coverage.contig_coverage(_shared_lines(spark, tables_dir))


def mark_duplicate_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which records repeat another read's fragment; also written as sorted text with their FLAGs set."""
    return duplicates.write_marked_records(_landed_lines(spark, tables_dir), new_work_dir(spark, "marked"))


def find_variant_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions where the reads of a valid file disagree on the base, merged file included."""
    return variants.find_variant_sites(_all_raw_lines(spark, tables_dir))


# Reads ------------------------------------------------------------------------


def revert_to_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file's reads as they were sequenced; also written as FASTQ text, pairs apart from the rest."""
    return reads.write_reverted_reads(_all_raw_lines(spark, tables_dir), new_work_dir(spark, "fastq"))


def cycle_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base quality and composition of every file's reads by sequencing cycle."""
    return reads.cycle_quality_profile(reads.sequenced_reads(_all_raw_lines(spark, tables_dir)))


# Sorts ------------------------------------------------------------------------


def coordinate_sort_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid file's records in coordinate order, with their place."""
    return coordinate.coordinate_sort_global(_landed_lines(spark, tables_dir))


def coordinate_sort_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned-layout coordinate sort: writes a folder per file and part; returns the order written.

    The order comes from the sorted rows that were written, not from the files:
    listing one folder per non-empty part of every file costs more than the sort.
    """
    lines = _landed_lines(spark, tables_dir)
    _report_rejected(lines)
    return coordinate.coordinate_sort_aligned(lines, new_work_dir(spark, "aligned"))


def coordinate_sort_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled-layout coordinate sort: up to 3,000 ordered parts per file; returns the written order."""
    lines = _landed_lines(spark, tables_dir)
    out = new_work_dir(spark, "sampled")
    coordinate.write_sorted_records(lines, out, n=buckets.SAMPLED_COORDINATE_PARTS)
    return coordinate.read_coordinate_parts(spark, out, lines).select(
        "file_id", "seq", "sort_key", "line"
    )


def overwrite_sorted_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort into a folder, replacing what it holds of these files; returns what it holds then."""
    lines = _landed_lines(spark, tables_dir)
    out = new_work_dir(spark, "overwrite")
    deliveries.overwrite_sorted_output(lines, out)
    return deliveries.read_sorted_output(spark, out)


def _report_count(name: str, df: DataFrame) -> DataFrame:
    log.info("%s: %d records after sorting", name, df.count())
    return df


def position_sort_builtin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position-valid file's records by POS with one total sort; logs the sorted count."""
    return _report_count(
        "position_sort_builtin", position.position_sort_builtin(_landed_lines(spark, tables_dir))
    )


def position_keys_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-only POS sort with a constant payload; logs the key count before and after sorting."""
    lines = _shared_lines(spark, tables_dir)
    log.info("position_keys_sort: %d keys before sorting", position.position_keys_only(lines).count())
    return _report_count("position_keys_sort", position.position_keys_sort(lines))


def position_sort_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS sort written as 2,700 sampled ranges; logs the sorted count, returns the written order."""
    out = new_work_dir(spark, "position-sampled")
    n = position.write_position_sorted(
        _landed_lines(spark, tables_dir), out, buckets.SAMPLED_POSITION_PARTS
    )
    log.info("position_sort_sampled: %d records after sorting", n)
    return position.read_position_parts(spark, out).select("file_id", "seq", "pos", "line")


def position_sort_two_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS sort written in the two-tier layout; returns the order."""
    bucketed = position.two_tier_buckets(_landed_lines(spark, tables_dir))
    return position.write_bucket_sorted(bucketed, new_work_dir(spark, "two-tier"))


def position_sort_proportional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS sort written as 2,700 proportional parts; returns the order."""
    bucketed = position.proportional_buckets(_landed_lines(spark, tables_dir))
    return position.write_bucket_sorted(bucketed, new_work_dir(spark, "proportional"))


def strip_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines of position-valid files, unsorted; also written as text without the header."""
    lines = _shared_lines(spark, tables_dir)
    position.write_stripped(lines, new_work_dir(spark, "stripped"))
    return position.strip_header(lines)


def write_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS, a tab and the line for every record of a position-valid file; also written as text."""
    lines = _shared_lines(spark, tables_dir)
    position.write_keyed_lines(lines, new_work_dir(spark, "keyed"))
    return position.write_keyed_lines_frame(lines)


# Deliveries and requests ---------------------------------------------------------


def latest_delivery_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery that landed last for every landing path."""
    return deliveries.latest_delivery_per_path(_deliveries(spark, tables_dir))


def compare_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that each delivery of a path adds or loses against the one before it."""
    return deliveries.compare_redeliveries(_deliveries(spark, tables_dir), _lines(spark, tables_dir))


def upsert_sorted_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-path sorted table after merging all deliveries."""
    lines = _landed_lines(spark, tables_dir)
    table = new_work_dir(spark, "by-path")
    deliveries.upsert_sorted_by_path(_deliveries(spark, tables_dir), lines, table)
    return deliveries.sorted_table(spark, table)


def merge_sample_files_by_coordinate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's current files with one contig dictionary, merged in coordinate order."""
    return deliveries.merge_sample_files_by_coordinate(
        _deliveries(spark, tables_dir), _landed_lines(spark, tables_dir)
    )


# Streams ------------------------------------------------------------------------


def _glob(tables_dir: str, table: str) -> str:
    # A file stream source reads folders or globs; this matches exactly one table file.
    return f"{tables_dir}/{table[:-1]}[{table[-1]}].parquet"


def stream_records_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-file line and record counts, fed by streaming the landing lines."""
    work = new_work_dir(spark, "stream-counts")
    query = streaming.start_records_per_file(
        streaming.read_line_stream(spark, _glob(tables_dir, "sam_lines")),
        f"{work}/counts",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/counts").select("file_id", "n_lines", "n_records")


def stream_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine built by validating the landing lines as a stream."""
    work = new_work_dir(spark, "stream-validation")
    query = streaming.start_line_validation(
        streaming.read_line_stream(spark, _glob(tables_dir, "sam_lines")),
        f"{work}/state",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return streaming.quarantined(spark, f"{work}/state")


def sort_new_files_incrementally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files coordinate-sorted as their landings stream in."""
    work = new_work_dir(spark, "stream-sort")
    query = streaming.start_sort_new_files(
        streaming.read_delivery_stream(spark, _glob(tables_dir, "sam_files")),
        f"{tables_dir}/sam_lines.parquet",
        f"{work}/out",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return streaming.sorted_files(spark, f"{work}/out")
