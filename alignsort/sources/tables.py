"""Landing tables: delivered SAM lines, the delivery log and sort requests.

Each reader takes the table's location and declares its schema, so the Parquet
scan reads only the columns a job selects.  The loader sometimes writes a row
twice; the ``*_once`` helpers drop such exact copies by their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignsort.functions import sam

SAM_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
SAM_FILES_SCHEMA = (
    "file_id bigint, path string, sample string, platform string, "
    "run_started_at timestamp, landed_at timestamp, checksum string"
)
SORT_REQUESTS_SCHEMA = (
    "request_id bigint, file_id bigint, sort_order string, layout string, "
    "n_partitions int, requested_at timestamp, output_dir string"
)


def read_sam_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per landed text line of all tables at ``paths``: ``file_id, line_no, line``, loader copies included."""
    return spark.read.schema(SAM_LINES_SCHEMA).parquet(*paths)


def read_sam_files(spark: SparkSession, path: str) -> DataFrame:
    """The delivery log, one row per logged delivery, duplicates included."""
    return spark.read.schema(SAM_FILES_SCHEMA).parquet(path)


def read_sort_requests(spark: SparkSession, path: str) -> DataFrame:
    """Submitted sort requests, resubmitted copies included."""
    return spark.read.schema(SORT_REQUESTS_SCHEMA).parquet(path)


def lines_once(raw: DataFrame, text: Column | str = "line") -> DataFrame:
    """Each ``(file_id, line_no)`` once.

    Rows that share that key are loader copies with the same text, so dropping
    exact repeats of the whole row keeps one of each.  Grouping on all three
    columns keeps the aggregation hash-based (no sort); the shuffle is hashed on the
    row, so a file of any size spreads over all tasks, and copies are merged
    map-side first.  ``text`` may be the part of the line that a job reads, such as its
    first fields; the rest then stays out of the shuffle.
    """
    text = F.col(text) if isinstance(text, str) else text
    return raw.select("file_id", "line_no", text.alias("line")).distinct()


def header_lines_once(raw: DataFrame) -> DataFrame:
    """Each file's header lines once, and one blank line without a number for all its records.

    The blank line keeps a file without a header in the result.  Records merge into it
    before the shuffle, so none of their text moves.
    """
    header = sam.is_header()
    return raw.select(
        "file_id",
        F.when(header, F.col("line_no")).alias("line_no"),
        F.when(header, F.col("line")).otherwise(F.lit("")).alias("line"),
    ).distinct()


def deliveries_once(raw: DataFrame) -> DataFrame:
    """Each logged delivery (``file_id``) once."""
    return raw.dropDuplicates(["file_id"])


def requests_once(raw: DataFrame) -> DataFrame:
    """Each sort request (``request_id``) once."""
    return raw.dropDuplicates(["request_id"])
