"""Structured Streaming jobs over landing SAM lines and the delivery log.

All three run from a checkpoint folder, so a stopped job restarts where it left
off.  Output is written per micro-batch in a way that makes replaying a batch
harmless: a batch either overwrites its own folder (``batch_id=<n>``) or replaces
whole per-file folders, so the output after a restart equals the output of an
uninterrupted run.

* :func:`start_records_per_file` keeps per-file line and record counts.  Loader
  copies are dropped by a stateful de-duplication on ``(file_id, line_no)``; the
  counts are a streaming aggregation whose state lives in the checkpoint.
* :func:`start_line_validation` quarantines rule-breaking lines.  A record whose
  contig is not (yet) declared is held as a candidate; it is quarantined only
  while no ``@SQ`` line of its file declares the name, whenever that line
  arrives, so late headers clear it.
* :func:`start_sort_new_files` coordinate-sorts each newly landed file once, in
  the micro-batch that sees its first landing, and quarantines invalid files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from alignsort.functions import sam
from alignsort.operators.validation import bad_lines, file_status
from alignsort.plans.coordinate import COORDINATE_ORDER, coordinate_records
from alignsort.operators.ordering import pin, sequence_within
from alignsort.sources.tables import SAM_FILES_SCHEMA, SAM_LINES_SCHEMA


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing SAM lines as a stream (Parquet files under ``source``, a folder or glob)."""
    reader = spark.readStream.schema(SAM_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery log as a stream of landings (Parquet files under ``source``)."""
    reader = spark.readStream.schema(SAM_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


# Running counts ---------------------------------------------------------------


def start_records_per_file(
    lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``file_id, n_lines, n_records`` at ``out_path``, updated every micro-batch.

    Without an event-time column the de-duplication state keeps every key seen;
    it is held in the checkpoint's state store, spread over the shuffle
    partitions by key.
    """
    counts = (
        lines.dropDuplicates(["file_id", "line_no"])
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(sam.is_record()).alias("n_records"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Line validation ----------------------------------------------------------------


def start_line_validation(
    lines: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Quarantine rule-breaking lines as they stream in; read the result with :func:`quarantined`.

    Per micro-batch, into ``state_dir``: names declared by ``@SQ`` lines
    (``declared``), lines breaking a rule judged on the line alone (``static``),
    and records whose contig no ``@SQ`` line seen so far declares (``pending``).
    """
    once = lines.dropDuplicates(["file_id", "line_no"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        sq = batch.where(sam.is_sequence_header())
        declared = sq.select("file_id", sam.sq_name().alias("rname")).where(
            F.col("rname").isNotNull()
        ).distinct()
        _write_batch(declared, f"{state_dir}/declared", batch_id)
        static = sq.where(sam.sq_is_bad()).select(
            "file_id", "line_no", F.lit(sam.BAD_SQ).alias("reason"), "line"
        ).unionByName(
            batch.where(sam.is_record())
            .select("file_id", "line_no", sam.record_rule().alias("reason"), "line")
            .where(F.col("reason").isNotNull())
        )
        _write_batch(static, f"{state_dir}/static", batch_id)
        known = spark.read.parquet(f"{state_dir}/declared").select("file_id", "rname")
        candidates = (
            batch.where(sam.is_record() & sam.record_rule().isNull())
            .select("file_id", "line_no", sam.rname().alias("rname"), "line")
            .where(F.col("rname") != sam.UNPLACED)
            .join(known, ["file_id", "rname"], "left_anti")
        )
        _write_batch(candidates, f"{state_dir}/pending", batch_id)
        batch.unpersist()

    writer = once.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current quarantine of the validation stream: ``file_id, line_no, reason, line``.

    Static rule breaks, plus held records whose contig is still undeclared.
    """
    static = _table(spark, f"{state_dir}/static")
    pending = _table(spark, f"{state_dir}/pending")
    declared = _table(spark, f"{state_dir}/declared")
    cols = ["file_id", "line_no", "reason", "line"]
    parts = []
    if static is not None:
        parts.append(static.select(*cols))
    if pending is not None:
        unresolved = pending
        if declared is not None:
            unresolved = pending.join(
                declared.select("file_id", "rname").distinct(), ["file_id", "rname"], "left_anti"
            )
        parts.append(unresolved.select("file_id", "line_no", F.lit(sam.UNKNOWN_CONTIG).alias("reason"), "line"))
    if not parts:
        return spark.createDataFrame([], "file_id bigint, line_no bigint, reason string, line string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["file_id", "line_no"])


# Incremental sort --------------------------------------------------------------


def start_sort_new_files(
    deliveries: DataFrame,
    lines_path: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Coordinate-sort each newly landed file once.

    Each micro-batch takes the file ids landing for the first time (stateful
    de-duplication on ``file_id``), reads their lines from ``lines_path``, writes
    valid files' records with ``seq`` and ``sort_key`` to ``out_dir/sorted``
    (Parquet, one folder per file, replaced as a unit) and invalid files' bad
    lines to ``out_dir/quarantine/batch_id=<n>``.
    """
    landed = deliveries.select("file_id").dropDuplicates(["file_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_ids = pin(batch.select("file_id").distinct(), "new-files")
        raw = spark.read.schema(SAM_LINES_SCHEMA).parquet(lines_path)
        lines = raw.join(new_ids, "file_id", "left_semi")
        ordered = sequence_within(coordinate_records(lines), ["file_id"], COORDINATE_ORDER, once=True)
        (
            ordered.select("file_id", "seq", "sort_key", "line")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_id")
            .parquet(f"{out_dir}/sorted")
        )
        invalid = file_status(lines).where(F.col("status") == "invalid").select("file_id")
        _write_batch(
            bad_lines(lines).distinct().join(invalid, "file_id", "left_semi"), f"{out_dir}/quarantine", batch_id
        )

    writer = landed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def sorted_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records sorted so far by the incremental sort: ``file_id, seq, sort_key, line``."""
    found = _table(spark, f"{out_dir}/sorted")
    if found is None:
        return spark.createDataFrame([], "file_id bigint, seq bigint, sort_key bigint, line string")
    return found.select("file_id", "seq", "sort_key", "line")
