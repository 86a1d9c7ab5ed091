"""Reports that plan and check sorts: key skew, layout balance, part contents, order checks.

All are aggregations over keyed records.  Where a report ranks or orders within
a file, the work is split first so no file is handled by one task: top keys are
pre-ranked per task before the per-file ranking, and "already sorted" summarises
ranges of lines and compares the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators import buckets
from alignsort.operators.dictionary import contig_lookup
from alignsort.operators.lines import claimed_order
from alignsort.operators.ordering import default_partitions, pin, range_sorted
from alignsort.operators.validation import valid_files
from alignsort.plans.coordinate import COORDINATE_ORDER, coordinate_records, with_aligned_buckets
from alignsort.plans.position import fixed_width_buckets

HOT_KEYS = 10  # keys listed per file by hot_sort_keys
BOUNDARY_ACCURACY = 10000  # percentile sketch accuracy: rank error at most N / 10000
DISTINCT_RSD = 0.005  # relative standard deviation of the distinct-key estimate


def hot_sort_keys(lines: DataFrame, k: int = HOT_KEYS) -> DataFrame:
    """Per valid file, the ``k`` coordinates shared by the most records (two or more).

    Columns: ``file_id, rank, sort_key, n_records``; ties in count go to the
    smaller coordinate.  Counting is a hash aggregation; the per-file ranking is a
    filtered ``row_number``, which Spark limits per group before the shuffle, so
    each task sends at most ``k`` candidates per file.
    """
    counts = (
        coordinate_records(lines)
        .groupBy("file_id", "sort_key")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") >= 2)
    )
    by_count = Window.partitionBy("file_id").orderBy(F.desc("n_records"), F.asc("sort_key"))
    return (
        counts.withColumn("rank", F.row_number().over(by_count).cast("int"))
        .where(F.col("rank") <= k)
        .select("file_id", "rank", "sort_key", "n_records")
    )


def approx_distinct_sort_keys(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per valid file with records: exact record count and an estimate of distinct coordinates.

    HyperLogLog++ sketches merge map-side, so the estimate costs one small shuffle.
    The estimate is clamped to ``[1, n_records]``.
    """
    return (
        coordinate_records(lines)
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.approx_count_distinct("sort_key", rsd).alias("_n_keys"),
        )
        .select(
            "file_id",
            "n_records",
            F.least(F.greatest(F.col("_n_keys"), F.lit(1)), F.col("n_records"))
            .cast("bigint")
            .alias("n_keys"),
        )
    )


def approx_range_boundaries(
    lines: DataFrame, n: int = buckets.SAMPLED_COORDINATE_PARTS, accuracy: int = BOUNDARY_ACCURACY
) -> DataFrame:
    """Per valid file, ``n - 1`` coordinates that cut its records into ``n`` near-equal ranges.

    Columns: ``file_id, i, sort_key`` for ``i = 1 .. n-1``.  Each cut is a key of the
    file whose rank is within ``N / accuracy`` of ``i * N / n``; cuts never decrease.
    Percentile sketches merge map-side, so no file's keys meet in one task.
    """
    fractions = F.array(*[F.lit(i / n) for i in range(1, n)])
    cuts = (
        coordinate_records(lines)
        .groupBy("file_id")
        .agg(F.percentile_approx("sort_key", fractions, accuracy).alias("_cuts"))
    )
    return cuts.select("file_id", F.posexplode("_cuts").alias("_i", "sort_key")).select(
        "file_id", (F.col("_i") + 1).cast("int").alias("i"), "sort_key"
    )


def contig_record_counts(lines: DataFrame) -> DataFrame:
    """Per valid file, records per contig name, every declared name and ``*`` listed, empty ones as 0."""
    records = coordinate_records(lines)
    valid = valid_files(lines)
    names = contig_lookup(lines).join(valid, "file_id", "left_semi")
    counts = records.groupBy("file_id", "rname").agg(F.count(F.lit(1)).alias("n_records"))
    return names.join(counts, ["file_id", "rname"], "left").select(
        "file_id",
        "rname",
        "ordinal",
        F.coalesce("n_records", F.lit(0).cast("bigint")).alias("n_records"),
    )


def out_of_range_positions(lines: DataFrame) -> DataFrame:
    """Placed records of valid files whose POS is 0 or beyond their contig's (last declared) length."""
    return (
        coordinate_records(lines)
        .where(
            (F.col("rname") != sam.UNPLACED)
            & ((F.col("pos") == 0) | (F.col("pos") > F.col("contig_len")))
        )
        .select("file_id", "line_no", "rname", "pos", "contig_len")
    )


def already_sorted_files(lines: DataFrame) -> DataFrame:
    """Per valid file with records: whether records in line order never decrease in coordinate order.

    Columns: ``file_id, claims_coordinate, is_sorted, n_records``.  The records' keys are cut into
    ranges by line number.  Each range reports its first and last key and how often a key steps down inside it; a
    file is sorted when no range does and none starts below the end of the one before.
    """
    key = F.struct("sort_key", "ordinal")
    keyed = coordinate_records(lines).select("file_id", "line_no", key.alias("key"))
    ranged = pin(
        keyed.repartitionByRange(default_partitions(keyed), "file_id", "line_no").withColumn("part", F.spark_partition_id()),
        "line-ranges",
    )
    before = F.lag("key").over(Window.partitionBy("part", "file_id").orderBy("line_no"))
    parts = ranged.withColumn("down", F.coalesce(F.col("key") < before, F.lit(False))).groupBy("file_id", "part").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("down").alias("n_down"),
        F.min_by("key", "line_no").alias("first"),
        F.max_by("key", "line_no").alias("last"),
    )
    end_before = F.lag("last").over(Window.partitionBy("file_id").orderBy("part"))
    joined = parts.withColumn("step", F.coalesce(F.col("first") < end_before, F.lit(False)).cast("int"))
    totals = joined.groupBy("file_id").agg(
        F.sum("n").alias("n_records"), (F.sum("n_down") + F.sum("step")).alias("_n_down")
    )
    return (
        totals.join(claimed_order(lines), "file_id", "left")
        .select(
            "file_id",
            F.coalesce(F.col("claimed_order") == "coordinate", F.lit(False)).alias(
                "claims_coordinate"
            ),
            (F.col("_n_down") == 0).alias("is_sorted"),
            "n_records",
        )
    )


def aligned_part_ranges(lines: DataFrame, n: int = buckets.ALIGNED_PARTS) -> DataFrame:
    """Per valid file and non-empty aligned part: record count and first and last coordinate."""
    keyed = with_aligned_buckets(coordinate_records(lines), lines, n)
    return keyed.groupBy("file_id", F.col("bucket").alias("part")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("sort_key").alias("first_key"),
        F.max("sort_key").alias("last_key"),
    )


def aligned_partition_sizes(lines: DataFrame, n: int = buckets.ALIGNED_PARTS) -> DataFrame:
    """Records per aligned part ``0 .. n-1`` per valid file with records, empty parts as 0."""
    keyed = with_aligned_buckets(coordinate_records(lines), lines, n)
    files = keyed.select("file_id").distinct()
    return buckets.sizes_with_empty(keyed, files, n)


def fixed_partition_sizes(lines: DataFrame, n: int = buckets.FIXED_PARTS) -> DataFrame:
    """Records per fixed-width POS part ``0 .. n-1`` per position-valid file, empty parts as 0."""
    bucketed = fixed_width_buckets(lines, n)
    files = bucketed.select("file_id").distinct()
    return buckets.sizes_with_empty(bucketed, files, n)


def partition_balance_report(lines: DataFrame) -> DataFrame:
    """Per valid file with records and per arithmetic layout: largest part over mean part.

    Layouts: ``aligned`` (2700 parts), ``fixed`` (10), ``two_tier`` (20) and
    ``proportional`` (2700), each with its default part count.  One pass over the records
    finds the largest POS, and a second one places each record in all four layouts.
    """
    records = coordinate_records(lines).select("file_id", "pos", "sort_key")
    tops = pin(records.groupBy("file_id").agg(F.max("pos").alias("max_pos")), "max-positions")
    keyed = with_aligned_buckets(records, lines).join(tops, "file_id")
    ten = buckets.fixed_width("max_pos", buckets.FIXED_PARTS)
    tiers = buckets.fixed_width("max_pos", buckets.TWO_TIER_PARTS)
    layouts = {
        "aligned": (buckets.ALIGNED_PARTS, F.col("bucket")),
        "fixed": (buckets.FIXED_PARTS, buckets.fixed_bucket("pos", ten, buckets.FIXED_PARTS)),
        "two_tier": (
            buckets.TWO_TIER_PARTS + buckets.TWO_TIER_SHIFT,
            buckets.two_tier_bucket("pos", tiers, buckets.TWO_TIER_PARTS),
        ),
        "proportional": (
            buckets.PROPORTIONAL_PARTS,
            buckets.proportional_bucket("pos", "max_pos", buckets.PROPORTIONAL_PARTS),
        ),
    }
    parts = [
        F.struct(F.lit(name).alias("layout"), F.lit(n).alias("n_parts"), bucket.alias("bucket"))
        for name, (n, bucket) in layouts.items()
    ]
    return buckets.balance(keyed.select("file_id", F.inline(F.array(*parts))))


def sampled_partition_balance(
    lines: DataFrame, n: int = buckets.SAMPLED_COORDINATE_PARTS
) -> DataFrame:
    """Part sizes of the sampled coordinate layout, summarised per file.

    The records of all valid files are range-partitioned into ``n`` sampled ranges
    on the full coordinate order, as the sampled sort does, and each file's share
    of each range is one of its parts.  Columns: ``file_id, n_parts, n_records,
    smallest, largest, mean, skew``, where ``mean`` is over the parts the file
    occupies and ``skew = largest / mean``.
    """
    ranged = range_sorted(coordinate_records(lines), ["file_id", *COORDINATE_ORDER], n)
    parts = pin(ranged.select("file_id", F.spark_partition_id().alias("part")), "sampled-parts")
    sizes = parts.groupBy("file_id", "part").agg(F.count(F.lit(1)).alias("_n"))
    return sizes.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_parts"),
        F.sum("_n").cast("bigint").alias("n_records"),
        F.min("_n").alias("smallest"),
        F.max("_n").alias("largest"),
    ).select(
        "file_id",
        "n_parts",
        "n_records",
        "smallest",
        "largest",
        (F.col("n_records") / F.col("n_parts")).alias("mean"),
        (F.col("largest") / (F.col("n_records") / F.col("n_parts"))).alias("skew"),
    )

