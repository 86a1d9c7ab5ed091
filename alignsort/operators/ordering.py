"""Total orders and their positions, computed without funnelling a group into one task.

A sorted SAM file is a total order of its records.  Spark sorts by range
partitioning: it samples the keys, cuts the key space into ranges of about equal
row count, shuffles each row to its range and sorts inside each range.  A file
that holds a third of all records therefore spreads over a third of the tasks,
and a key shared by many records is split too, because the row's line number is
part of the sort key.

The place of a row inside its group (``seq``) follows from the sorted layout: the
rows of the group in earlier ranges, plus the row's place inside its own range.
The second figure is the row's index within its task (the low bits of
``monotonically_increasing_id``) minus the index of the group's first row there.
Only one small table, with a row per (range, group) pair, is aggregated, written
and joined back.  Spark then knows its size: it broadcasts the table up to the
broadcast threshold and uses a shuffle join beyond it.

The sorted rows are written once, as a Parquet table in the shared work folder
(``spark.checkpoint.dir``), with their range number and place.  The small table
is then derived from that written table, reading three columns only.  Pinning the
sorted layout this way makes the ranges identical for both uses, keeps the
upstream joins and the range shuffle from running twice, and lets a lost executor
be replaced without re-sampling.  Ties in the order must be between
interchangeable rows, or be broken by a unique column such as ``line_no``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alignsort.session import new_work_dir

_ROW_BITS = (1 << 33) - 1
RANGE_ROWS = 1_000_000  # rows of a range whose values are summed one by one
RANGE_TEXT = 64  # characters of a line that take part in choosing ranges


def _names(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def default_partitions(df: DataFrame) -> int:
    """The session's shuffle width, which the cluster sizes to its data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_keys(keys: Sequence[Column | str]) -> list[Column]:
    for i, key in enumerate(keys):
        if isinstance(key, str) and key == "line":
            return [*_names(keys[:i]), F.substring("line", 1, RANGE_TEXT)]
    return _names(keys)


def range_sorted(
    df: DataFrame, keys: Sequence[Column | str], n_partitions: int | None = None, once: bool = False
) -> DataFrame:
    """Range-partition ``df`` on ``keys`` into ``n_partitions`` ranges and sort each range.

    Reading the partitions in order gives the total order.  One shuffle; the
    partition count is kept as given (adaptive execution does not merge ranges of
    an explicitly sized range shuffle).  Where ``keys`` holds ``line``, ranges are cut on
    the keys before it and its first characters, because Spark samples range keys to its
    driver and whole lines can be long.  Rows alike in those meet in one range.

    With ``once``, of rows alike in all ``keys`` (names of columns) one is kept.  Sorting brings them together, so this takes no
    shuffle of its own.
    """
    n = n_partitions or default_partitions(df)
    if once:
        ranges = [*keys[: keys.index("line")], "_start"] if "line" in keys else list(keys)
        started = df.withColumn("_start", F.substring("line", 1, RANGE_TEXT)) if "line" in keys else df
        copy = F.row_number().over(Window.partitionBy(*keys, *ranges[-1:]).orderBy(keys[-1]))
        kept = started.repartitionByRange(n, *ranges).withColumn("_copy", copy).where("_copy = 1")
        return kept.select(*df.columns).sortWithinPartitions(*keys)
    return df.repartitionByRange(n, *_range_keys(keys)).sortWithinPartitions(*_names(keys))


def sequence_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n_partitions: int | None = None,
    out_col: str = "seq",
    part_col: str | None = None,
    write: Callable[[DataFrame], None] | None = None,
    once: bool = False,
) -> DataFrame:
    """Add ``out_col``: the 1-based place of each row in its group, by ``order_cols``.

    ``group_cols`` must be non-null.  When ``part_col`` is given, the row's range
    number (its output part under a sampled layout) is kept in that column.  ``write``
    receives the sorted rows, for a job that also writes them as text: the rows are then
    sorted once and kept on the executors' disks until both uses are done.  ``once`` as in :func:`range_sorted`.
    """
    n = n_partitions or default_partitions(df)
    keep = list(df.columns)
    ordered = range_sorted(df, [*group_cols, *order_cols], n, once)
    if write is not None:
        ordered = ordered.persist(StorageLevel.DISK_ONLY)
    try:
        if write is not None:
            write(ordered)
        tagged = ordered.select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias("_row"),
        )
        pinned = pin(tagged, "sorted")
    finally:
        if write is not None:
            ordered.unpersist()
    spans = pinned.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.select(
        "_part",
        *group_cols,
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    seq = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias(out_col)
    extra = [F.col("_part").alias(part_col)] if part_col else []
    return pinned.join(pin(spans, "spans"), ["_part", *group_cols]).select(*keep, seq, *extra)


def pin(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Cuts the lineage: later uses read the written rows instead of recomputing
    (and re-sampling) the plan.  The folder is new for every call.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def place_in_scan(
    df: DataFrame, group_cols: Sequence[str], split_col: str, out_col: str
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in the order a file scan produced them.

    ``split_col`` orders the input splits of a group (the split's start offset in
    its file).  Within a split the scan yields rows in file order, and a split is
    read by one task, so the row's index in its task minus the split's first index
    is its place in the split.  Counts per split give each split's starting number.

    How Spark cuts a file into splits depends on how many cores it has at that moment.  So the
    scan runs once and is written with its splits, and both counts and numbers come from that table.
    """
    tagged = pin(df.select("*", F.monotonically_increasing_id().alias("_scan_row")), "scan")
    splits = tagged.groupBy(*group_cols, split_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_scan_row").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy(split_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        *group_cols,
        split_col,
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    place = (F.col("_before") + F.col("_scan_row") - F.col("_first") + 1).cast("bigint")
    return (
        tagged.join(pin(splits, "splits"), [*group_cols, split_col])
        .withColumn(out_col, place)
        .drop("_scan_row", "_first", "_before")
    )


def running_sum(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the group's rows up to this one, by ``order_col``.

    ``order_col`` has no ties within a group.  Rows are cut into ranges, each range is summed on its own, and the
    totals of a group's earlier ranges are added, so a group of any size spreads over many tasks.  There are as many ranges as
    keep each at about ``RANGE_ROWS`` rows, which bounds the memory of a task.
    """
    keys = [*group_cols, order_col]
    n = max(default_partitions(df), df.count() // RANGE_ROWS + 1)
    ranged = pin(
        df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()), "ranges"
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part", *group_cols).agg(F.sum(value_col).alias("_total"))
    totals = totals.select("_part", *group_cols, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part", *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.repartition(n, "_part")
        .withColumn("_sum", F.sum(value_col).over(inside))
        .join(pin(totals, "range-totals"), ["_part", *group_cols])
        .select(*df.columns, (F.col("_before") + F.col("_sum")).alias(out_col))
    )
