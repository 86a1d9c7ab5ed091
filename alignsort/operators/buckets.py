"""Arithmetic part layouts: which output part a key goes to, without sampling.

Each layout maps a key to a part number by integer arithmetic on per-file
figures (genome length or largest POS), so a record's part is known from the
record and one small per-file row.  The layouts keep the total order: parts are
monotone in the key, so writing part ``i`` after part ``i - 1`` keeps the sort.
Every result is clamped into ``[0, n)``.  A layout cannot split one key, so a hot
key stays in one part; the sampled layout (range partitioning) can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default part counts and constants of the layouts.
ALIGNED_PARTS = 2700  # equal aligned genome ranges, coordinate order
ALIGNMENT = 1000  # aligned range widths are multiples of this
SAMPLED_COORDINATE_PARTS = 3000  # sampled ranges, coordinate order
SAMPLED_POSITION_PARTS = 2700  # sampled ranges, POS order
FIXED_PARTS = 10  # fixed-width POS ranges
TWO_TIER_PARTS = 10  # two-tier POS layout, before the shift
TWO_TIER_SHIFT = 10  # two-tier: merge factor of the low ranges and the shift of the rest
PROPORTIONAL_PARTS = 2700  # POS scaled against the largest POS


def _c(x: Column | str | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x).cast("bigint")


def _div(a: Column, b: Column) -> Column:
    """SQL ``div``: integral division rounding toward zero, in the operands' own type."""
    return F.call_function("div", a, b)


def aligned_width(genome_len: Column | str, n: Column | str | int, align: int = ALIGNMENT) -> Column:
    """Range width ``((G div n) div align + 1) * align``: a positive multiple of ``align``."""
    g, parts = _c(genome_len), _c(n)
    return ((_div(_div(g, parts), F.lit(align)) + 1) * align).cast("bigint")


def aligned_bucket(sort_key: Column | str, width: Column | str, n: Column | str | int) -> Column:
    """``min(sort_key div width, n - 1)``: keys past the genome end land in the last part."""
    return _clamp(_div(_c(sort_key), _c(width)), _c(n) - 1)


def fixed_width(max_pos: Column | str, n: Column | str | int) -> Column:
    """``max(1, M div n)``: never zero, so a file whose largest POS is below ``n`` still divides."""
    return F.greatest(_div(_c(max_pos), _c(n)), F.lit(1).cast("bigint"))


def fixed_bucket(pos: Column | str, width: Column | str, n: Column | str | int) -> Column:
    """``min(pos div width, n - 1)``: the largest POS lands in the last range, not past it."""
    return _clamp(_div(_c(pos), _c(width)), _c(n) - 1)


def two_tier_bucket(
    pos: Column | str, width: Column | str, n: Column | str | int, d: int = TWO_TIER_SHIFT
) -> Column:
    """Two-tier layout over ``n + d`` parts.

    With ``b = pos div width``: ``b div d`` while ``b <= n / 10`` (the low ranges
    merged into few parts), else ``b + d`` (shifted past them); clamped to
    ``n + d - 1``.
    """
    b = _div(_c(pos), _c(width))
    parts = _c(n)
    tiered = F.when(b * 10 <= parts, _div(b, F.lit(d))).otherwise(b + d)
    return _clamp(tiered, parts + d - 1)


def proportional_bucket(pos: Column | str, max_pos: Column | str, n: Column | str | int) -> Column:
    """``(pos * n) div (M + 1)`` in 38-digit decimal arithmetic, so it cannot overflow."""
    scaled = _c(pos).cast("decimal(38,0)") * _c(n).cast("decimal(38,0)")
    return _clamp(_div(scaled, _c(max_pos).cast("decimal(38,0)") + 1).cast("bigint"), _c(n) - 1)


def _clamp(bucket: Column, top: Column) -> Column:
    return F.least(F.greatest(bucket, F.lit(0).cast("bigint")), top).cast("int")


def sizes_with_empty(
    bucketed: DataFrame,
    groups: DataFrame,
    n: int,
    group_col: str = "file_id",
    bucket_col: str = "bucket",
) -> DataFrame:
    """Records per part, every part ``0 .. n-1`` of every group listed, empty ones as 0.

    ``groups`` lists the groups to report (one row each).  The grid is generated
    per group with ``sequence``/``explode``, and the counts are a partial
    aggregation, so nothing is collected or cross-joined.
    Columns: ``group_col, partition_id, n_records``.
    """
    counts = bucketed.groupBy(group_col, F.col(bucket_col).alias("partition_id")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    grid = groups.select(
        group_col, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("partition_id")
    )
    return grid.join(counts, [group_col, "partition_id"], "left").select(
        group_col,
        "partition_id",
        F.coalesce("n_records", F.lit(0).cast("bigint")).alias("n_records"),
    )


def balance(bucketed: DataFrame) -> DataFrame:
    """Per file and layout: records, the largest part and ``largest / mean``.

    ``bucketed`` has ``file_id, layout, n_parts, bucket`` for every record and layout.
    """
    keys = ["file_id", "layout", "n_parts"]
    mean = F.col("n_records") / F.col("n_parts")
    return (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("n_records"), F.max("_n").alias("largest"))
        .select(*keys, "n_records", "largest", mean.alias("mean"), (F.col("largest") / mean).alias("skew"))
    )
