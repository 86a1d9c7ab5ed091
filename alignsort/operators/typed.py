"""Alignment records as typed columns, and counts by their FLAG bits.

Fields follow the SAM order: QNAME, FLAG, RNAME, POS, MAPQ, CIGAR, RNEXT, PNEXT, TLEN, SEQ,
QUAL, then tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignsort.functions import sam

_FIELDS = ("qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual")
_NUMBERS = ("flag", "pos", "mapq", "pnext", "tlen")

# FLAG bits.
PAIRED, PROPER, UNMAPPED, MATE_UNMAPPED = 1, 2, 4, 8
FIRST, SECOND, SECONDARY, DUPLICATE, SUPPLEMENTARY = 64, 128, 256, 1024, 2048


def _parses() -> Column:
    """Whether ``fields`` has all mandatory fields, with plain integers where numbers belong."""
    ok = F.size("fields") >= len(_FIELDS)
    for name in _NUMBERS:
        sign = "-?" if name == "tlen" else ""
        ok = ok & F.get("fields", F.lit(_FIELDS.index(name))).rlike(rf"^{sign}[0-9]{{1,18}}\z")
    return F.coalesce(ok, F.lit(False))


def _split(lines: DataFrame) -> DataFrame:
    return lines.where(sam.is_record()).select("file_id", "line_no", "line", F.split("line", "\t").alias("fields"))


def typed_records(lines: DataFrame) -> DataFrame:
    """``file_id, line_no``, a column per field and ``tags`` for every record that parses."""

    def field(i: int, name: str) -> Column:
        value = F.get("fields", F.lit(i))
        return (value.try_cast("bigint") if name in _NUMBERS else value).alias(name)

    n = len(_FIELDS)
    tags = F.slice("fields", n + 1, F.greatest(F.size("fields") - n, F.lit(0)))
    return _split(lines).where(_parses()).select(
        "file_id", "line_no", *[field(i, name) for i, name in enumerate(_FIELDS)], tags.alias("tags")
    )


def untyped_records(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, line`` of the records that :func:`typed_records` leaves out."""
    return _split(lines).where(~_parses()).select("file_id", "line_no", "line")


def flag_summary(lines: DataFrame) -> DataFrame:
    """Per file with lines: records by kind of alignment, from FLAG alone.

    Records whose FLAG is not 1 to 5 digits are not counted.  Counts about pairs cover
    primary records only.  Each file's counts are combined before the shuffle.
    """
    text = F.get(sam.leading_fields(), 1)
    flag = F.when(sam.is_record() & text.rlike(r"^[0-9]{1,5}\z"), text.try_cast("int"))

    def has(bit: int) -> Column:
        return F.col("flag").bitwiseAND(F.lit(bit)) != 0

    primary = ~has(SECONDARY) & ~has(SUPPLEMENTARY)
    paired = primary & has(PAIRED)
    counts = {
        "n_records": F.col("flag").isNotNull(),
        "n_primary": primary,
        "n_secondary": has(SECONDARY),
        "n_supplementary": has(SUPPLEMENTARY) & ~has(SECONDARY),
        "n_duplicate": has(DUPLICATE),
        "n_mapped": ~has(UNMAPPED),
        "n_paired": paired,
        "n_first": paired & has(FIRST),
        "n_second": paired & has(SECOND),
        "n_proper": paired & has(PROPER) & ~has(UNMAPPED),
        "n_both_mapped": paired & ~has(UNMAPPED) & ~has(MATE_UNMAPPED),
        "n_singleton": paired & has(MATE_UNMAPPED) & ~has(UNMAPPED),
    }
    return lines.select("file_id", flag.alias("flag")).groupBy("file_id").agg(
        *[F.count_if(rule).alias(name) for name, rule in counts.items()]
    )
