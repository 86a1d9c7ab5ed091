"""Column expressions that read SAM text.

Every function here builds a JVM-side expression over the ``line`` column, so it
runs inside whole-stage code generation and never calls Python per row.

A SAM line is either a header line (it starts with ``@``) or an alignment
record of tab-separated fields: QNAME, FLAG, RNAME, POS, MAPQ, CIGAR, RNEXT,
PNEXT, TLEN, SEQ, QUAL, then optional tags.  Lines are never trimmed: a leading
tab shifts the fields and a trailing carriage return stays part of the last one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names, in the order that decides which one a line is reported under.
BAD_SQ = "bad_sq"
SHORT_RECORD = "short_record"
BAD_POS = "bad_pos"
UNKNOWN_CONTIG = "unknown_contig"
RULES = (BAD_SQ, SHORT_RECORD, BAD_POS, UNKNOWN_CONTIG)

UNPLACED = "*"

# Java regular expressions.  ``\z`` anchors at the very end of the text; ``$``
# would also match before a trailing carriage return.
_POS_PATTERN = r"^[0-9]{1,18}\z"
_LENGTH_PATTERN = r"^[0-9]+\z"  # and the number must fit 64 bits
_SN_FIELD = r"(^|\t)SN:([^\t]*)"
_LN_FIELD = r"(^|\t)LN:([^\t]*)"
_SO_FIELD = r"(^|\t)SO:([^\t]*)"


def _col(line: Column | str) -> Column:
    return F.col(line) if isinstance(line, str) else line


def is_header(line: Column | str = "line") -> Column:
    """True for header lines, which start with ``@``; an ``@`` later does not count."""
    return _col(line).startswith("@")


def is_record(line: Column | str = "line") -> Column:
    """True for alignment records: every line that is not a header, blank ones too."""
    return ~_col(line).startswith("@")


def is_sequence_header(line: Column | str = "line") -> Column:
    """True for contig declarations, lines starting with ``@SQ`` (case-sensitive)."""
    return _col(line).startswith("@SQ")


def leading_fields(line: Column | str = "line") -> Column:
    """The first four tab-separated fields and the untouched rest, as an array.

    Splitting with a limit of five keeps long SEQ and QUAL text in one piece, so the
    cost does not grow with read length.
    """
    return F.split(_col(line), "\t", 5)


def field_count_at_least(line: Column | str, n: int) -> Column:
    """True when the line has at least ``n`` (at most four) tab-separated fields."""
    return F.size(leading_fields(line)) >= n


def rname(line: Column | str = "line") -> Column:
    """Field 2 (RNAME) exactly as written, or null when the line has fewer than three fields."""
    return F.get(leading_fields(line), 2)


def pos_text(line: Column | str = "line") -> Column:
    """Field 3 (POS) as written, or null when the line has fewer than four fields."""
    return F.get(leading_fields(line), 3)


def pos_is_valid(line: Column | str = "line") -> Column:
    """True when POS is 1 to 18 ASCII digits, so it fits a 64-bit number exactly."""
    return F.coalesce(pos_text(line).rlike(_POS_PATTERN), F.lit(False))


def pos(line: Column | str = "line") -> Column:
    """POS as a 64-bit number, or null when it is missing or not a plain integer."""
    text = pos_text(line)
    return F.when(text.rlike(_POS_PATTERN), text.try_cast("bigint"))


def field(number: int, line: Column | str = "line") -> Column:
    """The field of that number, counted from 0, of a record's eleven; null when the line ends before it."""
    return F.get(F.split(_col(line), "\t", 12), number)


def flag(line: Column | str = "line") -> Column:
    """FLAG (field 1) as a number; null unless it is 1 to 5 digits."""
    text = field(1, line)
    return F.when(text.rlike(r"^[0-9]{1,5}\z"), text.try_cast("int"))


def cigar(line: Column | str = "line") -> Column:
    """CIGAR (field 5), or null unless it is one or more lengths, each with its operation."""
    text = field(5, line)
    return F.when(text.rlike(r"^([0-9]{1,9}[MIDNSHP=X])+\z"), text)


def cigar_length(cigar: Column, operations: str) -> Column:
    """How many positions the operations named by the letters in ``operations`` take up together."""
    lengths = F.regexp_extract_all(cigar, F.lit(f"([0-9]+)[{operations}]"), F.lit(1))
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n.cast("bigint"))


def record_rule(line: Column | str = "line") -> Column:
    """The first line-local rule a record breaks: ``short_record``, ``bad_pos`` or null.

    ``unknown_contig`` needs the file's header and is decided by a join.
    """
    return (
        F.when(~field_count_at_least(line, 4), F.lit(SHORT_RECORD))
        .when(~pos_is_valid(line), F.lit(BAD_POS))
    )


def sq_name(line: Column | str = "line") -> Column:
    """Text after ``SN:`` in the first field starting ``SN:``; null when there is none."""
    c = _col(line)
    return F.when(c.rlike(_SN_FIELD), F.regexp_extract(c, _SN_FIELD, 2))


def sq_length(line: Column | str = "line") -> Column:
    """Digits after ``LN:`` in the first field starting ``LN:``, as a number.

    Null when the tag is missing or its value is not ASCII digits that fit 64 bits.  Tags are
    found by name, so ``LN`` before ``SN`` parses.
    """
    c = _col(line)
    text = F.regexp_extract(c, _LN_FIELD, 2)
    return F.when(c.rlike(_LN_FIELD) & text.rlike(_LENGTH_PATTERN), text.try_cast("bigint"))


def sq_is_bad(line: Column | str = "line") -> Column:
    """True for an ``@SQ`` line without a name or without a digit-only length."""
    return is_sequence_header(line) & (sq_name(line).isNull() | sq_length(line).isNull())


def claimed_sort_order(line: Column | str = "line") -> Column:
    """Text after ``SO:`` in the first field starting ``SO:`` of an ``@HD`` line, else null."""
    c = _col(line)
    return F.when(c.rlike(_SO_FIELD), F.regexp_extract(c, _SO_FIELD, 2))


def rule_rank(reason: Column | str) -> Column:
    """Position of a rule name in the reporting order, for picking the first broken rule."""
    c = _col(reason)
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(RULES))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr


def rule_name(rank: Column | str) -> Column:
    """Inverse of :func:`rule_rank`; null for a null rank."""
    c = _col(rank)
    expr = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(RULES))):
        expr = F.when(c == i, F.lit(name)).otherwise(expr)
    return expr
