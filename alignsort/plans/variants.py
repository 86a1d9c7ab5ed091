"""Positions where a file's reads disagree on the base.

A site needs several reads.  The genome is cut into short stretches, and reads are laid out only on those that enough
reads touch.  They are first put into ranges of the genome, so that the letters on one position are counted where they are laid out
and only one row per position and range is shuffled, however deep the coverage.  A position that very many reads
start at is spread over several ranges; its counts are added up afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignsort.functions import sam
from alignsort.operators.ordering import pin, range_sorted
from alignsort.plans.coverage import covering_records

LEAST_QUALITY = 13
LEAST_COUNT = 2
LEAST_SHARE = 5  # a letter makes up at least one in this many
LEAST_READS = 2 * LEAST_COUNT  # two letters
STRETCH = 256  # positions
_LETTERS = "ACGT"


def letter_positions(pos: Column, cigar: Column) -> Column:
    """The position that each letter of SEQ lies on, as an array; null for letters that are inserted or clipped."""
    steps = F.regexp_extract_all(cigar, F.lit("(0*[1-9][0-9]*[MIDNSX=])"), F.lit(1))
    start = F.struct(pos.alias("at"), F.array().cast("array<array<bigint>>").alias("runs"))

    def lay(done: Column, step: Column) -> Column:
        n = F.left(step, F.length(step) - 1).cast("bigint")
        move = F.right(step, F.lit(1))
        after = done["at"] + F.when(move.isin("I", "S"), 0).otherwise(n)
        run = F.when(move.isin("I", "S"), F.array_repeat(F.lit(None).cast("bigint"), n.cast("int"))).otherwise(
            F.sequence(done["at"], done["at"] + n - 1)
        )
        runs = F.when(move.isin("D", "N"), done["runs"]).otherwise(F.concat(done["runs"], F.array(run)))
        return F.struct(after.alias("at"), runs.alias("runs"))

    return F.aggregate(steps, start, lay, lambda done: F.flatten(done["runs"]))


def counted_letters(lines: DataFrame, n: int | None = None) -> DataFrame:
    """``file_id, rname, pos, letter``: the letters of covering reads that are sure enough and within their contig.

    Stretches that fewer than ``LEAST_READS`` reads touch are left out, as no site lies there.  Loader copies count once.
    """
    records = covering_records(lines, sam.field(9).alias("seq"), sam.field(10).alias("qual")).where(
        (F.length("seq") == sam.cigar_length(F.col("cigar"), "MIS=X")) & (F.length("qual") >= F.length("seq"))
    )
    stretch = ["file_id", "rname", "stretch"]
    places = F.filter(letter_positions(F.col("pos"), F.col("cigar")), lambda at: at.isNotNull())
    touched = F.explode(F.array_distinct(F.transform(places, lambda at: F.floor(at / STRETCH))))
    busy = records.select("file_id", "rname", touched.alias("stretch")).groupBy(*stretch).count().where(F.col("count") >= LEAST_READS)
    parts = records.withColumn("stretch", touched).join(pin(busy.drop("count"), "busy-stretches"), stretch)
    near = range_sorted(parts, [*stretch, "pos", "line_no"], n, once=True)
    letters = F.arrays_zip(
        letter_positions(F.col("pos"), F.col("cigar")).alias("pos"),
        F.split("seq", "").alias("letter"),
        F.split("qual", "").alias("qual"),
    )
    return (
        near.select(*stretch, "contig_len", F.explode(letters).alias("at"))
        .where(
            (F.floor(F.col("at.pos") / STRETCH) == F.col("stretch"))
            & F.col("at.pos").between(F.lit(1), F.col("contig_len"))
            & F.col("at.letter").isin(*_LETTERS, *_LETTERS.lower())
            & (F.ascii("at.qual") - 33 >= LEAST_QUALITY)
        )
        .select("file_id", "rname", "at.pos", F.upper("at.letter").alias("letter"))
    )


def find_variant_sites(lines: DataFrame) -> DataFrame:
    """Positions of valid files where two letters or more each occur often enough to be no chance error.

    Columns: ``file_id, rname, pos, depth, n_a, n_c, n_g, n_t``.  A letter is often enough when it occurs
    ``LEAST_COUNT`` times and makes up one in ``LEAST_SHARE`` of the letters there.
    """
    names = {letter: f"n_{letter.lower()}" for letter in _LETTERS}
    sites = counted_letters(lines).groupBy("file_id", "rname", "pos").agg(
        F.count(F.lit(1)).alias("depth"), *[F.count_if(F.col("letter") == letter).alias(name) for letter, name in names.items()]
    )
    often = [((F.col(c) >= LEAST_COUNT) & (F.col(c) * LEAST_SHARE >= F.col("depth"))).cast("int") for c in names.values()]
    return sites.where(sum(often[1:], often[0]) >= 2)
