"""Mix document sources to target weights by systematic sampling.

Sources share the corpus size by weight.  A source is repeated at most three times, and
what it cannot use goes to the others by weight.  Within a source each document expects
the same number of copies.  The documents are put in order of size, their expected copies
are summed along that order, one random offset is added, and a document is taken once
for each whole number that the sum crosses at it.  Because neighbours have similar sizes,
the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alignsort.llm.text import text_of, words_of
from alignsort.operators.ordering import sequence_within

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 17


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source_key, source_size, target`` from the ``source_key, size`` of all documents.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.  The windows
    run over one row per source.  A source stops at ``MAX_REPEATS`` times its size; with
    sources in order of how early they stop, those before the first that has room are
    full, and the rest share what is left by weight.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source_key.name").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), 1 + (F.row_number().over(order) - 1) % len(WEIGHTS))
    weighed = totals.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size") * F.lit(float(MAX_REPEATS))
    )
    everything = Window.partitionBy()
    stops = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source_key.name").asc_nulls_last())
    earlier, later = stops.rowsBetween(Window.unboundedPreceding, -1), stops.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    shared = weighed.withColumn("level", left / F.sum("weight").over(later)).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    )
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return shared.select("source_key", "source_size", target.alias("target"))


def _sized(docs: DataFrame, *carried) -> DataFrame:
    """The columns the sampling reads, with what is to be carried along."""
    key = F.struct(F.col("source").isNull().alias("missing"), F.col("source").alias("name"))
    size = F.size(words_of(text_of("text"))).cast("bigint")
    return docs.select("doc_id", key.alias("source_key"), size.alias("size"), *carried)


def _sampled(sized: DataFrame, seed: int) -> DataFrame:
    """``sized`` with ``source_size, target, copies``: how often the mix takes each row."""
    placed = sequence_within(sized, ["source_key"], [F.desc("size"), "doc_id"], out_col="place")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(F.col("place") * each + offset) - F.floor((F.col("place") - 1) * each + offset)
    return placed.join(source_targets(placed), "source_key").withColumn("copies", crossed)


def mix_plan(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` per document, without moving the texts.

    ``docs`` has ``doc_id, text, source``; the size of a text is its number of words, 0 for
    null.  Documents of equal size follow their ``doc_id``, and repeated rows are
    interchangeable, so reruns agree.  From a source without words nothing is taken.
    """
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return _sampled(_sized(docs), seed).select("doc_id", "size", "source_size", "target", taken)


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every row as many times as :func:`mix_plan` takes it, columns unchanged."""
    chosen = _sampled(_sized(docs, F.struct("*").alias("row")), seed).filter("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
