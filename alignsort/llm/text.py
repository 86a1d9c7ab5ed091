"""Text helpers that the corpus operators share.

A word is a maximal run of characters other than the six ASCII white-space
characters.  That is exactly how ``bytes.split()`` cuts UTF-8 text, so Python tasks
work on the encoded text, and column expressions use :data:`WORD_GAP`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignsort.operators.ordering import pin

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"


def text_of(column: str) -> Column:
    """The column's text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def utf8_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the text as UTF-8 bytes (``body``), the input of the Arrow tasks."""
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), text_of(text_col).cast("binary").alias("body")
    )


def row_key(doc_id: Column | str = "doc_id", digest: Column | None = None) -> Column:
    """One number for a row's id together with its text (whose SHA-256 is ``digest``), also where the id is null or repeats."""
    return F.xxhash64(doc_id, F.sha2(text_of("text").cast("binary"), 256) if digest is None else digest)


def kept_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged(row, kept)`` keeps, columns unchanged; of rows alike in id and text, one.

    ``row`` is the :func:`row_key`, and ``judged`` has a row for each row of ``docs``.
    """
    judged = pin(judged.groupBy("row").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1 OR NOT kept"), "judged")
    rows = docs.withColumn("_row", row_key())
    left = rows.join(judged.withColumnRenamed("row", "_row"), "_row", "left_anti").select(docs.columns)
    repeated = judged.filter("kept").select(F.col("row").alias("_row"))
    if repeated.isEmpty():
        return left
    return left.union(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns))
