"""Quality rules: form measures and a hashed n-gram log-likelihood ratio.

Two multinomials over hashed n-grams, single words and pairs of neighbouring words, are
estimated from all documents: one from the whole corpus, one from its trusted part, the
documents in plain prose form.  A document's score is the log-likelihood ratio of the two,
divided by its length in words (the importance weight of Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).  A fixed threshold on the score decides,
so each document's fate depends on its text and the corpus only, not on chance.

The two multinomials and their log-likelihoods are those of Spark's multinomial naive Bayes
with the classes "any document" and "trusted document".  Everything runs in DataFrame
operations and built-in functions, and no step shuffles texts.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignsort.llm.text import WHITE_SPACE, text_of, words_of
from alignsort.operators.ordering import pin

BUCKETS = 10_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_SCORE = -0.1
SYMBOLS = "[#*$%&|<>]"
_WINDOW = 3


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur again in the text.

    Only texts with repeated window hashes go on to sort their windows with positions; from
    the repeated positions the covered words follow.
    """
    later = [F.slice("words", 1 + k, F.greatest(F.size("words") - k, F.lit(0))) for k in range(1, _WINDOW)]
    whole = F.slice(F.arrays_zip("words", *later), 1, F.greatest(F.size("words") - _WINDOW + 1, F.lit(0)))
    docs = docs.withColumn("windows", F.transform(whole, lambda window: F.xxhash64(window)))
    docs = docs.withColumn("repeats", F.size("windows") > F.size(F.array_distinct("windows")))
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    docs = docs.withColumn("placed", F.when(F.col("repeats"), F.sort_array(placed)))
    again = F.filter(
        "placed",
        lambda x, k: x["h"].eqNullSafe(F.get("placed", k - 1)["h"])
        | x["h"].eqNullSafe(F.get("placed", k + 1)["h"]),
    )
    docs = docs.withColumn("starts", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.transform(
        "starts", lambda p, k: F.least(F.lit(_WINDOW), F.coalesce(F.get("starts", k + 1) - p, F.lit(_WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda done, n: done + n)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("bigint"))).drop(
        "windows", "repeats", "placed", "starts"
    )


def form_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, words`` and the form measures of each whole text; a null text has no words.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters that
    match ``SYMBOLS``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that occur twice or more; and
    ``n_capitals``, the letters A to Z.
    """
    text = F.col("text")
    docs = docs.select("doc_id", text_of("text").alias("text"))
    docs = docs.withColumn("words", words_of(text)).withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
    )
    docs = docs.select(
        "doc_id",
        "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size(F.split(text, SYMBOLS)) - 1).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        (F.size(F.split(text, "[A-Z]")) - 1).alias("n_capitals"),
    )
    return _repeated_words(docs)


def _plain_prose() -> Column:
    """Whether a text has the form of plain prose, which makes it part of the trusted target."""
    words = F.col("n_words")
    return (
        (words >= MIN_WORDS)
        & (100 * F.col("n_symbols") <= words)
        & (F.col("n_dup_lines") == 0)
        & (10 * F.col("n_repeat_words") <= words)
        & (5 * F.col("n_capitals") <= F.col("word_chars"))
    )


def _terms() -> Column:
    """The words and the pairs of neighbouring words of ``words``; no word holds a space."""
    words = F.col("words")
    first = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(first, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, pairs)


def _log_likelihood_ratios(measured: DataFrame) -> DataFrame:
    """Add ``ratio``, the log-likelihood of ``ngrams`` as trusted text less that as any text.

    A trusted document counts in both classes.  One count is added to every bucket.  Without
    trusted documents all ratios are 0.
    """
    if measured.filter("trusted").isEmpty():
        return measured.withColumn("ratio", F.lit(0.0))
    classes = F.when(F.col("trusted"), F.array(F.lit(0.0), F.lit(1.0))).otherwise(F.array(F.lit(0.0)))
    bayes = NaiveBayes(featuresCol="ngrams", labelCol="class", rawPredictionCol="raw", smoothing=1.0)
    model = bayes.fit(measured.select("ngrams", F.explode(classes).alias("class")))
    model = model.setProbabilityCol("").setPredictionCol("")
    raw, prior = vector_to_array("raw"), float(model.pi[1] - model.pi[0])
    return model.transform(measured).withColumn("ratio", F.get(raw, F.lit(1)) - F.get(raw, F.lit(0)) - prior)


def quality_verdicts(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Form measures and verdict per row of ``docs(doc_id, text)``; other columns are not read.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words or with more than half their words in
    repeated windows.  ``score`` is the log-likelihood ratio of all n-grams per word (0 for a text
    without words), and ``kept`` says that the base rules hold and the score reaches ``min_score``.
    Each row is judged by itself, so repeated rows get equal verdicts.
    """
    terms = form_measures(docs).withColumn("terms", _terms())
    hashed = HashingTF(numFeatures=BUCKETS, inputCol="terms", outputCol="ngrams").transform(terms)
    measured = pin(hashed.withColumn("trusted", _plain_prose()).drop("words", "terms", "n_capitals"), "ngrams")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    score = F.col("ratio") / F.greatest("n_words", F.lit(1))
    return _log_likelihood_ratios(measured).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (score >= min_score)).alias("kept"),
        score.alias("score"),
    )
