"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its distinct words and the beginnings of its words, hashed to a
fixed range; beginnings carry over to inflected and newly coined forms.  A factorization
machine (Rendle, 2010) gives every term a weight and a short vector.  The products of
these vectors model pairs of terms, such as an insult beside a group's name, that are
harmless or rare alone.

The model is fitted on the driver from a bounded sample of labelled documents.  Its bias is
then corrected to the share of toxic documents among all labels, so that a score means the
same whatever the sample's balance.  Scoring reads every whole text once, in Arrow batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.llm.text import row_key, utf8_rows
from alignsort.operators.ordering import pin

#: Most labelled documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 3_000
HASH_BITS = 18
#: Terms that take part in the model: those that tell the classes apart best.
TERMS = 4_096
FACTORS = 4
BEGINNINGS = (4, 5)
THRESHOLD = 0.3
_EDGES = b".,;:!?\"'()[]{}<>*#$%&|-_"
_CACHED_WORDS = 1_000_000


def word_terms(word: bytes) -> tuple[int, ...]:
    """Hashed terms of one lower-cased word: the word and its first few letters."""
    letters = word.decode(errors="replace")
    found = [word, *(f"{letters[:n]}~".encode() for n in BEGINNINGS if len(letters) > n)]
    return tuple(xxhash.xxh32_intdigest(x) >> (32 - HASH_BITS) for x in found)


def _words(body: bytes) -> set[bytes]:
    return {w.strip(_EDGES) for w in set(body.decode(errors="replace").lower().encode().split())}


@dataclass
class FactorizationMachine:
    """``score = sigmoid(bias + sum w_i + sum over pairs <v_i, v_j>)`` over the terms present."""

    terms: np.ndarray  # sorted hashed terms
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, present: np.ndarray) -> float:
        """The score before the sigmoid, for the positions in ``terms`` of the terms present."""
        v = self.factors[present]
        pairs = 0.5 * float((v.sum(axis=0) ** 2).sum() - (v**2).sum())
        return self.bias + float(self.weights[present].sum()) + pairs


def _telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The terms with the largest signed root of their log-likelihood ratio, sorted by id."""
    size = 1 << HASH_BITS
    seen = [np.zeros(size), np.zeros(size)]
    for terms, label in zip(texts, toxic, strict=True):
        seen[label][terms] += 1
    n = [max(1, int((toxic == k).sum())) for k in (0, 1)]
    both = (seen[0] + seen[1] + 1) / (n[0] + n[1] + 2)
    gain = sum(
        s * np.log((s + 0.5) / (m + 1) / both) + (m - s) * np.log((m - s + 0.5) / (m + 1) / (1 - both))
        for s, m in zip(seen, n, strict=True)
    )
    best = np.argsort(-gain, kind="stable")[:TERMS]
    return np.sort(best[gain[best] > 2.0])


def fit(texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 30) -> FactorizationMachine:
    """Fit by Adagrad over one document at a time, in a fixed random order.

    ``texts`` holds each document's distinct hashed terms.  Without documents of both
    classes the model gives every text the share of toxic documents it was shown.
    """
    rng = np.random.default_rng(5)
    rate = (float(toxic.sum()) + 0.5) / (len(toxic) + 1) if len(toxic) else 0.0
    bias = float(np.log(rate / (1 - rate))) if rate else -6.0
    if len(set(toxic.tolist())) < 2:
        return FactorizationMachine(np.zeros(0, np.int64), bias, np.zeros(0), np.zeros((0, FACTORS)))
    terms = _telling_terms(texts, toxic)
    rows = [np.nonzero(np.isin(terms, t, assume_unique=True))[0] for t in texts]
    w, v = np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), FACTORS))
    gw, gv, gb = np.full(len(terms), 1e-2), np.full(v.shape, 1e-2), 1e-2
    for _ in range(rounds):
        for k in rng.permutation(len(rows)):
            x = rows[k]
            vx = v[x]
            total = vx.sum(axis=0)
            logit = bias + w[x].sum() + 0.5 * ((total**2).sum() - (vx**2).sum())
            slope = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[k]
            dw, dv = slope + 1e-4 * w[x], slope * (total - vx) + 1e-3 * vx
            gw[x] += dw**2
            gv[x] += dv**2
            gb += slope**2
            w[x] -= 0.1 * dw / np.sqrt(gw[x])
            v[x] -= 0.02 * dv / np.sqrt(gv[x])
            bias -= 0.1 * slope / np.sqrt(gb)
    return FactorizationMachine(terms, bias, w, v)


def _sample_terms(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed terms and labels of at most ``SAMPLE_PER_CLASS`` documents of each class.

    The documents are those whose hashed ids come first, so reruns take the same ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [
                np.unique(np.array([t for w in _words(x.as_py()) for t in word_terms(w)], np.int32)).tobytes()
                for x in batch.column("body")
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(terms, pa.binary())], ["doc_id", "toxic", "terms"]
            )

    order = F.xxhash64("doc_id")
    chosen = None
    for label in (0, 1):
        part = labels.filter(F.col("toxic") == label).orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS)
        chosen = part if chosen is None else chosen.union(part)
    rows = utf8_rows(docs).join(F.broadcast(chosen), "doc_id")
    found = rows.select("doc_id", "toxic", "body").mapInArrow(run, "doc_id bigint, toxic int, terms binary")
    found = pin(found, "sample")  # an id may have many rows, so the limit holds for rows once more
    parts = [found.filter(F.col("toxic") == k).orderBy(order, "doc_id", "terms").limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    table = parts[0].union(parts[1]).orderBy("doc_id").toArrow()
    terms = [np.frombuffer(x.as_buffer(), np.int32) for x in table.column("terms")]
    return terms, np.array(table.column("toxic").to_pylist(), np.int64)


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model from ``labels(doc_id, toxic)`` of ``docs``; rows with null labels are ignored.

    A class with more labels than the sample takes is under-represented in it.  Adding the log
    of the classes' sampling ratio to the bias undoes that (King and Zeng, 2001).
    """
    known = labels.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")
    )
    model = fit(*_sample_terms(docs, known))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean, toxic = (max(1.0, counts.get(k, 0) / SAMPLE_PER_CLASS) for k in (0, 1))
    model.bias += float(np.log(toxic / clean))
    return model


def scores(docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every document, from its whole text.

    A null or empty text has no terms and gets the model's base rate.  Rows that repeat a
    ``doc_id`` are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {int(t): k for k, t in enumerate(model.terms)}
        known: dict[bytes, tuple[int, ...]] = {}
        for batch in batches:
            found = []
            for body in batch.column("body"):
                present: set[int] = set()
                for word in _words(body.as_py()):
                    at = known.get(word)
                    if at is None:
                        if len(known) >= _CACHED_WORDS:
                            known.clear()
                        at = known[word] = tuple(place[t] for t in word_terms(word) if t in place)
                    if at:
                        present.update(at)
                logit = model.logit(np.array(sorted(present), np.int64))
                found.append(1 / (1 + float(np.exp(-np.clip(logit, -30, 30)))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.float64()), pa.array([int(s >= threshold) for s in found], pa.int32())],
                ["doc_id", "score", "predicted"],
            )

    return utf8_rows(docs).mapInArrow(run, "doc_id bigint, score double, predicted int")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: the crc32 of its id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted toxic, columns unchanged.  Each row is judged by its own text."""
    model = train(docs, labels.filter(~held_out()))
    toxic = scores(docs.select(row_key().alias("doc_id"), "text"), model).filter("predicted = 1")
    rows = docs.withColumn("_row", row_key())
    return rows.join(toxic.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)
