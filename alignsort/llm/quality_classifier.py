"""Quality scores learned from overlapping heuristics, without hand labels.

Several simple labellers each vote good, bad or nothing on a document.  Expectation
maximisation (Dawid and Skene, 1979) estimates how often each labeller votes how on good
and on bad documents, from the agreement between them.  It works on the counts of vote
patterns over all documents, a table whose size depends on the number of labellers only.
The posterior of each pattern labels a bounded sample of documents, and these train a
logistic scorer over hashed words and word shapes, which then scores every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.llm.text import utf8_rows
from alignsort.operators.ordering import pin

#: Documents that the scorer is trained on, those whose hashed ids come first.
SAMPLE = 6_000
HASH_BITS = 16
THRESHOLD = 0.5
GOOD, BAD, NONE = 1, 0, 2
_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_SHAPES = (
    (re.compile(rb"[0-9]+"), b"9"),
    (re.compile(rb"[A-Z]{2,}"), b"AA"),
    (re.compile(rb"[A-Z]"), b"A"),
    (re.compile(rb"[a-z\x80-\xff]+"), b"a"),
)
_CACHED_WORDS = 500_000


def _vote(value: float, good: float, bad: float) -> int:
    """Good up to ``good``, bad from ``bad`` on, no vote in between."""
    return GOOD if value <= good else BAD if value >= bad else NONE


def votes(body: bytes) -> bytes:
    """One byte per labeller; a text of under ten words gets no votes."""
    words = body.split()
    n = len(words)
    if n < 10:
        return bytes([NONE] * 6)
    lines = [x for x in body.split(b"\n") if x.strip()]
    common = Counter(words).most_common(1)[0][1]
    capitals = sum(w.isupper() and len(w) > 1 for w in words)
    return bytes(
        [
            _vote(len(_SYMBOLS.findall(body)) / n, 0.01, 0.1),
            _vote(1 - len(set(lines)) / len(lines), 0.0, 0.2),
            _vote(1 - len(set(words)) / n, 0.6, 0.85),
            _vote(capitals / n, 0.02, 0.3),
            _vote(common / n, 0.15, 0.3),
            _vote(sum(not w.strip(b"|!*#-_=~.") for w in words) / n, 0.01, 0.1),
        ]
    )


def posteriors(counts: dict[bytes, int], rounds: int = 100) -> dict[bytes, float]:
    """The probability that a document with each vote pattern is good.

    Labellers are taken to err independently given the truth.  The start is a majority vote,
    which fixes which class is the good one.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    seen = np.array([list(p) for p in patterns])
    weight = np.array([counts[p] for p in patterns], float)
    good, bad = (seen == GOOD).sum(axis=1), (seen == BAD).sum(axis=1)
    belief = (good + 1.0) / (good + 3 * bad + 2)
    for _ in range(rounds):
        logs = []
        for share in (belief, 1 - belief):
            mass = weight * share
            table = np.stack([np.bincount(v, mass, 3) + 0.1 for v in seen.T])
            table /= table.sum(axis=1, keepdims=True)
            logs.append(np.log(mass.sum() + 1) + np.log(table[np.arange(seen.shape[1]), seen]).sum(axis=1))
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(patterns, belief.tolist(), strict=True))


def word_features(word: bytes) -> tuple[int, int]:
    """Hashed positions of a word and of its shape (``Abc,`` and ``The,`` share ``Aa,``)."""
    shape = word
    for pattern, mark in _SHAPES:
        shape = pattern.sub(mark, shape)
    return tuple(xxhash.xxh32_intdigest(x) >> (32 - HASH_BITS) for x in (word, b"~" + shape))


class _Features(dict):
    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        found = self[word] = word_features(word)
        return found


def document_features(body: bytes, known: _Features) -> tuple[np.ndarray, np.ndarray]:
    """Hashed positions and their values: root counts, scaled to length 1."""
    at = np.array([known[w] for w in body.split()], np.int64).reshape(-1)
    at, n = np.unique(at, return_counts=True)
    value = np.sqrt(n)
    return at, value / max(1e-9, float(np.sqrt((value**2).sum())))


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Weights of a logistic model for soft labels, by Adagrad; the last one is the bias."""
    rng = np.random.default_rng(3)
    weights, seen = np.zeros((1 << HASH_BITS) + 1), np.full((1 << HASH_BITS) + 1, 1e-2)
    for _ in range(rounds):
        for k in rng.permutation(len(rows)):
            at, value = rows[k]
            slope = _sigmoid(weights[-1] + weights[at] @ value) - good[k]
            step = slope * value + 1e-5 * weights[at]
            seen[at] += step**2
            weights[at] -= 0.3 * step / np.sqrt(seen[at])
            seen[-1] += slope**2
            weights[-1] -= 0.3 * slope / np.sqrt(seen[-1])
    return weights


def _sigmoid(x: float) -> float:
    return 1 / (1 + float(np.exp(-np.clip(x, -30, 30))))


def quality_scores(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, weak_label, score, kept`` for every document, from its whole text.

    ``weak_label`` is the posterior of the document's votes, ``score`` that of the trained scorer.
    A null or empty text has no features and gets the scorer's bias.  ``docs`` has ``doc_id`` and
    ``text``; other columns are not read, and repeated rows are scored each.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(x.as_py()) for x in batch.column("body")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "votes"])

    rows = utf8_rows(docs)
    voted = pin(rows.mapInArrow(vote, "doc_id bigint, votes binary"), "votes")
    counts = {bytes(r["votes"]): r["n"] for r in voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    belief = posteriors(counts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Features()
        for batch in batches:
            bodies = [x.as_py() for x in batch.column("body")]
            places, values = zip(*(document_features(x, known) for x in bodies), strict=True) if bodies else ((), ())
            columns = [[votes(x) for x in bodies], [x.tobytes() for x in places], [x.tobytes() for x in values]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.binary()) for x in columns)], ["doc_id", "votes", "places", "values"]
            )

    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = voted.filter("doc_id IS NOT NULL").orderBy(*order).limit(SAMPLE).select("doc_id").distinct()
    sampled = rows.join(F.broadcast(chosen), "doc_id").mapInArrow(features, "doc_id bigint, votes binary, places binary, values binary")
    sample = pin(sampled, "sample").orderBy(*order, "places").limit(SAMPLE).orderBy("doc_id").toArrow()
    weights = fit_scorer(
        [
            (np.frombuffer(places.as_buffer(), np.int64), np.frombuffer(values.as_buffer(), np.float64))
            for places, values in zip(sample.column("places"), sample.column("values"), strict=True)
        ],
        np.array([belief[x.as_py()] for x in sample.column("votes")]),
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Features()
        for batch in batches:
            bodies = [x.as_py() for x in batch.column("body")]
            scored = []
            for body in bodies:
                at, value = document_features(body, known)
                scored.append(_sigmoid(weights[-1] + weights[at] @ value))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([belief[votes(x)] for x in bodies], pa.float64()),
                    pa.array(scored, pa.float64()),
                    pa.array([s >= threshold for s in scored], pa.bool_()),
                ],
                ["doc_id", "weak_label", "score", "kept"],
            )

    return rows.mapInArrow(score, "doc_id bigint, weak_label double, score double, kept boolean")
