"""Cut every passage of 200 bytes or more that occurs more than once in a corpus.

A *window* is a string of ``LENGTH`` bytes.  All bytes of windows that start at two or more places
are removed.  The job has three steps:

1. Each window is named by the least hash of the 64-byte strings in it.  Equal windows have equal names, and
   neighbouring windows mostly share one, so a text has few names.  A window whose name occurs
   once in the corpus is unique and is not looked at again.
2. The remaining windows are dealt to tasks by name.  A task receives them in batches and keeps a family of suffix
   arrays: each batch gets an array of its own, which is scanned against the existing ones for windows
   that both hold, and arrays of equal size are merged.  So each window is merged only a logarithmic number of times.
3. The repeated stretches go back to their texts, which are cut.

The arrays order suffixes by a 64-bit fingerprint of their first ``LENGTH`` bytes instead of by the bytes: equal
windows are neighbours either way, and arrays of different batches merge without their texts.
Identical texts are compared as one; all their bytes are repeated if they have a window at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.llm.text import text_of
from alignsort.operators.ordering import pin

LENGTH = 200
_GRAM = 64
_NAMED = LENGTH - _GRAM + 1  # 64-byte strings in a window
_SLICE = 1 << 20
_RANDOM = np.random.default_rng(20).integers(0, 1 << 63, 256 + 8, dtype=np.uint64)
_BYTES, _ODD = _RANDOM[:256], _RANDOM[256:] * np.uint64(2) + np.uint64(1)


def _joined(left: np.ndarray, right: np.ndarray, odd: np.uint64) -> np.ndarray:
    return (left ^ (left >> np.uint64(31))) * odd + right


def _string_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all strings of each of the given sizes, which are ascending powers of two."""
    found, size, level = [], 1, 0
    hashes = _BYTES[data]
    while True:
        if size in sizes:
            found.append(hashes)
        if size == sizes[-1]:
            return found
        hashes = _joined(hashes[:-size], hashes[size:], _ODD[level])
        size, level = 2 * size, level + 1


def fingerprints(data: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each window of ``data``, which holds at least one."""
    by8, by64, by128 = _string_hashes(data, (8, 64, 128))
    n = len(data) - LENGTH + 1
    tail = _joined(by64[128 : 128 + n], by8[192 : 192 + n], _ODD[7])
    whole = _joined(by128[:n], tail, _ODD[7])
    return (whole ^ (whole >> np.uint64(32))) * _ODD[0]


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, by ranges that double."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def window_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name of each window, and the hashes of all 64-byte strings."""
    grams = _string_hashes(data, (_GRAM,))[0]
    grams = (grams ^ (grams >> np.uint64(32))) * _ODD[1]
    return _extreme(grams, _NAMED, np.minimum), grams


def names_and_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names of a text's windows, and at how many places each name's string stands."""
    names, grams = window_names(data)
    edge = np.zeros(_NAMED - 1, np.uint64)
    highest = _extreme(np.concatenate([edge, names, edge]), _NAMED, np.maximum)
    return np.unique(grams[grams == highest], return_counts=True)


def _slices(size: int) -> Iterator[tuple[int, int]]:
    """Ranges that hold each window of a text of ``size`` bytes once."""
    for lo in range(0, size - LENGTH + 1, _SLICE):
        yield lo, min(lo + _SLICE + LENGTH - 1, size)


class SuffixLevels:
    """Sorted arrays of fingerprints, each with marks for those seen more than once."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, batch: np.ndarray) -> None:
        """Give a batch its array, mark what it shares with each level, then merge levels of like size."""
        keys, count = np.unique(batch, return_counts=True)
        many = count > 1
        for old, old_many in self.levels:
            at = np.minimum(np.searchsorted(old, keys), len(old) - 1)
            both = old[at] == keys
            many |= both
            old_many[at[both]] = True
        self.levels.append((keys, many))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, many_a), (b, many_b) = self.levels.pop(), self.levels.pop()
            keys = np.concatenate([b, a])
            order = np.argsort(keys, kind="stable")
            keys, many = keys[order], np.concatenate([many_b, many_a])[order]
            first = np.append(True, keys[1:] != keys[:-1])
            self.levels.append((keys[first], many[first]))  # a key in both arrays is marked in both

    def repeated(self, batch: np.ndarray) -> np.ndarray:
        """Which of the windows of an added batch were added more than once in all."""
        found = np.zeros(len(batch), bool)
        for keys, many in self.levels:
            at = np.minimum(np.searchsorted(keys, batch), len(keys) - 1)
            found |= (keys[at] == batch) & many[at]
        return found


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """``id, digest, size, packed``: each text with a window once, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pa.compress(x.as_buffer(), "zstd", asbytes=True) for x in batch.column("body")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("size"), pa.array(packed, pa.binary())], ["digest", "size", "packed"]
            )

    long = docs.filter(F.col("size") >= LENGTH).select("digest", "size", "body")
    packed = long.mapInArrow(run, "digest string, size bigint, packed binary")
    return pin(packed.dropDuplicates(["digest"]).withColumn("id", F.monotonically_increasing_id()), "texts")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for k, (size, packed) in enumerate(zip(batch.column("size"), batch.column("packed"), strict=True)):
        yield k, np.frombuffer(pa.decompress(packed.as_buffer(), size.as_py(), "zstd"), np.uint8)


def _shared_names(texts: DataFrame) -> DataFrame:
    """``id, names``: the names in each text that stand at two or more places of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("id").to_numpy(), []
            for k, data in _unpacked(batch):
                for lo, hi in _slices(len(data)):
                    names, places = names_and_places(data[lo:hi])
                    found.append((np.full(len(names), ids[k]), names.view(np.int64), places))
            if found:
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "name", "places"])

    named = pin(texts.select("id", "size", "packed").mapInArrow(run, "id bigint, name bigint, places bigint"), "names")
    shared = named.groupBy("name").agg(F.sum("places").alias("n")).filter("n > 1").select("name")
    return named.join(shared, "name").groupBy("id").agg(F.collect_set("name").alias("names"))


def _shared_stretches(texts: DataFrame) -> DataFrame:
    """``name, id, start, part``: the stretches of text whose windows have the same, shared name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("id").to_numpy(), []
            for k, data in _unpacked(batch):
                shared = np.sort(batch.column("names")[k].values.to_numpy().view(np.uint64))
                for lo, hi in _slices(len(data)):
                    names, _ = window_names(data[lo:hi])
                    cuts = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1, [len(names)]])
                    name = names[cuts[:-1]]
                    kept = shared[np.minimum(np.searchsorted(shared, name), len(shared) - 1)] == name
                    spans = zip(name[kept].view(np.int64).tolist(), cuts[:-1][kept].tolist(), cuts[1:][kept].tolist(), strict=True)
                    rows += [(n, ids[k], lo + a, data[lo + a : lo + b + LENGTH - 1].tobytes()) for n, a, b in spans]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["name", "id", "start", "part"])

    joined = texts.select("id", "size", "packed").join(_shared_names(texts), "id")
    return joined.mapInArrow(run, "name bigint, id bigint, start bigint, part binary")


def _repeated_stretches(stretches: DataFrame) -> DataFrame:
    """``id, lo, hi``: ranges of bytes that repeated windows cover, from stretches dealt by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, added = SuffixLevels(), []
        for batch in batches:
            if not len(batch):
                continue
            ends = np.frombuffer(batch.column("part").buffers()[1], np.int32)[batch.column("part").offset :][: len(batch) + 1]
            data = np.frombuffer(batch.column("part").buffers()[2], np.uint8)[ends[0] : ends[-1]]
            n_windows = np.diff(ends) - LENGTH + 1
            first = np.cumsum(n_windows) - n_windows
            place = np.arange(n_windows.sum()) - np.repeat(first - (ends[:-1] - ends[0]), n_windows)
            windows = fingerprints(data)[place]
            index.add(windows)
            added.append((windows, first, batch.column("id").to_numpy().copy(), batch.column("start").to_numpy().copy()))
        for windows, first, ids, starts in added:
            repeated = index.repeated(windows)
            lo, hi = _runs(repeated)
            # A run of repeated windows may pass from one stretch into the next: cut it there.
            cuts = first[1:][repeated[first[1:]] & repeated[first[1:] - 1]] if len(first) > 1 else first[:0]
            lo, hi = np.sort(np.concatenate([lo, cuts])), np.sort(np.concatenate([hi, cuts]))
            row = np.searchsorted(first, lo, "right") - 1
            moved = starts[row] - first[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(lo + moved), pa.array(hi + moved + LENGTH - 1)], ["id", "lo", "hi"]
            )

    dealt = stretches.repartition("name").select("id", "start", "part")
    return dealt.mapInArrow(run, "id bigint, lo bigint, hi bigint")


def _cut_texts(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """``digest, n_removed, n_spans, kept_sha256`` of each text that has ranges to remove."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, data in _unpacked(batch):
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, batch.column("lo")[k].values.to_numpy(), 1)
                np.add.at(edges, batch.column("hi")[k].values.to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                rows.append((int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            removed, spans, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.string())],
                ["digest", "n_removed", "n_spans", "kept_sha256"],
            )

    of_text = ranges.groupBy("id").agg(F.collect_list("lo").alias("lo"), F.collect_list("hi").alias("hi"))
    joined = texts.join(of_text, "id").select("digest", "size", "packed", "lo", "hi")
    return joined.mapInArrow(run, "digest string, n_removed bigint, n_spans bigint, kept_sha256 string")


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs(doc_id, text)``.

    Texts are UTF-8 bytes; a null text is empty.  A byte goes if any window over it also starts elsewhere, in the
    same text or another.  ``n_spans`` counts the removed stretches, and the digest is that of
    the bytes left, joined.  Rows that repeat a ``doc_id`` are separate documents, and other columns are ignored.
    """
    body = text_of("text").cast("binary")
    rows = docs.select("doc_id", body.alias("body"), F.sha2(body, 256).alias("digest"), F.octet_length(body).cast("bigint").alias("size"))
    texts = _distinct_texts(rows)
    ranges = _repeated_stretches(_shared_stretches(texts))
    known = rows.select("doc_id", "digest", F.col("size").alias("n_bytes"))
    copied = known.filter(F.col("n_bytes") >= LENGTH).groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    found = _cut_texts(texts, ranges).join(copied, "digest", "full")
    whole = F.col("copies").isNotNull()
    return known.join(found, "digest", "left").select(
        "doc_id",
        "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("bigint").alias("n_removed"),
        F.when(whole, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
    )
