"""Exact deduplication with an index of cuckoo filters.

The index holds the digest of every live text, dealt by digest to buckets.  A bucket
keeps its stored keys and a cuckoo filter over them (Fan et al., "Cuckoo Filter:
Practically Better Than Bloom", 2014).  A text whose fingerprint the filter lacks is new.
A hit is verified against the bucket's stored content key, the SHA-256 digest and byte
length, because two texts can share a fingerprint.  Filters also support deletion.  When
one overflows, it is rebuilt at twice the size from the bucket's stored keys.

Copies of one text are merged per group of documents before they reach its bucket, so
a text that makes up a third of the corpus sends a few dozen rows, not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.llm.text import kept_rows, row_key, text_of
from alignsort.operators.ordering import pin

KEYS_PER_BUCKET = 20_000
_SLOTS = 4
_MOVES = 500
_PARTIALS = 32
INDEX_SCHEMA = "bucket int, digest string, n_bytes bigint, keep_id bigint, copies bigint, slots binary"


class CuckooFilter:
    """A set of 64-bit keys as 16-bit fingerprints, four to a slot group.

    ``add`` returns False when it finds no free slot; the caller then rebuilds the
    filter larger.  ``remove`` is only valid for a key that was added.
    """

    def __init__(self, keys: int = 0, slots: bytes | None = None):
        groups = 1 << max(1, int(keys / (_SLOTS * 0.9))).bit_length()
        self.slots = np.frombuffer(slots, np.uint16).tolist() if slots else [0] * (groups * _SLOTS)
        self.mask = len(self.slots) // _SLOTS - 1

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48) or 1
        first = key & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, group: int, mark: int) -> int:
        return group ^ (mark * 0x5BD1E995 & self.mask)

    def _find(self, group: int, mark: int) -> int:
        at = group * _SLOTS
        for k in range(at, at + _SLOTS):
            if self.slots[k] == mark:
                return k
        return -1

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return self._find(first, mark) >= 0 or self._find(second, mark) >= 0

    def add(self, key: int) -> bool:
        mark, group, second = self._places(key)
        for at in (self._find(group, 0), self._find(second, 0)):
            if at >= 0:
                self.slots[at] = mark
                return True
        for move in range(_MOVES):
            at = group * _SLOTS + move % _SLOTS
            mark, self.slots[at] = self.slots[at], mark
            group = self._other(group, mark)
            free = self._find(group, 0)
            if free >= 0:
                self.slots[free] = mark
                return True
        return False

    def remove(self, key: int) -> None:
        mark, first, second = self._places(key)
        at = max(self._find(first, mark), self._find(second, mark))
        if at >= 0:
            self.slots[at] = 0

    def to_bytes(self) -> bytes:
        return np.array(self.slots, np.uint16).tobytes()


def _key(digest: str) -> int:
    return int(digest[16:32], 16)


def _filled(keys: Iterable[int], size: int) -> CuckooFilter:
    """A filter over ``keys``, doubled until all of them fit."""
    keys = list(keys)
    while True:
        found = CuckooFilter(size)
        if all(found.add(k) for k in keys):
            return found
        size *= 2


def change_bucket(stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """One bucket after its changes: the live keys, and one row with the filter.

    Deletions (``copies`` of 0) come first, then insertions in descending ``keep_id``.
    """
    is_filter = stored.slots.notna()
    keys = stored[~is_filter]
    live = {
        (d, n): [keep, copies]
        for d, n, keep, copies in zip(keys.digest, keys.n_bytes, keys.keep_id, keys.copies, strict=True)
    }
    marks = CuckooFilter(slots=stored.slots[is_filter].iloc[0]) if is_filter.any() else CuckooFilter(len(changes))
    changes = changes.assign(insert=changes.copies > 0).sort_values(
        ["insert", "keep_id", "digest"], ascending=[True, False, True]
    )
    for digest, size, keep, copies in zip(
        changes.digest, changes.n_bytes, changes.keep_id, changes.copies, strict=True
    ):
        key, content = _key(digest), (digest, size)
        entry = live.get(content) if key in marks else None
        if copies == 0:
            if entry:
                del live[content]
                marks.remove(key)
        elif entry:
            entry[0] = keep if pd.isna(entry[0]) else entry[0] if pd.isna(keep) else max(entry[0], keep)
            entry[1] += copies
        else:
            live[content] = [keep, copies]
            if not marks.add(key):
                marks = _filled((_key(d) for d, _ in live), 2 * len(live))
    bucket = int((changes if len(changes) else stored).bucket.iloc[0])
    rows = [(bucket, d, n, *entry, None) for (d, n), entry in live.items()]
    rows.append((bucket, None, None, None, None, marks.to_bytes()))
    out = pd.DataFrame(rows, columns=["bucket", "digest", "n_bytes", "keep_id", "copies", "slots"])
    return out.astype({"n_bytes": "Int64", "keep_id": "Int64", "copies": "Int64"})


def content_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, n_bytes`` per document; a null text counts as empty."""
    text = text_of("text")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.sha2(text.cast("binary"), 256).alias("digest"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
    )


def update_index(
    inserted: DataFrame, index: DataFrame | None = None, deleted: DataFrame | None = None, buckets: int | None = None
) -> DataFrame:
    """The index after deleting and then inserting texts, written to the shared folder.

    ``inserted`` and ``deleted`` come from :func:`content_keys`.  Deleting a text removes
    its entry with all copies; deleting one that is not live changes nothing.  An
    existing index keeps its number of buckets, so pass the same ``buckets`` with it.
    Each entry has the text's largest ``doc_id`` (``keep_id``) and its number of copies.
    """
    spark = inserted.sparkSession
    buckets = buckets or max(1, -(-inserted.count() // KEYS_PER_BUCKET))
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")
    changes = (
        inserted.groupBy("digest", "n_bytes", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTIALS)))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        .select(bucket.alias("bucket"), "digest", "n_bytes", "keep_id", "copies")
    )
    if deleted is not None:
        gone = deleted.select("digest", "n_bytes").distinct()
        changes = changes.union(
            gone.select(bucket.alias("bucket"), "digest", "n_bytes", F.lit(None).cast("bigint"), F.lit(0).cast("bigint"))
        )
    stored = index if index is not None else spark.createDataFrame([], INDEX_SCHEMA)
    changed = stored.groupBy("bucket").cogroup(changes.groupBy("bucket"))
    return pin(changed.applyInPandas(change_bucket, INDEX_SCHEMA), "digests")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Texts are compared
    as they are; a null text equals the empty text.  Of equal texts the row with the
    largest ``doc_id`` is kept; rows that repeat both id and text are all marked kept.
    A row without an id is kept only when all copies of its text lack one.
    """
    keys = content_keys(docs)
    entries = update_index(keys).filter("digest IS NOT NULL").drop("bucket", "slots")
    return keys.join(entries, ["digest", "n_bytes"]).select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one that :func:`exact_duplicates` keeps; columns unchanged."""
    return kept_rows(docs, exact_duplicates(docs).select(row_key("doc_id", F.col("text_sha256")).alias("row"), "kept"))
