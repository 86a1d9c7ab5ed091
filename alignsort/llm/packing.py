"""Pack tokenised documents into fixed-length training sequences, best fit first.

Documents become token ids; only a document longer than a sequence is cut.  The
pieces are then placed by the sum-of-squares rule (Csirik et al., "On the
Sum-of-Squares Algorithm for Bin Packing", 2006): each piece goes where the sum of
squared counts of open sequences per residual gap becomes smallest.  This keeps all
gap sizes available, so that later pieces find a gap they fill exactly.

Pieces are dealt by hash to buckets of bounded size, and each bucket is packed by one
task.  A bucket wastes at most a few sequences out of tens of thousands.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.llm.text import utf8_rows
from alignsort.operators.ordering import pin

CAPACITY = 4096
END_ID = 1
PIECES_PER_BUCKET = 100_000
_CACHED_WORDS = 400_000


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _WordIds(dict):
    """Token ids of words, as packed unsigned 32-bit integers, remembered up to a bound."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if word[-1:] in b",." and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = array("I", found).tobytes()
        self[word] = ids
        return ids


@cache
def _encoder(vocabulary: str):
    """A function from UTF-8 text to its packed token ids.

    The tokenizer ignores case and joins nothing across white space, nor a letter with
    the comma or full stop behind it, so the ids of a text are those of its words in
    turn.  The words stay known for as long as the Python worker lives.  Only the names
    of special tokens, such as ``<|endoftext|>``, depend on case.
    """
    known = _WordIds(vocabulary)

    def encode(body: bytes) -> bytes:
        folded = body if b"<|" in body else body.lower()
        return b"".join(map(known.__getitem__, folded.split()))

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's tokens in pieces of at most ``capacity``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers.  Every
    document ends with ``end_id``, so a null or empty text is one piece with that id alone.
    Rows that repeat a ``doc_id`` are separate documents.  ``docs`` may have other
    columns; only ``doc_id`` and ``text`` are read.
    """
    vocabulary = Path(tokenizer_path or default_tokenizer()).read_text()
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc, body in zip(*batch.slice(at, 500).columns, strict=True):
                    ids, doc = encode(body.as_py()) + end, doc.as_py()
                    rows += [
                        (doc, k, lo // 4, min(step, len(ids) - lo) // 4, ids[lo : lo + step])
                        for k, lo in enumerate(range(0, len(ids), step))
                    ]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return utf8_rows(docs).mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, placed in the given order.

    Moving a sequence from gap ``g`` to ``g - s`` changes the sum of squared counts by
    ``2 * (count[g - s] - count[g]) + 2``; full sequences are no longer open and do not
    count.  Among equal changes the smallest gap wins, and an open sequence wins over
    a new one.
    """
    count = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, s in enumerate(lengths.tolist()):
        change = np.where(count[s:capacity] > 0, 1 - 2 * count[s:capacity], 1 << 60)
        change[1:] += 2 * count[1 : capacity - s] + 1
        new = 2 * count[capacity - s] + 1 if s < capacity else 0
        gap = s + int(change.argmin()) if len(change) else capacity
        if gap < capacity and change[gap - s] <= new:
            at = by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, at = capacity, made
            made += 1
        sequence[k], offset[k] = at, capacity - gap
        if gap > s:
            by_gap[gap - s].append(at)
            count[gap - s] += 1
    return sequence, offset


def place_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pieces_per_bucket: int = PIECES_PER_BUCKET
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``doc_id, piece, length``.

    Lengths run from 1 to ``capacity``.  ``pieces`` is counted and then packed, so pass a
    written table.  Longest pieces are placed first; ties follow ``doc_id`` and ``piece``,
    so a rerun gives the same sequences.
    """
    buckets = max(1, -(-pieces.count() // pieces_per_bucket))
    columns = pieces.columns

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = sum_of_squares(rows.length.to_numpy(), capacity)
        return rows[columns].assign(
            sequence_id=(int(rows.bucket.iloc[0]) << 32) + sequence, offset=offset
        )

    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    schema = ", ".join(f"`{n}` {t}" for n, t in chain(pieces.dtypes, [("sequence_id", "bigint"), ("offset", "bigint")]))
    return dealt.groupBy("bucket").applyInPandas(pack, schema)


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The checksum of the ids lets a writer that tokenises again verify what it places.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return place_pieces(pin(pieces, "pieces"), capacity)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: whole training sequences, from pieces with their ids and places.

    A sequence holds at most its capacity in tokens, so each group is small.
    """
    keys = ["doc_id", "piece", "start", "length"]
    parts = placed.join(pieces.select(*keys, "ids").dropDuplicates(keys), keys)
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids")
    )
