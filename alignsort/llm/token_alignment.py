"""Align the tokens of two tokenizers over the same texts, and find each token's usual partners.

Both tokenizers cut a text at byte offsets.  Where both cut, a group of tokens ends, so the
tokens of a group cover the same bytes.  The common offsets come from a galloping
intersection: each end in the shorter list is searched in the longer one, by steps that
double and then by halving.  Tokens of one group are linked, and a link counts as often as
there are documents that hold it.

Texts are encoded once.  A task handles blocks of documents and lists each linked pair once
per block, so what Spark shuffles to count pairs is much less than the links.  The counts
return to their blocks by a join on the pair, then a co-group on the block.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.llm.text import utf8_rows
from alignsort.operators.ordering import pin

BLOCK_BYTES = 8_000_000
_LINKS_AT_ONCE = 1 << 22
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOCUMENT = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "n_best bigint, count_sum bigint, groups_sha256 string"
)


def byte_level_vocabulary(path: str) -> dict[bytes, int]:
    """Each ordinary token's bytes and id, from a byte-level BPE ``tokenizer.json``.

    Such files write every byte as one printable character: printable Latin-1 characters stand
    for themselves, and the other bytes, in order, for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    saved = json.loads(Path(path).read_text())
    special = {token["content"] for token in saved["added_tokens"]}
    return {
        bytes(map(byte_of.__getitem__, token)): number
        for token, number in saved["model"]["vocab"].items()
        if token not in special
    }


class TokenizerPair:
    """Token ids of both tokenizers, with the bytes and the number of bytes of every token."""

    def __init__(self, byte_level_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        ranks = byte_level_vocabulary(byte_level_path)
        self.first = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes_a[number] = token
        pieces = self.second
        self.bytes_b = [
            bytes([int(pieces.id_to_piece(k)[3:5], 16)])
            if pieces.is_byte(k)
            else pieces.id_to_piece(k).replace("▁", " ").encode()
            for k in range(pieces.get_piece_size())
        ]
        self.length_a = np.array([*map(len, self.bytes_a)], np.int64)
        self.length_b = np.array([*map(len, self.bytes_b)], np.int64)
        self.names = [
            f"{k}{end}" for table, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for end in ends for k in range(len(table))
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of a space and ``text`` by both, or None where tokens do not spell those bytes."""
        if not text:
            return None
        body = b" " + text.encode()
        a, b = self.first.encode_ordinary(" " + text), self.second.encode(text)
        if b"".join(map(self.bytes_a.__getitem__, a)) != body or b"".join(map(self.bytes_b.__getitem__, b)) != body:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)


@cache
def _tokenizers(byte_level_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_level_path, piece_path)


def gallop(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of ``values``, the place of the first of ``ends`` that is not below it.

    All searches advance together.  Each starts at the place that the value would have if
    both lists were spread alike, doubles its step until it has passed the value on both
    sides, and then halves the range.  No value may exceed the last end.
    """
    last = len(ends) - 1
    low = np.arange(len(values)) * len(ends) // max(len(values), 1)
    high, step = low.copy(), 1
    while (far := (ends[low] >= values) & (low > 0)).any():
        low[far] = np.maximum(low[far] - step, 0)
        step *= 2
    step = 1
    while (near := ends[high] < values).any():
        high[near] = np.minimum(high[near] + step, last)
        step *= 2
    while (wide := low < high).any():
        middle = (low + high) // 2
        below = ends[middle] < values
        low = np.where(wide & below, middle + 1, low)
        high = np.where(wide & ~below, middle, high)
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ends that ``a`` and ``b`` share stand in each; both ascend to the same last end."""
    if len(a) > len(b):
        at_b, at_a = common_ends(b, a)
        return at_a, at_b
    found = gallop(a, b)
    shared = b[found] == a
    return np.flatnonzero(shared), found[shared]


def linked_pairs(
    a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, n_b_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each linked pair as ``a_id * n_b_ids + b_id``, ascending, and its number of links.

    Long groups are taken in portions, so memory stays bounded by the distinct pairs.
    """
    group = np.repeat(np.arange(len(sizes_a)), sizes_a)
    partners, first = sizes_b[group], (np.cumsum(sizes_b) - sizes_b)[group]
    total, codes, times, lo = np.cumsum(partners), [], [], 0
    while lo < len(a):
        before = total[lo - 1] if lo else 0
        hi = max(int(np.searchsorted(total, before + _LINKS_AT_ONCE, "right")), lo + 1)
        n = partners[lo:hi]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first[lo:hi], n)
        found, count = np.unique(np.repeat(a[lo:hi], n) * n_b_ids + b[place], return_counts=True)
        codes.append(found)
        times.append(count)
        lo = hi
    if len(codes) == 1:
        return codes[0], times[0]
    found, where = np.unique(np.concatenate(codes), return_inverse=True)
    count = np.zeros(len(found), np.int64)
    np.add.at(count, where, np.concatenate(times))
    return found, count


def groups_text(
    names: list[str], a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, n_a_ids: int, n_b_ids: int
) -> str:
    """All groups as ``a1,a2|b1;a3|b2,b3``: token ids in order, ``names`` holding each id with its mark."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    order = np.empty(len(a) + len(b), np.int64)
    marked_a, marked_b = a.copy(), b + 2 * n_a_ids
    marked_a[ends_a - 1] += n_a_ids
    marked_b[ends_b - 1] += n_b_ids
    order[np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a)] = marked_a
    order[np.arange(len(b)) + np.repeat(ends_a, sizes_b)] = marked_b
    return "".join(map(names.__getitem__, order.tolist()))[:-1]


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate(values), kind)).cast(pa.list_(kind))


_ALIGNED = (
    "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups_sha256 string, links array<int>, times array<bigint>, pairs array<bigint>, n_docs array<bigint>"
)
_NOTHING = np.zeros(0, np.int64)


def aligned_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """One row per document with its groups and links, in blocks of about ``BLOCK_BYTES`` of text.

    ``pairs`` and ``n_docs`` stand on a block's first row only: its distinct linked pairs and
    how many of its documents hold each.  ``links`` gives places in that list.
    """

    def block_rows(number: int, rows: list[tuple], links: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
        pairs, where, n_docs = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        places = np.split(where, np.cumsum([len(x) for x in links])[:-1])
        rest = [None] * (len(rows) - 1)
        kinds = (pa.int64(),) * 5 + (pa.string(),)
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number] * len(rows), pa.int64()),
                *columns,
                _lists(places, pa.int32()),
                _lists(times, pa.int64()),
                pa.array([pairs, *rest], pa.list_(pa.int64())),
                pa.array([n_docs, *rest], pa.list_(pa.int64())),
            ],
            [field.split()[0] for field in _ALIGNED.split(", ")],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(byte_level_path, piece_path)
        n_a_ids, n_b_ids = len(both.bytes_a), len(both.bytes_b)
        block, size = TaskContext.get().partitionId() << 32, 0
        rows, links, times = [], [], []
        for batch in batches:
            for doc, body in zip(*batch.columns, strict=True):
                text = body.as_py().decode()
                size += len(text)
                if (ids := both.encode(text)) is None:
                    rows.append((doc.as_py(), 0, 0, 0, 0, ""))
                    links.append(_NOTHING)
                    times.append(_NOTHING)
                else:
                    a, b = ids
                    at_a, at_b = common_ends(np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b]))
                    sizes_a, sizes_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
                    groups = groups_text(both.names, a, b, sizes_a, sizes_b, n_a_ids, n_b_ids)
                    digest = hashlib.sha256(groups.encode()).hexdigest()
                    rows.append((doc.as_py(), len(a), len(b), len(at_a), int(sizes_a @ sizes_b), digest))
                    pairs, count = linked_pairs(a, b, sizes_a, sizes_b, n_b_ids)
                    links.append(pairs)
                    times.append(count)
                if size >= BLOCK_BYTES:
                    yield block_rows(block, rows, links, times)
                    block, size = block + 1, 0
                    rows, links, times = [], [], []
        if rows:
            yield block_rows(block, rows, links, times)

    return utf8_rows(docs).mapInArrow(run, _ALIGNED)


def token_alignments(docs: DataFrame, byte_level_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every document.

    A is a byte-level BPE vocabulary, B a SentencePiece model; both encode a space and the text,
    and names of special tokens are plain text.  ``n_best`` counts the links whose pair is in as
    many documents as any pair of its A token, and ``count_sum`` adds up these document counts
    over all links.  A text that is null or empty, or that either tokenizer changes, has no
    tokens: its numbers are 0 and its digest is empty.  Rows that repeat a ``doc_id`` are
    separate documents.  Paths default to files in the folder ``TOKENIZER_DIR``.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = byte_level_path or f"{folder}/byte_bpe_50k.json", piece_path or f"{folder}/piece_bpe_32k.model"
    aligned = pin(aligned_documents(docs, *paths), "aligned")
    of_block = aligned.filter("pairs IS NOT NULL").select("block", F.explode(F.arrays_zip("pairs", "n_docs")).alias("p"))
    of_block = of_block.select("block", F.col("p.pairs").alias("pair"), F.col("p.n_docs").alias("n"))
    n_b_ids = _tokenizers(*paths).second.get_piece_size()
    counts = pin(
        of_block.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.expr(f"pair div {n_b_ids}")), "pair-counts"
    )
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    ranked = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right["pair"].to_numpy())
        n, best = right["n"].to_numpy()[order], right["best"].to_numpy()[order]
        links, times = left["links"].combine_chunks(), left["times"].combine_chunks()
        at, often = links.flatten().to_numpy(), times.flatten().to_numpy()
        ends = np.cumsum(np.concatenate([[0], links.value_lengths().to_numpy()]))
        sums = [np.concatenate([[0], np.cumsum(often * x[at])]) for x in (best, n)]
        n_best, count_sum = (x[ends[1:]] - x[ends[:-1]] for x in sums)
        kept = left.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        kept = kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
        return kept.append_column("groups_sha256", left["groups_sha256"])

    looked_up = of_block.select(F.col("block").alias("of"), "pair").join(ranked, "pair")
    return (
        aligned.drop("pairs", "n_docs").groupBy("block").cogroup(looked_up.groupBy("of")).applyInArrow(add_up, _DOCUMENT)
    )
