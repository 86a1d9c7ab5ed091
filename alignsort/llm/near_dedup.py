"""Near-duplicate documents by MinHash, banding and connected components.

Documents are linked when the Jaccard similarity of their word-shingle sets reaches
a threshold; linked documents form components.  The steps are:

1. Each text becomes a set of shingle hashes and a signature: the minima of many
   universal hash functions over the set (:func:`sketches`).
2. Documents with the same set share one node, so exact copies cost one row.
3. Signatures are cut into bands.  Nodes that agree on a band share a bucket.  Every
   node is paired with one pivot per bucket, the pair is tested on its signatures and
   then on the full sets, and the links are joined into components.
4. Most buckets now lie inside one component.  In the others, nodes of different
   components are compared with each other, in blocks of bounded size, so no link
   between different components is missed because the pivot was a poor match.  Sets of
   very different size cannot be similar, so only blocks of about the same set size
   meet.  Signatures are compared first; full sets are fetched for nodes that still
   have a likely partner.

A pair at the threshold of 0.8 misses all 32 bands of five with a chance of 3 in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from alignsort.llm.components import connected_components
from alignsort.llm.text import kept_rows, row_key, utf8_rows
from alignsort.operators.ordering import pin

BANDS = 32
ROWS_PER_BAND = 5
#: Standard deviations by which an estimate may fall short before a pair is dropped untested.
MARGIN = 5.0
#: Most nodes of a bucket that one task compares with as many others.
BLOCK = 512
#: Mean number of rows that one call compares; a pair of blocks is never split.
ROWS_PER_BATCH = 2_000
#: Block numbers that each class of set sizes has within a bucket.
_BLOCK_NUMBERS = 1 << 24
_CACHED_WORDS = 300_000


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(body: bytes, width: int, hashes: dict) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles, ASCII lower-cased.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words = np.fromiter(map(hashes.__getitem__, body.lower().split()), np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed ^= words[k : len(words) - width + 1 + k]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    factors, terms = rng.integers(0, 1 << 32, (2, n), dtype=np.uint32)
    return factors | np.uint32(1), terms


def signature(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The minimum of each hash function ``factor * x + term`` modulo 2^32 over the set."""
    least, short = np.full(len(factors), 0xFFFFFFFF, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        hashed = short[at : at + 512, None] * factors
        hashed += terms
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: ``doc_id, n_shingles, set_key, signature`` (null key when the set is empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, functions = _WordHashes(), _hash_functions(BANDS * ROWS_PER_BAND)
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for body in batch.column("body"):
                found = shingle_set(body.as_py(), width, hashes)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found, *functions).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return utf8_rows(docs).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_key binary, signature binary"
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node, shingles`` (sorted 64-bit hashes) of the documents named in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(x.as_py(), width, hashes).tobytes() for x in batch.column("body")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.binary())], ["node", "shingles"]
            )

    rows = utf8_rows(docs).join(wanted.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    return rows.mapInArrow(run, "node bigint, shingles binary")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """``band, bucket, node, n_shingles, pivot, pivot_shingles`` for every bucket that several nodes share.

    The pivot is the node with the smallest salted hash, so that a node meets
    different pivots in different bands.
    """
    size = 4 * ROWS_PER_BAND
    bands = F.array(
        *[F.xxhash64(F.lit(b), F.substring("signature", 1 + b * size, size)) for b in range(BANDS)]
    )
    members = nodes.select("node", "n_shingles", F.posexplode(bands).alias("band", "bucket"))
    ranked = F.struct(
        F.xxhash64("bucket", "node").alias("h"), F.col("node").alias("pivot"), F.col("n_shingles").alias("pivot_shingles")
    )
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min(ranked).alias("first"))
    return members.join(
        shared.filter("n > 1").select("bucket", "first.pivot", "first.pivot_shingles"), "bucket"
    )


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, on full sets."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _least_agreement(percent: int) -> float:
    p, n = percent / 100, BANDS * ROWS_PER_BAND
    return p - MARGIN * (p * (1 - p) / n) ** 0.5


def _pivot_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (node, pivot) pairs whose signatures, then full sets, are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = _least_agreement(percent)
        for batch in batches:
            keep = []
            for sig_a, sig_b, a, b in zip(*(batch.column(c) for c in ("sig_a", "sig_b", "set_a", "set_b")), strict=True):
                agree = np.frombuffer(sig_a.as_buffer(), np.uint32) == np.frombuffer(sig_b.as_buffer(), np.uint32)
                keep.append(
                    agree.mean() >= least
                    and _similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent)
                )
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    sizes = ("n_shingles", "pivot_shingles")
    alike = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    pairs = members.filter("node <> pivot").filter(alike).select(F.col("node").alias("u"), F.col("pivot").alias("v")).distinct()
    one = sets.select(F.col("node").alias("u"), F.col("signature").alias("sig_a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("node").alias("v"), F.col("signature").alias("sig_b"), F.col("shingles").alias("set_b"))
    return pairs.join(one, "u").join(two, "v").mapInArrow(run, "u bigint, v bigint")


def _open_blocks(members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """The members of buckets that span several components, dealt to pairs of blocks.

    A bucket is first divided into classes of set sizes.  Classes are so wide that similar sets
    lie in the same class or in neighbouring ones, and only blocks of such classes meet.
    Nodes of a bucket's largest component need no comparison with each other, so only
    the other nodes are repeated, once for each block they meet.
    """
    width = max(1.000001 * math.log(100 / percent), 1e-9)
    labelled = members.join(components.select("node", "component"), "node", "left").select(
        "band",
        "bucket",
        "node",
        F.coalesce("component", "node").alias("component"),
        F.floor(F.log("n_shingles") / width).alias("size"),
    )
    counts = labelled.groupBy("bucket", "component", "size").agg(F.count(F.lit(1)).alias("n"))
    open_buckets = (
        counts.groupBy("bucket", "component")
        .agg(F.sum("n").alias("n"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("n", "component")).alias("top"))
        .filter("parts > 1")
        .select("bucket", F.col("top.component").alias("main"))
    )
    is_main = F.col("component") == F.col("main")

    def blocks(rows: Column, first: int) -> Column:
        """Numbers of the blocks that hold the class's nodes of one kind."""
        n = F.ceil(F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)) / BLOCK)
        start = F.col("size") * _BLOCK_NUMBERS + first
        return F.when(n > 0, F.sequence(start, start + n - 1)).otherwise(F.array().cast("array<bigint>"))

    classes = counts.join(open_buckets, "bucket").groupBy("bucket", "main", "size").agg(
        blocks(~is_main, 0).alias("others"), blocks(is_main, _BLOCK_NUMBERS // 2).alias("mains")
    )
    near = Window.partitionBy("bucket").orderBy("size").rangeBetween(-1, 1)
    met = classes.withColumns(
        {
            "met_by_main": F.flatten(F.collect_list("others").over(near)),
            "met_by_other": F.flatten(F.collect_list(F.concat("others", "mains")).over(near)),
        }
    )
    own = F.when(is_main, F.col("mains")).otherwise(F.col("others"))
    return (
        labelled.join(met, ["bucket", "size"])
        .withColumn("block", F.get(own, F.pmod(F.xxhash64("node"), F.size(own)).cast("int")))
        .withColumn("meets", F.explode(F.when(is_main, F.col("met_by_main")).otherwise(F.col("met_by_other"))))
        .select(
            "band",
            "bucket",
            "node",
            "component",
            "block",
            F.least("block", "meets").alias("low"),
            F.greatest("block", "meets").alias("high"),
        )
    )


def _partners(
    rows: pd.DataFrame, signatures: np.ndarray, component: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of one pair of blocks with the later rows that its signature makes likely partners.

    Rows are ordered by block.  Partners belong to another component, as ``component`` stands
    when the row's turn comes.  A pair that shares several buckets is named only in the first
    band on which it agrees.
    """
    band, low, block = int(rows.band.iat[0]), rows.low.iat[0], rows.block.to_numpy()
    # One byte of each minimum is enough for an estimate; with a minimum per row, all counts
    # of agreeing minima come from adding whole rows.
    marks = np.ascontiguousarray(signatures.astype(np.uint8).T)
    least = int(_least_agreement(percent) * len(marks))
    one_block = low == rows.high.iat[0]
    second = len(rows) if one_block else int((block == low).sum())
    for i in range(second):
        start = i + 1 if one_block else second
        agree = (marks[:, start:] == marks[:, i, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        found = start + np.nonzero((agree >= least) & (component[start:] != component[i]))[0]
        if len(found):
            same = (signatures[found] == signatures[i]).reshape(-1, BANDS, ROWS_PER_BAND).all(axis=2)
            yield i, found[same.argmax(axis=1) == band]


def _pairs_of_blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of each pair of blocks; most buckets hold a few nodes, so many pairs share one call."""
    keys = ["bucket", "low", "high"]
    rows = rows.sort_values([*keys, "block", "node"], ignore_index=True)
    places = rows[keys].to_numpy()
    cuts = 1 + np.nonzero((places[1:] != places[:-1]).any(axis=1))[0]
    for lo, hi in pairwise([0, *cuts.tolist(), len(rows)]):
        yield rows.iloc[lo:hi]


def _signatures(rows: pd.DataFrame) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.uint32) for x in rows.signature])


def _likely_rows(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The rows that have a likely partner in their pair of blocks, without signatures."""
    kept = []
    for pair in _pairs_of_blocks(rows):
        likely = np.zeros(len(pair), bool)
        for i, found in _partners(pair, _signatures(pair), pair.component.to_numpy(), percent):
            likely[found] = True
            likely[i] |= len(found) > 0
        kept.append(pair[likely])
    return pd.concat(kept).drop(columns=["signature", "batch"])


def _block_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between nodes of different components in every pair of blocks in ``rows``.

    Once a link joins two components in a pair of blocks, no more links between them are sought there.
    """
    links = []
    for pair in _pairs_of_blocks(rows):
        node, component = pair.node.to_numpy(), pair.component.to_numpy().copy()
        sets = [np.frombuffer(x, np.uint64) for x in pair.shingles]
        for i, found in _partners(pair, _signatures(pair), component, percent):
            for j in found:
                if component[i] != component[j] and _similar(sets[i], sets[j], percent):
                    links.append((node[i], node[j]))
                    component[component == component[j]] = component[i]
    return pd.DataFrame(links, columns=["u", "v"], dtype="int64")


def _by_batch(blocks: DataFrame, values: DataFrame) -> GroupedData:
    """``blocks`` with the nodes' ``values``, grouped so that a call gets whole pairs of blocks."""
    batch = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(1 + blocks.count() // ROWS_PER_BATCH))
    return blocks.withColumn("batch", batch).join(values, "node").groupBy("batch")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Two documents are
    linked when ``100 * |A n B| >= percent * |A u B|`` for their sets of distinct
    ``width``-word shingles.  ``component_id`` is the smallest ``doc_id`` that links
    reach, and the document with that id is kept.  A null or wordless text has an empty
    set and is linked with nothing.  Rows that repeat a ``doc_id`` count as the same
    document and share its component; a row without an id is kept on its own.
    """
    found = pin(sketches(docs, width), "sketches")
    nodes = pin(
        found.filter("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "nodes",
    )
    members = pin(_bucket_members(nodes), "buckets")
    wanted = members.select("node").distinct()
    sets = pin(_full_sets(docs, wanted, width).join(nodes.select("node", "signature"), "node"), "sets")
    links = pin(_pivot_links(members, sets, percent), "links")
    components = pin(connected_components(links), "components")

    blocks = pin(_open_blocks(members, components, percent), "blocks")
    likely = pin(
        _by_batch(blocks, nodes.select("node", "signature")).applyInPandas(
            lambda rows: _likely_rows(rows, percent), blocks.schema
        ),
        "likely",
    )
    more = _by_batch(likely, sets).applyInPandas(lambda rows: _block_links(rows, percent), "u bigint, v bigint")
    components = connected_components(links.union(more))
    labels = nodes.join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component")
    )
    component_id = F.coalesce("component", "doc_id")
    return found.join(labels, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, columns unchanged."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    return kept_rows(docs, near_duplicates(keyed, width, percent).select(F.col("doc_id").alias("row"), "kept"))
