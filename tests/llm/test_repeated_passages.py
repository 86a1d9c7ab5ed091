"""Passage removal against a count of every 200-byte string, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from alignsort.llm import repeated_passages
from alignsort.llm.repeated_passages import LENGTH, SuffixLevels, cut_repeated_passages


def expected(rows):
    seen = Counter()
    for _, text, _ in rows:
        body = (text or "").encode()
        seen.update(body[i : i + LENGTH] for i in range(len(body) - LENGTH + 1))
    for doc, text, _ in rows:
        body = (text or "").encode()
        gone = [False] * len(body)
        for i in range(len(body) - LENGTH + 1):
            if seen[body[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        yield doc, len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def by_key(rows):
    return sorted(map(tuple, rows), key=repr)


def test_every_repeated_byte_goes_and_no_other(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_SLICE", 700)  # so that the longer texts span several
    rng = random.Random(3)

    def prose(n: int) -> str:
        return "".join(rng.choices("abcdefgh é", k=n))

    a, b = prose(230), prose(400)
    texts = [
        None,
        "",
        "short",
        "a" * 1000,
        "a" * (LENGTH + 1) + prose(100),
        a + prose(50),
        prose(77) + a,
        b,
        b,
        b[:LENGTH],
        prose(3000) + b[100:301] + prose(10) + b[100:300],
        ("xyz" * 30 + "\n") * 9,
        "ab" * 99,
        prose(LENGTH - 1),
        prose(500) + "é" * 300,
    ]
    rows = [(k if k % 5 else None, text, "kept") for k, text in enumerate(texts)] + [(6, texts[6], "kept")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, size string")
    assert by_key(cut_repeated_passages(docs).collect()) == by_key(expected(rows))
    assert cut_repeated_passages(docs.limit(0)).collect() == []


def test_levels_find_repeats_within_and_across_batches():
    rng = np.random.default_rng(1)
    batches = [rng.integers(0, 3000, n).astype(np.uint64) for n in (500, 10, 400, 900, 1, 1, 300)]
    index = SuffixLevels()
    for batch in batches:
        index.add(batch)
    count = Counter(np.concatenate(batches).tolist())
    for batch in batches:
        assert index.repeated(batch).tolist() == [count[x] > 1 for x in batch.tolist()]
    sizes = [len(keys) for keys, _ in index.levels]
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:], strict=False))
