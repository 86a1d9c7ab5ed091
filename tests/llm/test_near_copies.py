"""Near copies in one crowded bucket, compared in many small blocks.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from alignsort.llm import near_dedup


def _linked(a: frozenset, b: frozenset, percent: int) -> bool:
    return 100 * len(a & b) >= percent * len(a | b)


@pytest.mark.parametrize("percent", [80, 100])
def test_texts_around_one_long_passage_match_all_pairs(spark, monkeypatch, percent):
    """Texts share a passage, with ends of many lengths; most links are close to the limit."""
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    monkeypatch.setattr(near_dedup, "ROWS_PER_BATCH", 50)
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(120)]
    texts = []
    for k in range(150):
        own = [f"w{k % 11}x{i}" for i in range(rng.choice([0, 4, 15, 25, 35, 60, 140]))]
        texts.append(" ".join(passage + own + [f"e{rng.randrange(9)}"] * (k % 3)))
    sets = [frozenset(zip(w, w[1:])) for w in (t.split() for t in texts)]
    label = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if label[a] != label[b] and _linked(sets[a], sets[b], percent):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = near_dedup.near_duplicates(docs, width=2, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))


def test_blocks_meet_where_set_sizes_allow_a_link(spark, monkeypatch):
    """Every two nodes of different components whose sizes are close enough share a pair of blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    sizes = {node: 1 + node * node % 97 for node in range(120)}
    component = {node: 0 if node % 3 == 0 else node for node in sizes}
    members = spark.createDataFrame([(0, 5, n, size) for n, size in sizes.items()], "band int, bucket bigint, node bigint, n_shingles bigint")
    labels = spark.createDataFrame(list(component.items()), "node bigint, component bigint")
    held: dict[tuple, set] = {}
    for r in near_dedup._open_blocks(members, labels, 80).collect():
        held.setdefault((r.low, r.high), set()).add((r.node, r.block))
    met = {(a, b) for (low, high), rows in held.items() for a, x in rows for b, y in rows if {x, y} == {low, high}}
    close = {
        (a, b) for a in sizes for b in sizes
        if component[a] != component[b] and 100 * min(sizes[a], sizes[b]) >= 80 * max(sizes[a], sizes[b])
    }
    assert close <= met
    assert not any(2 * min(sizes[a], sizes[b]) < max(sizes[a], sizes[b]) for a, b in met)
