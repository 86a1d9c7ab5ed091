"""Collocations against a plain count of every phrase, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from alignsort.llm import collocations
from alignsort.llm.collocations import PhraseTrie, words_and_pieces

SCHEMA = "text string, lang string, phrase string"


def expected(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p for p in f if f[p] >= least and " " in p}
        scored = []
        for p in often:
            if any(f" {p} " in f" {q} " and q != p and f[q] >= f[p] for q in often):
                continue
            words = p.split(" ")
            parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * f[p] * sizes[lang] // (a * b), k, a, b) for k, (a, b) in enumerate(parts))
            scored.append((-score, -f[p], p.encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, sizes[lang], -score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["the", "of", "New", "York", "state", "é", "Ä", "x" * 300, "a b", "\x00", "10%"]
    texts = []
    for _ in range(120):
        picked = rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(60))
        texts.append("".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", " ; "]) for w in picked))
    texts += [None, "", " \t", "...", "new york " * 300, *["same text here now ok then"] * 9]
    return [(t, [None, "en", "de", "en", "und"][k % 5], "kept") for k, t in enumerate(texts)]


@pytest.mark.parametrize("per_trie", [100_000, 7])
def test_ranked_phrases_match_plain_counts(spark, rows, monkeypatch, per_trie):
    monkeypatch.setattr(collocations, "PHRASES_PER_TRIE", per_trie)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    least, top = (4, 40) if per_trie > 7 else (30, 2000)
    found = collocations.collocations(docs, least=least, top=top).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, least, top))


def test_no_documents_and_no_frequent_phrase(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert collocations.collocations(docs.limit(0)).collect() == []
    assert collocations.collocations(docs, least=10**9).collect() == []


def test_trie_accepts_its_phrases_only(spark):
    rng = random.Random(2)
    phrases = {(rng.choice("xy"), " ".join(rng.choices("abcdefghij", k=3))) for _ in range(300)}
    rows = spark.createDataFrame([(*p, k) for k, p in enumerate(phrases)], "lang string, phrase string, id long").collect()
    trie = PhraseTrie(rows)
    langs, words = trie.langs.to_pylist(), trie.words.to_pylist()
    number = {(r.lang, r.phrase): r.id for r in rows}
    for lang in "xy":
        for a in "abcdefghij":
            for b in "abcdefghij":
                state = trie.step(*_arrays([0], [langs.index(lang)]))
                for word in (a, b, a):
                    state = trie.step(state, _arrays([words.index(word)])[0])
                found = trie.accepts[state[0]] if state[0] >= 0 else -1
                assert found == number.get((lang, f"{a} {b} {a}"), -1)


def _arrays(*values):
    import numpy as np

    return [np.array(x, np.int64) for x in values]


def test_pieces_end_at_marks_and_texts():
    import pyarrow as pa

    words, piece, text = words_and_pieces(pa.array(["One two,three", None, "", "four\nFIVE"])[0:])
    assert words.to_pylist() == ["one", "two", "three", "four", "five"]
    assert [piece[0] == piece[1], *(piece[1:-1] < piece[2:])] == [True] * 4
    assert text.tolist() == [0, 0, 0, 3, 3]
