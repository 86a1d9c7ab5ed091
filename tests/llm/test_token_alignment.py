"""Token alignment against a walk over both token lists, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alignsort.llm import token_alignment
from alignsort.llm.token_alignment import common_ends, linked_pairs, token_alignments

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")

TEXTS = [
    None,
    "",
    " ",
    "Hello world, it's 2024!",
    "Hello world",
    "Hello world",
    "  two  spaces\tand\r\n\nlines  ",
    "naïve café 東京 🙂 שלום",
    "<|endoftext|> and <s> are plain text </s>",
    "a▁b",  # the piece model writes spaces with this mark, so its bytes differ
    "=-" * 5000,
    "internationalization " * 40,
    "\x00 control \x07",
]


@st.composite
def ends(draw):
    last = draw(st.integers(1, 60))
    some = st.sets(st.integers(1, last))
    return [np.array(sorted(draw(some) | {last})) for _ in range(2)]


@given(ends())
def test_common_ends_are_the_intersection(both):
    a, b = both
    at_a, at_b = common_ends(a, b)
    assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_links_of_a_long_group_in_portions(monkeypatch):
    monkeypatch.setattr(token_alignment, "_LINKS_AT_ONCE", 10)
    a, b = np.array([3, 3, 4, 3, 9]), np.array([1, 2, 1, 1, 1, 5])
    pairs, times = linked_pairs(a, b, np.array([4, 1]), np.array([5, 1]), 100)
    assert dict(zip(pairs.tolist(), times.tolist(), strict=True)) == {301: 12, 302: 3, 401: 4, 402: 1, 905: 1}


def _spelled(text, first, second):
    """Each token's id and bytes, as the two tokenizers' own libraries give them."""
    names = {number: token for token, number in token_alignment.byte_level_vocabulary(f"{FOLDER}/byte_bpe_50k.json").items()}
    a = [(k, names[k]) for k in first.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(k, second.id_to_piece(k)) for k in second.encode(text)]
    return a, [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()) for k, p in pieces]


def _groups(text, first, second):
    a, b = _spelled(text, first, second) if text else ([], [])
    body = f" {text}".encode()
    if not text or any(b"".join(t for _, t in x) != body for x in (a, b)):
        return 0, 0, []
    n_a, n_b, groups = len(a), len(b), []
    while a:
        left, right = [a.pop(0)], [b.pop(0)]
        while (gap := sum(len(t) for _, t in left) - sum(len(t) for _, t in right)) != 0:
            (right if gap > 0 else left).append((b if gap > 0 else a).pop(0))
        groups.append(([k for k, _ in left], [k for k, _ in right]))
    return n_a, n_b, groups


def test_alignment_matches_a_walk_over_the_tokens(spark, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 60)
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    aligned = [_groups(text, first, second) for text in TEXTS]
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for _, _, groups in aligned]
    held = Counter(pair for found in links for pair in found)
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    expected = []
    for k, ((n_a, n_b, groups), found) in enumerate(zip(aligned, links, strict=True)):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        best = sum(n for pair, n in found.items() if held[pair] == most[pair[0]])
        total = sum(n * held[pair] for pair, n in found.items())
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        expected.append((k % 7, n_a, n_b, len(groups), found.total(), best, total, digest))
    docs = spark.createDataFrame([(k % 7, t, "kept") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, block string")
    assert sorted(map(tuple, token_alignments(docs).collect())) == sorted(expected)
    assert token_alignments(docs.limit(0)).collect() == []
