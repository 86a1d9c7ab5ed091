"""Corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from alignsort.llm import exact_dedup, html_extraction, licenses, mixing, near_dedup, packing
from alignsort.llm import quality_classifier, quality_rules, toxicity, warc
from alignsort.llm.components import connected_components

DOC_SCHEMA = "doc_id bigint, text string, source string, size string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented prose with exact copies, near copies, repeats, nulls and a very long text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 12, 80, 200]))) for _ in range(40)]
    near = []
    for text in base[:12]:
        for _ in range(4):
            part = text.split()
            part[rng.randrange(len(part))] = "changed"
            near.append(" ".join(part))
    odd = [None, "", " \n\t", "one", "One", "two words", "x " * 30_000, "é ß ü", "a\r\nb"]
    return base + near + base[:5] * 3 + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a clashing extra column (``size``) and sources with a null."""
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


def _components(n: int, links) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_self_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 70)] + [(80, 80), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "u bigint, v bigint"))
    want = {i: 0 for i in range(41)} | {i: 50 for i in range(50, 70)} | {80: 80}
    assert {r.node: r.component for r in found.collect()} == want


def test_near_duplicates_match_all_pairs(docs, texts):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset(w)

    sets = [shingles(t) for t in texts]
    links = [
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = _components(len(sets), links)
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert [rows[i].component_id for i in range(len(sets))] == want
    assert [rows[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_exact_duplicates_match_grouping(docs, texts):
    same = Counter(t or "" for t in texts)
    last = {t or "": i for i, t in enumerate(texts)}
    for r in exact_dedup.exact_duplicates(docs).collect():
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size, r.kept) == (last[text], same[text], last[text] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_index_deletes_and_reinserts(docs, spark):
    keys = exact_dedup.content_keys(docs)
    index = exact_dedup.update_index(keys, buckets=3)
    live = index.filter("digest IS NOT NULL").count()
    gone = keys.filter("doc_id < 10")
    smaller = exact_dedup.update_index(keys.limit(0), index, gone, buckets=3)
    assert smaller.filter("digest IS NOT NULL").count() == live - gone.select("digest").distinct().count()
    again = exact_dedup.update_index(gone, smaller, buckets=3)
    assert again.filter("digest IS NOT NULL").count() == live


def test_cuckoo_filter_overflows_and_removes():
    keys = [int.from_bytes(hashlib.sha256(bytes([i % 256, i // 256])).digest()[:8]) for i in range(3000)]
    small = exact_dedup.CuckooFilter(16)
    assert not all(small.add(k) for k in keys)
    full = exact_dedup._filled(keys, 16)
    assert all(k in full for k in keys)
    for k in keys[:1500]:
        full.remove(k)
    assert all(k in full for k in keys[1500:]) and sum(k in full for k in keys[:1500]) < 30


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.token_pieces(docs, capacity=64).cache()
    placed = packing.place_pieces(pieces.drop("ids"), capacity=64).collect()
    ids = {(r.doc_id, r.piece): np.frombuffer(r.ids, "<u4").tolist() for r in pieces.collect()}
    for i, text in enumerate(texts):
        own = [ids[k] for k in sorted(k for k in ids if k[0] == i)]
        assert sum(own, []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    ends: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert len(placed) == len(ids) and max(ends.values()) <= 64
    assert len(ends) <= 1.02 * sum(ends.values()) / 64 + 2


def test_warc_round_trip(spark, work_dir):
    html = ["<p>a</p>", "<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\n\r\né", "<p>a</p>"]
    urls = ["http://a", None, "u\r\nX: y", "", "é", "http://b"]
    rows = [(i, u, h) for i, (u, h) in enumerate(zip(urls, html, strict=True))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_warc(pages, f"{work_dir}/w")
    records = warc.read_warc(spark, f"{work_dir}/w")
    first = {h or "": i for i, h in reversed(list(enumerate(html)))}
    for r in warc.resolved_records(records).collect():
        body = (html[r.page_id] or "").encode()
        original = first[html[r.page_id] or ""]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.payload_bytes == len(body)
        assert (r.record_type, r.refers_to) == (
            ("response", None) if original == r.page_id else ("revisit", original)
        )
    assert {r.page_id: bytes(r.payload) for r in records.filter("payload IS NOT NULL").collect()}[4] == html[4].encode()


def test_mix_follows_targets_and_repeats(docs, texts):
    rows = mixing.mix_plan(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sum({r.target for r in rows}) == pytest.approx(sum(r.size for r in rows))
    assert sorted(rows) == sorted(mixing.mix_plan(docs).collect())
    mixed = Counter(r.doc_id for r in mixing.mix_documents(docs).collect())
    assert all(mixed[r.doc_id] * r.size == r.taken for r in rows)
    assert mixing.mix_documents(docs).columns == docs.columns


def test_quality_measures_match_plain_python(docs, texts):
    for r in quality_rules.quality_verdicts(docs).collect():
        text = texts[r.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)


def test_licenses_need_their_sentences_in_order(spark):
    grant, notice = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-notice"]
    rows = [(1, f"Code.\n{grant}\n\n{notice}"), (2, f"{notice}\n{grant}"), (3, "Text.\nLICENSED under CC BY-NC 4.0"), (4, None), (5, "")]
    found = licenses.license_matches(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (3, "CC-BY-NC-4.0")}


def test_quality_score_depends_on_word_order(spark):
    """Invented words: prose has them in one order, junk with symbols in the reverse order."""
    words = [f"w{chr(97 + i // 10)}{chr(97 + i % 10)}" for i in range(80)]
    turned = [words[i:] + words[:i] for i in range(40)]
    rows = [" ".join(t) for t in turned] + [" ".join(t[::-1]) + " # # #" for t in turned] + [" ".join(words[::-1])]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in quality_rules.quality_verdicts(table).collect()}
    assert score[len(rows) - 1] < score[0] - 0.1


def test_every_license_rule_matches_its_own_notice_at_any_line_width(spark):
    rows, want = [], set()
    for name, ids in licenses.RULES:
        notice = [licenses.SENTENCES[i] for i in ids]
        assert re.search(licenses.HINT, " ".join(notice))
        for width in (30, 47, 64, 76):
            want.add((len(rows), name))
            rows.append((len(rows), "Copyright 2020 A. Writer\n\n" + "\n".join(textwrap.fill(s, width) for s in notice) + "\n\nMore text."))
    found = licenses.license_matches(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted(want)


def test_standard_notices_with_their_usual_line_breaks(spark):
    gpl = """Frob, a tool.
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""
    bsd = """Copyright (c) 2020, Frob Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    endorse = """
3. Neither the name of Frob Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    texts = [gpl, bsd, bsd + endorse, "Copyright 2020 Frob Inc.\nAll rights reserved."]
    found = licenses.license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (0, "GPL-3.0-or-later"), (1, "BSD-2-Clause"), (2, "BSD-3-Clause"), (3, "proprietary")
    ]


def test_main_text_leaves_boilerplate_out():
    page = (
        "<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href=x>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies on this page to make it better for you.</div><article><h1>A &amp; B</h1>"
        "<p>Some <b>bo</b>ld\n text here, long enough to read.<br>More<p>Short.</article><aside>Also read this long teaser text</aside>"
        "<form><label>Mail</label><input></form><div id=comments><p>First! A reader wrote this comment under it.</p></div>"
        "<footer>&copy; 2020</footer></body></html>"
    )
    assert html_extraction.main_text(page) == "A & B Some bold text here, long enough to read. More Short."
    assert html_extraction.main_text("") == html_extraction.main_text("<!-- x") == ""


def test_toxicity_learns_a_pair_and_held_out_texts(spark):
    """Invented sentences; "grue" is rude only beside "you"."""
    rng = random.Random(2)
    filler = ["".join(rng.choices("klmnop", k=6)) for _ in range(200)]
    rows = []
    for i in range(900):
        extra = [["grue", "you"], ["grue"], ["you"]][i % 3]
        rows.append((i, " ".join(rng.sample(filler, 12) + extra), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(table, table.filter("doc_id < 600").select("doc_id", "toxic"))
    new = toxicity.scores(table.filter("doc_id >= 600"), model).collect()
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in new) >= 0.95 * len(new)


def test_toxicity_scores_keep_the_share_of_toxic_labels_in_a_balanced_sample(spark, monkeypatch):
    """One text in ten is labelled toxic, whatever its invented words."""
    rng = random.Random(3)
    words = ["".join(rng.choices("klmnop", k=6)) for _ in range(50)]
    rows = [(i, " ".join(rng.sample(words, 8)), int(i % 10 == 0)) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 200)
    scored = toxicity.scores(table, toxicity.train(table, table.select("doc_id", "toxic"))).collect()
    assert np.mean([r.score for r in scored]) == pytest.approx(0.1, abs=0.05)


def test_weak_labels_agree_with_the_better_labellers():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.8
    cast = [np.where(rng.random(4000) < right, truth, ~truth) for right in (0.95, 0.9, 0.9, 0.55, 0.6)]
    patterns = [bytes(int(v) for v in row) for row in np.stack(cast, axis=1)]
    belief = quality_classifier.posteriors(dict(Counter(patterns)))
    assert np.mean([(belief[p] > 0.5) == t for p, t in zip(patterns, truth, strict=True)]) > 0.93


@pytest.mark.parametrize(
    "job",
    [
        near_dedup.near_duplicates, exact_dedup.exact_duplicates, packing.packed_documents, mixing.mix_plan,
        mixing.mix_documents, quality_rules.quality_verdicts, quality_classifier.quality_scores, licenses.license_matches,
    ],
)
def test_empty_tables_give_empty_results(no_docs, job):
    assert job(no_docs).count() == 0
