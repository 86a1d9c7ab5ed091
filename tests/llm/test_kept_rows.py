"""Stages that drop rows judge each row by its own text; samples stay bounded.  All rows are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from alignsort.llm import licenses, quality_classifier, toxicity
from alignsort.llm.exact_dedup import drop_exact_duplicates
from alignsort.llm.near_dedup import drop_near_duplicates

SCHEMA = "doc_id bigint, text string, kept string"
WORDS = " ".join(f"word{k}" for k in range(60))
ROWS = [
    (1, WORDS, "a"),
    (2, WORDS, "b"),
    (1, "another text under the same id as a copy", "c"),
    (2, "and one more text that no other row has", "d"),
    (3, "the same row twice over, id and all", "e"),
    (3, "the same row twice over, id and all", "f"),
    (None, "no id here, twice the same", "g"),
    (None, "no id here, twice the same", "h"),
    (None, "no id, once only", "i"),
]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_one_row_of_each_text_stays(spark, drop):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = drop(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert Counter(r.text for r in rows) == Counter({text for _, text, _ in ROWS})
    assert {tuple(r) for r in rows} <= set(ROWS)


def test_samples_are_bounded_where_an_id_repeats(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 20)
    monkeypatch.setattr(quality_classifier, "SAMPLE", 20)
    docs = spark.createDataFrame([(k % 3, f"text number {k}", "") for k in range(300)], SCHEMA)
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id bigint, toxic int")
    terms, toxic = toxicity._sample_terms(docs, labels)
    assert len(terms) == 40 and sorted(toxic.tolist()) == [0] * 20 + [1] * 20
    fitted = []
    fit = quality_classifier.fit_scorer
    monkeypatch.setattr(quality_classifier, "fit_scorer", lambda rows, good: fitted.append(len(rows)) or fit(rows, good))
    assert quality_classifier.quality_scores(docs).count() == 300
    assert fitted == [20]


def test_licenses_are_found_in_comments(spark):
    rows, expected = [], set()
    for name, ids in licenses.RULES:
        notice = "\n\n".join(licenses.SENTENCES[i] for i in ids)
        for mark in ("#", "//", " *", "--", ";;"):
            lines = ["Copyright 2020 A. Writer", "", *notice.split("\n"), "", "More text."]
            expected.add((len(rows), name))
            rows.append((len(rows), "\n".join(f"{mark} {line}".rstrip() for line in lines), ""))
    found = licenses.license_matches(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted(expected)
