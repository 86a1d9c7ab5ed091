"""Ready-made corpus jobs over a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet`` (``doc_id, text,
lang, source``), ``labels.parquet`` (``doc_id, toxic``) and ``pages.parquet`` (``page_id, url, html``),
and returns one row per document, piece, page or match of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alignsort.llm import (
    collocations,
    exact_dedup,
    html_extraction,
    licenses,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_alignment,
    toxicity,
    warc,
)
from alignsort.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"))


def warc_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives, and report the records read back."""
    path = new_work_dir(spark, "warc")
    warc.write_warc(_table(spark, tables_dir, "pages"), path)
    return warc.resolved_records(warc.read_warc(spark, path))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of word pairs are at least 80% alike."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), width=2, percent=80)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with identical texts."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the licences that documents state."""
    return licenses.license_matches(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw a held-out label."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").filter(~toxicity.held_out())
    scored = toxicity.scores(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract every page's main text."""
    return html_extraction.extract_text(_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan how often the training mix takes each document."""
    return mixing.mix_plan(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a scorer trained on combined heuristics."""
    return quality_classifier.quality_scores(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by form rules and its likeness to plain prose."""
    return quality_rules.quality_verdicts(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each language's collocations of two to five words."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer over all documents."""
    return token_alignment.token_alignments(_table(spark, tables_dir, "documents"))


def passages_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut all passages that occur more than once, and report what each document keeps."""
    return repeated_passages.cut_repeated_passages(_table(spark, tables_dir, "documents"))
