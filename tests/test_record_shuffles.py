"""Joins with small tables leave the records where they are."""

from __future__ import annotations

import pytest

from alignsort import queries


@pytest.mark.parametrize("job", [queries.genome_coordinates, queries.aligned_buckets, queries.proportional_buckets])
def test_keys_and_layouts_do_not_shuffle_records(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("job", [queries.contig_offsets, queries.aligned_width, queries.genome_length])
def test_header_jobs_do_not_shuffle_record_text(spark, data_dir, job):
    lines = queries._header_lines(spark, f"{data_dir}/sf0.001")
    assert lines.where("NOT startswith(line, '@') AND line <> ''").isEmpty()
    assert not job(spark, f"{data_dir}/sf0.001").isEmpty()
