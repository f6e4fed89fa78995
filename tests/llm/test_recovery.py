"""Test that the corpus operators return the same rows after node failures."""

from __future__ import annotations

import pytest

import corpus_pipeline
from coppice.llm import queries
from tests.machine_loss import run_with_and_without_failures

JOBS = {
    "pipeline": corpus_pipeline.run,
    "archive_round_trip": queries.archive_round_trip,
    "benchmark_leaks": queries.benchmark_leaks,
    "simhash_groups": queries.simhash_groups,
    "repeated_passages": queries.repeated_passages,
    "document_token_counts": queries.document_token_counts,
    "toxicity_scores": queries.toxicity_scores,
    "secret_spans": queries.secret_spans,
}


@pytest.fixture(scope="module")
def runs(spark, sample_dir):
    return run_with_and_without_failures(spark, JOBS, sample_dir)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_after_shuffle_file_loss(runs, name):
    baseline, recovered = (future.result() for future in runs[name])
    assert baseline and recovered == baseline
