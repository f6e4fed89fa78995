"""Jobs that rank, split, fit or write files return the same rows after executor loss."""

from __future__ import annotations

import pytest

from coppice.jobs import available_jobs
from tests.machine_loss import run_with_and_without_failures

JOBS = [
    "train_from_csv",
    "stratified_split",
    "request_batches",
    "prediction_attach",
    "class_roc_auc",
    "endpoint_outages",
    "remote_score_resume",
]


@pytest.fixture(scope="module")
def runs(spark, sample_dir):
    return run_with_and_without_failures(
        spark, {name: available_jobs()[name] for name in JOBS}, sample_dir
    )


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unchanged_after_shuffle_file_loss(runs, name):
    baseline, recovered = (run.result() for run in runs[name])
    assert baseline and recovered == baseline
