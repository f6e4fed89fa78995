"""Tests for a new project with no published models, confirmations, replies or run updates."""

from __future__ import annotations

import shutil

import pytest

from coppice.jobs import available_jobs
from coppice.plans import tuning
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    get_reference_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def young_dir(awkward_dir, tmp_path_factory) -> str:
    tables_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("young") / "tables"
    )
    unpublished = query_duckdb(
        awkward_dir, "SELECT * REPLACE (NULL AS published_at) FROM models"
    )
    models = [tuple(model.values()) for model in unpublished]
    return write_tables(
        tables_dir, models=models, confirmations=[], replies=[], run_updates=[]
    )


@pytest.mark.parametrize(
    "name",
    [
        "model_promotion",
        "model_swap_impact",
        "score_with_active_model",
        "prediction_attach",
        "remote_score_resume",
        "run_update_merge",
        "stream_reply_match",
        "stream_live_confusion",
    ],
)
def test_jobs_handle_empty_tables(spark, young_dir, name):
    job = available_jobs()[name]
    assert_same_rows(
        job(spark, young_dir), query_duckdb(young_dir, get_reference_sql(job))
    )


def test_challenger_is_not_promoted_with_empty_test_set(spark, young_dir):
    (result,) = tuning.retrain_challenger(spark, young_dir).collect()
    assert (result.test_rows, *result[3:]) == (0, None, None, False)
