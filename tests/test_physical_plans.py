"""Tests for physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import re

import pytest

from coppice.jobs import available_jobs
from coppice.operators.remote import score_remotely
from coppice.operators.split import with_split
from coppice.runtime import checkpoint
from coppice.serving import stand_ins
from coppice.sources import catalog


@pytest.fixture
def plan_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that gets the plan of a job or DataFrame, treating all tables as large."""
    monkeypatch.setattr(catalog, "SMALL_BYTES_PER_CORE", 0)

    def explain(target, mode: str = "formatted") -> str:
        df = (
            available_jobs()[target](spark, sample_dir)
            if isinstance(target, str)
            else target
        )
        df.explain(mode)
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return plan

    return explain


@pytest.fixture
def first_checkpoint_plan(spark, sample_dir, plan_of, monkeypatch):
    """Return a function that gets the executed plan of the first checkpoint in a job's module."""

    def explain(name: str) -> str:
        job, checkpointed_dfs = available_jobs()[name], []

        def record_checkpoint(df):
            checkpointed_dfs.append(df)
            return checkpoint(df)

        monkeypatch.setattr(f"{job.__module__}.checkpoint", record_checkpoint)
        job(spark, sample_dir)
        return plan_of(checkpointed_dfs[0], "simple").split("== Initial Plan ==")[0]

    return explain


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", ["csv_validate", "feature_projection"])
def test_small_files_are_parsed_once_without_shuffle(spark, sample_dir, plan_of, name):
    result_df = available_jobs()[name](spark, sample_dir)
    result_df.collect()
    executed_plan = plan_of(result_df, "simple").split("== Initial Plan ==")[0]
    assert "Exchange" not in executed_plan and "Python" not in executed_plan
    small_files_plan, large_files_plan = executed_plan.split("FileScan")
    assert (
        small_files_plan.count("regexp_extract_all") == 2
        and "EmptyRelation" in large_files_plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "class_probabilities",
        "stored_model_evaluate",
        "model_swap_impact",
        "served_stored_parity",
    ],
)
def test_all_models_are_scored_in_one_arrow_udf_pass(plan_of, name):
    assert count_operators("ArrowEvalPython", plan_of(name)) == 1


def test_remote_scoring_needs_no_shuffle(spark, sample_dir, plan_of):
    df = catalog.load(spark, sample_dir, "measurements")
    assert (
        count_operators("Exchange", plan_of(score_remotely(df, stand_ins.petal_rule)))
        == 0
    )


def test_train_test_split_needs_no_shuffle_or_window(spark, plan_of):
    plan = plan_of(
        with_split(spark.range(100).selectExpr("id", "id % 3 kind"), ["id"], "kind")
    )
    assert count_operators("Exchange", plan) == count_operators("Window", plan) == 0


def test_split_filter_supports_codegen(spark, plan_of):
    split_df = with_split(
        spark.range(100).selectExpr("id", "id % 3 kind"), ["id"], "kind"
    )
    assert "lambdafunction" not in plan_of(split_df.filter("split = 'train'"))


def test_preview_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of("head_rows")
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(split,test\)", plan_of("misclassified_specimens")
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(status,FINISHED\)", plan_of("run_reproducibility")
    )


@pytest.mark.parametrize(
    "name", ["retry_plan", "approx_latency_percentiles", "endpoint_model_history"]
)
def test_unused_payload_and_body_columns_are_pruned(plan_of, name):
    assert not re.search("ReadSchema: .*(payload|body)", plan_of(name))


def test_response_bodies_are_validated_before_shuffle(plan_of):
    assert not re.search(r"Exchange\nInput .*\bbody#", plan_of("endpoint_health_daily"))


def test_regular_batches_are_indexed_and_scored_after_one_shuffle(
    first_checkpoint_plan,
):
    plan = re.sub(r"#\d+L?", "", first_checkpoint_plan("remote_score_resume"))
    assert (
        re.findall(r"Exchange (.*?\))", plan) == ["hashpartitioning(request_id, 4)"] * 2
    )


def test_model_swap_avoids_shuffling_predictions_or_per_swap_rows_by_site(plan_of):
    shuffle_inputs = re.findall(r"Exchange\nInput .*", plan_of("model_swap_impact"))
    site_shuffles = [columns for columns in shuffle_inputs if "site_id" in columns]
    assert site_shuffles and not re.search(
        "model_id|prediction|answers", "".join(site_shuffles)
    )


def test_csv_scan_parses_small_files_without_shuffle(first_checkpoint_plan):
    parsing_plan, *_ = first_checkpoint_plan("csv_scan").split("MapInArrow")
    assert "regexp_extract_all" in parsing_plan and "Exchange" not in parsing_plan
