"""Tests for the training jobs: split sizes, holdout metrics, and run artifacts."""

from __future__ import annotations

import json
import math
import platform
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from coppice.functions.run_fields import STANDARD_PARAMS, STANDARD_TAGS
from coppice.operators.fitting import TrainingSet, fit_forest
from coppice.operators.metrics import SPLIT_METRICS
from coppice.plans import remote_scoring, trainer, training, tuning
from coppice.plans.shared_sql import (
    ALL_FINITE,
    CSV_VALIDATION_RESULTS,
    LABELS,
    NEWEST_MODEL,
    STORED_PREDICTIONS,
    TRAINABLE,
)
from coppice.plans.trainer import RunSettings
from coppice.sources.catalog import MEASURES, load, load_trainable_specimens
from coppice.sources.models import load_example, load_model
from coppice.sources.tracking import EvaluationStore, RunStore
from tests.helpers import assert_same_rows, query_duckdb

FAST_RUN_SETTINGS = RunSettings().with_forest(n_estimators=5)


def usable_specimens(data_dir: str) -> list[dict]:
    return query_duckdb(
        data_dir, f"WITH {TRAINABLE} FROM trainable ORDER BY specimen_id"
    )


def compute_split_sizes(n_rows: int) -> tuple[int, int]:
    return n_rows - math.ceil(0.2 * n_rows), math.ceil(0.2 * n_rows)


def compute_accuracy(rows, label_col: str = "species") -> float:
    return np.mean([row[label_col] == row.prediction for row in rows])


def assert_stratified(rows, label_col: str) -> None:
    class_counts = Counter(row[label_col] for row in rows)
    test_counts = Counter(row[label_col] for row in rows if row.split == "test")
    assert test_counts.total() == compute_split_sizes(len(rows))[1]
    for label, count in class_counts.items():
        assert abs(test_counts[label] - count * test_counts.total() / len(rows)) < 1


def read_stored_files(directory) -> dict:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def load_recorded_forests(store: RunStore) -> list[tuple]:
    """Return a (run record, loaded forest) pair for each finished run."""
    runs = store.finished_runs().collect()
    return [(run, load_model(store.spark, run.model_path)) for run in runs]


@pytest.fixture
def work(tmp_path, monkeypatch):
    """Redirect the scratch directory of scoring and tuning jobs to tmp_path and return it."""
    for module in (remote_scoring, tuning):
        monkeypatch.setattr(module, "scratch_folder", lambda *_: str(tmp_path))
    return tmp_path


@pytest.mark.parametrize(
    "change", [{"test_size": 1.0}, {"primary_metric": "train_accuracy"}]
)
def test_invalid_settings_raise_on_construction(change):
    with pytest.raises(ValueError):
        RunSettings(**change)


def test_train_from_csv_combines_only_valid_files(spark, data_dir, sample_dir):
    (expected,) = query_duckdb(
        data_dir,
        f"""WITH {CSV_VALIDATION_RESULTS}
        SELECT count(*) AS n, count(DISTINCT cell) AS classes, count(DISTINCT file_id) AS accepted,
               (SELECT count(*) FROM csv_files) - accepted AS rejected
        FROM cells JOIN fit_files USING (file_id) WHERE column_name = 'Species'""",
    )
    train, test = training.train_from_csv(spark, data_dir).collect()
    assert (train.n_rows, test.n_rows) == compute_split_sizes(expected["n"])
    for split in (train, test):
        assert split[2:5] == (
            expected["classes"],
            expected["accepted"],
            expected["rejected"],
        )
        assert split.recall_weighted == split.accuracy
        if data_dir == sample_dir:
            assert min(split.accuracy, split.f1_weighted) >= 0.8


def test_completed_run_is_fully_recorded_and_interrupted_run_is_unrecorded(
    spark, sample_dir, tmp_path
):
    store = RunStore(spark, str(tmp_path / "store"))
    artifact_dir = str(tmp_path / "elsewhere")
    specimens_df = load_trainable_specimens(spark, sample_dir)
    roles = training.SPECIMEN_ROLES
    steps = []
    settings = replace(FAST_RUN_SETTINGS, artifact_location=artifact_dir)
    run = trainer.train(specimens_df, roles, store, settings, steps.append)
    assert steps == ["evaluated", "stored", "verified", "recorded"]

    (record,) = store.finished_runs("species").collect()
    assert record.params.keys() >= set(STANDARD_PARAMS)
    assert record.tags.keys() == {*STANDARD_TAGS, *trainer.software_versions()}
    assert record.tags["python_version"] == platform.python_version()
    assert record.tags["pyspark_version"] == spark.version
    assert json.loads(record.params["feature_columns"]) == list(MEASURES)
    assert record.metrics.keys() == set(SPLIT_METRICS)
    assert record.metrics["test_accuracy"] == compute_accuracy(
        run.evaluation.side("test").collect()
    )
    assert record.model_path.startswith(f"file:{artifact_dir}/")
    assert store.load_model(run.run_id) == run.evaluation.forest
    assert load_example(spark, record.model_path).count() == 5
    report, confusion = EvaluationStore(spark, run.folder).fetch(run.run_id)
    assert report["weighted_avg"]["f1"] == record.metrics["test_f1_weighted"]
    assert np.sum(confusion["matrix"]) == int(record.params["test_rows"])

    def interrupt_after_verification(step: str) -> None:
        if step == "verified":
            raise InterruptedError

    files_before = read_stored_files(tmp_path)
    with pytest.raises(InterruptedError):
        trainer.train(
            specimens_df, roles, store, FAST_RUN_SETTINGS, interrupt_after_verification
        )
    assert read_stored_files(tmp_path).items() > files_before.items()
    assert (store.runs.read().count(), store.experiments.read().count()) == (1, 1)
    with pytest.raises(LookupError):
        store.load_model("no such run")


def test_rerun_after_interruption_matches_train_evaluate(spark, sample_dir):
    metrics = dict(training.train_evaluate(spark, sample_dir).collect())
    assert tuple(metrics) == SPLIT_METRICS and min(metrics.values()) >= 0.8

    specimens = usable_specimens(sample_dir)
    first, third = sorted(training.train_rerun_after_stop(spark, sample_dir).collect())
    assert (first.run_name, third.run_name) == (
        "first",
        "third",
    ) and first.run_id != third.run_id
    n_classes = len({row["species"] for row in specimens})
    expected = (
        *compute_split_sizes(len(specimens)),
        n_classes,
        metrics["test_f1_weighted"],
        True,
    )
    assert first[2:] == third[2:] == expected


def test_invalid_versions_are_rejected_without_blocking_valid_versions(
    spark, awkward_dir, tmp_path
):
    store = RunStore(spark, str(tmp_path))
    specimens_df = load(spark, awkward_dir, "specimens", distinct=True)
    result_df = training.train_versions(
        specimens_df,
        training.SPECIMEN_ROLES,
        "dataset_version",
        store,
        FAST_RUN_SETTINGS,
    )
    versions = {row.dataset_version: tuple(row[1:6]) for row in result_df.collect()}
    assert versions["raw"][0] == "missing_values"
    assert versions["no labels"] == ("missing_values", 1, 0, None, None)
    assert versions["one class"] == ("one_class", 3, 1, None, None)
    assert versions["too small"] == ("cannot_split", 6, 3, None, None)
    assert versions["lone row"] == ("cannot_split", 12, 2, None, None)
    assert versions["infinite"] == ("infinite_values", 10, 2, None, None)
    assert versions["clean"] == ("trained", 45, 3, 36, 9)
    assert [
        run.params["dataset_version"] for run in store.finished_runs().collect()
    ] == ["clean"]


def test_valid_versions_meet_metric_thresholds(spark, larger_dir):
    versions = training.train_each_dataset_version(spark, larger_dir).collect()
    trained = [row for row in versions if row.outcome == "trained"]
    assert 0 < len(trained) < len(versions)
    for row in trained:
        assert (row.train_rows, row.test_rows) == compute_split_sizes(row.n_rows)
        assert row.n_rows < 500 or min(row.test_accuracy, row.test_f1_weighted) >= 0.8


def test_unlearnable_labels_do_not_leak_into_test_split(spark, sample_dir):
    rows = training.train_wide_table(spark, sample_dir).collect()
    assert_stratified(rows, "label")
    train, test = ([r for r in rows if r.split == split] for split in ("train", "test"))
    assert compute_accuracy(test, "label") < min(0.3, compute_accuracy(train, "label"))


def test_invalid_vectors_are_quarantined(spark, awkward_dir, tmp_path):
    embeddings_df = load(spark, awkward_dir, "embeddings")
    store = RunStore(spark, str(tmp_path))
    run = training.train_on_vectors(
        embeddings_df, "vec_id", "label", "embedding", 64, store, FAST_RUN_SETTINGS
    )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert {row.reason for row in quarantined} >= {"wrong_width", "not_finite"}
    assert run.evaluation.scored.count() + len(quarantined) == embeddings_df.count()


def test_saved_model_has_metadata_and_reproduces_predictions(spark, awkward_dir):
    specimens = usable_specimens(awkward_dir)
    classes = sorted({row["species"] for row in specimens})
    examples = sorted(training.model_save(spark, awkward_dir).collect())
    assert [row[:5] for row in examples] == [
        tuple(row.values())[:5] for row in specimens[:5]
    ]
    for row in examples:
        assert row[5:9] == (list(MEASURES), ["double"] * 4, "string", classes)
        assert row.prediction in classes and row.reload_mismatches == 0


def test_node_table_encodes_complete_forest_that_fits_training_data(spark, sample_dir):
    specimens = usable_specimens(sample_dir)
    classes = sorted({row["species"] for row in specimens})
    nodes = {
        (n.tree_no, n.node_no): n
        for n in training.forest_fit(spark, sample_dir).collect()
    }
    for (tree_no, node_no), node in nodes.items():
        children_present = [
            (tree_no, child) in nodes for child in (2 * node_no, 2 * node_no + 1)
        ]
        assert children_present == [node.feature is not None] * 2 and node_no <= 31
        assert sum(node.shares) == pytest.approx(1)
        assert (node.train_rows, node.class_count) == (len(specimens), len(classes))

    def predict_tree_proba(row: dict, tree_no: int) -> list[float]:
        node = nodes[tree_no, 1]
        while node.feature:
            node = nodes[
                tree_no, 2 * node.node_no + (row[node.feature] > node.threshold)
            ]
        return node.shares

    tree_probs = np.array(
        [
            [predict_tree_proba(row, tree_no) for tree_no in range(100)]
            for row in specimens
        ]
    )
    predicted_indices = tree_probs.mean(axis=1).argmax(axis=1)
    assert (
        np.mean(
            [
                classes[i] == row["species"]
                for i, row in zip(predicted_indices, specimens)
            ]
        )
        >= 0.8
    )


def test_appending_predictions_preserves_input_columns(spark, sample_dir):
    result_df = training.predict_append(spark, sample_dir)
    assert_same_rows(
        result_df.drop("split", "prediction"), usable_specimens(sample_dir)
    )
    rows = result_df.collect()
    assert_stratified(rows, "species")
    for split in ("train", "test"):
        assert compute_accuracy([row for row in rows if row.split == split]) >= 0.8


def test_served_predictions_match_fitted_model(spark, sample_dir, work):
    rows = remote_scoring.train_serve_score(spark, sample_dir).collect()
    served = {row.measurement_id: row for row in rows}
    scorable = query_duckdb(
        sample_dir, f"SELECT measurement_id FROM measurements WHERE {ALL_FINITE}"
    )
    assert served.keys() == {row["measurement_id"] for row in scorable}
    assert all(row.same_as_direct for row in served.values())
    is_correct = [
        served[label["measurement_id"]].prediction == label["species"]
        for label in query_duckdb(sample_dir, f"WITH {LABELS} FROM labels")
        if label["measurement_id"] in served
    ]
    assert np.mean(is_correct) >= 0.75

    unscorable_df = spark.read.parquet(str(work / "unscorable")).filter(
        "size(bad_columns) > 0"
    )
    unscorable_query = (
        f"SELECT DISTINCT measurement_id FROM measurements WHERE NOT {ALL_FINITE}"
    )
    assert_same_rows(
        unscorable_df.select("measurement_id"),
        query_duckdb(sample_dir, unscorable_query),
    )
    store = RunStore(spark, str(work / "store"))
    (run,), (endpoint,) = (
        store.finished_runs().collect(),
        store.endpoints.read().collect(),
    )
    assert endpoint[:3] == ("stand-in", run.run_id, "catalogue")


def test_cross_validation_excludes_holdout_fold_from_training(
    spark, sample_dir, work, monkeypatch
):
    forests_by_train_ids = {}

    def spy_fit(df, *args):
        forest = fit_forest(df, *args)
        forests_by_train_ids[frozenset(row.specimen_id for row in df.collect())] = (
            forest
        )
        return forest

    monkeypatch.setattr(tuning, "fit_forest", spy_fit)
    rows = tuning.cross_validate(spark, sample_dir).collect()
    features = {
        row["specimen_id"]: [*row.values()][1:5] for row in usable_specimens(sample_dir)
    }
    fold_metrics = (
        spark.read.parquet(str(work / "fold_metrics")).orderBy("fold").collect()
    )
    assert (
        len(rows) == len(features)
        and len(forests_by_train_ids) == len(fold_metrics) == 5
    )
    for fold, metrics in enumerate(fold_metrics):
        holdout = [row for row in rows if row.fold == fold]
        forest = forests_by_train_ids[
            frozenset(features.keys() - {row.specimen_id for row in holdout})
        ]
        expected = forest.predict(
            np.array([features[row.specimen_id] for row in holdout])
        )
        assert [row.prediction for row in holdout] == expected.tolist()
        assert (
            metrics.n_rows == len(holdout)
            and metrics.accuracy == compute_accuracy(holdout) >= 0.8
        )


def test_grid_search_fits_records_and_ranks_all_combinations(
    spark, sample_dir, work, monkeypatch
):
    original_fit, fitted_params = TrainingSet.fit, []

    def spy_fit(training_set, settings):
        fitted_params.append((settings.n_estimators, settings.max_depth))
        return original_fit(training_set, settings)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    rows = tuning.hyperparameter_search(spark, sample_dir).collect()
    param_grid = [(n_trees, depth) for n_trees in (50, 100) for depth in (2, 4, 8)]
    assert [row[:2] for row in rows] == sorted(fitted_params) == param_grid
    recorded = [
        (
            len(forest.trees),
            int(run.params["max_depth"]),
            run.metrics["test_f1_weighted"],
        )
        for run, forest in load_recorded_forests(RunStore(spark, str(work)))
    ]
    assert sorted(recorded) == [(*row[:2], row.test_f1_weighted) for row in rows]
    for row in rows:
        assert row[2:4] == compute_split_sizes(len(usable_specimens(sample_dir)))
        assert row.f1_rank == 1 + sum(
            r.test_f1_weighted > row.test_f1_weighted for r in rows
        )
        assert row.f1_rank > 1 if row.max_depth == 2 else min(row[4:7]) >= 0.8


def test_each_seed_produces_different_test_split(spark, sample_dir, work):
    baseline, *others = rows = tuning.seed_sensitivity(spark, sample_dir).collect()
    assert [row.random_state for row in rows] == [42, 43, 44, 45, 46]
    assert baseline.shared_test_rows == baseline.test_rows
    assert all(0 < row.shared_test_rows < row.test_rows / 2 for row in others)
    scores = [row.test_f1_weighted for row in rows]
    assert min(scores) >= 0.8 and {row.f1_range for row in rows} == {
        max(scores) - min(scores)
    }
    runs, forests = zip(*load_recorded_forests(RunStore(spark, str(work))))
    recorded = {
        int(run.params["random_state"]): run.metrics["test_f1_weighted"] for run in runs
    }
    assert recorded == dict(zip(range(42, 47), scores)) and len(set(forests)) == 5


def test_forest_growth_stops_at_first_stable_size(spark, sample_dir, work):
    steps = tuning.forest_grow_until_stable(spark, sample_dir).collect()
    assert [step.n_trees for step in steps] == [25, 50, 100, 200, 400][: len(steps)]
    assert steps[0].n_changed is None and not any(step.stable for step in steps[:-1])
    assert all(
        step.stable == (step.n_changed * 200 <= step.test_rows) for step in steps[1:]
    )
    assert steps[-1].stable or steps[-1].n_trees == 400
    assert min(step.test_accuracy for step in steps) >= 0.8
    ((run, forest),) = load_recorded_forests(RunStore(spark, str(work)))
    assert len(forest.trees) == int(run.params["n_estimators"]) == steps[-1].n_trees
    assert run.metrics["test_accuracy"] == steps[-1].test_accuracy


def test_challenger_is_compared_with_stored_model_on_latest_week(
    spark, data_dir, sample_dir, work
):
    (expected,) = query_duckdb(
        data_dir,
        f"""WITH RECURSIVE {LABELS},
        inputs AS (
            SELECT DISTINCT measurement_id AS id, {NEWEST_MODEL} AS model_id, *,
                   received_at + INTERVAL 7 DAY > (SELECT max(received_at) FROM measurements)
                       AS recent
            FROM measurements JOIN labels USING (measurement_id) WHERE {ALL_FINITE}),
        {STORED_PREDICTIONS}
        SELECT count(*) FILTER (NOT recent) AS older, count(*) FILTER (recent) AS newer,
               max(model_id) AS model, avg((prediction = species)::INT) FILTER (recent) AS accuracy
        FROM inputs JOIN stored USING (id, model_id)""",
    )
    (result,) = tuning.retrain_challenger(spark, data_dir).collect()
    train_rows = expected["older"] + len(usable_specimens(data_dir))
    assert result[:4] == (
        train_rows,
        expected["newer"],
        expected["model"],
        expected["accuracy"],
    )
    assert result.promote == (result.new_accuracy > result.stored_accuracy)
    assert data_dir != sample_dir or result.new_accuracy >= 0.6
    ((run, forest),) = load_recorded_forests(RunStore(spark, str(work)))
    assert (run.run_name, len(forest.trees)) == ("challenger", 100)
    assert run.metrics["test_accuracy"] == result.new_accuracy
