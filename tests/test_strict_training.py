"""Tests for strict CSV training and run rebuilding. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import math
import platform

import pytest

from coppice.plans import curation, rebuilding, strict_training
from coppice.plans.trainer import RunSettings
from coppice.sources.catalog import MEASURES, load
from coppice.sources.models import ModelRegistry, load_example
from coppice.sources.tracking import EvaluationStore, RunStore
from tests.helpers import query_duckdb, write_tables

FAST_RUN_SETTINGS = RunSettings().with_forest(n_estimators=5)
HEADER = "Id,x,Species\n"
ROWS = "1,1,a\n2,9,b\n" * 5

# Expected outcome (also used as the dataset name) -> (CSV file contents, offending columns).
REJECTED_CASES = {
    "malformed": (["x,Id,Species\n", HEADER + ROWS + "3,3,c,\n"], []),
    "headers_differ": ([HEADER + ROWS, ""], []),
    "missing_columns": (["id,x\n1,2\n"], ["Id", "Species"]),
    "no_rows": ([HEADER, "\ufeff\n" + HEADER + "\r\n"], []),
    "missing_values": ([HEADER + ROWS, HEADER + "NA,text\n"], ["Id", "Species"]),
    "one_class": ([HEADER + '1,text,a\n2,2,"a"\n'], []),
    "no_features": (["Species,Id\na,1\nb,2\n"], []),
    "non_numeric": (["Id,z,Species,Id,a\nq,1d,a,r,1\nq,2,b,s,2\n"], ["z", "Id"]),
    "cannot_split": ([HEADER + ROWS + "3,inf,lone\n"], []),
    "infinite_values": ([HEADER + ROWS + "3,1e999,a\n"], []),
}
VALID_CSV_CONTENTS = [
    'x,"Species",Id,X,Id,x\n' + '1,"1\n""",k,1,1,1\n9,01,k,9,9,9\n' * 5
] * 2

RUN_RECORD = {
    "dataset_version": "v1",
    "feature_columns": '["PetalWidthCm", "SepalLengthCm"]',
    "test_size": ".25",
    "random_state": "0",
    "n_estimators": "007",
    "max_depth": "3",
}


def test_datasets_are_trained_in_full_or_rejected_at_first_failed_rule(
    spark, tmp_path, monkeypatch
):
    datasets = {name: texts for name, (texts, _) in REJECTED_CASES.items()} | {
        "../a b": VALID_CSV_CONTENTS
    }
    files = [
        (name, "_DATA.CSV", text) for name, texts in datasets.items() for text in texts
    ]
    data_dir = write_tables(
        tmp_path, dataset_files=[(i, *row) for i, row in enumerate(files)]
    )
    monkeypatch.setattr(
        strict_training, "scratch_folder", lambda *_: str(tmp_path / "work")
    )

    results = {
        row[0]: row[1:]
        for row in strict_training.train_strictly(spark, data_dir).collect()
    }
    assert results.pop("../a b") == (
        "trained",
        [],
        ["x", "X", "Id", "x"],
        2,
        16,
        4,
        1.0,
        1.0,
    )
    assert results == {
        name: (name, offenders, *[None] * 6)
        for name, (_, offenders) in REJECTED_CASES.items()
    }

    store = RunStore(spark, str(tmp_path / "work" / "store"))
    (run,) = store.finished_runs().collect()
    forest = store.load_model(run.run_id)
    assert (forest.signature, forest.classes) == (
        ("x", "X", "Id", "x.1"),
        ("01", '1\n"'),
    )
    example_df = load_example(spark, run.model_path)
    assert (example_df.count(), *example_df.columns[-4:]) == (5, *forest.signature)


def test_valid_sample_datasets_meet_metric_thresholds(spark, sample_dir):
    datasets = strict_training.train_strictly(spark, sample_dir).collect()
    trained = [row for row in datasets if row.outcome == "trained"]
    assert 0 < len(trained) < len(datasets)
    for row in trained:
        assert row.test_rows == math.ceil(0.2 * (row.train_rows + row.test_rows))
        assert min(row.test_accuracy, row.test_f1_weighted) >= 0.8


def test_trains_directly_on_published_dataset_version(spark, awkward_dir, tmp_path):
    clean_df = load(spark, awkward_dir, "specimens").filter("dataset_version = 'clean'")
    release = curation.DatasetRelease(spark, str(tmp_path))
    store = RunStore(spark, str(tmp_path / "s"))
    release.publish(clean_df)
    run = strict_training.train_on_csv(
        *release.files.folders(), "Id", "Species", store, FAST_RUN_SETTINGS
    )
    assert run.evaluation.forest.signature == tuple(MEASURES)
    report, _ = EvaluationStore(spark, run.folder).fetch(run.run_id)
    assert (run.evaluation.summary["train_rows"], report["macro_avg"]["support"]) == (
        36,
        9,
    )


def test_missing_dataset_raises_file_not_found(spark, tmp_path):
    store = RunStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError, match="nowhere"):
        strict_training.train_on_csv(str(tmp_path / "nowhere"), "Id", "Species", store)


@pytest.mark.parametrize(
    ("name", "texts"),
    [
        ("dataset_version", [None]),
        (
            "feature_columns",
            ["[]", "x", '["Id"]', "[[]]", '["PetalWidthCm", "PetalWidthCm"]'],
        ),
        ("test_size", ["20%", "0.0", "1.0", "2e-1", " 0.2", "."]),
        ("random_state", ["None", "-1", "", "1\n"]),
        ("n_estimators", ["0", "1.0"]),
        ("max_depth", ["00", "\N{ARABIC-INDIC DIGIT FOUR}"]),
    ],
)
def test_invalid_parameter_is_reported_by_name(name, texts):
    assert rebuilding.find_invalid_parameters(RUN_RECORD) == []
    for text in texts:
        assert rebuilding.find_invalid_parameters(RUN_RECORD | {name: text}) == [name]


def test_rebuilds_models_from_recorded_parameters(spark, sample_dir, tmp_path):
    store = RunStore(spark, str(tmp_path))
    runs_df = load(spark, sample_dir, "runs")
    specimens_df = load(spark, sample_dir, "specimens", distinct=True)
    registry = ModelRegistry(spark, sample_dir)
    rows = rebuilding.rebuild_models(registry, runs_df, specimens_df, store).collect()
    source_runs = {row["run_id"]: row for row in query_duckdb(sample_dir, "FROM runs")}
    new_runs = {
        run.tags["source_run_id"]: run for run in store.finished_runs().collect()
    }
    rebuilt = [row for row in rows if row.signature]
    assert len(rows) == registry.models.count() and len(new_runs) == len(rebuilt) > 0
    for row in rebuilt:
        source_run = source_runs[row.source_run_id]
        params = source_runs[row.source_run_id]["params"]
        finite_filter = " AND ".join(
            f"isfinite({MEASURES[name]})" for name in row.signature
        )
        trainable_query = f"""SELECT DISTINCT * FROM specimens WHERE species IS NOT NULL AND {finite_filter}
            AND dataset_version = '{params["dataset_version"]}'"""
        n_rows = len(query_duckdb(sample_dir, trainable_query))
        assert row.signature == json.loads(params["feature_columns"])
        assert row.n_trees == int(params["n_estimators"])
        assert n_rows - row.train_rows == math.ceil(float(params["test_size"]) * n_rows)
        assert (
            row.test_f1_weighted >= 0.55
            and row.python_version == platform.python_version()
        )
        assert new_runs[row.source_run_id].experiment == source_run["experiment"]
    unusable_df = spark.read.parquet(str(tmp_path / "unusable_records")).filter(
        "size(faults) > 0"
    )
    assert {row.model_id for row in unusable_df.collect()} == {
        r.model_id for r in rows if not r.usable
    }


def test_rebuilds_single_run_by_id(spark, awkward_dir, tmp_path):
    params_by_run = {
        "good": RUN_RECORD | {"dataset_version": "clean"},
        "no rows": RUN_RECORD,
        "bare": None,
    }
    runs_df = spark.createDataFrame(
        [(run_id, "trials", params) for run_id, params in params_by_run.items()],
        "run_id string, experiment string, params map<string, string>",
    )
    specimens_df = load(spark, awkward_dir, "specimens", distinct=True)
    rebuild_args = runs_df, specimens_df, RunStore(spark, str(tmp_path))
    evaluation = rebuilding.rebuild_run("good", *rebuild_args).evaluation
    assert (len(evaluation.forest.trees), evaluation.summary["test_rows"]) == (7, 12)
    assert rebuilding.rebuild_run("no rows", *rebuild_args) is None
    with pytest.raises(ValueError, match="dataset_version.*max_depth"):
        rebuilding.rebuild_run("bare", *rebuild_args)
    with pytest.raises(LookupError):
        rebuilding.rebuild_run("unknown", *rebuild_args)


def test_rebuilds_share_one_isolated_copy_per_dataset_version(
    spark, tmp_path, monkeypatch
):
    version_by_run = {"a": "one/1", "b": "one/1", "c": "ONE/1", "d": ""}
    runs_df = spark.createDataFrame(
        [
            (run_id, "trials", RUN_RECORD | {"dataset_version": name})
            for run_id, name in version_by_run.items()
        ],
        "run_id string, experiment string, params map<string, string>",
    )
    version_names = ["one/1", "ONE/1", "", "unused"] * 10
    data_dir = write_tables(
        tmp_path,
        specimens=[
            (i, 1.0, 2.0, 3.0, 4.0, "x", name) for i, name in enumerate(version_names)
        ],
        models=[
            (i, run_id, [], [], None, None) for i, run_id in enumerate(version_by_run)
        ],
        model_trees=[],
    )
    training_dfs = {}
    monkeypatch.setattr(
        rebuilding.trainer,
        "train_stored",
        lambda df, roles, store, settings: training_dfs.update(
            {settings.source_run_id: df}
        ),
    )
    specimens_df = load(spark, data_dir, "specimens")
    store = RunStore(spark, f"{data_dir}/store")
    rebuilding.rebuild_models(
        ModelRegistry(spark, data_dir), runs_df, specimens_df, store
    )

    input_files = {}
    for run_id, version in version_by_run.items():
        expected = specimens_df.filter(
            specimens_df.dataset_version == version
        ).collect()
        assert sorted(training_dfs[run_id].collect()) == sorted(expected)
        input_files[run_id] = {
            row[0]
            for row in training_dfs[run_id].selectExpr("input_file_name()").collect()
        }
    assert (
        input_files["a"] == input_files["b"] and not input_files["a"] & input_files["c"]
    )
    assert spark.read.parquet(*input_files["a"]).count() == 10
