from __future__ import annotations

import json

import pytest

from coppice import cli
from coppice.jobs import available_jobs
from coppice.serving.https import ENV_VARS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def invoke(*arguments) -> str:
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return invoke


def test_trains_on_csv_and_scores_new_rows(spark, run, tmp_path, monkeypatch):
    lines = [f"7,{size},1,{10 if size < 3 else 2}" for size in (1, 2, 4, 5) * 10]
    (tmp_path / "table.csv").write_text(
        "\n".join(["Id,size (c.m.),count,Species", *lines])
    )
    monkeypatch.setenv("COPPICE_N_ESTIMATORS", "20")
    store = tmp_path / "store"
    summary = json.loads(
        run("train", "--csv", tmp_path / "table.csv", "--store", store)
    )
    assert (summary["train_rows"], summary["test_rows"], summary["test_accuracy"]) == (
        32,
        8,
        1,
    )

    input_df = spark.createDataFrame([(0.5, 1), (9.0, 1)], "size double, count int")
    input_df.write.parquet(str(tmp_path / "new"))
    model_args = [
        "--store",
        store,
        "--run-id",
        summary["run_id"],
        "--columns",
        "size (c.m.)=size",
    ]
    run(
        "score",
        *model_args,
        "--input",
        tmp_path / "new",
        "--output",
        tmp_path / "scored",
    )
    scored_df = spark.read.parquet(str(tmp_path / "scored"))
    assert dict(scored_df.select("size", "prediction").collect()) == {
        0.5: "10",
        9.0: "2",
    }


def test_validates_uploads_against_custom_columns_and_reports_errors(
    spark, run, tmp_path
):
    uploads = {
        "_good.CSV": "key,size,kind\n" + "1,1,small\n2,9,large\n" * 10,
        "gap.csv": "key,size,kind\n1,,small\n2,9,large\n",
        "usual.csv": "Id,size,Species\n1,1,a\n2,9,b\n",
        "wider.csv": "key,size,age,kind\n1,1,1,a\n2,9,2,b\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in uploads.items():
        (tmp_path / "in" / name).write_text(text)
    column_args = [
        "--id-column",
        "key",
        "--target-column",
        "kind",
        "--features",
        "size",
    ]
    path_args = ["--uploads", tmp_path / "in", "--store", tmp_path / "store"]
    summary = json.loads(run("train", *path_args, *column_args, "--n-estimators", 3))
    assert (summary["train_rows"], summary["test_rows"], summary["test_accuracy"]) == (
        16,
        4,
        1,
    )
    validation_results = spark.read.parquet(
        str(tmp_path / "store" / "file_verdicts")
    ).collect()
    assert {row.name: (row.verdict, row.offenders) for row in validation_results} == {
        "_good.CSV": ("valid", []),
        "gap.csv": ("missing_values", ["size"]),
        "usual.csv": ("missing_columns", ["key", "kind"]),
        "wider.csv": ("other_columns", []),
    }


def test_train_rejects_csv_with_missing_values(run, tmp_path):
    (tmp_path / "table.csv").write_text("Id,x,Species\n1,NA,a\n2,1.5,b\n")
    with pytest.raises(SystemExit, match=r"missing values: \['x'\]"):
        run("train", "--csv", tmp_path / "table.csv", "--store", tmp_path / "store")
    assert not (tmp_path / "store").exists()


def test_remote_scoring_without_token_exits_before_reading_input(run, monkeypatch):
    monkeypatch.delenv(ENV_VARS["token"], raising=False)
    with pytest.raises(SystemExit, match=ENV_VARS["token"]):
        run("score-remote", "--input", "nowhere", "--output", "nowhere")


def test_jobs_are_listed_and_run_by_name(spark, run, sample_dir, tmp_path):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(
        available_jobs()
    )
    run("run", "dataset_summary", "--data", sample_dir, "--output", tmp_path / "out")
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
