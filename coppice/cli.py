"""The command line: train, score, and run any job on a data folder."""

from __future__ import annotations

import argparse
import json
import os
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException

from coppice.jobs import available_jobs, get_job_summary
from coppice.operators.fitting import ForestSettings
from coppice.operators.prediction import with_prediction
from coppice.plans.rebuilding import rebuild_run
from coppice.plans.remote_scoring import score_table, score_within_capacity
from coppice.plans.strict_training import train_on_csv
from coppice.plans.trainer import Run, RunSettings, train_on_table
from coppice.plans.training import train_from_folder
from coppice.runtime import build_session
from coppice.serving.https import HttpsEndpoint
from coppice.serving.protocol import EndpointCapacity, EndpointError
from coppice.sources.catalog import FILE_ID_COLUMN, FILE_TARGET_COLUMN, MEASURES, load
from coppice.sources.tracking import RunStore

# Errors that this library and Spark raise for invalid input. Users need only the message.
_REFUSALS = (
    AnalysisException,
    EndpointError,
    OSError,
    LookupError,
    TypeError,
    ValueError,
)


def _get_setting_defaults(settings: type) -> dict:
    return {
        field.name: field.default
        for field in fields(settings)
        if field.name != "forest"
    }


def _build_run_settings(arguments: argparse.Namespace) -> RunSettings:
    run_kwargs, forest_kwargs = (
        {name: getattr(arguments, name) for name in _get_setting_defaults(settings_cls)}
        for settings_cls in (RunSettings, ForestSettings)
    )
    return RunSettings(**run_kwargs, forest=ForestSettings(**forest_kwargs))


def _parse_column_map(arguments: argparse.Namespace) -> dict[str, str] | None:
    pairs = [spec.partition("=") for spec in arguments.columns or ()]
    return {name: source or name for name, _, source in pairs} or None


def _print_run_summary(run: Run) -> None:
    summary = {
        "run_id": run.run_id,
        "model_path": run.model_path,
        **run.evaluation.summary,
    }
    print(json.dumps(summary, indent=2))


def _train(arguments: argparse.Namespace) -> None:
    settings = _build_run_settings(arguments)
    spark = build_session()
    options = {
        "id_col": arguments.id_column,
        "target_col": arguments.target_column,
        "store": RunStore(spark, arguments.store),
        "settings": settings,
    }
    if arguments.uploads:
        run, _ = train_from_folder(
            arguments.uploads, features=arguments.features, **options
        )
    elif arguments.csv:
        run = train_on_csv(arguments.csv, **options)
    else:
        run = train_on_table(spark.read.parquet(arguments.parquet), **options)
    _print_run_summary(run)


def _rebuild(arguments: argparse.Namespace) -> None:
    spark = build_session()
    runs_df = load(spark, arguments.data, "runs")
    specimens_df = load(spark, arguments.data, "specimens", distinct=True)
    run = rebuild_run(
        arguments.run_id, runs_df, specimens_df, RunStore(spark, arguments.store)
    )
    if run is None:
        raise ValueError(
            "The run's dataset version has too few rows to fill both sides."
        )
    _print_run_summary(run)


def _score(arguments: argparse.Namespace) -> None:
    spark = build_session()
    model = RunStore(spark, arguments.store).load_model(arguments.run_id)
    scored_df = with_prediction(
        spark.read.parquet(arguments.input), model, _parse_column_map(arguments)
    )
    scored_df.write.parquet(arguments.output)


def _score_remote(arguments: argparse.Namespace) -> None:
    endpoint = HttpsEndpoint.from_environment(
        host=arguments.host, name=arguments.endpoint
    )
    spark = build_session()
    prediction_type = arguments.prediction_type
    scoring_args = arguments.output, endpoint, _parse_column_map(arguments)
    if arguments.calls_per_second is None:
        concurrency = arguments.concurrent_calls
        score_table(
            spark,
            arguments.input,
            *scoring_args,
            prediction_type=prediction_type,
            concurrent_calls=concurrency,
        )
    else:
        capacity = EndpointCapacity(
            arguments.concurrent_calls, arguments.calls_per_second
        )
        input_df = spark.read.parquet(arguments.input)
        score_within_capacity(
            input_df, *scoring_args, capacity, prediction_type=prediction_type
        )


def _run_job(arguments: argparse.Namespace) -> None:
    result_df = available_jobs()[arguments.job](build_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in available_jobs().items():
        print(f"{name:<28} {get_job_summary(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coppice", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        return subparser

    train_parser = add_command(
        "train", _train, "Validate, split, fit, evaluate and record one run."
    )
    source_group = train_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--csv", help="one CSV table, used whole or rejected whole"
    )
    source_group.add_argument(
        "--parquet", help="one Parquet table, used whole or rejected whole"
    )
    source_group.add_argument(
        "--uploads", help="a folder of CSV files, each accepted or rejected alone"
    )
    train_parser.add_argument(
        "--store", required=True, help="where runs and models are kept"
    )
    train_parser.add_argument("--id-column", default=FILE_ID_COLUMN)
    train_parser.add_argument("--target-column", default=FILE_TARGET_COLUMN)
    train_parser.add_argument(
        "--features", nargs="+", default=list(MEASURES), help="those of --uploads"
    )
    for settings_cls in (RunSettings, ForestSettings):
        for name, default in _get_setting_defaults(settings_cls).items():
            env_var = f"COPPICE_{name.upper()}"
            train_parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=str if default is None else type(default),
                default=os.environ.get(env_var, "").strip() or default,
                help=f"default: ${env_var}, or else {default}",
            )

    rebuild_parser = add_command(
        "rebuild", _rebuild, "Train again as the record of an earlier run describes."
    )
    rebuild_parser.add_argument("--run-id", required=True)
    rebuild_parser.add_argument(
        "--data", required=True, help="the folder of the runs and specimens"
    )
    rebuild_parser.add_argument("--store", required=True)

    score_parser = add_command(
        "score", _score, "Score a Parquet table with the model of a recorded run."
    )
    score_parser.add_argument("--store", required=True)
    score_parser.add_argument("--run-id", required=True)

    remote_parser = add_command(
        "score-remote", _score_remote, "Score a Parquet table over HTTPS."
    )
    remote_parser.add_argument("--host", help="default: $COPPICE_ENDPOINT_HOST")
    remote_parser.add_argument("--endpoint", help="default: $COPPICE_ENDPOINT_NAME")
    remote_parser.add_argument(
        "--calls-per-second",
        type=float,
        help="pace the calls, retry them and allow a restart",
    )
    remote_parser.add_argument(
        "--concurrent-calls", type=int, default=EndpointCapacity.concurrent_calls
    )
    remote_parser.add_argument(
        "--prediction-type", help="such as 'array<double>'; default: text"
    )
    for command_parser in (score_parser, remote_parser):
        command_parser.add_argument("--input", required=True)
        command_parser.add_argument("--output", required=True)
        command_parser.add_argument(
            "--columns",
            nargs="+",
            metavar="NAME[=COLUMN]",
            help="the model's inputs, in order",
        )

    run_parser = add_command(
        "run", _run_job, "Run one job on a folder of Parquet tables."
    )
    run_parser.add_argument("job", choices=available_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True)
    run_parser.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )

    add_command("jobs", _list_jobs, "List the jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except _REFUSALS as error:
        raise SystemExit(f"coppice: {error}") from error
