"""Training pipeline for any labelled table: split, fit, evaluate, save, verify and record."""

from __future__ import annotations

import json
import platform
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyspark
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice import __version__
from coppice.functions.run_fields import FINISHED, PRIMARY_METRICS
from coppice.functions.times import utc_now
from coppice.functions.values import column
from coppice.operators import validation
from coppice.operators.fitting import ColumnRoles, ForestSettings, fit_forest
from coppice.operators.forest import Forest
from coppice.operators.metrics import (
    SPLIT_METRICS,
    SPLIT_SIZES,
    pair_counts,
    run_summary,
)
from coppice.operators.ordered import ROW_IDENTITY, with_row_identity
from coppice.operators.prediction import (
    predicted_label,
    prediction_counts,
    signature_inputs,
    with_prediction,
    with_routed_prediction,
)
from coppice.operators.split import (
    TEST,
    TRAIN,
    validate_test_size,
    require_splittable,
    with_split,
)
from coppice.runtime import checkpoint, create_local_dataframe, run_concurrently
from coppice.sources.models import load_model, model_folder, run_folder, save_model
from coppice.sources.tracking import EvaluationStore, Experiment, RunStore

EXAMPLE_ROWS = 5
RELOAD_CHECK_ROWS = 3
LIBRARIES = (pyspark, pa, np, pd)

# Called after each step of a run completes: "evaluated", "stored", "verified" and "recorded".
ProgressCallback = Callable[[str], None]


@dataclass(frozen=True)
class RunSettings:
    """Configuration and metadata for a run, validated on creation before any data is read."""

    experiment: str = "species"
    run_name: str = "random-forest"
    dataset_version: str = "unversioned"
    project_version: str = __version__
    author: str = "unknown"
    purpose: str = "baseline"
    source_run_id: str | None = None
    artifact_location: str | None = None
    test_size: float = 0.2
    primary_metric: str = "test_f1_weighted"
    forest: ForestSettings = ForestSettings()

    def __post_init__(self):
        validate_test_size(self.test_size)
        if self.primary_metric not in PRIMARY_METRICS:
            raise ValueError(f"The primary metric must be one of {PRIMARY_METRICS}.")

    def with_forest(self, **overrides: int) -> RunSettings:
        return replace(self, forest=replace(self.forest, **overrides))

    def experiment_in(self, store: RunStore) -> Experiment:
        return store.experiment(self.experiment, self.artifact_location)


@dataclass(frozen=True)
class Evaluation:
    """A forest's train and test predictions, confusion matrix counts, split sizes and metrics."""

    forest: Forest
    roles: ColumnRoles
    scored: DataFrame
    pairs: DataFrame
    summary: dict

    def side(self, split: str) -> DataFrame:
        return self.scored.where(F.col("split") == split)


@dataclass(frozen=True)
class Run:
    run_id: str
    folder: str
    model_path: str
    evaluation: Evaluation


def new_run_id() -> str:
    return uuid.uuid4().hex


def split_rows(rows: DataFrame, roles: ColumnRoles, settings: RunSettings) -> DataFrame:
    """Add a ``split`` column to materialized rows, using the run's test size and seed."""
    validation.require_new_column(rows, "prediction")
    seed = settings.forest.random_state
    return with_split(rows, roles.id_cols, roles.target_col, settings.test_size, seed)


def prepare(
    rows: DataFrame, roles: ColumnRoles, store: RunStore, settings: RunSettings
) -> tuple[DataFrame, Experiment]:
    """Split materialized rows while concurrently getting or creating the experiment."""
    split_df, experiment = run_concurrently(
        store.spark,
        lambda: split_rows(rows, roles, settings),
        lambda: settings.experiment_in(store),
    )
    return split_df, experiment


def get_train_split(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == TRAIN)


def evaluate(split_df: DataFrame, roles: ColumnRoles, forest: Forest) -> Evaluation:
    """Evaluate the forest on the train and test splits in a single pass."""
    scored_df = with_prediction(split_df, forest, roles.features)
    keys = {"split": F.col("split"), "label": roles.label()}
    # The result size is bounded by the number of classes, so coalesce it to avoid later shuffles.
    counts_df = checkpoint(
        prediction_counts(split_df, forest, roles.features, **keys)
    ).coalesce(1)
    return Evaluation(
        forest, roles, scored_df, counts_df, run_summary(counts_df).first().asDict()
    )


def evaluate_groups(
    split_df: DataFrame,
    roles: ColumnRoles,
    forests: Mapping[int, Forest],
    group_col: str,
) -> dict[int, Evaluation]:
    """Evaluate each group's forest on that group's train and test splits, all in a single pass."""
    scored = with_routed_prediction(split_df, forests, group_col, roles.features)
    counts = checkpoint(
        pair_counts(scored, roles.target_col, by=[group_col, "split"])
    ).coalesce(1)
    evaluations = {}
    for summary in (row.asDict() for row in run_summary(counts, [group_col]).collect()):
        group = summary.pop(group_col)
        group_dfs = (df.where(F.col(group_col) == group) for df in (scored, counts))
        evaluations[group] = Evaluation(forests[group], roles, *group_dfs, summary)
    return evaluations


def count_disagreements(
    rows: DataFrame, roles: ColumnRoles, one: Forest, other: Forest
) -> int:
    inputs = signature_inputs(rows, one.signature, roles.features)
    is_mismatch = ~predicted_label(one, inputs).eqNullSafe(
        predicted_label(other, inputs)
    )
    return rows.agg(F.count_if(is_mismatch)).first()[0]


def build_input_example(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Select the ids and features of the lowest-id rows, using the signature's feature names."""
    ids = [column(name) for name in roles.id_cols]
    features = [column(source).alias(name) for name, source in roles.features.items()]
    return rows.select(*ids, *features).orderBy(*ids).limit(EXAMPLE_ROWS)


def software_versions() -> dict[str, str]:
    """Return tags for the Python and library versions needed to reproduce a run."""
    libraries = {
        f"{library.__name__}_version": library.__version__ for library in LIBRARIES
    }
    return {
        "python_version": platform.python_version(),
        "coppice_version": __version__,
    } | libraries


def _build_run_record(
    run: Run,
    settings: RunSettings,
    started_at: datetime,
    extra_params: Mapping[str, object],
) -> dict:
    summary = run.evaluation.summary
    params = {
        **asdict(settings.forest),
        "test_size": settings.test_size,
        "dataset_version": settings.dataset_version,
        "feature_columns": json.dumps(run.evaluation.forest.signature),
        **{name: summary[name] for name in SPLIT_SIZES},
        **extra_params,
    }
    tag_fields = ("project_version", "author", "purpose", "primary_metric")
    tags = {
        "model_type": "RandomForestClassifier",
        "dataset": settings.dataset_version,
        **{name: getattr(settings, name) for name in tag_fields},
        **software_versions(),
    }
    if settings.source_run_id is not None:
        tags["source_run_id"] = settings.source_run_id
    return {
        "run_id": run.run_id,
        "experiment": settings.experiment,
        "run_name": settings.run_name,
        "status": FINISHED,
        "started_at": started_at,
        "ended_at": utc_now(),
        "model_path": run.model_path,
        "params": {name: str(value) for name, value in params.items()},
        "tags": tags,
        "metrics": {
            name: summary[name] for name in SPLIT_METRICS if summary[name] is not None
        },
    }


def record_run(
    evaluation: Evaluation,
    experiment: Experiment,
    settings: RunSettings,
    started_at: datetime,
    extra_params: Mapping[str, object] | None = None,
    progress: ProgressCallback = lambda step: None,
) -> Run:
    """Save a forest and its evaluation artifacts, and record them as a new run.

    The run record is appended last, after the saved model has been reloaded and verified. An
    interrupted run leaves only files under an unreferenced run id, so no cleanup is needed.
    """
    spark = experiment.store.spark
    run_id = new_run_id()
    forest = evaluation.forest
    roles = evaluation.roles
    root = experiment.artifact_root
    run = Run(run_id, run_folder(root, run_id), model_folder(root, run_id), evaluation)
    example_df = build_input_example(evaluation.side(TRAIN), roles)
    counts_df = evaluation.pairs.withColumn("run_id", F.lit(run_id))
    run_concurrently(
        spark,
        lambda: save_model(spark, run.model_path, forest, example_df),
        lambda: EvaluationStore(spark, run.folder).add(counts_df),
    )
    progress("stored")

    sample_df = evaluation.side(TEST).limit(RELOAD_CHECK_ROWS)
    if count_disagreements(sample_df, roles, forest, load_model(spark, run.model_path)):
        raise RuntimeError(
            f"The model stored at '{run.model_path}' does not predict as fitted."
        )
    progress("verified")

    runs = experiment.store.runs
    record = _build_run_record(run, settings, started_at, extra_params or {})
    runs.append(create_local_dataframe(spark, [record], runs.schema), token=run_id)
    progress("recorded")
    return run


def execute_run(
    split_df: DataFrame,
    roles: ColumnRoles,
    experiment: Experiment,
    settings: RunSettings,
    *,
    forest: Forest | None = None,
    extra_params: Mapping[str, object] | None = None,
    progress: ProgressCallback = lambda step: None,
) -> Run:
    """Fit, evaluate and record a run on pre-split data. Skip fitting if ``forest`` is given."""
    started_at = utc_now()
    forest = forest or fit_forest(get_train_split(split_df), roles, settings.forest)
    evaluation = evaluate(split_df, roles, forest)
    progress("evaluated")
    return record_run(
        evaluation, experiment, settings, started_at, extra_params, progress
    )


def train_stored(
    rows: DataFrame,
    roles: ColumnRoles,
    store: RunStore,
    settings: RunSettings = RunSettings(),
    progress: ProgressCallback = lambda step: None,
) -> Run:
    """Split and train on materialized rows, which must be clean, labelled and unique by id."""
    split_df, experiment = prepare(rows, roles, store, settings)
    return execute_run(split_df, roles, experiment, settings, progress=progress)


def train(
    rows: DataFrame,
    roles: ColumnRoles,
    store: RunStore,
    settings: RunSettings = RunSettings(),
    progress: ProgressCallback = lambda step: None,
) -> Run:
    """Checkpoint the input to avoid recomputing it, then call ``train_stored``."""
    return train_stored(checkpoint(rows), roles, store, settings, progress)


def train_on_table(
    rows: DataFrame,
    id_col: str,
    target_col: str,
    store: RunStore,
    settings: RunSettings = RunSettings(),
) -> Run:
    """Validate and train on a table. Invalid rows fail the run and are never dropped or repaired.

    All columns except the id and target are features. Duplicate ids and rows are allowed.
    """
    rows = checkpoint(rows)
    validation.validate(rows, id_col, target_col)
    require_splittable(rows, target_col, settings.test_size)
    features = {
        name: name for name in validation.feature_columns(rows, id_col, target_col)
    }
    roles = ColumnRoles([id_col, *ROW_IDENTITY], target_col, features)
    keyed_df = with_row_identity(validation.project_features(rows, id_col, target_col))
    return train(keyed_df, roles, store, settings)
