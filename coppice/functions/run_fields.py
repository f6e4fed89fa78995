"""Column expressions for reading run record fields and ranking runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coppice.functions.values import finite_or_null

FINISHED = "FINISHED"

# Params and tags of a complete run record, in addition to the eight metrics.
STANDARD_PARAMS = (
    "n_estimators",
    "max_depth",
    "random_state",
    "test_size",
    "dataset_version",
    "feature_columns",
    "train_rows",
    "test_rows",
    "class_count",
)
STANDARD_TAGS = (
    "model_type",
    "dataset",
    "project_version",
    "author",
    "purpose",
    "primary_metric",
)
PRIMARY_METRICS = ("test_accuracy", "test_f1_weighted")


def param(name: str) -> Column:
    return F.col("params")[name]


def tag(name: str) -> Column:
    return F.col("tags")[name]


def metric(name: str) -> Column:
    """Return a logged metric, or null if it is missing or not finite."""
    return finite_or_null(F.col("metrics")[name])


def is_finished() -> Column:
    return F.col("status") == FINISHED


def is_comparable() -> Column:
    """Check whether a run is finished and has a dataset version, as required for comparison."""
    return is_finished() & param("dataset_version").isNotNull()


def is_rankable() -> Column:
    return is_comparable() & metric("test_f1_weighted").isNotNull()


def best_run() -> Column:
    """Aggregate: select the run with the best test F1. Ties go to earliest start, then lowest id."""
    f1 = metric("test_f1_weighted")
    run = F.struct("run_id", f1.alias("f1"), "model_path")
    return F.min_by(run, F.struct(-f1, "started_at", "run_id"))
