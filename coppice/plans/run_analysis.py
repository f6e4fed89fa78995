"""Compare and audit logged runs. Runs are comparable within an experiment and dataset version."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions import run_fields
from coppice.functions.run_fields import metric, param, tag
from coppice.functions.values import all_of, names_where
from coppice.operators.joins import salted_lookup_join
from coppice.operators.metrics import SPLIT_METRICS
from coppice.operators.ordered import max_before, previous, scan_in_order
from coppice.operators.quantiles import value_at, value_ranks
from coppice.runtime import checkpoint
from coppice.sources.catalog import load

COMPARISON_KEYS = ["experiment", "dataset_version"]
F1 = "test_f1_weighted"

# These parameters, together with the project version, determine a run's result.
SETUP_PARAMS = (
    "dataset_version",
    "feature_columns",
    "test_size",
    "random_state",
    "n_estimators",
    "max_depth",
)

_RANK_COLUMNS = {F1: "f1_rank", "test_accuracy": "accuracy_rank"}
_PROPER_FRACTION = r"\A0*+\.0*+[1-9]\d*+\z"


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "runs").withColumn(
        "dataset_version", param("dataset_version")
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run among comparable runs by test F1 and by test accuracy.

    Ties share a rank, and runs missing the metric rank last. Ranking distinct scores rather than
    runs avoids skew when one experiment has most of the runs or many ties.
    """
    runs = checkpoint(
        _load_runs(spark, data_dir)
        .filter(run_fields.is_comparable())
        .select(
            "run_id",
            *COMPARISON_KEYS,
            *[metric(name).alias(name) for name in _RANK_COLUMNS],
        )
    )

    def descending_sort_key(name: str) -> Column:
        return F.coalesce(-F.col(name), F.lit(math.inf))

    scores = runs.unpivot(COMPARISON_KEYS, list(_RANK_COLUMNS), "metric", "score")
    ranks = checkpoint(
        value_ranks(scores, [*COMPARISON_KEYS, "metric"], descending_sort_key("score"))
    )
    leaderboard = runs
    join_keys = [*COMPARISON_KEYS, "value"]
    for name, rank_column in _RANK_COLUMNS.items():
        rank = (F.col("n_below") + 1).alias(rank_column)
        metric_ranks = ranks.filter(F.col("metric") == name).select(*join_keys, rank)
        leaderboard = salted_lookup_join(
            leaderboard.withColumn("value", descending_sort_key(name)),
            metric_ranks,
            join_keys,
            row_id=["run_id"],
        )
    return leaderboard.select(*runs.columns, *_RANK_COLUMNS.values())


def run_overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's F1 gap (train minus test) with the median gap of comparable runs."""
    gap = (metric("train_f1_weighted") - metric(F1)).alias("gap")
    runs = (
        _load_runs(spark, data_dir)
        .filter(run_fields.is_comparable())
        .select("run_id", *COMPARISON_KEYS, param("max_depth").alias("max_depth"), gap)
        .filter(F.col("gap").isNotNull())
    )
    median_gaps = (
        value_ranks(runs, COMPARISON_KEYS, F.col("gap"))
        .groupBy(*COMPARISON_KEYS)
        .agg(
            F.sum("n_equal").alias("n_comparable"),
            value_at(F.expr("(n_values - 1) div 2")).alias("median_gap"),
        )
    )
    return salted_lookup_join(
        runs, median_gaps, COMPARISON_KEYS, row_id=["run_id"]
    ).select(
        *runs.columns,
        "n_comparable",
        "median_gap",
        (F.col("gap") > F.col("median_gap")).alias("above_median"),
    )


def run_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each configuration that ran more than once always gave the same test F1."""
    config = {name: param(name) for name in SETUP_PARAMS}
    config["project_version"] = tag("project_version")
    is_complete = all_of(value.isNotNull() for value in (*config.values(), metric(F1)))
    return (
        load(spark, data_dir, "runs")
        .filter(run_fields.is_finished() & is_complete)
        .groupBy(*[value.alias(name) for name, value in config.items()])
        .agg(
            F.min_by("run_id", F.struct("started_at", "run_id")).alias("first_run_id"),
            F.count("*").alias("n_runs"),
            F.min(metric(F1)).alias("min_f1"),
            F.max(metric(F1)).alias("max_f1"),
        )
        .filter(F.col("n_runs") > 1)
        .select(
            "first_run_id",
            "dataset_version",
            "project_version",
            "n_runs",
            "min_f1",
            "max_f1",
        )
        .withColumn("reproducible", F.col("min_f1") == F.col("max_f1"))
    )


def run_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished runs that cannot be reproduced or compared due to missing or invalid fields."""

    def find_missing(
        names: Iterable[str], get_entry: Callable[[str], Column]
    ) -> Column:
        return names_where({name: get_entry(name).isNull() for name in sorted(names)})

    def is_present_and_invalid(is_valid: Column) -> Column:
        return F.coalesce(~is_valid, F.lit(False))

    missing = {
        "missing_params": find_missing(run_fields.STANDARD_PARAMS, param),
        "missing_tags": find_missing(run_fields.STANDARD_TAGS, tag),
        "missing_metrics": find_missing(SPLIT_METRICS, metric),
    }
    is_known_metric = tag("primary_metric").isin(*run_fields.PRIMARY_METRICS)
    flags = {
        "bad_test_size": is_present_and_invalid(
            param("test_size").rlike(_PROPER_FRACTION)
        ),
        "bad_primary_metric": is_present_and_invalid(is_known_metric),
        "no_model": F.col("model_path").isNull(),
    }
    return (
        load(spark, data_dir, "runs")
        .filter(run_fields.is_finished())
        .select(
            "run_id", *[check.alias(name) for name, check in (missing | flags).items()]
        )
        .filter(F.greatest(*flags) | (F.size(F.concat(*missing)) > 0))
    )


def hyperparameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate test F1 by ``n_estimators`` and ``max_depth`` across comparable runs and seeds."""
    hyperparams = ["n_estimators", "max_depth"]
    return (
        _load_runs(spark, data_dir)
        .filter(run_fields.is_rankable())
        .withColumns({name: param(name) for name in hyperparams})
        .dropna(subset=hyperparams)
        .groupBy(*COMPARISON_KEYS, *hyperparams)
        .agg(
            F.count("*").alias("n_runs"),
            F.count_distinct(param("random_state")).alias("n_seeds"),
            F.avg(metric(F1)).alias("mean_f1"),
            F.min(metric(F1)).alias("min_f1"),
            F.max(metric(F1)).alias("max_f1"),
            run_fields.best_run()["run_id"].alias("best_run_id"),
        )
    )


def run_config_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each run's params and F1 against the previous comparable run, flagging a new best F1."""
    f1, previous_run = F.col("f1"), F.col("before")
    runs = (
        _load_runs(spark, data_dir)
        .filter(run_fields.is_rankable())
        .select(
            "run_id", *COMPARISON_KEYS, "started_at", "params", metric(F1).alias("f1")
        )
    )
    history = scan_in_order(
        runs,
        COMPARISON_KEYS,
        ["started_at", "run_id"],
        before=previous(F.struct("run_id", "params", "f1")),
        best_so_far=max_before(f1),
    )
    changed_params = F.filter(
        F.array_union(F.map_keys("params"), F.map_keys(previous_run["params"])),
        lambda name: ~F.col("params")[name].eqNullSafe(previous_run["params"][name]),
    )
    return history.select(
        "run_id",
        *COMPARISON_KEYS,
        previous_run["run_id"].alias("previous_run_id"),
        F.sort_array(changed_params).alias("changed_params"),
        (f1 - previous_run["f1"]).alias("f1_change"),
        F.coalesce(f1 > F.col("best_so_far"), F.lit(True)).alias("new_best"),
    )


JOBS = (
    run_leaderboard,
    run_overfit_gap,
    run_reproducibility,
    run_record_audit,
    hyperparameter_summary,
    run_config_diff,
)
