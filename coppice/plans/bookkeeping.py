"""Jobs that maintain the tracking tables for experiments, runs and serving endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions import run_fields, wire
from coppice.functions.run_fields import metric, param
from coppice.operators.metrics import SPLIT_METRICS, SPLIT_SIZES, run_summary
from coppice.plans.evaluation import count_run_label_pairs
from coppice.runtime import checkpoint, scratch_folder
from coppice.sources.catalog import load
from coppice.sources.models import ModelRegistry
from coppice.sources.tracking import RunStore


def experiment_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register any missing experiments referenced by runs and return the updated registry."""
    store = RunStore(spark, scratch_folder(spark, "experiments"))
    registered = load(spark, data_dir, "experiments")
    store.experiments.append(registered)
    run_counts = checkpoint(load(spark, data_dir, "runs").groupBy("experiment").count())
    store.register(run_counts)
    return (
        store.registry()
        .join(
            registered.select("experiment", F.lit(True).alias("was_there")),
            "experiment",
            "left",
        )
        .join(run_counts, "experiment", "left")
        .select(
            "experiment",
            "experiment_id",
            "artifact_location",
            F.col("was_there").isNull().alias("is_new"),
            F.zeroifnull("count").alias("n_runs"),
        )
    )


def _build_map(names: tuple[str, ...], value_type: str) -> Column:
    values = F.array(*[F.col(name).cast(value_type) for name in names])
    return F.map_from_arrays(F.lit(list(names)), values)


def _merge_maps(base: Column, updates: Column) -> Column:
    """Merge two maps, preferring ``updates`` on key conflicts. Null maps are treated as empty."""
    base, updates = (F.coalesce(map_col, F.create_map()) for map_col in (base, updates))
    return F.map_concat(
        F.map_filter(base, lambda k, _: ~F.map_contains_key(updates, k)), updates
    )


def log_evaluated_runs(
    store: RunStore, pair_counts: DataFrame, runs: DataFrame
) -> None:
    """Append a record for each run in ``pair_counts``, enriched with its evaluation metrics.

    Parameters are immutable, so the computed split sizes are logged with the metrics and only
    backfill missing parameters.
    """
    records = run_summary(checkpoint(pair_counts), ["run_id"]).join(
        runs, "run_id", "left"
    )
    merged_cols = {
        "params": _merge_maps(_build_map(SPLIT_SIZES, "string"), F.col("params")),
        "metrics": _merge_maps(
            F.col("metrics"), _build_map(SPLIT_SIZES + SPLIT_METRICS, "double")
        ),
    }
    store.append_runs(records.withColumns(merged_cols))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each evaluated run and read its split sizes and metrics back from the run table."""
    store = RunStore(spark, scratch_folder(spark, "run-log"))
    log_evaluated_runs(
        store, count_run_label_pairs(spark, data_dir), load(spark, data_dir, "runs")
    )
    return store.runs.read().select(
        "run_id",
        "experiment",
        param("dataset_version").alias("dataset_version"),
        *[metric(name).cast("bigint").alias(name) for name in SPLIT_SIZES],
        *[metric(name).alias(name) for name in SPLIT_METRICS],
    )


def select_runs_to_serve(
    store: RunStore, registry: ModelRegistry, runs: DataFrame
) -> DataFrame:
    """Select the run to serve on each endpoint and record it in the run store.

    A challenger must share the current run's experiment, dataset version and input signature
    (for client compatibility), have a saved model, and score strictly higher.
    """
    join_keys = ["experiment", "dataset_version", "signature"]
    runs = runs.withColumn("dataset_version", param("dataset_version"))
    challengers = (
        runs.filter(run_fields.is_rankable() & F.col("model_path").isNotNull())
        .withColumn("signature", wire.parse_string_array(param("feature_columns")))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_candidates"), run_fields.best_run().alias("best"))
    )
    active_models = registry.periods().filter(F.col("active_to").isNull())
    current_f1 = metric("test_f1_weighted")
    best = F.col("best")
    promoted = best.isNotNull() & (current_f1.isNull() | (current_f1 < best["f1"]))
    selected_runs = checkpoint(
        active_models.join(
            runs.join(registry.models, "run_id", "left_semi"), "run_id", "left"
        )
        .join(challengers, join_keys, "left")
        .select(
            "endpoint_name",
            F.col("run_id").alias("current_run_id"),
            current_f1.alias("current_f1"),
            F.zeroifnull("n_candidates").alias("n_candidates"),
            promoted.alias("promoted"),
            F.when(promoted, best["run_id"])
            .otherwise(F.col("run_id"))
            .alias("chosen_run_id"),
            F.when(promoted, best["f1"]).otherwise(current_f1).alias("chosen_f1"),
            "dataset_version",
        )
    )
    store.record_endpoints(selected_runs.withColumnRenamed("chosen_run_id", "run_id"))
    return selected_runs.drop("dataset_version")


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run each endpoint should serve: the current run or a higher-scoring challenger."""
    store = RunStore(spark, scratch_folder(spark, "promotion"))
    return select_runs_to_serve(
        store, ModelRegistry(spark, data_dir), load(spark, data_dir, "runs")
    )


JOBS = (experiment_get_or_create, run_log, model_promotion)
