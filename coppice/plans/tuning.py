"""Jobs that fit multiple forests to tune hyperparameters or assess the reliability of results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.times import timestamp_literal, utc_now
from coppice.functions.values import all_finite
from coppice.operators.fitting import (
    ColumnRoles,
    ForestSettings,
    fit_forest,
    build_training_set,
)
from coppice.operators.labels import confirmed_labels
from coppice.operators.metrics import pair_counts, summary_metrics
from coppice.operators.prediction import with_prediction, with_routed_prediction
from coppice.operators.split import TEST, TRAIN, with_folds
from coppice.plans import trainer
from coppice.plans.trainer import RunSettings
from coppice.plans.training import CATALOGUE_RUN, SPECIMEN_ROLES
from coppice.runtime import (
    checkpoint,
    create_local_dataframe,
    map_concurrently,
    run_concurrently,
    scratch_folder,
)
from coppice.sources.catalog import (
    MEASURE_COLUMNS,
    MEASURES,
    load,
    load_trainable_specimens,
)
from coppice.sources.models import ModelRegistry
from coppice.sources.tables import write_and_read
from coppice.sources.tracking import RunStore

FOREST_SIZES = (25, 50, 100, 200, 400)
STABLE_SHARE = 0.005
CHALLENGE_PERIOD = timedelta(days=7)


def out_of_fold_predictions(
    rows: DataFrame,
    roles: ColumnRoles,
    output: str,
    n_folds: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict each row's label using a forest fitted on the other folds.

    Write predictions to ``output/predictions`` and per-fold metrics to ``output/fold_metrics``.
    """
    seed = settings.random_state
    folds_df = with_folds(
        checkpoint(rows), roles.id_cols, roles.target_col, n_folds, seed
    )
    forests = map_concurrently(
        rows.sparkSession,
        lambda fold: fit_forest(
            folds_df.filter(F.col("fold") != fold), roles, settings
        ),
        range(n_folds),
    )
    scored_df = write_and_read(
        with_routed_prediction(
            folds_df, dict(enumerate(forests)), "fold", roles.features
        ),
        f"{output}/predictions",
    )
    counts_df = pair_counts(scored_df, roles.target_col, by=["fold"])
    summary_metrics(counts_df, ["fold"]).write.parquet(f"{output}/fold_metrics")
    return scored_df


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold and out-of-fold prediction for every trainable specimen."""
    output = scratch_folder(spark, "cross-validate")
    scored_df = out_of_fold_predictions(
        load_trainable_specimens(spark, data_dir), SPECIMEN_ROLES, output
    )
    return scored_df.select("specimen_id", "species", "fold", "prediction")


def search_forest_sizes(
    rows: DataFrame,
    roles: ColumnRoles,
    store: RunStore,
    settings: RunSettings,
    tree_counts: Sequence[int] = (50, 100),
    depths: Sequence[int] = (2, 4, 8),
) -> DataFrame:
    """Grid search tree count and depth on one split, saving each run and model, and rank the runs.

    The rows are binned and aggregated once, and those counts are reused for every combination.
    """
    spark = store.spark
    split_df, experiment = trainer.prepare(checkpoint(rows), roles, store, settings)
    training_set = build_training_set(
        trainer.get_train_split(split_df), roles, settings.forest
    )

    def run_trial(params: tuple[int, int]) -> dict:
        config = settings.with_forest(n_estimators=params[0], max_depth=params[1])
        forest = training_set.fit(config.forest)
        run = trainer.execute_run(split_df, roles, experiment, config, forest=forest)
        return asdict(config.forest) | run.evaluation.summary

    results = map_concurrently(spark, run_trial, product(tree_counts, depths))
    ranked_scores = sorted((run["test_f1_weighted"] for run in results), reverse=True)
    return create_local_dataframe(
        spark,
        [
            run | {"f1_rank": ranked_scores.index(run["test_f1_weighted"]) + 1}
            for run in results
        ],
        """n_estimators int, max_depth int, train_rows bigint, test_rows bigint,
        train_f1_weighted double, test_f1_weighted double, test_accuracy double, f1_rank int""",
    )


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six forest sizes on one split of the catalogue and rank them by weighted test F1."""
    specimens = load_trainable_specimens(spark, data_dir)
    store = RunStore(spark, scratch_folder(spark, "search"))
    settings = replace(CATALOGUE_RUN, purpose="hyperparameter search")
    return search_forest_sizes(specimens, SPECIMEN_ROLES, store, settings)


def repeat_with_seeds(
    rows: DataFrame,
    roles: ColumnRoles,
    store: RunStore,
    settings: RunSettings,
    seeds: Sequence[int] = range(42, 47),
) -> DataFrame:
    """Record one run per seed, using that seed for both splitting and fitting.

    ``shared_test_rows`` counts the overlap between a run's test split and that of the first seed.
    """
    spark = store.spark
    first_settings = settings.with_forest(random_state=seeds[0])
    first_split_df, experiment = trainer.prepare(
        checkpoint(rows), roles, store, first_settings
    )
    base_df = first_split_df.withColumn("first_split", F.col("split"))

    def run_trial(seed: int) -> dict:
        config = settings.with_forest(random_state=seed)
        df = (
            base_df
            if seed == seeds[0]
            else trainer.split_rows(base_df.drop("split"), roles, config)
        )
        run = trainer.execute_run(df, roles, experiment, config)
        n_shared = df.filter(
            (F.col("split") == TEST) & (F.col("first_split") == TEST)
        ).count()
        return {
            "random_state": seed,
            "shared_test_rows": n_shared,
            **run.evaluation.summary,
        }

    results = map_concurrently(spark, run_trial, seeds)
    scores = [run["test_f1_weighted"] for run in results]
    return create_local_dataframe(
        spark,
        [run | {"f1_range": max(scores) - min(scores)} for run in results],
        """random_state int, train_rows bigint, test_rows bigint, shared_test_rows bigint,
        test_accuracy double, test_f1_weighted double, f1_range double""",
    )


def seed_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the catalogue with five seeds to measure random variation in the test metrics."""
    store = RunStore(spark, scratch_folder(spark, "seeds"))
    settings = replace(CATALOGUE_RUN, purpose="seed sensitivity")
    return repeat_with_seeds(
        load_trainable_specimens(spark, data_dir), SPECIMEN_ROLES, store, settings
    )


def grow_until_stable(
    rows: DataFrame,
    roles: ColumnRoles,
    store: RunStore,
    settings: RunSettings,
    tree_counts: Sequence[int] = FOREST_SIZES,
    tolerance: float = STABLE_SHARE,
) -> DataFrame:
    """Grow a forest through ``tree_counts`` until test predictions converge, then record it.

    Each step reuses the existing trees and fits only the additional ones, using a different seed.
    """
    split_df, experiment = trainer.prepare(checkpoint(rows), roles, store, settings)
    training_set = build_training_set(
        trainer.get_train_split(split_df), roles, settings.forest
    )
    test_df = split_df.filter(F.col("split") == TEST).withColumn(
        "before", F.lit(None).cast("string")
    )
    prediction = F.col("prediction")

    forest, steps = None, []
    for n_trees in tree_counts:
        n_fitted = len(forest.trees) if forest else 0
        # MLlib adds the partition index to the seed, so per-step seeds must be widely spaced.
        seed = settings.forest.random_state + (n_fitted << 32)
        step_settings = settings.with_forest(
            n_estimators=n_trees - n_fitted, random_state=seed
        )
        step_forest = training_set.fit(step_settings.forest)
        forest = forest.extended_by(step_forest) if forest else step_forest
        scored_df = checkpoint(with_prediction(test_df, forest, roles.features))
        step = scored_df.agg(
            F.count("*").alias("test_rows"),
            F.sum((prediction != F.col("before")).cast("int")).alias("n_changed"),
            F.avg((prediction == roles.label()).cast("int")).alias("test_accuracy"),
        ).first()
        is_stable = (
            step.n_changed is not None and step.n_changed / step.test_rows <= tolerance
        )
        steps.append({"n_trees": n_trees, "stable": is_stable, **step.asDict()})
        if is_stable:
            break
        test_df = scored_df.withColumn("before", prediction).drop("prediction")

    trainer.execute_run(
        split_df,
        roles,
        experiment,
        settings.with_forest(n_estimators=len(forest.trees)),
        forest=forest,
        extra_params={"grown_in_steps": [step["n_trees"] for step in steps]},
    )
    return create_local_dataframe(
        store.spark,
        steps,
        "n_trees int, test_rows bigint, n_changed bigint, test_accuracy double, stable boolean",
    )


def forest_grow_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the catalogue model's tree count until at most 0.5% of test predictions change."""
    store = RunStore(spark, scratch_folder(spark, "grow"))
    settings = replace(CATALOGUE_RUN, purpose="forest growth")
    return grow_until_stable(
        load_trainable_specimens(spark, data_dir), SPECIMEN_ROLES, store, settings
    )


def _split_by_time(
    spark: SparkSession, data_dir: str, test_after: datetime
) -> DataFrame:
    """Split confirmed measurements at ``test_after`` and add the catalogue to the train split."""
    is_recent = F.col("received_at") > timestamp_literal(test_after)
    confirmed = (
        load(
            spark, data_dir, "measurements", all_finite(MEASURE_COLUMNS), distinct=True
        )
        .join(
            confirmed_labels(load(spark, data_dir, "confirmations")), "measurement_id"
        )
        .select(
            F.lit("measurement").alias("source"),
            F.col("measurement_id").alias("id"),
            *MEASURE_COLUMNS,
            "species",
            F.when(is_recent, TEST).otherwise(TRAIN).alias("split"),
        )
    )
    catalogue = load_trainable_specimens(spark, data_dir).select(
        F.lit("specimen"), "specimen_id", *MEASURE_COLUMNS, "species", F.lit(TRAIN)
    )
    return confirmed.union(catalogue)


def retrain_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with confirmed labels and compare the challenger with the latest registered model.

    Both are evaluated on the last week of confirmed measurements, which reflects current inputs.
    """
    latest = (
        load(spark, data_dir, "measurements").agg(F.max("received_at")).first()[0]
        or utc_now()
    )
    split_df = checkpoint(_split_by_time(spark, data_dir, latest - CHALLENGE_PERIOD))
    is_test = F.col("split") == TEST
    roles = ColumnRoles(["source", "id"], "species", MEASURES)
    settings = RunSettings(
        run_name="challenger",
        dataset_version=f"catalogue-and-confirmed-{latest:%Y-%m-%d}",
        purpose="retraining",
    )
    store = RunStore(spark, scratch_folder(spark, "challenger"))

    def train_challenger() -> dict:
        test_size = split_df.agg(F.avg(is_test.cast("int"))).first()[0]
        split_params = {
            "test_size": f"{test_size or 0:.6f}",
            "test_days": CHALLENGE_PERIOD.days,
        }
        experiment = settings.experiment_in(store)
        run = trainer.execute_run(
            split_df, roles, experiment, settings, extra_params=split_params
        )
        return run.evaluation.summary

    def evaluate_champion() -> tuple[int, dict]:
        model_id, forest = ModelRegistry(spark, data_dir).newest()
        return (
            model_id,
            trainer.evaluate(split_df.filter(is_test), roles, forest).summary,
        )

    challenger, (model_id, champion) = run_concurrently(
        spark, train_challenger, evaluate_champion
    )
    comparison = challenger | {
        "stored_model_id": model_id,
        "stored_accuracy": champion["test_accuracy"],
        "new_accuracy": challenger["test_accuracy"],
        "promote": challenger["test_rows"] > 0
        and challenger["test_accuracy"] > champion["test_accuracy"],
    }
    return create_local_dataframe(
        spark,
        [comparison],
        """train_rows bigint, test_rows bigint, stored_model_id bigint, stored_accuracy double,
        new_accuracy double, promote boolean""",
    )


JOBS = (
    cross_validate,
    hyperparameter_search,
    seed_sensitivity,
    forest_grow_until_stable,
    retrain_challenger,
)
