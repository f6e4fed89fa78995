"""Score and compare the registry's stored forests, without training and without remote calls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from coppice.functions.values import build_struct
from coppice.operators import prediction
from coppice.operators.forest import TIE_TOLERANCE, Forest
from coppice.operators.joins import salted_lookup_join
from coppice.operators.labels import confirmed_labels
from coppice.operators.metrics import pair_counts, ranking_metrics, summary_metrics
from coppice.operators.resampling import feature_importance
from coppice.plans.training import SPECIMEN_ROLES
from coppice.runtime import checkpoint, scratch_folder
from coppice.sources import files, models
from coppice.sources.catalog import (
    MEASURE_COLUMNS,
    MEASURES,
    load,
    load_trainable_specimens,
)
from coppice.sources.models import ModelLimits, ModelRegistry
from coppice.sources.tables import Table, write_and_read

# Round probabilities so that ties do not depend on the order in which trees are summed.
SCORE_DECIMALS = 9

# Pre-aggregation limit: with more models, the predictions are wider than the input row and few
# rows share a grouping key.
MAX_MODELS_COUNTED_TOGETHER = 8


def _load_measurements(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    return load(spark, data_dir, "measurements", where, distinct=True, spread=True)


def score_with_run(
    rows: DataFrame,
    artifact_root: str,
    run_id: str,
    output: str,
    limits: ModelLimits = ModelLimits(),
) -> DataFrame:
    """Score a table with the model in a run's folder and write the result to ``output``."""
    spark = rows.sparkSession
    files.require_exists(
        spark, models.run_folder(artifact_root, run_id), f"run {run_id!r}"
    )
    forest = models.load_model(
        spark, models.model_folder(artifact_root, run_id), limits
    )
    return write_and_read(prediction.with_prediction(rows, forest, MEASURES), output)


def model_reload_score(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Export the newest model to a folder, and score every measurement with the exported copy."""
    registry = ModelRegistry(spark, data_dir, limits)
    scratch_dir = scratch_folder(spark, "reload")
    model_id, forest = registry.newest()
    run_id = registry.models.filter(F.col("model_id") == model_id).first().run_id
    models.save_model(spark, models.model_folder(scratch_dir, run_id), forest)
    measurements = (
        _load_measurements(spark, data_dir)
        .select("measurement_id", "site_id", *MEASURE_COLUMNS)
        .withColumn("model_id", F.lit(model_id).cast("bigint"))
    )
    return score_with_run(
        measurements, scratch_dir, run_id, f"{scratch_dir}/scored", limits
    )


def signature_conform(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Return each measurement's feature vector or invalid columns for every stored signature."""
    registry = ModelRegistry(spark, data_dir, limits)
    newest_by_signature = registry.models.groupBy("signature").agg(F.max("model_id"))
    measurements = load(spark, data_dir, "measurements", distinct=True)
    inputs = F.array(
        *[
            build_struct(
                model_id=model_id,
                input=prediction.conform_to_signature(
                    measurements, signature, MEASURES
                ),
            )
            for signature, model_id in registry.listed(newest_by_signature)
        ]
    ).cast(
        """array<struct<model_id: bigint,
        input: struct<features: array<double>, bad_columns: array<string>>>>"""
    )
    conformed = measurements.select("measurement_id", F.inline(inputs))
    return conformed.select("model_id", "measurement_id", "input.*")


def class_probabilities(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Return the newest model's class probabilities, for reviewing low-confidence predictions."""
    _, forest = ModelRegistry(spark, data_dir, limits).newest()
    scored = prediction.with_probabilities(
        _load_measurements(spark, data_dir), forest, MEASURES
    )
    return scored.select("measurement_id", "prediction", "confidence", "probabilities")


def prediction_explain(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Compute each feature's contribution to the newest model's predicted class probability."""
    _, forest = ModelRegistry(spark, data_dir, limits).newest()
    explained = prediction.with_explanation(
        _load_measurements(spark, data_dir), forest, MEASURES
    )
    return explained.select("measurement_id", "prediction", "base", "contributions")


def class_roc_auc(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Compute one-vs-rest ROC AUC and average precision for each stored model and class."""

    def class_scores(forest: Forest, inputs: list[Column]) -> Column:
        probabilities = prediction.class_shares(forest, inputs, SCORE_DECIMALS)
        return F.arrays_zip(
            F.lit(list(forest.classes)).alias("label"), probabilities.alias("score")
        )

    registry = ModelRegistry(spark, data_dir, limits)
    scored = registry.with_each_answer(
        load_trainable_specimens(spark, data_dir),
        class_scores,
        "array<struct<label string, score double>>",
    )
    scores = scored.select(
        "species", F.explode_outer("answers").alias("model_id", "scores")
    )
    scores = scores.select("species", "model_id", F.inline("scores"))
    is_positive = F.col("species") == F.col("label")
    return ranking_metrics(scores, "score", is_positive, by=["model_id", "label"])


def confidence_calibration(
    spark: SparkSession,
    data_dir: str,
    bands: int = 10,
    limits: ModelLimits = ModelLimits(),
) -> DataFrame:
    """Compute the newest model's accuracy against confirmed labels for each confidence band.

    Use it to check calibration and to choose a confidence threshold for manual review.
    Band k covers confidences from k / bands up to the start of the next band.
    """
    _, forest = ModelRegistry(spark, data_dir, limits).newest()
    labels = confirmed_labels(load(spark, data_dir, "confirmations"))
    labelled = load(spark, data_dir, "measurements", distinct=True).join(
        labels, "measurement_id"
    )
    band = F.least(
        F.floor((F.col("confidence") + TIE_TOLERANCE) * bands), F.lit(bands - 1)
    )
    is_correct = F.col("prediction") == F.col("species")
    return (
        prediction.with_probabilities(labelled, forest, MEASURES)
        .groupBy(band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_correct).alias("n_correct"),
            F.avg("confidence").alias("mean_confidence"),
            (F.count_if(is_correct) / F.count("*")).alias("accuracy"),
        )
    )


def stored_model_evaluate(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Evaluate all stored models on the same labelled rows and rank them per dataset version."""
    registry = ModelRegistry(spark, data_dir, limits)
    specimens = load_trainable_specimens(spark, data_dir)
    scored = registry.with_each_answer(
        specimens, prediction.predicted_label, "string"
    ).select(
        "dataset_version",
        "species",
        F.explode_outer("answers").alias("model_id", "prediction"),
    )
    group_cols = ["model_id", "dataset_version"]
    rank = F.rank().over(
        Window.partitionBy("dataset_version").orderBy(F.desc("n_correct"))
    )
    return summary_metrics(
        pair_counts(scored, "species", by=group_cols), group_cols
    ).select(
        *group_cols,
        "n_rows",
        "n_correct",
        "accuracy",
        "f1_weighted",
        rank.alias("accuracy_rank"),
    )


def _count_swap_label_pairs(
    scored: DataFrame, swaps: list[Row], classes: dict[int, list[str]]
) -> DataFrame:
    """Count rows and distinct sites per model swap and (old, new) label pair.

    ``scored`` must have ``site_id`` and ``answers`` columns. Labels are encoded as indices into
    their model's ``classes`` for the shuffle. With multiple swaps and few enough models, rows are
    pre-aggregated by site and predictions before being exploded per swap.
    """
    index_cols = {model_id: f"_class_{idx}" for idx, model_id in enumerate(classes)}
    index_exprs = [
        F.array_position(F.lit(classes[model_id]), F.col("answers")[model_id]).alias(
            name
        )
        for model_id, name in index_cols.items()
    ]
    counts = scored.select("site_id", *index_exprs, F.lit(1).alias("n_rows"))
    n_rows = F.sum("n_rows").alias("n_rows")
    if len(swaps) > 1 and len(classes) <= MAX_MODELS_COUNTED_TOGETHER:
        # Partition by site so that the distinct site count only shuffles partial aggregates.
        n_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = counts.groupBy("site_id", *index_cols.values()).agg(n_rows)
        counts = counts.repartition(n_partitions, "site_id")

    entries = [F.lit(part) for entry in classes.items() for part in entry]
    classes_by_model = F.create_map(*entries).cast("map<bigint, array<string>>")

    def decode_label(side: str) -> Column:
        model_classes = classes_by_model[F.col(f"{side}_model_id")]
        return F.get(model_classes, F.col(f"{side}_class") - 1).alias(
            f"{side}_prediction"
        )

    def build_transition(old_id: int, new_id: int) -> Column:
        old_class = F.col(index_cols[old_id])
        new_class = F.col(index_cols[new_id])
        return build_struct(
            new_model_id=new_id,
            old_class=old_class,
            new_class=new_class,
            old_model_id=old_id,
        )

    transitions = F.array(
        *[build_transition(old_id, new_id) for old_id, new_id in swaps]
    ).cast(
        "array<struct<new_model_id: bigint, old_class: int, new_class: int, old_model_id: bigint>>"
    )
    return (
        counts.select("site_id", "n_rows", F.inline(transitions))
        .dropna()
        .groupBy("new_model_id", "old_class", "new_class", "old_model_id")
        .agg(n_rows, F.count_distinct("site_id").alias("n_sites"))
        .select(
            "new_model_id",
            decode_label("old"),
            decode_label("new"),
            "old_model_id",
            "n_rows",
            "n_sites",
        )
    )


def model_swap_impact(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Count rows and sites per label transition for each replacement of an endpoint's model."""
    registry = ModelRegistry(spark, data_dir, limits)
    model_pairs = registry.periods().select("previous_model_id", "model_id").dropna()
    swaps = registry.listed(model_pairs)
    is_in_swap = F.col("model_id").isin(
        [model_id for swap in swaps for model_id in swap]
    )
    scored = registry.with_each_answer(
        _load_measurements(spark, data_dir),
        prediction.predicted_label,
        "string",
        registry.models.filter(is_in_swap),
    )
    classes = registry.listed(
        registry.models.filter(is_in_swap).select("model_id", "classes")
    )
    return _count_swap_label_pairs(scored, swaps, dict(classes))


def tree_count_curve(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Compute the newest model's accuracy using its first n trees, for every n."""
    _, forest = ModelRegistry(spark, data_dir, limits).newest()
    specimens = load_trainable_specimens(spark, data_dir)
    return prediction.accuracy_by_tree_count(specimens, forest, "species", MEASURES)


def permutation_importance(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Compute the drop in the newest model's accuracy when each feature is permuted."""
    _, forest = ModelRegistry(spark, data_dir, limits).newest()
    specimens = checkpoint(load_trainable_specimens(spark, data_dir))
    return feature_importance(specimens, forest, SPECIMEN_ROLES)


def backfill_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str,
    only_date: date | None = None,
    limits: ModelLimits = ModelLimits(),
) -> DataFrame:
    """Score requested measurements with the model active on their endpoint at request time.

    ``output`` is partitioned by request date. If ``only_date`` is set, only that partition is
    rescored and replaced.
    """
    registry = ModelRegistry(spark, data_dir, limits)
    requests = load(spark, data_dir, "requests").select(
        "request_id", "endpoint_name", "created_at"
    )
    routes = registry.with_active_model(requests.distinct()).select(
        "request_id", "model_id", F.to_date("created_at").alias("request_date")
    )
    if only_date:
        routes = routes.filter(F.col("request_date") == only_date)
    requested = _load_measurements(spark, data_dir, F.col("request_id").isNotNull())
    join_type = "inner" if only_date else "left"
    raw_measurements = load(spark, data_dir, "measurements")
    routed = salted_lookup_join(
        requested,
        routes,
        ["request_id"],
        join_type,
        row_id=["measurement_id"],
        probe=raw_measurements,
    )
    scored = registry.with_served_prediction(routed)

    schema = """measurement_id bigint, request_id bigint, model_id bigint, prediction string,
        request_date date"""
    table = Table(spark, output, schema, partition_by="request_date")
    table.append(scored.hint("rebalance", "request_date"))
    return table.read_newest_partitions()


def score_with_active_model(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Return each requested measurement's prediction from the model active at request time."""
    output = scratch_folder(spark, "backfill")
    return backfill_predictions(spark, data_dir, output, limits=limits).drop(
        "request_date"
    )


JOBS = (
    model_reload_score,
    signature_conform,
    class_probabilities,
    prediction_explain,
    class_roc_auc,
    confidence_calibration,
    stored_model_evaluate,
    model_swap_impact,
    tree_count_curve,
    permutation_importance,
    score_with_active_model,
)
