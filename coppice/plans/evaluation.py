"""Evaluate the train and test predictions of all runs at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.run_fields import param
from coppice.functions.values import all_finite
from coppice.operators import metrics
from coppice.operators.joins import salted_lookup_join
from coppice.operators.ordered import group_size, row_index, scan_in_order
from coppice.operators.resampling import accuracy_interval
from coppice.operators.split import TEST, TRAIN
from coppice.runtime import checkpoint, scratch_folder
from coppice.sources.catalog import MEASURE_COLUMNS, load
from coppice.sources.tracking import EvaluationStore

RUN_SPLIT_KEYS = ["run_id", "split"]
RUNS_PER_BLOCK = 32


def count_run_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (true label, prediction) pairs per run and split."""
    predictions = load(spark, data_dir, "run_predictions", distinct=True)
    return metrics.pair_counts(predictions, "species", by=RUN_SPLIT_KEYS)


def _load_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = load(spark, data_dir, "run_predictions", distinct=True)
    scored = predictions.filter(
        (F.col("split") == TEST) & F.col("prediction").isNotNull()
    )
    return scored.withColumn("is_right", F.col("prediction") == F.col("species"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's test confusion matrix over all its labels, including zero-count cells."""
    cells = metrics.confusion_cells(
        checkpoint(count_run_label_pairs(spark, data_dir)), ["run_id"]
    )
    return cells.withColumnRenamed("label", "species")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per run and split."""
    summary = metrics.summary_metrics(
        count_run_label_pairs(spark, data_dir), RUN_SPLIT_KEYS
    )
    return summary.select(*RUN_SPLIT_KEYS, "n_rows", "n_correct", "accuracy")


def weighted_prf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted precision, recall and F1 per run and split."""
    summary = metrics.summary_metrics(
        count_run_label_pairs(spark, data_dir), RUN_SPLIT_KEYS
    )
    return summary.select(
        *RUN_SPLIT_KEYS, "precision_weighted", "recall_weighted", "f1_weighted"
    )


def split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each run's metrics, named as in run records (e.g. ``test_f1_weighted``)."""
    summary = metrics.summary_metrics(
        count_run_label_pairs(spark, data_dir), RUN_SPLIT_KEYS
    )
    return summary.unpivot(
        RUN_SPLIT_KEYS, list(metrics.METRICS), "name", "metric_value"
    ).select(
        "run_id", F.concat_ws("_", "split", "name").alias("metric"), "metric_value"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class scores, accuracy, and macro and weighted averages per run and split."""
    return metrics.flat_report(count_run_label_pairs(spark, data_dir), RUN_SPLIT_KEYS)


def evaluation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's test report and confusion matrix, then read them back and return them."""
    store = EvaluationStore(spark, scratch_folder(spark, "evaluation"))
    store.add(checkpoint(count_run_label_pairs(spark, data_dir)))
    return (
        store.reports.read()
        .join(store.confusions.read(), "run_id")
        .select(
            "run_id",
            F.col("weighted_avg.support").alias("n_rows"),
            F.col("classes.label").alias("report_labels"),
            F.col("classes.support").alias("report_support"),
            F.col("classes.f1").alias("report_f1"),
            F.col("labels").alias("matrix_labels"),
            "matrix",
        )
    )


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test accuracy with a 95% confidence interval to quantify sampling noise."""
    run_stats = (
        _load_test_predictions(spark, data_dir)
        .groupBy("run_id")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_right").alias("n_correct"))
        .withColumn("limits", accuracy_interval(F.col("n_rows"), F.col("n_correct")))
    )
    return run_stats.select(
        "run_id",
        "n_rows",
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
        F.col("limits")[0].alias("low"),
        F.col("limits")[1].alias("high"),
    )


def misclassified_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test specimens misclassified by any run, with their most frequent incorrect label."""
    incorrect_label = F.col("mistake")
    count = F.col("count")
    misclassified = (
        _load_test_predictions(spark, data_dir)
        .groupBy(
            "specimen_id",
            F.when(~F.col("is_right"), F.col("prediction")).alias("mistake"),
        )
        .count()
        .groupBy("specimen_id")
        .agg(
            F.sum(count).alias("n_runs"),
            F.sum(F.when(incorrect_label.isNotNull(), count)).alias("n_wrong"),
            F.min_by(
                incorrect_label,
                F.struct(incorrect_label.isNull(), -count, incorrect_label),
            ).alias("mistaken_for"),
        )
        .filter(F.col("n_wrong") > 0)
    )
    specimens = load(spark, data_dir, "specimens").select(
        "specimen_id", "species", "dataset_version"
    )
    return misclassified.join(specimens.distinct(), "specimen_id", "left").select(
        *specimens.columns, "n_runs", "n_wrong", "mistaken_for"
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's test rows whose features match a training row; report accuracy without them.

    Splitting by ID can put duplicate records of a flower in both splits, which inflates the test
    score. Specimens that are unknown or have a non-finite feature are excluded.
    """
    specimens = load(spark, data_dir, "specimens", all_finite(MEASURE_COLUMNS))
    predictions = salted_lookup_join(
        load(spark, data_dir, "run_predictions", distinct=True),
        specimens.select("specimen_id", *MEASURE_COLUMNS).distinct(),
        ["specimen_id"],
        "inner",
        row_id=["run_id", "specimen_id"],
    )
    is_test_prediction = (F.col("split") == TEST) & F.col("prediction").isNotNull()
    by_features = predictions.groupBy("run_id", *MEASURE_COLUMNS).agg(
        F.bool_or(F.col("split") == TRAIN).alias("seen"),
        F.count_if(is_test_prediction).alias("n_tested"),
        F.count_if(
            is_test_prediction & (F.col("prediction") == F.col("species"))
        ).alias("n_right"),
    )

    def sum_unseen(count_column: str) -> Column:
        return F.sum(F.when(F.col("seen"), 0).otherwise(F.col(count_column)))

    return (
        by_features.filter(F.col("n_tested") > 0)
        .groupBy("run_id")
        .agg(
            F.sum("n_tested").alias("test_rows"),
            (F.sum("n_tested") - sum_unseen("n_tested")).alias("n_seen"),
            (F.sum("n_right") / F.sum("n_tested")).alias("accuracy"),
            F.try_divide(sum_unseen("n_right"), sum_unseen("n_tested")).alias(
                "unseen_accuracy"
            ),
        )
    )


def _group_predictions_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect test predictions into one array per specimen and block of runs.

    Runs with the same dataset version and seed share test rows, so they go in the same blocks.
    """
    split_params = F.struct(param("dataset_version"), param("random_state"))
    runs = load(spark, data_dir, "runs").select(
        "run_id", "experiment", split_params.alias("setup")
    )
    blocks = scan_in_order(
        runs, ["experiment"], ["setup", "run_id"], place=row_index()
    ).select(
        "run_id", "experiment", F.expr(f"place div {RUNS_PER_BLOCK}").alias("block")
    )
    predictions = _load_test_predictions(spark, data_dir)
    block_predictions = F.sort_array(
        F.collect_list(F.struct("run_id", "prediction", "is_right"))
    )
    return (
        salted_lookup_join(
            predictions, blocks, ["run_id"], "inner", row_id=["run_id", "specimen_id"]
        )
        .groupBy("experiment", "specimen_id", "block")
        .agg(block_predictions.alias("answers"))
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each specimen's prediction blocks and count the specimens with identical pairs.

    The second block's index is part of the join key, to spread a specimen's pairs across tasks.
    """
    specimen_keys = ["experiment", "specimen_id"]
    indexed_blocks = checkpoint(
        scan_in_order(
            blocks, specimen_keys, ["block"], place=row_index(), n_blocks=group_size()
        )
    )
    right_index = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("place")
    left = indexed_blocks.select(
        *specimen_keys, right_index, F.col("answers").alias("answers_a")
    )
    right = indexed_blocks.select(
        *specimen_keys, "place", F.col("answers").alias("answers_b")
    )
    return (
        left.join(right.hint("merge"), [*specimen_keys, "place"])
        .filter(
            F.col("answers_a")[0]["run_id"] < F.element_at("answers_b", -1)["run_id"]
        )
        .groupBy("experiment", "answers_a", "answers_b")
        .count()
    )


def run_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs in an experiment on their shared test specimens.

    Runs are grouped into blocks to avoid a skewed row-level self-join: a specimen tested by many
    runs yields block pairs of bounded size that spread across tasks. Identical block pairs are
    aggregated with a specimen count before being exploded into run pairs.
    """
    block_pairs = _build_block_pairs(_group_predictions_by_block(spark, data_dir))
    a, b = F.col("a"), F.col("b")

    def count_specimens_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        block_pairs.withColumn("a", F.explode("answers_a"))
        .withColumn("b", F.explode("answers_b"))
        .filter(a["run_id"] < b["run_id"])
        .groupBy(a["run_id"].alias("run_a"), b["run_id"].alias("run_b"), "experiment")
        .agg(
            F.sum("count").alias("n_shared"),
            count_specimens_if(a["is_right"] & b["is_right"]).alias("both_right"),
            count_specimens_if(a["is_right"] & ~b["is_right"]).alias("only_a_right"),
            count_specimens_if(~a["is_right"] & b["is_right"]).alias("only_b_right"),
            count_specimens_if(~a["is_right"] & ~b["is_right"]).alias("both_wrong"),
            count_specimens_if(a["prediction"] != b["prediction"]).alias("n_disagree"),
        )
    )


JOBS = (
    confusion_matrix,
    accuracy,
    weighted_prf,
    split_metrics,
    classification_report,
    evaluation_export,
    bootstrap_accuracy_interval,
    misclassified_specimens,
    split_leakage,
    run_pair_comparison,
)
