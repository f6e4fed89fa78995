"""Classification metrics for any number of groups at once.

Of the label-based metrics, only ``pair_counts`` reads the scored rows. The others are derived from
its result, which has one row per (true label, predicted label) pair regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.values import column, build_struct
from coppice.operators.ordered import group_sum, scan_in_order, sum_before
from coppice.operators.split import TEST, TRAIN

METRICS = ("accuracy", "precision_weighted", "recall_weighted", "f1_weighted")
SPLIT_METRICS = tuple(
    f"{split_name}_{metric}" for split_name in (TRAIN, TEST) for metric in METRICS
)
SPLIT_SIZES = ("train_rows", "test_rows", "class_count")
LABELS_PER_TILE = 64
_SCORES = ("precision", "recall", "f1")


def pair_counts(
    scored_df: DataFrame,
    target_col: str,
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(label, prediction, n_rows)`` per group. Unscored rows keep a null prediction."""
    label, prediction = (
        column(name).cast("string") for name in (target_col, prediction_col)
    )
    pair = label.alias("label"), prediction.alias("prediction")
    return scored_df.groupBy(*by, *pair).agg(F.count("*").alias("n_rows"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))


def class_scores(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per true or predicted label, treating 0/0 as 0."""
    label = F.col("label")
    prediction = F.col("prediction")
    n_rows = F.col("n_rows")
    zero = F.lit(0).cast("bigint")
    true_positives = F.when(label == prediction, n_rows).otherwise(zero)
    label_counts = F.array(
        build_struct(
            label=label, support=n_rows, predicted=zero, correct=true_positives
        ),
        build_struct(label=prediction, support=zero, predicted=n_rows, correct=zero),
    )
    support = F.sum("support")
    predicted = F.sum("predicted")
    correct = F.sum("correct")
    return (
        counts_df.filter(prediction.isNotNull())
        .select(*by, F.inline(label_counts))
        .groupBy(*by, "label")
        .agg(
            _safe_divide(correct, predicted).alias("precision"),
            _safe_divide(correct, support).alias("recall"),
            _safe_divide(2 * correct, support + predicted).alias("f1"),
            support.alias("support"),
            correct.alias("correct"),
        )
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 20)")).cast("double")


def _support_weighted_mean(score_col: str) -> Column:
    return _exact_sum(F.col(score_col) * F.col("support")) / F.sum("support")


def _accuracy() -> Column:
    return F.sum("correct") / F.sum("support")


def summary_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and the four ``METRICS`` over each group's scored rows.

    Support-weighted recall equals accuracy, so both use the same expression.
    """
    return (
        class_scores(counts_df, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n_rows"),
            F.sum("correct").alias("n_correct"),
            _accuracy().alias("accuracy"),
            _support_weighted_mean("precision").alias("precision_weighted"),
            _accuracy().alias("recall_weighted"),
            _support_weighted_mean("f1").alias("f1_weighted"),
        )
    )


def run_summary(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute train/test sizes, class count and train/test metrics from per-split pair counts."""
    split = F.col("split")
    sizes_df = counts_df.groupBy(*by, "label").agg(
        *[
            F.sum(F.when(split == split_name, F.col("n_rows"))).alias(split_name)
            for split_name in (TRAIN, TEST)
        ]
    )
    metrics_df = summary_metrics(counts_df, [*by, "split"]).select(
        *by, "split", *METRICS
    )
    return (
        sizes_df.unionByName(metrics_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            *[
                F.zeroifnull(F.sum(split_name)).alias(f"{split_name}_rows")
                for split_name in (TRAIN, TEST)
            ],
            F.count("label").alias("class_count"),
            *[
                F.max(F.when(split == split_name, F.col(metric))).alias(
                    f"{split_name}_{metric}"
                )
                for split_name in (TRAIN, TEST)
                for metric in METRICS
            ],
        )
    )


def _average_aggregates() -> list[Column]:
    """Build the ``accuracy``, ``macro_avg`` and ``weighted_avg`` aggregates of ``class_scores``."""
    n_rows = F.sum("support")
    macro = {score: _exact_sum(F.col(score)) / F.count("*") for score in _SCORES}
    weighted = {
        "precision": _support_weighted_mean("precision"),
        "recall": _accuracy(),
        "f1": _support_weighted_mean("f1"),
    }
    return [
        _accuracy().alias("accuracy"),
        build_struct(**macro, support=n_rows).alias("macro_avg"),
        build_struct(**weighted, support=n_rows).alias("weighted_avg"),
    ]


def nested_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a classification report with one row per group.

    Each row has sorted ``classes``, ``accuracy``, ``macro_avg`` and ``weighted_avg``.
    """
    classes = F.sort_array(F.collect_list(F.struct("label", *_SCORES, "support")))
    return (
        class_scores(counts_df, by)
        .groupBy(*by)
        .agg(classes.alias("classes"), *_average_aggregates())
    )


def flat_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a classification report with one row per class and three summary rows per group.

    ``kind`` distinguishes the summary rows from real labels.
    """

    def build_report_row(kind: str, label: Column | str, scores: Column) -> Column:
        values = {f"{score}_score": scores[score] for score in _SCORES}
        return build_struct(kind=kind, label=label, **values, support=scores["support"])

    accuracy = dict.fromkeys(_SCORES, F.col("accuracy"))
    summary_rows = F.array(
        build_report_row(
            "accuracy",
            "accuracy",
            build_struct(**accuracy, support=F.col("macro_avg.support")),
        ),
        build_report_row("macro", "macro avg", F.col("macro_avg")),
        build_report_row("weighted", "weighted avg", F.col("weighted_avg")),
    )
    class_row = build_report_row("class", F.col("label"), F.struct(*_SCORES, "support"))
    scores_df = class_scores(counts_df, by)
    summary_df = (
        scores_df.groupBy(*by)
        .agg(*_average_aggregates())
        .select(*by, F.inline(summary_rows))
    )
    return scores_df.select(*by, F.inline(F.array(class_row))).union(summary_df)


def confusion_cells(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the dense test-set confusion matrix, one row per cell, from per-split pair counts.

    Both axes use the true labels of the whole group, so the matrix keeps its shape when a class
    is missing from the test set. Predictions outside those labels are not counted. A large matrix
    is hash-partitioned into tiles by true label so that it can be built in parallel.
    """
    n_tiles = F.ceil(F.count("*").over(Window.partitionBy(*by)) / LABELS_PER_TILE)
    labels_df = counts_df.dropna(subset="label").select(*by, "label").distinct()
    labels_df = labels_df.withColumn("n_tiles", n_tiles)
    label_tile = F.pmod(F.xxhash64("label"), F.col("n_tiles")).alias("tile")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile")
    predicted_df = labels_df.select(*by, F.col("label").alias("prediction"), all_tiles)
    grid_df = labels_df.select(*by, "label", label_tile).join(
        predicted_df.hint("shuffle_hash"), [*by, "tile"]
    )
    join_keys = [*by, "label", "prediction"]
    cells_df = grid_df.join(counts_df.filter(F.col("split") == TEST), join_keys, "left")
    return cells_df.select(*join_keys, F.zeroifnull("n_rows").alias("n_rows"))


def confusion_arrays(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one confusion matrix per group: sorted ``labels`` and a count array per true label."""
    counts = F.sort_array(F.collect_list(F.struct("prediction", "n_rows")))["n_rows"]
    matrix_rows = F.sort_array(F.collect_list(F.struct("label", "counts")))
    return (
        confusion_cells(counts_df, by)
        .groupBy(*by, "label")
        .agg(counts.alias("counts"))
        .groupBy(*by)
        .agg(
            matrix_rows["label"].alias("labels"), matrix_rows["counts"].alias("matrix")
        )
    )


def ranking_metrics(
    scored_df: DataFrame, score_col: str, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``roc_auc`` and ``average_precision`` per group.

    Every distinct score is a threshold, and a tie between a positive and a negative counts as 0.5.
    A metric is null if a class it needs has no rows. Rows are aggregated by score before sorting.
    """
    counts_df = scored_df.groupBy(*by, column(score_col).alias("score")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    thresholds_df = scan_in_order(
        counts_df,
        by,
        ["score"],
        positives_below=sum_before(positives),
        negatives_below=sum_before(negatives),
        all_positives=group_sum(positives),
        all_negatives=group_sum(negatives),
    )
    true_positives = F.col("all_positives") - F.col("positives_below")
    false_positives = F.col("all_negatives") - F.col("negatives_below")
    negative_fraction_below = F.try_divide(
        F.col("negatives_below") + negatives / 2, "all_negatives"
    )

    def mean_over_positives(value: Column) -> Column:
        return F.try_divide(_exact_sum(positives * value), F.sum(positives))

    return thresholds_df.groupBy(*by).agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        mean_over_positives(negative_fraction_below).alias("roc_auc"),
        mean_over_positives(true_positives / (true_positives + false_positives)).alias(
            "average_precision"
        ),
    )
