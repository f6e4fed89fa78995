from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from coppice.operators import metrics


@pytest.fixture(scope="module")
def scored(spark):
    """Cover both zero-denominator cases: c is never predicted and d is never the true label."""
    df = spark.createDataFrame(
        zip("aaaabbbccc", "aaabbbdaaa"), "truth string, prediction string"
    )
    return df.withColumn("split", F.lit("test"))


def test_classification_report_matches_hand_computed_values(scored):
    report = (
        metrics.flat_report(metrics.pair_counts(scored, "truth")).drop("kind").collect()
    )
    assert {label: scores for label, *scores in report} == {
        "a": pytest.approx([0.5, 0.75, 0.6, 4]),
        "b": pytest.approx([2 / 3, 2 / 3, 2 / 3, 3]),
        "c": [0, 0, 0, 3],
        "d": [0, 0, 0, 0],
        "accuracy": [0.5, 0.5, 0.5, 10],
        "macro avg": pytest.approx([7 / 24, 17 / 48, 19 / 60, 10]),
        "weighted avg": pytest.approx([0.4, 0.5, 0.44, 10]),
    }


def test_summary_metrics_match_mllib(scored):
    summary = metrics.summary_metrics(metrics.pair_counts(scored, "truth")).first()
    numeric_df = scored.selectExpr(
        "1D * ascii(truth) label", "1D * ascii(prediction) prediction"
    )
    mllib_metrics = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    for metric, mllib_metric in zip(metrics.METRICS, mllib_metrics):
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_metric)
        assert summary[metric] == pytest.approx(evaluator.evaluate(numeric_df))


def test_confusion_matrix_uses_only_true_labels_from_train_and_test(spark, scored):
    train_df = spark.createDataFrame([("e", "a", "train")], scored.schema)
    pair_counts_df = metrics.pair_counts(scored.union(train_df), "truth", by=["split"])
    labels, matrix = metrics.confusion_arrays(pair_counts_df).first()
    assert labels == ["a", "b", "c", "e"]
    assert matrix == [[3, 1, 0, 0], [0, 2, 0, 0], [3, 0, 0, 0], [0, 0, 0, 0]]
