"""Resampling-based model evaluation: bootstrap confidence intervals and permutation importance."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.values import column, build_struct
from coppice.operators.fitting import ColumnRoles
from coppice.operators.forest import Forest
from coppice.operators.prediction import predicted_label, signature_inputs

ROWS_PER_RING = 4_096
_TAIL_DEVIATIONS = 8


def _binomial_quantiles(
    trials: int, successes: int, levels: tuple[float, ...]
) -> np.ndarray:
    """Compute binomial quantiles from O(sqrt(trials)) terms by truncating the negligible tails."""
    if successes in (0, trials):
        return np.full(len(levels), successes)
    half_width = math.ceil(
        _TAIL_DEVIATIONS * (math.sqrt(successes * (trials - successes) / trials) + 1)
    )
    counts = np.arange(
        max(0, successes - half_width), min(trials, successes + half_width) + 1
    )
    log_ratios = np.log(
        (trials - counts[:-1]) / counts[1:] * (successes / (trials - successes))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[np.searchsorted(cumulative, np.array(levels) * cumulative[-1])]


def accuracy_interval(
    n_rows: Column, n_correct: Column, confidence_level: float = 0.95
) -> Column:
    """Return the ``[low, high]`` bootstrap confidence interval for accuracy.

    The number of correct rows in a bootstrap sample is binomially distributed. Its quantiles match
    the limit of infinitely many resamples, so no sampling or second pass over the rows is needed.
    """
    levels = ((1 - confidence_level) / 2, (1 + confidence_level) / 2)

    @F.arrow_udf("array<double>")
    def bootstrap_limits(row_counts: pa.Array, correct_counts: pa.Array) -> pa.Array:
        count_pairs = list(zip(row_counts.to_pylist(), correct_counts.to_pylist()))
        limits = {
            (n, k): _binomial_quantiles(n, k, levels) / n for n, k in set(count_pairs)
        }
        return pa.array([limits[pair] for pair in count_pairs], pa.list_(pa.float64()))

    return bootstrap_limits(n_rows, n_correct)


def feature_importance(
    rows: DataFrame, forest: Forest, roles: ColumnRoles, seed: int = 42
) -> DataFrame:
    """Compute permutation importance: the drop in accuracy when each feature is permuted.

    Rows are hashed into random buckets of a few thousand, and each row takes the permuted value
    from the next row in its bucket, wrapping around at the end. Any other row is equally likely to
    supply that value. All features together cost one shuffle and no join.
    """
    id_hash = F.xxhash64(F.lit(seed), *map(column, roles.id_cols))
    n_buckets = max(1, rows.count() // ROWS_PER_RING)
    window = Window.partitionBy(F.pmod("draw", F.lit(n_buckets))).orderBy("draw", "own")
    paired_df = rows.select(
        id_hash.alias("draw"),
        roles.label().alias("label"),
        F.array(*signature_inputs(rows, forest.signature, roles.features)).alias("own"),
    ).withColumn(
        "donor", F.coalesce(F.lead("own").over(window), F.first("own").over(window))
    )

    def compute_accuracy(permuted_index: int | None) -> Column:
        feature_indices = range(len(forest.signature))
        inputs = [
            F.col("donor" if i == permuted_index else "own")[i] for i in feature_indices
        ]
        return F.avg((predicted_label(forest, inputs) == F.col("label")).cast("int"))

    feature_accuracies = [
        build_struct(feature=name, shuffled_accuracy=compute_accuracy(i))
        for i, name in enumerate(forest.signature)
    ]
    accuracy_df = paired_df.agg(
        F.count("*").alias("n_rows"),
        compute_accuracy(None).alias("base_accuracy"),
        F.array(*feature_accuracies).alias("features"),
    ).select("*", F.inline("features"))
    importance = (F.col("base_accuracy") - F.col("shuffled_accuracy")).alias(
        "importance"
    )
    return accuracy_df.select(
        "feature", "n_rows", "base_accuracy", "shuffled_accuracy", importance
    )
