"""Train a single decision tree level by level, using an exact split search over all rows.

MLlib only evaluates the edges of a few dozen bins. An exact search needs the class counts on both
sides of each distinct value, and Gini impurity needs only the sum of their squares. That sum
changes by a known amount as each value moves from the right child to the left, so two running
totals replace a vector of counts, regardless of the number of classes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import column
from coppice.operators.ordered import group_sum, previous, scan_in_order, sum_before
from coppice.runtime import checkpoint, create_local_dataframe

TIE_TOLERANCE = 1e-12


class Split(NamedTuple):
    feature_no: int
    threshold: float


def _route_to_child(splits: Mapping[int, Split], node_no: int = 1) -> Column:
    if node_no not in splits:
        return F.lit(node_no)
    feature_no, threshold = splits[node_no]
    left, right = (
        _route_to_child(splits, child) for child in (2 * node_no, 2 * node_no + 1)
    )
    return F.when(F.col("values")[feature_no] <= threshold, left).otherwise(right)


def _midpoint(lower: float, upper: float) -> float:
    """Return the midpoint, or ``lower`` if no representable double lies between the bounds."""
    mid = (lower + upper) / 2
    if math.isinf(mid):
        mid = lower / 2 + upper / 2
    return mid if mid < upper else lower


def _compute_candidate_splits(points_df: DataFrame) -> DataFrame:
    """Compute the Gini impurity of splitting each node between every pair of adjacent values."""
    group_cols = ["node_no", "feature_no"]
    n = F.col("n")
    counts_df = (
        points_df.select(
            "node_no", "label", "n", F.posexplode("values").alias("feature_no", "value")
        )
        .groupBy(*group_cols, "label", "value")
        .agg(F.sum(n).alias("n"))
    )
    class_counts_df = scan_in_order(
        counts_df,
        [*group_cols, "label"],
        ["value"],
        passed=sum_before(n),
        in_class=group_sum(n),
    )
    n_decimal = n.cast("decimal(18, 0)")
    n_before = F.col("passed")
    deltas_df = class_counts_df.groupBy(*group_cols, "value").agg(
        F.sum(n).alias("n"),
        F.sum(n_decimal * (2 * n_before + n)).alias("left_gain"),
        F.sum(n_decimal * (2 * (F.col("in_class") - n_before) - n)).alias("right_loss"),
    )
    splits_df = scan_in_order(
        deltas_df,
        group_cols,
        ["value"],
        lower=previous(F.col("value")),
        n_left=sum_before(n),
        n_node=group_sum(n),
        left_squares=sum_before(F.col("left_gain")),
        lost_squares=sum_before(F.col("right_loss")),
        node_squares=group_sum(F.col("left_gain")),
    )
    n_left, n_node = F.col("n_left"), F.col("n_node")
    left_purity = F.col("left_squares").cast("double") / n_left
    right_squares = F.col("node_squares") - F.col("lost_squares")
    right_purity = right_squares.cast("double") / (n_node - n_left)
    is_impure = F.col("node_squares") < n_node.cast("decimal(18, 0)") * n_node
    return splits_df.filter((n_left > 0) & is_impure).select(
        *group_cols,
        "lower",
        "value",
        (1 - (left_purity + right_purity) / n_node).alias("impurity"),
    )


def _find_best_splits(points_df: DataFrame) -> dict[int, Split]:
    """Return each node's lowest-impurity split, breaking ties by feature index, then threshold."""
    candidates_df = checkpoint(_compute_candidate_splits(points_df))
    min_impurity_df = candidates_df.groupBy("node_no").agg(
        F.min("impurity").alias("lowest")
    )
    # Safe to broadcast and collect: one row per node at this level, so at most 2 ** depth rows.
    best_df = (
        candidates_df.join(F.broadcast(min_impurity_df), "node_no")
        .filter(F.col("impurity") <= F.col("lowest") + TIE_TOLERANCE)
        .groupBy("node_no")
        .agg(F.min(F.struct("feature_no", "lower", "value")))
    )
    return {
        node_no: Split(feature_no, _midpoint(lower, upper))
        for node_no, (feature_no, lower, upper) in best_df.collect()
    }


def grow_exact_tree(
    df: DataFrame, target_col: str, features: Sequence[str], max_depth: int = 4
) -> DataFrame:
    """Train the tree and return one row per node. Node k has children 2k and 2k+1.

    All input rows must be labelled and have finite feature values.
    """
    values = F.array(*[column(name).cast("double") for name in features])
    points_df = checkpoint(
        df.groupBy(values.alias("values"), column(target_col).alias("label")).agg(
            F.count("*").alias("n")
        )
    )
    splits: dict[int, Split] = {}
    for depth in range(max_depth):
        routed_df = points_df.withColumn("node_no", _route_to_child(splits))
        level_splits = _find_best_splits(routed_df.filter(F.col("node_no") >= 2**depth))
        if not level_splits:
            break
        splits |= level_splits

    ancestors = F.array(
        *[F.shiftright("leaf", shift) for shift in range(max_depth + 1)]
    )
    most_frequent_first = F.struct(-F.col("n"), "label")
    nodes_df = (
        points_df.groupBy(_route_to_child(splits).alias("leaf"), "label")
        .agg(F.sum("n").alias("n"))
        .withColumn("node_no", F.explode(F.array_remove(ancestors, 0)))
        .groupBy("node_no", "label")
        .agg(F.sum("n").alias("n"))
        .groupBy("node_no")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min_by("label", most_frequent_first).alias("majority"),
            F.max("n").alias("n_majority"),
        )
    )
    splits_df = create_local_dataframe(
        df.sparkSession,
        [
            {
                "node_no": node_no,
                "feature": features[feature_no],
                "threshold": threshold,
            }
            for node_no, (feature_no, threshold) in splits.items()
        ],
        "node_no int, feature string, threshold double",
    )
    node_depth = (F.length(F.bin("node_no")) - 1).alias("depth")
    return nodes_df.join(splits_df, "node_no", "left").select(
        "node_no",
        node_depth,
        "n_rows",
        "feature",
        "threshold",
        "majority",
        "n_majority",
    )
