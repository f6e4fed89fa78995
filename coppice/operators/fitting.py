"""Fit a random forest with MLlib, at a cost that stays bounded as the row count grows.

MLlib discretises each feature into a few dozen bins, so rows with the same label and bins are
equivalent for training. These rows are counted in a single aggregation, and the counts are passed
to MLlib as weights. Every row contributes, but a table with few features reduces to a bounded
number of points regardless of its size. Bin edges are exact quantiles over all rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coppice.functions.values import column, is_finite
from coppice.operators.forest import Forest, Node, Tree
from coppice.operators.ordered import group_size, previous
from coppice.operators.prediction import signature_inputs
from coppice.operators.quantiles import value_ranks
from coppice.runtime import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    scratch_folder,
)

MAX_MLLIB_DEPTH = 30

# The training partition count depends only on the data, never on the cluster size.
SMALL_FIT_PARTITIONS = 8
MIN_POINTS_PER_PARTITION = 5_000
MAX_POINTS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class ColumnRoles:
    """The id columns, the target column, and the feature columns keyed by signature name."""

    id_cols: Sequence[str]
    target_col: str
    features: Mapping[str, str]

    def __post_init__(self):
        leaked_cols = {*self.id_cols, self.target_col} & set(self.features.values())
        if leaked_cols:
            raise ValueError(
                f"The id and the target cannot be features: {sorted(leaked_cols)}."
            )

    def label(self) -> Column:
        """Return the target cast to string, the type models use for class labels."""
        return column(self.target_col).cast("string")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, seed and binning settings.

    Tables of up to ``bootstrap_units`` rows are bootstrapped row by row. Larger tables are sampled
    in blocks of equivalent rows, each at most ``1 / bootstrap_units`` of the table.
    ``max_classes`` guards against an id-like target, since every node stores a count per class.
    """

    n_estimators: int = 100
    max_depth: int = 4
    random_state: int = 42
    max_bins: int = 32
    bootstrap_units: int = 100_000
    max_classes: int = 100_000


class _UnwrappedTreesModel(RandomForestClassificationModel):
    """Skips PySpark's per-tree Python wrappers, which take a second to build and are not needed."""

    trees = None


class _Classifier(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _UnwrappedTreesModel(java_model)


@dataclass(frozen=True)
class TrainingSet:
    """Binned, weighted rows with deterministic partitioning and order, reusable across fits."""

    points: DataFrame
    edges: Sequence[Sequence[float]]
    signature: tuple[str, ...]
    classes: tuple[str, ...]
    class_sizes: tuple[int, ...]

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes)

    def fit(self, settings: ForestSettings = ForestSettings()) -> Forest:
        """Fit Gini trees on bootstrap samples with ``floor(sqrt(features))`` features per split."""
        model = _Classifier(
            numTrees=settings.n_estimators,
            maxDepth=min(settings.max_depth, MAX_MLLIB_DEPTH),
            seed=settings.random_state,
            maxBins=max(map(len, self.edges)) + 1,
            featureSubsetStrategy=str(math.isqrt(len(self.signature))),
            impurity="gini",
            bootstrap=True,
            weightCol="weight",
        ).fit(self.points)
        return Forest(self.signature, self.classes, self._trees_of(model))

    def _trees_of(self, model: RandomForestClassificationModel) -> tuple[Tree, ...]:
        """Read the trees from the saved model, the only public source of per-node class counts."""
        spark = self.points.sparkSession
        path = f"{scratch_folder(spark, 'fit')}/model"
        model.write().session(spark).save(path)
        trees = defaultdict(dict)
        for record in spark.read.parquet(f"{path}/data").toArrow().to_pylist():
            trees[record["treeID"]][record["nodeData"]["id"]] = self._node_of(
                record["nodeData"]
            )
        return tuple(
            tuple(node for _, node in sorted(nodes.items()))
            for _, nodes in sorted(trees.items())
        )

    def _node_of(self, node_data: dict) -> Node:
        counts = tuple(
            int(count) for count in node_data["impurityStats"][: len(self.classes)]
        )
        if node_data["leftChild"] < 0:
            # With very few rows, a tree's bootstrap sample can be empty.
            return Node(counts if any(counts) else self.class_sizes)
        feature = node_data["split"]["featureIndex"]
        last_left_bin = math.floor(node_data["split"]["leftCategoriesOrThreshold"][0])
        threshold = self.edges[feature][last_left_bin]
        return Node(
            counts, feature, threshold, node_data["leftChild"], node_data["rightChild"]
        )


def _collect_class_stats(
    examples: DataFrame, signature: Sequence[str], limit: int
) -> list[Row]:
    """Collect counts and feature ranges per group and label. Reject missing or infinite values."""
    values = [F.get("values", i) for i in range(len(signature))]
    stats_df = examples.groupBy("group", "label").agg(
        F.count("*").alias("n_rows"),
        F.array(*[F.every(is_finite(value)) for value in values]).alias("fit"),
        F.array(*map(F.min, values)).alias("lowest"),
        F.array(*map(F.max, values)).alias("highest"),
    )
    stats = collect_bounded(stats_df, limit, "classes in the target (max_classes)")
    if not stats:
        raise ValueError("There are no rows to train on.")
    if any(row.label is None for row in stats):
        raise ValueError("The target has missing values.")
    invalid_cols = [
        name for i, name in enumerate(signature) if not all(r.fit[i] for r in stats)
    ]
    if invalid_cols:
        raise ValueError(f"Features hold missing or infinite values: {invalid_cols}.")
    return stats


def _quantile_edges(
    examples: DataFrame, max_bins: int
) -> dict[tuple[int, int], list[float]]:
    """Return the midpoints that form roughly equal-frequency bins for each group and feature.

    A feature with at most ``max_bins`` distinct values gets one bin per value.
    """
    values_df = examples.select(
        "group", F.posexplode("values").alias("feature", "cell")
    )
    ranks_df = value_ranks(
        values_df,
        ["group", "feature"],
        F.col("cell"),
        lower=previous(F.struct("value", "n_equal")),
        n_distinct=group_size(),
    )

    def rank_to_bin(rank: Column) -> Column:
        return F.floor(rank * max_bins / F.col("n_values"))

    n_below = F.col("n_below")
    is_last = n_below + F.col("n_equal") == F.col("n_values")
    starts_bin = (
        (F.col("n_distinct") <= max_bins)
        | (rank_to_bin(n_below) > rank_to_bin(n_below - F.col("lower.n_equal")))
        | (is_last & (rank_to_bin(n_below) < max_bins - 1))
    )
    midpoint = F.col("lower.value") / 2 + F.col("value") / 2
    edges_df = (
        ranks_df.filter(starts_bin)
        .select("group", "feature", midpoint.alias("edge"))
        .dropna()
    )
    edges = defaultdict(list)
    for group, feature, edge in edges_df.collect():
        edges[group, feature].append(edge)
    return edges


def _class_boundary_edges(
    class_stats: Sequence[Row], feature: int, limit: int
) -> list[float]:
    """Return midpoints of the widest gaps between classes, as quantiles can miss a rare class."""
    ranges = sorted((row.lowest[feature], row.highest[feature]) for row in class_stats)
    half_mins, half_maxes = np.array(ranges).T / 2
    lower = np.maximum.accumulate(half_maxes)[:-1]
    upper = half_mins[1:]
    widest_gaps = np.argsort(lower - upper, kind="stable")[:limit]
    return (lower + upper)[widest_gaps[(lower < upper)[widest_gaps]]].tolist()


def _count_by_bins(examples: DataFrame, edges: Sequence[Sequence[float]]) -> DataFrame:
    """Return ``(label, bins, count)`` rows. A value equal to an edge falls in the lower bin."""
    value_cols, bin_cols = (
        [f"{kind}_{i}" for i in range(len(edges))] for kind in ("value", "bin")
    )
    bucketizer = Bucketizer(
        splitsArray=[
            [-math.inf, *np.nextafter(splits, math.inf), math.inf] for splits in edges
        ],
        inputCols=value_cols,
        outputCols=bin_cols,
    )
    value_exprs = [f"values[{i}] AS {name}" for i, name in enumerate(value_cols)]
    binned_df = bucketizer.transform(examples.selectExpr("label", *value_exprs))
    return binned_df.groupBy(
        "label", F.array(*bin_cols).cast("array<smallint>").alias("bins")
    ).count()


def _build_training_points(
    counts_df: DataFrame,
    classes: Sequence[str],
    block_size: int,
    max_points: int,
    n_features: int,
) -> DataFrame:
    """Convert counts to weighted points of at most ``block_size`` rows, in deterministic order.

    MLlib's bootstrap sampling depends on partition and row position, so a seed alone does not make
    a fit reproducible. The points are therefore partitioned and sorted by their content.
    """
    blocks_df = counts_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(block_size)))
    )
    n_partitions = max(
        min(SMALL_FIT_PARTITIONS, math.ceil(max_points / MIN_POINTS_PER_PARTITION)),
        math.ceil(max_points / MAX_POINTS_PER_PARTITION),
    )
    key_cols = ["label", "bins", "offset"]
    sorted_df = checkpoint(
        blocks_df.repartition(n_partitions, *key_cols).sortWithinPartitions(key_cols)
    )

    # Size metadata saves MLlib a pass over the points and lifts its limit of 100 classes.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(classes))}}
    feature_metadata = {"ml_attr": {"num_attrs": n_features}}
    class_index = F.array_position(F.lit(list(classes)), F.col("label")) - 1
    return sorted_df.select(
        array_to_vector(F.col("bins")).alias("features", metadata=feature_metadata),
        class_index.cast("double").alias("label", metadata=label_metadata),
        F.least(F.col("count") - F.col("offset"), F.lit(block_size))
        .cast("double")
        .alias("weight"),
    )


def prepare_training_sets(
    df: DataFrame, roles: ColumnRoles, settings: ForestSettings, group: Column
) -> Callable[[int], TrainingSet]:
    """Validate materialised rows and compute bin edges for every ``group`` in shared passes.

    Returns a function that bins and aggregates one group. Results do not depend on row order or
    partitioning.
    """
    signature = tuple(roles.features)
    examples = df.select(
        group.alias("group"),
        roles.label().alias("label"),
        F.array(*signature_inputs(df, signature, roles.features)).alias("values"),
    )
    class_stats, quantiles = run_concurrently(
        df.sparkSession,
        partial(_collect_class_stats, examples, signature, settings.max_classes),
        partial(_quantile_edges, examples, settings.max_bins),
    )

    def prepare_group(group_id: int) -> TrainingSet:
        stats = sorted(row for row in class_stats if row.group == group_id)
        classes, sizes = zip(*((row.label, row.n_rows) for row in stats))
        edges = [
            sorted(
                {
                    *quantiles[group_id, i],
                    *_class_boundary_edges(stats, i, settings.max_bins),
                }
            )
            or [stats[0].lowest[i]]
            for i in range(len(signature))
        ]
        block_size = math.ceil(sum(sizes) / settings.bootstrap_units)
        max_combinations = len(classes) * math.prod(len(splits) + 1 for splits in edges)
        max_points = min(sum(sizes), settings.bootstrap_units + max_combinations)
        counts_df = _count_by_bins(examples.filter(F.col("group") == group_id), edges)
        points_df = _build_training_points(
            counts_df, classes, block_size, max_points, len(signature)
        )
        return TrainingSet(points_df, edges, signature, classes, sizes)

    return prepare_group


def build_training_set(
    df: DataFrame, roles: ColumnRoles, settings: ForestSettings = ForestSettings()
) -> TrainingSet:
    """Validate, bin and aggregate a materialised DataFrame into a training set."""
    return prepare_training_sets(df, roles, settings, F.lit(0).cast("bigint"))(0)


def fit_forest(
    df: DataFrame, roles: ColumnRoles, settings: ForestSettings = ForestSettings()
) -> Forest:
    return build_training_set(df, roles, settings).fit(settings)
