"""Test forest training, scoring and persistence, and compare the exact tree with brute force."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.jobs import available_jobs
from coppice.operators import prediction
from coppice.operators.exact_tree import grow_exact_tree
from coppice.operators.fitting import (
    ColumnRoles,
    ForestSettings,
    fit_forest,
    build_training_set,
)
from coppice.operators.forest import Forest, Node
from coppice.operators.prediction import prediction_counts, with_prediction
from coppice.plans import stored_models
from coppice.plans.shared_sql import TRAINABLE
from coppice.plans.stored_models import score_with_run
from coppice.plans.trainer import evaluate
from coppice.plans.training import gini_tree_grow
from coppice.runtime import create_local_dataframe
from coppice.sources import models
from coppice.sources.catalog import MEASURE_COLUMNS
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    get_reference_sql,
    write_tables,
)

COLUMN_ROLES = ColumnRoles(["id"], "kind", {"X": "x", "Y": "y", "Z": "z"})
SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=12)
SCHEMA = "id bigint, x double, y double, z double, kind string"
STUMP = Forest(
    ("X",), ("low", "high"), ((Node((3, 3), 0, 2.0, 1, 2), Node((3, 1)), Node((0, 2))),)
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    points = [{name: rng.random() for name in "xyz"} for _ in range(600)]
    for index, point in enumerate(points):
        label = "10" if point["x"] < 0.4 else "2" if point["y"] < 0.5 else "B"
        point.update(id=index, kind=label if rng.random() < 0.95 else "rare")
    return create_local_dataframe(spark, points, SCHEMA)


@pytest.fixture(scope="module")
def forest(rows):
    return fit_forest(rows, COLUMN_ROLES, SMALL_FOREST_SETTINGS)


def accuracy(rows, forest) -> float:
    scored_df = with_prediction(rows, forest, COLUMN_ROLES.features)
    return scored_df.agg(
        F.avg((F.col("prediction") == F.col("kind")).cast("int"))
    ).first()[0]


def test_forest_learns_rule_and_sorts_classes_lexicographically(rows, forest):
    assert (forest.signature, forest.classes) == (
        ("X", "Y", "Z"),
        ("10", "2", "B", "rare"),
    )
    assert accuracy(rows, forest) > 0.9


def test_fit_depends_on_seed_but_not_row_order_or_partitioning(rows, forest):
    assert (
        fit_forest(
            rows.orderBy("y").repartition(5), COLUMN_ROLES, SMALL_FOREST_SETTINGS
        )
        == forest
    )
    assert (
        fit_forest(rows, COLUMN_ROLES, replace(SMALL_FOREST_SETTINGS, random_state=1))
        != forest
    )


@pytest.mark.parametrize("usual", ["id % 10", "id / 30000"])
def test_separable_rare_class_gets_bin_edge_and_is_learned(spark, usual):
    df = spark.range(300_000).selectExpr(
        "id", f"double(if(id < 15, 50, {usual})) x", "if(id < 15, 'rare', 'usual') kind"
    )
    model = fit_forest(
        df, ColumnRoles(["id"], "kind", {"X": "x"}), SMALL_FOREST_SETTINGS
    )
    assert accuracy(df, model) == 1


def test_evaluation_deduplicates_equivalent_rows_before_predicting(spark):
    class BatchLimitedForest(Forest):
        def predict(self, values):
            if len(values) > 20:
                raise ValueError("The forest was asked row by row.")
            return super().predict(values)

    split_df = spark.range(4_000).selectExpr(
        "id",
        "double(id / 1000) x",
        "if(id <= 2000, 'low', 'high') kind",
        "if(id % 5 = 0, 'test', 'train') split",
    )
    model = BatchLimitedForest(STUMP.signature, STUMP.classes, STUMP.trees)
    summary = evaluate(split_df, ColumnRoles(["id"], "kind", {"X": "x"}), model).summary
    assert (summary["train_rows"], summary["test_rows"]) == (3_200, 800)
    assert summary["train_accuracy"] == summary["test_accuracy"] == 1


@pytest.mark.parametrize("max_cells", [0, prediction.MAX_CELLS])
def test_prediction_counts_match_row_level_scoring(
    spark, rows, forest, monkeypatch, max_cells
):
    monkeypatch.setattr(prediction, "MAX_CELLS", max_cells)
    boundaries = [
        math.nextafter(threshold, direction)
        for threshold in forest.thresholds()[0]
        for direction in (-math.inf, threshold, math.inf)
    ]
    edge_cases = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e308]
    points = [
        {"x": x, "y": y, "z": 0.5} for x in boundaries + edge_cases for y in edge_cases
    ]
    df = rows.unionByName(create_local_dataframe(spark, points, SCHEMA))
    scored_df = with_prediction(df, forest, COLUMN_ROLES.features)
    assert_same_rows(
        prediction_counts(df, forest, COLUMN_ROLES.features, kind=F.col("kind")),
        scored_df.groupBy("kind", "prediction").agg(F.count("*").alias("n_rows")),
    )


@pytest.mark.parametrize("threshold", [0.0, -0.0, 5e-324, -5e-324])
def test_prediction_counts_treat_signed_zeros_as_equal(spark, threshold):
    stump = replace(
        STUMP, trees=((Node((3, 3), 0, threshold, 1, 2), Node((3, 1)), Node((0, 2))),)
    )
    values = [-1.0, -5e-324, -0.0, 0.0, 5e-324, 1.0]
    df = create_local_dataframe(spark, [{"X": value} for value in values], "X double")
    expected = Counter("low" if value <= threshold else "high" for value in values)
    assert dict(prediction_counts(df, stump).collect()) == expected


def test_bins_have_equal_frequency(rows):
    values = np.array(rows.select("z").collect()).ravel()
    edges = build_training_set(
        rows, COLUMN_ROLES, replace(SMALL_FOREST_SETTINGS, max_bins=6)
    ).edges[2]
    assert np.bincount(np.searchsorted(edges, values)).tolist() == [100] * 6


def test_large_training_set_is_aggregated_into_weighted_points(spark):
    df = spark.range(300_000).selectExpr(
        "id",
        "double(id % 10) x",
        "double(id % 7) y",
        "0D z",
        "if(id % 10 < 3, 'a', 'b') kind",
    )
    settings = replace(SMALL_FOREST_SETTINGS, n_estimators=30, bootstrap_units=1_000)
    training_set = build_training_set(df, COLUMN_ROLES, settings)
    n_points, total_weight = training_set.points.agg(
        F.count("*"), F.sum("weight")
    ).first()
    assert n_points <= 1_000 + 70 and total_weight == 300_000
    model = training_set.fit(settings)
    assert {
        node.threshold for tree in model.trees for node in tree if node.feature == 0
    } == {2.5}
    assert accuracy(df, model) == 1


def test_fit_handles_single_row_and_many_classes(spark):
    single_row_df = spark.createDataFrame([(1, 1.0, 1.0, 1.0, "only")], SCHEMA)
    assert fit_forest(single_row_df, COLUMN_ROLES, SMALL_FOREST_SETTINGS).probabilities(
        np.ones((1, 3))
    ).tolist() == [[1.0]]
    multiclass_df = spark.range(2_002).selectExpr(
        "id", "id x", "id y", "id z", "string(id div 2) kind"
    )
    assert (
        len(
            fit_forest(
                multiclass_df, COLUMN_ROLES, replace(SMALL_FOREST_SETTINGS, max_depth=1)
            ).classes
        )
        == 1_001
    )
    with pytest.raises(ValueError, match="max_classes"):
        fit_forest(
            multiclass_df,
            COLUMN_ROLES,
            replace(SMALL_FOREST_SETTINGS, max_classes=1_000),
        )


@pytest.mark.parametrize(
    ("row", "message"),
    [
        ((-1, None, 1.0, math.inf, "a"), r"infinite values: \['X', 'Z'\]"),
        ((-1, 1.0, math.nan, 1.0, "a"), r"infinite values: \['Y'\]"),
        ((-1, 1.0, 1.0, 1.0, None), "target has missing values"),
    ],
)
def test_fit_rejects_missing_and_infinite_values(spark, rows, row, message):
    with pytest.raises(ValueError, match=message):
        fit_forest(rows.union(spark.createDataFrame([row], SCHEMA)), COLUMN_ROLES)


def test_id_column_cannot_be_a_feature():
    with pytest.raises(ValueError, match="cannot be features"):
        ColumnRoles(["id"], "kind", {"Id": "id"})


def test_threshold_value_goes_left_and_invalid_rows_get_null_predictions(spark):
    values = [2.0, math.nextafter(2, 3), -1e300, math.nan, math.inf, None]
    df = spark.createDataFrame(enumerate(values), "at int, X double")
    scored_rows = with_prediction(df, STUMP).orderBy("at").collect()
    assert [row.prediction for row in scored_rows] == [
        "low",
        "high",
        "low",
        None,
        None,
        None,
    ]


def test_probabilities_average_leaf_distributions_and_ties_use_first_class():
    forest = replace(STUMP, trees=(*STUMP.trees, (Node((1, 3)),)))
    values = np.array([[1.0], [3.0]])
    assert forest.probabilities(values).tolist() == [[0.5, 0.5], [0.125, 0.875]]
    assert forest.predict(values).tolist() == ["low", "high"]


@pytest.mark.parametrize(
    ("schema", "error"),
    [
        ("x double", ValueError),
        ("X string", TypeError),
        ("X double, Prediction int", ValueError),
    ],
)
def test_scoring_fails_fast_on_incompatible_schema(spark, schema, error):
    with pytest.raises(error):
        with_prediction(spark.createDataFrame([], schema), STUMP)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, forest, tmp_path):
    path = models.model_folder(str(tmp_path), "../escape")
    models.save_model(spark, path, forest)
    assert [folder.name for folder in tmp_path.iterdir()] == ["run-..%2Fescape"]
    with pytest.raises(Exception, match="already exists"):
        models.save_model(spark, path, STUMP)
    assert models.load_model(spark, path) == forest


def test_scoring_raises_for_unknown_run_or_missing_model(rows, tmp_path):
    (tmp_path / "run-known").mkdir()
    for run_id, message in {
        "other": "No run 'other'",
        "known": "No stored model",
    }.items():
        with pytest.raises(FileNotFoundError, match=message):
            score_with_run(rows, str(tmp_path), run_id, str(tmp_path / "out"))


def test_loading_rejects_model_over_size_limit(spark, sample_dir, tmp_path):
    limits = models.ModelLimits(node_counts=5)
    models.save_model(spark, str(tmp_path), STUMP)
    with pytest.raises(ValueError, match="holds 6 class counts"):
        models.load_model(spark, str(tmp_path), limits)
    with pytest.raises(ValueError, match="ModelLimits allows 5"):
        models.ModelRegistry(spark, sample_dir, limits).newest()


@pytest.mark.parametrize("name", ["model_swap_impact", "score_with_active_model"])
def test_models_over_combined_size_limit_are_scored_in_groups(spark, awkward_dir, name):
    size_expr = (
        "sum(len(flatten(list_transform(nodes, lambda node: node.counts)))) AS size"
    )
    sizes = query_duckdb(
        awkward_dir, f"SELECT {size_expr} FROM model_trees GROUP BY model_id"
    )
    limits = models.ModelLimits(node_counts=max(row["size"] for row in sizes))
    assert (
        len(list(models.ModelRegistry(spark, awkward_dir, limits).forest_groups())) > 1
    )
    job = available_jobs()[name]
    assert_same_rows(
        job(spark, awkward_dir, limits),
        query_duckdb(awkward_dir, get_reference_sql(job)),
    )


@pytest.mark.parametrize("counted_together", [0, 3])
def test_model_swap_counts_distinct_rows_scorable_by_both_models(
    spark, tmp_path, monkeypatch, counted_together
):
    monkeypatch.setattr(stored_models, "MAX_MODELS_COUNTED_TOGETHER", counted_together)
    day = datetime(2025, 1, 1)
    nodes = [node._asdict() for node in STUMP.trees[0]]
    sepals = [
        *[(1, 10, 1.0, 1.0)] * 2,
        (2, 10, 1.0, 3.0),
        (3, -(2**62), 1.0, math.nan),
        (4, 10, 3.0, None),
        (5, 10, math.inf, 1.0),
        (6, None, 1.0, 1.0),
    ]
    data_dir = write_tables(
        tmp_path,
        models=[
            (1, "a", ["SepalLengthCm"], ["low", "high"], "main", day),
            (2, "b", ["SepalLengthCm"], ["high", "low"], "main", day),
            (2**40, "c", ["SepalWidthCm"], ["", "wide"], "main", day),
        ],
        model_trees=[(model_id, model_id, 0, nodes) for model_id in (1, 2, 2**40)],
        measurements=[
            (id_, site, None, day, day, *sepal, 1.0, 1.0)
            for id_, site, *sepal in sepals
        ],
    )
    assert sorted(
        map(tuple, stored_models.model_swap_impact(spark, data_dir).collect())
    ) == [
        (2, "high", "low", 1, 1, 1),
        (2, "low", "high", 1, 3, 2),
        (2**40, "high", "", 2, 1, 1),
        (2**40, "high", "wide", 2, 1, 1),
    ]


def test_baseline_and_contributions_sum_to_predicted_probability(forest):
    values = np.random.default_rng(0).random((50, 3))
    _, baseline, contributions = forest.explain(values)
    confidence = forest.probabilities(values).max(axis=1)
    assert baseline + contributions.sum(axis=1) == pytest.approx(confidence)


def build_tree_brute_force(rows: list[dict], features, node_no: int = 1) -> list[dict]:
    def weighted_gini(subset: list[dict]) -> float:
        counts = Counter(row["species"] for row in subset)
        return (len(subset) - sum(n * n for n in counts.values()) / len(subset)) / len(
            rows
        )

    def split_rows(feature: str, threshold: float) -> list[list[dict]]:
        return [
            [r for r in rows if (r[feature] <= threshold) == left]
            for left in (True, False)
        ]

    counts = Counter(row["species"] for row in rows)
    depth = node_no.bit_length() - 1
    candidates = []
    for feature in features if depth < 4 and len(counts) > 1 else ():
        values = sorted({row[feature] for row in rows})
        candidates += [(feature, (a + b) / 2) for a, b in zip(values, values[1:])]
    impurities = [
        sum(map(weighted_gini, split_rows(*candidate))) for candidate in candidates
    ]
    min_impurity = min(impurities, default=0)
    best = [
        c
        for c, impurity in zip(candidates, impurities)
        if impurity <= min_impurity + 1e-12
    ]
    feature, threshold = best[0] if best else (None, None)
    nodes = [
        {
            "node_no": node_no,
            "depth": depth,
            "n_rows": len(rows),
            "feature": feature,
            "threshold": threshold,
            "majority": min(counts, key=lambda label: (-counts[label], label)),
            "n_majority": max(counts.values()),
        }
    ]
    for child_no, subset in enumerate(
        split_rows(feature, threshold) if best else (), 2 * node_no
    ):
        nodes += build_tree_brute_force(subset, features, child_no)
    return nodes


def test_exact_tree_matches_brute_force_search(spark, data_dir):
    specimens = query_duckdb(data_dir, f"WITH {TRAINABLE} FROM trainable")
    expected = build_tree_brute_force(specimens, MEASURE_COLUMNS)
    assert_same_rows(gini_tree_grow(spark, data_dir), expected)


def test_exact_tree_allows_zero_gain_splits_and_stops_without_candidates(spark):
    points = [(0, 0, "a"), (0, 1, "b"), (1, 0, "b"), (1, 1, "a"), (1, 1, "b")]
    rows = [{"x": float(x), "y": float(y), "species": label} for x, y, label in points]
    df = create_local_dataframe(spark, rows, "x double, y double, species string")
    assert_same_rows(
        grow_exact_tree(df, "species", "xy"), build_tree_brute_force(rows, "xy")
    )
