"""Check that estimates stay within their documented error bounds of the exact values."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.operators.resampling import accuracy_interval
from coppice.plans import endpoints, evaluation, inputs, stored_models
from coppice.plans.shared_sql import ALL_FINITE, CALLS, MEASURE_LIST, TRAINABLE
from coppice.sources.catalog import MEASURE_COLUMNS, MEASURES
from coppice.sources.models import ModelRegistry
from tests.helpers import query_duckdb


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, values: list, quantile: float, rank_error: float
) -> None:
    sorted_values, n = sorted(values), len(values)
    ranks = (
        math.floor((quantile - rank_error) * n),
        math.ceil((quantile + rank_error) * n) + 1,
    )
    lower_bound, upper_bound = (
        sorted_values[min(max(rank, 1), n) - 1] for rank in ranks
    )
    assert lower_bound <= estimate <= upper_bound


def test_feature_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in query_duckdb(folder, "FROM measurements"):
        for name in MEASURE_COLUMNS:
            if row[name] is not None and math.isfinite(row[name]):
                groups[row["site_id"], name].append(row[name])
    for row in inputs.approx_feature_quantiles(spark, folder).collect():
        values = groups.pop((row.site_id, row.feature))
        assert row[2:5] == (len(values), min(values), max(values))
        for quantile, estimate in {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}.items():
            assert_near_quantile(estimate, values, quantile, 0.01)
    assert not groups


def test_latency_percentiles(spark, folder):
    groups = defaultdict(list)
    calls_sql = (
        f"WITH {CALLS} FROM calls WHERE latency_ms IS NOT NULL AND n_rows IS NOT NULL"
    )
    for call in query_duckdb(folder, calls_sql):
        size_bucket = max(
            (size for size in (10, 100, 1000) if size <= call["n_rows"]), default=0
        )
        groups[call["endpoint"], size_bucket].append(call)
    for row in endpoints.approx_latency_percentiles(spark, folder).collect():
        calls = groups.pop((row.endpoint, row.size_from))
        latencies = [call["latency_ms"] for call in calls]
        timeouts = sum(call["transport_error"] == "timeout" for call in calls)
        assert row[2:5] == (len(calls), timeouts, max(latencies))
        for quantile, estimate in {
            0.5: row.p50_ms,
            0.9: row.p90_ms,
            0.99: row.p99_ms,
        }.items():
            assert_near_quantile(estimate, latencies, quantile, 0.005)
    assert not groups


def test_distinct_inputs(spark, folder):
    exact_counts_sql = f"""
        SELECT coalesce(day, 'all') AS period, count(*) AS n_rows,
               count(DISTINCT measurement_id) AS n_measurements, count(DISTINCT site_id) AS n_sites,
               count(DISTINCT ({MEASURE_LIST})) FILTER ({ALL_FINITE}) AS n_vectors
        FROM (SELECT *, received_at::DATE::VARCHAR AS day FROM measurements)
        GROUP BY ROLLUP (day)"""
    periods = {row["period"]: row for row in query_duckdb(folder, exact_counts_sql)}
    for row in inputs.approx_distinct_inputs(spark, folder).collect():
        expected = periods.pop(row.period)
        assert row.n_rows == expected["n_rows"]
        for name in ("n_measurements", "n_sites", "n_vectors"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)
    assert not periods


def binomial_quantile(n: int, successes: int, quantile: Fraction) -> float:
    weights = [
        math.comb(n, k) * successes**k * (n - successes) ** (n - k)
        for k in range(n + 1)
    ]
    threshold = quantile * n**n
    return (
        next(k for k, total in enumerate(accumulate(weights)) if total >= threshold) / n
    )


def test_bootstrap_intervals_match_exact_binomial_quantiles(spark, folder):
    counts_sql = """
        SELECT run_id, count(*) AS n, count(*) FILTER (prediction = species) AS hits
        FROM (SELECT DISTINCT * FROM run_predictions)
        WHERE split = 'test' AND prediction IS NOT NULL GROUP BY run_id"""
    runs = {
        row["run_id"]: (row["n"], row["hits"])
        for row in query_duckdb(folder, counts_sql)
    }
    for row in evaluation.bootstrap_accuracy_interval(spark, folder).collect():
        n, n_correct = runs.pop(row.run_id)
        bounds = [
            binomial_quantile(n, n_correct, Fraction(numerator, 40))
            for numerator in (1, 39)
        ]
        assert row[1:] == pytest.approx((n, n_correct / n, *bounds))
    assert not runs


def test_large_sample_interval_matches_normal_approximation(spark):
    n = 10**10
    low, high = (
        spark.range(1)
        .select(accuracy_interval(F.lit(n), F.lit(9 * n // 10)))
        .first()[0]
    )
    margin = 1.959964 * math.sqrt(0.9 * 0.1 / n)
    assert (0.9 - low, high - 0.9) == pytest.approx((margin, margin), rel=1e-3)


def test_permutation_importance_approximates_mean_over_all_permutations(
    spark, data_dir
):
    specimens = query_duckdb(data_dir, f"WITH {TRAINABLE} FROM trainable")
    _, forest = ModelRegistry(spark, data_dir).newest()
    values = np.array(
        [[row[MEASURES[name]] for name in forest.signature] for row in specimens]
    )
    labels = np.array([row["species"] for row in specimens], dtype=object)
    n = len(specimens)

    def compute_mean_permuted_accuracy(feature: int) -> float:
        """Score one value per threshold interval, since its values yield the same predictions."""
        edges = sorted(
            n.threshold for tree in forest.trees for n in tree if n.feature == feature
        )
        intervals = np.searchsorted(edges, values[:, feature])
        _, first_indices, counts = np.unique(
            intervals, return_index=True, return_counts=True
        )
        permuted = np.tile(values, (len(first_indices), 1))
        permuted[:, feature] = values[first_indices, feature].repeat(n)
        is_correct = forest.predict(permuted).reshape(len(first_indices), n) == labels
        return np.average(is_correct.mean(axis=1), weights=counts)

    result = stored_models.permutation_importance(spark, data_dir).collect()
    assert result == stored_models.permutation_importance(spark, data_dir).collect()
    assert tuple(row.feature for row in result) == forest.signature
    for feature_index, row in enumerate(result):
        expected_accuracy = compute_mean_permuted_accuracy(feature_index)
        assert (row.n_rows, row.base_accuracy) == (
            n,
            (forest.predict(values) == labels).mean(),
        )
        assert row.shuffled_accuracy == pytest.approx(
            expected_accuracy, abs=2.5 / math.sqrt(n)
        )
        assert row.importance == row.base_accuracy - row.shuffled_accuracy
