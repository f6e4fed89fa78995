"""DuckDB reference query for the feature drift report."""

from coppice.plans.shared_sql import unpivot_finite_values

FEATURE_DRIFT_SQL = f"""
WITH baseline AS {unpivot_finite_values("specimens", "specimen_id")},
arrivals AS {unpivot_finite_values("measurements", "received_at::DATE AS received_date")},
sorted AS (SELECT feature, list(value ORDER BY value) AS ascending FROM baseline GROUP BY feature),
bins AS (
    SELECT feature, ascending[1] AS lowest, ascending[-1] AS highest,
           list_transform(range(1, 10), lambda k: ascending[(k * len(ascending) + 9) // 10])
               AS edges
    FROM sorted),
expected AS (
    SELECT feature, count(*) AS n_base,
           histogram(len(list_filter(edges, lambda e: e < value))) AS base_counts
    FROM baseline JOIN bins USING (feature) GROUP BY feature),
observed AS (
    SELECT received_date, feature, count(*) AS n_values,
           count(*) FILTER (value < lowest OR value > highest) AS n_outside,
           histogram(len(list_filter(edges, lambda e: e < value))) AS counts
    FROM arrivals JOIN bins USING (feature) GROUP BY received_date, feature),
shares AS (
    SELECT *, (coalesce(counts[bin], 0) + 0.5::DOUBLE) / (n_values + 5) AS p,
           (coalesce(base_counts[bin], 0) + 0.5::DOUBLE) / (n_base + 5) AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM observed JOIN expected USING (feature)))
SELECT received_date, feature, n_values, n_outside, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL"""
