"""DuckDB reference queries for the dataset validation and profiling jobs."""

from coppice.plans.shared_sql import MEASURE_LIST, unpivot_finite_values
from coppice.sources.catalog import MEASURE_COLUMNS

_COLUMNS = ["specimen_id", *MEASURE_COLUMNS, "species"]

_COLUMN_COUNTS = " UNION ALL ".join(f"""
    SELECT dataset_version, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({name}) AS n_null,
           count(*) FILTER ({f"isnan({name})" if name in MEASURE_COLUMNS else "false"}) AS n_nan
    FROM specimens GROUP BY dataset_version""" for name in _COLUMNS)

NULL_PROFILE_SQL = (
    f"SELECT *, n_null + n_nan > 0 AS has_missing FROM ({_COLUMN_COUNTS})"
)

VALIDATE_DATASET_SQL = f"""
WITH gaps AS (
    SELECT dataset_version,
           coalesce(list(column_name ORDER BY list_position({_COLUMNS}, column_name))
                    FILTER (has_missing), []) AS names
    FROM ({NULL_PROFILE_SQL}) GROUP BY dataset_version),
classes AS (SELECT dataset_version, count(DISTINCT species) AS n FROM specimens GROUP BY ALL),
rules AS (
    SELECT dataset_version, unnest([1, 2, 3, 4, 5, 6]) AS rule_no,
           unnest(['required_columns', 'not_empty', 'no_missing', 'two_classes', 'has_features',
                   'numeric_features']) AS rule_name,
           unnest([true, true, len(names) = 0, n >= 2, true, true]) AS passed,
           unnest([[], [], names, [], [], []]) AS offenders
    FROM gaps JOIN classes USING (dataset_version))
SELECT *, coalesce(rule_no = min(rule_no) FILTER (NOT passed) OVER (PARTITION BY dataset_version),
                   false) AS first_failure
FROM rules"""

DATASET_SUMMARY_SQL = f"""
SELECT dataset_version, count(*) AS n_rows, count(DISTINCT specimen_id) AS n_ids,
       {list(MEASURE_COLUMNS)} AS feature_columns,
       list_sort(list_distinct(list(species))) AS labels, count(DISTINCT species) AS class_count
FROM specimens GROUP BY dataset_version"""

CLASS_DISTRIBUTION_SQL = """
SELECT dataset_version, species,
       (row_number() OVER (PARTITION BY dataset_version ORDER BY species) - 1)::INTEGER
           AS label_index,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY dataset_version) AS share
FROM specimens WHERE species IS NOT NULL GROUP BY dataset_version, species"""

HEAD_ROWS_SQL = f"""
SELECT dataset_version,
       row_number() OVER (PARTITION BY dataset_version ORDER BY specimen_id)::INTEGER AS row_no,
       specimen_id, {MEASURE_LIST}, species
FROM specimens QUALIFY row_no <= 5"""

FEATURE_DISTRIBUTION_SQL = f"""
SELECT species, feature, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
       quantile_cont(value, 0.75) AS q3
FROM {unpivot_finite_values("specimens", "species")}
WHERE species IS NOT NULL GROUP BY species, feature"""

SPLIT_SUMMARY_SQL = """
WITH classes AS (
    SELECT dataset_version, species, count(DISTINCT specimen_id) AS c,
           sum(c) OVER (PARTITION BY dataset_version)::BIGINT AS n, n - (n + 4) // 5 AS places
    FROM specimens WHERE species IS NOT NULL GROUP BY dataset_version, species),
quotas AS (
    SELECT *, c * places // n + (
        row_number() OVER (PARTITION BY dataset_version ORDER BY c * places % n DESC, species)
        <= places - sum(c * places // n) OVER (PARTITION BY dataset_version))::BIGINT AS quota
    FROM classes)
SELECT dataset_version, max(places) AS train_rows, max(n - places) AS test_rows,
       count(*) AS class_count, list(species ORDER BY species) AS labels,
       list(quota ORDER BY species) AS train_by_class,
       list(c - quota ORDER BY species) AS test_by_class,
       min(c) > 1 AND least(train_rows, test_rows) >= class_count AS splittable
FROM quotas GROUP BY dataset_version"""
