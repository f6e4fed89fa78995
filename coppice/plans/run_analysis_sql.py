"""DuckDB reference queries for the run comparison and audit jobs."""

from coppice.functions.run_fields import PRIMARY_METRICS, STANDARD_PARAMS, STANDARD_TAGS
from coppice.operators.metrics import SPLIT_METRICS
from coppice.plans.shared_sql import BEST_RUN_ORDER, COMPARABLE_RUNS, metric

RUN_LEADERBOARD_SQL = f"""
WITH {COMPARABLE_RUNS}
SELECT run_id, experiment, dataset_version, f1 AS test_f1_weighted,
       {metric("test_accuracy")} AS test_accuracy,
       rank() OVER (peers ORDER BY f1 DESC NULLS LAST) AS f1_rank,
       rank() OVER (peers ORDER BY test_accuracy DESC NULLS LAST) AS accuracy_rank
FROM comparable WINDOW peers AS (PARTITION BY experiment, dataset_version)"""

RUN_OVERFIT_GAP_SQL = f"""
WITH {COMPARABLE_RUNS},
gaps AS (
    SELECT run_id, experiment, dataset_version, params['max_depth'] AS max_depth,
           {metric("train_f1_weighted")} - f1 AS gap
    FROM comparable WHERE gap IS NOT NULL),
medians AS (
    SELECT experiment, dataset_version, count(*) AS n_comparable,
           list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap
    FROM gaps GROUP BY experiment, dataset_version)
SELECT *, gap > median_gap AS above_median
FROM gaps JOIN medians USING (experiment, dataset_version)"""

RUN_REPRODUCIBILITY_SQL = f"""
WITH {COMPARABLE_RUNS},
setups AS (
    SELECT *, tags['project_version'] AS project_version,
           [project_version, params['feature_columns'], params['test_size'], params['random_state'],
            params['n_estimators'], params['max_depth']] AS setup
    FROM comparable WHERE f1 IS NOT NULL)
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, dataset_version, project_version,
       count(*) AS n_runs, min(f1) AS min_f1, max(f1) AS max_f1, min_f1 = max_f1 AS reproducible
FROM setups WHERE list_count(setup) = len(setup)
GROUP BY dataset_version, project_version, setup HAVING n_runs > 1"""

RUN_RECORD_AUDIT_SQL = rf"""
WITH findings AS (
    SELECT run_id,
           list_filter({sorted(STANDARD_PARAMS)}, lambda k: params[k] IS NULL) AS missing_params,
           list_filter({sorted(STANDARD_TAGS)}, lambda k: tags[k] IS NULL) AS missing_tags,
           list_filter({sorted(SPLIT_METRICS)}, lambda k: isfinite(metrics[k]) IS NOT TRUE)
               AS missing_metrics,
           params['test_size'] IS NOT NULL AND (
               regexp_full_match(params['test_size'], '[0-9]*\.[0-9]*')
               AND try_cast(params['test_size'] AS DOUBLE) > 0
               AND try_cast(params['test_size'] AS DOUBLE) < 1) IS NOT TRUE AS bad_test_size,
           coalesce(tags['primary_metric'] NOT IN {PRIMARY_METRICS}, false) AS bad_primary_metric,
           model_path IS NULL AS no_model
    FROM runs WHERE status = 'FINISHED')
SELECT * FROM findings
WHERE len(missing_params || missing_tags || missing_metrics) > 0
   OR bad_test_size OR bad_primary_metric OR no_model"""

HYPERPARAMETER_SUMMARY_SQL = f"""
WITH {COMPARABLE_RUNS}
SELECT experiment, dataset_version, params['n_estimators'] AS n_estimators,
       params['max_depth'] AS max_depth, count(*) AS n_runs,
       count(DISTINCT params['random_state']) AS n_seeds,
       avg(f1) AS mean_f1, min(f1) AS min_f1, max(f1) AS max_f1,
       first(run_id {BEST_RUN_ORDER}) AS best_run_id
FROM comparable WHERE f1 IS NOT NULL AND n_estimators IS NOT NULL AND max_depth IS NOT NULL
GROUP BY ALL"""

RUN_CONFIG_DIFF_SQL = f"""
WITH {COMPARABLE_RUNS},
history AS (
    SELECT *, lag(run_id) OVER earlier AS previous_run_id, lag(params) OVER earlier AS old_params,
           f1 - lag(f1) OVER earlier AS f1_change,
           max(f1) OVER (earlier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_best
    FROM comparable WHERE f1 IS NOT NULL
    WINDOW earlier AS (PARTITION BY experiment, dataset_version ORDER BY started_at, run_id))
SELECT run_id, experiment, dataset_version, previous_run_id,
       CASE WHEN previous_run_id IS NOT NULL THEN list_sort(list_filter(
           list_distinct(map_keys(params) || map_keys(old_params)),
           lambda k: params[k] IS DISTINCT FROM old_params[k])) END AS changed_params,
       f1_change, coalesce(f1 > old_best, true) AS new_best
FROM history"""
