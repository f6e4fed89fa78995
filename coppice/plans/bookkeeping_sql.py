"""DuckDB reference queries for the run logging and model promotion jobs."""

from coppice.operators.metrics import METRICS
from coppice.plans.evaluation_sql import RUN_SCORES
from coppice.plans.shared_sql import (
    BEST_RUN_ORDER,
    COMPARABLE_RUNS,
    metric,
    strict_json,
)

_TRAIN_TEST_METRICS = ", ".join(
    f"{split}.{name} AS {split}_{name}"
    for split in ("train", "test")
    for name in METRICS
)

RUN_LOG_SQL = f"""
WITH {RUN_SCORES},
sizes AS (
    SELECT run_id, count(DISTINCT specimen_id) FILTER (split = 'train') AS train_rows,
           count(DISTINCT specimen_id) FILTER (split = 'test') AS test_rows,
           count(DISTINCT species) AS class_count
    FROM run_predictions GROUP BY run_id)
SELECT run_id, experiment, params['dataset_version'] AS dataset_version,
       train_rows, test_rows, class_count, {_TRAIN_TEST_METRICS}
FROM sizes LEFT JOIN runs USING (run_id)
LEFT JOIN (FROM scores WHERE split = 'train') train USING (run_id)
LEFT JOIN (FROM scores WHERE split = 'test') test USING (run_id)"""

MODEL_PROMOTION_SQL = f"""
WITH {COMPARABLE_RUNS},
served AS (
    SELECT endpoint_name, run_id AS current_run_id, {metric("test_f1_weighted")} AS current_f1,
           experiment, params['dataset_version'] AS dataset_version, signature
    FROM models LEFT JOIN runs USING (run_id)
    WHERE endpoint_name IS NOT NULL AND published_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY endpoint_name ORDER BY published_at DESC, model_id DESC) = 1),
candidates AS (
    SELECT *, json_extract_string({strict_json("params['feature_columns']")}, '$[*]') AS signature
    FROM comparable WHERE f1 IS NOT NULL AND model_path IS NOT NULL)
SELECT endpoint_name, current_run_id, current_f1, count(run_id) AS n_candidates,
       n_candidates > 0 AND coalesce(current_f1 < max(f1), true) AS promoted,
       CASE WHEN promoted THEN first(run_id {BEST_RUN_ORDER}) ELSE current_run_id END AS chosen_run_id,
       CASE WHEN promoted THEN max(f1) ELSE current_f1 END AS chosen_f1
FROM served LEFT JOIN candidates USING (experiment, dataset_version, signature)
GROUP BY endpoint_name, current_run_id, current_f1"""
