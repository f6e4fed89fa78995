"""DuckDB SQL equivalents of the model monitoring streams' final outputs."""

from coppice.plans.shared_sql import BEST_RUN_ORDER, COMPARABLE_RUNS
from coppice.plans.stored_models_sql import CONFIRMED_PREDICTIONS

STREAM_BEST_RUN_SQL = f"""
WITH {COMPARABLE_RUNS}
SELECT experiment, dataset_version, count(*) OVER peers AS n_runs, run_id AS best_run_id,
       f1 AS test_f1_weighted, model_path
FROM comparable WHERE f1 IS NOT NULL WINDOW peers AS (PARTITION BY experiment, dataset_version)
QUALIFY row_number() OVER (peers {BEST_RUN_ORDER}) = 1"""

STREAM_LIVE_CONFUSION_SQL = f"""
WITH RECURSIVE {CONFIRMED_PREDICTIONS}
SELECT species, prediction, count(*) AS n_rows FROM inputs JOIN stored USING (id, model_id)
GROUP BY ALL"""
