"""DuckDB SQL equivalents of the scoring streams' final outputs."""

from coppice.plans.shared_sql import ALL_FINITE, NEWEST_MODEL, PETAL_RULE
from coppice.plans.stored_models_sql import NEWEST_MODEL_PREDICTIONS

STREAM_SCORE_SQL = f"""
WITH RECURSIVE {NEWEST_MODEL_PREDICTIONS}
SELECT measurement_id, site_id, received_at, {NEWEST_MODEL} AS model_id, prediction
FROM measurements LEFT JOIN stored ON id = measurement_id"""

STREAM_REMOTE_SCORE_SQL = f"""
SELECT DISTINCT measurement_id, site_id,
       CASE WHEN {ALL_FINITE} THEN 'ok' ELSE 'unscorable' END AS outcome,
       CASE WHEN {ALL_FINITE} THEN {PETAL_RULE} END AS prediction
FROM measurements"""
