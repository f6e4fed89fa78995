"""DuckDB reference queries for the call log jobs."""

from coppice.plans.shared_sql import (
    IS_HTTP_SUCCESS,
    PARSED_REPLIES,
    BATCH_ROWS,
    NUMBER_TYPES,
    PAYLOADS,
    ROUTES,
    payload_number,
)
from coppice.sources.catalog import MEASURES

ROW_ARITY_CHECK_SQL = f"""
WITH {PAYLOADS}
SELECT request_id,
       CASE WHEN len(names) = 0 THEN 'no_columns' WHEN true IN is_ragged THEN 'ragged_rows'
            ELSE 'ok' END AS verdict,
       len(names)::INTEGER AS n_columns,
       len(list_filter(is_ragged, lambda ragged: ragged))::INTEGER AS bad_rows,
       list_position(is_ragged, true) - 1 AS first_bad_row
FROM payloads WHERE well_formed
UNION ALL
SELECT request_id, 'unreadable', NULL, NULL, NULL FROM payloads WHERE NOT well_formed"""

REQUEST_SIGNATURE_CHECK_SQL = f"""
WITH {PAYLOADS}, {ROUTES}
SELECT request_id, model_id,
       CASE WHEN model_id IS NULL THEN 'no_model'
            WHEN NOT well_formed THEN 'unreadable'
            WHEN list_sort(names) <> list_sort(signature) THEN 'wrong_names'
            WHEN names <> signature THEN 'wrong_order'
            WHEN true IN is_ragged THEN 'ragged_rows'
            WHEN NOT list_has_all({NUMBER_TYPES} || ['NULL'], cell_types) THEN 'wrong_types'
            WHEN 'NULL' IN cell_types THEN 'null_values' ELSE 'ok' END AS verdict
FROM payloads JOIN routes USING (request_id) LEFT JOIN models USING (model_id)"""

RESPONSE_DECODE_SQL = f"""
WITH {PARSED_REPLIES}
SELECT reply_id, request_id, body_outcome AS outcome, len(predictions)::INTEGER AS n_predictions,
       predictions
FROM answers WHERE answered"""

FAILURE_CLASSIFY_SQL = f"""
WITH {PARSED_REPLIES}, {ROUTES}
SELECT reply_id, request_id,
       CASE WHEN transport_error IN ('timeout', 'connection') THEN transport_error
            WHEN transport_error IS NOT NULL THEN 'transport_other'
            WHEN NOT answered THEN
                CASE status WHEN 400 THEN 'bad_request' WHEN 401 THEN 'unauthenticated'
                            WHEN 403 THEN 'forbidden' WHEN 404 THEN 'not_found'
                            WHEN 429 THEN 'rate_limited' WHEN 500 THEN 'server_error'
                            WHEN 503 THEN 'unavailable' ELSE 'http_other' END
            WHEN body_outcome <> 'ok' THEN body_outcome
            WHEN len(predictions) <> n_rows THEN 'count_mismatch' END AS cause
FROM answers LEFT JOIN routes USING (request_id) WHERE cause IS NOT NULL"""

PREDICTION_ATTACH_SQL = f"""
WITH {PARSED_REPLIES}, {BATCH_ROWS}
SELECT measurement_id, request_id, (place - 1)::INTEGER AS row_no,
       CASE WHEN reply_id IS NULL THEN 'no_reply' WHEN predictions IS NULL THEN 'failed'
            WHEN len(predictions) <> batch_size THEN 'count_mismatch' ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN predictions[place] END AS prediction
FROM batch_rows LEFT JOIN last_answers USING (request_id)"""

_TYPED_MEASURES = ", ".join(
    f"{payload_number(name)} AS {alias}" for name, alias in MEASURES.items()
)

LOGGED_CALL_RESULTS_SQL = f"""
WITH {PAYLOADS}, {PARSED_REPLIES},
unpacked AS (
    SELECT request_id, names, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line,
           unnest(predictions) AS prediction
    FROM payloads JOIN last_answers USING (request_id)
    WHERE well_formed AND len(names) > 0 AND true NOT IN is_ragged
      AND len(predictions) = len(lines))
SELECT request_id, row_no::INTEGER AS row_no, {_TYPED_MEASURES}, prediction FROM unpacked"""

RETRY_PLAN_SQL = f"""
WITH last_calls AS (
    SELECT *, count(*) OVER calls AS n_calls, bool_or({IS_HTTP_SUCCESS}) OVER calls AS ever_answered,
           CASE WHEN transport_error IS NULL THEN status IN (429, 500, 503)
                ELSE transport_error IN ('timeout', 'connection') END AS is_transient
    FROM (SELECT DISTINCT * FROM replies) WINDOW calls AS (PARTITION BY request_id)
    QUALIFY reply_id = max(reply_id) OVER calls)
SELECT DISTINCT request_id, coalesce(n_calls, 0) AS attempts,
       CASE WHEN attempts = 0 THEN 'send' WHEN is_transient IS NOT TRUE THEN 'fix'
            WHEN attempts >= 4 THEN 'give_up' ELSE 'retry' END AS action,
       CASE action WHEN 'send' THEN created_at
                   WHEN 'retry' THEN called_at + to_milliseconds(coalesce(latency_ms, 0))
                                     + to_seconds(2 ** attempts) END AS next_at
FROM requests LEFT JOIN last_calls USING (request_id) WHERE ever_answered IS NOT TRUE"""
