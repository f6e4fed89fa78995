"""DuckDB reference queries for the endpoint reports."""

from coppice.plans.shared_sql import (
    PARSED_REPLIES,
    BATCH_ROWS,
    CALLS,
    LABELS,
    MEASURE_LIST,
    ROUTES,
    STORED_PREDICTIONS,
    scores_by,
)

ENDPOINT_MODEL_HISTORY_SQL = f"""
WITH {ROUTES},
traffic AS (SELECT model_id, count(*) AS n, sum(n_rows)::BIGINT AS total FROM routes GROUP BY ALL)
SELECT model_id, endpoint_name, run_id, params['dataset_version'] AS dataset_version,
       published_at AS active_from,
       lead(published_at) OVER (PARTITION BY endpoint_name ORDER BY published_at, model_id)
           AS active_to,
       coalesce(n, 0) AS n_requests, coalesce(total, 0) AS n_rows
FROM models LEFT JOIN runs USING (run_id) LEFT JOIN traffic USING (model_id)
WHERE endpoint_name IS NOT NULL AND published_at IS NOT NULL"""

ENDPOINT_HEALTH_DAILY_SQL = f"""
WITH {PARSED_REPLIES}, {ROUTES},
judged AS (
    SELECT *, CASE WHEN transport_error IS NOT NULL THEN 'transport' WHEN NOT answered THEN 'http'
                   WHEN predictions IS NULL OR len(predictions) <> n_rows THEN 'body'
                   ELSE 'ok' END AS fate
    FROM answers LEFT JOIN routes USING (request_id))
SELECT coalesce(endpoint, '') AS endpoint, called_at::DATE AS call_date, count(*) AS n_calls,
       count(*) FILTER (fate = 'transport') AS n_transport_failed,
       count(*) FILTER (fate = 'http') AS n_http_failed,
       count(*) FILTER (fate = 'body') AS n_bad_body, count(*) FILTER (fate = 'ok') AS n_ok,
       coalesce(sum(len(predictions)) FILTER (fate = 'ok'), 0)::BIGINT AS rows_scored,
       avg(latency_ms) FILTER (fate = 'ok') AS mean_latency_ms
FROM judged GROUP BY 1, 2"""

ENDPOINT_OUTAGES_SQL = f"""
WITH {CALLS},
flagged AS (SELECT *, (transport_error IS NOT NULL OR status >= 500) IS TRUE AS down FROM calls),
stretches AS (
    SELECT *, lead(called_at) OVER in_turn AS next_at,
           row_number() OVER in_turn
           - row_number() OVER (PARTITION BY endpoint, down ORDER BY called_at, reply_id) AS stretch
    FROM flagged WINDOW in_turn AS (PARTITION BY endpoint ORDER BY called_at, reply_id))
SELECT first(reply_id ORDER BY called_at, reply_id) AS first_reply_id, endpoint,
       min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS n_calls,
       count(DISTINCT request_id) AS n_requests,
       last(next_at ORDER BY called_at, reply_id) AS recovered_at
FROM stretches WHERE down GROUP BY endpoint, stretch HAVING n_calls >= 3"""

COLD_START_IMPACT_SQL = f"""
WITH {CALLS},
flagged AS (
    SELECT *, coalesce(called_at >= INTERVAL 30 MINUTE + lag(called_at) OVER (
        PARTITION BY endpoint ORDER BY called_at, reply_id), true) AS is_cold
    FROM calls)
SELECT endpoint, is_cold, count(*) AS n_calls, count(*) FILTER (status = 503) AS n_unavailable,
       count(*) FILTER (transport_error = 'timeout') AS n_timeouts,
       median(latency_ms) AS median_latency_ms
FROM flagged GROUP BY endpoint, is_cold"""

_SERVED = f"""{PARSED_REPLIES}, {BATCH_ROWS}, {ROUTES},
served AS (
    SELECT measurement_id, {MEASURE_LIST}, model_id, coalesce(endpoint, '') AS endpoint,
           predictions[place] AS prediction
    FROM batch_rows JOIN last_answers USING (request_id) LEFT JOIN routes USING (request_id)
    WHERE len(predictions) = batch_size AND prediction_types[place] = 'VARCHAR')"""

SERVED_QUALITY_SQL = f"""
WITH {_SERVED}, {LABELS},
scored AS (FROM served JOIN labels USING (measurement_id)),
{scores_by("endpoint")}
SELECT endpoint, n_rows, accuracy, precision_weighted, f1_weighted FROM scores"""

SERVED_STORED_PARITY_SQL = f"""
WITH RECURSIVE {_SERVED},
inputs AS (SELECT measurement_id AS id, * FROM served),
{STORED_PREDICTIONS}
SELECT model_id, inputs.prediction AS served_label, stored.prediction AS stored_label,
       count(*) AS n_rows, served_label = stored_label AS agrees
FROM inputs JOIN stored USING (id, model_id) GROUP BY 1, 2, 3"""

PREDICTION_MIX_DRIFT_SQL = f"""
WITH {PARSED_REPLIES},
served AS (
    SELECT call_date, label, count(*) AS n
    FROM (SELECT called_at::DATE AS call_date, unnest(predictions) AS label,
                 unnest(prediction_types) AS kind
          FROM last_answers JOIN (SELECT DISTINCT * FROM requests) USING (request_id)
          WHERE len(predictions) = n_rows)
    WHERE kind = 'VARCHAR' GROUP BY ALL),
training AS (
    SELECT species AS label, count(DISTINCT specimen_id) AS n FROM specimens
    WHERE species IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT call_date, label, coalesce(served.n, 0) AS n_served,
           coalesce(expected.n, 0) AS n_training,
           n_served / sum(n_served) OVER (PARTITION BY call_date) AS served_share,
           coalesce(n_training / (SELECT sum(n) FROM training), 0) AS training_share
    FROM served FULL JOIN (FROM training, (SELECT DISTINCT call_date FROM served)) expected
        USING (call_date, label))
SELECT *, sum(abs(served_share - training_share)) OVER (PARTITION BY call_date) / 2 AS mix_distance
FROM shares"""
