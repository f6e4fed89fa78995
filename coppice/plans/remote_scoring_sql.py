"""DuckDB reference queries for the remote scoring jobs run against the stub endpoints."""

from coppice.plans.shared_sql import (
    PARSED_REPLIES,
    BATCH_ROWS,
    MEASURE_LIST,
    NUMBER_TYPES,
    PAYLOADS,
    PETAL_RULE,
    TRIMMED_NAME,
    payload_number,
)

REMOTE_SCORE_SQL = f"""
SELECT measurement_id, site_id, {MEASURE_LIST}, {PETAL_RULE} AS prediction FROM measurements"""

REMOTE_SCORE_TYPED_SQL = f"""
SELECT measurement_id, site_id,
       list_position(['alvora', 'brenthia', 'corvella'], label)::BIGINT - 1 AS class_id,
       CASE WHEN label IS NOT NULL
            THEN list_transform(closeness, lambda own: own / list_sum(closeness))
            END AS probabilities,
       CASE WHEN label IS NOT NULL
            THEN {{'label': label, 'taxon_id': 9007199254740993 + class_id}} END AS taxon
FROM (SELECT DISTINCT *, {PETAL_RULE} AS label,
             list_transform([2.2, 3.5, 4.9],
                            lambda typical: 1 / (1 + abs(petal_length_cm - typical))) AS closeness
      FROM measurements)"""

REMOTE_SCORE_REQUESTS_SQL = f"""
WITH {PAYLOADS}
SELECT request_id,
       CASE WHEN NOT well_formed THEN 'unreadable'
            WHEN len(names) = 0 THEN 'no_columns'
            WHEN true IN is_ragged THEN 'ragged_rows'
            WHEN coalesce({TRIMMED_NAME}, '') = '' THEN 'no_endpoint'
            WHEN len(list_filter(names, lambda name: name = 'PetalLengthCm')) <> 1
              OR len(list_filter(names, lambda name: name = 'PetalWidthCm')) <> 1
              OR NOT list_has_all({NUMBER_TYPES}, cell_types) THEN 'bad_request'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN list_transform(lines, lambda line:
           CASE WHEN {payload_number("PetalLengthCm")} < 2.8 THEN 'alvora'
                WHEN {payload_number("PetalWidthCm")} < 1.4 THEN 'brenthia'
                ELSE 'corvella' END) END AS predictions
FROM payloads"""

REMOTE_SCORE_RESUME_SQL = f"""
WITH {PARSED_REPLIES}, {BATCH_ROWS},
good AS (
    SELECT request_id, len(predictions) AS batch_size, predictions, prediction_types
    FROM answers WHERE predictions IS NOT NULL
    QUALIFY reply_id = min(reply_id) OVER (PARTITION BY request_id, batch_size))
SELECT measurement_id, request_id,
       CASE WHEN predictions IS NULL THEN 'sent' ELSE 'kept' END AS origin,
       CASE WHEN predictions IS NULL THEN {PETAL_RULE}
            WHEN prediction_types[place] = 'VARCHAR' THEN predictions[place] END AS prediction
FROM batch_rows LEFT JOIN good USING (request_id, batch_size)"""

REMOTE_SCORE_WITH_RETRIES_SQL = f"""
WITH {BATCH_ROWS}
SELECT measurement_id, request_id, least(batch_size % 5 + 1, 4)::INTEGER AS attempts,
       CASE WHEN batch_size % 5 < 4 THEN 'ok' ELSE 'gave_up' END AS outcome,
       CASE WHEN outcome = 'ok' THEN {PETAL_RULE} END AS prediction
FROM batch_rows"""
