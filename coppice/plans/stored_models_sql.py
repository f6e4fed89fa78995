"""DuckDB SQL equivalents of the stored-model scoring jobs."""

from coppice.plans.shared_sql import (
    LABELS,
    LEAF_PROBABILITIES,
    MEASURE_LIST,
    MEASURE_NAMES,
    NEWEST_MODEL,
    ROUTES,
    STORED_PREDICTIONS,
    TRAINABLE,
    scores_by,
)

NEWEST_MODEL_PREDICTIONS = f"""
inputs AS (SELECT DISTINCT measurement_id AS id, {NEWEST_MODEL} AS model_id, * FROM measurements),
{STORED_PREDICTIONS}"""

MODEL_RELOAD_SCORE_SQL = f"""
WITH RECURSIVE {NEWEST_MODEL_PREDICTIONS}
SELECT measurement_id, site_id, {MEASURE_LIST}, model_id, prediction
FROM inputs LEFT JOIN stored USING (id, model_id)"""

CLASS_PROBABILITIES_SQL = f"""
WITH RECURSIVE {NEWEST_MODEL_PREDICTIONS}
SELECT id AS measurement_id, prediction, confidence, probabilities FROM stored"""

PREDICTION_EXPLAIN_SQL = f"""
WITH RECURSIVE {NEWEST_MODEL_PREDICTIONS},
visits AS (
    SELECT id, tree_no, node_no, feature,
           CASE WHEN vector[feature + 1] <= threshold THEN left_node ELSE right_node END AS child,
           counts[list_position(classes, prediction)] / list_sum(counts) AS share
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN stored USING (id, model_id)
    JOIN models USING (model_id)),
roots AS (
    SELECT id, avg(share) AS base, count(*) AS n_trees FROM visits WHERE node_no = 0 GROUP BY id),
credits AS (
    SELECT id, above.feature, sum(below.share - above.share) AS credit
    FROM visits above JOIN visits below USING (id, tree_no)
    WHERE below.node_no = above.child GROUP BY ALL)
SELECT id AS measurement_id, prediction, base,
       list(coalesce(credit, 0) / n_trees ORDER BY feature) AS contributions
FROM (SELECT id, prediction, unnest(range(len(signature))) AS feature
      FROM stored JOIN models USING (model_id))
JOIN roots USING (id) LEFT JOIN credits USING (id, feature) GROUP BY ALL"""

CLASS_ROC_AUC_SQL = f"""
WITH RECURSIVE {TRAINABLE},
inputs AS (
    SELECT specimen_id AS id, unnest((SELECT list(model_id) FROM models)) AS model_id, *
    FROM trainable),
{STORED_PREDICTIONS},
ranked AS (
    SELECT model_id, label, is_positive,
           (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
           avg(is_positive::INTEGER) OVER (PARTITION BY model_id, label ORDER BY score DESC)
               AS share_above
    FROM (SELECT model_id, classes[class_no] AS label, round(probability, 9) AS score,
                 species = label AS is_positive
          FROM class_shares JOIN inputs USING (id, model_id) JOIN models USING (model_id))
    WINDOW rising AS (PARTITION BY model_id, label ORDER BY score))
SELECT model_id, label, count(*) FILTER (is_positive) AS n_positive,
       count(*) - n_positive AS n_negative,
       (sum(middle_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_auc,
       avg(share_above) FILTER (is_positive) AS average_precision
FROM ranked GROUP BY model_id, label"""

CONFIRMED_PREDICTIONS = f"""{LABELS},
inputs AS (
    SELECT DISTINCT measurement_id AS id, {NEWEST_MODEL} AS model_id, *
    FROM measurements JOIN labels USING (measurement_id)),
{STORED_PREDICTIONS}"""

CONFIDENCE_CALIBRATION_SQL = f"""
WITH RECURSIVE {CONFIRMED_PREDICTIONS}
SELECT least(floor((confidence + 1e-9) * 10), 9)::INTEGER AS band, count(*) AS n_rows,
       count(*) FILTER (prediction = species) AS n_correct, avg(confidence) AS mean_confidence,
       n_correct / n_rows AS accuracy
FROM inputs JOIN stored USING (id, model_id) GROUP BY band"""

_VALUE_BY_NAME = f"[{MEASURE_LIST}][list_position({MEASURE_NAMES}, name)]"

SIGNATURE_CONFORM_SQL = f"""
WITH owners AS (SELECT max(model_id) AS model_id FROM models GROUP BY signature),
inputs AS (
    SELECT *, list_filter(signature, lambda name: isfinite({_VALUE_BY_NAME}) IS NOT TRUE) AS bad
    FROM (SELECT DISTINCT *, unnest((SELECT list(model_id) FROM owners)) AS model_id
          FROM measurements)
    JOIN models USING (model_id))
SELECT model_id, measurement_id,
       CASE WHEN len(bad) = 0 THEN list_transform(signature, lambda name: {_VALUE_BY_NAME}) END
           AS features,
       bad AS bad_columns
FROM inputs"""

STORED_MODEL_EVALUATE_SQL = f"""
WITH RECURSIVE {TRAINABLE},
inputs AS (
    SELECT specimen_id AS id, unnest((SELECT list(model_id) FROM models)) AS model_id, *
    FROM trainable),
{STORED_PREDICTIONS},
scored AS (FROM inputs JOIN stored USING (id, model_id)),
{scores_by("model_id, dataset_version")}
SELECT model_id, dataset_version, n_rows, n_correct, accuracy, f1_weighted,
       rank() OVER (PARTITION BY dataset_version ORDER BY n_correct DESC)::INTEGER AS accuracy_rank
FROM scores"""

MODEL_SWAP_IMPACT_SQL = f"""
WITH RECURSIVE swaps AS (
    SELECT model_id AS new_model_id, lag(model_id) OVER (
        PARTITION BY endpoint_name ORDER BY published_at, model_id) AS old_model_id
    FROM models WHERE endpoint_name IS NOT NULL AND published_at IS NOT NULL
    QUALIFY old_model_id IS NOT NULL),
inputs AS (
    SELECT DISTINCT measurement_id AS id, *,
           unnest((SELECT list(new_model_id) || list(old_model_id) FROM swaps)) AS model_id
    FROM measurements),
{STORED_PREDICTIONS}
SELECT new_model_id, earlier.prediction AS old_prediction, later.prediction AS new_prediction,
       old_model_id, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites
FROM swaps
JOIN stored earlier ON earlier.model_id = old_model_id
JOIN stored later ON later.model_id = new_model_id AND later.id = earlier.id
JOIN (SELECT DISTINCT measurement_id, site_id FROM measurements) ON measurement_id = later.id
GROUP BY ALL"""

TREE_COUNT_CURVE_SQL = f"""
WITH RECURSIVE {TRAINABLE},
inputs AS (SELECT specimen_id AS id, {NEWEST_MODEL} AS model_id, * FROM trainable),
{LEAF_PROBABILITIES},
stages AS (
    SELECT id, model_id, class_no, count(*) OVER so_far AS n_trees,
           avg(share) OVER so_far AS probability
    FROM leaf_shares WINDOW so_far AS (PARTITION BY id, class_no ORDER BY tree_no)),
winners AS (
    SELECT id, model_id, n_trees, min(class_no) AS winner,
           first_value(min(class_no)) OVER (PARTITION BY id ORDER BY n_trees DESC) AS last_winner
    FROM (FROM stages
          QUALIFY probability >= max(probability) OVER (PARTITION BY id, n_trees) - 1e-9)
    GROUP BY id, model_id, n_trees)
SELECT n_trees::INTEGER AS n_trees, count(*) AS n_rows,
       count(*) FILTER (classes[winner] = species) AS n_correct, n_correct / n_rows AS accuracy,
       count(*) FILTER (winner <> last_winner) AS n_differs
FROM winners JOIN inputs USING (id, model_id) JOIN models USING (model_id) GROUP BY n_trees"""

SCORE_WITH_ACTIVE_MODEL_SQL = f"""
WITH RECURSIVE {ROUTES},
inputs AS (
    SELECT DISTINCT measurement_id AS id, * FROM measurements LEFT JOIN routes USING (request_id)
    WHERE request_id IS NOT NULL),
{STORED_PREDICTIONS}
SELECT measurement_id, request_id, model_id, prediction
FROM inputs LEFT JOIN stored USING (id, model_id)"""
