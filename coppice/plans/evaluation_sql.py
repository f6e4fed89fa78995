"""DuckDB reference queries for the evaluation jobs."""

from coppice.operators.metrics import METRICS
from coppice.plans.shared_sql import ALL_FINITE, MEASURE_LIST, scores_by

_SCORED = (
    "scored AS (SELECT DISTINCT * FROM run_predictions WHERE prediction IS NOT NULL)"
)
_TEST_PREDICTIONS = f"""{_SCORED},
tested AS (SELECT *, prediction = species AS is_right FROM scored WHERE split = 'test')"""

RUN_SCORES = f"{_SCORED}, {scores_by('run_id, split')}"

CONFUSION_MATRIX_SQL = f"""
WITH {_TEST_PREDICTIONS},
domains AS (SELECT DISTINCT run_id, species FROM run_predictions)
SELECT run_id, species, prediction, count(specimen_id) AS n_rows
FROM domains JOIN (SELECT run_id, species AS prediction FROM domains) USING (run_id)
LEFT JOIN tested USING (run_id, species, prediction)
GROUP BY ALL"""

ACCURACY_SQL = (
    f"WITH {RUN_SCORES} SELECT run_id, split, n_rows, n_correct, accuracy FROM scores"
)

WEIGHTED_PRF_SQL = f"""
WITH {RUN_SCORES}
SELECT run_id, split, precision_weighted, recall_weighted, f1_weighted FROM scores"""

SPLIT_METRICS_SQL = f"""
WITH {RUN_SCORES}
SELECT run_id, split || '_' || unnest({list(METRICS)}) AS metric,
       unnest([{", ".join(METRICS)}]) AS metric_value
FROM scores"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {RUN_SCORES}
SELECT run_id, split, 'class' AS kind, label, precision_score, recall_score, f1_score, support
FROM class_scores
UNION ALL
SELECT run_id, split, 'accuracy', 'accuracy', accuracy, accuracy, accuracy, n_rows FROM scores
UNION ALL
SELECT run_id, split, 'macro', 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT
FROM class_scores GROUP BY run_id, split
UNION ALL
SELECT run_id, split, 'weighted', 'weighted avg', precision_weighted, recall_weighted, f1_weighted,
       n_rows
FROM scores"""

EVALUATION_EXPORT_SQL = f"""
WITH {RUN_SCORES},
reports AS (
    SELECT run_id, sum(support)::BIGINT AS n_rows, list(label ORDER BY label) AS report_labels,
           list(support ORDER BY label) AS report_support,
           list(f1_score ORDER BY label) AS report_f1
    FROM class_scores WHERE split = 'test' GROUP BY run_id),
matrices AS (
    SELECT run_id, list(species ORDER BY species) AS matrix_labels,
           list(counts ORDER BY species) AS matrix
    FROM (SELECT run_id, species, list(n_rows ORDER BY prediction) AS counts
          FROM ({CONFUSION_MATRIX_SQL}) GROUP BY run_id, species)
    GROUP BY run_id)
SELECT * FROM reports JOIN matrices USING (run_id)"""

MISCLASSIFIED_SPECIMENS_SQL = f"""
WITH {_TEST_PREDICTIONS},
tallies AS (
    SELECT specimen_id, count(*) AS n_runs, count(*) FILTER (NOT is_right) AS n_wrong
    FROM tested GROUP BY specimen_id),
mistakes AS (
    SELECT specimen_id, prediction AS mistaken_for FROM tested WHERE NOT is_right
    GROUP BY specimen_id, prediction
    QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY count(*) DESC, prediction) = 1)
SELECT DISTINCT specimen_id, species, dataset_version, n_runs, n_wrong, mistaken_for
FROM tallies JOIN mistakes USING (specimen_id) LEFT JOIN specimens USING (specimen_id)"""

SPLIT_LEAKAGE_SQL = f"""
WITH {_TEST_PREDICTIONS},
vectors AS (SELECT DISTINCT specimen_id, [{MEASURE_LIST}] AS x FROM specimens WHERE {ALL_FINITE}),
trained_on AS (
    SELECT DISTINCT run_id, x, true AS seen FROM run_predictions JOIN vectors USING (specimen_id)
    WHERE split = 'train')
SELECT run_id, count(*) AS test_rows, count(seen) AS n_seen, avg(is_right::INTEGER) AS accuracy,
       avg(is_right::INTEGER) FILTER (seen IS NULL) AS unseen_accuracy
FROM tested JOIN vectors USING (specimen_id) LEFT JOIN trained_on USING (run_id, x)
GROUP BY run_id"""

RUN_PAIR_COMPARISON_SQL = f"""
WITH {_TEST_PREDICTIONS},
known AS (SELECT tested.*, experiment FROM tested JOIN runs USING (run_id))
SELECT a.run_id AS run_a, b.run_id AS run_b, experiment, count(*) AS n_shared,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       count(*) FILTER (a.prediction <> b.prediction) AS n_disagree
FROM known a JOIN known b USING (experiment, specimen_id) WHERE a.run_id < b.run_id
GROUP BY ALL"""
