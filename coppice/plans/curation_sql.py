"""DuckDB reference queries for the dataset release and label merge jobs."""

from coppice.plans.shared_sql import ANY_INFINITE, ANY_MISSING, LABELS, MEASURE_LIST

DATASET_RELEASE_SQL = f"""
WITH fates AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY specimen_id) > 1 THEN 'repeated'
                   WHEN species IS NULL THEN 'no_species'
                   WHEN {ANY_MISSING} THEN 'missing_measure'
                   WHEN {ANY_INFINITE} THEN 'infinite_measure' ELSE 'kept' END AS fate
    FROM specimens)
SELECT dataset_version, dataset_version || '-clean' AS released_version, count(*) AS n_input,
       count(*) FILTER (fate = 'repeated') AS n_repeated,
       count(*) FILTER (fate = 'no_species') AS n_no_species,
       count(*) FILTER (fate = 'missing_measure') AS n_missing_measure,
       count(*) FILTER (fate = 'infinite_measure') AS n_infinite_measure,
       count(*) FILTER (fate = 'kept') AS n_kept,
       count(DISTINCT species) FILTER (fate = 'kept') AS class_count, class_count >= 2 AS trainable
FROM fates GROUP BY dataset_version"""

CONFIRMED_LABEL_MERGE_SQL = f"""
WITH {LABELS}
SELECT DISTINCT measurement_id, {MEASURE_LIST}, species, confirmation_id, confirmed_at
FROM measurements JOIN labels USING (measurement_id)"""
