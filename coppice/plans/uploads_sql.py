"""DuckDB SQL queries that define the expected results of the upload jobs."""

from coppice.plans.shared_sql import CSV_CELLS, CSV_VALIDATION_RESULTS
from coppice.sources.catalog import MEASURES

_TYPED_MEASURES = ", ".join(
    f"""first(CASE WHEN is_number THEN cell::DOUBLE END ORDER BY column_no)
        FILTER (column_name = '{name}') AS {column}"""
    for name, column in MEASURES.items()
)

CSV_SCAN_SQL = f"""
WITH {CSV_CELLS}
SELECT file_id, row_no,
       first(CASE WHEN is_integer THEN cell::BIGINT END ORDER BY column_no)
           FILTER (column_name = 'Id') AS id,
       {_TYPED_MEASURES},
       first(CASE WHEN NOT is_missing THEN cell END ORDER BY column_no)
           FILTER (column_name = 'Species') AS species
FROM cells GROUP BY file_id, row_no"""

CSV_SCHEMA_INFER_SQL = f"""
WITH {CSV_CELLS}
SELECT file_id, column_no::INTEGER AS column_no, column_name,
       count(*) FILTER (is_missing) AS n_missing,
       CASE WHEN count(row_no) = 0 THEN 'string'
            WHEN bool_and(NOT is_missing AND is_integer) THEN 'bigint'
            WHEN bool_and(is_missing OR is_number) THEN 'double'
            WHEN bool_and(NOT is_missing AND lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM file_columns LEFT JOIN cells USING (file_id, column_no, column_name)
GROUP BY file_id, column_no, column_name"""

CSV_VALIDATE_SQL = f"""
WITH {CSV_VALIDATION_RESULTS}
SELECT file_id, verdict,
       CASE verdict WHEN 'missing_columns' THEN absent WHEN 'missing_values' THEN with_gaps
                    WHEN 'non_numeric' THEN with_text ELSE [] END AS offenders,
       CASE WHEN verdict NOT IN ('not_found', 'malformed') THEN coalesce(n_rows, 0) END AS n_rows
FROM verdicts"""

FEATURE_PROJECTION_SQL = f"""
WITH {CSV_VALIDATION_RESULTS}
SELECT file_id, row_no, max(cell) FILTER (column_name = 'Id' AND NOT is_feature) AS id_text,
       list(column_name ORDER BY column_no) FILTER (is_feature) AS feature_names,
       list(try_cast(cell AS DOUBLE) ORDER BY column_no) FILTER (is_feature) AS features,
       max(cell) FILTER (column_name = 'Species' AND NOT is_feature) AS label
FROM cells WHERE file_id IN (SELECT file_id FROM verdicts WHERE verdict = 'valid')
GROUP BY file_id, row_no"""

DATASET_CHANGE_AUDIT_SQL = r"""
WITH pairs AS (
    SELECT file_id, dataset_version, file_name, lag(file_id) OVER (
        PARTITION BY dataset_version, file_name ORDER BY uploaded_at, file_id) AS previous_file_id
    FROM csv_files QUALIFY previous_file_id IS NOT NULL),
lines AS (
    FROM (SELECT file_id AS owner, regexp_replace(
              unnest(string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10))), '\r$', '')
              AS line
          FROM csv_files)
    WHERE line <> ''),
new_lines AS (SELECT file_id, line FROM pairs JOIN lines ON owner = file_id),
old_lines AS (SELECT file_id, line FROM pairs JOIN lines ON owner = previous_file_id),
added AS (
    SELECT file_id, count(*) AS n FROM (FROM new_lines EXCEPT ALL FROM old_lines) GROUP BY file_id),
removed AS (
    SELECT file_id, count(*) AS n FROM (FROM old_lines EXCEPT ALL FROM new_lines) GROUP BY file_id)
SELECT pairs.*, coalesce(added.n, 0) AS lines_added, coalesce(removed.n, 0) AS lines_removed,
       lines_added + lines_removed > 0 AS changed
FROM pairs LEFT JOIN added USING (file_id) LEFT JOIN removed USING (file_id)"""
