"""DuckDB reference query for the run update merge job."""

RUN_UPDATE_MERGE_SQL = """
WITH claims AS (
    SELECT run_id, 'param' AS kind, unnest(map_keys(params)) AS entry_name,
           unnest(map_values(params)) AS text_value
    FROM runs
    UNION ALL BY NAME
    SELECT run_id, 'tag' AS kind, unnest(map_keys(tags)) AS entry_name,
           unnest(map_values(tags)) AS text_value
    FROM runs
    UNION ALL BY NAME
    SELECT run_id, 'metric' AS kind, unnest(map_keys(metrics)) AS entry_name,
           unnest(map_values(metrics)) AS number_value
    FROM runs
    UNION ALL BY NAME
    SELECT * REPLACE (CASE WHEN kind IN ('param', 'tag') THEN text_value END AS text_value,
                      CASE WHEN kind = 'metric' THEN number_value END AS number_value)
    FROM run_updates SEMI JOIN runs USING (run_id))
SELECT run_id, kind, entry_name, text_value, number_value, update_id
FROM claims WHERE text_value IS NOT NULL OR number_value IS NOT NULL
WINDOW entry AS (PARTITION BY run_id, kind, entry_name)
QUALIFY row_number() OVER (entry ORDER BY logged_at NULLS FIRST, update_id)
        = CASE WHEN kind = 'param' THEN 1 ELSE count(*) OVER entry END"""
