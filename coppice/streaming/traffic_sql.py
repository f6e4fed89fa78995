"""DuckDB reference queries for the final results of the streaming traffic jobs."""

from coppice.plans.shared_sql import IS_HTTP_SUCCESS, ANY_INFINITE, ANY_MISSING, CALLS

STREAM_INPUT_QUALITY_SQL = f"""
SELECT site_id, coalesce(measured_at, received_at)::DATE AS measured_date, count(*) AS n_rows,
       sum(copies - 1)::BIGINT AS n_repeats, count(*) FILTER ({ANY_MISSING}) AS n_missing,
       count(*) FILTER ({ANY_INFINITE}) AS n_infinite,
       count(*) FILTER (received_at > measured_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT *, count(*) AS copies FROM measurements GROUP BY ALL) GROUP BY 1, 2"""

STREAM_FAILURE_WINDOWS_SQL = f"""
WITH {CALLS}
SELECT endpoint, window_start, count(*) AS n_calls, count(*) FILTER (NOT {IS_HTTP_SUCCESS}) AS n_failed,
       count(*) FILTER (status = 429) AS n_throttled, n_failed / n_calls AS failure_rate
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, called_at) - to_minutes(unnest([0, 15, 30, 45]))
                    AS window_start
      FROM calls)
GROUP BY endpoint, window_start"""

STREAM_REPLY_MATCH_SQL = f"""
WITH timely AS (
    SELECT request_id, reply_id,
           epoch_us(called_at) - epoch_us(created_at) + 1000 * coalesce(latency_ms, 0) AS wait_us
    FROM replies JOIN requests USING (request_id)
    WHERE {IS_HTTP_SUCCESS} AND wait_us BETWEEN 0 AND 60000000)
SELECT request_id, count(reply_id) > 0 AS in_time, min(reply_id) AS reply_id,
       arg_min(wait_us // 1000, reply_id) AS wait_ms
FROM requests LEFT JOIN timely USING (request_id) GROUP BY request_id"""
