"""DuckDB versions of the corpus reports that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from coppice.llm.queries import URL_RULES

_URL_RULE_VALUES = ", ".join(
    f"('{rule.pattern}', '{rule.verdict}')" for rule in URL_RULES
)

URL_VERDICTS_SQL = f"""
WITH rules(rule, verdict) AS (VALUES {_URL_RULE_VALUES}),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule, len(rule)) AS rule,
       coalesce(arg_max(verdict, len(rule)), 'allow') AS verdict
FROM addresses LEFT JOIN rules
    ON ends_with('.' || host, '.' || split_part(rule, '/', 1))
    AND starts_with(path, rule[position('/' IN rule):])
GROUP BY page_id, host, path"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM (SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
repeats AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat
    FROM windows),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (FROM repeats QUALIFY bool_or(is_repeat) OVER (
              PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) IS NOT TRUE)
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)"""
