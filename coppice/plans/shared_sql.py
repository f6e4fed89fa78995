"""DuckDB SQL fragments shared by several jobs' queries."""

from coppice.functions.csv_text import MISSING_TOKENS
from coppice.sources.catalog import MEASURE_COLUMNS, MEASURES

MEASURE_LIST = ", ".join(MEASURE_COLUMNS)
MEASURE_NAMES = str(list(MEASURES))
ALL_FINITE = (
    f"coalesce({' AND '.join(f'isfinite({name})' for name in MEASURE_COLUMNS)}, false)"
)
ANY_MISSING = (
    f"({' OR '.join(f'coalesce(isnan({name}), true)' for name in MEASURE_COLUMNS)})"
)
ANY_INFINITE = (
    f"({' OR '.join(f'coalesce(isinf({name}), false)' for name in MEASURE_COLUMNS)})"
)
IS_HTTP_SUCCESS = (
    "coalesce(transport_error IS NULL AND status BETWEEN 200 AND 299, false)"
)

_SPACE = r"[\pZ\t-\r\x1c-\x1f\x85]"
TRIMMED_NAME = f"regexp_replace(endpoint_name, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
ENDPOINT = f"trim({TRIMMED_NAME}, '/')"

PETAL_RULE = """
    CASE WHEN isfinite(petal_length_cm) AND isfinite(petal_width_cm) THEN
        CASE WHEN petal_length_cm < 2.8 THEN 'alvora'
             WHEN petal_width_cm < 1.4 THEN 'brenthia' ELSE 'corvella' END END"""

TRAINABLE = f"""
trainable AS (SELECT DISTINCT * FROM specimens WHERE species IS NOT NULL AND {ALL_FINITE})"""

LABELS = """
labels AS (
    SELECT * FROM confirmations
    QUALIFY row_number() OVER (
        PARTITION BY measurement_id ORDER BY confirmed_at DESC, confirmation_id DESC) = 1
        AND species IS NOT NULL)"""

# One row per cell of every readable file; record 0 is the header.
CSV_CELLS = rf"""
tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (SELECT file_id, regexp_extract_all(
              regexp_replace(content, '^\x{{FEFF}}', '') || chr(10),
              '(?:"(?:[^"]|"")*"?)?[^,\n]*[,\n]') AS found
          FROM csv_files)),
lined AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY token_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens),
records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
           list(CASE WHEN starts_with(raw, '"')
                     THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"')
                          || regexp_replace(raw, '^"(?:[^"]|"")*"', '')
                     ELSE raw END ORDER BY token_no) AS cells,
           bool_or(regexp_full_match(token, '"(?:[^"]|"")*')) AS unclosed
    FROM lined GROUP BY file_id, line_no HAVING count(*) > 1 OR max(raw) <> ''),
headers AS (SELECT file_id, cells AS header FROM records WHERE row_no = 0),
malformed AS (
    SELECT DISTINCT file_id FROM records JOIN headers USING (file_id)
    WHERE unclosed OR len(cells) > len(header)),
readable AS (FROM headers ANTI JOIN malformed USING (file_id)),
file_rows AS (
    SELECT file_id, row_no, header, cells FROM records JOIN readable USING (file_id)
    WHERE row_no > 0),
file_columns AS (
    SELECT *, column_no IS DISTINCT FROM list_position(header, 'Id')
              AND column_no IS DISTINCT FROM list_position(header, 'Species') AS is_feature
    FROM (SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
          FROM readable)),
cells AS (
    SELECT file_id, row_no, column_no, column_name, is_feature, cells[column_no] AS cell,
           coalesce(cell IN {MISSING_TOKENS}, true) AS is_missing,
           regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND try_cast(cell AS BIGINT) IS NOT NULL
               AS is_integer,
           regexp_full_match(
               cell, '(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *')
               AS is_number
    FROM file_rows JOIN file_columns USING (file_id))"""

CSV_VALIDATION_RESULTS = f"""{CSV_CELLS},
column_faults AS (
    SELECT file_id, column_no, column_name, is_feature, count(*) AS n_rows,
           count(DISTINCT cell) AS n_texts, bool_or(is_missing) AS has_gap,
           bool_or(NOT is_number) AS has_text,
           bool_or(isinf(try_cast(cell AS DOUBLE))) AS has_infinity
    FROM cells GROUP BY ALL),
file_faults AS (
    SELECT file_id, max(n_rows) AS n_rows, bool_or(is_feature) AS has_features,
           bool_or(is_feature AND has_infinity) AS has_infinity,
           max(n_texts) FILTER (column_name = 'Species' AND NOT is_feature) AS n_classes,
           list(column_name ORDER BY column_no) FILTER (has_gap) AS with_gaps,
           list(column_name ORDER BY column_no) FILTER (is_feature AND has_text) AS with_text
    FROM column_faults GROUP BY file_id),
verdicts AS (
    SELECT *, list_filter(['Id', 'Species'],
                          lambda name: NOT list_contains(coalesce(header, []), name)) AS absent,
           CASE WHEN content IS NULL THEN 'not_found'
                WHEN file_id IN (FROM malformed) THEN 'malformed'
                WHEN len(absent) > 0 THEN 'missing_columns'
                WHEN n_rows IS NULL THEN 'no_rows'
                WHEN with_gaps IS NOT NULL THEN 'missing_values'
                WHEN n_classes < 2 THEN 'one_class'
                WHEN NOT has_features THEN 'no_features'
                WHEN with_text IS NOT NULL THEN 'non_numeric'
                ELSE 'valid' END AS verdict
    FROM csv_files LEFT JOIN headers USING (file_id) LEFT JOIN file_faults USING (file_id)),
fit_files AS (
    SELECT file_id, dataset_version, file_name, uploaded_at FROM verdicts
    WHERE verdict = 'valid' AND NOT has_infinity
      AND list_sort(header) = list_sort({MEASURE_NAMES} || ['Id', 'Species']))"""


def cell_by_name(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def strict_json(text: str) -> str:
    """Parse JSON, rejecting the NaN, infinities and trailing commas that DuckDB would accept."""
    masked_text = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]')"
    return (
        f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END::JSON"
    )


PARSED_REPLIES = f"""
answers AS (
    SELECT * EXCLUDE (document), {IS_HTTP_SUCCESS} AS answered,
           CASE WHEN document IS NULL THEN 'invalid_json'
                WHEN json_type(document, '$.predictions') IS NULL THEN 'missing_predictions'
                WHEN json_type(document, '$.predictions') <> 'ARRAY' THEN 'not_a_list'
                ELSE 'ok' END AS body_outcome,
           CASE WHEN answered AND body_outcome = 'ok'
                THEN json_extract_string(document, '$.predictions[*]') END AS predictions,
           json_type(document, '$.predictions[*]') AS prediction_types
    FROM (SELECT DISTINCT *, {strict_json("body")} AS document FROM replies)),
last_answers AS (
    FROM answers QUALIFY reply_id = max(reply_id) OVER (PARTITION BY request_id))"""

PAYLOADS = f"""
payloads AS (
    SELECT * EXCLUDE (document),
           json_extract_string(document, '$.dataframe_split.columns[*]') AS names,
           list_transform(json_extract(document, '$.dataframe_split.data[*]'),
                          lambda line: json_extract(line, '$[*]')) AS lines,
           json_type(document, '$.dataframe_split.data[*][*]') AS cell_types,
           coalesce(json_type(document, '$.dataframe_split.columns') = 'ARRAY'
               AND json_type(document, '$.dataframe_split.data') = 'ARRAY'
               AND list_has_all(['VARCHAR'], json_type(document, '$.dataframe_split.columns[*]'))
               AND list_has_all(['ARRAY'], json_type(document, '$.dataframe_split.data[*]')),
               false) AS well_formed,
           list_transform(lines, lambda line: len(line) <> len(names)) AS is_ragged
    FROM (SELECT DISTINCT *, {strict_json("payload")} AS document FROM requests))"""

NUMBER_TYPES = "['BIGINT', 'UBIGINT', 'DOUBLE']"


def payload_number(name: str) -> str:
    cell = f"line[list_position(names, '{name}')]"
    return f"CASE WHEN json_type({cell}) IN {NUMBER_TYPES} THEN {cell}::DOUBLE END"


BATCH_ROWS = """
batch_rows AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY measurement_id) AS place,
           count(*) OVER (PARTITION BY request_id) AS batch_size
    FROM (SELECT DISTINCT * FROM measurements WHERE request_id IS NOT NULL))"""

ROUTES = f"""
routes AS (
    SELECT request_id, created_at, n_rows, endpoint, model_id
    FROM (SELECT DISTINCT request_id, created_at, n_rows, {ENDPOINT} AS endpoint FROM requests)
    LEFT JOIN models ON endpoint = endpoint_name AND published_at <= created_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY published_at DESC, model_id DESC) = 1)"""

CALLS = f"""{ROUTES},
calls AS (
    SELECT DISTINCT replies.*, n_rows, coalesce(endpoint, '') AS endpoint
    FROM replies LEFT JOIN routes USING (request_id))"""

NEWEST_MODEL = "(SELECT max(model_id) FROM models)"

# Traverses each tree for each row. Requires WITH RECURSIVE and ``inputs(id, model_id, <measures>)``.
LEAF_PROBABILITIES = f"""
nodes AS (
    SELECT model_id, tree_no, generate_subscripts(nodes, 1) - 1 AS node_no,
           unnest(nodes, max_depth := 2)
    FROM model_trees),
vectors AS (
    SELECT id, model_id, list_transform(
        signature, lambda name: [{MEASURE_LIST}][list_position({MEASURE_NAMES}, name)]) AS vector
    FROM inputs JOIN models USING (model_id)
    WHERE list_bool_and(list_transform(vector, lambda x: coalesce(isfinite(x), false)))),
walk AS (
    SELECT id, model_id, vector, tree_no, 0 AS node_no
    FROM vectors JOIN model_trees USING (model_id)
    UNION ALL
    SELECT id, model_id, vector, tree_no,
           CASE WHEN vector[feature + 1] <= threshold THEN left_node ELSE right_node END
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE feature IS NOT NULL),
leaf_shares AS (
    SELECT id, model_id, tree_no, generate_subscripts(counts, 1) AS class_no,
           unnest(counts) / list_sum(counts) AS share
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE feature IS NULL)"""

STORED_PREDICTIONS = f"""{LEAF_PROBABILITIES},
class_shares AS (
    SELECT id, model_id, class_no, avg(share) AS probability,
           max(avg(share)) OVER (PARTITION BY id, model_id) AS confidence
    FROM leaf_shares GROUP BY id, model_id, class_no),
stored AS (
    SELECT id, model_id, classes[winner] AS prediction, confidence, probabilities
    FROM (SELECT id, model_id, confidence, list(probability ORDER BY class_no) AS probabilities,
                 min(class_no) FILTER (probability >= confidence - 1e-9) AS winner
          FROM class_shares GROUP BY id, model_id, confidence)
    JOIN models USING (model_id))"""


def scores_by(group_by: str) -> str:
    """Build CTEs ``class_scores`` and ``scores`` from ``scored(<group_by>, species, prediction)``."""
    return f"""
class_scores AS (
    SELECT {group_by}, label, count(*) FILTER (is_true) AS support,
           count(*) FILTER (NOT is_true) AS predicted,
           count(*) FILTER (is_true AND is_right) AS correct,
           coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
           coalesce(correct / nullif(support, 0), 0) AS recall_score,
           2 * correct / (support + predicted) AS f1_score
    FROM (SELECT {group_by}, species = prediction AS is_right,
                 unnest([species, prediction]) AS label, unnest([true, false]) AS is_true
          FROM scored)
    GROUP BY {group_by}, label),
scores AS (
    SELECT {group_by}, sum(support)::BIGINT AS n_rows, sum(correct)::BIGINT AS n_correct,
           n_correct / n_rows AS accuracy,
           sum(precision_score * support) / n_rows AS precision_weighted,
           sum(recall_score * support) / n_rows AS recall_weighted,
           sum(f1_score * support) / n_rows AS f1_weighted
    FROM class_scores GROUP BY {group_by})"""


def unpivot_finite_values(table: str, id_cols: str) -> str:
    names = list(MEASURE_COLUMNS)
    return f"""(
    FROM (SELECT {id_cols}, unnest({names}) AS feature, unnest([{MEASURE_LIST}]) AS value
          FROM (SELECT DISTINCT * FROM {table}))
    WHERE isfinite(value))"""


def metric(name: str) -> str:
    return f"CASE WHEN isfinite(metrics['{name}']) THEN metrics['{name}'] END"


COMPARABLE_RUNS = f"""
comparable AS (
    SELECT *, params['dataset_version'] AS dataset_version, {metric("test_f1_weighted")} AS f1
    FROM runs WHERE status = 'FINISHED' AND params['dataset_version'] IS NOT NULL)"""

BEST_RUN_ORDER = "ORDER BY f1 DESC, started_at, run_id"
