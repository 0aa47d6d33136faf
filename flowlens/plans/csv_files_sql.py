"""DuckDB SQL equivalents of the CSV queries."""

from flowlens.plans.cleaning_sql import FEATURE_NAMES, IS_VALID_FOR_TRAINING
from flowlens.schema import FEATURES

_FIELD = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity"
_TEXT_COLUMNS = (
    "src_ip",
    "dst_ip",
    "application_name",
    "requested_server_name",
    "user_agent",
)

CSV_LINES = f"""
    WITH split AS (
        SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',({_FIELD})', 1)] AS fields
        FROM flow_csv_lines
    ), headers AS (
        SELECT file_id, line_text AS header_text, fields AS names, [lower(f) FOR f IN fields] AS lower_names
        FROM split WHERE line_no = 1
    ), data_lines AS (
        SELECT *, len(fields) != len(names) OR NOT regexp_full_match(',' || line_text, '(,{_FIELD})+') AS is_malformed
        FROM split JOIN headers USING (file_id) WHERE line_text NOT IN ('', header_text))"""


def _text_field_sql(column: str) -> str:
    return f"CASE WHEN NOT is_malformed THEN nullif(fields[list_position(lower_names, '{column}')], '') END"


def _numeric_field_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({_text_field_sql(column)}, '{_NUMBER}') THEN try_cast({_text_field_sql(column)} AS DOUBLE) END"


def _all_integers_sql(data_type: str) -> str:
    return f"bool_and(regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS {data_type}) IS NOT NULL)"


IS_NUMBER = f"regexp_full_match(field, '{_NUMBER}')"
FIELD_TYPE = f"""CASE
    WHEN {_all_integers_sql("INT")} THEN 'int'
    WHEN {_all_integers_sql("BIGINT")} THEN 'bigint'
    WHEN bool_and({IS_NUMBER}) THEN 'double'
    WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean' END"""

CSV_SCAN_FLOWS_SQL = f"""{CSV_LINES}
    SELECT line_id, file_id, is_malformed, {", ".join(f"{_numeric_field_sql(feature)} AS {feature}" for feature in FEATURES)},
        {_text_field_sql("application_name")} AS application_name, {_text_field_sql("label")} AS label
    FROM data_lines"""
CSV_EXCLUDED_LINE_COUNTS_SQL = f"""
    SELECT file_id, count(*) FILTER (WHERE {IS_VALID_FOR_TRAINING}) AS training_lines,
        count(*) FILTER (WHERE NOT is_malformed) - training_lines AS incomplete_lines,
        count(*) FILTER (WHERE is_malformed) AS malformed_lines
    FROM ({CSV_SCAN_FLOWS_SQL}) GROUP BY file_id"""
CSV_INFER_SCHEMA_SQL = f"""{CSV_LINES}, cells AS (
        SELECT file_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM data_lines WHERE NOT is_malformed
    ), seen AS (
        SELECT file_id, place, count(*) AS filled_values, {FIELD_TYPE} AS data_type
        FROM cells WHERE field != '' GROUP BY file_id, place)
    SELECT file_id, (place - 1)::INT AS position, column_name, coalesce(data_type, 'string') AS data_type,
        coalesce(filled_values, 0) AS filled_values
    FROM (SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM headers)
    LEFT JOIN seen USING (file_id, place)"""
COLUMN_ROLES_SQL = f"""
    WITH roles AS (
        SELECT * EXCLUDE (filled_values), CASE
            WHEN lower(column_name) = 'label' THEN 'label' WHEN data_type = 'string' THEN 'categorical'
            WHEN data_type = 'boolean' THEN 'unused' ELSE 'numeric' END AS role
        FROM ({CSV_INFER_SCHEMA_SQL}))
    SELECT *, CASE WHEN role IN ('categorical', 'numeric') THEN row_number() OVER (
        PARTITION BY file_id, role IN ('categorical', 'numeric') ORDER BY role, "position") - 1 END::INT AS slot
    FROM roles"""
CHECK_REQUIRED_COLUMNS_SQL = f"""{CSV_LINES}, files AS (
        SELECT file_id, other_lines, coalesce(lower_names, []) AS found
        FROM (SELECT file_id, count(*) FILTER (WHERE line_no != 1) AS other_lines FROM split GROUP BY file_id)
        LEFT JOIN headers USING (file_id))
    SELECT file_id, ({len(FEATURES)} - len(lacking))::INT AS present_features,
        coalesce(array_to_string(lacking, ','), '') AS missing_features, list_contains(found, 'label') AS has_label,
        len(lacking) = 0 AND list_contains(found, 'application_name') AS strict_ok,
        has_label AND present_features > 0 AS trainable, other_lines
    FROM (SELECT *, [f FOR f IN {FEATURE_NAMES} IF NOT list_contains(found, f)] AS lacking FROM files)"""
FLOW_EXPORT_SQL = f"""
    SELECT * REPLACE ({", ".join(f"nullif({column}, '') AS {column}" for column in _TEXT_COLUMNS)}) FROM flows"""
