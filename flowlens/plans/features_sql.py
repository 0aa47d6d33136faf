"""The encoding and scaling queries in DuckDB SQL."""

from flowlens.plans.cleaning_sql import (
    CLEAN_FLOWS,
    FEATURE_NAMES,
    FEATURE_VALUES,
    FINITE_FLOWS,
    MISSING_FEATURE_COUNT,
    TRAINING_FLOWS,
    BINARY_LABEL,
)
from flowlens.schema import FEATURES


def _category_index_sql(table: str, column: str) -> str:
    return f"""(
        SELECT '{column}' AS column_name, {column} AS category, count(*) AS flow_count,
            (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INT AS idx
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"""


def _join_application_index_sql(table: str) -> str:
    return f"{table} JOIN {_category_index_sql(table, 'application_name')} ON category = application_name"


def _scaled(column: str) -> str:
    has_variance = f"min({column}) OVER () < max({column}) OVER ()"
    return f"CASE WHEN {has_variance} THEN {column} / stddev_samp({column}) OVER () ELSE 0 END"


STRING_INDEX_SQL = " UNION ALL ".join(
    _category_index_sql("flows", column)
    for column in ("application_name", "requested_server_name", "user_agent")
)
STRING_INDEX_KEEP_SQL = f"""
    WITH known AS {_category_index_sql("labelled_flows", "application_name")}
    SELECT flow_id, application_name, coalesce(idx, (SELECT count(*) FROM known))::INT AS application_name_idx,
        idx IS NULL AS is_unseen
    FROM flows LEFT JOIN known ON category = application_name"""
LABEL_INDEX_SQL = f"""
    WITH kept AS (SELECT flow_id, {BINARY_LABEL} AS label FROM labelled_flows WHERE {MISSING_FEATURE_COUNT} = 0)
    SELECT flow_id, label, idx::DOUBLE AS label_idx FROM kept JOIN {_category_index_sql("kept", "label")} ON category = label"""
ASSEMBLE_FEATURES_SQL = f"""
    SELECT flow_id, list_prepend(idx::DOUBLE, {FEATURE_VALUES}) AS features FROM {_join_application_index_sql(CLEAN_FLOWS)}"""
SCALER_STATISTICS_SQL = f"""
    SELECT (list_position({FEATURE_NAMES}, feature) - 1)::INT AS slot, feature, count(*) AS value_count,
        avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_samp(x) ELSE 0 END AS deviation,
        min(x) = max(x) AS is_constant
    FROM (SELECT unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES}) AS x FROM {TRAINING_FLOWS})
    GROUP BY feature"""
STANDARD_SCALE_SQL = f"""
    SELECT flow_id, {_scaled("idx")} AS application_name_idx_scaled,
        {", ".join(f"{_scaled(feature)} AS {feature}_scaled" for feature in FEATURES)}
    FROM {_join_application_index_sql(FINITE_FLOWS)}"""
