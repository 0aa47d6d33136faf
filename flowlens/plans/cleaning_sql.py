"""DuckDB SQL equivalents of the cleaning queries, plus cleaning rules shared with the other SQL modules."""

from flowlens.schema import FEATURES, MODEL_COLUMNS

ALL_FEATURES = ", ".join(FEATURES)
FEATURE_NAMES = f"[{', '.join(repr(feature) for feature in FEATURES)}]"
FEATURE_VALUES = f"[{', '.join(f'{feature}::DOUBLE' for feature in FEATURES)}]"
BINARY_LABEL = "CASE WHEN label = 'BENIGN' THEN 'BENIGN' ELSE 'ANOMALY' END"

MISSING_FEATURE_COUNT = f"len([x FOR x IN {FEATURE_VALUES} IF x IS NULL OR isnan(x)])"
ALL_FINITE = f"len([x FOR x IN {FEATURE_VALUES} IF isfinite(x)]) = {len(FEATURES)}"


def _is_missing_text_sql(column: str) -> str:
    return f"({column} IS NULL OR lower(trim({column}, ' ')) = 'nan')"


def _cleaning_counts_sql(table_name: str, text_column: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, count(*) AS total_rows,
        count(*) FILTER (WHERE {MISSING_FEATURE_COUNT} = 0 AND {text_column} IS NOT NULL) AS non_missing_rows,
        count(*) FILTER (WHERE {MISSING_FEATURE_COUNT} = 0 AND NOT {_is_missing_text_sql(text_column)}) AS complete_rows,
        count(*) FILTER (WHERE {ALL_FINITE} AND NOT {_is_missing_text_sql(text_column)}) AS finite_rows
    FROM {table_name}"""


CLEAN_FLOWS = f"(SELECT * FROM flows WHERE application_name IS NOT NULL AND {MISSING_FEATURE_COUNT} = 0)"
FINITE_FLOWS = (
    f"(SELECT * FROM flows WHERE application_name IS NOT NULL AND {ALL_FINITE})"
)
IS_VALID_FOR_TRAINING = f"({ALL_FINITE} AND NOT {_is_missing_text_sql('label')})"
TRAINING_FLOWS = f"(SELECT * FROM labelled_flows WHERE {IS_VALID_FOR_TRAINING})"

MISSING_ROWS_SQL = f"""
    SELECT flow_id, {", ".join(MODEL_COLUMNS)},
        ({MISSING_FEATURE_COUNT} + {_is_missing_text_sql("application_name")}::INT)::INT AS n_missing
    FROM flows WHERE n_missing > 0"""
DROP_MISSING_SQL = f"SELECT flow_id, {', '.join(MODEL_COLUMNS)} FROM {CLEAN_FLOWS}"
COMPLETE_ROWS_SQL = f"""
    SELECT flow_id, {ALL_FEATURES}, label FROM labelled_flows
    WHERE {MISSING_FEATURE_COUNT} = 0 AND NOT {_is_missing_text_sql("label")}"""
MISSING_BY_COLUMN_SQL = f"""
    WITH cells AS (
        SELECT {MISSING_FEATURE_COUNT} + {_is_missing_text_sql("label")}::INT AS n_missing,
            unnest(list_append({FEATURE_NAMES}, 'label')) AS column_name,
            unnest(list_append({FEATURE_VALUES},
                CASE WHEN label IS NULL THEN NULL WHEN {_is_missing_text_sql("label")} THEN 'NaN'::DOUBLE ELSE 0 END)) AS x
        FROM labelled_flows)
    SELECT column_name, count(*) AS total_rows, count(*) - count(x) AS null_rows,
        count(*) FILTER (WHERE isnan(x)) AS nan_rows, count(*) FILTER (WHERE isinf(x)) AS infinite_rows,
        count(*) FILTER (WHERE n_missing = 1 AND (x IS NULL OR isnan(x))) AS sole_cause_rows
    FROM cells GROUP BY column_name"""
CLEANING_ROW_COUNTS_SQL = f"{_cleaning_counts_sql('flows', 'application_name')} UNION ALL {_cleaning_counts_sql('labelled_flows', 'label')}"
BINARIZE_LABEL_SQL = f"SELECT flow_id, label AS original_label, {BINARY_LABEL} AS label FROM labelled_flows"
