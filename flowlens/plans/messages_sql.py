"""The message-decoding queries in DuckDB SQL."""

from flowlens.plans.cleaning_sql import ALL_FEATURES, MISSING_FEATURE_COUNT
from flowlens.schema import FEATURES, FEATURE_DEFAULTS


def parse_members_sql(table: str) -> str:
    """Build SQL that parses JSON messages, adding ``is_corrupt`` and ``members`` columns.

    ``members`` maps each key to its value's JSON type and text. Duplicate keys keep their last value.
    """
    return f"""(
    WITH texts AS (
        SELECT *, try(decode(value)) AS body FROM {table}
    ), objects AS (
        SELECT * EXCLUDE (value, body),
            CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]') THEN body END AS object
        FROM texts
    ), last_values AS (
        SELECT message_id, member.key, arg_max({{'kind': member.type, 'text': member.value ->> '$'}}, member.id) AS held
        FROM objects, json_each(object) AS member GROUP BY ALL)
    SELECT objects.*, object IS NULL AS is_corrupt, members
    FROM objects LEFT JOIN (
        SELECT message_id, map_from_entries(list((key, held))) AS members FROM last_values GROUP BY message_id
    ) USING (message_id))"""


def _numeric_field_sql(key: str) -> str:
    return f"""CASE WHEN members['{key}'].kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR members['{key}'].text IN ('NaN', 'Infinity', '-Infinity') THEN members['{key}'].text::DOUBLE END"""


def fill_features_sql(table: str) -> str:
    """Build SQL that fills null or NaN features with defaults and counts them in ``n_filled``."""
    fill_exprs = ", ".join(
        f"coalesce(nullif({feature}::DOUBLE, 'NaN'::DOUBLE), {default}) AS {feature}"
        for feature, default in FEATURE_DEFAULTS.items()
    )
    return f"(SELECT * REPLACE ({fill_exprs}) FROM (SELECT *, {MISSING_FEATURE_COUNT}::INT AS n_filled FROM {table}))"


DECODED_MESSAGES = f"""(
    SELECT *, {", ".join(f"{_numeric_field_sql(feature)} AS {feature}" for feature in FEATURES)},
        CASE WHEN members['Label'].kind = 'VARCHAR' THEN members['Label'].text END AS label
    FROM {parse_members_sql("flow_messages")})"""
FILLED_MESSAGES = f"(SELECT * REPLACE (coalesce(label, 'unknown') AS label) FROM {fill_features_sql(DECODED_MESSAGES)})"

JSON_DECODE_FLOWS_SQL = (
    f"SELECT message_id, is_corrupt, {ALL_FEATURES}, label FROM {DECODED_MESSAGES}"
)
FILL_DEFAULTS_SQL = (
    f"SELECT message_id, n_filled, {ALL_FEATURES}, label FROM {FILLED_MESSAGES}"
)
