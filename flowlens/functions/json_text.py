"""SQL expressions for strict parsing of JSON objects.

``from_json`` alone is too lenient to validate messages. It ignores trailing content after the first object,
accepts ``+INF`` and similar tokens as numbers, and keeps the earlier value when a duplicate key has a value of
the wrong type. These expressions handle those cases.
"""

from collections.abc import Mapping

from flowlens.functions.sql import quote_identifier, text
from flowlens.schema import to_ddl

# Corrupt-record field, set by ``parse_object`` when the input or one of its values cannot be parsed.
PARSE_ERROR = "_parse_error"

_OPTIONS = (
    f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '{PARSE_ERROR}')"
)
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches up to and including the next key. Anchoring at the previous match avoids starting inside a string.
_UP_TO_KEY = rf'\G((?:[^"]++|{_STRING}(?!\s*+:))*+)({_STRING})'
_UP_TO_NUMBER = (
    rf'\G((?:[^"0-9NI-]++|{_STRING})*+)(-?+(?:[0-9][0-9.eE+-]*+|Infinity)|NaN)'
)
_MAY_CONTAIN_NUMBERS = r'\A[-0-9"\[{]'
_NONSTANDARD_INFINITY = r"(?:[+-]INF|\+Infinity)"


def parse_object(json: str, fields: Mapping[str, str]) -> str:
    """Parse the given top-level fields into a struct. A type mismatch nulls only the affected field."""
    return f"from_json({json}, {text(_build_parse_schema(fields))}, {_OPTIONS})"


def object_keys(json: str) -> str:
    """Return the top-level keys. Unlike ``json_object_keys``, this accepts unquoted NaN and Infinity."""
    return f"map_keys(from_json({json}, 'map<string, string>', {_OPTIONS}))"


def is_simple_json(json: str) -> str:
    """Cheaply rule out the trailing content and nonstandard infinities that ``parse_object`` silently accepts.

    If the only closing brace is the last byte, nothing can follow the first object.
    """
    without_last_byte = (
        f"string(substring(binary({json}), 1, octet_length({json}) - 1))"
    )
    return f"(endswith({json}, '}}') AND NOT contains({without_last_byte}, '}}') AND NOT {_may_contain_nonstandard_infinity(json)})"


def is_single_object(json: str) -> str:
    """Check whether the input is exactly one JSON object.

    The input is wrapped in an array, followed by its MD5 digest as a sentinel. The digest is the second element only
    if the input is one complete value, and an input cannot forge this by embedding its own digest.
    """
    wrapped_json = f"""concat('[', {json}, ',"', md5({json}), '"]')"""
    without_strings = f"regexp_replace({json}, {text(_STRING)}, '')"
    object_start_pattern = text(r"\A\s*+\{")
    return (
        f"({json} RLIKE {object_start_pattern}"
        f" AND get(from_json({wrapped_json}, 'array<string>', {_OPTIONS}), 1) = md5({json})"
        f" AND NOT ({_may_contain_nonstandard_infinity(json)} AND {without_strings} RLIKE {text(_NONSTANDARD_INFINITY)}))"
    )


def parse_numbers_strictly(json: str, fields: Mapping[str, str]) -> str:
    """Parse like ``parse_object``, but set a numeric field to null unless the last value for its key is a number.

    A null entry with the same key is inserted before each member to reset any value from an earlier duplicate key.
    This also modifies nested values, so use only the numeric fields of the result.
    """
    with_null_resets = f"regexp_replace({json}, {text(_UP_TO_KEY)}, '$1$2:null,$2')"
    quoted_infinity_pattern = text(rf':\s*+"{_NONSTANDARD_INFINITY}"')
    # Parse variant fields as strings because variants do not allow duplicate keys.
    parse_fields = {
        name: "string" if data_type == "variant" else data_type
        for name, data_type in fields.items()
    }
    parsed = parse_object(
        f"regexp_replace({with_null_resets}, {quoted_infinity_pattern}, ':null')",
        parse_fields,
    )
    return f"CAST({parsed} AS struct<{_build_parse_schema(fields)}>)"


def preserve_number_literals(value: str, json: str, field_name: str) -> str:
    """Return the string field ``field_name``, initially parsed as ``value``, with its original numeric literals.

    Spark round-trips decimals through a double and quotes NaN. If the value may not have been a JSON string, the
    input is therefore reparsed with each number quoted and enclosed in markers built from the input's digest. The
    added quotes and markers are then stripped.
    """
    marker = f"md5({json})"
    marked_json = f"""regexp_replace({json}, {text(_UP_TO_NUMBER)}, '$1"<' || {marker} || '$2>' || {marker} || '"')"""
    reparsed_value = f"{parse_object(marked_json, {field_name: 'string'})}.{quote_identifier(field_name)}"
    restored_value = f"""regexp_replace({reparsed_value}, '"?<' || {marker} || '|>' || {marker} || '"?', '')"""
    return f"IF({value} RLIKE {text(_MAY_CONTAIN_NUMBERS)}, {restored_value}, {value})"


def variant_string(value: str) -> str:
    """Return the value of a ``variant`` field if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def _build_parse_schema(fields: Mapping[str, str]) -> str:
    return to_ddl({**fields, PARSE_ERROR: "string"})


def _may_contain_nonstandard_infinity(json: str) -> str:
    return f"(contains({json}, 'INF') OR contains({json}, '+Inf'))"
