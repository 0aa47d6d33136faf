"""JSON message encoding and decoding. A message is a row whose binary ``value`` should be one UTF-8 JSON object."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.functions import json_text
from flowlens.functions.sql import (
    quote_identifiers,
    with_pushdown_barrier,
    quote_identifier,
)
from flowlens.operators.columns import select_or_null
from flowlens.schema import FEATURES, FLOW_TYPES, LABEL

# The schema of a plain record, and the JSON key that flow producers use for the ground-truth label.
RECORD_FIELDS = {"id": "int", "value": "string"}
LABEL_KEY = "Label"

# Field types that accept any JSON value.
_PERMISSIVE_TYPES = ("string", "variant")


def encode_messages(
    df: DataFrame, fields: Sequence[str] | None = None, id_column: str = "flow_id"
) -> DataFrame:
    """Serialize each row to ``message_id`` and ``value``, a JSON object of the given fields (all columns by default).

    Null values and fields missing from the DataFrame are written as explicit JSON nulls.
    """
    fields = list(df.columns if fields is None else fields)
    json_expr = f"to_json(struct({', '.join(quote_identifiers(fields))}), map('ignoreNullFields', 'false'))"
    return select_or_null(df, dict.fromkeys([id_column, *fields], "string")).selectExpr(
        f"bigint({quote_identifier(id_column)}) AS message_id",
        f"binary({json_expr}) AS value",
    )


def decode_messages(messages: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Replace ``value`` with ``is_corrupt`` and one column for each of the given top-level fields.

    A value is corrupt unless it is exactly one UTF-8 JSON object; all fields of a corrupt value are null. Keys are
    case-sensitive, and the last occurrence of a duplicate key is used. A numeric field is null unless it holds a
    number of its type. A string field returns non-string JSON as compact text, preserving its number literals.

    Typical messages are parsed once. Only nested or invalid messages fall back to slower, strict parsing.
    """
    passthrough_columns = quote_identifiers(
        column for column in messages.columns if column != "value"
    )
    validated_expr = f"""CASE
        WHEN _parsed.{json_text.PARSE_ERROR} IS NULL AND {json_text.is_simple_json("_json")} THEN _parsed
        WHEN {json_text.is_single_object("_json")} THEN {json_text.parse_numbers_strictly("_json", field_types)} END"""

    def build_field_expr(name: str, data_type: str) -> str:
        if data_type not in _PERMISSIVE_TYPES:
            return f"_checked.{quote_identifier(name)}"
        value_expr = f"_parsed.{quote_identifier(name)}"
        if data_type == "string":
            value_expr = json_text.preserve_number_literals(value_expr, "_json", name)
        return f"IF(_checked IS NULL, NULL, {value_expr}) AS {quote_identifier(name)}"

    return (
        messages.selectExpr(
            *passthrough_columns, "try_validate_utf8(string(value)) AS _json"
        )
        .selectExpr("*", f"{json_text.parse_object('_json', field_types)} AS _parsed")
        .selectExpr(
            *passthrough_columns,
            "_json",
            with_pushdown_barrier(
                "_parsed AS _parsed", f"{validated_expr} AS _checked"
            ),
        )
        .selectExpr(
            *passthrough_columns,
            "_checked IS NULL AS is_corrupt",
            *(build_field_expr(*item) for item in field_types.items()),
        )
    )


def get_decoded_types(fields: Sequence[str]) -> dict[str, str]:
    """Return the decoded type of each flow message field. Features are doubles so that both 6 and 6.0 parse."""
    return {
        field: "double" if field in FEATURES else FLOW_TYPES.get(field, "string")
        for field in fields
    }


def decode_flow_messages(
    messages: DataFrame, features: Sequence[str] = FEATURES, extra: Sequence[str] = ()
) -> DataFrame:
    """Decode flow messages into ``is_corrupt``, the features as doubles, ``label`` and any ``extra`` flow columns.

    Missing values are not imputed. NaN and infinities parse as numbers, quoted or not. String fields are null
    unless the value is a JSON string.
    """
    field_types = get_decoded_types([*features, LABEL_KEY, *extra])
    string_fields = [
        field for field, data_type in field_types.items() if data_type == "string"
    ]
    return (
        decode_messages(messages, field_types | dict.fromkeys(string_fields, "variant"))
        .withColumns(
            {
                field: expr(json_text.variant_string(quote_identifier(field)))
                for field in string_fields
            }
        )
        .withColumnRenamed(LABEL_KEY, LABEL)
    )
