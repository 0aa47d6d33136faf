"""SQL expressions for parsing individual CSV lines and inferring field types.

Fields are comma-delimited and never trimmed. A field that starts with a double quote is quoted and may contain
commas and escaped (doubled) quotes. Anywhere else, a quote is a literal character.
"""

from flowlens.functions.sql import text

_QUOTED_PART = r'"((?:[^"]++|"")*+)'
_CLOSED_FIELD = rf'(?:{_QUOTED_PART}"|(?!"))[^,]*+'
# Matches a field and its leading comma. An unterminated quote consumes the rest of the line.
_NEXT_FIELD = rf',(?:{_QUOTED_PART}"?)?+([^,]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)
_BOOLEAN = r"(?i)\A(?:true|false)\z"

# Candidate types from narrowest to widest, each mapped to the bit that flags an incompatible value.
_TYPE_MISMATCH_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}


def split_fields(line: str) -> str:
    """Split a CSV line into an array of unquoted fields."""
    quoted_parts, unquoted_parts = (
        f"regexp_extract_all(concat(',', {line}), {text(_NEXT_FIELD)}, {group})"
        for group in (1, 2)
    )
    fields = f"""zip_with({quoted_parts}, {unquoted_parts}, (inside, rest) -> replace(inside, '""', '"') || rest)"""
    return f"""IF(contains({line}, '"'), {fields}, split({line}, ',', -1))"""


def has_open_quote(line: str) -> str:
    """Check whether a line ends inside a quoted field."""
    line_pattern = text(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")
    return f"""(contains({line}, '"') AND NOT {line} RLIKE {line_pattern})"""


def to_number(field: str) -> str:
    """Parse a decimal, NaN or infinity as a double, or return null. A plain cast also accepts ``1d`` and ``inf``."""
    return f"IF({field} RLIKE {text(_NUMBER)}, try_cast({field} AS double), NULL)"


def misfits(field: str) -> str:
    """Return a bitmask of the types incompatible with a non-empty field. Aggregate it per column with ``bit_or``."""

    def mismatch_mask(*compatible_types: str) -> int:
        return sum(
            bit
            for data_type, bit in _TYPE_MISMATCH_BITS.items()
            if data_type not in compatible_types
        )

    return f"""CASE
        WHEN {field} RLIKE {text(_INTEGER)} THEN CASE
            WHEN octet_length({field}) < 10 OR try_cast({field} AS int) IS NOT NULL
                THEN {mismatch_mask("int", "bigint", "double")}
            WHEN try_cast({field} AS bigint) IS NOT NULL THEN {mismatch_mask("bigint", "double")}
            ELSE {mismatch_mask("double")} END
        WHEN {field} RLIKE {text(_NUMBER)} THEN {mismatch_mask("double")}
        WHEN {field} RLIKE {text(_BOOLEAN)} THEN {mismatch_mask("boolean")}
        ELSE {mismatch_mask()} END"""


def infer_narrowest_type(mismatch_mask: str) -> str:
    """Return the name of the narrowest type that fits every value in a column, or ``string`` if it has no values."""
    cases = " ".join(
        f"WHEN ({mismatch_mask} & {bit}) = 0 THEN '{name}'"
        for name, bit in _TYPE_MISMATCH_BITS.items()
    )
    return f"CASE {cases} ELSE 'string' END"
