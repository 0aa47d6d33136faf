"""Type-aware SQL predicates for missing and non-finite values. They never evaluate to null."""

from flowlens.functions.sql import quote_identifier, text

FLOATING_TYPES = ("float", "double")

_NAN_PATTERN = r"(?i)\A *+nan *+\z"


def is_nan(column: str, data_type: str) -> str:
    """Check for a floating-point NaN or the string "NaN" in any case, as found in DataFrame CSV exports."""
    if data_type in FLOATING_TYPES:
        return f"isnan({quote_identifier(column)})"
    if data_type == "string":
        return f"(({quote_identifier(column)} RLIKE {text(_NAN_PATTERN)}) IS TRUE)"
    return "false"


def is_infinite(column: str, data_type: str) -> str:
    return (
        f"(abs({quote_identifier(column)}) <=> double('inf'))"
        if data_type in FLOATING_TYPES
        else "false"
    )


def is_missing(column: str, data_type: str) -> str:
    """Check for null or NaN. Empty strings and infinities do not count as missing."""
    return f"({quote_identifier(column)} IS NULL OR {is_nan(column, data_type)})"


def is_finite(column: str, data_type: str) -> str:
    """Check that a value is neither missing nor infinite."""
    if data_type in FLOATING_TYPES:
        # Spark orders NaN above infinity, so one comparison rules out both.
        return f"({quote_identifier(column)} IS NOT NULL AND abs({quote_identifier(column)}) < double('inf'))"
    return f"(NOT {is_missing(column, data_type)})"
