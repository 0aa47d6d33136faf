"""Quoting helpers and combinators for Spark SQL expressions.

Most transformations apply the same expression to 42 columns. Passing it as a SQL string takes one JVM call per
column, whereas ``Column`` objects take dozens, adding about a second to each transformation.
"""

import math
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase


def quote_identifier(column: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + column.replace("`", "``") + "`"


def quote_identifiers(columns: Iterable[str]) -> list[str]:
    return [quote_identifier(column) for column in columns]


def text(value: str) -> str:
    """Build a SQL string literal, also escaping ``${...}`` to prevent Spark variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def double(value: float) -> str:
    """Build a SQL double literal without losing precision."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def array_of_strings(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"array({', '.join(map(text, values))})"


def array_of_doubles(expressions: Iterable[str]) -> str:
    return f"array({', '.join(f'double({expression})' for expression in expressions)})"


def ascii_lower(value: str) -> str:
    """Lowercase ASCII letters without ``lower``, which spends seconds building Unicode tables on each executor."""
    return f"translate({value}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _join_balanced(terms: list[str], operator: str, identity: str) -> str:
    """Combine terms into a balanced expression tree to limit nesting depth for the analyzer."""
    if len(terms) <= 1:
        return f"({terms[0]})" if terms else identity
    middle = len(terms) // 2
    left = _join_balanced(terms[:middle], operator, identity)
    right = _join_balanced(terms[middle:], operator, identity)
    return f"({left} {operator} {right})"


def all_of(conditions: Iterable[str]) -> str:
    return _join_balanced(list(conditions), "AND", "true")


def any_of(conditions: Iterable[str]) -> str:
    return _join_balanced(list(conditions), "OR", "false")


def sum_of(terms: Iterable[str]) -> str:
    return _join_balanced(list(terms), "+", "0")


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row."""
    return sum_of(f"IF({condition}, 1, 0)" for condition in conditions)


def with_pushdown_barrier(*aliased_expressions: str, where: str | None = None) -> str:
    """Evaluate aliased expressions (``... AS name``) once for each row that matches ``where``.

    Predicate pushdown inlines projected expressions into the filter. This repeats a parse for every field
    reference, and the copies multiply across chained projections. Spark cannot push a filter on a generator's
    output below the generator, so this wraps the expressions in a single-row generator.
    """
    row_array = f"array(struct({', '.join(aliased_expressions)}))"
    return (
        f"inline(IF({where}, {row_array}, NULL))" if where else f"inline({row_array})"
    )
