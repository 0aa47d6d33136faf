"""Column selection and inference of column roles for modelling. Column names match case-insensitively."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowlens.functions.sql import quote_identifier
from flowlens.schema import LABEL

NUMERIC_TYPES = ("int", "bigint", "float", "double")


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"the input lacks these columns: {', '.join(columns)}")
        self.columns = list(columns)


class ColumnRoles(NamedTuple):
    """Column names grouped by their role in a model."""

    label: str | None
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    unused: tuple[str, ...]


def _find(df: DataFrame, columns: Iterable[str]) -> dict[str, str | None]:
    """Resolve each requested name case-insensitively to the actual column name, or None if it is missing."""
    actual_names = {column.lower(): column for column in reversed(df.columns)}
    return {column: actual_names.get(column.lower()) for column in columns}


def _alias_expr(actual: str, requested: str) -> str:
    return (
        quote_identifier(actual)
        if actual == requested
        else f"{quote_identifier(actual)} AS {quote_identifier(requested)}"
    )


def select_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns that exist, using the requested order and casing."""
    resolved_names = _find(df, columns)
    return df.selectExpr(
        *(
            _alias_expr(actual, requested)
            for requested, actual in resolved_names.items()
            if actual
        )
    )


def select_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, or raise ``MissingColumnsError`` listing all that are missing."""
    missing_columns = [
        requested for requested, actual in _find(df, columns).items() if not actual
    ]
    if missing_columns:
        raise MissingColumnsError(missing_columns)
    return select_present(df, columns)


def select_or_null(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the given columns, adding any missing ones as nulls of the specified type."""
    return df.selectExpr(
        *(
            (
                _alias_expr(actual, requested)
                if actual
                else f"CAST(NULL AS {column_types[requested]}) AS {quote_identifier(requested)}"
            )
            for requested, actual in _find(df, column_types).items()
        )
    )


def infer_column_roles(df: DataFrame, keys: Sequence[str] = ()) -> ColumnRoles:
    """Infer roles from data types: strings are categorical, numbers are numeric, and keys and other types are unused."""
    label = _find(df, [LABEL])[LABEL]
    column_types = {
        column: data_type
        for column, data_type in df.dtypes
        if column != label and column not in keys
    }
    categorical = tuple(
        column for column, data_type in column_types.items() if data_type == "string"
    )
    numeric = tuple(
        column
        for column, data_type in column_types.items()
        if data_type in NUMERIC_TYPES
    )
    unused = tuple(
        column for column in df.columns if column not in (label, *categorical, *numeric)
    )
    return ColumnRoles(label, categorical, numeric, unused)
