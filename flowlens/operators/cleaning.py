"""Missing-value detection, filtering and imputation, plus label binarization.

There are three increasingly strict filters. ``drop_missing`` drops rows with nulls or floating-point NaN,
``complete_rows`` also drops rows with NaN strings, and ``finite_rows`` also drops rows with infinities.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.functions.missing import is_finite, is_missing
from flowlens.functions.sql import (
    all_of,
    quote_identifiers,
    any_of,
    count_true,
    double,
    quote_identifier,
    text,
)
from flowlens.schema import ANOMALY, BENIGN, FEATURE_DEFAULTS, LABEL, UNKNOWN_LABEL


def build_column_conditions(
    df: DataFrame, predicate: Callable[[str, str], str], columns: Sequence[str] | None
) -> list[str]:
    """Build a SQL condition for each column (all columns if None) using a ``functions.missing`` predicate."""
    column_types = dict(df.dtypes)
    return [
        predicate(column, column_types[column])
        for column in (column_types if columns is None else columns)
    ]


def select_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows that ``complete_rows`` drops, with each row's missing-value count in ``n_missing``."""
    missing_conditions = build_column_conditions(df, is_missing, columns)
    return df.filter(any_of(missing_conditions)).selectExpr(
        "*", f"{count_true(missing_conditions)} AS n_missing"
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or floating-point NaN in any of the given columns (all columns by default)."""
    return df.dropna(
        subset=quote_identifiers(df.columns if columns is None else columns)
    )


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the rows with no nulls, NaN values or NaN strings."""
    return df.filter(f"NOT {any_of(build_column_conditions(df, is_missing, columns))}")


def finite_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the rows with no missing or infinite values, as required for model fitting."""
    return df.filter(all_of(build_column_conditions(df, is_finite, columns)))


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, float] = FEATURE_DEFAULTS
) -> DataFrame:
    """Replace null and NaN features with defaults and count the replacements in ``n_filled``.

    Features are converted to doubles. If there is a string label column, its nulls become ``unknown``.
    """
    missing_conditions = dict(
        zip(
            defaults,
            build_column_conditions(df, is_missing, list(defaults)),
            strict=True,
        )
    )

    def build_fill_expr(column: str, data_type: str) -> str:
        if column in defaults:
            return f"IF({missing_conditions[column]}, {double(defaults[column])}, {quote_identifier(column)})"
        if column == LABEL and data_type == "string":
            return f"nvl({LABEL}, {text(UNKNOWN_LABEL)})"
        return quote_identifier(column)

    return df.selectExpr(
        *(
            f"{build_fill_expr(column, data_type)} AS {quote_identifier(column)}"
            for column, data_type in df.dtypes
        ),
        f"{count_true(missing_conditions.values())} AS n_filled",
    )


def binarize_label(df: DataFrame, benign_label: str = BENIGN) -> DataFrame:
    """Map labels that exactly match ``benign_label`` to BENIGN and all others, including null, to ANOMALY."""
    return df.withColumn(
        LABEL,
        expr(f"IF(string({LABEL}) = {text(benign_label)}, '{BENIGN}', '{ANOMALY}')"),
    )
