"""Helpers for operators that pass through arbitrary input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from flowlens.functions.sql import quote_identifier


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Maps and variants are cast to strings because Spark cannot hash them."""
    columns = [
        (
            col(quote_identifier(name)).cast("string")
            if "map<" in data_type or "variant" in data_type
            else col(quote_identifier(name))
        )
        for name, data_type in df.dtypes
    ]
    return xxhash64(*columns)
