"""Convert between named columns and feature vectors."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flowlens.functions.missing import is_missing
from flowlens.functions.sql import array_of_doubles, quote_identifier, text
from flowlens.operators.cleaning import build_column_conditions


def assemble_array(
    df: DataFrame, columns: Sequence[str], output_column: str = "features"
) -> DataFrame:
    """Assemble ``columns`` into a new ``array<double>``. A null or NaN fails the job with its column name."""
    element_exprs = (
        f"IF({missing_condition}, raise_error({text(f'cannot assemble a null or NaN in {column}')}), double({quote_identifier(column)}))"
        for column, missing_condition in zip(
            columns, build_column_conditions(df, is_missing, columns), strict=True
        )
    )
    return df.selectExpr(
        "*", f"array({', '.join(element_exprs)}) AS {quote_identifier(output_column)}"
    )


def to_vector(exprs: Sequence[str]) -> Column:
    """Combine numeric SQL expressions into a dense MLlib vector."""
    return array_to_vector(expr(array_of_doubles(exprs)))


def to_mllib_examples(
    df: DataFrame, feature_exprs: Sequence[str], label_expr: str, num_classes: int
) -> DataFrame:
    """Convert SQL expressions to the ``features`` vector and double ``label`` that MLlib classifiers expect."""
    # Declaring the class count saves MLlib a pass over the data. It requires at least two, even if only one occurs.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(num_classes, 2)}}
    label = expr(f"double({label_expr})").alias("label", metadata=label_metadata)
    return df.select(to_vector(feature_exprs).alias("features"), label)


def expand_vector(
    df: DataFrame, vector_column: str, output_columns: Sequence[str]
) -> DataFrame:
    """Replace an array or MLlib vector column with one named column for each of its leading elements."""
    if isinstance(df.schema[vector_column].dataType, VectorUDT):
        df = df.withColumn(
            vector_column, vector_to_array(quote_identifier(vector_column))
        )
    element_exprs = (
        f"{quote_identifier(vector_column)}[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(output_columns)
    )
    return df.selectExpr(
        f"* EXCEPT ({quote_identifier(vector_column)})", *element_exprs
    )
