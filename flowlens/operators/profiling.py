"""Data profiling: value counts, missing-value counts and the effect of cleaning on row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from flowlens.functions.missing import is_finite, is_infinite, is_missing, is_nan
from flowlens.functions.sql import (
    all_of,
    any_of,
    array_of_strings,
    count_true,
    quote_identifier,
)
from flowlens.operators.cleaning import build_column_conditions


def value_counts(df: DataFrame, column: str, *agg_exprs: str) -> DataFrame:
    """Return ``flow_count``, any additional aggregates, and ``percent`` of all rows for each value of a column."""
    counts = df.groupBy(quote_identifier(column)).agg(
        expr("count(*) AS flow_count"), *map(expr, agg_exprs)
    )
    # Sum every aggregate column so that the subquery's plan matches the one above and Spark reuses the shuffle.
    totals = counts.select(
        struct(*(F.sum(name).alias(name) for name in counts.columns[1:]))
    ).scalar()
    return counts.withColumn(
        "percent", col("flow_count") * 100.0 / totals["flow_count"]
    )


def count_rows_after_cleaning(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the total row count and the count remaining after each of the three cleaning filters."""

    def is_dropped(column: str, data_type: str) -> str:
        return (
            f"{quote_identifier(column)} IS NULL"
            if data_type == "string"
            else is_missing(column, data_type)
        )

    drop_condition, nan_condition, inf_condition = (
        any_of(build_column_conditions(df, predicate, columns))
        for predicate in (is_dropped, is_nan, is_infinite)
    )
    return df.selectExpr(
        f"CASE WHEN {drop_condition} THEN 0 WHEN {nan_condition} THEN 1 WHEN {inf_condition} THEN 2 ELSE 3 END AS rules_passed"
    ).selectExpr(
        "count(*) AS total_rows",
        "count_if(rules_passed >= 1) AS non_missing_rows",
        "count_if(rules_passed >= 2) AS complete_rows",
        "count_if(rules_passed >= 3) AS finite_rows",
    )


def count_missing_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's null, NaN and infinite values, and the rows where it holds the only missing value."""
    issue_exprs = [
        f"CASE WHEN {quote_identifier(column)} IS NULL THEN 'null' WHEN {nan_condition} THEN 'nan' WHEN {inf_condition} THEN 'infinite' END"
        for column, nan_condition, inf_condition in zip(
            columns,
            build_column_conditions(df, is_nan, columns),
            build_column_conditions(df, is_infinite, columns),
            strict=True,
        )
    ]
    # Most rows are valid, so filter them out before exploding to one row per column.
    issues_df = (
        df.filter(f"NOT {all_of(build_column_conditions(df, is_finite, columns))}")
        .selectExpr(
            f"{count_true(build_column_conditions(df, is_missing, columns))} AS n_missing",
            f"array({', '.join(issue_exprs)}) AS faults",
        )
        .selectExpr("n_missing", "posexplode(faults) AS (position, fault)")
        .filter("fault IS NOT NULL")
    )
    all_positions_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return (
        issues_df.unionByName(all_positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            expr("count_if(fault = 'null') AS null_rows"),
            expr("count_if(fault = 'nan') AS nan_rows"),
            expr("count_if(fault = 'infinite') AS infinite_rows"),
            expr("count_if(fault != 'infinite' AND n_missing = 1) AS sole_cause_rows"),
        )
        .select(
            expr(f"{array_of_strings(columns)}[position] AS column_name"),
            df.selectExpr("count(*)").scalar().alias("total_rows"),
            "null_rows",
            "nan_rows",
            "infinite_rows",
            "sole_cause_rows",
        )
    )
