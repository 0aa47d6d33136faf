"""Queries that clean the ``flows`` and ``labelled_flows`` tables or show what cleaning removes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.preprocess import clean_flows, select_model_columns
from flowlens.operators import cleaning, profiling
from flowlens.operators.columns import select_present
from flowlens.plans.inputs import read_table
from flowlens.schema import FEATURES, LABEL, MODEL_COLUMNS

_TRAINING_COLUMNS = (*FEATURES, LABEL)


def find_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows with a missing value in any model column."""
    return cleaning.select_incomplete_rows(
        select_model_columns(read_table(spark, data_dir, "flows")), MODEL_COLUMNS
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model columns and drop flows that contain a null or NaN."""
    return clean_flows(read_table(spark, data_dir, "flows"))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled flows with no missing feature or label."""
    labelled_flows = select_present(
        read_table(spark, data_dir, "labelled_flows"), ["flow_id", *_TRAINING_COLUMNS]
    )
    return cleaning.complete_rows(labelled_flows)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the labelled flows to show which columns cause rows to be dropped."""
    return profiling.count_missing_by_column(
        read_table(spark, data_dir, "labelled_flows"), _TRAINING_COLUMNS
    )


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining in each flow table after each cleaning rule."""

    def count_remaining_rows(table_name: str, columns: Sequence[str]) -> DataFrame:
        row_counts = profiling.count_rows_after_cleaning(
            read_table(spark, data_dir, table_name), columns
        )
        return row_counts.selectExpr(f"'{table_name}' AS table_name", "*")

    return count_remaining_rows("flows", MODEL_COLUMNS).union(
        count_remaining_rows("labelled_flows", _TRAINING_COLUMNS)
    )


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and binary labels of every labelled flow."""
    labels = read_table(spark, data_dir, "labelled_flows").selectExpr(
        "flow_id", f"{LABEL} AS original_label", LABEL
    )
    return cleaning.binarize_label(labels)
