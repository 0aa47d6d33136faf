"""Profiling queries that compute summary statistics for charts of the flow tables."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.preprocess import clean_flows
from flowlens.jobs.train import select_training_rows
from flowlens.operators import quantiles
from flowlens.operators.cleaning import binarize_label
from flowlens.operators.profiling import value_counts
from flowlens.operators.sampling import preview
from flowlens.plans.inputs import read_table
from flowlens.schema import APPLICATION, FEATURES, LABEL, VOLUME_FEATURES


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of labelled flows for each original label."""
    return value_counts(read_table(spark, data_dir, "labelled_flows"), LABEL)


def relabelled_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count benign and anomalous flows without cleaning, so a missing label counts as an anomaly."""
    return value_counts(
        binarize_label(read_table(spark, data_dir, "labelled_flows")), LABEL
    )


def binary_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count benign and anomalous flows in the detector's training data to show its class balance."""
    return value_counts(
        binarize_label(
            select_training_rows(read_table(spark, data_dir, "labelled_flows"))
        ),
        LABEL,
    )


def application_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flows per application, with each application's share."""
    return value_counts(clean_flows(read_table(spark, data_dir, "flows")), APPLICATION)


def preview_flows(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return the earliest ``size`` cleaned flows."""
    cleaned_df = clean_flows(read_table(spark, data_dir, "flows"), "first_seen_ms")
    selected_df = cleaned_df.selectExpr(
        "flow_id", "first_seen_ms", APPLICATION, *VOLUME_FEATURES
    )
    return preview(selected_df, size, ["first_seen_ms", "flow_id"])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for the five volume features of the cleaned flows."""
    return quantiles.compute_box_stats(
        clean_flows(read_table(spark, data_dir, "flows")), VOLUME_FEATURES
    )


def box_stats_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``box_stats`` scaled by each feature's standard deviation, so the plots can share an axis."""
    return quantiles.compute_box_stats(
        clean_flows(read_table(spark, data_dir, "flows")), VOLUME_FEATURES, scaled=True
    )


def box_stats_approx_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for all 42 features per binary class, using approximate quartiles."""
    labelled_df = binarize_label(read_table(spark, data_dir, "labelled_flows"))
    return quantiles.approximate_box_stats(labelled_df, FEATURES, by=LABEL)
