"""Queries for feature encoding, scaling and dimensionality reduction on the flow tables."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.preprocess import (
    VECTOR_COLUMNS,
    Preprocessing,
    clean_flows,
    index_applications,
)
from flowlens.jobs.train import select_training_rows
from flowlens.models.categories import CategoryIndex, index_column, index_label
from flowlens.models.scaler import Moments
from flowlens.operators.cleaning import binarize_label, drop_missing
from flowlens.operators.sampling import sample_rows
from flowlens.operators.vectors import assemble_array
from flowlens.plans.inputs import read_table
from flowlens.schema import APPLICATION, FEATURES, LABEL
from flowlens.sources.storage import scratch_folder
from flowlens.sources.tables import create_local_dataframe


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the flows' categorical columns by frequency."""
    columns = [APPLICATION, "requested_server_name", "user_agent"]
    return CategoryIndex.fit(read_table(spark, data_dir, "flows"), columns).table.rows


def string_index_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flow's application with an index fitted on the labelled flows; unseen values share one index."""
    category_index = CategoryIndex.fit(
        read_table(spark, data_dir, "labelled_flows"), [APPLICATION]
    )
    encoded_df = category_index.apply(
        read_table(spark, data_dir, "flows").select("flow_id", APPLICATION),
        keep_unseen=True,
    )
    encoded_column = index_column(APPLICATION)
    return encoded_df.selectExpr(
        "flow_id",
        APPLICATION,
        encoded_column,
        f"{encoded_column} = {category_index.sizes[APPLICATION]} AS is_unseen",
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary label and its frequency-based index for each labelled flow with no missing features."""
    valid_df = drop_missing(
        read_table(spark, data_dir, "labelled_flows"), FEATURES
    ).select("flow_id", LABEL)
    return index_label(binarize_label(valid_df)).select(
        "flow_id", LABEL, index_column(LABEL)
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble an unscaled vector for each cleaned flow: the application index followed by the 42 features."""
    encoded_df = index_applications(clean_flows(read_table(spark, data_dir, "flows")))
    return assemble_array(encoded_df, VECTOR_COLUMNS).select("flow_id", "features")


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and sample standard deviation over the flows valid for training."""
    moments = Moments.of(
        select_training_rows(read_table(spark, data_dir, "labelled_flows")), FEATURES
    )
    rows = (
        (
            index,
            FEATURES[index],
            moments.row_count,
            moments.means[index],
            stddev,
            stddev == 0,
        )
        for index, stddev in enumerate(moments.scaler.deviations)
    )
    schema = "slot int, feature string, value_count bigint, mean double, deviation double, is_constant boolean"
    return create_local_dataframe(spark, rows, schema)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each preprocessed flow's 43 vector elements as named columns, scaled to unit standard deviation."""
    scaled_df = Preprocessing(read_table(spark, data_dir, "flows")).scaled()
    return scaled_df.selectExpr(
        "flow_id", *(f"{column}_scaled" for column in VECTOR_COLUMNS)
    )


def preprocess_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each valid flow to three principal components and write the reports to the shared scratch folder."""
    return Preprocessing(read_table(spark, data_dir, "flows")).run(
        scratch_folder(spark, "reports")
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the three principal components."""
    return Preprocessing(read_table(spark, data_dir, "flows")).projection.describe(
        spark
    )


def pca_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per cell of a 3D grid over the principal components, with a bin width of 0.5."""
    return Preprocessing(read_table(spark, data_dir, "flows")).density_grid()


def chart_sample(spark: SparkSession, data_dir: str, num_rows: int = 1000) -> DataFrame:
    """Return a reproducible random sample of flows for the scatter plot, with PCA fitted on all flows."""
    reduced_df = Preprocessing(read_table(spark, data_dir, "flows")).reduced()
    return sample_rows(reduced_df.drop(index_column(APPLICATION)), num_rows, "flow_id")
