"""Queries that train models on the tables and return their predictions, metrics or parameters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs import train
from flowlens.jobs.compare import ModelComparison, classify_attack_types
from flowlens.jobs.preprocess import Preprocessing
from flowlens.models.categories import index_column
from flowlens.models.detector import DetectorDefinition
from flowlens.models.mixture import Mixture
from flowlens.models.registry import DetectorRegistry
from flowlens.operators.cleaning import binarize_label, finite_rows
from flowlens.operators.messages import decode_flow_messages
from flowlens.operators.sampling import with_split
from flowlens.plans.csv_files import load_flow_files
from flowlens.plans.inputs import read_table, read_flow_messages
from flowlens.schema import APPLICATION, FEATURES, LABEL
from flowlens.session import run_concurrently
from flowlens.sources.reports import write_reports
from flowlens.sources.storage import scratch_folder

_PREDICTION_COLUMNS = (LABEL, "anomaly_probability", "prediction")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/30 train/test split of the labelled flows."""
    return with_split(
        read_table(spark, data_dir, "labelled_flows").select("flow_id", LABEL),
        "flow_id",
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy and F1 of a Gaussian mixture and a decision tree on the same held-out flows.

    Class counts before and after relabelling are written to the shared scratch directory.
    """
    comparison = ModelComparison(read_table(spark, data_dir, "labelled_flows"))
    write_class_counts = partial(
        write_reports, comparison.class_counts(), scratch_folder(spark, "reports")
    )
    metrics_df, _ = run_concurrently(spark, comparison.scores, write_class_counts)
    return metrics_df.drop("unnamed_accuracy")


def gmm_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the held-out flows with a two-component Gaussian mixture fitted on the training split without labels."""
    return ModelComparison(read_table(spark, data_dir, "labelled_flows")).clusters()


def gmm_fit_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and summarize a two-component Gaussian mixture on three principal components of the unlabelled flows."""
    preprocessing = Preprocessing(read_table(spark, data_dir, "flows"))
    pca_df = preprocessing.reduced().selectExpr(*preprocessing.projection.outputs)
    return Mixture.fit(pca_df, pca_df.columns).describe(pca_df)


def tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each labelled flow with a decision tree fitted on the training split."""
    comparison = ModelComparison(read_table(spark, data_dir, "labelled_flows"))
    return comparison.tree.score(comparison.rows).select(
        "flow_id", "split", *_PREDICTION_COLUMNS
    )


def tree_classify_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flow's attack type with a decision tree fitted on the training split's original labels."""
    predictions_df = classify_attack_types(
        read_table(spark, data_dir, "labelled_flows")
    )
    return predictions_df.select("flow_id", "split", LABEL, "prediction", "probability")


def detector_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector's decision rules in unscaled feature units, with training row counts for each node."""
    training_df = binarize_label(
        train.select_training_rows(read_table(spark, data_dir, "labelled_flows"))
    )
    return DetectorDefinition(scale=False).fit(training_df).rules(spark)


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector on all complete labelled flows, save it, and score those flows with the saved model."""
    labelled_df = read_table(spark, data_dir, "labelled_flows")
    return (
        train.train_detector(
            labelled_df, _create_scratch_registry(spark), kept=["flow_id"]
        )
        .scored()
        .select("flow_id", *_PREDICTION_COLUMNS)
    )


def train_detector_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score as in ``train_detector``, reading directly from the CSV files using each file's own header."""
    loaded = load_flow_files(spark, data_dir)
    write_reports(
        {"Lines per file": train.count_lines_by_status(loaded.lines)},
        scratch_folder(spark, "reports"),
    )
    training_result = train.train_detector(
        loaded.flows, _create_scratch_registry(spark), kept=["line_id"]
    )
    return training_result.scored().select("line_id", *_PREDICTION_COLUMNS)


def train_detector_with_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector with application as an extra categorical feature, then score training and unlabelled flows."""
    labelled_df = read_table(spark, data_dir, "labelled_flows")
    training_result = train.train_detector(
        labelled_df,
        _create_scratch_registry(spark),
        categorical=[APPLICATION],
        kept=["flow_id"],
    )
    unlabelled_df = finite_rows(read_table(spark, data_dir, "flows"), FEATURES)
    combined_df = training_result.rows.selectExpr(
        "'labelled_flows' AS table_name", "*"
    ).unionByName(
        unlabelled_df.selectExpr(
            "'flows' AS table_name", "flow_id", APPLICATION, *FEATURES
        ),
        allowMissingColumns=True,
    )
    return training_result.detector.score(combined_df).select(
        "table_name", "flow_id", index_column(APPLICATION), *_PREDICTION_COLUMNS
    )


def retrain_with_stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the union of labelled flows and labelled messages, then score them with the saved detector."""
    decoded_df = decode_flow_messages(read_flow_messages(spark, data_dir))
    labelled_df = train.union_labelled_messages(
        read_table(spark, data_dir, "labelled_flows"), decoded_df
    )
    training_result = train.train_detector(
        labelled_df, _create_scratch_registry(spark), kept=["table_name", "row_id"]
    )
    return training_result.scored().select("table_name", "row_id", *_PREDICTION_COLUMNS)


def _create_scratch_registry(spark: SparkSession) -> DetectorRegistry:
    return DetectorRegistry(spark, scratch_folder(spark, "detectors"))
