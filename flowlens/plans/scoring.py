"""Queries that apply and evaluate the models saved in the ``detectors`` table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs import exchange, score
from flowlens.jobs.train import select_training_rows
from flowlens.models import evaluation
from flowlens.operators.cleaning import finite_rows
from flowlens.plans.inputs import read_table, open_detector_registry, read_flow_messages
from flowlens.schema import FEATURES
from flowlens.sources.storage import scratch_folder
from flowlens.sources.tables import create_local_dataframe, write_table
from flowlens.streaming.scoring import prepare_model_input


def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored flow with the latest detector and write the predictions to a table."""
    columns = [
        "flow_id",
        "detector_id",
        "n_filled",
        "anomaly_probability",
        "prediction",
    ]
    return write_table(
        _score_stored_flows(spark, data_dir).select(columns),
        f"{scratch_folder(spark, 'scoring')}/verdicts",
    )


def export_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every detector as an MLlib pipeline and use each to score the flows with finite features."""
    flows_df = finite_rows(read_table(spark, data_dir, "flows"), FEATURES)
    export_paths = exchange.export_all(
        spark, open_detector_registry(spark, data_dir), scratch_folder(spark, "exports")
    )
    prediction_dfs = (
        exchange.score_with_export(flows_df, path).selectExpr(
            f"{detector_id}L", "flow_id", "anomaly_probability", "prediction"
        )
        for detector_id, path in export_paths.items()
    )
    schema = "detector_id bigint, flow_id bigint, anomaly_probability double, prediction string"
    return reduce(
        DataFrame.union, prediction_dfs, create_local_dataframe(spark, [], schema)
    )


def anomalies_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest detector's predicted anomalies and their distinct source IPs per application."""
    return evaluation.anomalies_by_application(_score_stored_flows(spark, data_dir))


def detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion matrix and accuracy on the labelled flows."""
    return evaluation.accuracy_by_detector(
        _read_training_flows(spark, data_dir),
        open_detector_registry(spark, data_dir).history(),
    )


def detector_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's per-class precision, recall and F1, plus its weighted F1, on the labelled flows."""
    return evaluation.f1_by_detector(
        _read_training_flows(spark, data_dir),
        open_detector_registry(spark, data_dir).history(),
    )


def detection_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's detection rate per attack type and its false positive rate."""
    return evaluation.detection_by_label(
        _read_training_flows(spark, data_dir),
        open_detector_registry(spark, data_dir).history(),
    )


def missing_statistics_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each detector's predictions and accuracy change when the 36 statistical features are missing."""
    detectors = open_detector_registry(spark, data_dir).history()
    return evaluation.impact_of_missing_statistics(
        _read_training_flows(spark, data_dir), detectors
    )


def train_serve_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per feature between the training flows and the default-filled messages."""
    serving_df = prepare_model_input(read_flow_messages(spark, data_dir))
    return evaluation.feature_shift(_read_training_flows(spark, data_dir), serving_df)


def _score_stored_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return score.score_flows(
        read_table(spark, data_dir, "flows"),
        open_detector_registry(spark, data_dir).newest(),
    )


def _read_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_training_rows(read_table(spark, data_dir, "labelled_flows"))
