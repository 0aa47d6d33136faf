"""Evaluation reports for saved detectors. Each report scores the flows on the fly with all the given detectors."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.models.detector import Detector, batch_detectors, prediction_expr
from flowlens.models.scaler import Moments
from flowlens.operators.cleaning import binarize_label
from flowlens.operators.metrics import (
    CONFUSION_CELLS,
    compute_class_metrics,
    compute_binary_metrics,
)
from flowlens.operators.quantiles import unpivot_finite_values
from flowlens.schema import ANOMALY, APPLICATION, FEATURES, LABEL, STATISTIC_FEATURES
from flowlens.sources.tables import create_local_dataframe

_IS_ANOMALY = f"prediction = '{ANOMALY}'"


def accuracy_by_detector(
    labelled_df: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Compute the confusion matrix counts and accuracy of each detector."""
    metrics_df = compute_binary_metrics(
        _predict_by_detector(binarize_label(labelled_df), detectors), ["detector_id"]
    )
    return metrics_df.selectExpr(
        "detector_id", "row_count AS flow_count", *CONFUSION_CELLS, "accuracy"
    )


def f1_by_detector(labelled_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Compute per-class precision, recall and F1 for each detector, along with its support-weighted F1."""
    return compute_class_metrics(
        _predict_by_detector(binarize_label(labelled_df), detectors), ["detector_id"]
    ).drop("accuracy")


def detection_by_label(
    labelled_df: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Compute each detector's detection rate per original label. For BENIGN this is the false positive rate."""
    return (
        _predict_by_detector(labelled_df, detectors)
        .groupBy("detector_id", LABEL)
        .agg(
            expr("count(*) AS flow_count"),
            expr(f"count_if({_IS_ANOMALY}) AS anomaly_count"),
        )
        .selectExpr("*", "anomaly_count / flow_count AS anomaly_rate")
    )


def impact_of_missing_statistics(
    labelled_df: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Measure how predictions change when a producer sends only the basic features and the rest are zero-filled."""
    zeros = dict.fromkeys(STATISTIC_FEATURES, "0D")
    predictions_df = _predict_by_detector(
        binarize_label(labelled_df), detectors, basic=lambda d: d.probability(zeros)
    )
    return predictions_df.groupBy("detector_id").agg(
        expr("count(*) AS flow_count"),
        expr(f"count_if({_IS_ANOMALY} AND basic != prediction) AS alarms_lost"),
        expr(f"count_if(NOT {_IS_ANOMALY} AND basic != prediction) AS alarms_gained"),
        expr(f"count_if(prediction = {LABEL}) / count(*) AS accuracy_full"),
        expr(f"count_if(basic = {LABEL}) / count(*) AS accuracy_basic"),
    )


def anomalies_by_application(scored_df: DataFrame) -> DataFrame:
    """Count flows, anomalies and distinct anomaly source IPs per application."""
    # Pre-aggregate by source to mitigate skew: a dominant application is spread over many tasks.
    return (
        scored_df.groupBy(
            APPLICATION, expr(f"IF({_IS_ANOMALY}, src_ip, NULL) AS source")
        )
        .agg(expr("count(*) AS flows"), expr(f"count_if({_IS_ANOMALY}) AS anomalies"))
        .groupBy(APPLICATION)
        .agg(
            expr("sum(flows) AS flow_count"),
            expr("sum(anomalies) AS anomaly_count"),
            expr("sum(anomalies) / sum(flows) AS anomaly_rate"),
            expr("count(source) AS anomaly_sources"),
        )
    )


def feature_shift(training_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Measure each feature's mean drift in training standard deviations, ignoring non-finite serving values."""
    moments = Moments.of(training_df, FEATURES)
    stddevs = (
        moments.scaler.deviations if moments.row_count > 1 else [None] * len(FEATURES)
    )
    training_stats = create_local_dataframe(
        training_df.sparkSession,
        zip(range(len(FEATURES)), FEATURES, moments.means, stddevs, strict=True),
        "slot int, feature string, train_mean double, train_deviation double",
    )
    serving_means = (
        unpivot_finite_values(serving_df, FEATURES)
        .groupBy("slot")
        .agg(expr("avg(value) AS served_mean"))
    )
    return training_stats.join(serving_means, "slot", "left").selectExpr(
        "* EXCEPT (slot)",
        "try_divide(served_mean - train_mean, train_deviation) AS scaled_shift",
    )


def _predict_by_detector(
    labelled_df: DataFrame,
    detectors: Sequence[Detector],
    **variants: Callable[[Detector], str],
) -> DataFrame:
    """Return one row per flow and detector: ``label``, ``detector_id``, ``prediction`` and a prediction per variant."""
    if not detectors:
        raise ValueError("there is no detector to evaluate")
    probability_fns = {"prediction": Detector.probability, **variants}

    def build_prediction_struct(detector: Detector) -> str:
        fields = (
            f"{prediction_expr(fn(detector))} AS {name}"
            for name, fn in probability_fns.items()
        )
        return f"struct({detector.detector_id}L AS detector_id, {', '.join(fields)})"

    batch_dfs = (
        batch[0]
        .encode(labelled_df)
        .selectExpr(
            LABEL, f"inline(array({', '.join(map(build_prediction_struct, batch))}))"
        )
        for batch in batch_detectors(detectors)
    )
    return reduce(DataFrame.unionByName, batch_dfs)
