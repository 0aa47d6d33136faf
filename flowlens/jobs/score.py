"""Score stored flows and capture files with a saved detector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.jobs.collect import extract_flows
from flowlens.models.detector import Detector
from flowlens.operators.cleaning import fill_defaults
from flowlens.operators.columns import select_or_null
from flowlens.operators.sessions import FlowLimits
from flowlens.schema import ANOMALY, APPLICATION, FEATURES


def score_flows(flows: DataFrame, detector: Detector) -> DataFrame:
    """Score every flow, adding ``n_filled``, ``detector_id``, ``anomaly_probability`` and ``prediction``.

    Null, NaN and absent features are filled with their defaults, consistent with the streaming job.
    """
    non_feature_types = {
        column: data_type
        for column, data_type in flows.dtypes
        if column.lower() not in FEATURES
    }
    input_types = {
        **dict.fromkeys(detector.categorical, "string"),
        **dict.fromkeys(FEATURES, "double"),
    }
    return detector.score(
        fill_defaults(select_or_null(flows, non_feature_types | input_types))
    )


def screen_captures(
    captures: DataFrame, detector: Detector, limits: FlowLimits = FlowLimits()
) -> DataFrame:
    """Return flow and anomaly counts, anomaly bytes and first anomaly time per capture, including unreadable files."""
    flows = extract_flows(
        captures, limits, application=APPLICATION in detector.categorical
    )
    anomaly_filter = f"FILTER (WHERE prediction = '{ANOMALY}')"
    capture_stats = (
        detector.score(flows)
        .groupBy("capture_id")
        .agg(
            expr("count(*) AS flow_count"),
            expr(f"count(*) {anomaly_filter} AS anomaly_count"),
            expr(
                f"sum(src2dst_bytes + dst2src_bytes) {anomaly_filter} AS anomaly_bytes"
            ),
            expr(f"min(first_seen_ms) {anomaly_filter} AS first_anomaly_ms"),
        )
    )
    return (
        captures.select("capture_id", "file_name")
        .join(capture_stats, "capture_id", "left")
        .fillna(0, ["flow_count", "anomaly_count", "anomaly_bytes"])
    )
