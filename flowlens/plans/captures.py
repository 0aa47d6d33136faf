"""Queries over the raw capture files in the ``capture_files`` and ``payload_captures`` tables."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.collect import extract_flows, capture_server_names, export_csv
from flowlens.jobs.preprocess import Preprocessing
from flowlens.jobs.score import screen_captures
from flowlens.operators.application_rules import ApplicationRules
from flowlens.operators.packets import PACKET_COLUMNS, decode_frames
from flowlens.plans.inputs import read_table, open_detector_registry
from flowlens.schema import APPLICATION, ORIGIN_COLUMNS
from flowlens.sources.captures import split_frames
from flowlens.sources.storage import scratch_folder


def decode_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the IP packets in every capture, decapsulating tunnels."""
    return decode_frames(
        split_frames(read_table(spark, data_dir, "capture_files"))
    ).selectExpr(*PACKET_COLUMNS)


def collect_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flows with all features from every capture, export them to CSV and read them back."""
    return export_csv(
        extract_flows(read_table(spark, data_dir, "capture_files")),
        scratch_folder(spark, "flows"),
    )


def detect_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each captured flow's application, flagging guesses based only on ports or protocol."""
    flows = extract_flows(
        read_table(spark, data_dir, "capture_files"), statistics=False, application=True
    )
    return flows.selectExpr(
        "capture_id",
        "first_frame_no",
        *ORIGIN_COLUMNS,
        "protocol",
        APPLICATION,
        "application_is_guessed"
    )


def score_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each capture with the latest detector."""
    return screen_captures(
        read_table(spark, data_dir, "capture_files"),
        open_detector_registry(spark, data_dir).newest(),
    )


def extract_server_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each captured flow's requested server name (TLS, HTTP or DNS) and user agent."""
    return capture_server_names(read_table(spark, data_dir, "payload_captures"))


def detect_applications_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the application of each flow in the payload captures using the sensor's rules, flagging guesses."""
    return _build_flows_with_applications(spark, data_dir, statistics=False).selectExpr(
        "capture_id",
        "first_frame_no",
        *ORIGIN_COLUMNS,
        "protocol",
        APPLICATION,
        "application_is_guessed"
    )


def preprocess_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify captured flows with the sensor's rules, export to CSV and reduce to three principal components."""
    exported_df = export_csv(
        _build_flows_with_applications(spark, data_dir, statistics=True),
        scratch_folder(spark, "flows"),
    )
    reduced_df = Preprocessing.of_capture_export(exported_df).run(
        scratch_folder(spark, "reports")
    )
    return reduced_df.selectExpr("flow_id.*", "* EXCEPT (flow_id)")


def _build_flows_with_applications(
    spark: SparkSession, data_dir: str, statistics: bool
) -> DataFrame:
    rules = ApplicationRules.of(read_table(spark, data_dir, "application_rules"))
    captures = read_table(spark, data_dir, "payload_captures")
    return extract_flows(captures, statistics=statistics, application=True, rules=rules)
