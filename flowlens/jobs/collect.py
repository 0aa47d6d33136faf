"""Extract packets and flow records from captures, and export flows to CSV or publish them to a topic."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.operators import applications
from flowlens.operators.application_rules import ApplicationRules
from flowlens.operators.flows import FlowMeter
from flowlens.operators.messages import encode_messages
from flowlens.operators.packets import read_headers, with_address_text
from flowlens.operators.server_names import with_server_names
from flowlens.operators.sessions import FlowLimits, first_non_null_per_flow
from flowlens.operators.side_tables import SideTable
from flowlens.schema import FEATURES, PACKET_TYPES
from flowlens.sources.captures import split_frames
from flowlens.sources.csv_files import read_export, write_csv
from flowlens.sources.tables import materialize
from flowlens.sources.topics import Topic


def extract_packets(captures: DataFrame) -> DataFrame:
    """Decode a batch of captures into a single packet DataFrame, allowing flows to span files.

    ``received_at`` is the capture timestamp, capped at the file's median timestamp and the current time so that one
    bad clock cannot make other packets appear late. ``packet_id`` is a hash of the capture ID plus the frame number.
    """
    packets = materialize(
        applications.recognise_payloads(read_headers(split_frames(captures))), "packets"
    )
    median_timestamps = packets.groupBy("capture_id").agg(
        expr("percentile_approx(ts_ms, 0.5, 100) AS median_ms")
    )
    return (
        with_address_text(
            SideTable.store(median_timestamps, "capture-times").attach_to(
                packets, ["capture_id"]
            )
        )
        .selectExpr(
            "*",
            "shiftright(xxhash64(capture_id), 1) + frame_no AS packet_id",
            "least(timestamp_millis(least(ts_ms, median_ms)), current_timestamp()) AS received_at",
        )
        .selectExpr(*PACKET_TYPES)
    )


def extract_flows(
    captures: DataFrame,
    limits: FlowLimits = FlowLimits(),
    statistics: bool = True,
    application: bool = False,
    rules: ApplicationRules | None = None,
) -> DataFrame:
    """Extract flows from each capture file independently, keyed by ``capture_id`` and ``first_frame_no``.

    If ``application`` is true, add ``application_name`` and ``application_is_guessed`` using ``rules``, which
    defaults to the built-in rules.
    """
    classifier = rules or applications
    packets = read_headers(split_frames(captures)).withColumnRenamed(
        "frame_no", "packet_id"
    )
    packets = (
        classifier.recognise_payloads(packets)
        if application
        else packets.drop("payload")
    )
    # Materialize because flow aggregation scans the packets twice, and headers are much smaller than the captures.
    packets = materialize(packets, "packets")
    flows = FlowMeter(limits, statistics, application, within=("capture_id",)).flows(
        packets
    )
    flows = with_address_text(flows).withColumnRenamed("flow_id", "first_frame_no")
    return classifier.guess_unknown_applications(flows) if application else flows


def capture_server_names(
    captures: DataFrame, limits: FlowLimits = FlowLimits()
) -> DataFrame:
    """Return the first requested server name, its source and the first user agent per flow from ``extract_flows``."""
    packets = with_server_names(read_headers(split_frames(captures))).withColumnRenamed(
        "frame_no", "packet_id"
    )
    first_values = first_non_null_per_flow(
        materialize(packets, "packets"),
        ["server", "user_agent"],
        limits,
        within=["capture_id"],
    )
    return first_values.selectExpr(
        "capture_id",
        "flow_id AS first_frame_no",
        "server.name AS requested_server_name",
        "server.source AS name_source",
        "user_agent",
    )


def export_csv(df: DataFrame, path: str, header: bool = True) -> DataFrame:
    """Write a DataFrame as CSV, overwriting any previous export, and return the data read back from ``path``."""
    write_csv(df, path, header)
    return read_export(df.sparkSession, path, df.schema, header)


def publish_flows(
    flows: DataFrame, topic: Topic, fields: Sequence[str] | None = FEATURES
) -> None:
    """Publish one message per flow containing ``fields`` (all columns if None), blocking until all are delivered."""
    if "flow_id" not in flows.columns:
        flows = flows.selectExpr("xxhash64(capture_id, first_frame_no) AS flow_id", "*")
    topic.publish(encode_messages(flows, fields), f"flows-{uuid.uuid4().hex}")
